"""Builders for small test datasets. All rows, including the malformed text, are synthetic."""

import gzip
import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meterhouse.sources import schemas

INPUT_TABLES = (
    *schemas.RAW_TABLES,
    schemas.MODEL_CATALOG,
    schemas.LANDING_LINES,
    schemas.REQUEST_EVENTS,
    schemas.USER_CHANGES,
    schemas.FORECAST_SCENARIOS,
)
INT_MAX = 2**31 - 1
NEW_YEAR = datetime(2026, 1, 1)
# This hour does not exist in the time zone of the test session.
DST_START = datetime(2026, 3, 8, 2)

MODELS = [
    ("m-fast", "summit", Decimal("0.0000002500"), Decimal("0.0000012500"), 128, True),
    (
        "m-premium",
        "summit",
        Decimal("0.0000150000"),
        Decimal("0.0000750000"),
        256,
        True,
    ),
    ("m-balanced", "ALL", Decimal("0.0000030001"), Decimal("0.0000150000"), 256, True),
    ("m-old", "ridge", Decimal("0.0000080000"), Decimal("0.0000240000"), 16, False),
    ("m-idle", "ridge", Decimal("0.0000010000"), Decimal("0.0000020000"), 16, False),
]
ENDPOINTS = [("/v1/chat", "v1", False), ("/v0/chat", "v0", True)]
COMPANIES = [
    "Harbour Works",
    "harbour-works ",
    "Harbour Work",
    "Harbor Work",
    "Harbor Worm",
    "Harbo Worm",
    "Harbo Wor",
    "Harb Wor",
    "Habrour Works",
    "Ähre & Söhne Maschinenbau",
    "ähre & Söhne Maschinenbau",
    "Rocket 🚀 Labs",
    "Rocket ～ Labs",
    'Quote "Co", Ltd\\',
    "Line\r\nBreak\nand\rReturn",
    '#hash\tand\0"\0nul',
    "...",
    "!!!",
    "",
    " ",
    "NULL",
]
INDUSTRIES = ["Banking", "banking", "Food, Drink", "ALL", "🚀", "～"]
TIERS = ["Free", "Free", "Starter", "Pro", "Enterprise", "pro", "Trial"]
USER_IDS = [f"u{i}" for i in range(60)] + ["U1", "ü1", ""]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all ten input tables as Parquet; any missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        records = [
            dict(zip(spec.columns, row, strict=True))
            for row in tables.get(spec.name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema))
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


def write_files(
    output_dir: Path, files: Mapping[str, Sequence[str]], ending: str = "\n"
) -> str:
    """Write text files, gzip-compressing those with a ``.gz`` extension."""
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        content = "".join(line + ending for line in lines).encode()
        (output_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(output_dir)


def edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Build tables with ties, boundary values and outliers, with requests skewed to one user."""
    rng = random.Random(seed)
    requests = _requests(rng)
    tables = {
        "api_requests": requests,
        "api_users": _make_users(rng),
        "api_models": list(MODELS),
        "api_endpoints": list(ENDPOINTS),
        "calendar_days": calendar_rows(date(2025, 12, 1), 100),
        "model_catalog": _make_catalog(),
        "landing_lines": landing_lines(malformed_files()),
        "request_events": _make_events(rng, requests),
        "user_changes": _make_user_changes(rng, requests),
        "forecast_scenarios": _make_scenarios(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def duplicate_heavy_tables(n_duplicates: int = 12_000) -> dict[str, list]:
    """Build the edge-case tables plus duplicates of one request (with new IDs) and one event."""
    tables = edge_case_tables()
    request = (
        "u0",
        "m-premium",
        "/v1/chat",
        NEW_YEAR + timedelta(minutes=5),
        Decimal(9),
        70,
        70,
    )
    for n in range(n_duplicates):
        status = 500 if n % 1500 else 200
        tables["api_requests"].append(
            (f"f{n}", *request, 140, Decimal("0.0063"), status, False)
        )
        for event_id in (10**6, 10**6 + n):
            tables["request_events"].append(
                (event_id, request[3], f"f{event_id}", *request, 500, False)
            )
    return tables


def clean_tables() -> dict[str, list]:
    """Build raw tables that pass every data quality check."""
    requests = [
        (f"u{n % 3}", "m-premium", NEW_YEAR + timedelta(hours=7 * n)) for n in range(12)
    ]
    measures = (Decimal("500.0"), 100, 10, 110, Decimal("0.00225"), 200, False)
    return {
        "api_requests": [
            (f"r{n}", user, model, "/v1/chat", timestamp, *measures)
            for n, (user, model, timestamp) in enumerate(requests)
        ],
        "api_users": [
            (f"u{n}", "Pro", "Harbour Works", industry, date(2025, 1, 1), "eu-west")
            for n, industry in enumerate(["Media", "Legal", "Legal"])
        ],
        "api_models": list(MODELS),
        "api_endpoints": list(ENDPOINTS),
        "calendar_days": calendar_rows(NEW_YEAR.date(), 7),
    }


def calendar_rows(start_date: date, n_days: int) -> list[tuple]:
    return [
        (
            int(f"{day:%Y%m%d}"),
            day,
            f"{day:%A}",
            day.isoweekday() > 5,
            day.isocalendar().week,
            f"{day:%B}",
            f"Q{(day.month + 2) // 3}",
            day.year,
        )
        for day in (start_date + timedelta(days=offset) for offset in range(n_days))
    ]


def landing_lines(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    return [
        (name, line_no, name.partition("/")[0], text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def request_line(**overrides: str) -> str:
    """Build a request CSV line from valid defaults, overriding the given fields with raw text."""
    defaults = "r,u1,m-fast,/v1/chat,2026-03-08 02:30:00,1.5,10,20,30,0.25,200,f".split(
        ","
    )
    return ",".join(
        (dict(zip(schemas.API_REQUESTS.columns, defaults)) | overrides).values()
    )


def file_name_edge_cases() -> dict[str, list[str]]:
    """Build request files with varied names and one valid record each, plus two empty files."""
    names = ["a.csv", "B.CSV", "_c.csv", "d.csv.bak", "a.csv.tmp", "e.csv.gz"]
    non_empty_files = {
        name: ["header", request_line(request_id=name)] for name in names
    }
    return non_empty_files | {"z.csv": [], "_SUCCESS": []}


def malformed_files() -> dict[str, list[str]]:
    """Build landing files that cover many kinds of malformed CSV lines."""
    headers = {spec.name: ",".join(spec.columns) for spec in schemas.RAW_TABLES}
    edge_case_values = {
        "user_id": [
            "",
            '""',
            '"u1"',
            '"u,""1"',
            'u"1',
            '"u1',
            '"u1"x',
            " u1",
            "🚀" * 20,
            "é" * 21,
        ],
        "model_id": ["NULL", "a\\", "x" * 51, '"' + '""' * 5000 + '"'],
        "request_timestamp": [
            " 2026-03-08 02:30:00.123456 ",
            "2026-03-08 02:30:00.1234567",
            "2026-03-08",
            "2026-03-08T02:30:00",
            "2026-02-29 00:00:00",
            "2026-03-08 24:00:00",
            "2026-03-08 23:59:60",
            "0000-01-01 00:00:00",
        ],
        "latency_ms": [
            "0.25",
            "-0.25",
            "999999999.94",
            "999999999.95",
            "1E3",
            "NaN",
            "1,5",
            " ",
        ],
        "tokens_input": [
            "+7",
            " 007 ",
            '" 7"',
            str(INT_MAX),
            str(INT_MAX + 1),
            "7.0",
            "\t7",
            "٧",
        ],
        "cost_usd": ["7.5e-05", "5e-7", "-5e-7", "4.9e-7", "1e6", "1e", "1d"],
        "http_status": ["32767", "32768", "-32768"],
        "safety_flag": ["YES", " n ", "T", "0", "on", "2"],
    }
    ids = (f"r{i}" for i in count())
    edge_case_lines = [
        request_line(request_id=next(ids), **{column: value})
        for column, values in edge_case_values.items()
        for value in values
    ]
    malformed = [
        "",
        ",",
        request_line() + ",",
        request_line()[:-2],
        headers["api_requests"],
    ]
    duplicates = [
        request_line(request_id=key)
        for key in ("r0", "r2", '"r2"', "R2", "r2 ", "shared")
    ]
    return {
        "api_requests/B.csv": [
            headers["api_requests"],
            request_line(request_id="shared"),
        ],
        "api_requests/a+b %41.csv": [
            headers["api_requests"],
            *edge_case_lines,
            *malformed,
            *duplicates,
        ],
        "api_requests/clean.csv": [
            '"user_id",request_id,,x,x',
            request_line(request_id="own"),
        ],
        "api_requests/empty.csv": [""],
        "api_requests/late.csv": [
            headers["api_requests"].upper(),
            request_line(request_id="r0"),
        ],
        "api_users/all.csv": [
            headers["api_users"],
            'u1,Pro,"Harbour, ""North""",Media, 2024-02-29 ,eu-west',
            'u2,Trial,"Harbour, ""North""",Legal,2024-01-01,mars',
            "u1,Free,Other,Media,2024-01-01,eu-west",
            " u1,Trial,Café\\,Media,2024-01-01,eu-west",
            "u3,Free,Other,Media,2023-02-29,eu-west",
        ],
        "api_models/all.csv": [
            headers["api_models"],
            "m-fast,s,2.5e-7,1,8,y",
            "m,s,100,1,8,y",
        ],
        "api_endpoints/all.csv": [headers["api_endpoints"], "/v1/chat,v1,no"],
        "calendar_days/all.csv": [
            headers["calendar_days"],
            " 20260308,2026-03-08,Sunday,t,10,March,Q1,2026",
            "+020260308,2026-03-08,Sunday,t,10,March,Q1,2026",
        ],
        "invoices/other.csv": ["id", "1"],
    }


def _make_users(rng: random.Random) -> list[tuple]:
    return [
        (
            user_id,
            "Free" if user_id == "u0" else rng.choice(TIERS),
            COMPANIES[i] if i < len(COMPANIES) else rng.choice(COMPANIES),
            rng.choice(INDUSTRIES),
            date(2025, 10, 31) + timedelta(days=rng.randrange(170)),
            rng.choice(["us-east", "eu-west", "EU-West"]),
        )
        for i, user_id in enumerate(USER_IDS)
    ]


def _make_requests(rng: random.Random) -> Iterator[tuple]:
    """Yield the user, model, endpoint, timestamp, input token count and status of each request."""
    for _ in range(1200):
        timestamp = datetime(2025, 11, 28) + timedelta(
            minutes=30 * rng.randrange(48 * 105)
        )
        yield (
            rng.choice([*USER_IDS, "u1 ", "stranger", *["u0"] * 30]),
            rng.choice(
                ["m-fast"] * 4 + ["m-premium", "m-balanced", "m-old"] * 2 + ["M-Fast"]
            ),
            rng.choice(["/v1/chat"] * 8 + ["/v0/chat", "/v1/chat/"]),
            timestamp,
            rng.choice([-5, 0, 50, 75, 125, 125, 175, 900, 17_000]),
            rng.choice([200] * 8 + [401, 429, 500, 599, 600, 0]),
        )
    # Bursts and long retry chains that cross the Unix epoch, a year boundary and a DST transition.
    for boundary in (datetime(1970, 1, 1), NEW_YEAR, DST_START):
        for _ in range(250):
            timestamp = boundary + timedelta(seconds=rng.randrange(-160, 160) / 2)
            yield "u0", "m-fast", "/v1/chat", timestamp, rng.choice(
                [1, 1, 2]
            ), rng.choice([200, 429])
        timestamp = boundary - timedelta(minutes=70)
        for _ in range(170):
            timestamp += timedelta(seconds=rng.choice([60] * 50 + [0, 30, 60.000001]))
            yield "u2", "m-old", "/v0/chat", timestamp, 9, rng.choice(
                [503] * 50 + [200]
            )
    yield "u3", "m-fast", "/v1/chat", NEW_YEAR, INT_MAX, 200


def _requests(rng: random.Random) -> list[tuple]:
    prices = {model[0]: model[2:4] for model in MODELS}
    rows = []
    for i, (user, model, endpoint, timestamp, tokens_in, status) in enumerate(
        _make_requests(rng)
    ):
        tokens_out = rng.choice([-2, 0, 25, 75, 226])
        price_in, price_out = prices.get(model, (Decimal(0), Decimal(0)))
        cost = round(tokens_in * price_in + tokens_out * price_out, 6)
        cost += rng.choice([0] * 12 + [1, -1, 2]) * Decimal("0.000001")
        typical_latency = f"{rng.lognormvariate(6, 0.5):.1f}"
        latency = Decimal(
            rng.choice([typical_latency] * 12 + ["0", "-1", "500", "60000", "7200000"])
        )
        tokens = (tokens_in, tokens_out, min(tokens_in + tokens_out, INT_MAX))
        outcome = (cost, status, rng.random() < 0.05)
        rows.append(
            (f"r{i}", user, model, endpoint, timestamp, latency, *tokens, *outcome)
        )
    return rows


def _make_events(rng: random.Random, requests: Sequence[tuple]) -> list[tuple]:
    day_seconds = 24 * 3600
    events = []
    for event_id, request in enumerate(rng.sample(requests, 2000)):
        _, *fields, _, _, status, flag = request
        delay = rng.choice(
            [
                0,
                1,
                1,
                5,
                5,
                40,
                4000,
                day_seconds,
                day_seconds + 0.000001,
                9 * day_seconds,
                -0.000001,
            ]
        )
        received_at = request[4] + timedelta(seconds=delay)
        request_id = rng.choice(
            [f"e{event_id}"] * 6 + [f"e{event_id % 9}", f"r{event_id % 400}"]
        )
        values = [
            None if rng.random() < 0.01 else v
            for v in (request_id, *fields, status, flag)
        ]
        events += [(event_id, received_at, *values)] * rng.choice([1] * 9 + [3])
    return events


def _make_user_changes(rng: random.Random, requests: Sequence[tuple]) -> list[tuple]:
    changes = []
    for change_id in range(400):
        _, user_id, _, _, timestamp, *_ = rng.choice(requests)
        state = [
            rng.choice(TIERS),
            rng.choice(COMPANIES),
            "Media",
            date(2025, 1, 1),
            "us-east",
        ]
        values = [
            user_id,
            timestamp,
            *([True] + [None] * 5 if rng.random() < 0.25 else [False, *state]),
        ]
        values = [None if rng.random() < 0.02 else value for value in values]
        changes += [(change_id, *values)] * rng.choice([1, 1, 2])
    return changes


def _make_catalog() -> list[tuple]:
    low = Decimal("0.0000002501")
    high = Decimal("0.0000012500")
    return [
        (2, "m-fast", "summit", high, high, 128, "1", Decimal("0.2"), "Fast (old)"),
        (3, "m-fast", "summit", low, high, None, " Yes\t", Decimal("0.3"), "Fast"),
        (4, "m-fast", "summit", low, low, 128, "y", Decimal("-0.1"), "Fast (planned)"),
        (5, *MODELS[1][:5], "TRUE", Decimal("0.1"), None),
        (6, "m-balanced", None, low, high, 256, "true", Decimal("0.3"), "Fast"),
        (7, "m-old", "ridge", low, high, 16, None, Decimal("0.1"), "Old"),
        (8, "m-draft", "ridge", low, None, 16, "true", Decimal("0.05"), "Draft"),
        (9, None, "ridge", low, high, 16, "true", Decimal("0.05"), "Nameless"),
        (10, "m-free", "ridge", Decimal(0), Decimal(0), 16, "true", None, "Free"),
    ]


def _make_scenarios(rng: random.Random) -> list[tuple]:
    valid_mixes = [
        [("m-free", 100)],
        [("m-premium", 100), ("m-fast", 0)],
        [("m-fast", 33), ("m-balanced", 34), ("m-fast", 33)],
        [("m-premium", 150), ("m-fast", -50)],
        [("m-premium", 5), ("m-free", 95)],
    ]
    invalid_mixes = [
        None,
        [],
        [None, ("m-fast", 100)],
        [("m-fast", None), ("m-none", 700)],
        [(None, 100)],
        [("m-fast", 99)],
        [("m-fast", INT_MAX), ("m-free", INT_MAX)],
        [("m-fast", 100), ("m-old", 0), ("m-old", 0)],
    ]
    column_values = [
        [-401, 0, 1, 20, 400, 8000, 3_200_000, INT_MAX],
        [-3, 0, 1, 30, 33, 50, 60, 101],
        [0, 1, 35, 50, 33_333, 10_000],
        [-1, 0, 50, 10_001],
        valid_mixes * 4 + invalid_mixes,
        [Decimal(text) for text in ("-5", "0", "0.05", "10", "1000", "1000.01")],
        [
            Decimal(text)
            for text in ("-0.01", "0", "0.05", "2000", "3200", "4000.01", "4002")
        ],
    ]
    return [
        (
            i,
            None,
            *(
                None if rng.random() < 0.02 else rng.choice(values)
                for values in column_values
            ),
        )
        for i in range(900)
    ]
