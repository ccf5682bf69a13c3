"""Test CSV ingestion, exports and catalog loading using files on disk."""

from decimal import Decimal
from pathlib import Path

import pytest

from meterhouse import plain_sql
from meterhouse.errors import CatalogError, IntegrityError, SettingsError
from meterhouse.ingest import catalog, records
from meterhouse.plans import export, load, pricing
from meterhouse.session import overriding
from meterhouse.sources.deliveries import read_delivery
from meterhouse.sources.schemas import (
    API_MODELS,
    API_REQUESTS,
    RAW_TABLES,
    REQUEST_EVENTS,
)
from meterhouse.sources.tables import RawTables, literal_table, read_table
from tests.compare import assert_same_table, sorted_rows, run_sql
from tests.datasets import (
    malformed_files,
    clean_tables,
    request_line,
    file_name_edge_cases,
    write_files,
    write_tables,
)

# Synthetic malformed and edge-case fields: (column, raw text, expected value or parse error).
FIELD_CASES = [
    ("user_id", '" a,""b"" "', ' a,"b" '),
    ("user_id", "NULL", "NULL"),
    ("user_id", "🚀" * 20, "🚀" * 20),
    ("user_id", "x" * 21, "user_id:too_long"),
    ("user_id", '""', "user_id:not_null"),
    ("user_id", '"open', "*:malformed"),
    ("user_id", 'mid"quote', "*:malformed"),
    ("tokens_input", " +007 ", 7),
    ("tokens_input", "7.0", "tokens_input:bad_type"),
    ("tokens_input", "2147483648", "tokens_input:bad_type"),
    ("cost_usd", "-2.5e-6", Decimal("-0.000003")),
    ("cost_usd", "1e-99999999", Decimal(0)),
    ("cost_usd", "0e999", Decimal(0)),
    ("cost_usd", "0." + "3" * 80, Decimal("0.333333")),
    ("cost_usd", "1e99999999999", "cost_usd:bad_type"),
    ("cost_usd", "999999.9999995", "cost_usd:bad_type"),
    ("request_timestamp", "2026-02-30 00:00:00", "request_timestamp:bad_type"),
    ("request_timestamp", "2026-02-01 00:00:00Z", "request_timestamp:bad_type"),
    ("safety_flag", " yEs", True),
    ("safety_flag", "on", "safety_flag:bad_type"),
]


def test_fields_are_parsed_strictly(spark):
    lines = [(request_line(**{column: text}),) for column, text, _ in FIELD_CASES]
    parsed_df = records.parse_lines(
        literal_table(spark, lines, "line_text string"), API_REQUESTS
    )
    actual = [
        row.faults or row[column]
        for row, (column, *_) in zip(parsed_df.collect(), FIELD_CASES)
    ]
    assert actual == [expected for *_, expected in FIELD_CASES]


def test_directory_load_matches_sql_load_of_archived_lines(
    spark, warehouse, tmp_path, awkward_dir
):
    delivery = write_files(tmp_path / "in", malformed_files())
    report_df = load.load_files_atomically(warehouse, delivery)

    assert_same_table(
        report_df, run_sql(plain_sql.load_statement("raw_load"), awkward_dir)
    )
    assert sorted_rows(warehouse.read("api_requests").select("request_id")) == [
        ("own",),
        ("shared",),
    ]
    n_rejected = sum(row.n_invalid + row.n_repeated_keys for row in report_df.collect())
    assert warehouse.read(load.REFUSED_LINES).count() == n_rejected
    assert not any(spec.drift(warehouse.read(spec.name).schema) for spec in RAW_TABLES)


def test_every_file_is_loaded_or_reported(warehouse, tmp_path):
    write_files(tmp_path / "in" / "api_requests", file_name_edge_cases())
    delivery = write_files(
        tmp_path / "in", {"Endpoints.CSV": ["header", "/a,v1,f"], "note.md": []}
    )
    skipped = [f"api_requests/{name}" for name in ("_c.csv", "a.csv.tmp", "d.csv.bak")]
    loaded = [
        "Endpoints.CSV",
        *(f"api_requests/{name}" for name in ("B.CSV", "a.csv", "e.csv.gz")),
    ]

    report = load.load_files_atomically(warehouse, delivery).collect()
    expected = dict.fromkeys(loaded, (True, 1)) | dict.fromkeys(skipped, (False, 0))
    expected["api_requests/z.csv"] = (True, 0)
    assert {row.file_name: (row.loaded, row.n_loaded) for row in report} == expected

    load.load_valid_lines(warehouse, delivery, [API_REQUESTS])
    assert warehouse.read("api_requests").count() == 3
    for table in (load.REFUSED_LINES, "api_requests_quarantine"):
        rejected_df = warehouse.read(table).select("file_name", "reason")
        assert sorted_rows(rejected_df) == [
            (name, load.UNREAD_FILE) for name in skipped
        ]


def test_read_delivery_returns_numbered_lines(spark, tmp_path, awkward_dir):
    lines_df = read_delivery(spark, write_files(tmp_path, malformed_files()))
    expected = run_sql(
        "FROM landing_lines WHERE target_table <> 'invoices'", awkward_dir
    )
    assert_same_table(lines_df, expected)


def test_line_numbers_are_preserved_across_file_splits(
    spark, warehouse, tmp_path, awkward_dir
):
    delivery = write_files(tmp_path / "in", malformed_files(), ending="\r\n")
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        load.load_valid_lines(warehouse, delivery, [API_REQUESTS])

    expected = run_sql(plain_sql.load_statement("request_csv_typed"), awkward_dir)
    assert_same_table(warehouse.read("api_requests"), expected)
    rejected_sql = (
        "SELECT file_name, line_no, is_valid FROM (${request_lines}) WHERE NOT is_first"
    )
    quarantine_df = warehouse.read("api_requests_quarantine")
    assert_same_table(
        quarantine_df.selectExpr(
            "file_name", "line_no", "reason = 'repeated_key' AS is_valid"
        ),
        run_sql(plain_sql.expand_placeholders(rejected_sql), awkward_dir),
    )


def test_line_with_invalid_encoding_is_quarantined(warehouse, tmp_path):
    (delivery := tmp_path / "in").mkdir()
    # Synthetic file, deliberately encoded as Latin-1 instead of UTF-8.
    lines = ["header", request_line(request_id="é"), request_line(request_id="e")]
    (delivery / "api_requests.csv").write_text("\n".join(lines), encoding="latin-1")
    load.load_valid_lines(warehouse, str(delivery), [API_REQUESTS])
    quarantine_df = warehouse.read("api_requests_quarantine").select(
        "line_no", "reason"
    )
    assert sorted_rows(quarantine_df) == [(2, "*:malformed")]


def test_load_overwrites_all_tables_atomically(warehouse, tmp_path, monkeypatch):
    def get_row_counts() -> tuple[int, int]:
        return (
            warehouse.read("api_requests").count(),
            warehouse.read("api_endpoints").count(),
        )

    first = write_files(
        tmp_path / "first", {"api_requests.csv.gz": ["header", request_line()]}
    )
    second = write_files(
        tmp_path / "second", {"endpoints.csv": ["header", "/a,v1,f", "/b,v1,t"]}
    )
    load.load_files_atomically(warehouse, first)
    with monkeypatch.context() as patch, pytest.raises(
        IntegrityError, match="off by -1"
    ):
        original_fn = records.accepted_rows
        patch.setattr(
            records, "accepted_rows", lambda *args: original_fn(*args).limit(1)
        )
        load.load_files_atomically(warehouse, second)
    assert get_row_counts() == (1, 0)

    load.load_files_atomically(warehouse, second)
    assert get_row_counts() == (0, 2)


@pytest.mark.parametrize("delivery", ["missing", "."])
def test_invalid_paths_are_rejected_before_any_write(warehouse, tmp_path, delivery):
    with pytest.raises(SettingsError):
        load.load_valid_lines(warehouse, str(tmp_path / delivery))
    assert not Path(warehouse.root).exists()


def test_export_round_trips_and_overwrites_previous_snapshot(
    spark, tmp_path, awkward_dir
):
    output_dir = str(tmp_path / "exports")
    for data_dir in (write_tables(tmp_path / "clean", clean_tables()), awkward_dir):
        raw = RawTables.read(spark, data_dir)
        export.export_snapshot(spark, raw, output_dir)
        for spec in RAW_TABLES:
            assert_same_table(
                export.read_export(spark, output_dir).open(spec), raw.open(spec)
            )


def test_catalog_keeps_latest_active_entry_and_rejects_invalid_input(spark, tmp_path):
    lines = [
        "model_id,model_family,cost_per_input_token,cost_per_output_token,is_active,display_label",
        "a,x,1e-6,2e-6,True,First",
        'a,x,3e-6,4e-6,\tYES ,"Second, ""new"""',
        "a,x,5e-6,6e-6,FALSE,Third",
        "b,x,soon,2e-6,true,Unpriced",
    ]
    write_files(tmp_path, {"catalog.csv": lines})
    catalog_df = catalog.read_catalog(spark, str(tmp_path / "catalog.csv"))
    active_df = catalog.require_active_models(catalog_df)
    assert sorted_rows(active_df) == [
        ("a", "x", Decimal("3e-6"), Decimal("4e-6"), 'Second, "new"')
    ]

    with pytest.raises(CatalogError, match="no active model"):
        catalog.require_active_models(catalog_df.filter("line_no > 3"))
    with pytest.raises(CatalogError, match="lacks display_label, is_active"):
        catalog.require_active_models(catalog_df.drop("is_active", "display_label"))
    with pytest.raises(CatalogError, match="no pricing catalog"):
        catalog.read_catalog(spark, str(tmp_path / "other.csv"))


def test_catalog_lines_excluded_from_price_list_are_reported(
    spark, warehouse, awkward_dir
):
    pricing.publish_price_list(
        warehouse, catalog.read_catalog_from_dir(spark, awkward_dir)
    )
    assert sorted_rows(warehouse.read("unlisted_catalog_lines").drop("model_id")) == [
        (2, "superseded"),
        (3, "missing_context_window_k"),
        (6, "missing_model_family"),
        (8, "missing_cost_per_output_token"),
        (9, "missing_model_id"),
    ]


def test_every_event_is_priced_or_quarantined(spark, warehouse, awkward_dir):
    events_df = read_table(spark, awkward_dir, REQUEST_EVENTS)
    models_df = read_table(spark, awkward_dir, API_MODELS)
    priced_df = pricing.publish_priced_events(warehouse, events_df, models_df)
    unpriced_df = warehouse.read("unpriced_events")

    output_ids_df = priced_df.select("event_id").union(unpriced_df.select("event_id"))
    assert_same_table(output_ids_df, events_df.select("event_id").distinct())
    missing_reasons = {
        f"missing_{name}" for name in ("model_id", "tokens_input", "tokens_output")
    }
    assert {row.reason for row in unpriced_df.collect()} == {
        "unknown_model",
        *missing_reasons,
    }
