"""The command line: ``python -m meterhouse <command>``."""

import argparse
import sys
from collections.abc import Callable, Sequence
from itertools import filterfalse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import MeterhouseError
from meterhouse.forecasting.assumptions import DEFAULT_OUTLOOK, Outlook
from meterhouse.functions.randomness import DEFAULT_SEED
from meterhouse.ingest.catalog import read_catalog
from meterhouse.ingest.records import constraint_violations
from meterhouse.marts.mart import read_star_mart
from meterhouse.plans import build, end_to_end, export, forecast, load, merge, pricing
from meterhouse.quality.headers import header_drift
from meterhouse.queries import AREAS, all_queries, get_area_queries
from meterhouse.session import get_session
from meterhouse.sources.deliveries import (
    is_readable,
    list_landed_files,
    read_delivery,
    read_line_stream,
)
from meterhouse.sources.schemas import FORECAST_SCENARIOS, REQUEST_EVENTS, USER_CHANGES
from meterhouse.sources.scratch import inline_or_materialize
from meterhouse.sources.tables import RawTables, literal_table
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import alerts, ingest, usage
from meterhouse.streaming.feed import read_feed
from meterhouse.streaming.sink import WarehouseSink
from meterhouse.synthetic.generate import generate_tables

EXIT_CHECKS_FAILED = 1
EXIT_REFUSED = 2

_FEED_JOBS: dict[str, Callable[[DataFrame, WarehouseSink, RawTables], None]] = {
    "facts": ingest.ingest_facts,
    "hourly-usage": lambda feed, sink, raw: usage.hourly_model_usage(
        feed, sink, raw.models
    ),
    "sessions": lambda feed, sink, raw: usage.user_sessions(feed, sink),
    "baselines": lambda feed, sink, raw: usage.industry_baselines(
        feed, sink, raw.users
    ),
    "error-alerts": lambda feed, sink, raw: alerts.error_rate_alerts(feed, sink),
    "rate-alerts": lambda feed, sink, raw: alerts.rate_limit_alerts(
        feed, sink, raw.users
    ),
    "spend-alerts": lambda feed, sink, raw: alerts.spend_alerts(feed, sink, raw.models),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for area in AREAS:
            print(f"\n{area}")
            for name, query in get_area_queries(area).items():
                print(f"  {name:<28}{query.__doc__}")
        return 0
    try:
        return (
            args.run(SparkSession.getActiveSession() or get_session(args.master), args)
            or 0
        )
    except (MeterhouseError, AnalysisException) as error:
        print(f"meterhouse: {error}", file=sys.stderr)
        return EXIT_REFUSED


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.warehouse:
        result = Warehouse(spark, args.warehouse).replace(args.name, result)
    _show(result, args)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a synthetic CSV delivery, and print its folder."""
    catalog = read_catalog(spark, args.catalog)
    raw = generate_tables(catalog, args.requests, args.users, args.days, seed=args.seed)
    print(export.export_snapshot(spark, raw, args.output))


def _inspect(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show a delivery's drifted headers and broken load rules, without loading it."""
    lines = read_delivery(spark, args.delivery)
    findings = [
        inline_or_materialize(check(lines))
        for check in (header_drift, constraint_violations)
    ]
    for found in findings:
        _show(found, args)
    return 0 if all(found.isEmpty() for found in findings) else EXIT_CHECKS_FAILED


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace the raw tables from a CSV delivery, refusing any file that has a bad line."""
    report = load.load_files_atomically(Warehouse(spark, args.warehouse), args.delivery)
    _show(report.orderBy("loaded", "file_name"), args)
    return 0 if report.filter("not loaded").isEmpty() else EXIT_CHECKS_FAILED


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build both marts, and publish them if every data check passes."""
    warehouse = Warehouse(spark, args.warehouse)
    outcome = build.build_and_validate(
        warehouse, _read_raw_tables(warehouse, args), gate=not args.force
    )
    _show(outcome.report.filter("not passed"), args)
    _show(warehouse.read(build.QUALITY_OFFENDERS), args)
    return 0 if outcome.passed else EXIT_CHECKS_FAILED


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery line by line, build and check the marts, and answer the cost questions."""
    _show(end_to_end.run_warehouse(spark, args.delivery, args.warehouse), args)


def _costs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the three cost questions from the published marts."""
    _show(end_to_end.build_cost_breakdowns(Warehouse(spark, args.warehouse)), args)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply account changes and gateway events to both published marts."""
    feeds = [
        (
            spec.enforce(spark.read.parquet(path))
            if path
            else literal_table(spark, [], spec.schema)
        )
        for spec, path in (
            (USER_CHANGES, args.user_changes),
            (REQUEST_EVENTS, args.events),
        )
    ]
    merge.refresh_marts(Warehouse(spark, args.warehouse), *feeds)


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bill both published marts again under an edited catalog, and sum up the adjustments."""
    warehouse = Warehouse(spark, args.warehouse)
    catalog = read_catalog(spark, args.catalog)
    adjustments = pricing.restate_prices(
        warehouse, _read_raw_tables(warehouse, args), catalog
    )
    _show(adjustments.groupBy("model_id", "reason").sum("adjustment_usd"), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the small files that merges and streams have added into their tables."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables:
        warehouse.compact(table)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Project saved scenarios or, without any, the usage in the published star mart."""
    warehouse = Warehouse(spark, args.warehouse)
    outlook = Outlook(months=args.months)
    catalog = read_catalog(spark, args.catalog)
    if args.scenarios:
        saved = FORECAST_SCENARIOS.enforce(spark.read.parquet(args.scenarios))
        _show(
            forecast.publish_scenario_forecast(warehouse, saved, catalog, outlook), args
        )
    elif args.presets:
        _show(
            forecast.forecast_standard_scenarios(
                read_star_mart(warehouse), catalog, outlook
            ),
            args,
        )
    else:
        _show(
            forecast.forecast_from_telemetry(
                read_star_mart(warehouse), catalog, outlook
            ),
            args,
        )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the raw tables as CSV, and print the folder."""
    raw = _read_raw_tables(Warehouse(spark, args.warehouse), args)
    print(export.export_snapshot(spark, raw, args.output))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on a folder in which files land."""
    sink = WarehouseSink(Warehouse(spark, args.warehouse), args.interval)
    if args.job == "csv":
        for name in filterfalse(is_readable, list_landed_files(spark, args.source)):
            print(f"meterhouse: {name} is not read under this name", file=sys.stderr)
        ingest.load_request_files(
            read_line_stream(spark, args.source, args.files_per_batch), sink
        )
    else:
        events = read_feed(spark, args.source, args.files_per_batch)
        _FEED_JOBS[args.job](events, sink, _read_raw_tables(sink.warehouse, args))
    sink.wait()


def _read_raw_tables(warehouse: Warehouse, args: argparse.Namespace) -> RawTables:
    if args.data:
        return RawTables.read_as_stored(warehouse.spark, args.data)
    return load.read_published_raw_tables(warehouse)


def _show(rows: DataFrame, args: argparse.Namespace) -> None:
    rows.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterhouse", description="LLM API telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has said so"
    )
    parser.add_argument(
        "--show", type=int, default=40, help="how many result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Describe the ready-made queries.")
    paths = {
        "data": "folder of <table>.parquet inputs",
        "delivery": "folder with <table>.csv or <table>/*.csv for each raw table",
        "warehouse": "folder of published tables",
        "catalog": "pricing catalog, as CSV or Parquet",
        "output": "folder under which CSV files are written",
        "source": "folder to watch",
        "events": "Parquet table of gateway events",
        "user-changes": "Parquet table of account changes",
        "scenarios": "Parquet table of saved scenarios",
    }

    def command(
        run: Callable, needs: str, accepts: str = ""
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in [*needs.split(), *accepts.split()]:
            options.add_argument(
                f"--{name}", required=name in needs.split(), help=paths[name]
            )
        return options

    query = command(_query, needs="data", accepts="warehouse")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )

    generate = command(_generate, needs="catalog output")
    generate.add_argument("--requests", type=int, default=500_000)
    generate.add_argument("--users", type=int, default=5_000)
    generate.add_argument("--days", type=int, default=90)
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command(_inspect, needs="delivery")
    command(_load, needs="delivery warehouse")
    marts = command(_build, needs="warehouse", accepts="data")
    marts.add_argument(
        "--force", action="store_true", help="publish even if checks fail"
    )
    command(_run, needs="delivery warehouse")
    command(_costs, needs="warehouse")
    command(_merge, needs="warehouse", accepts="events user-changes")
    command(_restate, needs="warehouse catalog", accepts="data")
    command(_compact, needs="warehouse")
    projection = command(_forecast, needs="warehouse catalog", accepts="scenarios")
    projection.add_argument(
        "--presets", action="store_true", help="add the standard scenarios"
    )
    projection.add_argument("--months", type=int, default=DEFAULT_OUTLOOK.months)
    command(_export, needs="warehouse output", accepts="data")

    stream = command(_stream, needs="source warehouse", accepts="data")
    stream.add_argument("job", choices=["csv", *_FEED_JOBS])
    stream.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    return parser
