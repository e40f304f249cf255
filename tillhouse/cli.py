"""Command-line interface. Exits with status 1 if the warehouse fails validation and 2 on a usage error."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics_queries
from tillhouse.jobs import (
    backfill,
    deduplication,
    full_load,
    incremental,
    monthly_summary,
    publishing,
    repair,
)
from tillhouse.jobs import queries as job_queries
from tillhouse.plans import queries as modelling_queries
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.checks import all_checks_passed, quality_report
from tillhouse.reports import customers, exports, products
from tillhouse.reports import queries as report_queries
from tillhouse.schemas import ARRIVALS_SCHEMA
from tillhouse.session import build_session
from tillhouse.sources import catalog, jdbc
from tillhouse.sources.datasets import export_table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import MissingTableError, open_store
from tillhouse.streaming import csv_landing, lines, monitors, product_history
from tillhouse.streaming import queries as stream_queries
from tillhouse.streaming.runner import read_arrivals_stream
from tillhouse.warehouse import Warehouse

EXIT_FAILURE = 1

Command = Callable[[SparkSession, argparse.Namespace], int | None]

QUERIES = {
    name: query
    for module in (
        modelling_queries,
        quality_queries,
        report_queries,
        analytics_queries,
        job_queries,
        stream_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# These query parameters default to example values that do not apply to a user's data.
_EXAMPLE_PARAMS = ("as_of", "markets", "pattern", "product_id")
_PARAM_DEFAULTS = {"as_of": date.today(), "markets": None, "pattern": ""}

_STREAMS = {
    "distinct-lines": lines.start_deduplication,
    "product-history": product_history.start_product_history,
    "daily-sales": monitors.start_daily_sales,
    "feed-health": monitors.start_feed_health,
}


def _read_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return open_store(spark, options.warehouse).warehouse()


def _read_arrivals(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(options.input)


def _show_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df = export_table(result_df, options.output, "answer")
    result_df.show(truncate=False)


def _etl(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build, store and validate the warehouse from order CSV files."""
    result = full_load.run_etl(
        spark, options.input, options.warehouse, options.split_files
    )
    for table in ("load_summary", "check_results"):
        result.release.table(table).orderBy(1).show(truncate=False)
    return 0 if result.passed else EXIT_FAILURE


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and store the warehouse from a Parquet table of raw order lines."""
    release = full_load.rebuild_warehouse(
        spark.read.parquet(options.input), options.warehouse
    )
    release.table("load_summary").orderBy(1).show(truncate=False)


def _load_arrivals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load the arrivals that are not in the warehouse yet."""
    appended_df = incremental.load_arrivals(
        _read_arrivals(spark, options), options.warehouse
    )
    print(f"Appended {appended_df.count()} fact rows.")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Idempotently backfill the warehouse from a Parquet table of historical raw order lines."""
    appended_df = backfill.backfill_orders(
        spark.read.parquet(options.input), options.warehouse, archive=options.input
    )
    print(f"The archive has {appended_df.count()} fact rows.")


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a repaired copy of the warehouse to the output location."""
    release = repair.repair_warehouse(_read_warehouse(spark, options), options.output)
    release.table("fact_outcomes").groupBy("status").count().show()


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the product key of fact rows affected by backdated product versions in the arrivals."""
    changes_df = incremental.restate_facts(
        _read_arrivals(spark, options), options.warehouse
    )
    print(f"Repointed {changes_df.count()} fact rows.")


def _summarise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert arrivals into the monthly summary at the output location, creating it from the warehouse if needed."""
    monthly_summary.create_summary(_read_warehouse(spark, options), options.output)
    summary_df = monthly_summary.add_arrivals(
        _read_arrivals(spark, options), options.output
    )
    summary_df.groupBy("action").count().show()


def _deduplicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove exact duplicate order lines from the fact table."""
    print(
        f"Kept {deduplication.remove_duplicates(spark, options.warehouse).count()} fact rows."
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the five quality checks."""
    report_df = materialize(quality_report(_read_warehouse(spark, options)))
    report_df.show(truncate=False)
    return 0 if all_checks_passed(report_df) else EXIT_FAILURE


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish the warehouse to the live store at the output location if all checks and constraints pass."""
    result = publishing.publish_if_valid(
        _read_warehouse(spark, options), options.output, options.attempt
    )
    print(f"{result.failed_checks} checks and {result.failed_rules} rules failed.")
    return 0 if result.published else EXIT_FAILURE


def _reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the ten standard reports."""
    exports.export_report_pack(_read_warehouse(spark, options), options.output).show(
        truncate=False
    )


def _dashboards(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the datasets of the four dashboards."""
    warehouse = _read_warehouse(spark, options)
    exports.refresh_overview(warehouse, options.output)
    exports.refresh_products(warehouse, options.output, options.best_sellers)
    exports.refresh_customers(warehouse, options.output, options.top_customers)
    exports.refresh_history(warehouse, options.output, options.as_of)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables."""
    _show_result(
        catalog.run_sql(
            _read_warehouse(spark, options), options.statement, options.parameters
        ),
        options,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query against the tables in a data folder."""
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    example_params = {
        name
        for name in _EXAMPLE_PARAMS
        if name in parameters and parameters[name].default is not None
    }
    if missing_params := sorted(
        example_params - _PARAM_DEFAULTS.keys() - options.parameters.keys()
    ):
        raise argparse.ArgumentError(
            None, f"{options.name} needs --parameters with {', '.join(missing_params)}."
        )
    defaults = {
        name: value for name, value in _PARAM_DEFAULTS.items() if name in example_params
    }
    _show_result(query(spark, options.data, **defaults | options.parameters), options)


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the warehouse tables in a relational database over JDBC."""
    database = jdbc.Database(**json.loads(options.database.read_text()))
    jdbc.deliver(_read_warehouse(spark, options), database)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream order CSV files from a landing folder into a typed table."""
    ingest_args = options.input, options.output, options.every
    csv_landing.start_csv_ingest(
        spark, *ingest_args, split_files=options.split_files
    ).awaitTermination()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query that updates a table from a folder of arrivals."""
    _STREAMS[options.table](
        read_arrivals_stream(spark, options.input), options.output, options.every
    ).awaitTermination()


def _stream_keys(spark: SparkSession, options: argparse.Namespace) -> None:
    """Enrich a stream of arrivals with the warehouse's customer and product keys."""
    arrivals = read_arrivals_stream(spark, options.input)
    lines.start_key_lookup(
        arrivals, _read_warehouse(spark, options), options.output, options.every
    ).awaitTermination()


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data folders that the store's latest release no longer references."""
    for folder in open_store(spark, options.warehouse).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Load, check and report on the order warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in path_options:
            command_parser.add_argument(f"--{option}", required=True, metavar="PATH")
        return command_parser

    etl = add_command("etl", _etl, "input", "warehouse")
    add_command("rebuild", _rebuild, "input", "warehouse")
    add_command("load-arrivals", _load_arrivals, "input", "warehouse")
    add_command("backfill", _backfill, "input", "warehouse")
    add_command("repair", _repair, "warehouse", "output")
    add_command("restate", _restate, "input", "warehouse")
    add_command("summarise", _summarise, "input", "warehouse", "output")
    add_command("deduplicate", _deduplicate, "warehouse")
    add_command("check", _check, "warehouse")
    add_command("unused", _unused, "warehouse")
    add_command("reports", _reports, "warehouse", "output")

    publish = add_command("publish", _publish, "warehouse", "output")
    publish.add_argument(
        "--attempt", required=True, help="the name to save this attempt's results under"
    )

    dashboards = add_command("dashboards", _dashboards, "warehouse", "output")
    dashboards.add_argument(
        "--best-sellers",
        type=int,
        default=products.DEFAULT_BEST_SELLERS,
        help="10 to 30",
    )
    dashboards.add_argument(
        "--top-customers",
        type=int,
        default=customers.DEFAULT_TOP_CUSTOMERS,
        help="10 to 40",
    )
    dashboards.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day open versions run to; today by default",
    )

    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("statement", help="SQL with :name for each parameter")
    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:30}{function.__doc__}" for name, function in QUERIES.items()
    )
    for query_parser in (sql, query):
        query_parser.add_argument(
            "--parameters",
            type=json.loads,
            default={},
            help="parameter values, as a JSON object",
        )
        query_parser.add_argument(
            "--output",
            metavar="PATH",
            help="where to write the whole answer; only its start is shown",
        )

    deliver = add_command("deliver", _deliver, "warehouse")
    deliver.add_argument(
        "--database",
        type=Path,
        required=True,
        help="a JSON file with the url and properties",
    )

    stream = add_command("stream", _stream, "input", "output")
    stream.add_argument("table", choices=_STREAMS)
    stream_keys = add_command(
        "stream-keys", _stream_keys, "input", "warehouse", "output"
    )
    watch = add_command("watch", _watch, "input", "output")
    for ingest_parser in (etl, watch):
        ingest_parser.add_argument(
            "--split-files",
            action="store_true",
            help="no quoted field holds a line break",
        )
    for stream_parser in (stream, stream_keys, watch):
        stream_parser.add_argument(
            "--every",
            help="an interval such as '1 minute'; without it, stop once caught up",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except (MissingTableError, argparse.ArgumentError) as error:
        parser.error(str(error))
