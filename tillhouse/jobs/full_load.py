"""Full load of the warehouse from the complete order history.

The dimensions are built before the fact table that references them, then all four tables are replaced
atomically. An interrupted job leaves the warehouse consistent, and a rerun produces the same tables.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from tillhouse.plans.facts import build_warehouse
from tillhouse.plans.feed import rejected_lines, parse_lines
from tillhouse.quality.audits import count_stored_matches, count_unparsed_values
from tillhouse.quality.checks import quality_report
from tillhouse.quality.profiles import table_sizes
from tillhouse.schemas import DATE_COLUMNS, FEED_COLUMNS, WAREHOUSE_SCHEMAS
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_files import read_csv_files
from tillhouse.sources.datasets import export_table
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Release, open_store
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlResult:
    """The release published by `run_etl` and whether it passed all quality checks."""

    release: Release
    passed: bool


@scratch_scope()
def ingest_csv(
    spark: SparkSession, source: str, output: str, split_files: bool = False
) -> DataFrame:
    """Ingest a folder of order CSV files into a typed table and log the number of null dates."""
    lines_df = export_table(
        parse_lines(read_csv_files(spark, source, split_files=split_files)),
        output,
        "order_lines",
    )
    row_count, *parsed_counts = lines_df.agg(
        count("*"), *map(count, DATE_COLUMNS)
    ).first()
    log.info("Read %d order lines", row_count)
    for column, parsed_count in zip(DATE_COLUMNS, parsed_counts):
        _log_warning(f"unparsed_{column}", row_count - parsed_count)
    return lines_df


@scratch_scope()
def rebuild_warehouse(raw: DataFrame, location: str) -> Release:
    """Overwrite the store with a warehouse built from the raw feed, plus its `quarantine` and `load_summary`."""
    release, loadable_count = _load_and_publish(raw, location)
    return release.publish(
        replace={
            "load_summary": _build_load_summary(
                loadable_count, len(raw.columns), release
            )
        }
    )


@scratch_scope()
def run_etl(
    spark: SparkSession, source: str, location: str, split_files: bool = False
) -> EtlResult:
    """Load order CSV files into a stored star schema and run the quality checks.

    Writes the same tables as `rebuild_warehouse`, plus `check_results` and `load_warnings`. A failed check
    does not roll back the load; use `tillhouse.jobs.publishing` to reject invalid loads.
    """
    # The build scans the feed several times for different columns, so materialize it to map the CSV fields only once.
    raw = materialize(read_csv_files(spark, source, split_files=split_files))
    loaded_release, loadable_count = _load_and_publish(raw, location)
    warehouse = loaded_release.warehouse()
    summary_df, warnings_df, checks_df = run_in_parallel(
        spark,
        lambda: _build_load_summary(loadable_count, len(FEED_COLUMNS), loaded_release),
        lambda: _build_load_warnings(raw, warehouse),
        lambda: quality_report(warehouse),
    )
    release = loaded_release.publish(
        replace={
            "load_summary": summary_df,
            "load_warnings": warnings_df,
            "check_results": checks_df,
        }
    )
    for warning, line_count in release.table("load_warnings").collect():
        _log_warning(warning, line_count)
    failures = release.table("check_results").filter(col("violations") > 0).collect()
    for failure in failures:
        log.error(
            "Check failed with %d violations: %s",
            failure.violations,
            failure.check_name,
        )
    return EtlResult(release, passed=not failures)


def _load_and_publish(raw: DataFrame, location: str) -> tuple[Release, int]:
    """Publish the warehouse and quarantine tables, and return the release and the number of loadable feed lines."""
    release = open_store(raw.sparkSession, location).define(WAREHOUSE_SCHEMAS)
    warehouse, loadable_count = build_warehouse(raw)
    tables = {**warehouse.tables(), "quarantine": rejected_lines(raw)}
    return release.publish(replace=tables, keep_others=False), loadable_count


def _build_load_summary(
    loadable_count: int, column_count: int, release: Release
) -> DataFrame:
    rejected_count = count("*")
    counts_df = release.table("quarantine").agg(
        (rejected_count + loadable_count).alias("feed_rows"),
        lit(column_count).alias("feed_columns"),
        rejected_count.alias("quarantined_rows"),
    )
    return counts_df.unpivot([], counts_df.columns, "metric", "value").unionByName(
        table_sizes(release.warehouse())
    )


def _build_load_warnings(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    date_warnings_df = count_unparsed_values(raw, DATE_COLUMNS).select(
        concat(lit("unparsed_"), "column_name").alias("warning"),
        col("unparsed").alias("lines"),
    )
    version_counts_df = count_stored_matches(warehouse).select(
        col("expired").alias("expired_product_version"),
        col("unmatched").alias("no_product_version"),
    )
    return date_warnings_df.unionByName(
        version_counts_df.unpivot([], version_counts_df.columns, "warning", "lines")
    )


def _log_warning(warning: str, line_count: int) -> None:
    if line_count:
        log.warning("%s: %d lines", warning, line_count)
