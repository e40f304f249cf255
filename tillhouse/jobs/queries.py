"""Entry points that run the load jobs against the tables in a data folder.

The folder is never modified. Each job writes to the store at `location`, which defaults to a scratch folder.
Jobs that need an existing warehouse bootstrap the store from the one in the data folder.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import deduplication, full_load, monthly_summary, repair
from tillhouse.sources import catalog, datasets
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.store import open_store


def _bootstrap_store(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> str:
    """Initialise the store from the warehouse in `data_dir`, unless it already has one, and return its location."""
    paths = {
        table: datasets.table_path(data_dir, name)
        for table, name in datasets.STORED_TABLES.items()
    }
    return (
        open_store(spark, location or create_scratch_folder(spark))
        .adopt(paths)
        .location
    )


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the order feed and return the load summary."""
    raw = datasets.order_feed(spark, data_dir)
    return full_load.rebuild_warehouse(
        raw, location or create_scratch_folder(spark)
    ).table("load_summary")


def repair_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a repaired copy of the staged warehouse and return the outcome of each staged fact row."""
    staged = datasets.read_staged_warehouse(spark, data_dir)
    return repair.repair_warehouse(
        staged, location or create_scratch_folder(spark)
    ).table("fact_outcomes")


def upsert_monthly_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert arrivals into the monthly summary and return it, creating it from the fact table if needed."""
    location = location or create_scratch_folder(spark)
    monthly_summary.create_summary(
        datasets.read_stored_warehouse(spark, data_dir), location
    )
    return monthly_summary.add_arrivals(
        datasets.read_feed_arrivals(spark, data_dir), location
    )


def remove_duplicate_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the fact table and return the remaining rows with their original number of copies."""
    return deduplication.remove_duplicates(
        spark, _bootstrap_store(spark, data_dir, location)
    )
