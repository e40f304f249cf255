"""A summary table of sales by month and market, updated incrementally without rescanning the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, month, when, year
from pyspark.sql.types import LongType

from tillhouse.functions.measures import sum_money_columns
from tillhouse.jobs.incremental import unseen_arrivals
from tillhouse.operators.layout import empty_table, union_with_source
from tillhouse.plans.feed import loadable_lines
from tillhouse.plans.star import lines_with_attributes
from tillhouse.schemas import build_schema
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import open_store
from tillhouse.warehouse import Warehouse

_GROUP_COLUMNS = ("year", "month", "market")


def _build_aggregations(line_count: Column) -> list[Column]:
    return [line_count.alias("lines"), *sum_money_columns("sales", "profit")]


def create_summary(warehouse: Warehouse, location: str) -> None:
    """Create the initial `monthly_summary` from the fact table, unless it already exists in the store."""
    release = open_store(warehouse.fact_orders.sparkSession, location)
    if "monthly_summary" not in release.tables:
        summary_df = (
            lines_with_attributes(warehouse, *_GROUP_COLUMNS)
            .groupBy(*_GROUP_COLUMNS)
            .agg(*_build_aggregations(count("*")))
        )
        processed_ids_df = empty_table(
            release.spark, build_schema(arrival_id=LongType())
        )
        release.publish(
            replace={
                "monthly_summary": summary_df,
                "summarised_arrivals": processed_ids_df,
            }
        )


@scratch_scope()
def add_arrivals(arrivals: DataFrame, location: str) -> DataFrame:
    """Upsert unprocessed arrivals into the summary, grouped by the order month and market on each arrival.

    Returns the full summary with an `action` for each group: `inserted`, `updated` or `unchanged`.
    """
    release = open_store(arrivals.sparkSession, location)
    new_lines_df = materialize(
        loadable_lines(
            unseen_arrivals(arrivals, release.table("summarised_arrivals"))
        ).select(
            "arrival_id",
            year("order_date").cast("smallint").alias("year"),
            month("order_date").cast("smallint").alias("month"),
            "market",
            "sales",
            "profit",
        )
    )
    # Label each source with the action that applies when a group appears only in that source.
    sources = {
        "unchanged": release.table("monthly_summary"),
        "inserted": new_lines_df.groupBy(*_GROUP_COLUMNS).agg(
            *_build_aggregations(count("*"))
        ),
    }
    action = when(count("*") > 1, "updated").otherwise(F.min("action")).alias("action")
    summary_df = materialize(
        union_with_source(sources, "action")
        .groupBy(*_GROUP_COLUMNS)
        .agg(*_build_aggregations(F.sum("lines")), action)
    )
    tables = {
        "monthly_summary": summary_df.drop("action"),
        "last_summary_update": summary_df,
    }
    return release.publish(
        replace=tables, append={"summarised_arrivals": new_lines_df}
    ).table("last_summary_update")
