"""Remove exact duplicate order lines from a stored fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import BUSINESS_COLUMNS, FACT_ORDERS_SCHEMA
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import open_store

_REMOVED_LINES_SCHEMA = StructType(
    [*FACT_ORDERS_SCHEMA, StructField("kept_fact_key", LongType())]
)


def deduplicate_fact_rows(fact_df: DataFrame) -> DataFrame:
    """Deduplicate on the business columns, keeping the lowest `fact_key` and adding the row count as `copies`."""
    deduped_df = fact_df.groupBy(*BUSINESS_COLUMNS).agg(
        F.min("fact_key").alias("fact_key"), count("*").alias("copies")
    )
    return deduped_df.select(*FACT_ORDERS_SCHEMA.names, "copies")


@scratch_scope()
def remove_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the stored fact table and return the remaining rows, as defined by `deduplicate_fact_rows`.

    Keys are not renumbered. Duplicates are appended to `removed_lines`, with the retained row's key in `kept_fact_key`.
    """
    release = open_store(spark, location).define(
        {"removed_lines": _REMOVED_LINES_SCHEMA}
    )
    fact_df = release.table("fact_orders")
    duplicate_groups_df = materialize(
        deduplicate_fact_rows(fact_df).filter(col("copies") > 1)
    )
    # As long as there are few duplicates, the fact table is rewritten without a shuffle and stays in date order.
    lookup_df = duplicate_groups_df.select(
        *BUSINESS_COLUMNS, col("fact_key").alias("kept_fact_key")
    )
    joined_df = lookup_join(
        fact_df,
        lookup_df,
        BUSINESS_COLUMNS,
        "left",
        null_safe=True,
        row_id=["fact_key"],
    )
    is_retained = col("fact_key") == coalesce("kept_fact_key", "fact_key")
    deduped_df = joined_df.filter(is_retained)
    duplicates_df = joined_df.filter(~is_retained)
    new_release = release.publish(
        replace={"fact_orders": deduped_df}, append={"removed_lines": duplicates_df}
    )
    copy_counts = new_release.written_since(release, "removed_lines").groupBy(
        col("kept_fact_key").alias("fact_key")
    )
    copy_counts = copy_counts.agg((count("*") + 1).alias("copies"))
    return (
        new_release.table("fact_orders")
        .join(copy_counts, "fact_key", "left")
        .fillna({"copies": 1})
    )
