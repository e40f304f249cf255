"""Global row numbering and running totals that avoid shuffling all rows into a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillhouse.sources.scratch import materialize

_RUNNING_TOTAL_BLOCK = 1_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    key_column: str,
    after: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Prepend `key_column` with consecutive row numbers starting at `after + 1`, ordered by `order_by`.

    Rows are range-partitioned, sorted and materialized with their position in the partition. Each key is that
    position plus the row count of all preceding partitions. Materializing is required because range boundaries
    are sampled and could change on recomputation. Only one summary row per partition is collected to the driver.

    Ties are distributed by source partition ID, which prevents skew from large groups of equal rows and keeps
    partition assignment deterministic on task retries. Set `partitions` explicitly if such groups are possible:
    otherwise Spark coalesces partitions by compressed size, and equal rows compress to almost nothing.
    """
    partition_args = [partitions] if partitions else []
    partitioned_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        # Range sampling recomputes the preceding stage. Rebalancing reduces that stage to a shuffle read.
        .hint("rebalance", "_origin")
        .repartitionByRange(*partition_args, *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_at"),
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(count("*"), F.min("_at")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_key = after + 1
    for partition_id, row_count, first_position in partition_stats:
        offsets[partition_id] = next_key - first_position
        next_key += row_count
    # JSON passes thousands of offsets to Spark in one call, and the parsed array is constant-folded.
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_range")]
    return partitioned_df.select((col("_at") + offset).alias(key_column), *df.columns)


def number_in_buckets(
    df: DataFrame,
    sizes_df: DataFrame,
    order_by: Sequence[str],
    key_column: str,
    partitions: int,
    after: int = 0,
) -> DataFrame:
    """Number rows in ordered buckets of known size, like `number_rows` but with one shuffle and no materialization.

    `sizes_df` holds the bucket columns, in sort order, and each bucket's row `count`. It is broadcast, so the caller
    must bound the number of buckets. Each of the `partitions` receives a contiguous range of whole buckets.
    """
    bucket_columns = sizes_df.drop("count").columns
    offset = F.sum("count").over(Window.orderBy(*bucket_columns)) - col("count")
    fraction = offset / F.sum("count").over(Window.partitionBy())
    offsets_df = sizes_df.select(
        *bucket_columns,
        offset.alias("_before"),
        (fraction * partitions).cast("int").alias("_range"),
    )
    partitioned_df = df.join(broadcast(offsets_df), bucket_columns).repartitionById(
        partitions, "_range"
    )
    position = row_number().over(
        Window.partitionBy("_range", "_before").orderBy(*order_by)
    )
    return partitioned_df.select(
        (col("_before") + position + after).alias(key_column), "*"
    ).drop("_before", "_range")


def get_max_key(df: DataFrame, key_column: str) -> int:
    """Return the maximum key, or 0 if the table is empty."""
    return df.agg(F.max(key_column)).first()[0] or 0


def with_running_total(
    df: DataFrame,
    position_column: str,
    value_column: str,
    block_rows: int = _RUNNING_TOTAL_BLOCK,
) -> DataFrame:
    """Add the cumulative sum of `value_column` as `running_total` and its overall sum as `grand_total`.

    `position_column` must hold consecutive row numbers, as from `number_rows`, and `value_column` must be non-null.
    Blocks of `block_rows` rows are summed in parallel; only the block totals go through a single-partition window.
    """
    blocks_df = df.withColumn("_block", floor(col(position_column) / block_rows))
    block_totals_df = blocks_df.groupBy("_block").agg(
        F.sum(value_column).alias("total")
    )
    offsets_df = block_totals_df.select(
        "_block",
        (F.sum("total").over(Window.orderBy("_block")) - col("total")).alias(
            "_carried"
        ),
        F.sum("total").over(Window.partitionBy()).alias("grand_total"),
    )
    block_running_total = F.sum(value_column).over(
        Window.partitionBy("_block").orderBy(position_column)
    )
    return blocks_df.join(offsets_df, "_block").select(
        *df.columns,
        (col("_carried") + block_running_total).alias("running_total"),
        "grand_total",
    )
