"""DataFrame size estimates for choosing join strategies and partition counts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import materialize

# Minimum and maximum target partition sizes. Smaller partitions do not justify the task overhead.
_FEWEST_BYTES = 512 * 1024
_MOST_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on file sizes and projected columns."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's `estimated_bytes` are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def with_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a lookup table unless its estimated size is already within the broadcast threshold.

    Spark estimates a filtered or aggregated table to be as large as its input, even if it is far smaller.
    Materializing it gives `fits_broadcast` the actual size.
    """
    return df if fits_broadcast(df) else materialize(df)


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count for `df`: one per core, unless it is very small or very large.

    Even a tiny DataFrame gets two partitions, so that it is planned in the same way as a large one.
    The result is capped at `spark.sql.shuffle.partitions`.
    """
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    parallelism = min(
        size_bytes // _FEWEST_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    return min(
        max(2, parallelism, size_bytes // _MOST_BYTES + 1), shuffle_partitions(spark)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
