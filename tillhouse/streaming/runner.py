"""Shared sources, sinks and triggers for the streaming jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.operators.layout import empty_table
from tillhouse.schemas import ARRIVALS_SCHEMA
from tillhouse.session import clone_session
from tillhouse.sources.datasets import export_tables
from tillhouse.sources.files import SharedPath
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import Release, open_store

FILES_PER_BATCH = 10_000

# By default, Spark launches one task per file in a batch just to get its size, and reads at most 32 files per task.
_SMALL_FILES_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.files.openCostInBytes": "512k",
}

# Streaming deduplication state grows with the feed, so it must be stored off-heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that processes every new file regardless of its modification time."""
    reader = clone_session(
        spark, _SMALL_FILES_CONF | _ROCKSDB_STATE_STORE_CONF
    ).readStream.schema(schema)
    # Copied files keep their modification time, and by default Spark ignores files over a week older than the newest.
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def read_arrivals_stream(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream feed arrivals from a directory of Parquet files. File paths must not contain glob characters."""
    return build_file_stream_reader(spark, ARRIVALS_SCHEMA, files_per_batch).parquet(
        source
    )


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a stream with a trigger `interval` such as `1 minute`. If None, process all available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_publishing(
    stream_df: DataFrame,
    publish: Callable[[Release, DataFrame], Release],
    schemas: Mapping[str, StructType],
    output: str,
    interval: str | None,
    output_mode: str = "append",
    split_by: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls `publish` to commit each micro-batch as a new release of the store at `output`."""
    release = open_store(stream_df.sparkSession, output).define(schemas, split_by)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal release
        release = publish(release, batch_df)

    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output,
        interval,
    )


def start_publishing_aggregate(
    agg_df: DataFrame, output: str, table: str, interval: str | None
) -> StreamingQuery:
    """Start a stream that overwrites `table` in the store at `output` with the complete aggregate after each batch."""

    def overwrite_table(release: Release, batch_df: DataFrame) -> Release:
        return release.publish(replace={table: batch_df.hint("rebalance")})

    return start_publishing(
        agg_df,
        overwrite_table,
        {table: agg_df.schema},
        output,
        interval,
        output_mode="complete",
    )


def append_batch(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str, batch_id: int
) -> None:
    """Append to tables idempotently: each batch has its own directory, which is overwritten on replay."""
    export_tables(
        spark, {f"{name}/batch={batch_id}": df for name, df in tables.items()}, output
    )


def read_appended_rows(
    spark: SparkSession, output: str, table: str, schema: StructType
) -> DataFrame:
    """Read all rows that a stream has appended to a table so far."""
    path = f"{output}/{table}"
    if not SharedPath(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
