"""Monitor a landing directory and ingest each new order CSV file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, TimestampType

from tillhouse.functions.measures import sum_money
from tillhouse.operators.layout import union_all
from tillhouse.plans.feed import loadable_lines, rejected_lines
from tillhouse.schemas import (
    DATE_COLUMNS,
    FEED_COLUMNS,
    MEASURE_TYPES,
    build_schema,
    string_columns,
)
from tillhouse.sources.csv_files import read_csv_files
from tillhouse.sources.files import escape_glob
from tillhouse.sources.scratch import scratch_scope
from tillhouse.streaming.runner import (
    FILES_PER_BATCH,
    append_batch,
    read_appended_rows,
    start,
    build_file_stream_reader,
)

_RAW_LINE_TYPES = string_columns("file_name", *FEED_COLUMNS)

ORDER_LINES_SCHEMA = build_schema(
    **_RAW_LINE_TYPES | dict.fromkeys(DATE_COLUMNS, DateType()) | MEASURE_TYPES
)
QUARANTINE_SCHEMA = build_schema(**_RAW_LINE_TYPES, reasons=StringType())

_BINARY_FILE_SCHEMA = build_schema(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
)


def start_csv_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    split_files: bool = False,
) -> StreamingQuery:
    """Start a stream that appends valid lines to `order_lines` and rejected lines to `quarantine` under `output`.

    Files must be added to `source` atomically, by rename or upload. The stream tracks only file paths, up to
    `files_per_batch` per micro-batch, and delegates parsing to `read_csv_files`. See that function for `split_files`.
    """

    @scratch_scope()
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: Spark lists a batch's files more than once if any name contains a glob character.
        paths = [escape_glob(row.path) for row in batch_df.distinct().collect()]
        if not paths:
            return
        raw_df = read_csv_files(batch_df.sparkSession, paths, split_files=split_files)
        append_batch(
            spark,
            {
                "order_lines": loadable_lines(raw_df),
                "quarantine": rejected_lines(raw_df),
            },
            output,
            batch_id,
        )

    files_df = (
        build_file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
        .format("binaryFile")
        .load(source)
    )
    return start(
        files_df.select("path").writeStream.foreachBatch(ingest_batch), output, every
    )


def summarize_ingested_files(spark: SparkSession, output: str) -> DataFrame:
    """Return loaded and quarantined line counts per file, with total sales and order date range for loaded lines."""
    loaded_df = read_appended_rows(spark, output, "order_lines", ORDER_LINES_SCHEMA)
    quarantined_df = read_appended_rows(
        spark, output, "quarantine", QUARANTINE_SCHEMA
    ).select("file_name", "reasons")
    grouped_by_file = union_all([loaded_df, quarantined_df]).groupBy("file_name")
    return grouped_by_file.agg(
        count_if(isnull("reasons")).alias("loaded_lines"),
        count("reasons").alias("quarantined_lines"),
        sum_money("sales").alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
