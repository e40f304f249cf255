"""Run the streaming jobs until all available arrivals in a data directory are processed.

Each function returns the table it maintains under `output`, which defaults to a scratch directory. Rerunning with
the same `output` resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import datasets
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.store import open_store
from tillhouse.streaming import monitors, product_history
from tillhouse.streaming.runner import read_appended_rows, read_arrivals_stream


def _read_dataset_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_arrivals_stream(spark, datasets.arrivals_glob(data_dir))


def stream_product_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the product history built from feed arrivals only."""
    output = output or create_scratch_folder(spark)
    product_history.start_product_history(
        _read_dataset_arrivals_stream(spark, data_dir), output
    ).awaitTermination()
    return open_store(spark, output).table("product_history")


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return sales and profit from feed arrivals by order date and market."""
    output = output or create_scratch_folder(spark)
    monitors.start_daily_sales(
        _read_dataset_arrivals_stream(spark, data_dir), output
    ).awaitTermination()
    return open_store(spark, output).table("daily_sales")


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return hourly health metrics for the incoming feed."""
    output = output or create_scratch_folder(spark)
    monitors.start_feed_health(
        _read_dataset_arrivals_stream(spark, data_dir), output
    ).awaitTermination()
    return open_store(spark, output).table("feed_health")
