"""Streaming aggregations over feed arrivals. State is one row per order date and market, or per hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    floor,
    isnull,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import sum_money_columns
from tillhouse.plans.feed import is_loadable, loadable_lines, normalize_dates
from tillhouse.streaming.runner import start_publishing_aggregate

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def daily_sales(arrivals: DataFrame) -> DataFrame:
    """Aggregate line count, sales and profit by order date and market, including all late-arriving lines."""
    grouped = loadable_lines(arrivals).groupBy("order_date", "market")
    return grouped.agg(count("*").alias("lines"), *sum_money_columns("sales", "profit"))


def aggregate_feed_health(arrivals: DataFrame) -> DataFrame:
    """Count lines, unparsed dates and unloadable lines per UTC arrival hour, with the maximum delay in days."""
    # Epoch arithmetic keeps hours and days in UTC regardless of the session time zone.
    received_epoch = unix_seconds("received_at")
    hour_start = timestamp_seconds(
        received_epoch - pmod(received_epoch, _SECONDS_PER_HOUR)
    ).alias("hour_start")
    delay_days = floor(received_epoch / _SECONDS_PER_DAY).cast("int") - unix_date(
        "order_date"
    )
    return (
        normalize_dates(arrivals)
        .groupBy(hour_start)
        .agg(
            count("*").alias("lines"),
            count_if(isnull("order_date")).alias("unparsed_order_dates"),
            count_if(isnull("ship_date")).alias("unparsed_ship_dates"),
            count_if(~is_loadable()).alias("unloadable_lines"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def start_daily_sales(
    arrivals: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `daily_sales` in the store at `output`. Late data updates past dates."""
    return start_publishing_aggregate(
        daily_sales(arrivals), output, "daily_sales", every
    )


def start_feed_health(
    arrivals: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `feed_health` in the store at `output`, including the current hour."""
    return start_publishing_aggregate(
        aggregate_feed_health(arrivals), output, "feed_health", every
    )
