"""Build type 2 slowly changing dimension (SCD2) history from dated observations.

Observations are aggregated to one row per key and day before any window function runs, so window partitions
are bounded by the number of days, even for skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_sub,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    to_date,
    unix_date,
    when,
)

from tillhouse.functions.ordering import is_distinct_from, nulls_last_key

# Each key's dates are bucketed into periods of this length, each processed in one task. Does not affect results.
_PERIOD_DAYS = 1_024


def resolve_attributes(attributes: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that resolve conflicting attributes in a group, regardless of input order.

    Rows are ordered by the attributes, nulls last, and each attribute takes its first non-null value.
    The result may combine values from several rows: (A, null, S1) and (B, C, S2) give (A, C, S1).
    """
    remaining_aggs = (
        F.min(when(isnotnull(name), nulls_last_key(attributes[:prefix_len])))[
            name
        ].alias(name)
        for prefix_len, name in enumerate(attributes[1:], start=2)
    )
    return [F.min(attributes[0]).alias(attributes[0]), *remaining_aggs]


def resolve_daily_attributes(
    observations: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row of attributes per key and day, dropping observations with a null key or date."""
    # This aggregation sorts its input. Sorting by date first is cheapest, as observations are usually in date order.
    daily = (
        observations.dropna(subset=[key, date_col])
        .groupBy(date_col, key)
        .agg(*resolve_attributes(attributes))
    )
    return daily.select(key, date_col, *attributes)


def detect_changes(
    daily: DataFrame,
    key: str | list[str],
    date_col: str,
    attributes: Sequence[str],
    keep: Column | bool = False,
) -> DataFrame:
    """Return each key's first row, changed rows and rows matching `keep`. Expects one row per key and day."""
    current = struct(*attributes)
    previous = lag(current).over(Window.partitionBy(key).orderBy(date_col))
    return (
        daily.withColumn("_changed", is_distinct_from(current, previous))
        .filter(col("_changed") | keep)
        .drop("_changed")
    )


def close_versions(changes: DataFrame, key: str, date_col: str) -> DataFrame:
    """Rename `date_col` to `start_date` and end each version the day before the next. The latest stays current."""
    next_start = lead("start_date").over(Window.partitionBy(key).orderBy("start_date"))
    return (
        changes.withColumnRenamed(date_col, "start_date")
        .withColumn("end_date", date_sub(next_start, 1))
        .withColumn("is_current", isnull("end_date"))
    )


def summarize_observations(
    observations: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Group observations by key, `_period` and attributes, collecting the observed dates into `_days`.

    Attributes rarely change, so this produces far fewer rows than one per key and day.
    """
    period = floor(unix_date(to_date(date_col)) / _PERIOD_DAYS).alias("_period")
    valid_rows = observations.dropna(subset=[key, date_col])
    return valid_rows.groupBy(key, period, *attributes).agg(
        collect_set(date_col).alias("_days")
    )


def build_history_from_summary(
    summary: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD2 history from `summarize_observations` output. Only each period's changes are reshuffled by key."""
    exploded = summary.repartition(key, "_period").withColumn("_day", explode("_days"))
    daily = exploded.groupBy(key, "_period", "_day").agg(
        *resolve_attributes(attributes)
    )
    changes = detect_changes(
        detect_changes(daily, [key, "_period"], "_day", attributes),
        key,
        "_day",
        attributes,
    )
    return close_versions(changes, key, "_day").select(
        key, *attributes, "start_date", "end_date", "is_current"
    )


def build_history(
    observations: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD2 history with no gaps, overlaps or identical consecutive versions. A, B, A yields three versions."""
    return build_history_from_summary(
        summarize_observations(observations, key, date_col, attributes), key, attributes
    )
