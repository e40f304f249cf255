"""Parse the raw order feed and split it into loadable and rejected lines."""

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when
from pyspark.sql.types import DecimalType

from tillhouse.functions.evaluation import evaluate_once_per_row
from tillhouse.functions.parsing import parse_date, parse_decimal, parse_whole_number
from tillhouse.schemas import DATE_COLUMNS, MEASURE_TYPES
from tillhouse.sources.scratch import materialize

TYPED_COLUMNS = (*DATE_COLUMNS, *MEASURE_TYPES)

# Lines missing any of these values are rejected. An invalid ship date or measure is allowed.
REQUIRED_COLUMNS = ("order_id", "order_date", "customer_name", "product_id")


# Cached because each expression takes dozens of JVM calls to build, and streaming needs it for every micro-batch.
@cache
def typed_value(name: str) -> Column:
    """Cast the raw date or measure column `name` to its warehouse type. Unparseable values become null."""
    raw_column = col(name)
    if name in DATE_COLUMNS:
        return parse_date(raw_column)
    data_type = MEASURE_TYPES[name]
    return (
        parse_decimal(raw_column, data_type)
        if isinstance(data_type, DecimalType)
        else parse_whole_number(raw_column)
    )


def _cast_columns(raw_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return raw_df.withColumns({name: typed_value(name) for name in columns})


def normalize_dates(raw_df: DataFrame) -> DataFrame:
    """Parse the order date and ship date strings into dates."""
    parsed_df = raw_df.withColumn(
        "order_date", evaluate_once_per_row(typed_value("order_date"))
    )
    return _cast_columns(parsed_df, ["ship_date"])


def coerce_measures(raw_df: DataFrame) -> DataFrame:
    """Cast the five measures from strings to exact numeric types."""
    return _cast_columns(raw_df, MEASURE_TYPES)


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse the dates and measures of every raw line, leaving other columns unchanged."""
    return coerce_measures(normalize_dates(raw_df))


def is_loadable() -> Column:
    """Return a predicate that all required columns are non-null. Dates must already be parsed."""
    return reduce(operator.and_, map(isnotnull, REQUIRED_COLUMNS))


def loadable_lines_with_raw_measures(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as `loadable_lines`, with measures left as strings."""
    return normalize_dates(raw_df).filter(is_loadable())


def loadable_lines(raw_df: DataFrame) -> DataFrame:
    """Return the parsed lines that have all required values. This is the complement of `rejected_lines`."""
    return coerce_measures(loadable_lines_with_raw_measures(raw_df))


@cache
def rejection_reasons() -> Column:
    """Return a raw line's comma-separated rejection reasons, or an empty string if it is loadable."""
    reasons = {name: when(isnull(name), f"missing_{name}") for name in REQUIRED_COLUMNS}
    reasons["order_date"] = reasons["order_date"].when(
        typed_value("order_date").isNull(), "bad_order_date"
    )
    return concat_ws(",", *reasons.values())


def rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, with a `reasons` column."""
    return raw_df.withColumn("reasons", rejection_reasons()).filter(
        col("reasons") != ""
    )


def with_line_ids(raw_df: DataFrame) -> DataFrame:
    """Add the Parquet row index as `line_id`, a deterministic salt for distributing duplicate lines.

    A feed that is not read directly from Parquet is materialized first.
    """

    def with_row_index(parquet_df: DataFrame) -> DataFrame:
        return parquet_df.withColumn(
            "line_id", parquet_df.metadataColumn("_metadata")["row_index"]
        )

    try:
        return with_row_index(raw_df)
    except AnalysisException:
        return with_row_index(materialize(raw_df))
