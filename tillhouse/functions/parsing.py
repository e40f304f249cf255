"""Lenient parsers for feed strings. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)
from pyspark.sql.types import DecimalType

# The two date formats of the feed: month first with slashes, day first with dashes. Any other text matches
# the last branch, which leaves every capture group empty.
_DATE_PATTERN = r"(?s)\A(?:(\d\d?)/(\d\d?)/|(\d\d?)-(\d\d?)-)(?!0000)(\d{4})\z|.+"
_ISO_DATE_REPLACEMENT = "$5-$1$4-$2$3"

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_PLAIN_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)\s*\z"
# Capture groups: integer part, fractional part and exponent.
_NUMBER_PATTERN = r"\A\s*[+-]?(?=\.?\d)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?\s*\z"


def parse_date(text: Column) -> Column:
    """Parse a date formatted as `1/2/2015` (2 January) or `01-02-2015` (1 February).

    The string is rewritten in ISO format and cast rather than parsed with a date pattern, so the result does
    not depend on the session's time zone or parser policy.
    """
    return regexp_replace(text, _DATE_PATTERN, _ISO_DATE_REPLACEMENT).try_cast("date")


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse plain or scientific notation, rounding half away from zero. Return null if it overflows `data_type`."""
    decimal_value = text.try_cast(data_type)
    # Handle extreme exponents in floating point: rescaling 1e-999999999 exactly would stall a task.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-40, lit(0).cast(data_type)).when(
        magnitude < 1e40, decimal_value
    )
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), decimal_value).when(
        text.rlike(_NUMBER_PATTERN), scientific_value
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a 32-bit integer such as `3`, `3.0` or `1e1`. Fractional values become null rather than truncated."""
    int_part, frac_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(int_part, frac_part), lit("0")))
    decimal_point_pos = length(int_part) + coalesce(
        exponent.try_cast("double"), lit(0.0)
    )
    is_integer = (last_nonzero_pos == 0) | (last_nonzero_pos <= decimal_point_pos)
    fallback_value = when(
        is_integer, parse_decimal(text, DecimalType(10, 0)).try_cast("int")
    )
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).otherwise(
        fallback_value
    )
