"""Sum and ratio expressions shared across reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.schemas import MONEY_TOTAL_TYPE


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of an amount, with the same result type for order lines and pre-aggregated totals."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_money_columns(*column_names: str) -> list[Column]:
    """Sum each column as `sum_money` does, keeping the column names."""
    return [
        expr(f"CAST(sum({name}) AS {MONEY_TOTAL_TYPE.simpleString()}) AS {name}")
        for name in column_names
    ]


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return try_divide((part * 100).cast("double"), total.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide integers or decimals, rounding half away from zero. Return null if the denominator is zero.

    Decimal division rounds its last digit, so a value just below the midpoint could be rounded up twice.
    Integer division to one extra decimal place avoids this double rounding.
    """
    scale = places + 1
    truncated = call_function(
        "div", numerator * 10**scale, when(denominator != 0, denominator)
    )
    return F.round(truncated * lit(Decimal(1).scaleb(-scale)), places).cast(
        DecimalType(18, places)
    )


def margin_pct() -> Column:
    """Return profit as an unrounded percentage of sales for an aggregated row."""
    return percentage(col("profit"), col("sales")).alias("margin_pct")
