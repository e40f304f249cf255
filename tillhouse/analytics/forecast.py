"""Monthly sales forecasts from a linear trend per market and multiplicative seasonality shared by all markets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    make_date,
    month,
    regr_slope,
    sequence,
    year,
)

from tillhouse.functions.measures import sum_money_columns
from tillhouse.operators.joins import null_safe_join
from tillhouse.plans.star import lines_with_attributes
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse

# Lower bound on the seasonal index, so that dividing by it stays numerically stable.
_MIN_SEASONAL_INDEX = 0.1


def monthly_sales_forecast(
    warehouse: Warehouse, held_out_months: int = 6, horizon: int = 12
) -> DataFrame:
    """Forecast each market's sales for `horizon` months, alongside actual sales where available.

    The last `held_out_months` are excluded from training, so the first forecast months serve as a backtest.
    """
    # Use a continuous month index, so that `period % 12` is the zero-based month of the year.
    period = (year("full_date") * 12 + month("full_date") - 1).alias("period")
    lines = lines_with_attributes(warehouse, "full_date", "market")
    monthly_sales = materialize(
        lines.groupBy("market", period).agg(*sum_money_columns("sales"))
    )
    cutoff = (monthly_sales.agg(F.max("period")).first()[0] or 0) - held_out_months
    training_data = monthly_sales.filter((col("period") <= cutoff) & isnotnull("sales"))

    seasonal_indices = _compute_seasonal_indices(training_data)
    deseasonalized = col("sales").cast("double") / col("season")
    trends = (
        _with_seasonal_index(training_data, seasonal_indices)
        .groupBy("market")
        .agg(*_fit_linear_trend(deseasonalized))
    )
    future = trends.withColumn(
        "period", explode(sequence(lit(cutoff + 1), lit(cutoff + horizon)))
    )
    return null_safe_join(
        _with_seasonal_index(future, seasonal_indices),
        monthly_sales,
        ["market", "period"],
        "left",
    ).select(
        "market",
        make_date(floor(col("period") / 12), col("period") % 12 + 1, lit(1)).alias(
            "month_start"
        ),
        col("sales").alias("actual_sales"),
        (_predict_trend() * col("season")).alias("forecast_sales"),
    )


def _fit_linear_trend(value: Column) -> list[Column]:
    return [
        regr_slope(value, col("period")).alias("slope"),
        avg("period").alias("mean_period"),
        avg(value).alias("mean_value"),
    ]


def _predict_trend() -> Column:
    """Evaluate the trend from `_fit_linear_trend` at the row's period. A single-month fit has zero slope."""
    return col("mean_value") + coalesce("slope", lit(0.0)) * (
        col("period") - col("mean_period")
    )


def _compute_seasonal_indices(training_data: DataFrame) -> DataFrame:
    """Compute each calendar month's seasonal index: the ratio of sales to trend across all markets.

    Months observed in only one year are omitted, since seasonality cannot be distinguished from a one-off event.
    """
    monthly_sales = training_data.groupBy("period").agg(
        F.sum("sales").cast("double").alias("sales")
    )
    global_window = Window.partitionBy()
    fitted = monthly_sales.withColumns(
        {
            "slope": regr_slope("sales", "period").over(global_window),
            "mean_period": avg("period").over(global_window),
            "mean_value": avg("sales").over(global_window),
        }
    )
    seasonal_index = greatest(
        F.sum("sales") / F.sum(_predict_trend()), lit(_MIN_SEASONAL_INDEX)
    ).alias("season")
    by_calendar_month = fitted.filter(_predict_trend() > 0).groupBy(
        (col("period") % 12).alias("month_of_year")
    )
    return (
        by_calendar_month.agg(seasonal_index, count("*").alias("years"))
        .filter(col("years") > 1)
        .drop("years")
    )


def _with_seasonal_index(df: DataFrame, seasonal_indices: DataFrame) -> DataFrame:
    # Broadcast the seasonal indices, which have at most 12 rows.
    joined = df.join(
        broadcast(seasonal_indices), col("period") % 12 == col("month_of_year"), "left"
    )
    return joined.fillna({"season": 1.0})
