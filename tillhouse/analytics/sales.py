"""Drill-downs into sales, orders, shipping and customer retention."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    months_between,
    regr_intercept,
    regr_slope,
    trunc,
    when,
)

from tillhouse.functions.measures import sum_money_columns, zero_if_null, percentage
from tillhouse.plans.star import lines_with_attributes, with_ship_date
from tillhouse.schemas import MONEY_TOTAL_TYPE, ORDER_ATTRIBUTES
from tillhouse.warehouse import Warehouse

_LEAD_TIME_QUANTILES = {
    "p50_days": "0.5",
    "p90_days": "0.9",
    "p99_days": "0.99",
    "max_days": "1",
}


def year_over_year_growth(warehouse: Warehouse) -> DataFrame:
    """Return monthly sales per category, with year-over-year growth and year-to-date sales."""
    group_cols = ["category", "year", "month"]
    monthly_sales = (
        lines_with_attributes(warehouse, *group_cols)
        .groupBy(*group_cols)
        .agg(*sum_money_columns("sales"))
    )
    prior_year_sales = F.max("sales").over(
        Window.partitionBy("category", "month").orderBy("year").rangeBetween(-1, -1)
    )
    year_to_date = F.sum("sales").over(
        Window.partitionBy("category", "year").orderBy("month")
    )
    return monthly_sales.repartition("category").withColumns(
        {
            "prior_year_sales": prior_year_sales,
            "growth_pct": percentage(col("sales") - prior_year_sales, prior_year_sales),
            "year_to_date_sales": year_to_date.cast(MONEY_TOTAL_TYPE),
        }
    )


def order_totals(warehouse: Warehouse) -> DataFrame:
    """Return totals per order id. `id_reused` flags ids that appear with multiple customers or order dates."""
    orders = (
        lines_with_attributes(warehouse, "full_date")
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            count_distinct("customer_key").alias("customers"),
            F.min("full_date").alias("first_order_date"),
            F.max("full_date").alias("last_order_date"),
            *sum_money_columns("sales", "profit", "shipping_cost"),
            F.sum("quantity").alias("units"),
        )
    )
    is_reused = (col("customers") > 1) | (
        col("first_order_date") != col("last_order_date")
    )
    return orders.withColumn("id_reused", is_reused)


def shipping_lead_times(warehouse: Warehouse) -> DataFrame:
    """Compute exact quantiles of the days from order to shipment, per ship mode and priority.

    Lines with no ship date or a negative lead time are counted separately. Quantiles are computed from a
    histogram of whole days, which avoids sorting the order lines.
    """
    shipments = with_ship_date(lines_with_attributes(warehouse, "full_date"), warehouse)
    histogram = shipments.groupBy(
        *ORDER_ATTRIBUTES, datediff("ship_date", "full_date").alias("days")
    ).count()
    days, line_count = col("days"), col("count")
    valid_count = F.sum(when(days >= 0, line_count))
    window = Window.partitionBy(*ORDER_ATTRIBUTES)
    cumulative = histogram.withColumns(
        {
            "so_far": valid_count.over(window.orderBy(days)),
            "timed": valid_count.over(window),
        }
    )
    return cumulative.groupBy(*ORDER_ATTRIBUTES).agg(
        F.sum(line_count).alias("lines"),
        zero_if_null(F.sum(when(days.isNull(), line_count))).alias("undated_lines"),
        zero_if_null(F.sum(when(days < 0, line_count))).alias("early_lines"),
        *(
            F.min(when(col("so_far") >= col("timed") * Decimal(quantile), days)).alias(
                name
            )
            for name, quantile in _LEAD_TIME_QUANTILES.items()
        ),
    )


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Return monthly active customers, retention and sales for cohorts defined by first-order month."""
    month = trunc("full_date", "month").alias("active_month")
    activity = (
        lines_with_attributes(warehouse, "full_date")
        .groupBy("customer_key", month)
        .agg(*sum_money_columns("sales"))
    )
    months_since = (
        months_between("active_month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = (
        activity.withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_key")),
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), *sum_money_columns("sales"))
    )
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    retention = percentage(col("active_customers"), cohort_size).alias("retention_pct")
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        retention,
        "sales",
    )


def discount_margin_fit(warehouse: Warehouse) -> DataFrame:
    """Fit a least-squares regression of margin on discount per sub-category and derive the break-even discount."""
    lines = lines_with_attributes(warehouse, "category", "sub_category")
    valid_lines = lines.filter(col("sales") > 0).dropna(subset=["profit", "discount"])
    margin = col("profit").cast("double") / col("sales").cast("double")
    discount = col("discount").cast("double")
    # Compare the exact values, since the floating-point variance of identical numbers may not be exactly 0.
    discount_varies = F.min("discount") < F.max("discount")
    fits = valid_lines.groupBy("category", "sub_category").agg(
        count("*").alias("lines"),
        when(discount_varies, regr_slope(margin, discount)).alias("slope"),
        when(discount_varies, regr_intercept(margin, discount)).alias("intercept"),
    )
    slope = col("slope")
    return fits.withColumn(
        "break_even_discount", when(slope < -1e-6, -col("intercept") / slope)
    )
