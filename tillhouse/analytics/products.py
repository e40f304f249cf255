"""Product analyses across all SCD Type 2 versions."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    first,
    isnotnull,
    lit,
    row_number,
    unix_date,
    when,
)

from tillhouse.functions.measures import (
    sum_money,
    sum_money_columns,
    zero_if_null,
    percentage,
)
from tillhouse.functions.ordering import descending_with_tiebreakers
from tillhouse.operators.keys import number_rows, with_running_total
from tillhouse.operators.layout import union_all
from tillhouse.operators.sizes import with_size_estimate
from tillhouse.plans.star import lines_with_attributes, totals_by
from tillhouse.reports.product_history import changed_versions
from tillhouse.schemas import MONEY_TOTAL_TYPE
from tillhouse.warehouse import Warehouse


def _version_totals_with_latest(warehouse: Warehouse, attribute: str) -> DataFrame:
    """Return totals per sold version, with `attribute` from the product's latest version (sold or not) as `latest`."""
    newest_first = Window.partitionBy("product_id").orderBy(desc("start_date"))
    versions = warehouse.dim_product_scd2.withColumn(
        "latest", first(attribute).over(newest_first)
    )
    return totals_by(warehouse.fact_orders, "product_key").join(versions, "product_key")


def category_restatement(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales by the product's category at the time of sale and its current category."""
    by_category_pair = _version_totals_with_latest(warehouse, "category").groupBy(
        col("category").alias("sold_category"), col("latest").alias("current_category")
    )
    return by_category_pair.agg(
        F.sum("lines").alias("lines"),
        count_distinct("product_id").alias("products"),
        *sum_money_columns("sales", "profit"),
    )


def lifetime_ranking(warehouse: Warehouse) -> DataFrame:
    """Rank sold products by sales across all versions, with their cumulative share of total sales.

    `expired_sales` is the amount from expired versions, which reports on current versions exclude.
    """
    product_totals = (
        _version_totals_with_latest(warehouse, "product_name")
        .groupBy("product_id", col("latest").alias("product_name"))
        .agg(
            zero_if_null(sum_money("sales")).alias("sales"),
            zero_if_null(sum_money(when(~col("is_current"), col("sales")))).alias(
                "expired_sales"
            ),
        )
    )
    ranked = number_rows(
        product_totals, descending_with_tiebreakers("sales", "product_id"), "sales_rank"
    )
    cumulative_share = percentage(col("running_total"), col("grand_total")).alias(
        "cumulative_share_pct"
    )
    return with_running_total(ranked, "sales_rank", "sales").select(
        *product_totals.columns, "sales_rank", cumulative_share
    )


def top_products_per_market(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """Return the top `n` products by sales for each order year and market."""
    product_totals = (
        lines_with_attributes(warehouse, "year", "market", "product_id")
        .groupBy("year", "market", "product_id")
        .agg(*sum_money_columns("sales", "profit"))
        .filter(isnotnull("sales"))
    )
    # Spark applies the rank limit in each task before the shuffle, so no partition has to hold all of a market's products.
    rank = row_number().over(
        Window.partitionBy("year", "market").orderBy(
            *descending_with_tiebreakers("sales", "product_id")
        )
    )
    ranked = product_totals.select(
        "year", "market", rank.alias("sales_rank"), "product_id", "sales", "profit"
    )
    return ranked.filter(col("sales_rank") <= n)


def version_change_impact(warehouse: Warehouse, days: int = 30) -> DataFrame:
    """Compare line counts and sales in the `days` before each product change with the `days` starting on its date.

    Changes are unioned with the product's daily sales and aggregated over sliding windows, which avoids a
    range join between order lines and changes.
    """
    if days < 1:
        raise ValueError(f"A period has at least one day, not {days}.")
    versions = with_size_estimate(
        changed_versions(warehouse.dim_product_scd2).select(
            "product_key", "product_id", "start_date"
        )
    )
    lines = lines_with_attributes(
        replace(warehouse, dim_product_scd2=versions), "full_date", "product_id"
    )
    sales = lines.select(
        "product_id",
        col("full_date").alias("start_date"),
        lit(1).alias("lines"),
        "sales",
    )
    timeline = (
        union_all([versions, sales])
        .groupBy("product_id", "start_date")
        .agg(
            F.max("product_key").alias("product_key"),
            F.sum("lines").alias("lines"),
            *sum_money_columns("sales"),
        )
        .withColumn("day", unix_date("start_date"))
    )
    by_day = Window.partitionBy("product_id").orderBy("day")
    metrics = {}
    for suffix, window in (
        ("before", by_day.rangeBetween(-days, -1)),
        ("after", by_day.rangeBetween(0, days - 1)),
    ):
        metrics[f"lines_{suffix}"] = zero_if_null(F.sum("lines").over(window))
        metrics[f"sales_{suffix}"] = zero_if_null(F.sum("sales").over(window)).cast(
            MONEY_TOTAL_TYPE
        )
    is_change = isnotnull("product_key") & (count("product_key").over(by_day) > 1)
    with_metrics = timeline.withColumns({**metrics, "is_change": is_change})
    return with_metrics.filter("is_change").select(*versions.columns, *metrics)
