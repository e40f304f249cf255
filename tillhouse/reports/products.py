"""Datasets for the products dashboard: best sellers, categories and losses.

Only `category_margin` includes every order line. The others exclude sales made under expired product versions,
so their totals do not reconcile with it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tillhouse.functions.measures import margin_pct, sum_money_columns
from tillhouse.functions.ordering import ascending, descending_with_tiebreakers
from tillhouse.operators.layout import union_with_source
from tillhouse.plans.star import current_products, totals_by_version
from tillhouse.schemas import PRODUCT_ATTRIBUTES
from tillhouse.warehouse import Warehouse

DEFAULT_BEST_SELLERS = 15

_WORST_LOSS_LIMIT = 25


def _aggregate_performance(version_totals: DataFrame, *group_cols: str) -> DataFrame:
    totals = version_totals.groupBy(*group_cols).agg(
        *sum_money_columns("sales", "profit"), F.sum("quantity").alias("units")
    )
    return totals.select("*", margin_pct())


def _aggregate_by_product(version_totals: DataFrame) -> DataFrame:
    return _aggregate_performance(current_products(version_totals), *PRODUCT_ATTRIBUTES)


def _aggregate_by_subcategory(version_totals: DataFrame) -> DataFrame:
    return _aggregate_performance(
        current_products(version_totals), "category", "sub_category"
    )


def _top_by_sales(product_totals: DataFrame, n: int) -> DataFrame:
    if not 10 <= n <= 30:
        raise ValueError(f"The dashboard shows 10 to 30 best sellers, not {n}.")
    return product_totals.orderBy(
        descending_with_tiebreakers("sales", *PRODUCT_ATTRIBUTES)
    ).limit(n)


def _top_by_loss(product_totals: DataFrame, n: int) -> DataFrame:
    return (
        product_totals.filter(col("profit") < 0)
        .orderBy(ascending("profit", *PRODUCT_ATTRIBUTES))
        .limit(n)
    )


def top_n_products(warehouse: Warehouse, n: int = DEFAULT_BEST_SELLERS) -> DataFrame:
    """Return the top `n` products by sales. `n` must be between 10 and 30."""
    return _top_by_sales(_aggregate_by_product(totals_by_version(warehouse)), n)


def worst_loss_products(warehouse: Warehouse, n: int = _WORST_LOSS_LIMIT) -> DataFrame:
    """Return the top `n` loss-making products, largest loss first."""
    return _top_by_loss(_aggregate_by_product(totals_by_version(warehouse)), n)


def category_margin(warehouse: Warehouse) -> DataFrame:
    """Return totals and margin by category at the time of sale, highest margin first."""
    return _aggregate_performance(totals_by_version(warehouse), "category").orderBy(
        descending_with_tiebreakers("margin_pct", "category")
    )


def subcategory_performance(warehouse: Warehouse) -> DataFrame:
    """Return sales, profit, units and margin per sub-category."""
    return _aggregate_by_subcategory(totals_by_version(warehouse))


def category_tree(warehouse: Warehouse) -> DataFrame:
    """Return sales and profit for the leaf nodes (sub-categories) of the category tree."""
    return subcategory_performance(warehouse).select(
        "category", "sub_category", "sales", "profit"
    )


def category_rollup(warehouse: Warehouse) -> DataFrame:
    """Return all category tree nodes. Category profit is the sales-weighted average of sub-category profit."""
    subcategories = category_tree(warehouse)
    sales = col("sales")
    profit = col("profit").cast("double")
    total_weight = F.sum(when(profit.isNotNull(), sales)).cast("double")
    nodes_by_level = {
        "sub_category": subcategories.withColumn("weighted_profit", profit).drop(
            "profit"
        ),
        "category": subcategories.groupBy("category").agg(
            *sum_money_columns("sales"),
            try_divide(F.sum(profit * sales), total_weight).alias("weighted_profit"),
        ),
    }
    return union_with_source(nodes_by_level, "level")


def page(warehouse: Warehouse, best_sellers: int = DEFAULT_BEST_SELLERS) -> DataFrame:
    """Union all dashboard datasets, tagged by a `dataset` column. They share one scan of the fact table."""
    version_totals = totals_by_version(warehouse)
    product_totals = _aggregate_by_product(version_totals)
    datasets = {
        "top_n_products": _top_by_sales(product_totals, best_sellers),
        "worst_loss_products": _top_by_loss(product_totals, _WORST_LOSS_LIMIT),
        "category_margin": _aggregate_performance(version_totals, "category"),
        "subcategory_performance": _aggregate_by_subcategory(version_totals),
    }
    return union_with_source(datasets, "dataset")
