"""Market basket analysis for cross-selling."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, isnotnull, size

from tillhouse.operators.cooccurrence import frequent_itemsets, frequent_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.star import lines_with_attributes
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse


def _get_basket_items(warehouse: Warehouse, item_col: str) -> DataFrame:
    return (
        lines_with_attributes(warehouse, item_col)
        .select("order_id", item_col)
        .toDF("basket", "item")
    )


def _count_orders(basket_items_df: DataFrame) -> int:
    return basket_items_df.select("basket").distinct().count()


def products_bought_together(warehouse: Warehouse, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least `min_orders` orders, with `lift` (observed / expected co-occurrence)."""
    basket_items_df = materialize(_get_basket_items(warehouse, "product_id").distinct())
    frequent_pairs_df, order_counts_df, total_orders = run_in_parallel(
        basket_items_df.sparkSession,
        lambda: materialize(frequent_pairs(basket_items_df, min_orders)).toDF(
            "product_a", "product_b", "pair_orders"
        ),
        lambda: materialize(
            basket_items_df.groupBy("item").count().filter(col("count") >= min_orders)
        ),
        lambda: _count_orders(basket_items_df),
    )
    pairs_df = frequent_pairs_df
    for product_col, orders_col in (
        ("product_a", "orders_a"),
        ("product_b", "orders_b"),
    ):
        pairs_df = lookup_join(
            pairs_df,
            order_counts_df.toDF(product_col, orders_col),
            [product_col],
            sample_from=frequent_pairs_df,
        )
    lift = (
        col("pair_orders")
        * float(total_orders)
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return pairs_df.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def frequent_subcategory_sets(
    warehouse: Warehouse, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return all sub-category itemsets that appear in at least two orders and meet `min_support`."""
    basket_items_df = materialize(
        _get_basket_items(warehouse, "sub_category").filter(isnotnull("item"))
    )
    total_orders = _count_orders(basket_items_df)
    return frequent_itemsets(
        basket_items_df, max(2, math.ceil(total_orders * min_support))
    ).select(
        array_join("items", "|").alias("sub_categories"),
        size("items").alias("set_size"),
        col("baskets").alias("orders"),
        (col("baskets") / total_orders).alias("support"),
    )
