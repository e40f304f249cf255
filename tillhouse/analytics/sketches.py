"""Aggregations that use bounded-size sketches to avoid shuffling or sorting every value."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    pmod,
    xxhash64,
)

from tillhouse.functions.measures import sum_money_columns
from tillhouse.operators.layout import union_with_source
from tillhouse.plans.star import lines_with_attributes
from tillhouse.warehouse import Warehouse

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With N buckets per possible heavy hitter, at most about 1/N of the infrequent ids hash into a heavy bucket.
_BUCKETS_PER_HEAVY_HITTER = 16

_ROLLUP_LEVELS = {
    "month_market": ("year", "month", "market"),
    "year": ("year",),
    "all": (),
}


def build_hll_sketches(warehouse: Warehouse) -> DataFrame:
    """Return the line count and HyperLogLog sketches of orders and customers for each month and market."""
    grouped = lines_with_attributes(warehouse, "year", "month", "market").groupBy(
        "year", "month", "market"
    )
    return grouped.agg(
        count("*").alias("lines"),
        # The sketch ignores empty strings, so hash the order id first to count an empty id like any other.
        hll_sketch_agg(xxhash64("order_id"), _HLL_LG_CONFIG_K).alias("orders"),
        hll_sketch_agg("customer_key", _HLL_LG_CONFIG_K).alias("customers"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders and customers per month and market, per year and overall."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "customers")
    ]
    rollups = {
        level: sketches.groupBy(*keys).agg(F.sum("lines").alias("lines"), *estimates)
        for level, keys in _ROLLUP_LEVELS.items()
    }
    combined = union_with_source(rollups, "level")
    return combined.filter(isnotnull("lines"))


def order_value_quantiles(warehouse: Warehouse) -> DataFrame:
    """Return the order count and approximate p50, p90 and p99 order values per segment, ignoring null sales."""
    lines = lines_with_attributes(warehouse, "segment").filter(isnotnull("sales"))
    orders = lines.groupBy("segment", "order_id").agg(*sum_money_columns("sales"))
    quantiles = percentile_approx(
        "sales", list(_ORDER_VALUE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy("segment").agg(
        count("*").alias("orders"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(_ORDER_VALUE_QUANTILES)
        ),
    )


def heavy_hitter_products(
    order_feed: DataFrame, min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Find product ids that account for at least `min_share` of the lines in a raw order feed.

    The first pass counts lines in a fixed number of hash buckets. The second counts ids only in buckets that
    reach the threshold (Fang et al., VLDB 1998). Most infrequent ids are pruned before the shuffle, and the
    resulting counts are exact.
    """
    bucket = pmod(
        xxhash64("product_id"), math.ceil(_BUCKETS_PER_HEAVY_HITTER / min_share)
    ).alias("bucket")
    bucketed_ids = order_feed.filter(isnotnull("product_id")).select(
        "product_id", bucket
    )
    line_count = count("*").alias("approx_lines")
    is_heavy = col("approx_lines") >= col("total_lines") * min_share
    total = F.sum("approx_lines").over(Window.partitionBy())
    # Safe to broadcast: at most 1 / min_share buckets reach the threshold, regardless of feed size.
    heavy_buckets = (
        bucketed_ids.groupBy("bucket")
        .agg(line_count)
        .withColumn("total_lines", total)
        .filter(is_heavy)
        .drop("approx_lines")
    )
    candidates = bucketed_ids.join(broadcast(heavy_buckets), "bucket").groupBy(
        "product_id"
    )
    return candidates.agg(line_count, F.max("total_lines").alias("total_lines")).filter(
        is_heavy
    )
