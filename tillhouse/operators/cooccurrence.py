"""Item co-occurrence in baskets. Inputs must have non-null `basket` and `item` columns."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# Limits how many items a task pairs with each other at a time.
BLOCK_ITEMS = 512


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return pairs `item_a < item_b` that co-occur in at least `min_baskets` baskets, with exact `baskets` counts.

    `basket_items` must be materialized and deduplicated. Generating all pairs of a large basket (more than
    `block_items` items) would take quadratic work in one task. Two techniques avoid this without losing any pairs:

    * Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item skips up to `min_baskets - 1` of its
      large baskets, largest first. A frequent pair is still generated from its smallest shared basket, and the
      skipped baskets are then checked for each candidate pair.
    * Blocking. The remaining items of a large basket are split into blocks, which are paired across the cluster.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > block_items))
    if large_baskets.isEmpty():
        return _count_pairs(
            _pairs_within_groups(_collect_items(basket_items, "basket"))
        ).filter(col("baskets") >= min_baskets)

    large_basket_items = materialize(
        lookup_join(basket_items, large_baskets, ["basket"])
    )
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    # Spark applies this rank limit per task before the shuffle, so no task receives all of an item's baskets.
    skipped_items = materialize(
        large_basket_items.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_baskets)
        .select("basket", "item")
    )
    block_id = pmod(xxhash64("item"), ceil(col("size") / block_items))
    prefix_items = large_basket_items.join(
        skipped_items, ["basket", "item"], "left_anti"
    ).withColumn("block", block_id)
    blocks = materialize(_collect_items(prefix_items, "basket", "block"))
    small_baskets = _collect_items(
        lookup_join(basket_items, large_baskets, ["basket"], "left_anti"), "basket"
    )
    partial_counts = _count_pairs(
        _pairs_within_groups(small_baskets)
        .union(_pairs_within_groups(blocks))
        .union(_pairs_across_blocks(blocks))
    )
    return _add_skipped_basket_counts(
        materialize(partial_counts), skipped_items, large_basket_items, min_baskets
    )


def _collect_items(basket_items: DataFrame, *group_cols: str) -> DataFrame:
    return basket_items.groupBy(*group_cols).agg(collect_list("item").alias("items"))


def _pairs_within_groups(groups: DataFrame) -> DataFrame:
    indexed = groups.select("items", posexplode("items").alias("index", "one"))
    return indexed.select(
        "one", explode(F.slice("items", 1, col("index"))).alias("other")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    earlier_block_ids = explode(sequence(lit(0), col("block") - 1)).alias("block")
    later_blocks = blocks.filter(col("block") > 0).select(
        "basket", col("items").alias("later"), earlier_block_ids
    )
    # A broadcast join would concentrate pair generation in the few tasks that read the blocks.
    return (
        blocks.join(later_blocks.hint("merge"), ["basket", "block"])
        .select("later", explode("items").alias("one"))
        .select("one", explode("later").alias("other"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    grouped = pairs.groupBy(
        least("one", "other").alias("item_a"), greatest("one", "other").alias("item_b")
    )
    return grouped.agg(count("*").alias("baskets"))


def _add_skipped_basket_counts(
    partial_counts: DataFrame,
    skipped_items: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add skipped baskets that contain both items to each pair's count, and return the frequent pairs."""
    skipped_by_item = materialize(
        skipped_items.groupBy("item").agg(collect_list("basket").alias("skipped"))
    )
    pairs = partial_counts
    for item_col, skipped_col in (("item_a", "skipped_a"), ("item_b", "skipped_b")):
        pairs = lookup_join(
            pairs,
            skipped_by_item.toDF(item_col, skipped_col),
            [item_col],
            "left",
            sample_from=partial_counts,
        )
    skipped_a, skipped_b = (
        coalesce(skipped_col, array()) for skipped_col in ("skipped_a", "skipped_b")
    )
    # One item skipped all of a pair's uncounted baskets: whichever item skipped the smaller basket.
    candidates = pairs.filter(
        col("baskets") + greatest(size(skipped_a), size(skipped_b)) >= min_baskets
    )
    lookups = candidates.withColumn(
        "basket", explode(array_union(skipped_a, skipped_b))
    ).withColumn(
        "item",
        when(array_contains(skipped_a, col("basket")), col("item_b")).otherwise(
            col("item_a")
        ),
    )
    matches = lookups.join(large_basket_items, ["basket", "item"], "left_semi").select(
        "item_a", "item_b", lit(1)
    )
    counts = (
        partial_counts.union(matches)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return counts.filter(col("baskets") >= min_baskets)


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return itemsets (`items`) of any size found in at least `min_baskets` baskets, with their `baskets` counts.

    `basket_items` must be materialized and may contain duplicates. Infrequent items are filtered out before
    grouping by basket, so basket size is bounded by the number of frequent items.
    """
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    filtered = lookup_join(basket_items, frequent_items, ["item"], "left_semi")
    baskets = materialize(
        filtered.groupBy("basket")
        .agg(collect_set("item").alias("items"))
        .select("items")
    )
    # FPGrowth takes support as a fraction and rounds the count up, so subtracting 0.5 gives the exact threshold.
    min_support = min((min_baskets - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter(col("freq") >= min_baskets).select(
        sort_array("items").alias("items"), col("freq").alias("baskets")
    )
