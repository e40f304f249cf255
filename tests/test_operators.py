"""Tests comparing the generic operators with brute-force implementations on small random tables."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from tests.support import (
    collect_multiset,
    disable_partition_coalescing,
    rows,
    settings,
    table,
)
from tillhouse.functions.ordering import ascending
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import frequent_itemsets, frequent_pairs
from tillhouse.operators.history import build_history
from tillhouse.operators.keys import get_max_key, number_rows, with_running_total
from tillhouse.operators.layout import conform_to_schema, combine_metrics
from tillhouse.operators.sizes import estimate_partitions


def day(number):
    return date(2012, 1, 1) + timedelta(number)


def nulls_last(values):
    return [(value is None, value) for value in values]


def test_conform_to_schema_selects_reorders_and_casts_by_name(spark):
    source_df = table(spark, "extra string, b int, a string", [("x", 2, "1")])
    conformed_df = conform_to_schema(
        source_df, StructType.fromDDL("a bigint, b bigint")
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "bigint")]
    assert rows(conformed_df) == [(1, 2)]


def test_conform_to_schema_raises_on_missing_column(spark):
    with pytest.raises(AnalysisException):
        conform_to_schema(
            table(spark, "a int", [(1,)]), StructType.fromDDL("a int, b int")
        )


def test_number_rows_follows_sort_order_across_range_partitions(spark):
    rng = random.Random(1)
    records = [
        (rng.choice(["a", "B", "b ", "", None]), rng.choice([*range(40), None]))
        for _ in range(500)
    ]
    with disable_partition_coalescing(spark):
        numbered_df = number_rows(
            table(spark, "text string, n int", records),
            ascending("text", "n"),
            "key",
            after=10,
        )
    assert sorted(rows(numbered_df)) == [
        (key, *row) for key, row in enumerate(sorted(records, key=nulls_last), 11)
    ]


def test_number_rows_distributes_duplicates_across_tasks(spark):
    duplicates_df = spark.range(4_000, numPartitions=8).select(
        lit("same").alias("text")
    )
    with disable_partition_coalescing(spark):
        numbered_df = number_rows(duplicates_df, ascending("text"), "key")
    assert sorted(rows(numbered_df, "key")) == [(key,) for key in range(1, 4_001)]
    assert len(numbered_df.inputFiles()) >= 4


def test_number_rows_keeps_requested_partitions_for_compressible_duplicates(spark):
    duplicates_df = spark.range(4_000, numPartitions=8).select(
        lit("same").alias("text")
    )
    numbered_df = number_rows(duplicates_df, ascending("text"), "key", partitions=4)
    assert sorted(rows(numbered_df, "key")) == [(key,) for key in range(1, 4_001)]
    assert len(numbered_df.inputFiles()) == 4


def test_partition_estimate_scales_with_size_up_to_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        estimates = [
            estimate_partitions(spark.range(size)) for size in (0, 10, 10**10, 10**15)
        ]
    assert estimates == [2, 2, 2_385, 5_000]


def test_number_rows_handles_empty_input(spark):
    numbered_df = number_rows(table(spark, "n int", []), ascending("n"), "key")
    assert (
        numbered_df.columns,
        rows(numbered_df),
        get_max_key(numbered_df, "key"),
    ) == (["key", "n"], [], 0)


def test_running_total_accumulates_across_blocks(spark):
    values = random.Random(2).choices(range(-5, 20), k=50)
    totals_df = with_running_total(
        table(spark, "at long, value long", enumerate(values, 1)),
        "at",
        "value",
        block_rows=7,
    )
    expected = [(running_total, sum(values)) for running_total in accumulate(values)]
    assert rows(totals_df.orderBy("at"), "running_total", "grand_total") == expected


def test_combine_metrics_returns_one_row_per_group(spark):
    sums_df = table(spark, "market string, sales int", [("North", 5), (None, None)])
    counts_df = table(
        spark, "market string, orders int", [(None, 2), ("North", 1), ("South", 3)]
    )
    assert collect_multiset(
        combine_metrics([sums_df, counts_df], ["market"])
    ) == Counter([("North", 5, 1), (None, None, 2), ("South", None, 3)])


def brute_force_history(observations):
    by_key = defaultdict(lambda: defaultdict(list))
    for key, event_date, *attributes in observations:
        if key is not None and event_date is not None:
            by_key[key][event_date].append(attributes)
    for key, by_date in by_key.items():
        resolved = {
            event_date: tuple(
                next(filter(None, column), None)
                for column in zip(*sorted(by_date[event_date], key=nulls_last))
            )
            for event_date in sorted(by_date)
        }
        lagged = [None, *resolved.values()]
        start_dates = [
            event_date
            for event_date, previous in zip(resolved, lagged)
            if resolved[event_date] != previous
        ]
        for start, next_start in zip(start_dates, [*start_dates[1:], None]):
            yield key, *resolved[start], start, next_start and next_start - timedelta(
                1
            ), next_start is None


@pytest.mark.parametrize("seed", range(3))
def test_history_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    observations = [
        (
            rng.choice([*"abcdef", None]),
            rng.choice([*map(day, range(20)), None]),
            *attributes,
        )
        for attributes in (
            rng.choices(["A", "B", None], [6, 1, 2], k=3) for _ in range(250)
        )
    ]
    df = table(spark, "id string, day date, x string, y string, z string", observations)
    assert collect_multiset(build_history(df, "id", "day", ["x", "y", "z"])) == Counter(
        brute_force_history(observations)
    )


def brute_force_components(edges):
    components = {node: {node} for node, _ in edges}
    for (left_node, left_key), (right_node, right_key) in combinations(edges, 2):
        if left_key is not None and left_key == right_key:
            merged = components[left_node] | components[right_node]
            components.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(component), len(component)) for node, component in components.items()
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    sorted_chain = [
        (f"chain-{number:03d}", f"link-{number + step}")
        for number in range(200)
        for step in (0, 1)
    ]
    hub = [(f"spoke-{number}", "shared") for number in range(60)]
    cycle = [
        (f"ring-{number}", f"arc-{(number + step) % 9}")
        for number in range(9)
        for step in (0, 1)
    ]
    random_edges = [
        (f"t{rng.randrange(80)}", rng.choice([None, f"n{rng.randrange(60)}"]))
        for _ in range(200)
    ]
    edges = (
        sorted_chain
        + hub
        + cycle
        + random_edges
        + [("", ""), ("lonely", None), ("twice", "own"), ("twice", "own")]
    )
    result_df = connected_components(
        table(spark, "id string, name string", edges), "id", "name"
    )
    assert collect_multiset(result_df) == brute_force_components(edges)


def generate_baskets(seed):
    rng = random.Random(seed)
    sizes = [1, 2, 2, 3, 4, 5] * 8 + [9, 12, 12, 20, 25, 30, 30]
    return {
        f"b{number}": sorted(rng.sample(range(30), size))
        for number, size in enumerate(sizes)
    }


def create_basket_items_df(spark, baskets):
    return table(
        spark,
        "basket string, item int",
        [(name, item) for name, items in baskets.items() for item in items],
    )


@pytest.mark.parametrize(
    ("min_baskets", "block_items"), [(1, 4), (2, 4), (3, 1), (3, 4), (3, 100), (6, 8)]
)
def test_frequent_pairs_are_exact_for_any_block_size(spark, min_baskets, block_items):
    baskets = generate_baskets(min_baskets)
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )
    result_df = frequent_pairs(
        create_basket_items_df(spark, baskets), min_baskets, block_items
    )
    assert collect_multiset(result_df) == Counter(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_frequent_pairs_counts_large_baskets_without_enumerating_all_pairs(spark):
    # Enumerating all item pairs in these two baskets would produce ten billion rows.
    large_baskets_df = spark.range(200_000).select(
        concat(lit("giant-"), col("id") % 2).alias("basket"),
        (col("id") / 2).cast("int").alias("item"),
    )
    basket_items_df = large_baskets_df.unionByName(
        create_basket_items_df(spark, {"x": [5, 70_000], "y": [5, 70_000, -1]})
    )
    assert rows(frequent_pairs(basket_items_df, min_baskets=3)) == [(5, 70_000, 4)]


@pytest.mark.parametrize("min_baskets", [7, 9, 100])
def test_frequent_itemsets_match_brute_force(spark, min_baskets):
    baskets = {
        name: [item % 9 for item in items]
        for name, items in generate_baskets(4).items()
    }
    counts = Counter(
        subset
        for items in baskets.values()
        for size in range(1, 10)
        for subset in combinations(sorted(set(items)), size)
    )
    result_df = frequent_itemsets(create_basket_items_df(spark, baskets), min_baskets)
    assert Counter(
        (tuple(items), count) for items, count in rows(result_df)
    ) == Counter(
        (subset, count) for subset, count in counts.items() if count >= min_baskets
    )
