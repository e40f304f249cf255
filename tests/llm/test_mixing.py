import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, format_string, lit

from tests.llm.corpus import read_records, with_conflicting_columns
from tests.support import (
    collect_multiset,
    disable_partition_coalescing,
    recorded_stages,
    rows,
    table,
)
from tillhouse.llm import mixing, queries
from tillhouse.llm.texts import WORD_PATTERN

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def compute_expected_targets(sizes):
    """Compute weighted targets, iteratively capping each source at twice its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_near_targets(mixed_df):
    by_source = defaultdict(list)
    for source, *row in rows(
        mixed_df, "source", "size", "copies", "source_size", "target"
    ):
        by_source[source].append(row)
    sizes = {
        source: sum(size or 0 for size, *_ in docs)
        for source, docs in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        docs = by_source[source]
        assert all(
            row[2:] == [sizes[source], pytest.approx(target)] and 0 <= row[1] <= 2
            for row in docs
        )
        sampled_size = sum((size or 0) * copies for size, copies, *_ in docs)
        assert abs(sampled_size - target) <= max(size or 0 for size, *_ in docs) / 2


def test_source_mix_is_within_half_a_document_of_each_target(
    without_broadcasts, sample_dir
):
    mixed_df = queries.source_mix(without_broadcasts, sample_dir)
    sizes = [
        (doc["doc_id"], len(re.findall(WORD_PATTERN, doc["text"])))
        for doc in read_records(sample_dir, "documents")
    ]
    assert collect_multiset(
        mixed_df.filter("taken = size * copies"), "doc_id", "size"
    ) == Counter(sizes)
    assert_near_targets(mixed_df)


def test_sampling_probability_is_proportional_to_size_and_capped_at_one(spark):
    size = lit([10, 30, 60, 500])[col("id") % 4]
    docs_df = spark.range(40_000).select(
        col("id").alias("doc_id"), lit("web").alias("source"), size.alias("size")
    )
    # A rate of 0.01 samples 1 + 9 + 36 + 500 of every 600 words, in addition to one full copy.
    targets = mixing.compute_source_targets(
        docs_df, [1], scale=1 + 546 / 600, max_copies=2
    )
    mixed_df = mixing.with_copies(docs_df, mixing.plan_mix(docs_df, targets))
    sample_rates = dict(rows(mixed_df.groupBy("size").agg(avg("copies") - 1)))
    assert (
        sample_rates == pytest.approx({10: 0.1, 30: 0.3, 60: 0.6, 500: 1}, abs=0.015)
        and sample_rates[500] == 1
    )
    assert collect_multiset(
        mixing.with_copies(docs_df, mixing.plan_mix(docs_df.repartition(3), targets))
    ) == collect_multiset(mixed_df)
    assert collect_multiset(
        mixing.with_copies(docs_df, mixing.plan_mix(docs_df, targets, seed=1))
    ) != collect_multiset(mixed_df)


def test_targets_for_many_sources_avoid_single_partition_shuffle(spark):
    size = F.pow(1.001, col("id") * 7 % 9_000).cast("long")
    docs_df = spark.range(30_000).select(
        format_string("host%d", "id").alias("source"), size.alias("size")
    )
    with disable_partition_coalescing(spark), recorded_stages(spark) as stages:
        targets = dict(
            rows(
                mixing.compute_source_targets(
                    docs_df, (3, 1, 2), scale=1.5, max_copies=2
                ),
                "source",
                "target",
            )
        )
    assert targets == pytest.approx(compute_expected_targets(dict(rows(docs_df))))
    assert max(max(stage["fetched"]) for stage in stages) < 15_000


@pytest.mark.parametrize(
    ("scale", "expected"), [(0, [0, 0, 0]), (2, [20, 0, 14]), (5, [20, 0, 14])]
)
def test_targets_are_clamped_at_extreme_scales(spark, scale, expected):
    docs_df = table(spark, SIZED_DOCS_SCHEMA, [(1, "a", 10), (2, "b", 0), (3, None, 7)])
    targets = mixing.compute_source_targets(docs_df, (0.3, 0.1), scale, max_copies=2)
    assert dict(rows(targets, "source", "target")) == pytest.approx(
        dict(zip(["a", "b", None], expected))
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    sources = ["B", "a", "a", "a", "a", "é", "😀", "￮", None, None]
    records = [
        (doc_id, rng.choice(sources), rng.choice([None, 0, 7, 7, 90]))
        for doc_id in range(300)
    ]
    records += [
        (None, "a", 5),
        (900, "void", 0),
        (901, "Z", 4),
        (901, "Z", 4),
        (902, "a", 3_000),
    ]
    docs_df = with_conflicting_columns(
        table(spark, SIZED_DOCS_SCHEMA, records), "target", "copies", "rate", "amount"
    )
    plan = queries.plan_production_mix(docs_df)
    mixed_df = mixing.with_copies(docs_df, plan)
    assert_near_targets(mixed_df)
    assert mixed_df.filter("coalesce(size, 0) = 0 AND copies > 0").isEmpty()
    expected = Counter(
        (doc_id, copy)
        for doc_id, copies in rows(mixed_df, "doc_id", "copies")
        for copy in range(copies)
    )
    assert (
        collect_multiset(mixing.apply_mix_plan(docs_df, plan), "doc_id", "copy")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, SIZED_DOCS_SCHEMA, [])
    assert mixing.apply_mix_plan(
        docs_df, queries.plan_production_mix(docs_df)
    ).isEmpty()
