import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, when

from tests.llm.corpus import read_records, with_conflicting_columns
from tests.support import collect_multiset, rows, table
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards

ITEMS_SCHEMA = "id long, team long, size long"


def shard_items(items_df, num_shards):
    return assign_shards(
        items_df, col("team"), col("size"), num_shards, order_by=["id"]
    )


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_single_partition_matches_sequential_greedy_assignment(spark):
    rng = random.Random(1)
    items = [
        (item_id, rng.randrange(120), int(rng.paretovariate(1)))
        for item_id in range(400)
    ]
    sizes, loads, expected = Counter(), [0] * 7, {}
    for _, group_key, size in items:
        sizes[group_key] += size
    for group_key in sorted(
        sizes, key=lambda group_key: (-sizes[group_key], group_key)
    ):
        expected[group_key] = loads.index(min(loads))
        loads[expected[group_key]] += sizes[group_key]
    assert set(
        rows(shard_items(table(spark, ITEMS_SCHEMA, items), 7), "team", "shard")
    ) == set(expected.items())


def test_parallel_assignment_isolates_skewed_group_and_balances_other_shards(
    without_broadcasts,
):
    id_col = col("id")
    group_key = when(id_col % 3 == 0, -1).otherwise(id_col)
    size = pmod(F.hash(id_col), lit(1_000))
    items_df = without_broadcasts.range(60_000).withColumns(
        {"team": group_key, "size": size}
    )
    sharded_df = shard_items(items_df, 5)
    *other_shards, (_, groups_in_largest_shard) = sorted(
        rows(
            sharded_df.groupBy("shard")
            .agg(F.sum("size"), count_distinct("team"))
            .drop("shard")
        )
    )
    assert groups_in_largest_shard == 1
    assert other_shards[-1][0] - other_shards[0][0] < 1_000
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert collect_multiset(
        shard_items(items_df.repartition(3), 5)
    ) == collect_multiset(sharded_df)


def test_document_shards_colocates_duplicate_texts_in_balanced_shards(
    spark, sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_records(sample_dir, "documents")
    }
    actual = rows(queries.document_shards(spark, sample_dir))
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert_contiguous_slots([row[4:6] for row in actual])
    loads, shards_by_text = [0] * 24, defaultdict(set)
    for doc_id, size, _, _, shard, _, _ in actual:
        loads[shard] += size
        shards_by_text[texts[doc_id]].add(shard)
    assert (
        max(loads) < 1.005 * min(loads) and max(map(len, shards_by_text.values())) == 1
    )


def test_handles_edge_case_rows(spark):
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        [(1, None, 5), (None, None, None), (2, 7, 2**40), (2, 7, 2**40), (3, 8, 5)],
    )
    sharded_df = shard_items(
        with_conflicting_columns(items_df, "shard", "slot", "lane", "rows"), 4
    )
    assert collect_multiset(sharded_df, "id", "shard", "slot", "lane") == Counter(
        (*assignment, "lane")
        for assignment in [(2, 0, 0), (2, 0, 1), (None, 1, 0), (1, 1, 1), (3, 2, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_items(table(spark, ITEMS_SCHEMA, []), 3).isEmpty()
