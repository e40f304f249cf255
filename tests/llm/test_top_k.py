import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import read_records, with_conflicting_columns
from tests.support import assert_matches_sql, rows, table
from tillhouse.llm import duckdb_sql, queries
from tillhouse.llm.top_k import ImpactIndex, quantise, top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in sorted(query_vectors):
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("largest", [0, 1, 40, 3_000, 10**8])
@pytest.mark.parametrize("count", [1, 6, 7, 300])
def test_index_search_matches_brute_force(largest, count):
    rng = np.random.default_rng(largest + count)
    vectors = rng.integers(-largest, largest + 1, (count, 9)) // rng.choice(
        [1, 1, 30], (count, 1)
    )
    ids = rng.permutation(count)
    actual = np.concatenate(
        list(ImpactIndex(ids, vectors).search(ids[:40], vectors[:40], 5)), axis=1
    )
    pairs = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_top_k(pairs[:40], pairs, 5)
    ]
    assert sorted(actual.T.tolist()) == sorted(expected)


def test_ranks_globally_across_shards_and_blocks_with_duplicate_vectors(spark):
    rng = random.Random(3)
    vectors = [
        (n, [7, -7, 7] if n % 3 else [rng.randint(-9, 9) for _ in range(n % 5)])
        for n in range(300)
    ]
    result_df = top_k(
        table(spark, VECTORS_SCHEMA, vectors[::7]),
        table(spark, VECTORS_SCHEMA, vectors),
        5,
        shard_rows=40,
        block_queries=15,
    )
    assert sorted(rows(result_df)) == list(brute_force_top_k(vectors[::7], vectors, 5))


def test_nearest_embeddings_query_matches_brute_force_and_duckdb(spark, sample_dir):
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_records(sample_dir, "embeddings")
    ]
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, duckdb_sql.NEAREST_EMBEDDINGS)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(rows(result_df)) == list(
        brute_force_top_k([pair for pair in vectors if pair[0] % 50 == 0], vectors, 5)
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [math.nan],
        [math.inf, 1.0],
        [-3e38],
        [1e12],
    ]
    records = [
        *enumerate(invalid_embeddings, 10),
        (None, [1.0]),
        (0, [1.0, -0.3]),
        (0, [1.0, -0.3]),
        (1, []),
        (2, [0.5]),
        (2, [0.1]),
    ]
    embeddings_df = table(spark, "vec_id long, embedding array<float>", records)
    vectors_df = with_conflicting_columns(embeddings_df, "shard", "score").withColumn(
        "vector", quantise(col("embedding"), 4)
    )
    valid_vectors = [(0, [4, -2]), (1, []), (2, [2])]
    assert sorted(rows(top_k(vectors_df, vectors_df, 5))) == list(
        brute_force_top_k(valid_vectors, valid_vectors, 5)
    )


def test_returns_no_rows_if_either_input_is_empty(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    assert (
        rows(top_k(empty_df, single_row_df, 5))
        == rows(top_k(single_row_df, empty_df, 5))
        == []
    )
