"""Exact top-k inner product search using score-at-a-time traversal of impact-ordered index shards."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

_IMPACT_LEVELS = 32
_QUERY_BATCH_SIZE = 256

# The inner product of two vectors fits in a long if both squared norms are below this limit.
_SQUARED_NORM_LIMIT = 2.0**62


def quantise(embedding: Column, scale: int) -> Column:
    """Return floor(`scale` * x) for each component, or null if any is null, non-finite or overflows a long."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return when(
        forall(scaled, lambda x: F.abs(x) < 2.0**63),
        transform(scaled, lambda x: floor(x)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 4_096,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. The candidate with the query's
    own id is excluded, and all others are returned if there are fewer than `k`. Ties are broken by the smaller id.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector. A row
    is dropped if its id, vector or any component is null, or if its norm (2^31 or more) could overflow a score.

    Candidates are hash-partitioned into shards of about `shard_rows` and queries into blocks of about
    `block_queries`. Each task searches one shard for one block, so memory is bounded and nothing is broadcast.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise ValueError("k, shard_rows and block_queries must be at least 1.")
    queries = materialize(_prepare_vectors(queries))
    candidates = materialize(_prepare_vectors(candidates))
    num_buckets = {
        "shard": candidates.count() // shard_rows + 1,
        "block": queries.count() // block_queries + 1,
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        bucketed = df.withColumn(
            hash_col, pmod(xxhash64("vec_id"), lit(num_buckets[hash_col])).cast("int")
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_buckets[replica_col] - 1)))
        ).groupBy(*num_buckets)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if block.num_rows and shard.num_rows:
            num_dims = max(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (block, shard)
            )
            index = ImpactIndex(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], num_dims)
            )
            for batch in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
                results += index.search(
                    batch["vec_id"].to_numpy(), _to_matrix(batch["vector"], num_dims), k
                )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    cogrouped = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(candidates, "shard", "block")
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_rows = df.filter(isnotnull("vec_id") & (squared_norm < _SQUARED_NORM_LIMIT))
    return valid_rows.groupBy(col("vec_id").cast("long")).agg(
        F.max("vector").cast("array<long>").alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


class ImpactIndex:
    """Inverted index of vector components, with postings segmented by dimension and signed, quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._step = int(np.abs(vectors).max(initial=0)) // _IMPACT_LEVELS + 1
        self._levels = np.abs(vectors) // self._step
        self._impacts = np.sign(vectors) * self._levels * self._step
        rows, dimensions = np.nonzero(self._levels)
        impacts = self._impacts[rows, dimensions]
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        rows = rows[order]
        dimensions = dimensions[order]
        impacts = impacts[order]
        starts = np.flatnonzero(
            np.diff(impacts, prepend=0) | np.diff(dimensions, prepend=-1)
        )
        self._segments = [[] for _ in range(_IMPACT_LEVELS)]
        for start, end in pairwise([*starts, len(rows)]):
            impact = int(impacts[start])
            self._segments[abs(impact) // self._step].append(
                (impact, dimensions[start], rows[start:end])
            )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield a three-row array per query: the query id, its top `k` candidate ids and their exact scores.

        Segments are added to every query's accumulators in descending impact order. Each time the impact halves, a
        query terminates early if all but a few rows are provably outside its top `k`. The remaining candidates are
        then rescored exactly.
        """
        score_bound = _l2_norms(queries).max() * _l2_norms(self._vectors).max()
        weights = np.ascontiguousarray(
            queries.T, np.int32 if score_bound < 2**30 else np.int64
        )
        scores = np.zeros((len(self._ids), len(queries)), weights.dtype)
        rescore_limit = k + len(self._ids) // 16
        for level in reversed(range(1, _IMPACT_LEVELS)):
            for impact, dimension, rows in self._segments[level]:
                scores[rows] += impact * weights[dimension]
            if level.bit_count() == 1 and len(queries):
                candidate_mask = self._possible_members(scores, queries, level, k)
                done = (candidate_mask.sum(axis=0) <= rescore_limit) | (level == 1)
                for query_idx in np.flatnonzero(done):
                    yield self._rescored(
                        candidate_mask[:, query_idx],
                        query_ids[query_idx],
                        queries[query_idx],
                        k,
                    )
                query_ids = query_ids[~done]
                queries = queries[~done]
                scores = scores.compress(~done, axis=1)
                weights = weights.compress(~done, axis=1)
            if not len(queries):
                return

    def _possible_members(
        self, scores: np.ndarray, queries: np.ndarray, level: int, k: int
    ) -> np.ndarray:
        """Return a mask of rows that can still reach each query's top `k` after adding segments at or above `level`.

        A row's remaining score is bounded by the query norm times the norm of the row's residual. The threshold is
        the lowest exact score among the current top k + 1 rows, since one of them may be the query's own row.
        """
        if len(self._ids) <= k + 1:
            return np.ones(scores.shape, bool)
        top_rows = np.argpartition(scores, -k - 1, axis=0)[-k - 1 :]
        threshold = np.min(
            [(self._vectors[rows] * queries).sum(axis=1) for rows in top_rows], axis=0
        )
        residuals = self._vectors - np.where(self._levels >= level, self._impacts, 0)
        max_gain = np.outer(_l2_norms(residuals), _l2_norms(queries) * (1 + 1e-9))
        return max_gain >= threshold - scores

    def _rescored(
        self, candidate_mask: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> np.ndarray:
        rows = np.flatnonzero(candidate_mask & (self._ids != query_id))
        scores = self._vectors[rows] @ query
        top_indices = np.lexsort((self._ids[rows], -scores))[:k]
        return np.stack(
            [
                np.full(len(top_indices), query_id),
                self._ids[rows[top_indices]],
                scores[top_indices],
            ]
        )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)
