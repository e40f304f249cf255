"""Remove long duplicate substrings by compacting a word-level de Bruijn graph.

Each window of k words is an edge, and each text is a walk over its windows. A repeated passage is a path whose
edges are traversed more than once.

1. Group edges by minimiser, as in BCALM 2 (Chikhi, Limasset and Medvedev, 2016). Equal edges have equal
   minimisers, so edges whose minimiser occurs only once (the vast majority) are never shuffled.
2. Count the remaining edges. Join each repeated edge to its successor and merge the two if no walk enters
   or leaves between them. Merged edges form a nonbranching path.
3. Locate each path by its first edge, since the whole path occurs wherever that edge does. Re-read the words at
   those offsets and accept a span as a duplicate only if another span has the same SHA-256.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    last,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.columns import shields_other_columns
from tillhouse.llm.kmers import DeBruijnWalks
from tillhouse.llm.texts import bounded_batches, digest, utf8
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, workspace

# An edge has a 128-bit key: the hash of its minimiser and the hash of its words.
_EDGE_KEY_COLUMNS = ["anchor", "label"]


@shields_other_columns
def remove_repeated_spans(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from `text` every word covered by a window of `window_words` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and windows are matched on the original input.
    Returns every row with `text` (the remaining words joined by single spaces), `n_words`, `n_removed` and
    `removed_spans` (disjoint word ranges with a zero-based `start` and an exclusive `end`). These overwrite
    columns of the same name; other columns pass through.

    Null text has no words and becomes an empty string. Duplicate rows count as repeats, and ids are ignored.
    Texts are never truncated.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    with_digest = docs.withColumn("_digest", digest(utf8()))
    spans = _find_repeated_spans(
        with_digest.select(col("_digest").alias("digest"), utf8().alias("text")),
        window_words,
    )
    with_spans = lookup_join(
        with_digest, spans.toDF("_digest", "_spans"), ["_digest"], "left"
    )
    removed_spans = coalesce("_spans", array())
    deduplicated = with_spans.withColumn(
        "_cut", _make_remove_spans_udf()(utf8(), removed_spans)
    )
    return deduplicated.withColumns(
        {
            "text": col("_cut.text").cast("string"),
            "n_words": col("_cut.n_words"),
            "n_removed": col("_cut.n_removed"),
            "removed_spans": removed_spans,
        }
    ).drop("_digest", "_spans", "_cut")


def _find_repeated_spans(texts: DataFrame, k: int) -> DataFrame:
    """Return the sorted repeated `spans` for each text `digest` that has any."""
    spark = texts.sparkSession
    with workspace(spark) as persist_result:
        candidates = _find_candidate_texts(texts, k)
        with workspace(spark) as persist_spans:
            schema = "digest binary, start int, copies long, anchor long, label long, length int, successor long"
            edges = materialize(
                candidates.mapInArrow(partial(_extract_edges, k=k), schema)
            )
            path_starts = lookup_join(
                edges,
                materialize(_paths(edges)),
                _EDGE_KEY_COLUMNS,
                row_id=["digest", "start"],
            )
            span = struct(
                "start", (col("start") + col("path_length") + k - 1).alias("end")
            )
            spans = persist_spans(
                path_starts.groupBy("digest").agg(collect_list(span).alias("spans"))
            )
        return persist_result(
            _merge_spans(
                _verified(
                    candidates.select("digest", "text", "copies").join(spans, "digest")
                )
            )
        )


def _find_candidate_texts(texts: DataFrame, k: int) -> DataFrame:
    """Return each distinct text that has a repeated minimiser, with its number of `copies` and the matching `runs`.

    A run is a sequence of consecutive edges around one occurrence of a minimiser. It is flagged `whole` if all runs
    of that minimiser are identical. No walk branches within such a run, so it is added to the graph as a single edge.
    """
    with workspace(texts.sparkSession) as persist_result:
        schema = "digest binary, start int, length int, anchor long, label long"
        runs = materialize(texts.mapInArrow(partial(_extract_runs, k=k), schema))
        minimisers = runs.groupBy("anchor").agg(
            count("*").alias("uses"), (F.min("label") == F.max("label")).alias("whole")
        )
        minimisers = materialize(minimisers.filter(col("uses") > 1).drop("uses"))
        candidate_runs = lookup_join(runs.drop("label"), minimisers, ["anchor"])
        run_counts = candidate_runs.groupBy("digest", "start", "whole").agg(
            count("*").alias("copies")
        )
        runs_by_text = run_counts.groupBy("digest").agg(
            F.max("copies").alias("copies"),
            sort_array(collect_list(struct("start", "whole"))).alias("runs"),
        )
        return persist_result(
            texts.dropDuplicates(["digest"]).join(materialize(runs_by_text), "digest")
        )


def _extract_runs(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text"):
        walks = DeBruijnWalks(batch["text"].to_pylist(), k)
        first_edges = walks.run_firsts
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(walks.rows[first_edges]),
                "start": walks.starts[first_edges],
                "length": walks.run_lengths,
                "anchor": walks.anchors[first_edges],
                "label": walks.run_labels,
            }
        )


def _extract_edges(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of the candidate runs, each with its `successor` label if that edge is also a candidate."""
    for batch in bounded_batches(batches, "text"):
        walks = DeBruijnWalks(batch["text"].to_pylist(), k)
        candidate_runs = batch["runs"].flatten()
        runs = walks.runs_at(
            pc.list_parent_indices(batch["runs"]).to_numpy(),
            candidate_runs.field("start").to_numpy(),
        )
        edges, labels, lengths = walks.edges_of(
            runs, candidate_runs.field("whole").to_numpy(zero_copy_only=False)
        )
        row_indices = walks.rows[edges]
        has_successor = (np.roll(edges, -1) == edges + lengths) & (
            np.roll(row_indices, -1) == row_indices
        )
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(row_indices),
                "start": walks.starts[edges],
                "copies": batch["copies"].take(row_indices),
                "anchor": walks.anchors[edges],
                "label": labels,
                "length": lengths,
                "successor": pa.array(np.roll(labels, -1), mask=~has_successor),
            }
        )


def _paths(edges: DataFrame) -> DataFrame:
    """Return the first edge and `path_length` of every maximal nonbranching path of repeated edges.

    Merged edges always occur together, so they are adjacent in the first text that contains them. A path of any
    length can therefore be built with one join and one aggregation within that text.
    """
    edge_counts = edges.groupBy(*_EDGE_KEY_COLUMNS, "length").agg(
        F.sum("copies").alias("walks"),
        F.min(struct("digest", "start")).alias("first"),
        (
            bool_and(isnotnull("successor"))
            & (F.min("successor") == F.max("successor"))
        ).alias("one_way_out"),
    )
    repeated_edges = materialize(
        edge_counts.filter(col("walks") > 1).select(
            "first.*", *_EDGE_KEY_COLUMNS, "length", "walks", "one_way_out"
        )
    )
    # If an edge always leads to the same successor and their counts match, the successor has no other predecessor.
    merge_points = repeated_edges.filter("one_way_out").select(
        "digest",
        (col("start") + col("length")).alias("start"),
        "walks",
        lit(True).alias("glued"),
    )
    head = when(isnull("glued"), struct("start", *_EDGE_KEY_COLUMNS))
    linked_edges = repeated_edges.join(
        merge_points, ["digest", "start", "walks"], "left"
    )
    with_head = linked_edges.withColumn(
        "head", last(head, True).over(Window.partitionBy("digest").orderBy("start"))
    )
    paths = with_head.groupBy("digest", "head").agg(
        F.sum("length").cast("int").alias("path_length")
    )
    return paths.select("head.anchor", "head.label", "path_length")


def _verified(candidates: DataFrame) -> DataFrame:
    """Return the candidate spans whose content hash occurs at least twice."""
    hashed_spans = materialize(
        candidates.mapInArrow(
            _hash_spans, "digest binary, copies long, start int, end int, words binary"
        )
    )
    repeated_hashes = (
        hashed_spans.groupBy("words")
        .agg(F.sum("copies").alias("places"))
        .filter(col("places") > 1)
    )
    return lookup_join(
        hashed_spans,
        repeated_hashes,
        ["words"],
        "left_semi",
        row_id=["digest", "start"],
    )


def _hash_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text"):
        digests = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = text.split()
            digests += (
                hashlib.sha256(b" ".join(words[span["start"] : span["end"]])).digest()
                for span in spans
            )
        row_indices, spans = (
            pc.list_parent_indices(batch["spans"]),
            batch["spans"].flatten(),
        )
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(row_indices),
                "copies": batch["copies"].take(row_indices),
                "start": spans.field("start"),
                "end": spans.field("end"),
                "words": pa.array(digests, pa.binary()),
            }
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans and collect them into a sorted array."""
    window = Window.partitionBy("digest").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_starts = spans.withColumn(
        "opening", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    )
    merged = with_starts.select(
        "digest", F.max("opening").over(window).alias("start"), "end"
    )
    merged = merged.groupBy("digest", "start").agg(F.max("end").alias("end"))
    return merged.groupBy("digest").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _make_remove_spans_udf():
    result_type = pa.struct(
        {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )

    def remove_spans(text: pa.Scalar, spans: pa.Scalar) -> tuple[bytes, int, int]:
        words = text.as_py().split()
        retained_words = []
        offset = 0
        for span in spans.as_py():
            retained_words += words[offset : span["start"]]
            offset = span["end"]
        retained_words += words[offset:]
        return b" ".join(retained_words), len(words), len(words) - len(retained_words)

    @arrow_udf("text binary, n_words long, n_removed long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(remove_spans, texts, spans), result_type, size=len(texts))

    return remove_spans_udf
