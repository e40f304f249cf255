"""Hash the word k-mers of a batch of texts and split them into runs by minimiser."""

from collections.abc import Sequence

import numpy as np
import xxhash

# An odd multiplier, so that it has an inverse modulo 2^64, and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class DeBruijnWalks:
    """All k-word windows in a batch of texts, indexed in text order as the edges of a de Bruijn graph.

    For each edge, `rows` holds its text index, `starts` its word offset, `labels` its hash, and `anchors` its
    minimiser: the smallest hash among its m-mers, where m is about k / 3. A run consists of the edges that share the
    same rightmost occurrence of their minimiser, so it never contains a duplicate edge. For each run, `run_firsts`
    holds its first edge index, `run_lengths` its edge count and `run_labels` a hash of its edges.
    """

    def __init__(self, texts: Sequence[bytes], k: int):
        hashes_by_text = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        word_counts = np.array([len(word_hashes) for word_hashes in hashes_by_text])
        edge_counts = np.maximum(word_counts - k + 1, 0)
        self._first_edges = np.cumsum(edge_counts) - edge_counts
        self.rows = np.repeat(np.arange(len(texts)), edge_counts)
        self.starts = _concat_ranges(edge_counts).astype(np.int32)

        word_hashes = np.concatenate([*hashes_by_text, np.zeros(k, np.uint64)])
        offsets = (np.cumsum(word_counts) - word_counts)[self.rows] + self.starts
        m = k // 3 + 1
        kmer_hashes, mmer_hashes = _compute_rolling_hashes(word_hashes, k, m)
        labels = kmer_hashes[offsets]
        minimisers = _sliding_minimum(mmer_hashes, k - m + 1)[offsets]
        is_run_start = (
            (self.starts == 0)
            | (minimisers != np.roll(minimisers, 1))
            | (mmer_hashes[offsets + k - m] == minimisers)
        )
        self.labels = labels.view(np.int64)
        self.anchors = minimisers.view(np.int64)

        self.run_firsts = np.flatnonzero(is_run_start)
        self.run_lengths = np.diff(self.run_firsts, append=len(labels)).astype(np.int32)
        positional_hashes = _mix64(
            labels + _concat_ranges(self.run_lengths).astype(np.uint64)
        )
        self.run_labels = np.add.reduceat(positional_hashes, self.run_firsts).view(
            np.int64
        )

    def runs_at(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the runs that start at the given word offsets in the given texts."""
        return np.searchsorted(self.run_firsts, self._first_edges[rows] + starts)

    def edges_of(
        self, runs: np.ndarray, collapse: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edge indices, labels and lengths for `runs`. A run flagged in `collapse` becomes one long edge."""
        edge_counts = np.where(collapse, 1, self.run_lengths[runs])
        runs = np.repeat(runs, edge_counts)
        collapse = np.repeat(collapse, edge_counts)
        edges = self.run_firsts[runs] + _concat_ranges(edge_counts)
        labels = np.where(collapse, self.run_labels[runs], self.labels[edges])
        return edges, labels, np.where(collapse, self.run_lengths[runs], 1)


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each `n` in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _mix64(values: np.ndarray) -> np.ndarray:
    for multiplier in _SPLITMIX_MULTIPLIERS:
        values = (values ^ values >> 30) * np.uint64(multiplier)
    return values ^ values >> 31


def _compute_rolling_hashes(word_hashes: np.ndarray, *widths: int) -> list[np.ndarray]:
    """Compute the polynomial hash of every sliding window of each width from a single prefix sum."""
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
    return [
        _mix64(
            (prefix_sums[width:] - prefix_sums[:-width])
            * inverses[: len(word_hashes) - width + 1]
        )
        for width in widths
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
