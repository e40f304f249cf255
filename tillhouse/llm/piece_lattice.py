"""Batched segmentation of words into vocabulary pieces, using vectorized Viterbi decoding in NumPy."""

from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_DIRECTORY_BITS = 20
_PAIR_CACHE_SIZE = 1_048_573
_CHARS_PER_BATCH = 1 << 16

# Window size and overlap, in characters, for segmenting words longer than one window. Neither affects results.
WINDOW, OVERLAP = 96, 32


def _hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * _HASH_BASE % (1 << 64)
    return value


class PieceHashIndex:
    """Sorted hash index of all pieces and their prefixes. A directory keyed by the leading bits speeds up lookups."""

    MISSING, BEGINNING = -2, -1

    def __init__(self, ids: Mapping[str, int]):
        prefixes = {
            piece[:end]: self.BEGINNING for piece in ids for end in range(1, len(piece))
        }
        entries = sorted(
            (_hash(text), piece_id) for text, piece_id in (prefixes | ids).items()
        )
        keys, values = zip(*entries, ((1 << 64) - 1, self.MISSING))
        self.longest = max(map(len, ids))
        self._keys = np.array(keys, np.uint64)
        self._ids = np.array(values, np.int32)
        bounds = (
            np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << 64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, bounds).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, `BEGINNING` if it only matches a prefix, or `MISSING` otherwise."""
        positions = self._directory[(hashes >> 64 - _DIRECTORY_BITS).view(np.int64)]
        unresolved = np.flatnonzero(self._keys[positions] < hashes)
        positions[unresolved] = np.searchsorted(self._keys, hashes[unresolved])
        return np.where(
            self._keys[positions] == hashes, self._ids[positions], self.MISSING
        )


class BpeMergeOrder:
    """Determines which pieces can be adjacent under byte-pair encoding (BPE).

    A sequence of pieces is the BPE tokenization if and only if every adjacent pair, encoded in isolation, yields the
    same two pieces (Berglund and van der Merwe, 2023). With all other transitions disallowed, a word's lattice has
    exactly one path. `_scores`, `_heads` and `_tails` record each piece's merge history: at each step, the score of
    the next merge and the current first and last parts.
    """

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, piece_index: PieceHashIndex
    ):
        self._keys = piece_index
        self._piece_scores = np.append(scores, [-np.inf, -np.inf])
        # The extra last row is a start-of-word sentinel. Like the unknown piece, it never merges.
        shape = (len(scores) + 1, piece_index.longest)
        self._scores = np.full(shape, -np.inf, np.float32)
        self._heads = np.full(shape, -1, np.int32)
        self._tails = np.full(shape, -1, np.int32)
        self._hashes = np.zeros(shape[0], np.uint64)
        self._shifts = np.zeros(shape[0], np.uint64)
        self._reachable = np.ones(shape[0], bool)
        self._pairs = self._verdicts = None
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            self._hashes[piece_id], self._shifts[piece_id] = _hash(piece), pow(
                _HASH_BASE, len(piece), 1 << 64
            )
            parts = list(piece)
            for step in range(len(piece)):
                self._heads[piece_id, step], self._tails[piece_id, step] = ids.get(
                    parts[0], -1
                ), ids.get(parts[-1], -1)
                merge_scores = [
                    score_by_piece.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                best_score = self._scores[piece_id, step] = max(
                    merge_scores, default=-np.inf
                )
                if best_score == -np.inf:
                    break
                i = merge_scores.index(best_score)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._reachable[piece_id] = len(parts) == 1

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` piece can follow its `left` piece. `left` is -1 at the start of a word."""
        if self._pairs is None:
            self._pairs, self._verdicts = np.full(_PAIR_CACHE_SIZE, -1), np.zeros(
                _PAIR_CACHE_SIZE, bool
            )
        pair_keys = (left.astype(np.int64) + 1) * len(self._hashes) + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        is_allowed = self._verdicts[slots]
        if len(misses := np.flatnonzero(self._pairs[slots] != pair_keys)):
            is_allowed[misses] = self._replay(left[misses], right[misses])
            self._pairs[slots[misses]], self._verdicts[slots[misses]] = (
                pair_keys[misses],
                is_allowed[misses],
            )
        return is_allowed

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges (highest score first, then leftmost), rejecting pairs with a cross-piece merge."""
        is_allowed = self._reachable[right]
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_ids, right_ids = left[active], right[active]
            tail = self._tails[left_ids, left_step]
            head = self._heads[right_ids, right_step]
            merged_ids = self._keys.find(
                self._hashes[tail] * self._shifts[head] + self._hashes[head]
            )
            boundary_score = np.where(
                (tail >= 0) & (head >= 0), self._piece_scores[merged_ids], -np.inf
            )
            left_score = self._scores[left_ids, left_step]
            right_score = self._scores[right_ids, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_allowed[active[crosses_boundary]] = False
            pending = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_first = left_score >= right_score
            active = active[pending]
            left_step = (left_step + left_first)[pending]
            right_step = (right_step + ~left_first)[pending]
        return is_allowed


class Viterbi:
    """Finds the highest-scoring path through each word's piece lattice, optionally constrained by a `BpeMergeOrder`."""

    def __init__(
        self,
        piece_index: PieceHashIndex,
        scores: np.ndarray,
        unk_id: int,
        merge_order: BpeMergeOrder | None,
    ):
        self._keys = piece_index
        self._scores = scores
        self._unknown = unk_id
        self._merges = merge_order

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment the words delimited by `offsets`, returning the id of the piece ending at each position, or -1."""
        piece_ids = np.empty(len(code_points), np.int32)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_windowed = (lengths > WINDOW) & (self._merges is not None)
        for length in np.unique(lengths[~is_windowed]):
            for positions, paths in self._batches(
                code_points, starts[lengths == length], length
            ):
                piece_ids[positions] = paths
        if is_windowed.any():
            self._splice_windows(
                code_points,
                list(zip(starts[is_windowed], offsets[1:][is_windowed])),
                piece_ids,
            )
        return piece_ids

    def _batches(
        self, code_points: np.ndarray, starts: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (positions, paths) for equal-length spans in batches of bounded size, with one span per column."""
        for batch_starts in np.array_split(
            starts, min(len(starts), len(starts) * length // _CHARS_PER_BATCH + 1)
        ):
            positions = np.arange(length)[:, None] + batch_starts
            yield positions, self._paths(code_points[positions])

    def _splice_windows(
        self,
        code_points: np.ndarray,
        words: list[tuple[int, int]],
        piece_ids: np.ndarray,
    ) -> None:
        """Fill `piece_ids` in place for long words by decoding overlapping windows in batches, like short words.

        Each window is spliced in at a piece it shares with the path so far. Every adjacent pair then still satisfies
        the `BpeMergeOrder`, so the result is exact. If there is no shared piece, e.g. when the window is misaligned
        with a long run of one character, it is decoded again from progressively earlier piece boundaries.
        """

        @lru_cache(maxsize=1_024)
        def decode_span(span: bytes) -> np.ndarray:
            return self._paths(np.frombuffer(span, code_points.dtype)[:, None])[:, 0]

        windows = [
            (word_start, start)
            for word_start, word_end in words
            for start in (
                *range(word_start, word_end - WINDOW, WINDOW - OVERLAP),
                word_end - WINDOW,
            )
        ]
        batches = self._batches(code_points, np.array(windows)[:, 1], WINDOW)
        decoded_end = 0
        for (word_start, start), path in zip(
            windows, (path for _, paths in batches for path in paths.T)
        ):
            end, splice_offset = start + WINDOW, 0
            while start > word_start and not (
                splice_offset := _find_first_shared_piece_end(
                    piece_ids[start:decoded_end], path
                )
            ):
                start = max(2 * start - decoded_end, word_start)
                while start > word_start and piece_ids[start - 1] < 0:
                    start -= 1
                path = decode_span(code_points[start:end].tobytes())
            piece_ids[start + splice_offset : end], decoded_end = (
                path[splice_offset:],
                end,
            )

    def _paths(self, words: np.ndarray) -> np.ndarray:
        """Decode a code point matrix (one word per column) into the id of the piece ending at each position, or -1."""
        length, num_words = words.shape
        lattice = self._lattice(words)
        all_words = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words), np.float32)
        last_pieces = np.full((length + 1, num_words), -1, np.int32)
        backpointers = np.zeros((length + 1, num_words), np.int32)
        for end in range(1, length + 1):
            pieces = lattice[:end, end - 1]
            length_idx, word_idx = np.nonzero(pieces >= 0)
            start = end - 1 - length_idx
            piece = pieces[length_idx, word_idx]
            path_scores = best_scores[start, word_idx] + self._scores[piece]
            if self._merges:
                path_scores[
                    ~self._merges.allows(last_pieces[start, word_idx], piece)
                ] = -np.inf
            totals = np.full(pieces.shape, -np.inf, np.float32)
            totals[length_idx, word_idx] = path_scores
            # Break ties in favor of the longest piece.
            best_idx = len(totals) - 1 - totals[::-1].argmax(axis=0)
            best_scores[end], last_pieces[end], backpointers[end] = (
                totals[best_idx, all_words],
                pieces[best_idx, all_words],
                end - 1 - best_idx,
            )

        path = np.full((length, num_words), -1, np.int32)
        word_idx = all_words
        end = np.full(num_words, length)
        while len(word_idx):
            path[end - 1, word_idx] = last_pieces[end, word_idx]
            end = backpointers[end, word_idx]
            word_idx, end = word_idx[end > 0], end[end > 0]
        return path

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice of piece ids, indexed by [piece length - 1, end position, word]. Negative means no piece.

        Each pass extends the substrings by one character, as long as they remain a prefix of some piece.
        """
        char_codes = words.astype(np.uint64).ravel() + 1
        stride = words.shape[1]
        ends = np.arange(words.size)
        hashes = np.zeros(words.size, np.uint64)
        layers = []
        while len(ends):
            hashes = (hashes + char_codes[ends]) * np.uint64(_HASH_BASE)
            piece_ids = self._keys.find(hashes)
            layers.append(np.full(words.size, -1, np.int32))
            layers[-1][ends] = piece_ids
            extendable = np.flatnonzero(
                (piece_ids != PieceHashIndex.MISSING) & (ends < words.size - stride)
            )
            ends = ends[extendable] + stride
            hashes = hashes[extendable]
        layers[0][layers[0] < 0] = self._unknown
        return np.stack(layers).reshape(-1, *words.shape)


def _find_first_shared_piece_end(
    shorter_path: np.ndarray, longer_path: np.ndarray
) -> int:
    """Return the exclusive end offset of the first piece shared by both paths, or 0 if there is none."""
    shared_ends = np.flatnonzero(
        (shorter_path >= 0) & (shorter_path == longer_path[: len(shorter_path)])
    )
    return shared_ends[0] + 1 if len(shared_ends) else 0
