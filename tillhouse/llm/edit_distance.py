"""Spark expressions that check whether two strings are within a given edit distance.

Implements Myers' bit-parallel recurrence in Hyyrö's diagonal band (Nordic Journal of Computing, 2003). One integer
holds the deltas between adjacent cells for all diagonals that an alignment within the limit can reach.
"""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    bit_get,
    bitwise_not,
    call_function,
    concat,
    get,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    transform,
    when,
)

MAX_EDITS = 30

# At or above this size, a banded bit-parallel pass is cheaper than Spark's `levenshtein`.
_LONG_STRING_BYTES = 10_000

# Minimum size for trying chunked alignment first, and the number of bytes without a matching chunk before it aborts.
_PIECEWISE_BYTES, _LONGEST_GAP = 800, 1_000
_PIECE = r"(?s).{1,20}"
_END_BYTES = 12
_DRIFT_BYTES = 64

# At or above this size, finding the common prefix and suffix of similar strings is cheaper than aligning them.
_TRIM_THRESHOLD_BYTES = 200

# The most frequent characters in Latin-script text. Any other set would also give a valid bound.
_COUNTED_CHARS = " etaoinsrhld"


def character_counts(text: Column) -> Column:
    """Return the count of each character in `_COUNTED_CHARS`, followed by the count of all other characters."""

    def append_other_count(counts: Column) -> Column:
        return array_append(
            counts,
            aggregate(
                counts, F.length(text), lambda remaining, count: remaining - count
            ),
        )

    size = octet_length(text)
    return _let(
        array(
            *(size - octet_length(replace(text, lit(char))) for char in _COUNTED_CHARS)
        ),
        append_other_count,
    )


def edit_distance_lower_bound(left_counts: Column, right_counts: Column) -> Column:
    """Return a lower bound on the edit distance of two strings, using only their `character_counts`.

    Each edit removes at most one surplus character and adds at most one missing character.
    """
    deltas = [left_counts[i] - right_counts[i] for i in range(len(_COUNTED_CHARS) + 1)]
    return shiftright(reduce(add, map(F.abs, deltas)) + F.abs(reduce(add, deltas)), 1)


def within_any_limit(left: Column, right: Column, limit: Column) -> Column:
    """Like `is_within_edit_distance`, but the band for `limit` does not have to fit in one integer.

    Spark's banded `levenshtein` accepts any limit but is quadratic in the string length. Strings that share a prefix
    or suffix therefore try chunked alignment first, which can confirm a match but not rule one out. Long strings then
    try the widest bit-parallel band. In both cases, common affixes are stripped before falling back to `levenshtein`.
    """

    def is_within_limit(source: Column, target: Column) -> Column:
        return call_function("levenshtein", source, target, limit) >= 0

    def is_trimmed_within_limit(trimmed: Column) -> Column:
        return is_within_limit(trimmed[0], trimmed[1])

    def shares_affix(start: int) -> Column:
        left_affix, right_affix = (
            substring(text.cast("binary"), start, _END_BYTES) for text in (left, right)
        )
        return left_affix == right_affix

    size = octet_length(left)
    is_long = size >= _LONG_STRING_BYTES
    use_fast_path = is_long | (size >= _TRIM_THRESHOLD_BYTES) & (
        shares_affix(1) | shares_affix(-_END_BYTES)
    )
    return (
        when(~use_fast_path, is_within_limit(left, right))
        .when(
            (size >= _PIECEWISE_BYTES)
            & (edit_distance_upper_bound(left, right, limit) <= limit),
            True,
        )
        .when(
            is_long
            & is_within_edit_distance(
                left, right, least(limit, lit(MAX_EDITS)), MAX_EDITS
            ),
            True,
        )
        .otherwise(_let(_strip_common_affixes(left, right), is_trimmed_within_limit))
    )


def edit_distance_upper_bound(left: Column, right: Column, limit: Column) -> Column:
    """Return an upper bound on the edit distance from a greedy alignment, or null if none is found within `limit`.

    Each chunk of `left` is searched for near its expected position in `right`, and only the gaps between matching
    chunks are aligned. The running time is therefore linear in the string length rather than quadratic.
    """

    def make_state(position: Column, gap: Column, edits: Column) -> Column:
        return struct(position.alias("at"), gap.alias("gap"), edits.alias("edits"))

    def add_gap_edits(state: Column, right_gap: Column) -> Column:
        edits = call_function(
            "levenshtein", state["gap"], right_gap, limit - state["edits"]
        )
        return _let(
            edits, lambda distance: when(distance >= 0, state["edits"] + distance)
        )

    def align_chunks(right_bytes: Column) -> Column:
        def advance(state: Column, chunk: Column) -> Column:
            position = state["at"]
            gap = state["gap"]
            edits = state["edits"]
            size = octet_length(chunk)
            lookahead = substring(
                right_bytes, position, octet_length(gap) + size + _DRIFT_BYTES
            ).cast("string")
            skipped = call_function("substring_index", lookahead, chunk, lit(1))
            return (
                when(edits.isNull(), state)
                .when(
                    (gap == "") & lookahead.startswith(chunk),
                    make_state(position + size, gap, edits),
                )
                .when(
                    ~lookahead.contains(chunk),
                    make_state(
                        position, concat(gap, chunk), when(is_short(gap), edits)
                    ),
                )
                .otherwise(
                    make_state(
                        position + octet_length(skipped) + size,
                        lit(""),
                        add_gap_edits(state, skipped),
                    )
                )
            )

        def finish(state: Column) -> Column:
            remainder = substring(right_bytes, state["at"], F.length(right_bytes)).cast(
                "string"
            )
            return when(state["edits"].isNotNull(), add_gap_edits(state, remainder))

        chunks = regexp_extract_all(left, lit(_PIECE), 0)
        return aggregate(chunks, make_state(lit(1), lit(""), lit(0)), advance, finish)

    def is_short(gap: Column) -> Column:
        return octet_length(gap) < _LONGEST_GAP

    return _let(right.cast("binary"), align_chunks)


def is_within_edit_distance(
    left: Column, right: Column, limit: Column, max_limit: int
) -> Column:
    """Check whether at most `limit` code point insertions, deletions and substitutions turn `left` into `right`.

    `max_limit`, from 1 to `MAX_EDITS`, is the largest value `limit` can take and determines the band width.
    """
    if not 1 <= max_limit <= MAX_EDITS:
        raise ValueError(f"max_limit must be from 1 to {MAX_EDITS}.")

    def is_within_limit(trimmed: Column) -> Column:
        return _banded_distance(trimmed[0], trimmed[1], max_limit) <= limit

    char_arrays = transform(
        _strip_common_affixes(left, right),
        lambda text: array_remove(split(text, ""), ""),
    )
    return when(
        F.abs(F.length(left) - F.length(right)) <= limit,
        _let(char_arrays, is_within_limit),
    ).otherwise(False)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, in characters."""
    shorter_length = least(F.length(left), F.length(right))
    return _bisect_max_length(
        lambda length: right.startswith(substring(left, 1, length)), shorter_length
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), body)[0]


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _bisect_max_length(
    predicate: Callable[[Column], Column], max_length: Column
) -> Column:
    """Binary search for the largest length up to `max_length` that satisfies `predicate`.

    The predicate must also hold for every shorter length.
    """

    def search(bound: Column) -> Column:
        steps = transform(
            sequence(F.length(F.bin(bound)) - 1, lit(0)),
            lambda bit: F.pow(2, bit).cast("int"),
        )
        return aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                (acc + step <= bound) & predicate(acc + step), acc + step
            ).otherwise(acc),
        )

    return _let(max_length, search)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return both strings without their common prefix and suffix, which do not affect the edit distance."""
    shorter_length = least(F.length(left), F.length(right))

    def trim(prefix_len: Column, suffix_len: Column) -> Column:
        return array(
            *(
                substring(
                    text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
                )
                for text in (left, right)
            )
        )

    def find_suffix_and_trim(prefix_len: Column) -> Column:
        suffix_len = _bisect_max_length(
            lambda length: right.endswith(substring(left, -length, length)),
            shorter_length - prefix_len,
        )
        return _let(suffix_len, lambda length: trim(prefix_len, length))

    return _let(common_prefix_length(left, right), find_suffix_and_trim)


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two arrays, capped at `max_edits + 1`. Sizes must differ by at most `max_edits`.

    Bit k represents the cell k - max_edits rows below the main diagonal. `up` and `down` mark cells with a vertical
    delta of +1 and -1 from the cell above; `edits` tracks the diagonal that ends in the last cell.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def lit_long(mask: int) -> Column:
        return lit(mask).cast("long")

    def make_state(vertical_pos: Column, vertical_neg: Column, edits: Column) -> Column:
        return struct(
            vertical_pos.bitwiseAND(band_mask).alias("up"),
            vertical_neg.alias("down"),
            edits.alias("edits"),
        )

    def build_match_mask(column: Column) -> Column:
        matches = (
            get(row_chars, column + k - max_edits) == get(column_chars, column)
            for k in range(2 * max_edits + 1)
        )
        return _bitwise_or_all(
            *(
                when(is_match, lit_long(1 << k)).otherwise(lit_long(0))
                for k, is_match in enumerate(matches)
            )
        )

    def advance(state: Column, column: Column) -> Column:
        vertical_pos = state["up"]
        vertical_neg = state["down"]
        edits = state["edits"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return _bitwise_or_all(
                (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                    vertical_pos
                ),
                match_mask,
                vertical_neg,
            )

        def next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                vertical_neg, bitwise_not(_bitwise_or_all(diagonal_zero, vertical_pos))
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            return make_state(
                _bitwise_or_all(
                    diagonal_zero.bitwiseAND(vertical_pos),
                    bitwise_not(_bitwise_or_all(shifted_zero, horizontal_pos)),
                ),
                shifted_zero.bitwiseAND(horizontal_pos),
                edits + 1 - bit_get(diagonal_zero, length_diff + max_edits),
            )

        return when(edits > max_edits, state).otherwise(
            _let(_let(build_match_mask(column), compute_diagonal_zero), next_state)
        )

    initial_state = make_state(
        lit_long(band_mask - upper_mask), lit_long(upper_mask), F.abs(length_diff)
    )
    return aggregate(
        transform(column_chars, lambda _, index: index), initial_state, advance
    )["edits"]
