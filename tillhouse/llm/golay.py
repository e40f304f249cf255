"""Fuzzy hashing with the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, so it decodes to one 12-bit index. Its 23
neighbours decode to that index or to one of five others. Two words that differ in at most one bit therefore always
share a bucket if one is indexed by its `nearest_codeword_index` and the other probes its `neighbour_codeword_indices`.
"""

import json
from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    from_json,
    lit,
    shiftleft,
    shiftright,
    transform,
)

WORD_BITS = 23
_CHECK_BITS = 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def nearest_codeword_index(word: Column) -> Column:
    """Return the index of the codeword nearest to a 23-bit word."""
    return shiftright(word, _CHECK_BITS).bitwiseXOR(_lookup_corrections(word)[0])


def neighbour_codeword_indices(word: Column) -> Column:
    """Return the one or six indices that the word and its neighbours at Hamming distance 1 decode to."""
    return transform(
        _lookup_corrections(word),
        lambda correction: shiftright(word, _CHECK_BITS).bitwiseXOR(correction),
    )


def _lookup_corrections(word: Column) -> Column:
    parity_masks = (
        sum(
            1 << bit for bit in range(WORD_BITS) if _compute_syndrome(1 << bit) >> k & 1
        )
        for k in range(_CHECK_BITS)
    )
    syndrome = sum(
        shiftleft(bit_count(word.bitwiseAND(mask)) % 2, k)
        for k, mask in enumerate(parity_masks)
    )
    return from_json(
        lit(json.dumps(_build_correction_table())), "array<array<bigint>>"
    )[syndrome]


def _compute_syndrome(word: int) -> int:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        if word >> bit & 1:
            word ^= _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
    return word


@cache
def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to the XOR masks that turn a word's upper 12 bits into its codeword indices, nearest first.

    The code is linear, so the masks depend only on the syndrome.
    """
    flips = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = {
        _compute_syndrome(sum(bits)): sum(bits)
        for weight in range(4)
        for bits in combinations(flips, weight)
    }
    flip_syndromes = [(flip, _compute_syndrome(flip)) for flip in [0, *flips]]
    return [
        list(
            dict.fromkeys(
                (flip ^ error_patterns[syndrome ^ delta]) >> _CHECK_BITS
                for flip, delta in flip_syndromes
            )
        )
        for syndrome in range(1 << _CHECK_BITS)
    ]
