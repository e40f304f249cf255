"""Near-duplicate document detection using SimHash fingerprints joined on Golay-code blocking keys."""

from itertools import permutations, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.functions.evaluation import evaluate_once_per_row
from tillhouse.llm import golay
from tillhouse.llm.buckets import probe_buckets
from tillhouse.llm.columns import shields_other_columns
from tillhouse.llm.texts import document_key, utf8
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import SAMPLE_FRACTION, SkewedKeys, lookup_join
from tillhouse.sources.scratch import materialize, workspace

_SEED = 42
MAX_HAMMING_DISTANCE = 3

# Bit ranges of the three fingerprint segments. Each fits in a Golay word.
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


def fingerprint(column: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    A bit is 1 if it is set in over half of the XXH64 hashes of the text's shingles, including duplicates, with A-Z
    lower-cased. Text with fewer than `shingle_words` words forms a single shingle. Null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(utf8(column))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the smallest id in the connected component.

    Documents are linked if their fingerprints are within Hamming distance `max_bits`. Fingerprints are deduplicated
    before the join. Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. `component_id` is null only if every id in the component is null. Other input columns are ignored.
    """
    components = _assign_components(docs, shingle_words, max_bits)
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id",
        hex_fingerprint.alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


@shields_other_columns
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each of the `near_duplicate_groups`, preserving all columns.

    Ties on the id are broken by a hash of the text, and duplicate rows are reduced to one.
    """
    key_columns = document_key()
    components = _assign_components(docs, shingle_words, max_bits).withColumn(
        "_key", struct(*key_columns)
    )
    canonical_keys = components.filter(
        col("_key") == struct(*(f"first.{name}" for name in key_columns))
    ).select("_key")
    # Match the key types exactly so that the join and the deduplication share a single shuffle of the texts.
    join_key = struct(*(value.alias(name) for name, value in key_columns.items())).cast(
        canonical_keys.schema["_key"].dataType
    )
    keyed_docs = docs.withColumn("_key", join_key)
    return (
        keyed_docs.join(canonical_keys.distinct(), "_key")
        .dropDuplicates(["_key"])
        .drop("_key")
    )


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's key and `fingerprint`, plus the key of its component's canonical document (`first`)."""
    key_columns = list(document_key())
    with workspace(docs.sparkSession) as persist_result:
        fingerprints = docs.withColumns(document_key()).select(
            *key_columns, fingerprint("text", shingle_words).alias("fingerprint")
        )
        fingerprints = materialize(fingerprints)
        min_key = F.min(struct(isnull("doc_id").alias("no_id"), *key_columns)).alias(
            "first"
        )
        vertices = materialize(fingerprints.groupBy("fingerprint").agg(min_key))
        edges = materialize(
            find_similar_fingerprint_pairs(vertices.select("fingerprint"), max_bits)
        )
        endpoints = edges.select(
            struct("low", "high").alias("link"),
            explode(array("low", "high")).alias("fingerprint"),
        )
        members = materialize(
            connected_components(endpoints, "fingerprint", "link").join(
                vertices, "fingerprint"
            )
        )
        canonical_keys = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        canonical_by_fingerprint = lookup_join(
            members, canonical_keys, ["component"], row_id=["fingerprint"]
        ).select("fingerprint", "leader")
        components = vertices.join(
            canonical_by_fingerprint, "fingerprint", "left"
        ).select("fingerprint", coalesce("leader", "first").alias("first"))
        return persist_result(
            lookup_join(fingerprints, components, ["fingerprint"], row_id=key_columns)
        )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_bits: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return all distinct `fingerprint` pairs `low` < `high` within Hamming distance `max_bits`.

    Each fingerprint is indexed under ten blocking keys of about 33 bits and probes at most sixty. The distance is
    checked in the join condition, so candidate pairs are never materialized.
    """
    if not 0 <= max_bits <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_bits must be from 0 to {MAX_HAMMING_DISTANCE}.")
    fingerprint_col = col("fingerprint")
    golay_words = [
        shiftrightunsigned(fingerprint_col, bits.start).bitwiseAND((1 << len(bits)) - 1)
        for bits in _SEGMENTS
    ]
    layouts = array(
        *(
            struct(*map(lit, layout)).cast("struct<fuzzy int, mask long>")
            for layout in blocking_key_layouts()
        )
    )

    def build_blocking_keys(
        df: DataFrame, indices: list[Column], output_column: str
    ) -> DataFrame:
        decoded = df.select(
            fingerprint_col, evaluate_once_per_row(array(*indices).alias("indices"))
        ).select("*", inline(layouts))
        entries = decoded.withColumn("index", explode(col("indices")[col("fuzzy")]))
        key = xxhash64(
            "fuzzy", "mask", "index", fingerprint_col.bitwiseAND(col("mask"))
        )
        return entries.select(key.alias("key"), fingerprint_col.alias(output_column))

    nearest_indices = [
        array(golay.nearest_codeword_index(word)) for word in golay_words
    ]
    index = build_blocking_keys(fingerprints, nearest_indices, "low")
    probes = build_blocking_keys(
        fingerprints,
        [golay.neighbour_codeword_indices(word) for word in golay_words],
        "high",
    )
    skewed_keys = SkewedKeys(
        build_blocking_keys(
            fingerprints.sample(SAMPLE_FRACTION, seed=0), nearest_indices, "low"
        ),
        ["key"],
        weight=lit(1),
    )
    join_condition = (col("low") < col("high")) & (
        bit_count(col("low").bitwiseXOR(col("high"))) <= max_bits
    )
    return (
        probe_buckets(
            probes, index, ("high", "low"), join_condition, "inner", skewed_keys
        )
        .select("low", "high")
        .distinct()
    )


def blocking_key_layouts() -> list[tuple[int, int]]:
    """Return the ten key layouts as (index of the Golay-decoded segment, signed mask of bits that must match exactly).

    With three bit errors, one segment matches exactly and another has at most one error, unless each has exactly one.
    In that case the first segment is decoded, and one half of each of the other two matches exactly.
    """

    def split_in_half(bits: range) -> tuple[range, range]:
        return bits[: len(bits) // 2], bits[len(bits) // 2 :]

    full_segment_layouts = [
        (fuzzy, _SEGMENTS[exact]) for fuzzy, exact in permutations(range(3), 2)
    ]
    half_segment_layouts = [
        (0, [*half_a, *half_b])
        for half_a, half_b in product(
            split_in_half(_SEGMENTS[1]), split_in_half(_SEGMENTS[2])
        )
    ]
    return [
        (fuzzy, sum(-1 << 63 if bit == 63 else 1 << bit for bit in bits))
        for fuzzy, bits in full_segment_layouts + half_segment_layouts
    ]
