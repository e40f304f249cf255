import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col, lit, pmod, transform, xxhash64

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import collect_multiset, recorded_stages, rows, table
from tillhouse.llm import golay, queries
from tillhouse.llm.simhash import (
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    blocking_key_layouts,
    near_duplicate_groups,
)
from tillhouse.llm.texts import WORD_PATTERN


def reference_simhash(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_simhash_groups(docs):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 3:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id, _ in docs
    )


def test_neighbour_codewords_match_decoding_each_single_bit_flip(spark):
    words_df = spark.range(3_000).select(
        pmod(xxhash64("id"), lit(1 << golay.WORD_BITS)).alias("word")
    )
    flip_masks = lit([0, *(1 << bit for bit in range(golay.WORD_BITS))])
    nearest_indices = transform(
        flip_masks,
        lambda mask: golay.nearest_codeword_index(col("word").bitwiseXOR(mask)),
    )
    results = rows(
        words_df.select(
            golay.neighbour_codeword_indices(col("word")).alias("nearby"),
            nearest_indices.alias("homes"),
        )
    )
    assert all(sorted(actual) == sorted(set(expected)) for actual, expected in results)
    assert {len(actual) for actual, _ in results} == {1, 6}


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_finds_all_pairs_within_max_hamming_distance(spark, max_bits):
    rng = random.Random(5)
    patterns = [
        bits for distance in (1, 2, 3) for bits in combinations(range(64), distance)
    ]
    patterns = patterns if max_bits == 3 else patterns[::40]
    fingerprint_rows, expected = [], set()
    for bits in [*patterns, *(rng.sample(range(64), 4) for _ in range(500))]:
        fingerprint = rng.getrandbits(64)
        pair = sorted(
            value - (1 << 63)
            for value in (fingerprint, fingerprint ^ sum(1 << bit for bit in bits))
        )
        fingerprint_rows += [(value,) for value in pair]
        expected |= {tuple(pair)} if len(bits) <= max_bits else set()
    assert collect_multiset(
        find_similar_fingerprint_pairs(
            table(spark, "fingerprint long", fingerprint_rows), max_bits
        )
    ) == Counter(expected)


def test_blocking_keys_have_at_least_32_bits():
    assert (
        min((mask % (1 << 64)).bit_count() for _, mask in blocking_key_layouts()) + 12
        >= 32
    )


def test_simhash_groups_match_brute_force(without_broadcasts, sample_dir):
    expected = brute_force_simhash_groups(
        [(doc["doc_id"], doc["text"]) for doc in read_records(sample_dir, "documents")]
    )
    assert (
        collect_multiset(queries.simhash_groups(without_broadcasts, sample_dir))
        == expected
    )


def test_groups_near_duplicates_transitively(without_broadcasts):
    words = generate_text(1, 3_000).split()
    docs = [
        (step * 37 % 100, " ".join(words[10 * step :][:2_000])) for step in range(100)
    ]
    expected = brute_force_simhash_groups(docs)
    assert (
        1
        < len({component for *_, component in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) / 5
    )
    assert (
        collect_multiset(
            near_duplicate_groups(create_documents_df(without_broadcasts, docs))
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É a",
        "é a",
        "a\x1cb c",
        long_text,
        f"{long_text} more",
        "\x0bone\x0c",
    ]
    docs = [*enumerate(texts), (3, "One")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, docs), "fingerprint", "component_id"
    )
    assert collect_multiset(
        near_duplicate_groups(docs_df)
    ) == brute_force_simhash_groups(docs)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = [
        (4, "a b c"),
        (4, "a b c"),
        (9, "A b c"),
        (None, "a b c"),
        (None, "alone"),
        (7, None),
        (8, ""),
        (4, "x"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, docs), "fingerprint")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(4, "a b c"), (None, "alone"), (7, None), (4, "x")]
    )
    assert deduplicated_df.columns == docs_df.columns


def test_deduplication_shuffles_texts_only_once(without_broadcasts):
    texts = [generate_text(seed, 30) for seed in range(200)]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(without_broadcasts, texts)
    )
    with recorded_stages(without_broadcasts) as stages:
        assert sorted(rows(deduplicated_df, "doc_id", "text")) == list(enumerate(texts))
    # Each document writes two shuffle records: one for its text and one for its key.
    assert sum(sum(stage["shuffled"]) for stage in stages) == 2 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
