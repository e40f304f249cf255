import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    levenshtein,
    lit,
    md5,
    octet_length,
    raise_error,
    spark_partition_id,
    when,
)

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    collect_multiset,
    disable_partition_coalescing,
    recorded_stages,
    rows,
    table,
)
from tillhouse.llm import line_dedup, segments
from tillhouse.llm.edit_distance import (
    character_counts,
    edit_distance_lower_bound,
    edit_distance_upper_bound,
    within_any_limit,
    is_within_edit_distance,
)
from tillhouse.llm.line_dedup import EditTolerance, remove_repeated_lines

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats")


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def levenshtein_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_line_dedup(texts, tolerance):
    def is_near_duplicate(left, right):
        limit = min(
            tolerance.max_edits or len(left),
            min(len(left), len(right)) // tolerance.chars_per_edit,
        )
        return (
            abs(len(left) - len(right)) <= limit
            and levenshtein_distance(left, right) <= limit
        )

    seen = set()
    for doc_id, text in enumerate(texts):
        retained_lines, status_counts = [], Counter()
        for line in text.split("\n"):
            status = (
                "exact"
                if line in seen
                else (
                    "near"
                    if any(is_near_duplicate(line, other) for other in seen)
                    else "new"
                )
            )
            if line.strip():
                status_counts[status] += 1
                seen.add(line)
            if status == "new" or not line.strip():
                retained_lines.append(line)
        yield doc_id, "\n".join(retained_lines), status_counts.total(), status_counts[
            "exact"
        ], status_counts["near"]


@pytest.mark.parametrize("reach", [1, 3, 7])
def test_banded_edit_distance_matches_levenshtein(spark, reach):
    rng, pairs = random.Random(reach), []
    for _ in range(3_000):
        alphabet = rng.choice(["ab", "abcdé😀 "])
        left = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 12, 90])))
        pairs.append(
            (
                left,
                apply_random_edits(rng, left, rng.randint(0, 2 * reach + 2), alphabet),
                rng.randint(0, reach),
            )
        )
    actual = is_within_edit_distance(col("one"), col("other"), col("limit"), reach)
    expected = levenshtein("one", "other") <= col("limit")
    result_df = table(spark, "one string, other string, limit int", pairs).select(
        actual.alias("found"), expected
    )
    assert set(rows(result_df)) == {(True, True), (False, False)}


def test_fast_paths_for_similar_and_dissimilar_strings_match_levenshtein(spark):
    rng, pairs = random.Random(13), []
    for _ in range(2_000):
        alphabet = rng.choice(["ab", "etacdé😀 "])
        left = "".join(
            rng.choices(alphabet, k=rng.choice([0, 1, 5, 120, 199, 200, 300, 900]))
        )
        pairs.append(
            (
                left,
                apply_random_edits(rng, left, rng.randint(0, 8), alphabet),
                rng.randint(0, 6),
            )
        )
    left = col("one")
    right = col("other")
    distance_col = levenshtein("one", "other")
    lower_bound_col = edit_distance_lower_bound(
        character_counts(left), character_counts(right)
    ).alias("bound")
    is_match_col = within_any_limit(left, right, col("limit")).alias("close")
    results = rows(
        table(spark, "one string, other string, limit int", pairs).select(
            distance_col, "limit", lower_bound_col, is_match_col
        )
    )
    assert all(
        lower_bound <= distance and is_match == (distance <= limit)
        for distance, limit, lower_bound, is_match in results
    )
    assert sum(lower_bound > limit for _, limit, lower_bound, _ in results) > 200


def test_upper_bound_never_underestimates_edit_distance(spark):
    rng, pairs = random.Random(11), []
    for _ in range(2_000):
        alphabet = rng.choice(["ab", "abcdé😀 "])
        left = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 19, 20, 21, 90, 400])))
        pairs.append(
            (
                left,
                apply_random_edits(rng, left, rng.randint(0, 8), alphabet),
                rng.randint(0, 8),
            )
        )
    upper_bound_col = edit_distance_upper_bound(
        col("one"), col("other"), col("limit")
    ).alias("found")
    pairs_df = table(spark, "one string, other string, limit int", pairs)
    bounded_rows = rows(
        pairs_df.select(levenshtein("one", "other"), upper_bound_col, "limit").dropna()
    )
    assert len(bounded_rows) > 800 and all(
        distance <= upper_bound <= limit
        for distance, upper_bound, limit in bounded_rows
    )


def test_upper_bound_counts_sparse_edits_in_very_long_line(spark):
    # Synthetic edits: insert a "#" after every 1,000 characters.
    line = generate_text(4, 40_000)[:200_000]
    edited = "".join(
        line[pos : pos + 1_000] + "#" for pos in range(0, len(line), 1_000)
    )
    pair_df = table(spark, "one string, other string", [(line, edited)])
    assert rows(
        pair_df.select(
            edit_distance_upper_bound(col("one"), col("other"), lit(10_000)).alias(
                "found"
            )
        )
    ) == [(200,)]


@pytest.mark.parametrize(
    "tolerance",
    [
        EditTolerance(),
        EditTolerance(3),
        EditTolerance(2, 3),
        EditTolerance(5, 4),
        EditTolerance(None, 3),
    ],
)
def test_line_dedup_matches_brute_force(without_broadcasts, tolerance):
    rng = random.Random(tolerance.max_edits or 0)
    alphabet = "abcé😀 "
    base_lines = [
        "".join(rng.choices(alphabet, k=size))
        for size in (0, 3, 8, 19, 20, 21, 39, 41, 48, 59, 61, 80, 97)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5), alphabet)
        for _ in range(300)
    ]
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    expected = list(brute_force_line_dedup(texts, tolerance))
    assert sum(near_count for *_, near_count in expected) > 40
    assert (
        sorted(
            rows(
                remove_repeated_lines(
                    create_documents_df(without_broadcasts, texts), tolerance
                ),
                *RESULT_COLUMNS,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "tolerance",
    [EditTolerance(), EditTolerance(3), EditTolerance(2, 3), EditTolerance(None, 3)],
)
def test_splitting_hot_keys_preserves_results(spark, monkeypatch, tolerance):
    monkeypatch.setattr(line_dedup, "CROWD", 4)
    rng, texts = random.Random(7), []
    for _ in range(250):
        prefix, suffix = (
            generate_text(seed, 30)[: rng.choice([0, 18, 36])] for seed in (1, 2)
        )
        middle = "".join(rng.choices("0é2", k=rng.choice([0, 1, 3, 4, 5, 6])))
        texts.append(
            apply_random_edits(
                rng, prefix + middle + suffix, rng.choice([0, 0, 0, 0, 1, 3]), "xy"
            )
        )
    actual = rows(
        remove_repeated_lines(create_documents_df(spark, texts), tolerance),
        *RESULT_COLUMNS,
    )
    assert sorted(actual) == list(brute_force_line_dedup(texts, tolerance))


def test_edit_threshold_scales_with_line_length(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "estimated_bytes",
        lambda _: 2 * line_dedup.TURN_BYTES,
        raising=False,
    )
    rng, texts, expected = random.Random(5), [], []
    for size in [
        80,
        134,
        199,
        390,
        399,
        400,
        419,
        790,
        799,
        800,
        1_599,
        3_000,
        11_000,
    ] * 4:
        for excess in (0, 1):
            # Synthetic edits: "#" never occurs in the original line, so each one costs exactly one edit.
            line = generate_text(len(texts), size)[:size]
            insert_prob = rng.choice([0, 0.5, 1])
            edited = list(line)
            num_edits = size // 20 + excess
            for i in range(num_edits):
                pos = i * size // num_edits + rng.randrange(5)
                edited[pos] = "#" + line[pos] * (rng.random() < insert_prob)
            texts += rng.sample([line, "".join(edited)], 2)
            expected += [0, 1 - excess]
    actual = rows(
        remove_repeated_lines(create_documents_df(spark, texts)),
        "doc_id",
        "n_near_repeats",
    )
    assert sorted(actual) == list(enumerate(expected))


def test_shuffled_row_count_is_far_below_character_count(spark):
    texts = [generate_text(seed, 30 + seed) for seed in range(300)]
    with recorded_stages(spark) as stages:
        assert sorted(
            rows(
                remove_repeated_lines(create_documents_df(spark, texts)),
                "doc_id",
                "text",
            )
        ) == list(enumerate(texts))
    assert sum(sum(stage["shuffled"]) for stage in stages) < sum(map(len, texts)) / 10


def test_shuffling_large_class_by_key_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(segments, "SLOT_LINES", 8)
    rng = random.Random(3)
    base_lines = [generate_text(size, size)[:size] for size in (41, 60, 99, 140)]
    texts = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 7), "xé😀")
        for _ in range(80)
    ]
    actual = rows(
        remove_repeated_lines(create_documents_df(spark, texts)), *RESULT_COLUMNS
    )
    assert sorted(actual) == list(brute_force_line_dedup(texts, EditTolerance()))


def test_detects_near_duplicates_at_max_shift(spark):
    texts = []
    for size in (59, 399, 400, 455, 499, 500, 799, 1_000, 3_333):
        for variant in range(3):
            # Synthetic edits: insert characters at one end and optionally delete as many from the other.
            line = generate_text(len(texts), size)[:size]
            num_edits = size // 20
            half = num_edits // 2
            edited = [
                "#" * num_edits + line,
                "#" * half + line[:-half],
                line[half:] + "#" * half,
            ][variant]
            texts += [edited, line]
    actual = rows(
        remove_repeated_lines(create_documents_df(spark, texts)),
        "doc_id",
        "n_near_repeats",
    )
    assert sorted(actual) == [(doc_id, doc_id % 2) for doc_id in range(len(texts))]


def test_matches_line_on_single_intact_segment_at_max_shift(spark):
    texts = []
    for intact_idx in range(10):
        for apply_edit in (
            lambda part: f"{part[:9]}#{part[9:]}",
            lambda part: part[:9] + part[10:],
        ):
            # Synthetic edits: one in each of 20 of the 21 segments. All edits before the intact segment shift it the same way.
            line = generate_text(len(texts), 400)[:400]
            parts = [line[pos : pos + 19] for pos in range(0, 399, 19)]
            trailing_parts = (
                f"{part[:9]}#{part[9:]}" for part in parts[intact_idx + 1 :]
            )
            texts += [
                line,
                "".join(
                    [
                        *map(apply_edit, parts[:intact_idx]),
                        parts[intact_idx],
                        *trailing_parts,
                        line[-1],
                    ]
                ),
            ]
    actual = rows(
        remove_repeated_lines(create_documents_df(spark, texts)),
        "doc_id",
        "n_near_repeats",
    )
    assert sorted(actual) == [(doc_id, doc_id % 2) for doc_id in range(len(texts))]


def test_matches_long_line_on_single_intact_segment_at_max_left_shift(spark):
    texts, num_edits = [], 37
    for intact_idx in range(num_edits + 1):
        # Synthetic edits: deletions before the intact segment, as many insertions after it, and substitutions in the rest.
        line = generate_text(intact_idx, 740)[:740]
        shift = min(intact_idx, num_edits - intact_idx)
        edited = list(line)
        for segment_idx in set(range(num_edits + 1)) - {intact_idx}:
            pos = 19 * segment_idx + 9
            edited[pos] = (
                ""
                if segment_idx < shift
                else f"#{line[pos]}" if segment_idx > num_edits - shift else "#"
            )
        texts += [line, "".join(edited)]
    actual = rows(
        remove_repeated_lines(create_documents_df(spark, texts)),
        "doc_id",
        "n_near_repeats",
    )
    assert sorted(actual) == [(doc_id, doc_id % 2) for doc_id in range(len(texts))]


def test_search_distinguishes_unicode_scripts_using_equal_byte_sizes(
    spark, monkeypatch
):
    original_by_slot = segments._by_slot
    bytes_by_tag = Counter()

    def by_slot_spy(spans_df):
        bytes_by_tag.update(
            dict(
                rows(
                    spans_df.groupBy("tag").agg(
                        F.sum(octet_length("stretch")).alias("size")
                    )
                )
            )
        )
        return original_by_slot(spans_df)

    monkeypatch.setattr(segments, "_by_slot", by_slot_spy)
    # Synthetic texts: a line and a near duplicate, mapped to 1- to 4-byte characters with the same low six bits.
    line = generate_text(6, 500)[:500]
    pair, script_offsets = (line, f"#{line[:-1]}"), (0, 0x400, 0x4E00, 0x1F600)
    texts = [
        "".join(chr(offset + ord(char)) for char in text)
        for offset in script_offsets
        for text in pair
    ]
    actual = rows(
        remove_repeated_lines(create_documents_df(spark, texts)),
        "doc_id",
        "n_near_repeats",
    )
    assert sorted(actual) == [(doc_id, doc_id % 2) for doc_id in range(len(texts))]
    assert len(bytes_by_tag) == len(texts) and len(set(bytes_by_tag.values())) == 1


def test_separator_line_dedup_matches_brute_force(spark):
    runs = [fill * size for fill, size in zip("-=_.", (45, 70, 130, 420))]
    texts = [f"{end}{run}{end}" for run in runs for end in "+|"]
    expected = list(brute_force_line_dedup(texts, EditTolerance()))
    assert sum(near_count for *_, near_count in expected) == len(runs)
    assert (
        sorted(
            rows(
                remove_repeated_lines(create_documents_df(spark, texts)),
                *RESULT_COLUMNS,
            )
        )
        == expected
    )


def test_templated_lines_avoid_all_pairs_comparison(spark):
    # An all-pairs comparison would take over a billion alignments.
    text = format_string(
        "This message was posted by the member %s today",
        md5((col("id") % 50_000).cast("string")),
    )
    deduped_df = remove_repeated_lines(
        spark.range(50_010).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert rows(deduped_df.agg(F.sum("n_exact_repeats"), F.sum("n_near_repeats"))) == [
        (10, 0)
    ]


def test_skips_alignment_for_lines_sharing_only_a_repeated_word(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "within_any_limit",
        lambda left, *_: raise_error(left).cast("boolean"),
    )
    monkeypatch.setattr(
        line_dedup, "_repeats_other", line_dedup._repeats_other.__wrapped__
    )
    original_near_repeats = line_dedup._near_repeats
    entry_counts = []
    monkeypatch.setattr(
        line_dedup,
        "_near_repeats",
        lambda df: entry_counts.append(df.count()) or original_near_repeats(df),
    )
    # Synthetic text made of repeated words.
    texts = [
        "the " * 50 + f"{word} " * 50
        for word in ("and", "for", "his", "not", "all", "see")
    ]
    assert sorted(
        rows(remove_repeated_lines(create_documents_df(spark, texts)), "doc_id", "text")
    ) == list(enumerate(texts))
    assert entry_counts == [0]


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 30_000)
    near_duplicate = f"x{long_line[:90_000]}{long_line[90_001:]}y"
    pairs = [
        (1, None),
        (2, ""),
        (3, "a\n\n \nb\na"),
        (3, "a\n\n \nb\na"),
        (None, "b"),
        (4, long_line),
        (5, near_duplicate),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, pairs), "n_lines", "place", "tag", "number"
    )
    deduped_df = remove_repeated_lines(docs_df)
    expected = [
        (1, None, 0, 0, 0),
        (2, "", 0, 0, 0),
        (None, "b", 1, 0, 0),
        (4, long_line, 1, 0, 0),
        (5, "", 1, 0, 1),
    ]
    assert collect_multiset(deduped_df, *RESULT_COLUMNS) == Counter(
        [*expected, *[(3, "a\n\n ", 3, 2, 0)] * 2]
    )
    assert deduped_df.columns == [*docs_df.columns, "n_exact_repeats", "n_near_repeats"]


def test_keeps_only_first_of_thousands_of_near_duplicates(without_broadcasts):
    texts = [
        f"{generate_text(2, 15)} number {i:03x} {generate_text(3, 15)}"
        for i in range(4_000)
    ]
    deduped_df = remove_repeated_lines(create_documents_df(without_broadcasts, texts))
    assert rows(deduped_df.filter("text != ''"), "doc_id") == [(0,)]


def test_large_near_duplicate_group_uses_few_blocking_keys(spark, monkeypatch):
    original_near_repeats = line_dedup._near_repeats
    entry_counts = []
    monkeypatch.setattr(
        line_dedup,
        "_near_repeats",
        lambda df: entry_counts.append(df.count()) or original_near_repeats(df),
    )
    # Synthetic edits: a few insertions and deletions shift the segments of each copy differently.
    rng = random.Random(9)
    line = generate_text(9, 200)[:560]
    texts = [line, *(apply_random_edits(rng, line, 12, "#") for _ in range(300))]
    assert rows(
        remove_repeated_lines(create_documents_df(spark, texts)).filter("text != ''"),
        "doc_id",
    ) == [(0,)]
    assert len(texts) <= sum(entry_counts) < 3 * len(texts)


def test_small_group_of_long_lines_is_aligned_across_many_tasks(spark, monkeypatch):
    original_verified = line_dedup._verified
    rows_per_task = Counter()

    def verified_spy(*args):
        verified_df = original_verified(*args)
        rows_per_task.update(
            rows(verified_df.select(spark_partition_id().alias("task")))
        )
        return verified_df

    monkeypatch.setattr(line_dedup, "_verified", verified_spy)
    texts = [
        f"{generate_text(2, 500)} number {i:02} {generate_text(3, 500)}"
        for i in range(40)
    ]
    with disable_partition_coalescing(spark):
        assert rows(
            remove_repeated_lines(create_documents_df(spark, texts)).filter(
                "text != ''"
            ),
            "doc_id",
        ) == [(0,)]
    assert max(rows_per_task.values()) < len(texts) / 3


def test_counts_characters_only_for_candidate_lines(spark, monkeypatch):
    def guarded_character_counts(line):
        return when(line.contains(" number "), character_counts(line)).otherwise(
            raise_error(line)
        )

    monkeypatch.setattr(line_dedup, "character_counts", guarded_character_counts)
    texts = [
        *(generate_text(seed, 30) for seed in range(20)),
        *(f"{generate_text(20, 30)} number {i}" for i in range(2)),
    ]
    assert rows(
        remove_repeated_lines(create_documents_df(spark, texts)).filter("text = ''"),
        "doc_id",
    ) == [(21,)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()
