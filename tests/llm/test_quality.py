import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import collect_multiset, rows, table
from tillhouse.llm import quality, queries
from tillhouse.llm.texts import WORD_PATTERN

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SYMBOL_RULE = {"symbols": ("n_symbols", "n_words", 0.1)}


def compute_base_counts(doc_id, text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigram_counts = Counter(" ".join(words[i : i + 3]) for i in range(len(words) - 2))
    repeat_starts = [
        i
        for i in range(len(words) - 2)
        if trigram_counts[" ".join(words[i : i + 3])] > 1
    ]
    n_repeat_words = len(set().union(*(range(i, i + 3) for i in repeat_starts)))
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), sum(
        line in lines[:i] for i, line in enumerate(lines)
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def create_holdout_df(spark, cases):
    """Create a DataFrame of metrics for 1,000-word documents from (lang, good, n_symbols) tuples."""
    schema = "doc_id long, lang string, good boolean, n_symbols long, n_words long, base_failed boolean"
    return table(
        spark,
        schema,
        [(doc_id, *case, 1_000, False) for doc_id, case in enumerate(cases)],
    )


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 300), (3, 40), (39, 40), (25, 900)]
)
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = quality.binomial_upper_bound(failures, trials, 0.01)
    tail_prob = sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(failures + 1)
    )
    assert tail_prob == pytest.approx(0.01)


def test_cutoffs_bound_false_rejection_rate_in_every_stratum(spark):
    # Good documents have an exponentially distributed symbol ratio with mean 0.05; bad ones favour a low cutoff.
    rng = np.random.default_rng(0)
    cases = [
        (str(lang), True, int(n))
        for lang in range(40)
        for n in np.ceil(rng.exponential(50, 400))
    ]
    cases += [
        (str(lang), False, int(n))
        for lang in range(40)
        for n in rng.uniform(50, 900, 400)
    ]
    calibration_rows = rows(
        quality.calibrate(create_holdout_df(spark, cases), rules=SYMBOL_RULE),
        "cutoffs",
        "false_rejection_bound",
    )
    assert len(calibration_rows) == 40
    assert all(
        math.exp(-cutoffs["symbols"] / 0.05) <= 0.05 and bound <= 0.05
        for cutoffs, bound in calibration_rows
    )
    assert max(cutoffs["symbols"] for cutoffs, _ in calibration_rows) < 0.35


def test_significance_level_is_split_across_strata(spark):
    # At a 5% significance level, 60 clean documents are enough to calibrate a single stratum, but not one of two.
    single_stratum = [(None, True, 0)] * 60
    assert rows(
        quality.calibrate(create_holdout_df(spark, single_stratum), rules=SYMBOL_RULE),
        "stratum",
    ) == [(None,)]
    assert quality.calibrate(
        create_holdout_df(spark, [*single_stratum, ("fr", True, 0)]), rules=SYMBOL_RULE
    ).isEmpty()


def test_applies_cutoffs_per_stratum(spark):
    cases = [
        ("en", True, 0),
        ("en", False, 101),
        (None, True, 300),
        (None, False, 801),
    ] * 100 + [("fr", True, 0)]
    calibration_df = quality.calibrate(
        create_holdout_df(spark, cases), rules=SYMBOL_RULE
    )
    unlabelled_df = create_holdout_df(
        spark,
        [
            ("en", None, 100),
            ("en", None, 300),
            (None, None, 300),
            (None, None, 900),
            ("fr", None, 900),
        ],
    )
    verdicts_df = quality.judge(
        unlabelled_df, calibration_df, rules=SYMBOL_RULE
    ).orderBy("doc_id")
    assert rows(verdicts_df, "kept", "broken_rules") == [
        (True, []),
        (False, ["symbols"]),
    ] * 2 + [(True, [])]


def test_quality_verdicts_counts_match_reference(spark, sample_dir):
    expected = Counter(
        compute_base_counts(doc["doc_id"], doc["text"])
        for doc in read_records(sample_dir, "documents")
    )
    assert (
        collect_multiset(queries.quality_verdicts(spark, sample_dir), *BASE_COLUMNS)
        == expected
    )


def test_calibration_generalizes_to_unseen_documents(spark, large_dir):
    docs_df, labels_df = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    labelled_df = quality.measure(quality.with_labels(docs_df, labels_df))
    in_test_set = col("doc_id") % 3 == 0
    verdicts_df = quality.judge(
        labelled_df.filter(in_test_set & ~col("base_failed")),
        quality.calibrate(labelled_df.filter(~in_test_set)),
    )
    pass_rates = dict(
        rows(verdicts_df.groupBy("good").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[True] > 0.98 and pass_rates[False] < 0.15


def test_handles_edge_case_rows(spark):
    half_repeated = " ".join([generate_text(1, 15)] * 2 + [generate_text(2, 30)])
    texts = [
        None,
        "",
        "\n \n \n",
        "é😀\x1c a\na\r\na\n|",
        half_repeated,
        "x " * 60,
        generate_text(3, 100_000),
    ]
    pairs = [*enumerate(texts), (4, half_repeated), (None, half_repeated)]
    metrics_df = quality.measure(
        with_conflicting_columns(
            create_documents_df(spark, pairs), "n_words", "kept", "good", "stratum"
        )
    )
    labels_df = table(
        spark, "doc_id long, quality int", [(4, 1), (4, 0), (6, None), (None, 1)]
    )
    labelled_df = quality.with_labels(metrics_df, labels_df)
    assert rows(labelled_df, "doc_id", "good") == [(4, False)] * 2
    expected = Counter(
        (*counts, not counts[-1])
        for counts in (compute_base_counts(*pair) for pair in pairs)
    )
    assert (
        collect_multiset(
            quality.judge(metrics_df, quality.calibrate(labelled_df)),
            *BASE_COLUMNS,
            "kept",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_holdout_df(spark, [])
    assert quality.judge(
        empty_df, quality.calibrate(empty_df, rules=SYMBOL_RULE), rules=SYMBOL_RULE
    ).isEmpty()
