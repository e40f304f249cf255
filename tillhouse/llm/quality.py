"""Quality filters with thresholds calibrated per stratum to bound the false rejection rate.

Each rule compares a signal with a nominal threshold. Each stratum, such as a language, scales all thresholds by one
tolerance from a fixed grid. Labelled documents influence neither the rules nor the grid, so they serve as a holdout
set: a tolerance is admissible only if an exact binomial bound on its false rejection rate is low enough (Angelopoulos
et al., "Learn then Test", 2021).
"""

import math
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrow_udf,
    bool_and,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    size,
    struct,
    transform_values,
    try_divide,
    when,
)

from tillhouse.functions.evaluation import evaluate_once_per_row
from tillhouse.llm.columns import shields_other_columns
from tillhouse.llm.texts import utf8
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

# Each rule caps a ratio of two counts: (numerator, denominator, nominal threshold).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.3),
    "capitals": ("n_capitals", "word_chars", 0.2),
    "digits": ("n_digits", "word_chars", 0.2),
    "long_words": ("word_chars", "n_words", 10.0),
}
TOLERANCE_GRID = tuple(2 ** (step / 4) for step in range(-8, 17))

_FEWEST_WORDS, _MOST_REPEATED_PERCENT = 50, 50
_SYMBOL_BYTES = list(b"#*$%&|<>")

type Rules = Mapping[str, tuple[str, str, float]]


@shields_other_columns
def measure(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS` and `base_failed`, computed over the full `text`. Existing output columns are overwritten.

    `word_chars` counts code points in words, `n_lines` non-blank lines, `n_dup_lines` non-blank lines that duplicate
    an earlier one, and `n_repeat_words` words covered by a trigram that occurs more than once in the text. Only ASCII
    capitals and digits are counted. A text fails the base rule if it has fewer than 50 words or over half of them are
    repeated. Null or empty text has all counts 0 and therefore fails.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_counts(text.as_py()) for text in texts],
            pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64())),
        )

    with_counts = docs.select(
        "*", evaluate_once_per_row(compute_counts(utf8()).alias("_counts"))
    )
    with_counts = with_counts.withColumns(
        {name: col("_counts")[name] for name in COUNT_COLUMNS}
    )
    n_words = col("n_words")
    base_failed = (n_words < _FEWEST_WORDS) | (
        100 * col("n_repeat_words") > _MOST_REPEATED_PERCENT * n_words
    )
    return with_counts.drop("_counts").withColumn("base_failed", base_failed)


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = (
        [start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
        if len(trigram_counts) < len(trigrams)
        else []
    )
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_whitespace = byte_counts[9:14].sum() + byte_counts[32]
    n_continuation_bytes = byte_counts[0x80:0xC0].sum()
    return (
        len(words),
        len(text) - n_whitespace - n_continuation_bytes,
        byte_counts[_SYMBOL_BYTES].sum(),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        len(lines),
        byte_counts[ord("A") : ord("Z") + 1].sum(),
        byte_counts[ord("0") : ord("9") + 1].sum(),
    )


@shields_other_columns
def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled documents with a `good` flag, true if all their `quality` labels are 1. Nulls are ignored."""
    doc_labels = (
        labels.filter(isnotnull("quality"))
        .groupBy("doc_id")
        .agg(bool_and(col("quality") == 1).alias("good"))
    )
    return lookup_join(docs.drop("good"), doc_labels, ["doc_id"])


def calibrate(
    holdout: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
    rules: Rules = RULES,
) -> DataFrame:
    """Select each stratum's `tolerance` using a holdout set prepared by `measure` and `with_labels`.

    With probability at least 1 - `risk` over the holdout sample, simultaneously for all strata, the rules reject at
    most `max_false_rejection` of the good documents that pass the base rule. The risk is split across strata
    (Bonferroni correction). Within a stratum, stricter tolerances reject supersets, so testing from lenient to strict
    needs no further correction. The admissible tolerance with the fewest holdout errors is selected, with ties broken
    in favour of the most lenient.

    Returns `stratum`, `tolerance`, `cutoffs` by rule, `good`, `good_rejected`, `bad_kept` and `false_rejection_bound`.
    Null is treated as its own stratum. Strata with too few labels for any tolerance to be admissible are omitted.
    Duplicate rows of a document are counted once.
    """
    if not (0 < max_false_rejection < 1 and 0 < risk < 1):
        raise ValueError("max_false_rejection and risk must lie between 0 and 1.")
    max_ratio = array_max(array(*_compute_threshold_ratios(rules).values()))
    samples = holdout.filter(~col("base_failed")).select(
        "doc_id", col(stratum).alias("stratum"), "good", max_ratio.alias("excess")
    )
    is_good = col("good")
    is_rejected = col("excess") > col("tolerance")
    grid_results = materialize(
        samples.distinct()
        .withColumn("tolerance", explode(lit(list(TOLERANCE_GRID))))
        .groupBy("stratum", "tolerance")
        .agg(
            count_if(is_good).alias("good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    risk_per_stratum = risk / max(grid_results.count() // len(TOLERANCE_GRID), 1)

    @arrow_udf("double")
    def compute_upper_bound(failures: pa.Array, trials: pa.Array) -> pa.Array:
        counts = zip(failures.to_pylist(), trials.to_pylist())
        return pa.array(
            [binomial_upper_bound(*pair, risk_per_stratum) for pair in counts],
            pa.float64(),
        )

    with_bounds = grid_results.withColumn(
        "false_rejection_bound", compute_upper_bound("good_rejected", "good")
    )
    admissible = with_bounds.filter(col("false_rejection_bound") <= max_false_rejection)
    sort_key = struct(col("good_rejected") + col("bad_kept"), -col("tolerance"))
    best = (
        admissible.groupBy("stratum")
        .agg(min_by(struct("*"), sort_key).alias("chosen"))
        .select("chosen.*")
    )
    thresholds = map_from_arrays(
        lit(list(rules)), lit([float(threshold) for *_, threshold in rules.values()])
    )
    return materialize(
        best.withColumn(
            "cutoffs",
            transform_values(
                thresholds, lambda _, threshold: threshold * col("tolerance")
            ),
        )
    )


def binomial_upper_bound(failures: int, trials: int, risk: float) -> float:
    """Return the Clopper-Pearson upper bound: the lowest failure rate at which P(X <= `failures`) <= `risk`."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.cumulative_sum(
        np.log((trials - counts[:-1]) / counts[1:]), include_initial=True
    )
    low, high = 0.0, 1.0
    for _ in range(48):
        rate = (low + high) / 2
        tail_probability = np.exp(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (low, rate) if tail_probability <= risk else (rate, high)
    return high


@shields_other_columns
def judge(
    measured: DataFrame,
    calibration: DataFrame,
    stratum: str = "lang",
    rules: Rules = RULES,
) -> DataFrame:
    """Add or overwrite `broken_rules` (the rules whose stratum threshold the row exceeds) and `kept`.

    `kept` is true if the row passes the base rule and violates no other; a signal equal to its threshold passes. Only
    the base rule applies to strata that `calibrate` omitted. All rows are preserved, including duplicates.
    """
    tolerances = calibration.select(
        col("stratum").alias(stratum), col("tolerance").alias("_tolerance")
    )
    violations = (
        when(ratio > col("_tolerance"), name)
        for name, ratio in _compute_threshold_ratios(rules).items()
    )
    return (
        lookup_join(measured, tolerances, [stratum], "left", null_safe=True)
        .withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop("_tolerance")
    )


def _compute_threshold_ratios(rules: Rules) -> dict[str, Column]:
    """Return each rule's signal divided by its nominal threshold."""
    return {
        name: try_divide(numerator, denominator) / threshold
        for name, (numerator, denominator, threshold) in rules.items()
    }
