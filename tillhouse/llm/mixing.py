"""Weighted source mixing, using full copies plus Pareto order sampling (Rosén, 1997) for the remainder.

Documents have `doc_id`, `source` and `size` columns. A null source is its own group, and a null size counts as 0.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import shields_other_columns
from tillhouse.operators.joins import lookup_join, null_safe_join
from tillhouse.operators.keys import number_rows
from tillhouse.sources.scratch import materialize

# Log ranks follow a logistic distribution, so each band (histogram bin) holds at most about 0.1% of a source.
_BANDS_PER_UNIT = 256

# Cap inclusion probabilities just below 1 so that documents certain to be sampled can still be ranked.
_MAX_PROBABILITY = 1 - 1e-12


def compute_source_targets(
    docs: DataFrame, weights: Sequence[float], scale: float, max_copies: int
) -> DataFrame:
    """Return each `source` with its `source_size` and its `target` size in the mix.

    `weights` are assigned round-robin to the sources in code point order, nulls last. The budget, `scale` times the
    total document size, is allocated by weight. Each target is capped at `max_copies` times the source size, and the
    excess is redistributed to the other sources by weight. Sources are never collected into a single task, so `source`
    can have high cardinality, such as one per web host.
    """
    if not weights or min(weights) <= 0 or scale < 0 or max_copies < 1:
        raise ValueError(
            "The weights and max_copies must be positive, and scale must not be negative."
        )
    sources = docs.groupBy("source").agg(F.sum(_size_or_zero()).alias("source_size"))
    numbered = number_rows(sources, [asc_nulls_last("source")], "position")
    weight = lit([float(weight) for weight in weights])[
        (col("position") - 1) % len(weights)
    ]
    weighted = numbered.withColumns(
        {"weight": weight, "capacity": col("source_size") * max_copies}
    )
    target = least("capacity", _solve_size_per_weight(weighted, scale) * col("weight"))
    return weighted.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add sampling parameters to the `compute_source_targets` output so `with_copies` can process rows independently.

    Every document is repeated `whole_copies` times, the number of times its source fits into the target. The remainder
    is sampled with inclusion probability min(`rate` * size, 1). Documents are ranked by random odds divided by
    inclusion odds and selected up to `last_rank`, the cutoff whose cumulative size is closest to the remainder. The
    sample size is therefore fixed in words rather than documents, with an error of at most half a document.
    """
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = targets.withColumns(
        {
            "whole_copies": whole_copies,
            "amount": col("target") - whole_copies * col("source_size"),
        }
    )
    nonempty_docs = docs.select(
        "doc_id", "source", _size_or_zero().alias("size")
    ).filter(col("size") > 0)

    # A source with n words has fewer than sqrt(2n) distinct document sizes.
    by_size = nonempty_docs.groupBy("source", "size").agg(
        F.sum("size").cast("double").alias("capacity")
    )
    by_size = null_safe_join(by_size, quotas, ["source"]).withColumn(
        "weight", col("capacity") * col("size")
    )
    rates = (
        _with_water_filling_level(by_size)
        .groupBy("source")
        .agg(F.max("level").alias("rate"))
    )
    plan = materialize(
        null_safe_join(quotas, rates, ["source"], "left").withColumn(
            "seed", lit(seed).cast("long")
        )
    )

    ranked = lookup_join(
        nonempty_docs, plan.filter(col("amount") > 0), ["source"], null_safe=True
    )
    ranked = ranked.select(
        "source", "size", "amount", _log_rank(col("rate"), col("seed")).alias("rank")
    )
    return materialize(
        null_safe_join(plan, _find_cutoff_ranks(ranked), ["source"], "left").drop(
            "amount"
        )
    )


@shields_other_columns
def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's number of `copies` in the mix, along with its source's `source_size` and `target`.

    Documents of size 0 are never selected. The random draw depends only on the id and seed, so reruns are deterministic
    and rows with the same id, source and size get the same result. Existing columns with these names are overwritten.
    """
    joined = lookup_join(
        docs,
        plan.select("source", struct("*").alias("_plan")),
        ["source"],
        "left",
        null_safe=True,
    )
    source_plan = col("_plan")
    is_sampled = (
        _log_rank(source_plan["rate"], source_plan["seed"]) <= source_plan["last_rank"]
    ).eqNullSafe(True)
    copies = coalesce(
        when(_size_or_zero() > 0, source_plan["whole_copies"] + is_sampled.cast("int")),
        lit(0),
    )
    output_cols = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": copies,
    }
    return joined.withColumns(output_cols).drop("_plan")


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its `with_copies` count, adding a zero-based `copy` index."""
    selected = with_copies(docs, plan).filter(col("copies") > 0)
    return selected.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _size_or_zero() -> Column:
    return coalesce(col("size").cast("long"), lit(0))


def _solve_size_per_weight(sources: DataFrame, scale: float) -> float:
    """Solve for the size allocated per unit of `weight`, with each source capped at its `capacity`.

    Each iteration redistributes the budget left by the capped sources, using exact totals per weight. This is Newton's
    method on a concave function, so it converges in a few iterations regardless of the number of sources.
    """
    size_per_weight = 0.0
    while True:
        is_capped = col("capacity") <= size_per_weight * col("weight")
        totals = sources.groupBy("weight").agg(
            F.sum("source_size").alias("size"),
            F.sum(when(is_capped, col("capacity")).otherwise(0)).alias("held"),
            count_if(~is_capped).alias("open"),
        )
        by_weight = totals.collect()
        remaining_budget = scale * sum(row.size for row in by_weight) - sum(
            row.held for row in by_weight
        )
        uncapped_weight = math.fsum(row.weight * row.open for row in by_weight)
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = remaining_budget / uncapped_weight


def _log_rank(rate: Column, seed: Column) -> Column:
    """Return the log of a document's Pareto rank: its random odds divided by its inclusion odds."""

    def log_odds(probability: Column) -> Column:
        return log(probability) - log1p(-probability)

    uniform = (shiftrightunsigned(xxhash64(seed, "doc_id"), 12) + 0.5) / 2.0**52
    return log_odds(uniform) - log_odds(
        least(rate * _size_or_zero(), lit(_MAX_PROBABILITY))
    )


def _with_water_filling_level(df: DataFrame) -> DataFrame:
    """Add the `level` at which the sum of min(capacity, level * weight) over a source's rows equals its `amount`."""
    fill_window = Window.partitionBy("source").orderBy(
        col("capacity") / col("weight"), "weight"
    )
    filled_capacity = F.sum("capacity").over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reverse_window = Window.partitionBy("source").orderBy(desc("turn"))
    uncapped_weight = F.sum("weight").over(reverse_window)
    numbered = df.withColumns(
        {
            "turn": row_number().over(fill_window),
            "full": coalesce(filled_capacity, lit(0)),
        }
    )
    levels = numbered.withColumn(
        "level", (col("amount") - col("full")) / uncapped_weight
    )
    return levels.withColumn("level", F.max("level").over(Window.partitionBy("source")))


def _find_cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Return, per source, the rank at which the cumulative size is closest to its `amount`.

    To avoid sorting a whole source, a histogram of ranks locates the band containing the cutoff, and only that band
    is sorted.
    """
    banded = ranked.withColumn("band", floor(col("rank") * _BANDS_PER_UNIT))
    histogram = banded.groupBy("source", "amount", "band").agg(
        F.sum("size").alias("size")
    )
    remaining = (
        col("amount")
        - F.sum("size").over(Window.partitionBy("source").orderBy("band"))
        + col("size")
    )
    cutoff_bands = histogram.withColumn("wanted", remaining).filter(
        (col("wanted") > 0) & (col("wanted") <= col("size"))
    )
    cutoff_bands = materialize(cutoff_bands.select("source", "band", "wanted"))

    boundary_docs = lookup_join(
        banded, cutoff_bands, ["source", "band"], null_safe=True
    )
    by_rank = boundary_docs.groupBy("source", "band", "wanted", "rank").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
        - col("size") / 2
    )
    cutoff = when(midpoint <= col("wanted"), col("rank")).otherwise(
        col("band") / _BANDS_PER_UNIT
    )
    return (
        by_rank.withColumn("reached", cutoff)
        .groupBy("source")
        .agg(F.max("reached").alias("last_rank"))
    )
