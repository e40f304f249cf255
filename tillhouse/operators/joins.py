"""Skew-aware lookup joins that stay balanced even when one key accounts for a third of the rows."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.sizes import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)

SAMPLE_FRACTION = 0.01

# Key counts below this threshold may be sampling noise.
_MIN_SAMPLE_COUNT = 3

# Use a shuffle hash join for lookup partitions up to this size, which avoids sorting the large side.
_HASHED_PARTITION_BYTES = 8 * 1024 * 1024


class SkewedKeys:
    """Detect key values with more than half the rows of an average shuffle partition.

    Each entry in `keys` is a list of columns. All keys share a single, lazily drawn sample. At most two values per
    shuffle partition can exceed the threshold, which bounds the data collected to the driver. For pre-aggregated or
    pre-sampled input, pass `weight` as the number of occurrences each row represents; sampling is then skipped.
    """

    def __init__(
        self, df: DataFrame, *keys: Sequence[str], weight: Column | None = None
    ):
        self._rows = df
        self._keys = keys
        self._weight = weight
        self._partitions = shuffle_partitions(df.sparkSession)

    def __bool__(self) -> bool:
        return bool(self._values_by_parts)

    def salts(self, on: Sequence[str]) -> Column:
        """Return the number of salt buckets per join key value (1 unless skewed). `on` must include one of `keys`."""
        key_hash = self._hashed(next(key for key in self._keys if set(key) <= set(on)))
        num_salts = lit(1)
        for num_buckets, hashes in sorted(self._values_by_parts.items()):
            num_salts = when(key_hash.isin(hashes), num_buckets).otherwise(num_salts)
        return num_salts

    def _hashed(self, on: Sequence[str]) -> Column:
        # Equal keys must have the same hash on both sides of a join, even if one side uses a wider type.
        dtypes = dict(self._rows.dtypes)
        return xxhash64(
            lit(",".join(on)), *(col(name).try_cast(dtypes[name]) for name in on)
        )

    @cached_property
    def _values_by_parts(self) -> dict[int, list[int]]:
        # Also count every sampled row under null to get the sample size. Hashes are never null.
        hashes = explode(array(lit(None), *map(self._hashed, self._keys))).alias(
            "value"
        )
        df, weight = self._rows, self._weight
        if weight is None:
            columns = dict.fromkeys(name for key in self._keys for name in key)
            df = df.select(*columns).sample(SAMPLE_FRACTION, seed=0)
            weight = lit(1)
        key_counts = (
            df.select(hashes, weight.alias("count"))
            .groupBy("value")
            .agg(F.sum("count").alias("count"))
        )
        frequent_keys = key_counts.filter(col("count") >= _MIN_SAMPLE_COUNT)
        counts = dict(
            frequent_keys.orderBy(desc("count")).take(
                2 * self._partitions * len(self._keys) + 1
            )
        )
        sample_size = counts.pop(None, 0)
        hashes_by_num_salts = defaultdict(list)
        for key_hash, count in counts.items():
            skew_ratio = 2 * self._partitions * count / sample_size
            if skew_ratio > 1:
                hashes_by_num_salts[2 ** math.ceil(math.log2(skew_ratio))].append(
                    key_hash
                )
        return hashes_by_num_salts


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left or semi equi-join, keeping the join key columns from `left` only."""
    return _join(left, right, on, how, null_safe=True)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    sample_from: DataFrame | SkewedKeys | None = None,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup` table with few rows per key.

    The lookup table is broadcast if it passes `fits_broadcast`. Otherwise a shuffle join is used and `SkewedKeys`
    are salted: each key's rows are spread over a number of buckets based on its frequency, and its matching lookup
    rows are replicated to each bucket.

    `how` supports inner, left, semi and anti joins, and `condition` is an additional join predicate.
    If `df` is expensive to compute, set `sample_from` to the source of its keys, or to a `SkewedKeys` shared by
    several joins. Pass `row_id` if some columns identify the rows: a salt derived from them lets Spark push
    downstream filters below the join, whereas a salt derived from the partition id does not.
    """
    if fits_broadcast(lookup):
        return _join(df, broadcast(lookup), on, how, null_safe, condition)
    if (
        estimated_bytes(lookup)
        <= shuffle_partitions(df.sparkSession) * _HASHED_PARTITION_BYTES
    ):
        lookup = lookup.hint("shuffle_hash")
    sample_source = df if sample_from is None else sample_from
    skewed_keys = (
        sample_source
        if isinstance(sample_source, SkewedKeys)
        else SkewedKeys(sample_source, on)
    )
    if not skewed_keys:
        return _join(df, lookup, on, how, null_safe, condition)
    num_salts = skewed_keys.salts(on)
    # Unlike a random salt, both options assign a row to the same bucket when its task is retried.
    salted = df.withColumn(
        "_salt", pmod(F.hash(*row_id) if row_id else spark_partition_id(), num_salts)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _join(salted, replicated, [*on, "_salt"], how, null_safe, condition).drop(
        "_salt"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    condition: Column | None = None,
) -> DataFrame:
    right_aliases = {name: f"_right_{name}" for name in on}
    key_pairs = [(col(name), col(alias)) for name, alias in right_aliases.items()]
    predicates = [
        lhs.eqNullSafe(rhs) if null_safe else lhs == rhs for lhs, rhs in key_pairs
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(right_aliases), predicates, how).drop(
        *right_aliases.values()
    )
