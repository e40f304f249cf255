"""Join rows on a bucket key, using salting to handle skew on both sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
)

from tillhouse.operators.joins import SkewedKeys


def probe_buckets(
    probe_df: DataFrame,
    index_df: DataFrame,
    id_columns: tuple[str, str],
    condition: Column,
    how: str,
    skewed_keys: SkewedKeys,
    min_probe_salts: Column | None = None,
) -> DataFrame:
    """Run an inner or semi join on `key`, keeping only the pairs that satisfy `condition`.

    Buckets in `skewed_keys` are salted on both sides: each side is split by a hash of its column in `id_columns`
    and replicated across the other side's salts. This spreads the bucket across tasks without missing any pairs.
    A semi join may return a probe row once per index salt.

    A small bucket can still be expensive to compare, so `min_probe_salts` sets a minimum salt count for the probe
    side. It must have the same value for all rows of a key on both sides.
    """
    salts_per_side = ceil(sqrt(skewed_keys.salts(["key"]))).cast("int")
    salt_counts = {
        "probe_part": (
            salts_per_side
            if min_probe_salts is None
            else greatest(salts_per_side, min_probe_salts)
        ),
        "index_part": salts_per_side,
    }

    def salt_and_replicate(
        df: DataFrame, id_column: str, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        salted_df = df.withColumn(
            salt_column, pmod(F.hash(id_column), salt_counts[salt_column])
        )
        return salted_df.withColumn(
            other_salt_column,
            explode(sequence(lit(0), salt_counts[other_salt_column] - 1)),
        )

    join_keys = ["key"]
    if skewed_keys or min_probe_salts is not None:
        join_keys += ["probe_part", "index_part"]
        probe_df = salt_and_replicate(probe_df, id_columns[0], *join_keys[1:])
        index_df = salt_and_replicate(index_df, id_columns[1], *reversed(join_keys[1:]))
    index_df = index_df.withColumnsRenamed(
        {name: f"other_{name}" for name in join_keys}
    )
    # Force a sort-merge join: it spills large partitions instead of hashing them and prevents an accidental broadcast.
    return probe_df.join(
        index_df.hint("merge"),
        [*(col(name) == col(f"other_{name}") for name in join_keys), condition],
        how,
    )
