from collections import Counter

from pyspark.sql.functions import col, when

from tests.support import (
    collect_multiset,
    disable_partition_coalescing,
    recorded_stages,
    settings,
)
from tillhouse.llm.buckets import probe_buckets
from tillhouse.operators.joins import SkewedKeys


def test_skewed_bucket_is_split_without_losing_pairs(spark):
    id_col = col("id")
    df = spark.range(9_000).select(
        "id", when(id_col % 3 == 0, -1).otherwise(id_col).alias("key")
    )
    join_condition = col("other") == id_col + 3
    with settings(
        spark, {"spark.sql.shuffle.partitions": "128"}
    ), disable_partition_coalescing(spark):
        skewed_keys = SkewedKeys(df, ["key"])
        pairs_df = probe_buckets(
            df,
            df.toDF("other", "key"),
            ("id", "other"),
            join_condition,
            "inner",
            skewed_keys,
        )
        with recorded_stages(spark) as stages:
            actual = collect_multiset(pairs_df, "id", "other")
    assert actual == Counter((left_id, left_id + 3) for left_id in range(0, 8_997, 3))
    assert max(max(stage["fetched"]) for stage in stages) < 3_000
