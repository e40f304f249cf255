"""Helpers for conforming DataFrames to a schema and combining them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`. A missing column raises an error."""
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    return df.select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of `schema`."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Combine named DataFrames with `union_all`, prepending `source_column` to identify each row's source."""
    return union_all(
        df.select(lit(name).alias(source_column), "*")
        for name, df in dfs_by_name.items()
    )


def combine_metrics(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames of different metrics into one row per combination of `keys`. Null keys match each other."""
    df = union_all(dfs)
    return df.groupBy(*keys).agg(
        *(expr(f"max(`{name}`) AS `{name}`") for name in df.columns if name not in keys)
    )
