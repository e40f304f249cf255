"""Null-safe sort orders and comparisons that treat null as the largest value."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, isnull, struct


def ascending(*column_names: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [asc_nulls_last(name) for name in column_names]


def descending_with_tiebreakers(measure: str, *tiebreakers: str) -> list[Column]:
    """Return sort expressions for `measure` descending (nulls first), then `tiebreakers` ascending."""
    return [desc_nulls_first(measure), *ascending(*tiebreakers)]


def nulls_last_key(column_names: Iterable[str]) -> Column:
    """Build a struct sort key that orders like `ascending(*column_names)` and exposes each column by name."""
    field_pairs = (
        (isnull(name).alias(f"{name}_is_null"), col(name)) for name in column_names
    )
    return struct(*(field for pair in field_pairs for field in pair))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL `IS DISTINCT FROM`. The result is never null."""
    return ~left.eqNullSafe(right)
