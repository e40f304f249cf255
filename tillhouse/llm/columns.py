"""Preserve a caller's columns through an operator, regardless of their names."""

import re
from collections.abc import Callable
from functools import wraps
from typing import Concatenate
from uuid import uuid4

from pyspark.sql import DataFrame

type Operator[**Options] = Callable[Concatenate[DataFrame, Options], DataFrame]


def shields_other_columns[**Options](operator: Operator[Options]) -> Operator[Options]:
    """Temporarily rename columns of the input DataFrame that could interfere with the decorated operator.

    This covers names that start with `_`, which may collide with its internal columns, and names that need quoting.
    """

    @wraps(operator)
    def wrapper(
        df: DataFrame, /, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        aliases = {
            name: f"c{uuid4().hex}"
            for name in df.columns
            if not re.fullmatch(r"[^\W_]\w*", name)
        }
        result = operator(df.withColumnsRenamed(aliases), *args, **kwargs)
        return result.withColumnsRenamed(
            {alias: name for name, alias in aliases.items()}
        )

    return wrapper
