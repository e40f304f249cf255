"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluate_once_per_row(*columns: Column) -> Column:
    """Wrap the columns in a generator so that they are evaluated once per row. Use at most once per `select`.

    Spark inlines a plain expression into each downstream filter or lambda that references it, but cannot inline
    the output of a generator, even one that yields a single row. A generator also starts a new method in the
    generated code, which keeps a wide, expensive projection small enough for the JVM to JIT-compile.
    """
    return inline(array(struct(*columns)))
