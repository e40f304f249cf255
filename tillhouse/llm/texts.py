"""Shared helpers for text operators: word tokenisation, text and document keys, and size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    lit,
    regexp_count,
    sha2,
    unhex,
    xxhash64,
)

# Words are delimited by ASCII whitespace, which exactly matches `bytes.split()` on UTF-8 input.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 2 * 1024 * 1024


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def utf8(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def word_count(column: str = "text") -> Column:
    """Count the words in the text, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("long")


def digest(content: Column) -> Column:
    """Return a 16-byte hash for use as a join or grouping key. Collisions are very unlikely even with 10^12 texts."""
    return unhex(left(sha2(content, 256), lit(32)))


def document_key() -> dict[str, Column]:
    """Return the key columns for joining results back to a document with a null-safe join.

    The text hash distinguishes rows that share an id. Rows with the same id and text are treated as one document.
    """
    return {"doc_id": col("doc_id"), "_text_hash": xxhash64("text")}


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty slices of about two million bytes or list items of `column`."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
