"""Helpers for building small document DataFrames in tests."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import tillhouse
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, num_words):
    """Generate a text of random, mostly unique words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs],
    )


def with_conflicting_columns(df, *extra_names):
    """Add columns whose names collide with the operators' temporary columns, each set to its own name."""
    common_names = (
        "count",
        "digest",
        "first",
        "key",
        "length",
        "line",
        "rank",
        "start",
        "weight",
        "words",
    )
    source_code = "".join(
        path.read_text() for path in Path(tillhouse.__file__).parent.rglob("*.py")
    )
    temp_names = sorted(set(re.findall(r'"(_[a-z]\w*)"', source_code)))
    return df.withColumns(
        {
            name: lit(name)
            for name in (*common_names, *temp_names, "a.b `c`", *extra_names)
        }
    )


def read_records(data_dir, table_name):
    """Read a Parquet table from the data directory as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
