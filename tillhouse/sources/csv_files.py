"""Read CSV files with different column orders, mapping columns by each file's header.

Spark's CSV source maps columns by position across all files. Records are therefore read as positional strings, using
a schema that fits the widest header, and then reordered according to the first record of their file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    expr,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from tillhouse.functions.evaluation import evaluate_once_per_row
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import FEED_COLUMNS
from tillhouse.sources.scratch import materialize

# Strings that spreadsheets and data tools use to represent missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Quotes are escaped by doubling; there is no other escape character. Setting lineSep explicitly prevents Spark from
# normalizing line breaks inside quoted fields.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "record",
}


def read_csv_files(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str] = FEED_COLUMNS,
    null_markers: Sequence[str] = NULL_MARKERS,
    split_files: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files into one row per record, with `file_name` followed by `columns` as strings.

    Empty lines are skipped, and unrequested columns and extra fields are dropped. Fields that are missing
    or match `null_markers` become null; all other values are unchanged.

    By default, each file is read by a single task because quoted fields may contain line breaks. If none do,
    set `split_files` to read large files in parallel across multiple tasks.
    """
    # Allow for some extra columns on the first pass, and re-read only if a header exceeds that width.
    width = len(columns) + len(columns) // 2
    records, headers = _read_records_and_headers(
        spark, paths, columns, width, split_files
    )
    max_width = headers.agg(F.max("width")).first()[0] or 0
    if max_width > width:
        records, headers = _read_records_and_headers(
            spark, paths, columns, max_width, split_files
        )

    data_rows = lookup_join(
        records,
        headers,
        ["path"],
        condition=col("place") != col("header"),
        row_id=["place"],
    )
    raw_values = transform("positions", lambda position: get("fields", position))
    values = transform(
        raw_values, lambda value: when(~value.isin(*null_markers), value)
    )
    values_df = data_rows.select(
        "file_name", evaluate_once_per_row(values.alias("picked"))
    )
    return values_df.selectExpr(
        "file_name", *(f"picked[{i}]" for i in range(len(columns)))
    ).toDF("file_name", *columns)


def _read_records_and_headers(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str],
    width: int,
    split_files: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return all records with their first `width` `fields`, and each file's header with the column `positions`.

    A header's `width` is an upper bound on its field count, because quoted commas are counted too.
    """
    field_names = [f"field_{index}" for index in range(width + 1)]
    schema = ", ".join(f"{name} string" for name in [*field_names, "record"])
    # Spark populates the corrupt record column, `record`, whenever the field count differs from the schema.
    parsed_df = spark.read.options(**_CSV_OPTIONS).csv(
        paths, schema, multiLine=not split_files
    )
    record = col("record")
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))

    def strip_trailing_cr(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        has_unquoted_cr = field.endswith("\r") & ~record.contains(quoted)
        return when(has_unquoted_cr, left(field, length(field) - 1)).otherwise(field)

    records = parsed_df.filter(~record.rlike(r"\A[\r\n]*\z").eqNullSafe(True)).select(
        col("_metadata.file_path").alias("path"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("number")
        ).alias("place"),
        transform(expr(f"array({', '.join(field_names)})"), strip_trailing_cr).alias(
            "fields"
        ),
        (coalesce(comma_count, lit(width)) + 1).alias("width"),
    )
    # Precompute positions only for records containing a column name, so header detection need not re-read the fields.
    column_names = lit(list(columns))
    positions = transform(
        column_names, lambda name: array_position("fields", name).cast("int") - 1
    )
    records = materialize(
        records.withColumn(
            "positions", when(arrays_overlap("fields", column_names), positions)
        )
    )

    first_records = records.groupBy("path").agg(
        F.min(struct("place", "positions", "width")).alias("first")
    )
    # Spark returns the path percent-encoded.
    file_name = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    headers = materialize(
        first_records.select("path", file_name.alias("file_name"), "first.*")
    )
    return records.select("path", "place", "fields"), headers.withColumnRenamed(
        "place", "header"
    )
