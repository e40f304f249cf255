"""Non-blocking audits of feeds and unvalidated tables. They report data issues without failing a load.

Keys are not assumed to be non-null or unique. Dimension rows are deduplicated by aggregation before
any join or window, which prevents join fan-out and partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sha2,
    struct,
    when,
)

from tillhouse.functions.ordering import is_distinct_from, nulls_last_key
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizes import with_size_estimate
from tillhouse.plans.facts import with_product_version
from tillhouse.plans.feed import TYPED_COLUMNS, typed_value
from tillhouse.quality.checks import REQUIRED_KEYS, find_orphan_keys
from tillhouse.schemas import BUSINESS_COLUMNS, DIM_PRODUCT_SCHEMA
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse


def count_unparsed_values(
    raw_df: DataFrame, columns: Sequence[str] = TYPED_COLUMNS
) -> DataFrame:
    """Count the raw values that are `missing`, `malformed` or either (`unparsed`) per date or measure column."""
    count_exprs = (
        struct(
            lit(name).alias("column_name"),
            F.count(name).alias("present"),
            F.count(typed_value(name)).alias("parsed"),
        )
        for name in columns
    )
    totals_df = raw_df.agg(
        F.count("*").alias("lines"), array(*count_exprs).alias("counts")
    )
    line_count = col("lines")
    non_null_count = col("present")
    parsed_count = col("parsed")
    return totals_df.select("lines", inline("counts")).select(
        "column_name",
        "lines",
        (line_count - non_null_count).alias("missing"),
        (non_null_count - parsed_count).alias("malformed"),
        (line_count - parsed_count).alias("unparsed"),
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find files that duplicate another's `content`. The `file_name` that sorts first is the `original_name`.

    Loading such a file duplicates all its lines, which is the usual cause of a failed duplicate check. Only
    file names and SHA-256 digests are shuffled.
    """
    digests_df = materialize(
        files_df.select("file_name", sha2("content", 256).alias("digest"))
    )
    counts_df = digests_df.groupBy("digest").agg(
        F.min("file_name").alias("original_name"), F.count("*").alias("copies")
    )
    duplicates_df = lookup_join(
        digests_df, counts_df.filter(col("copies") > 1), ["digest"]
    )
    return duplicates_df.filter(col("file_name") != col("original_name")).drop("digest")


def count_asof_matches(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count all incoming `lines`, those matched to an `expired` product version, and those left `unmatched`."""
    return _count_matches(with_product_version(lines_df, products_df))


def count_stored_matches(warehouse: Warehouse) -> DataFrame:
    """Return the `count_asof_matches` metrics for the product versions referenced by a loaded fact table."""
    fact_df = warehouse.fact_orders
    order_dates_df = warehouse.dim_date.select(
        "date_key", col("full_date").alias("order_date")
    )
    versions_df = warehouse.dim_product_scd2.select(
        "product_key", "start_date", "end_date"
    )
    lines_df = lookup_join(fact_df, order_dates_df, ["date_key"], "left")
    return _count_matches(
        lookup_join(lines_df, versions_df, ["product_key"], "left", sample_from=fact_df)
    )


def _count_matches(joined_df: DataFrame) -> DataFrame:
    return joined_df.agg(
        F.count("*").alias("lines"),
        count_if(col("end_date") < col("order_date")).alias("expired"),
        count_if(isnull("start_date")).alias("unmatched"),
    )


def orphan_rows(warehouse: Warehouse) -> DataFrame:
    """Return one row for each required foreign key of a fact row that is null or missing from its dimension.

    Orphan keys are found first. If there are few enough to broadcast, the fact table is not shuffled.
    """
    join_keys = ["key_name", "key_value"]
    detail_columns = ["fact_key", "order_id", "sales"]
    orphan_keys_df = with_size_estimate(
        find_orphan_keys(warehouse, *REQUIRED_KEYS).select(*join_keys)
    )
    unpivoted_df = warehouse.fact_orders.unpivot(
        detail_columns, list(REQUIRED_KEYS), *join_keys
    )
    return lookup_join(unpivoted_df, orphan_keys_df, join_keys, null_safe=True).select(
        *join_keys, *detail_columns
    )


def repeated_order_products(fact_df: DataFrame) -> DataFrame:
    """Find orders with multiple lines for the same product version, and flag those with exact duplicates."""
    counts_df = (
        fact_df.dropna(subset=["order_id", "product_key"])
        .groupBy(*BUSINESS_COLUMNS)
        .count()
    )
    return (
        counts_df.groupBy("order_id", "product_key")
        .agg(F.sum("count").alias("lines"), F.count("*").alias("distinct_lines"))
        .filter(col("lines") > 1)
        .withColumn("has_duplicates", col("lines") > col("distinct_lines"))
    )


def find_continuity_violations(products_df: DataFrame) -> DataFrame:
    """Find products whose SCD2 history has a gap, an overlap, or a current version count other than one.

    Each version is compared with the next, ordered by start date and then end date. Versions that share a start
    date are compared during aggregation: for all but the last to end, the next start date is that same date.
    """

    def has_overlap(end_date: Column, next_start: Column) -> Column:
        return next_start.isNotNull() & (end_date.isNull() | (end_date >= next_start))

    def has_gap(end_date: Column, next_start: Column) -> Column:
        return datediff(next_start, end_date) > 1

    checks = {"gap_count": has_gap, "overlap_count": has_overlap}
    start_date = col("start_date")
    last_end = col("last_end")
    daily_df = (
        products_df.dropna(subset=["product_id", "start_date"])
        .groupBy("product_id", "start_date")
        .agg(
            F.count("*").alias("versions"),
            count_if("is_current").alias("current_versions"),
            when(F.count("end_date") == F.count("*"), F.max("end_date")).alias(
                "last_end"
            ),
            *(
                count_if(check(col("end_date"), start_date)).alias(name)
                for name, check in checks.items()
            ),
        )
        .withColumn(
            "next_start",
            lead(start_date).over(Window.partitionBy("product_id").orderBy(start_date)),
        )
    )
    violation_counts = (
        (
            F.sum(name)
            - count_if(check(last_end, start_date))
            + count_if(check(last_end, col("next_start")))
        )
        for name, check in checks.items()
    )
    return (
        daily_df.groupBy("product_id")
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("current_versions").alias("current_versions"),
            *(count.alias(name) for name, count in zip(checks, violation_counts)),
        )
        .filter(
            (col("gap_count") > 0)
            | (col("overlap_count") > 0)
            | (col("current_versions") != 1)
        )
    )


def misdated_fact_rows(warehouse: Warehouse) -> DataFrame:
    """Find fact rows whose product key exists but has no version valid on the order date."""
    order_dates_df = (
        warehouse.dim_date.groupBy("date_key")
        .agg(F.min("full_date").alias("order_date"))
        .dropna()
    )
    products_df = warehouse.dim_product_scd2

    # A key is valid on a date if any of its versions started by then is open-ended or ends on or after that date.
    cumulative_window = Window.partitionBy("product_key").orderBy("start_date")
    coverage_df = (
        products_df.dropna(subset=["product_key", "start_date"])
        .groupBy("product_key", "start_date")
        .agg(F.max(nulls_last_key(["end_date"])).alias("end"))
        .select(
            "product_key",
            "start_date",
            F.max("end").over(cumulative_window)["end_date"].alias("covered_until"),
        )
    )
    fact_df = warehouse.fact_orders
    lines_df = lookup_join(fact_df, order_dates_df, ["date_key"])
    lines_df = asof_join(lines_df, coverage_df, by="product_key", on="order_date")
    uncovered_df = lines_df.filter(
        isnull("start_date") | (col("covered_until") < col("order_date"))
    )
    misdated_df = lookup_join(
        uncovered_df,
        products_df.select("product_key").distinct(),
        ["product_key"],
        sample_from=fact_df,
    )
    return misdated_df.select(
        "fact_key", "order_id", "product_key", "order_date", "sales"
    )


def product_dimension_diff(stored_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the product keys a reload would affect, classified as `added`, `removed`, `changed` or `ambiguous`."""
    diff_columns = [name for name in DIM_PRODUCT_SCHEMA.names if name != "product_key"]
    row_struct = struct(*diff_columns)
    candidates_df = (
        staged_df.filter(isnotnull("product_key"))
        .groupBy("product_key")
        .agg(
            F.min(row_struct).alias("new"),
            is_distinct_from(F.min(row_struct), F.max(row_struct)).alias("conflicting"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(col("conflicting"), "ambiguous")
        .when(is_distinct_from(old, new), "changed")
    )
    changed_columns = concat_ws(
        ",",
        *(when(is_distinct_from(old[name], new[name]), name) for name in diff_columns),
    )
    return (
        stored_df.select("product_key", row_struct.alias("old"))
        .join(candidates_df, "product_key", "full")
        .withColumn("change_type", change_type)
        .filter(isnotnull("change_type"))
        .select(
            "product_key",
            "change_type",
            when(col("change_type") == "changed", changed_columns).alias(
                "changed_columns"
            ),
        )
    )
