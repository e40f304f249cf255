"""Repairs for audit failures where the correct values can be derived from the data.

Repairs never drop rows. Each row is returned with a `status`, plus a `reason` if it should be excluded from its table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from tillhouse.functions.dates import calendar_columns
from tillhouse.functions.ordering import ascending, is_distinct_from, nulls_last_key
from tillhouse.operators.history import close_versions
from tillhouse.operators.joins import SkewedKeys, lookup_join
from tillhouse.operators.keys import number_rows
from tillhouse.operators.layout import union_all
from tillhouse.operators.members import date_spine
from tillhouse.operators.sizes import with_size_estimate
from tillhouse.schemas import (
    BUSINESS_COLUMNS,
    CUSTOMER_COLUMNS,
    DIM_CUSTOMER_SCHEMA,
    DIM_PRODUCT_SCHEMA,
    PRODUCT_ATTRIBUTES,
)
from tillhouse.sources.scratch import materialize


def repair_calendar(dim_date: DataFrame) -> DataFrame:
    """Rebuild the date dimension with one row per day from its earliest to its latest date."""
    return date_spine(dim_date, ["full_date"]).select(
        *calendar_columns(col("full_date"))
    )


def split_key_conflicts(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows with an unambiguous key and `unrepairable` rows that share a key with a non-identical row."""
    key_flags = df.distinct().groupBy(key).agg((count("*") > 1).alias("_shared"))
    flagged = lookup_join(
        df, with_size_estimate(key_flags.filter("_shared")), [key], "left"
    )
    conflicts = flagged.filter("_shared").withColumns(
        {"status": lit("unrepairable"), "reason": lit(f"shared_{key}")}
    )
    return flagged.filter(isnull("_shared")).drop("_shared"), conflicts.drop("_shared")


def repair_customers(customers: DataFrame) -> DataFrame:
    """Label each customer row as `kept`, `merged` (a duplicate of its `surviving_key`) or `unrepairable`.

    Rows matching on all six customer columns are duplicates, and one with the lowest key is kept. Rows with a null
    key or name are unrepairable.
    """
    validated = _with_validation_errors(customers, ["customer_key", "customer_name"])
    lowest_key = F.min(struct("customer_key", "_row")).alias("kept")
    survivors = (
        validated.filter(isnull("_fault")).groupBy(*CUSTOMER_COLUMNS).agg(lowest_key)
    )
    joined = lookup_join(
        validated, survivors, CUSTOMER_COLUMNS, "left", null_safe=True, row_id=["_row"]
    )
    status_columns = _repair_status_columns(
        "customer_key", lit("kept"), "merged", "same_customer"
    )
    return joined.withColumns(status_columns).select(
        *DIM_CUSTOMER_SCHEMA.names, *status_columns
    )


def repair_product_history(products: DataFrame) -> DataFrame:
    """Repair an SCD2 product dimension, labeling each row `kept`, `repaired`, `superseded` or `unrepairable`.

    Start dates are treated as correct and used to recompute `end_date` and `is_current`, so kept and repaired rows
    have no gaps or overlaps and one current version per product. When versions share a start date, the one with the
    highest key, then the latest end date, supersedes the others and becomes their `surviving_key`. Rows with a null
    `product_key`, `product_id` or `start_date` are unrepairable. Only repaired rows are modified.
    """
    validated = _with_validation_errors(
        products, ["product_key", "product_id", "start_date"]
    )
    sort_key = nulls_last_key(
        ["product_key", "end_date", "is_current", *PRODUCT_ATTRIBUTES, "_row"]
    )
    versions = (
        validated.filter(isnull("_fault"))
        .groupBy("product_id", "start_date")
        .agg(F.max(sort_key).alias("kept"))
    )
    expected = close_versions(versions, "product_id", "start_date")
    expected = expected.select(
        "product_id",
        "start_date",
        "kept",
        struct("end_date", "is_current").alias("right"),
    )
    joined = lookup_join(
        validated, expected, ["product_id", "start_date"], "left", row_id=["_row"]
    )
    status = when(
        is_distinct_from(struct("end_date", "is_current"), col("right")), "repaired"
    ).otherwise("kept")
    status_columns = _repair_status_columns(
        "product_key", status, "superseded", "same_start_date"
    )
    repaired_columns = {
        name: when(col("status") == "repaired", col("right")[name]).otherwise(col(name))
        for name in ("end_date", "is_current")
    }
    return (
        joined.withColumns(status_columns)
        .withColumns(repaired_columns)
        .select(*DIM_PRODUCT_SCHEMA.names, *status_columns)
    )


def repair_facts(fact: DataFrame, key_mappings: Mapping[str, DataFrame]) -> DataFrame:
    """Label each fact row as `loaded`, `duplicate` or `quarantined`, preserving the original row in `staged`.

    `key_mappings` holds a DataFrame of (old, new) values for each foreign key; unmapped values become null. Rows
    missing a required value after remapping are quarantined. The rest are deduplicated on the business columns, and
    one row with the lowest key is loaded per group. Loaded rows get new surrogate keys from 1, sorted by order date.
    """
    source = materialize(fact.withColumn("_row", monotonically_increasing_id()))
    skewed_keys = SkewedKeys(source, *([key] for key in key_mappings))
    remapped = source.withColumn("staged", struct(*fact.columns))
    for key, mapping in key_mappings.items():
        remapped = lookup_join(
            remapped,
            mapping.toDF(key, "_new"),
            [key],
            "left",
            sample_from=skewed_keys,
            row_id=["_row"],
        )
        remapped = remapped.withColumn(key, col("_new")).drop("_new")
    remapped = materialize(
        remapped.withColumn(
            "_fault",
            _missing_value_reason(
                ["order_id", "date_key", "customer_key", "product_key"]
            ),
        )
    )

    line_groups = remapped.filter(isnull("_fault")).groupBy(*BUSINESS_COLUMNS)
    line_groups = line_groups.agg(
        F.min(nulls_last_key(["fact_key", "_row"]))["_row"].alias("_first"),
        count("*").alias("_copies"),
    )
    duplicate_groups = materialize(line_groups.filter(col("_copies") > 1))
    joined = lookup_join(
        remapped,
        duplicate_groups,
        BUSINESS_COLUMNS,
        "left",
        null_safe=True,
        row_id=["_row"],
    )
    is_duplicate = col("_row") != col("_first")
    status = (
        when(isnotnull("_fault"), "quarantined")
        .when(is_duplicate, "duplicate")
        .otherwise("loaded")
    )
    reason = coalesce("_fault", when(is_duplicate, "duplicate_line"))
    classified = joined.select(
        *BUSINESS_COLUMNS, status.alias("status"), reason.alias("reason"), "staged"
    )
    loaded = number_rows(
        classified.filter(isnull("reason")),
        ascending("date_key", *BUSINESS_COLUMNS),
        "fact_key",
    )
    return union_all([loaded, classified.filter(isnotnull("reason"))])


def _missing_value_reason(required_columns: Sequence[str]) -> Column:
    return nullif(
        concat_ws(
            ",", *(when(isnull(name), f"missing_{name}") for name in required_columns)
        ),
        lit(""),
    )


def _with_validation_errors(
    df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Materialize `df` with a unique `_row` ID and a `_fault` column listing any missing required values."""
    return materialize(
        df.withColumns(
            {
                "_row": monotonically_increasing_id(),
                "_fault": _missing_value_reason(required_columns),
            }
        )
    )


def _repair_status_columns(
    key: str, survivor_status: Column, duplicate_status: str, duplicate_reason: str
) -> dict[str, Column]:
    is_valid = isnull("_fault")
    is_duplicate = col("_row") != col("kept._row")
    return {
        "status": when(~is_valid, "unrepairable")
        .when(is_duplicate, duplicate_status)
        .otherwise(survivor_status),
        "reason": coalesce("_fault", when(is_duplicate, duplicate_reason)),
        "surviving_key": when(is_valid, col("kept")[key]),
    }
