"""The five data quality checks that every load must pass. Each returns one row with a `violations` count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, format_string, when

from tillhouse.functions.measures import zero_if_null
from tillhouse.operators.layout import union_with_source
from tillhouse.schemas import BUSINESS_COLUMNS, FOREIGN_KEYS
from tillhouse.warehouse import Warehouse

# Foreign keys required on every fact row, in check order.
REQUIRED_KEYS = ("customer_key", "product_key", "date_key")

# Check names shown in the quality report.
_DUPLICATES_CHECK = "No duplicate order line items"
_VALIDITY_CHECK = "SCD2 date validity (start/end/is_current coherence)"
_ORPHANS_CHECK = "No orphaned %s in fact_orders"


def find_orphan_keys(warehouse: Warehouse, *keys: str) -> DataFrame:
    """Find foreign key values in the fact table that are null or missing from their dimension.

    Each row has a `key_name`, `key_value` and `lines` count. The fact table is scanned once for all keys, and
    both sides are deduplicated before the anti join.
    """
    unpivoted_df = warehouse.fact_orders.unpivot(
        [], list(keys), "key_name", "key_value"
    )
    counts_df = unpivoted_df.groupBy("key_name", "key_value").agg(
        count("*").alias("lines")
    )
    tables = warehouse.tables()
    dim_key_dfs = {
        key: tables[table].select(col(column).alias("key_value"))
        for key, (table, column) in FOREIGN_KEYS.items()
        if key in keys
    }
    return counts_df.join(
        union_with_source(dim_key_dfs, "key_name").distinct(),
        ["key_name", "key_value"],
        "left_anti",
    )


def count_violations_per_key(orphan_keys_df: DataFrame, *keys: str) -> DataFrame:
    """Sum the `lines` from `find_orphan_keys` as `violations` for each `key_name` in `keys`, defaulting to 0."""
    count_exprs = (
        zero_if_null(F.sum(when(col("key_name") == key, col("lines")))).alias(key)
        for key in keys
    )
    return orphan_keys_df.agg(*count_exprs).unpivot(
        [], list(keys), "key_name", "violations"
    )


def count_duplicate_lines(fact_df: DataFrame) -> DataFrame:
    """Count groups of rows with identical business columns. Each group is one violation, regardless of size."""
    counts_df = fact_df.groupBy(*BUSINESS_COLUMNS).count()
    return counts_df.agg(count_if(col("count") > 1).alias("violations"))


def count_invalid_versions(products_df: DataFrame) -> DataFrame:
    """Count versions with a null start date, an end before the start, or `is_current` contradicting the end date."""
    start_date = col("start_date")
    end_date = col("end_date")
    is_invalid = (
        start_date.isNull()
        | (end_date < start_date)
        | (col("is_current") != end_date.isNull())
    )
    return products_df.agg(count_if(is_invalid).alias("violations"))


def count_orphaned_lines(warehouse: Warehouse, key: str) -> DataFrame:
    """Count the fact rows whose required `key` is null or missing from its dimension."""
    return count_violations_per_key(find_orphan_keys(warehouse, key), key).select(
        "violations"
    )


def quality_report(warehouse: Warehouse) -> DataFrame:
    """Report the `status` of all five checks, with the overall `all_passed` result on every row."""
    check_results = {
        _DUPLICATES_CHECK: count_duplicate_lines(warehouse.fact_orders),
        _VALIDITY_CHECK: count_invalid_versions(warehouse.dim_product_scd2),
    }
    orphans_df = count_violations_per_key(
        find_orphan_keys(warehouse, *REQUIRED_KEYS), *REQUIRED_KEYS
    )
    orphans_df = orphans_df.select(
        format_string(_ORPHANS_CHECK, "key_name").alias("check_name"), "violations"
    )
    passed = col("violations") == 0
    status_columns = {
        "status": when(passed, "PASS").otherwise("FAIL"),
        "all_passed": bool_and(passed).over(Window.partitionBy()),
    }
    return (
        union_with_source(check_results, "check_name")
        .unionByName(orphans_df)
        .withColumns(status_columns)
    )


def all_checks_passed(report_df: DataFrame) -> bool:
    """Return whether every check in a `quality_report` passed."""
    return report_df.select("all_passed").first()[0]
