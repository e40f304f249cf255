"""Validate the not-null, unique and foreign key constraints that file storage does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from tillhouse.operators.layout import union_all
from tillhouse.quality.checks import count_violations_per_key, find_orphan_keys
from tillhouse.schemas import CUSTOMER_COLUMNS, FOREIGN_KEYS
from tillhouse.warehouse import Warehouse

NOT_NULL = {
    "dim_date": ("date_key", "full_date"),
    "dim_customer": ("customer_key", "customer_name"),
    "dim_product_scd2": ("product_key", "product_id", "start_date", "is_current"),
    "fact_orders": ("fact_key", "order_id", "date_key", "customer_key", "product_key"),
}

UNIQUE = (
    ("dim_date", ("date_key",)),
    ("dim_date", ("full_date",)),
    ("dim_customer", ("customer_key",)),
    ("dim_customer", CUSTOMER_COLUMNS),
    ("dim_product_scd2", ("product_key",)),
    ("dim_product_scd2", ("product_id", "start_date")),
    ("fact_orders", ("fact_key",)),
)


def constraint_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per constraint with its `table_name`, `rule`, `column_names` and `violations` count.

    As in SQL, unique and foreign key constraints ignore rows with a null in any constrained column.
    """
    tables = warehouse.tables()
    results = [
        (table, "not_null", _count_nulls(tables[table], columns))
        for table, columns in NOT_NULL.items()
    ]
    results += [
        (table, "unique", _count_unique_violations(tables[table], columns))
        for table, columns in UNIQUE
    ]
    results.append(
        ("fact_orders", "foreign_key", _count_foreign_key_violations(warehouse))
    )
    return union_all(
        counts_df.select(lit(table).alias("table_name"), lit(rule).alias("rule"), "*")
        for table, rule, counts_df in results
    )


def _count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = df.agg(*(count_if(isnull(name)).alias(name) for name in columns))
    return counts_df.unpivot([], list(columns), "column_names", "violations")


def _count_unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = df.dropna(subset=list(columns)).groupBy(*columns).count()
    return counts_df.agg(
        lit(",".join(columns)).alias("column_names"),
        count_if(col("count") > 1).alias("violations"),
    )


def _count_foreign_key_violations(warehouse: Warehouse) -> DataFrame:
    orphan_keys_df = find_orphan_keys(warehouse, *FOREIGN_KEYS).filter(
        isnotnull("key_value")
    )
    return count_violations_per_key(orphan_keys_df, *FOREIGN_KEYS).withColumnRenamed(
        "key_name", "column_names"
    )
