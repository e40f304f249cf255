"""Read input tables from a data directory and export results, both as plain Parquet.

A data directory stores each table as `<name>.parquet`, either a single file or a directory of files:

* `order_feed`: an export of order lines, split into untyped fields;
* `feed_files`: delivered CSV files, one row per file with its name and content;
* `feed_arrivals`: the log of lines received since the warehouse was loaded;
* `wh_dim_date`, `wh_dim_customer`, `wh_dim_product`, `wh_fact_orders`: the stored warehouse;
* the same four tables with the prefix `stg_`: a staged warehouse that has not been validated yet.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import ARRIVALS_SCHEMA, FEED_FILES_SCHEMA, WAREHOUSE_SCHEMAS
from tillhouse.session import run_in_parallel
from tillhouse.sources.files import escape_glob
from tillhouse.warehouse import Warehouse

# Map each warehouse table to its dataset name in the data directory.
STORED_TABLES = {
    "dim_date": "wh_dim_date",
    "dim_customer": "wh_dim_customer",
    "dim_product_scd2": "wh_dim_product",
    "fact_orders": "wh_fact_orders",
}
STAGED_TABLES = {
    "dim_date": "stg_dim_date",
    "dim_customer": "stg_dim_customer",
    "dim_product_scd2": "stg_dim_product",
    "fact_orders": "stg_fact_orders",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in the data directory."""
    return f"{data_dir}/{name}.parquet"


def _read_warehouse_table(
    spark: SparkSession, data_dir: str, table_names: Mapping[str, str], table: str
) -> DataFrame:
    return spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(
        table_path(data_dir, table_names[table])
    )


def _read_warehouse(
    spark: SparkSession, data_dir: str, table_names: Mapping[str, str]
) -> Warehouse:
    return Warehouse(
        **{
            table: _read_warehouse_table(spark, data_dir, table_names, table)
            for table in table_names
        }
    )


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order export, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, "order_feed"))


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of delivered CSV files."""
    return spark.read.schema(FEED_FILES_SCHEMA).parquet(
        table_path(data_dir, "feed_files")
    )


def read_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines received since the last load."""
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(
        table_path(data_dir, "feed_arrivals")
    )


def arrivals_glob(data_dir: str) -> str:
    """Return the arrivals path as a glob, so a stream can read either a single file or a directory."""
    return table_path(data_dir, "{feed_arrivals}")


def read_stored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the stored warehouse used for reporting."""
    return _read_warehouse(spark, data_dir, STORED_TABLES)


def read_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the SCD2 product dimension from the stored warehouse."""
    return _read_warehouse_table(spark, data_dir, STORED_TABLES, "dim_product_scd2")


def read_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the unvalidated staged warehouse, which may contain null or duplicate keys."""
    return _read_warehouse(spark, data_dir, STAGED_TABLES)


def read_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the SCD2 product dimension from the staged warehouse."""
    return _read_warehouse_table(spark, data_dir, STAGED_TABLES, "dim_product_scd2")


def export_table(
    rows: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to `<output>/<name>`, overwriting any previous export, and read the result back."""
    path = f"{output}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(escape_glob(path))
        .select(*rows.columns)
    )


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Run `export_table` for multiple tables in parallel."""
    export_tasks = (
        partial(export_table, df, output, name) for name, df in tables.items()
    )
    return dict(zip(tables, run_in_parallel(spark, *export_tasks)))
