"""Expose the warehouse to Spark SQL as catalog tables and temporary views."""

from collections.abc import Mapping
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.layout import conform_to_schema
from tillhouse.schemas import WAREHOUSE_SCHEMAS
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.warehouse import Warehouse


def _qualify_table_name(database: str, table: str) -> str:
    return "`{}`.{}".format(database.replace("`", "``"), table)


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database in a scratch directory for trial loads and return its name."""
    database = f"tillhouse_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{create_scratch_folder(spark)}'")
    return database


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the four warehouse tables in a catalog database. Existing tables are left unchanged."""
    for table, schema in WAREHOUSE_SCHEMAS.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_qualify_table_name(database, table)} ({schema.toDDL()}) USING parquet"
        )


def refresh_tables(warehouse: Warehouse, database: str) -> None:
    """Fully refresh the catalog tables, dimensions first, creating them if needed.

    Each table is overwritten, so the load is idempotent and can be rerun after an interruption without
    creating duplicates. The refresh is not atomic: readers may see a mix of old and new tables. Use
    `tillhouse.sources.store` when readers need a consistent snapshot.
    """
    spark = warehouse.fact_orders.sparkSession
    create_tables(spark, database)
    *dimension_writers, write_fact = (
        partial(_overwrite_table, df, _qualify_table_name(database, table))
        for table, df in warehouse.tables().items()
    )
    run_in_parallel(spark, *dimension_writers)
    write_fact()


def _overwrite_table(rows: DataFrame, target: str) -> None:
    conform_to_schema(rows, rows.sparkSession.table(target).schema).write.insertInto(
        target, overwrite=True
    )


def read_tables(spark: SparkSession, database: str) -> Warehouse:
    """Read the warehouse tables from a catalog database."""
    return Warehouse(
        **{
            table: spark.table(_qualify_table_name(database, table))
            for table in WAREHOUSE_SCHEMAS
        }
    )


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the four warehouse tables as temporary views and run a SQL statement against them.

    Each `:name` marker is bound to its value in `parameters`, so values are never parsed as SQL.
    """
    for table, df in warehouse.tables().items():
        df.createOrReplaceTempView(table)
    return warehouse.fact_orders.sparkSession.sql(
        statement, args=dict(parameters or {})
    )
