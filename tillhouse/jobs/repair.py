"""Repair a staged warehouse that fails its quality checks, keeping an audit trail of every rejected row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tillhouse.operators.layout import union_with_source, union_all
from tillhouse.quality import repairs
from tillhouse.quality.checks import quality_report
from tillhouse.quality.constraints import constraint_report
from tillhouse.schemas import FACT_ORDERS_SCHEMA
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import Release, open_store
from tillhouse.warehouse import Warehouse


@scratch_scope()
def repair_warehouse(staged: Warehouse, location: str) -> Release:
    """Overwrite the store with the repaired warehouse. The staged tables are not modified.

    In addition to the four warehouse tables, writes `set_aside_facts`, `set_aside_customers` and `set_aside_products`
    (rejected rows as staged, with reasons), `replaced_keys` (staged keys mapped to surviving keys), `fact_outcomes`
    (the status of every staged fact row), and the `check_results` and `rule_results` of the repaired tables.
    """
    spark = staged.fact_orders.sparkSession

    def repair_dimension(dim_df: DataFrame, key: str, repair_fn) -> DataFrame:
        unique_df, conflicts_df = repairs.split_key_conflicts(dim_df, key)
        return materialize(union_all([repair_fn(unique_df), conflicts_df]))

    calendar_df, customers_df, products_df = run_in_parallel(
        spark,
        lambda: materialize(repairs.repair_calendar(staged.dim_date)),
        lambda: repair_dimension(
            staged.dim_customer, "customer_key", repairs.repair_customers
        ),
        lambda: repair_dimension(
            staged.dim_product_scd2, "product_key", repairs.repair_product_history
        ),
    )
    key_mappings = {
        key: dim_df.select(col(key).alias("staged_key"), "surviving_key")
        .dropna()
        .distinct()
        for key, dim_df in (
            ("customer_key", customers_df),
            ("product_key", products_df),
        )
    }
    date_keys_df = calendar_df.select("date_key", "date_key")
    fact_df = repairs.repair_facts(
        staged.fact_orders,
        {"date_key": date_keys_df, "ship_date_key": date_keys_df, **key_mappings},
    )

    is_valid = isnull("reason")
    tables = {
        "dim_date": calendar_df,
        "dim_customer": customers_df.filter(is_valid),
        "dim_product_scd2": products_df.filter(is_valid),
        "fact_orders": fact_df.filter(is_valid),
        "set_aside_customers": customers_df.filter(~is_valid),
        "set_aside_products": products_df.filter(~is_valid),
        "set_aside_facts": fact_df.filter(~is_valid).select(
            "staged.*", "status", "reason"
        ),
        "replaced_keys": union_with_source(key_mappings, "key_name").filter(
            col("staged_key") != col("surviving_key")
        ),
        "fact_outcomes": fact_df.select(
            col("staged.fact_key").alias("staged_fact_key"),
            *FACT_ORDERS_SCHEMA.names,
            "status"
        ),
    }
    release = open_store(spark, location).publish(replace=tables, keep_others=False)
    warehouse = release.warehouse()
    return release.publish(
        replace={
            "check_results": quality_report(warehouse),
            "rule_results": constraint_report(warehouse),
        }
    )
