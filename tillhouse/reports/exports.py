"""Export reports and dashboard datasets for downstream consumers, overwriting the previous run's output."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.measures import sum_money
from tillhouse.operators.layout import union_all
from tillhouse.plans.star import with_materialized_totals
from tillhouse.reports import customers, overview, product_history, products
from tillhouse.reports.standard import REPORT_PACK_GRAINS, REPORT_PACK
from tillhouse.session import run_in_parallel
from tillhouse.sources.datasets import export_table, export_tables
from tillhouse.sources.scratch import scratch_scope
from tillhouse.warehouse import Warehouse


@scratch_scope()
def export_report_pack(warehouse: Warehouse, output: str) -> DataFrame:
    """Write each standard report to a directory named after it and return row counts and total sales per report."""
    warehouse = with_materialized_totals(warehouse, *REPORT_PACK_GRAINS)

    def export_report(report_number: int, report_name: str) -> DataFrame:
        exported = export_table(
            REPORT_PACK[report_name](warehouse), output, report_name
        )
        sales = col("total_sales") if "total_sales" in exported.columns else lit(None)
        return exported.agg(
            lit(report_number).alias("report_number"),
            lit(report_name).alias("report_name"),
            count("*").alias("row_count"),
            sum_money(sales).alias("total_sales"),
        )

    export_tasks = (
        partial(export_report, number, name)
        for number, name in enumerate(REPORT_PACK, start=1)
    )
    return union_all(run_in_parallel(warehouse.fact_orders.sparkSession, *export_tasks))


def refresh_overview(warehouse: Warehouse, output: str) -> DataFrame:
    """Write the overview dashboard, partitioned by `dataset`, and return the exported data."""
    return export_table(
        overview.page(warehouse), output, "overview", partition_by=["dataset"]
    )


def refresh_products(
    warehouse: Warehouse, output: str, best_sellers: int = products.DEFAULT_BEST_SELLERS
) -> DataFrame:
    """Write the products dashboard, partitioned by `dataset`, and return the exported data."""
    return export_table(
        products.page(warehouse, best_sellers),
        output,
        "products",
        partition_by=["dataset"],
    )


@scratch_scope()
def refresh_customers(
    warehouse: Warehouse,
    output: str,
    top_customers: int = customers.DEFAULT_TOP_CUSTOMERS,
) -> DataFrame:
    """Write the customers dashboard, partitioned by `dataset`, and return the exported data."""
    dashboard = customers.build_dashboard(warehouse, top_customers)
    return export_table(dashboard, output, "customers", partition_by=["dataset"])


@scratch_scope()
def refresh_history(
    warehouse: Warehouse, output: str, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Write each history explorer dataset to its own directory and return the exported DataFrames keyed by name."""
    datasets = product_history.page(warehouse, as_of)
    return export_tables(
        warehouse.fact_orders.sparkSession, datasets, f"{output}/history"
    )
