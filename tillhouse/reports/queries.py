"""Entry points that run reports and dashboard queries against the warehouse stored in a data directory.

Parameters have fixed defaults so that results are reproducible regardless of the run date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import star
from tillhouse.reports import (
    customers,
    exports,
    overview,
    product_history,
    products,
    standard,
)
from tillhouse.sources.catalog import run_sql
from tillhouse.sources.datasets import read_stored_products, read_stored_warehouse
from tillhouse.sources.scratch import create_scratch_folder

FEATURED_PRODUCT = "STA-PA-0000000001"
PRODUCT_SEARCH_PATTERN = "sta-p[ae]|^gad-"
CATALOG_DATE = date(2021, 12, 31)
REPORTING_DATE = date(2024, 7, 1)
MARKETS = ("Illyx", "Norvale", "Ostmere", "Quorra", "Sudara", "Tamrin", "Veskar")

# At most one version of a product starts per day, so the date range bounds the broadcast size. The customer key is
# salted (`lane`) and deduplicated before the dimension join, so a skewed customer cannot overload a single task.
_BEST_MARKETS_OF_PRODUCT = """
    WITH versions AS (SELECT product_key FROM dim_product_scd2 WHERE product_id = :product_id),
    orders AS (
        SELECT /*+ BROADCAST(versions, dim_date) */
            year, customer_key, order_id, pmod(hash(order_id), 4096) AS lane, sum(sales) AS sales, sum(profit) AS profit
        FROM fact_orders JOIN versions USING (product_key) JOIN dim_date USING (date_key)
        GROUP BY year, customer_key, order_id),
    buyers AS (
        SELECT customer_key, lane, market
        FROM (SELECT DISTINCT customer_key, lane FROM orders) JOIN dim_customer USING (customer_key))
    SELECT year, market, CAST(sum(sales) AS DECIMAL(22, 4)) AS sales, CAST(sum(profit) AS DECIMAL(22, 4)) AS profit,
        count(DISTINCT order_id) AS orders
    FROM orders JOIN buyers USING (customer_key, lane)
    GROUP BY year, market
    ORDER BY sales DESC NULLS FIRST, year, market NULLS LAST
    LIMIT :n
"""


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, margin and order count per year."""
    return standard.yearly_performance(read_stored_warehouse(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales, counting current versions only."""
    return standard.top_products(read_stored_warehouse(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, units, discount and margin per sub-category."""
    return standard.category_breakdown(read_stored_warehouse(spark, data_dir))


def changed_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every product that changed."""
    return product_history.changed_product_history(
        read_stored_products(spark, data_dir)
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and order counts, sales, profit, discount and order value per segment."""
    return standard.segment_performance(read_stored_warehouse(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with the month-over-month change in sales."""
    return standard.monthly_trend(read_stored_warehouse(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable customers."""
    return standard.top_customers(read_stored_warehouse(spark, data_dir))


def market_region_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets and regions by profit margin."""
    return standard.market_region_margin(read_stored_warehouse(spark, data_dir))


def ship_mode_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping cost and average days to ship per ship mode."""
    return standard.ship_mode_analysis(read_stored_warehouse(spark, data_dir))


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with negative total profit, counting current versions only."""
    return standard.loss_making_products(read_stored_warehouse(spark, data_dir))


def report_pack_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ten standard reports and return a summary of each output directory."""
    return exports.export_report_pack(
        read_stored_warehouse(spark, data_dir), output or create_scratch_folder(spark)
    )


def warehouse_sql(
    spark: SparkSession, data_dir: str, product_id: str = FEATURED_PRODUCT, n: int = 15
) -> DataFrame:
    """Return a product's top `n` (year, market) pairs by sales, using a parameterized SQL query."""
    parameters = {"product_id": product_id, "n": n}
    return run_sql(
        read_stored_warehouse(spark, data_dir), _BEST_MARKETS_OF_PRODUCT, parameters
    )


def overview_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the overview dashboard."""
    return exports.refresh_overview(
        read_stored_warehouse(spark, data_dir), output or create_scratch_folder(spark)
    )


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level KPIs."""
    return overview.kpi_overview(read_stored_warehouse(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per year."""
    return overview.yearly_trend(read_stored_warehouse(spark, data_dir))


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per year and quarter."""
    return overview.quarterly_sales(read_stored_warehouse(spark, data_dir))


def quarterly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table of sales by year and quarter."""
    return overview.quarterly_pivot(read_stored_warehouse(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per calendar month across all years."""
    return overview.monthly_seasonality(read_stored_warehouse(spark, data_dir))


def market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per market."""
    return overview.market_sales(read_stored_warehouse(spark, data_dir))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's share of total sales."""
    return overview.market_share(read_stored_warehouse(spark, data_dir))


def ship_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and sales per ship mode."""
    return overview.ship_mode_mix(read_stored_warehouse(spark, data_dir))


def products_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    best_sellers: int = products.DEFAULT_BEST_SELLERS,
) -> DataFrame:
    """Refresh the products dashboard."""
    warehouse = read_stored_warehouse(spark, data_dir)
    return exports.refresh_products(
        warehouse, output or create_scratch_folder(spark), best_sellers
    )


def top_n_products(
    spark: SparkSession, data_dir: str, n: int = products.DEFAULT_BEST_SELLERS
) -> DataFrame:
    """Return the dashboard's top `n` products by sales."""
    return products.top_n_products(read_stored_warehouse(spark, data_dir), n)


def worst_loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 products with the largest losses."""
    return products.worst_loss_products(read_stored_warehouse(spark, data_dir))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin by category at the time of sale."""
    return products.category_margin(read_stored_warehouse(spark, data_dir))


def subcategory_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, units and margin per sub-category."""
    return products.subcategory_performance(read_stored_warehouse(spark, data_dir))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf nodes (sub-categories) of the category tree."""
    return products.category_tree(read_stored_warehouse(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sub-category and category nodes of the category tree."""
    return products.category_rollup(read_stored_warehouse(spark, data_dir))


def customers_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n: int = customers.DEFAULT_TOP_CUSTOMERS,
) -> DataFrame:
    """Refresh the customers dashboard, including the top `n` customers."""
    return exports.refresh_customers(
        read_stored_warehouse(spark, data_dir),
        output or create_scratch_folder(spark),
        n,
    )


def segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, order count, customer count and margin per segment."""
    return customers.segment_overview(read_stored_warehouse(spark, data_dir))


def top_n_customers(
    spark: SparkSession, data_dir: str, n: int = customers.DEFAULT_TOP_CUSTOMERS
) -> DataFrame:
    """Return the dashboard's top `n` customers by profit."""
    return customers.top_n_customers(read_stored_warehouse(spark, data_dir), n)


def region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per region."""
    return customers.region_sales(read_stored_warehouse(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty countries by sales."""
    return customers.top_countries(read_stored_warehouse(spark, data_dir))


def segment_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per segment and market."""
    return customers.segment_market_sales(read_stored_warehouse(spark, data_dir))


def segment_market_pivot(
    spark: SparkSession, data_dir: str, markets: Sequence[str] | None = MARKETS
) -> DataFrame:
    """Return a pivot table of sales by segment and market."""
    return customers.segment_market_pivot(
        read_stored_warehouse(spark, data_dir), markets
    )


def history_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date | None = REPORTING_DATE,
) -> DataFrame:
    """Refresh the history explorer and return its version cards."""
    warehouse = read_stored_warehouse(spark, data_dir)
    return exports.refresh_history(
        warehouse, output or create_scratch_folder(spark), as_of
    )["version_cards"]


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each product."""
    return star.current_products(read_stored_products(spark, data_dir))


def catalog_as_of(
    spark: SparkSession, data_dir: str, as_of: date = CATALOG_DATE
) -> DataFrame:
    """Return a point-in-time snapshot of the product catalog on `as_of`."""
    return product_history.catalog_as_of(read_stored_products(spark, data_dir), as_of)


def product_versions(
    spark: SparkSession, data_dir: str, product_id: str = FEATURED_PRODUCT
) -> DataFrame:
    """Return all versions of one product."""
    return product_history.product_versions(
        read_stored_products(spark, data_dir), product_id
    )


def changed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension rows, including surrogate keys, of products with multiple versions."""
    return product_history.changed_versions(read_stored_products(spark, data_dir)).drop(
        "version_count"
    )


def version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the product version history."""
    return product_history.version_summary(read_stored_products(spark, data_dir))


def version_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by their number of versions."""
    return product_history.version_histogram(read_stored_products(spark, data_dir))


def multi_version_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with multiple versions, sorted by descending version count."""
    return product_history.multi_version_products(read_stored_products(spark, data_dir))


def search_products(
    spark: SparkSession,
    data_dir: str,
    pattern: str = PRODUCT_SEARCH_PATTERN,
    alphabetical: bool = False,
) -> DataFrame:
    """Return changed products whose ID matches a regular expression."""
    return product_history.multi_version_products(
        read_stored_products(spark, data_dir), pattern, alphabetical
    )


def version_durations(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = REPORTING_DATE,
    product_id: str | None = None,
) -> DataFrame:
    """Return the number of days each version was active."""
    return product_history.version_durations(
        read_stored_products(spark, data_dir), as_of, product_id
    )


def version_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = REPORTING_DATE,
    product_id: str | None = None,
) -> DataFrame:
    """Return versions with timeline labels, status and effective end date."""
    return product_history.version_timeline(
        read_stored_products(spark, data_dir), as_of, product_id
    )


def version_change_log(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return an attribute-level comparison of consecutive versions."""
    return product_history.version_change_log(
        read_stored_products(spark, data_dir), product_id
    )


def version_revenue(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return sales, profit and order count per version."""
    return product_history.version_revenue(
        read_stored_warehouse(spark, data_dir), product_id
    )


def version_monthly_sales(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return sales and profit per version and month."""
    return product_history.version_monthly_sales(
        read_stored_warehouse(spark, data_dir), product_id
    )
