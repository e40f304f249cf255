"""Entry points that run the analyses on the tables in `data_dir`. Models and sketches are saved under `output`."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    clusters,
    cube,
    forecast,
    identity,
    loss_model,
    products,
    sales,
    sketches,
)
from tillhouse.sources.datasets import (
    export_table,
    order_feed,
    read_stored_products,
    read_stored_warehouse,
)
from tillhouse.sources.scratch import create_scratch_folder


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category at the time of sale and current category."""
    return products.category_restatement(read_stored_warehouse(spark, data_dir))


def product_lifetime_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales across all versions."""
    return products.lifetime_ranking(read_stored_warehouse(spark, data_dir))


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales for each year and market."""
    return products.top_products_per_market(read_stored_warehouse(spark, data_dir))


def version_change_impact(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compare sales in the `days` before and after each product change."""
    return products.version_change_impact(read_stored_warehouse(spark, data_dir), days)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals for every combination of year, market, segment and category."""
    return cube.sales_cube(read_stored_warehouse(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in monthly sales per category."""
    return sales.year_over_year_growth(read_stored_warehouse(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for each order."""
    return sales.order_totals(read_stored_warehouse(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping lead time quantiles in days, per ship mode and priority."""
    return sales.shipping_lead_times(read_stored_warehouse(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for cohorts defined by first-order month."""
    return sales.cohort_retention(read_stored_warehouse(spark, data_dir))


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of margin on discount for each sub-category."""
    return sales.discount_margin_fit(read_stored_warehouse(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders."""
    return baskets.products_bought_together(read_stored_warehouse(spark, data_dir))


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of sub-categories ordered together."""
    return baskets.frequent_subcategory_sets(read_stored_warehouse(spark, data_dir))


def product_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids into families linked by shared names."""
    return identity.product_lineage(read_stored_products(spark, data_dir))


def customer_duplicate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customer records that refer to the same person."""
    return identity.match_customers(read_stored_warehouse(spark, data_dir).dim_customer)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save HLL sketches per month and market, then estimate distinct orders and customers at three rollup levels."""
    monthly_sketches = sketches.build_hll_sketches(
        read_stored_warehouse(spark, data_dir)
    )
    return sketches.roll_up_sketches(
        export_table(
            monthly_sketches,
            output or create_scratch_folder(spark),
            "distinct_sketches",
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per segment."""
    return sketches.order_value_quantiles(read_stored_warehouse(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent product ids in the order feed."""
    return sketches.heavy_hitter_products(order_feed(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of sales per market, with actual sales for the first six."""
    return forecast.monthly_sales_forecast(read_stored_warehouse(spark, data_dir))


def loss_line_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the loss probability for each order line in the latest year."""
    return loss_model.score_latest_year(
        read_stored_warehouse(spark, data_dir), output or create_scratch_folder(spark)
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group customers into five clusters by buying behaviour."""
    return clusters.cluster_customers(
        read_stored_warehouse(spark, data_dir), output or create_scratch_folder(spark)
    )
