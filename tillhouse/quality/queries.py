"""Entry points for running data quality checks and audits on a data directory's feeds and staged warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.feed import normalize_dates
from tillhouse.quality import audits, checks, constraints, repairs
from tillhouse.schemas import DATE_COLUMNS
from tillhouse.sources import datasets


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five quality checks on the staged warehouse and report per-check and overall results."""
    return checks.quality_report(datasets.read_staged_warehouse(spark, data_dir))


def check_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged order lines that occur more than once."""
    return checks.count_duplicate_lines(
        datasets.read_staged_warehouse(spark, data_dir).fact_orders
    )


def check_scd2_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged product versions with invalid SCD2 dates or an inconsistent `is_current` flag."""
    return checks.count_invalid_versions(datasets.read_staged_products(spark, data_dir))


def check_orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged fact rows with no matching customer."""
    return checks.count_orphaned_lines(
        datasets.read_staged_warehouse(spark, data_dir), "customer_key"
    )


def check_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged fact rows with no matching product version."""
    return checks.count_orphaned_lines(
        datasets.read_staged_warehouse(spark, data_dir), "product_key"
    )


def check_orphan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged fact rows whose order date is missing from the date dimension."""
    return checks.count_orphaned_lines(
        datasets.read_staged_warehouse(spark, data_dir), "date_key"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each declared constraint, reported under the staging table names."""
    report = constraints.constraint_report(
        datasets.read_staged_warehouse(spark, data_dir)
    )
    return report.replace(datasets.STAGED_TABLES, subset="table_name")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged fact rows with an orphaned customer, product or order date key."""
    return audits.orphan_rows(datasets.read_staged_warehouse(spark, data_dir))


def repeated_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with multiple lines for the same product version."""
    return audits.repeated_order_products(
        datasets.read_staged_warehouse(spark, data_dir).fact_orders
    )


def audit_unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or malformed dates and measures in the order feed."""
    return audits.count_unparsed_values(datasets.order_feed(spark, data_dir))


def audit_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or malformed order and ship dates in the feed arrivals."""
    return audits.count_unparsed_values(
        datasets.read_feed_arrivals(spark, data_dir), DATE_COLUMNS
    )


def audit_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed files that duplicate another file's content under a different name."""
    return audits.find_duplicate_files(datasets.feed_files(spark, data_dir))


def audit_asof_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed arrivals whose as-of join to the staged product history finds an expired version or no match."""
    lines = normalize_dates(datasets.read_feed_arrivals(spark, data_dir))
    return audits.count_asof_matches(
        lines, datasets.read_staged_products(spark, data_dir)
    )


def audit_version_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products with version gaps or overlaps, or without exactly one current version."""
    return audits.find_continuity_violations(
        datasets.read_staged_products(spark, data_dir)
    )


def repair_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged product history with corrected `end_date` and `is_current` values."""
    return repairs.repair_product_history(
        datasets.read_staged_products(spark, data_dir)
    )


def audit_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged fact rows whose product version was not valid on the order date."""
    return audits.misdated_fact_rows(datasets.read_staged_warehouse(spark, data_dir))


def product_dimension_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the staged product dimension against the stored one."""
    stored = datasets.read_stored_products(spark, data_dir)
    staged = datasets.read_staged_products(spark, data_dir)
    return audits.product_dimension_diff(stored, staged)
