"""Standalone queries that run each modelling step on the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.ordering import ascending
from tillhouse.operators import history, keys, layout
from tillhouse.plans import dimensions, feed, star
from tillhouse.schemas import (
    CUSTOMER_COLUMNS,
    DATE_COLUMNS,
    MEASURE_TYPES,
    PRODUCT_ATTRIBUTES,
    RAW_FEED_SCHEMA,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources import datasets
from tillhouse.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)


def _read_loadable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.loadable_lines(datasets.order_feed(spark, data_dir))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twenty feed schema columns from the order export, in schema order."""
    return layout.conform_to_schema(
        datasets.order_feed(spark, data_dir), RAW_FEED_SCHEMA
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed order and ship dates of each feed line."""
    raw_date_columns = {f"{name}_text": col(name) for name in DATE_COLUMNS}
    parsed_df = feed.normalize_dates(
        datasets.order_feed(spark, data_dir).withColumns(raw_date_columns)
    )
    return parsed_df.select("order_id", "product_id", *raw_date_columns, *DATE_COLUMNS)


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's five measures as exact numeric types, with null for malformed values."""
    parsed_df = feed.coerce_measures(datasets.order_feed(spark, data_dir))
    return parsed_df.select("order_id", "product_id", *MEASURE_TYPES)


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full rejected lines to a quarantine table and return their required columns and reasons."""
    rejected_df = feed.rejected_lines(datasets.order_feed(spark, data_dir))
    quarantine_df = datasets.export_table(
        rejected_df, output or create_scratch_folder(spark), "quarantine"
    )
    return quarantine_df.select(
        "order_id", "order_date", "customer_name", "product_id", "reasons"
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the feed."""
    return dimensions.build_customer_dimension(_read_loadable_lines(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the feed."""
    return dimensions.build_date_dimension(_read_loadable_lines(spark, data_dir))


def resolve_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one set of attributes per product and order date in the feed, and report conflicts."""
    return dimensions.resolve_same_day(_read_loadable_lines(spark, data_dir))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each product first appears in the feed or its attributes change."""
    daily_df = history.resolve_daily_attributes(
        _read_loadable_lines(spark, data_dir),
        "product_id",
        "order_date",
        PRODUCT_ATTRIBUTES,
    )
    return history.detect_changes(
        daily_df, "product_id", "order_date", PRODUCT_ATTRIBUTES
    )


def dim_product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 product dimension from the feed."""
    return dimensions.build_product_dimension(_read_loadable_lines(spark, data_dir))


def orders_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored order lines with the product name and category as of the time of sale."""
    return star.orders_as_sold(datasets.read_stored_warehouse(spark, data_dir))


def star_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored warehouse as one denormalized table for analysts, overwriting the previous export."""
    denormalized_df = star.star_join(datasets.read_stored_warehouse(spark, data_dir))
    return datasets.export_table(
        denormalized_df, output or create_scratch_folder(spark), "order_lines"
    )
