"""Build the date, customer and product dimensions from parsed, loadable order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.dates import calendar_columns
from tillhouse.functions.ordering import ascending
from tillhouse.operators.history import build_history, resolve_attributes
from tillhouse.operators.keys import number_rows
from tillhouse.operators.members import date_spine, distinct_members
from tillhouse.schemas import CUSTOMER_COLUMNS, DATE_COLUMNS, PRODUCT_ATTRIBUTES


def build_date_dimension(lines_df: DataFrame) -> DataFrame:
    """Build a contiguous date dimension that covers every order date and ship date."""
    return date_spine(lines_df, DATE_COLUMNS).select(
        *calendar_columns(col("full_date"))
    )


def assign_customer_keys(customers_df: DataFrame, after: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys to distinct customers, ordered by the six customer columns."""
    return number_rows(
        customers_df, ascending(*CUSTOMER_COLUMNS), "customer_key", after
    )


def build_customer_dimension(lines_df: DataFrame) -> DataFrame:
    """Build the customer dimension with one surrogate key per combination of the six customer columns.

    A customer who appears in two states gets two rows.
    """
    return assign_customer_keys(distinct_members(lines_df, CUSTOMER_COLUMNS))


def resolve_same_day(lines_df: DataFrame) -> DataFrame:
    """Resolve attributes per product and order date, with counts of `lines` and attribute `variants`.

    More than one variant means that the lines for that date have conflicting attributes.
    """
    variants_df = lines_df.groupBy("product_id", "order_date", *PRODUCT_ATTRIBUTES).agg(
        count("*").alias("lines")
    )
    return variants_df.groupBy("product_id", "order_date").agg(
        *resolve_attributes(PRODUCT_ATTRIBUTES),
        F.sum("lines").alias("lines"),
        count("*").alias("variants"),
    )


def product_history(lines_df: DataFrame) -> DataFrame:
    """Build one SCD2 version per change in a product's name, category or sub-category, without surrogate keys."""
    return build_history(lines_df, "product_id", "order_date", PRODUCT_ATTRIBUTES)


def assign_product_keys(versions_df: DataFrame, after: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys to product versions, ordered by product ID and start date."""
    return number_rows(
        versions_df, ascending("product_id", "start_date"), "product_key", after
    )


def build_product_dimension(lines_df: DataFrame) -> DataFrame:
    """Build the SCD2 product dimension with surrogate keys."""
    return assign_product_keys(product_history(lines_df))
