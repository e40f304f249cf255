"""Star schema joins and aggregations. Fact rows without a match in a joined dimension are dropped.

Sums and order counts are computed separately. Sums are pre-aggregated by foreign key before any join, so a
best-selling product joins its dimension as one row. Distinct order counts are non-additive, so they are
computed from the order lines, shuffling only the order ID and grouping columns.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from tillhouse.functions.measures import sum_money_columns
from tillhouse.operators.joins import SkewedKeys, lookup_join
from tillhouse.operators.layout import combine_metrics
from tillhouse.operators.sizes import with_size_estimate
from tillhouse.schemas import (
    CUSTOMER_COLUMNS,
    MEASURE_TYPES,
    ORDER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse

_AMOUNTS = ("sales", "profit", "discount", "shipping_cost")

# Maps each count column in a totals table to the source column whose non-null values it counts.
_COUNTS = {
    "lines": "*",
    "discount_lines": "discount",
    "shipping_cost_lines": "shipping_cost",
}


def current_products(products_df: DataFrame) -> DataFrame:
    """Return the product versions flagged `is_current`, regardless of their effective dates."""
    return products_df.filter("is_current")


def totals_by(
    df: DataFrame, *group_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate order lines, or roll up finer-grained totals, by `group_by`, including any `extra_aggs`.

    The result holds each measure's sum under its original name, the `lines` count, and the non-null counts
    `discount_lines` and `shipping_cost_lines`. Spark prunes unused aggregates.
    """
    is_aggregated = "lines" in df.columns
    count_exprs = (
        expr(
            f"sum({name}) AS {name}" if is_aggregated else f"count({source}) AS {name}"
        )
        for name, source in _COUNTS.items()
    )
    other_exprs = (
        aggregate.alias(name)
        for name, aggregate in {"quantity": F.sum("quantity"), **extra_aggs}.items()
    )
    return df.groupBy(*group_by).agg(
        *count_exprs, *sum_money_columns(*_AMOUNTS), *other_exprs
    )


def with_materialized_totals(
    warehouse: Warehouse, *grains: tuple[str, ...]
) -> Warehouse:
    """Materialize fact table totals at each grain for reuse by downstream reports."""
    jobs = (
        partial(materialize, totals_by(warehouse.fact_orders, *keys)) for keys in grains
    )
    return replace(
        warehouse,
        stored_totals=dict(
            zip(grains, run_in_parallel(warehouse.fact_orders.sparkSession, *jobs))
        ),
    )


def _find_materialized_totals(warehouse: Warehouse, *keys: str) -> DataFrame | None:
    return next(
        (
            totals_df
            for grain, totals_df in warehouse.stored_totals.items()
            if set(keys) <= set(grain)
        ),
        None,
    )


def totals_by_keys(warehouse: Warehouse, *keys: str) -> DataFrame:
    """Return totals grouped by the given fact columns, reusing materialized totals where possible."""
    if keys in warehouse.stored_totals:
        return warehouse.stored_totals[keys]
    totals_df = _find_materialized_totals(warehouse, *keys)
    return totals_by(warehouse.fact_orders if totals_df is None else totals_df, *keys)


def totals_by_period(warehouse: Warehouse, *group_by: str) -> DataFrame:
    """Return totals grouped by the given date dimension attributes."""
    totals_df = _find_materialized_totals(warehouse, "date_key")
    return totals_by(
        (
            lines_with_attributes(warehouse, *group_by)
            if totals_df is None
            else totals_df.join(warehouse.dim_date, "date_key")
        ),
        *group_by,
    )


def totals_by_customer(warehouse: Warehouse) -> DataFrame:
    """Return totals per customer, joined with the customer attributes."""
    return totals_by_keys(warehouse, "customer_key").join(
        warehouse.dim_customer, "customer_key"
    )


def totals_by_version(warehouse: Warehouse) -> DataFrame:
    """Return totals per product version, joined with the version's attributes."""
    return totals_by_keys(warehouse, "product_key").join(
        warehouse.dim_product_scd2, "product_key"
    )


def totals_by_current_version(warehouse: Warehouse) -> DataFrame:
    """Return totals for current product versions, excluding all sales made under earlier versions."""
    return current_products(totals_by_version(warehouse))


def lines_with_attributes(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Enrich order lines with the given attributes from the date, customer and product dimensions."""
    lines_df = warehouse.fact_orders
    for key, dim_df in warehouse.dimensions().items():
        dim_columns = [
            name for name in attributes if name in dim_df.columns and name != key
        ]
        if dim_columns:
            skewed_keys = _get_skewed_keys(warehouse, key)
            lines_df = lookup_join(
                lines_df,
                dim_df.select(key, *dim_columns),
                [key],
                sample_from=skewed_keys,
                row_id=["fact_key"],
            )
    return lines_df


def _get_skewed_keys(warehouse: Warehouse, key: str) -> SkewedKeys:
    totals_df = _find_materialized_totals(warehouse, key)
    return (
        SkewedKeys(warehouse.fact_orders, [key])
        if totals_df is None
        else SkewedKeys(totals_df, [key], weight=col("lines"))
    )


def with_ship_date(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Left join the date dimension to add `ship_date`, which is null if the ship date key is null or unmatched."""
    ship_dates_df = warehouse.dim_date.select("date_key", "full_date").toDF(
        "ship_date_key", "ship_date"
    )
    skewed_keys = _get_skewed_keys(warehouse, "ship_date_key")
    return lookup_join(
        lines_df,
        ship_dates_df,
        ["ship_date_key"],
        "left",
        sample_from=skewed_keys,
        row_id=["fact_key"],
    )


def with_order_counts(
    totals_df: DataFrame, lines_df: DataFrame, *group_by: str
) -> DataFrame:
    """Add `orders`, the exact distinct order count per group in `lines_df`, to `totals_df`."""
    return combine_metrics(
        [
            totals_df,
            lines_df.groupBy(*group_by).agg(count_distinct("order_id").alias("orders")),
        ],
        group_by,
    )


def with_order_counts_for_subset(
    totals_df: DataFrame,
    group_by: Sequence[str],
    warehouse: Warehouse,
    dim_df: DataFrame,
) -> DataFrame:
    """Apply `with_order_counts` to a subset of one dimension's groups, such as the top ten.

    Selecting the groups requires only sums, so counting afterwards avoids a distinct count for all other groups.
    """
    key = dim_df.columns[0]
    subset_df = materialize(totals_df)
    members_df = lookup_join(
        dim_df.select(key, *group_by),
        subset_df.select(*group_by),
        group_by,
        "left_semi",
        null_safe=True,
    )
    skewed_keys = _get_skewed_keys(warehouse, key)
    lines_df = lookup_join(
        warehouse.fact_orders,
        with_size_estimate(members_df),
        [key],
        sample_from=skewed_keys,
        row_id=["fact_key"],
    )
    return with_order_counts(subset_df, lines_df, *group_by)


def orders_as_sold(warehouse: Warehouse) -> DataFrame:
    """Return order lines with the product name and category as of the time of sale."""
    columns = ["order_id", "product_name", "category", "sales"]
    return lines_with_attributes(warehouse, *columns).select(*columns)


def star_join(warehouse: Warehouse) -> DataFrame:
    """Denormalize the star schema into one wide table of order lines."""
    attributes = [
        "year",
        "quarter",
        "month",
        *CUSTOMER_COLUMNS,
        "product_id",
        *PRODUCT_ATTRIBUTES,
        "is_current",
    ]
    lines_df = with_ship_date(
        lines_with_attributes(warehouse, "full_date", *attributes), warehouse
    )
    order_date = col("full_date").alias("order_date")
    return lines_df.select(
        "fact_key",
        "order_id",
        order_date,
        "ship_date",
        *attributes,
        *MEASURE_TYPES,
        *ORDER_ATTRIBUTES,
    )
