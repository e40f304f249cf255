"""The ten standard reports on sales, profit, customers and shipping.

Product reports group by name, merging same-named products, and include only order lines for current versions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lag, when

from tillhouse.functions.measures import rounded_ratio
from tillhouse.functions.ordering import ascending, descending_with_tiebreakers
from tillhouse.plans import star
from tillhouse.reports.product_history import changed_product_history
from tillhouse.schemas import MONEY_TOTAL_TYPE, PRODUCT_ATTRIBUTES
from tillhouse.warehouse import Warehouse

_SHIPMENT_GRAIN = ("date_key", "ship_date_key", "ship_mode")

# Grains of the fact table aggregates that supply every metric in the ten reports except order counts.
REPORT_PACK_GRAINS = (("customer_key",), ("product_key",), _SHIPMENT_GRAIN)

# Maps each report column to its source aggregate column.
_TOTAL_COLUMN_SOURCES = {
    "total_orders": "orders",
    "total_sales": "sales",
    "total_profit": "profit",
    "total_shipping_cost": "shipping_cost",
    "units_sold": "quantity",
}

# Ratio definitions as (factor, numerator, denominator). All are rounded to two decimal places.
_RATIOS = {
    "profit_margin_pct": (100, "profit", "sales"),
    "shipping_cost_pct_of_sales": (100, "shipping_cost", "sales"),
    "avg_discount_pct": (100, "discount", "discount_lines"),
    "avg_order_value": (1, "sales", "orders"),
    # Despite its established name, this is an average per order line.
    "avg_shipping_cost_per_order": (1, "shipping_cost", "shipping_cost_lines"),
}


def _resolve_report_column(name: str) -> Column:
    if name in _RATIOS:
        factor, numerator, denominator = _RATIOS[name]
        return rounded_ratio(col(numerator) * factor, col(denominator)).alias(name)
    return (
        col(_TOTAL_COLUMN_SOURCES[name]).alias(name)
        if name in _TOTAL_COLUMN_SOURCES
        else col(name)
    )


def _select_report_columns(totals: DataFrame, *columns: str) -> DataFrame:
    return totals.select(*map(_resolve_report_column, columns))


def _aggregate_by_period(warehouse: Warehouse, *group_cols: str) -> DataFrame:
    return star.with_order_counts(
        star.totals_by_period(warehouse, *group_cols),
        star.lines_with_attributes(warehouse, *group_cols),
        *group_cols
    )


def aggregate_by_customer_attributes(
    warehouse: Warehouse, *group_cols: str
) -> DataFrame:
    """Return totals and counts of `orders` and purchasing `customers`, grouped by the given customer attributes."""
    totals = star.totals_by(
        star.totals_by_customer(warehouse), *group_cols, customers=count("*")
    )
    return star.with_order_counts(
        totals, star.lines_with_attributes(warehouse, *group_cols), *group_cols
    )


def get_most_profitable_customers(
    warehouse: Warehouse, n: int, *group_cols: str
) -> DataFrame:
    """Return `sales`, `profit` and `orders` for the top `n` customer groups by profit, highest first."""
    sort_order = descending_with_tiebreakers("profit", *group_cols)
    totals = star.totals_by(star.totals_by_customer(warehouse), *group_cols).select(
        *group_cols, "sales", "profit"
    )
    top_groups = star.with_order_counts_for_subset(
        totals.orderBy(sort_order).limit(n),
        group_cols,
        warehouse,
        warehouse.dim_customer,
    )
    return top_groups.orderBy(sort_order).limit(n)


def yearly_performance(warehouse: Warehouse) -> DataFrame:
    """Return sales, profit, margin and order count per order year."""
    metrics = ["total_sales", "total_profit", "profit_margin_pct", "total_orders"]
    return _select_report_columns(
        _aggregate_by_period(warehouse, "year"), "year", *metrics
    ).orderBy("year")


def top_products(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """Return the top `n` products by sales."""
    metrics = ["total_sales", "total_profit", "units_sold", "profit_margin_pct"]
    totals = star.totals_by(
        star.totals_by_current_version(warehouse), *PRODUCT_ATTRIBUTES
    )
    products = _select_report_columns(totals, *PRODUCT_ATTRIBUTES, *metrics)
    return products.orderBy(
        descending_with_tiebreakers("total_sales", *PRODUCT_ATTRIBUTES)
    ).limit(n)


def category_breakdown(warehouse: Warehouse) -> DataFrame:
    """Return sales, profit, units, discount and margin per sub-category, highest sales first within each category."""
    group_cols = ["category", "sub_category"]
    metrics = [
        "total_sales",
        "total_profit",
        "units_sold",
        "avg_discount_pct",
        "profit_margin_pct",
    ]
    subcategories = _select_report_columns(
        star.totals_by(star.totals_by_current_version(warehouse), *group_cols),
        *group_cols,
        *metrics
    )
    return subcategories.orderBy(
        *ascending("category"),
        *descending_with_tiebreakers("total_sales", "sub_category")
    )


def segment_performance(warehouse: Warehouse) -> DataFrame:
    """Return customer and order counts, sales, profit, discount and order value per customer segment."""
    total_cols = ["customer_count", "total_orders", "total_sales", "total_profit"]
    ratio_cols = ["avg_discount_pct", "profit_margin_pct", "avg_order_value"]
    segments = aggregate_by_customer_attributes(warehouse, "segment").withColumnRenamed(
        "customers", "customer_count"
    )
    return _select_report_columns(
        segments, "segment", *total_cols, *ratio_cols
    ).orderBy(descending_with_tiebreakers("total_sales", "segment"))


def monthly_trend(warehouse: Warehouse) -> DataFrame:
    """Return monthly sales, profit and order count, plus the change in sales from the previous month with data."""
    group_cols = ["year", "month", "month_name"]
    monthly_totals = _select_report_columns(
        _aggregate_by_period(warehouse, *group_cols),
        *group_cols,
        "total_sales",
        "total_profit",
        "total_orders"
    )
    # The unpartitioned window is safe because the data is already aggregated to one row per month.
    sales_change = col("total_sales") - lag("total_sales").over(
        Window.orderBy(group_cols)
    )
    return monthly_totals.withColumn(
        "mom_sales_change", sales_change.cast(MONEY_TOTAL_TYPE)
    ).orderBy(group_cols)


def top_customers(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """Return the top `n` customers by profit. Rows that differ only in country count as one customer."""
    group_cols = ["customer_name", "segment", "state", "market", "region"]
    metrics = ["total_orders", "total_sales", "total_profit", "profit_margin_pct"]
    return _select_report_columns(
        get_most_profitable_customers(warehouse, n, *group_cols), *group_cols, *metrics
    )


def market_region_margin(warehouse: Warehouse) -> DataFrame:
    """Rank (market, region) pairs by profit margin, with their shipping cost and discount."""
    group_cols = ["market", "region"]
    total_cols = ["total_orders", "total_sales", "total_profit", "total_shipping_cost"]
    regions = _select_report_columns(
        aggregate_by_customer_attributes(warehouse, *group_cols),
        *group_cols,
        *total_cols,
        "avg_discount_pct",
        "profit_margin_pct"
    )
    return regions.orderBy(
        descending_with_tiebreakers("profit_margin_pct", *group_cols)
    )


def ship_mode_analysis(warehouse: Warehouse) -> DataFrame:
    """Return shipping metrics per ship mode. Only `avg_days_to_ship` excludes order lines without a ship date."""
    metrics = [
        "total_orders",
        "total_sales",
        "total_shipping_cost",
        "shipping_cost_pct_of_sales",
        "total_profit",
        "avg_shipping_cost_per_order",
        "avg_days_to_ship",
    ]
    date_lookup = warehouse.dim_date.select("date_key", "full_date")
    shipments = star.totals_by_keys(warehouse, *_SHIPMENT_GRAIN).join(
        date_lookup, "date_key"
    )
    shipments = shipments.join(
        date_lookup.toDF("ship_date_key", "ship_date"), "ship_date_key", "left"
    )
    days_to_ship = datediff("ship_date", "full_date")
    shipped_lines = when(isnotnull("ship_date"), col("lines"))
    avg_days_to_ship = rounded_ratio(
        F.sum(days_to_ship * shipped_lines), F.sum(shipped_lines), places=1
    )
    totals = star.totals_by(shipments, "ship_mode", avg_days_to_ship=avg_days_to_ship)
    order_lines = star.lines_with_attributes(warehouse, "full_date")
    ship_modes = _select_report_columns(
        star.with_order_counts(totals, order_lines, "ship_mode"), "ship_mode", *metrics
    )
    return ship_modes.orderBy(descending_with_tiebreakers("total_orders", "ship_mode"))


def loss_making_products(warehouse: Warehouse) -> DataFrame:
    """Return all products with negative total profit, largest loss first."""
    group_cols = PRODUCT_ATTRIBUTES
    metrics = [
        "total_orders",
        "total_sales",
        "units_sold",
        "avg_discount_pct",
        "total_profit",
    ]
    totals = star.totals_by(
        star.totals_by_current_version(warehouse), *group_cols
    ).filter(col("profit") < 0)
    loss_totals = totals.select(
        *group_cols, "sales", "quantity", "discount", "discount_lines", "profit"
    )
    current_versions = star.current_products(warehouse.dim_product_scd2)
    products = _select_report_columns(
        star.with_order_counts_for_subset(
            loss_totals, group_cols, warehouse, current_versions
        ),
        *group_cols,
        *metrics
    )
    return products.orderBy(ascending("total_profit", *group_cols))


# Report functions keyed by name, in report number order.
REPORT_PACK = {
    "yearly_performance": yearly_performance,
    "top_products": top_products,
    "category_breakdown": category_breakdown,
    "changed_product_history": lambda warehouse: changed_product_history(
        warehouse.dim_product_scd2
    ),
    "segment_performance": segment_performance,
    "monthly_trend": monthly_trend,
    "top_customers": top_customers,
    "market_region_margin": market_region_margin,
    "ship_mode_analysis": ship_mode_analysis,
    "loss_making_products": loss_making_products,
}
