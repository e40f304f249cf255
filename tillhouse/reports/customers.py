"""Datasets for the customers dashboard: segments, top customers and geography."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, struct, when

from tillhouse.functions.measures import (
    margin_pct,
    sum_money,
    sum_money_columns,
    zero_if_null,
)
from tillhouse.functions.ordering import ascending, descending_with_tiebreakers
from tillhouse.operators.layout import union_with_source
from tillhouse.plans.star import totals_by_customer, with_materialized_totals
from tillhouse.reports.standard import (
    aggregate_by_customer_attributes,
    get_most_profitable_customers,
)
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse

DEFAULT_TOP_CUSTOMERS = 20

_TOP_COUNTRIES = 20


def _segments(warehouse: Warehouse) -> DataFrame:
    segments = aggregate_by_customer_attributes(warehouse, "segment")
    return segments.select(
        "segment", "sales", "profit", "orders", "customers", margin_pct()
    )


def _aggregate_by_region(customer_totals: DataFrame) -> DataFrame:
    return customer_totals.groupBy("region").agg(*sum_money_columns("sales", "profit"))


def _top_countries_by_sales(customer_totals: DataFrame, n: int) -> DataFrame:
    country_totals = customer_totals.groupBy("country").agg(
        *sum_money_columns("sales", "profit")
    )
    return country_totals.orderBy(
        descending_with_tiebreakers("sales", "country")
    ).limit(n)


def _aggregate_by_segment_market(customer_totals: DataFrame) -> DataFrame:
    return customer_totals.groupBy("segment", "market").agg(*sum_money_columns("sales"))


def segment_overview(warehouse: Warehouse) -> DataFrame:
    """Return sales, profit, order and customer counts, and margin per segment, sorted by sales descending."""
    return _segments(warehouse).orderBy(descending_with_tiebreakers("sales", "segment"))


def top_n_customers(warehouse: Warehouse, n: int = DEFAULT_TOP_CUSTOMERS) -> DataFrame:
    """Return the top `n` customers by profit, grouped by name, segment and market. `n` must be from 10 to 40."""
    if not 10 <= n <= 40:
        raise ValueError(f"The dashboard shows 10 to 40 top customers, not {n}.")
    return get_most_profitable_customers(
        warehouse, n, "customer_name", "segment", "market"
    )


def region_sales(warehouse: Warehouse) -> DataFrame:
    """Return sales and profit per region, combining regions with the same name across markets."""
    return _aggregate_by_region(totals_by_customer(warehouse)).orderBy(
        descending_with_tiebreakers("sales", "region")
    )


def top_countries(warehouse: Warehouse, n: int = _TOP_COUNTRIES) -> DataFrame:
    """Return the top `n` countries by sales."""
    return _top_countries_by_sales(totals_by_customer(warehouse), n)


def segment_market_sales(warehouse: Warehouse) -> DataFrame:
    """Return sales by segment and market."""
    return _aggregate_by_segment_market(totals_by_customer(warehouse))


def segment_market_pivot(
    warehouse: Warehouse, markets: Sequence[str] | None = None
) -> DataFrame:
    """Pivot sales to one row per segment, with a lowercase column per market and `other_markets` for the rest.

    `markets` defaults to all markets with order lines, in sorted order. Missing values are filled with 0. If
    column names collide after lowercasing, later ones get trailing underscores.
    """
    sales_totals = segment_market_sales(warehouse)
    if markets is None:
        sales_totals = materialize(sales_totals)
        markets = sorted(
            market
            for (market,) in sales_totals.select("market").dropna().distinct().collect()
        )
    output_columns = {"segment": col("segment"), "other_markets": col("other_markets")}
    for market_name in markets:
        column_name = market_name.lower()
        while column_name in output_columns:
            column_name += "_"
        output_columns[column_name] = zero_if_null(col("by_market")[market_name]).alias(
            column_name
        )
    is_pivot_market = col("market").isin(*markets).eqNullSafe(True)
    segments = sales_totals.groupBy("segment").agg(
        map_from_entries(
            collect_list(when(is_pivot_market, struct("market", "sales")))
        ).alias("by_market"),
        zero_if_null(sum_money(when(~is_pivot_market, col("sales")))).alias(
            "other_markets"
        ),
    )
    segment, other_markets, *market_columns = output_columns.values()
    return segments.orderBy(ascending("segment")).select(
        segment, *market_columns, other_markets
    )


def build_dashboard(
    warehouse: Warehouse, top_customers: int = DEFAULT_TOP_CUSTOMERS
) -> DataFrame:
    """Union all dashboard datasets into one DataFrame, identified by the `dataset` column."""
    warehouse = with_materialized_totals(warehouse, ("customer_key",))
    customer_totals = totals_by_customer(warehouse)
    datasets = {
        "segment_overview": _segments(warehouse),
        "top_n_customers": top_n_customers(warehouse, top_customers),
        "region_sales": _aggregate_by_region(customer_totals),
        "top_countries": _top_countries_by_sales(customer_totals, _TOP_COUNTRIES),
        "segment_market_sales": _aggregate_by_segment_market(customer_totals),
    }
    group_columns = ["customer_name", "segment", "market", "region", "country"]
    measures = ["sales", "profit", "orders", "customers", "margin_pct"]
    return union_with_source(datasets, "dataset").select(
        "dataset", *group_columns, *measures
    )
