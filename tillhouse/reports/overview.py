"""Datasets for the overview dashboard: KPIs, trends, markets and ship modes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    grouping,
    isnotnull,
    struct,
    when,
)

from tillhouse.functions.measures import (
    margin_pct,
    sum_money,
    sum_money_columns,
    percentage,
)
from tillhouse.functions.ordering import descending_with_tiebreakers
from tillhouse.operators.layout import combine_metrics
from tillhouse.plans.star import (
    totals_by,
    totals_by_customer,
    totals_by_period,
    with_order_counts,
)
from tillhouse.warehouse import Warehouse

_KPI_DATASET = "kpi_overview"


def _compute_kpis(warehouse: Warehouse) -> DataFrame:
    fact = warehouse.fact_orders
    totals = totals_by(totals_by(fact, "customer_key"), customers=count("customer_key"))
    return with_order_counts(totals, fact).select(
        "sales", "profit", "orders", margin_pct(), "customers"
    )


def kpi_overview(warehouse: Warehouse) -> DataFrame:
    """Return a single row of KPIs aggregated over all order lines."""
    return _compute_kpis(warehouse).withColumnsRenamed(
        {name: f"total_{name}" for name in ("sales", "profit", "orders")}
    )


def yearly_trend(warehouse: Warehouse) -> DataFrame:
    """Return sales and profit by order year."""
    return (
        totals_by_period(warehouse, "year")
        .select("year", "sales", "profit")
        .orderBy("year")
    )


def quarterly_sales(warehouse: Warehouse) -> DataFrame:
    """Return sales for each quarter that has order lines."""
    return (
        totals_by_period(warehouse, "year", "quarter")
        .select("year", "quarter", "sales")
        .orderBy("year", "quarter")
    )


def quarterly_pivot(warehouse: Warehouse) -> DataFrame:
    """Pivot sales to one row per year with columns `q1` to `q4`. Quarters without sales are null."""
    quarter, sales = col("quarter"), col("sales")
    quarter_columns = (
        sum_money(when(quarter == number, sales)).alias(f"q{number}")
        for number in (1, 2, 3, 4)
    )
    return (
        totals_by_period(warehouse, "year", "quarter")
        .groupBy("year")
        .agg(*quarter_columns)
        .orderBy("year")
    )


def monthly_seasonality(warehouse: Warehouse) -> DataFrame:
    """Return sales by calendar month, summed across all years."""
    return (
        totals_by_period(warehouse, "month_name", "month")
        .select("month_name", "month", "sales")
        .orderBy("month")
    )


def _aggregate_by_market(warehouse: Warehouse) -> DataFrame:
    return (
        totals_by_customer(warehouse).groupBy("market").agg(*sum_money_columns("sales"))
    )


def market_sales(warehouse: Warehouse) -> DataFrame:
    """Return sales per market, sorted by sales descending."""
    return _aggregate_by_market(warehouse).orderBy(
        descending_with_tiebreakers("sales", "market")
    )


def market_share(warehouse: Warehouse) -> DataFrame:
    """Return each market's percentage of total sales."""
    share = percentage(col("sales"), F.sum("sales").over(Window.partitionBy()))
    return (
        _aggregate_by_market(warehouse)
        .withColumn("share_pct", share)
        .orderBy(descending_with_tiebreakers("sales", "market"))
    )


def _aggregate_by_ship_mode(warehouse: Warehouse) -> DataFrame:
    fact = warehouse.fact_orders
    return with_order_counts(totals_by(fact, "ship_mode"), fact, "ship_mode").select(
        "ship_mode", "orders", "sales"
    )


def ship_mode_mix(warehouse: Warehouse) -> DataFrame:
    """Return order count and sales per ship mode, sorted by order count descending."""
    return _aggregate_by_ship_mode(warehouse).orderBy(
        descending_with_tiebreakers("orders", "ship_mode")
    )


def _compute_trends(warehouse: Warehouse) -> DataFrame:
    """Compute the yearly, quarterly and monthly datasets in a single scan of the fact table."""
    labels = {
        "yearly_trend": col("year").cast("string"),
        "quarterly_sales": concat_ws("-Q", "year", "quarter"),
        "monthly_seasonality": col("month_name"),
    }
    monthly_totals = totals_by_period(
        warehouse, "year", "quarter", "month_name"
    ).withColumns(labels)
    unpivoted = monthly_totals.unpivot(
        ["sales", "profit"], list(labels), "dataset", "label"
    )
    yearly_profit = sum_money(
        when(col("dataset") == "yearly_trend", col("profit"))
    ).alias("profit")
    return unpivoted.groupBy("dataset", "label").agg(
        *sum_money_columns("sales"), yearly_profit
    )


def _aggregate_with_grand_total(
    df: DataFrame, group_column: str, dataset: str, *aggregations: Column
) -> DataFrame:
    """Roll up by `group_column` in a single pass, assigning the grand total row to the KPI dataset."""
    dataset_column = (
        when(grouping(group_column) == 1, _KPI_DATASET)
        .otherwise(dataset)
        .alias("dataset")
    )
    return (
        df.rollup(group_column)
        .agg(dataset_column, *aggregations)
        .withColumnRenamed(group_column, "label")
    )


def page(warehouse: Warehouse) -> DataFrame:
    """Combine all dashboard datasets into one DataFrame, with a `dataset` name and a string `label` per row.

    Scans the fact table three times, aggregating by customer, by order and by day.
    """
    fact = warehouse.fact_orders
    is_kpi = col("dataset") == _KPI_DATASET
    # Wrap market in a struct to distinguish a null market from an unmatched customer after the left join.
    markets = warehouse.dim_customer.select(
        "customer_key", struct("market").alias("market")
    )
    customer_totals = totals_by(fact, "customer_key").join(
        markets, "customer_key", "left"
    )
    customer_count = count("*").alias("customers")
    order_count = count_distinct("order_id").alias("orders")
    by_market = _aggregate_with_grand_total(
        customer_totals,
        "market",
        "market_sales",
        *sum_money_columns("sales", "profit"),
        customer_count,
    )
    by_market = by_market.filter(is_kpi | isnotnull("label")).withColumn(
        "label", col("label.market")
    )
    by_market = by_market.withColumns(
        {name: when(is_kpi, col(name)) for name in ("profit", "customers")}
    )
    by_ship_mode = _aggregate_with_grand_total(
        fact, "ship_mode", "ship_mode_mix", *sum_money_columns("sales"), order_count
    )
    # A rollup on empty input has no grand total row, so add defaults to ensure the KPI row always exists.
    default_kpis = fact.sparkSession.sql(
        "SELECT ? AS dataset, 0L AS orders, 0L AS customers", [_KPI_DATASET]
    )
    metrics = combine_metrics(
        [by_market, by_ship_mode, _compute_trends(warehouse), default_kpis],
        ["dataset", "label"],
    )
    margin = when(is_kpi, margin_pct()).alias("margin_pct")
    return metrics.select(
        "dataset", "label", "sales", "profit", "orders", "customers", margin
    )
