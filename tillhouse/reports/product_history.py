"""Reports on SCD Type 2 product history: version timelines, attribute changes and revenue per version.

Windows are partitioned by product. At most one version starts per day, so partition size is bounded by
the date range. Functions with an optional `product_id` cover all products when it is omitted.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    current_date,
    date_add,
    datediff,
    format_string,
    inline,
    lag,
    lead,
    lit,
    lpad,
    row_number,
    struct,
    when,
)

from tillhouse.functions.measures import zero_if_null
from tillhouse.functions.ordering import is_distinct_from, descending_with_tiebreakers
from tillhouse.operators.sizes import fits_broadcast, with_size_estimate
from tillhouse.plans.star import totals_by, totals_by_period, with_order_counts
from tillhouse.schemas import PRODUCT_ATTRIBUTES
from tillhouse.warehouse import Warehouse


def _version_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("start_date")


def _version_number() -> Column:
    return row_number().over(_version_window())


def _has_changed(attribute: str) -> Column:
    return (_version_number() > 1) & is_distinct_from(
        col(attribute), lag(attribute).over(_version_window())
    )


def _status() -> Column:
    return when(col("is_current"), "Current").otherwise("Expired")


def _date_or_today(as_of: date | None) -> Column:
    return current_date() if as_of is None else lit(as_of).cast("date")


def _filter_versions(products: DataFrame, product_id: str | None) -> DataFrame:
    return (
        products
        if product_id is None
        else products.filter(col("product_id") == product_id)
    )


def _filter_warehouse_by_versions(
    warehouse: Warehouse, versions: DataFrame
) -> Warehouse:
    """Restrict the product dimension to `versions`, and the fact table too if their keys can be broadcast."""
    versions = with_size_estimate(versions)
    order_lines = warehouse.fact_orders
    # Shuffling the fact table to filter it would cost more than aggregating it unfiltered.
    if fits_broadcast(product_keys := versions.select("product_key")):
        order_lines = order_lines.join(
            broadcast(product_keys), "product_key", "left_semi"
        )
    return replace(warehouse, dim_product_scd2=versions, fact_orders=order_lines)


def _filter_warehouse_by_product(
    warehouse: Warehouse, product_id: str | None
) -> Warehouse:
    if product_id is None:
        return warehouse
    return _filter_warehouse_by_versions(
        warehouse, _filter_versions(warehouse.dim_product_scd2, product_id)
    )


def _version_counts(products: DataFrame) -> DataFrame:
    return products.groupBy("product_id").agg(
        count("*").alias("version_count"), F.min("start_date").alias("first_seen")
    )


def product_versions(products: DataFrame, product_id: str) -> DataFrame:
    """Return all versions of one product, oldest first."""
    versions = products.filter(col("product_id") == product_id)
    return versions.select(
        "product_name", "start_date", "end_date", "is_current"
    ).orderBy("start_date")


def catalog_as_of(products: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each product valid on `as_of`, taking the latest start date if versions overlap."""
    end_date = col("end_date")
    valid_versions = products.filter(
        (col("start_date") <= as_of) & (end_date.isNull() | (end_date >= as_of))
    )
    is_superseded = lead("start_date").over(_version_window()).isNotNull()
    return (
        valid_versions.withColumn("superseded", is_superseded)
        .filter(~col("superseded"))
        .drop("superseded")
    )


def changed_versions(products: DataFrame) -> DataFrame:
    """Return all versions of products with more than one version, adding `version_count`."""
    with_counts = products.withColumn(
        "version_count", count("*").over(Window.partitionBy("product_id"))
    )
    return with_counts.filter(col("version_count") > 1)


def changed_product_history(products: DataFrame) -> DataFrame:
    """Return the history of each product whose attributes changed, sorted by product and start date."""
    return (
        changed_versions(products)
        .drop("product_key")
        .orderBy("product_id", "start_date")
    )


def version_summary(products: DataFrame) -> DataFrame:
    """Return one row with total and changed product counts, the maximum version count and total extra versions."""
    version_count = col("version_count")
    return _version_counts(products).agg(
        count("*").alias("total_products"),
        count_if(version_count > 1).alias("changed_products"),
        F.max(version_count).alias("max_versions"),
        F.sum(version_count - 1).alias("total_extra_versions"),
    )


def version_histogram(products: DataFrame) -> DataFrame:
    """Count products by their number of versions."""
    histogram = (
        _version_counts(products)
        .groupBy("version_count")
        .agg(count("*").alias("num_products"))
    )
    return histogram.orderBy("version_count")


def multi_version_products(
    products: DataFrame, pattern: str = "", alphabetical: bool = False
) -> DataFrame:
    """Return products with multiple versions, sorted by descending version count, or by ID if `alphabetical`.

    If `pattern` is given, keep only IDs that contain a case-insensitive match of that regular expression.
    """
    if pattern:
        products = products.filter(col("product_id").rlike(f"(?iu){pattern}"))
    changed = _version_counts(products).filter(col("version_count") > 1)
    return changed.orderBy(
        "product_id"
        if alphabetical
        else descending_with_tiebreakers("version_count", "product_id")
    )


def _with_days_active(versions: DataFrame, as_of: date | None) -> DataFrame:
    exclusive_end = coalesce(date_add("end_date", 1), _date_or_today(as_of))
    return versions.withColumn("days_active", datediff(exclusive_end, "start_date"))


def version_durations(
    products: DataFrame, as_of: date | None = None, product_id: str | None = None
) -> DataFrame:
    """Add `days_active` to each version. Start and end dates are inclusive; `as_of` is exclusive for open versions."""
    return _with_days_active(_filter_versions(products, product_id), as_of).orderBy(
        "product_id", "start_date"
    )


def version_timeline(
    products: DataFrame, as_of: date | None = None, product_id: str | None = None
) -> DataFrame:
    """Return versions with timeline labels. Open versions end at `as_of`, which defaults to today."""
    return _with_days_active(_filter_versions(products, product_id), as_of).select(
        *products.columns,
        concat(lit("v"), _version_number()).alias("version"),
        _status().alias("status"),
        "days_active",
        coalesce("end_date", _date_or_today(as_of)).alias("effective_end"),
        coalesce(col("end_date").cast("string"), lit("Present")).alias("end_label"),
    )


def version_change_log(products: DataFrame, product_id: str | None = None) -> DataFrame:
    """Return one row per version and tracked attribute, with its value, previous value and a change flag."""
    change_structs = (
        struct(
            lit(attribute).alias("attribute"),
            col(attribute).alias("value"),
            lag(attribute).over(_version_window()).alias("previous_value"),
            _has_changed(attribute).alias("changed"),
        )
        for attribute in PRODUCT_ATTRIBUTES
    )
    version_changes = _filter_versions(products, product_id).select(
        "product_id",
        _version_number().alias("version"),
        array(*change_structs).alias("entries"),
    )
    return version_changes.select("product_id", "version", inline("entries"))


def _with_revenue(versions: DataFrame, fact_orders: DataFrame) -> DataFrame:
    revenue = with_order_counts(
        totals_by(fact_orders, "product_key"), fact_orders, "product_key"
    )
    metrics = (zero_if_null(name).alias(name) for name in ("sales", "profit", "orders"))
    return versions.join(revenue, "product_key", "left").select(
        *versions.columns, *metrics
    )


def version_revenue(warehouse: Warehouse, product_id: str | None = None) -> DataFrame:
    """Return sales, profit and order count per version, with zeros for versions without sales."""
    warehouse = _filter_warehouse_by_product(warehouse, product_id)
    revenue = _with_revenue(warehouse.dim_product_scd2, warehouse.fact_orders)
    return revenue.select("product_id", "product_key", "sales", "profit", "orders")


def version_monthly_sales(
    warehouse: Warehouse, product_id: str | None = None
) -> DataFrame:
    """Return monthly sales and profit per version, with labels such as `v2 (from 2021-02-14)` and `2021-03`."""
    warehouse = _filter_warehouse_by_product(warehouse, product_id)
    label = format_string(
        "v%s (from %s)", _version_number(), col("start_date").cast("string")
    )
    versions = warehouse.dim_product_scd2.select(
        "product_id", "product_key", label.alias("version")
    )
    monthly_totals = totals_by_period(warehouse, "product_key", "year", "month")
    period = concat_ws("-", "year", lpad("month", 2, "0")).alias("period")
    return monthly_totals.join(versions, "product_key").select(
        "product_id",
        "year",
        "month",
        "product_key",
        "sales",
        "profit",
        "version",
        period,
    )


def version_cards(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Summarize each version of changed products: number, status, days active, changed attribute count and revenue."""
    cards = _with_days_active(
        changed_versions(warehouse.dim_product_scd2), as_of
    ).select(
        "product_key",
        "product_id",
        _version_number().alias("version"),
        "version_count",
        _status().alias("status"),
        "days_active",
        sum(
            _has_changed(attribute).cast("int") for attribute in PRODUCT_ATTRIBUTES
        ).alias("changed_attributes"),
    )
    return _with_revenue(cards, warehouse.fact_orders)


def page(warehouse: Warehouse, as_of: date | None = None) -> dict[str, DataFrame]:
    """Return the history explorer datasets for all changed products, keyed by name."""
    products = warehouse.dim_product_scd2
    filtered_warehouse = _filter_warehouse_by_versions(
        warehouse, changed_versions(products).drop("version_count")
    )
    return {
        "version_cards": version_cards(filtered_warehouse, as_of),
        "version_summary": version_summary(products),
        "version_histogram": version_histogram(products),
        "multi_version_products": multi_version_products(
            filtered_warehouse.dim_product_scd2
        ),
        "version_change_log": version_change_log(filtered_warehouse.dim_product_scd2),
        "version_monthly_sales": version_monthly_sales(filtered_warehouse),
    }
