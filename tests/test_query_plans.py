"""Tests for query plan structure, which determines how queries scale beyond test data volumes."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, date_from_unix_date

from tests.support import (
    make_order_line,
    get_query_plan,
    recorded_stages,
    rows,
    settings,
)
from tillhouse.analytics import queries as analytics
from tillhouse.jobs import queries as jobs
from tillhouse.plans import dimensions, feed
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.schemas import PRODUCT_ATTRIBUTES
from tillhouse.sources import datasets

# The JVM interprets methods whose bytecode exceeds this many bytes instead of JIT-compiling them.
JIT_HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def plans_of(monkeypatch, sample_dir):
    """Return a function that runs a query and captures the plans of its Parquet writes, then of its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def capture_plans(query, spark):
        result_df = query(spark, sample_dir)
        return "\n".join([*plans, get_query_plan(result_df)])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return capture_plans


def get_scanned_columns(plan, table_name):
    """Return the set of columns read by each scan of the table."""
    schemas = re.findall(
        rf"Location: .*{table_name}.*\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "query",
    [
        jobs.warehouse_rebuild,
        quality.check_constraints,
        reports.report_pack_export,
        analytics.sales_cube,
        analytics.products_bought_together,
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_unbounded_broadcasts(
    plans_of, without_broadcasts, query
):
    plan = plans_of(query, without_broadcasts)
    assert re.findall("Cartesian|NestedLoop|Python|Arrow|Pandas", plan) == []
    # Only the fact key offsets are always broadcast, as their size is bounded by the number of dates.
    assert all(
        "_before" in columns
        for columns in re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    )


@pytest.mark.parametrize(
    ("query", "most_scans", "most_shuffles"),
    [
        # Order lines are shuffled three times: two lookup joins and row numbering. Any others come from product history.
        (jobs.warehouse_rebuild, 7, 5),
        (reports.overview_page, 3, 1),
        (reports.customers_page, 3, 1),
        (reports.report_pack_export, 10, 3),
    ],
)
def test_order_line_scans_and_shuffles_stay_within_limits(
    spark, large_dir, query, most_scans, most_shuffles
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}
    ), recorded_stages(spark) as stages:
        query(spark, large_dir).collect()
    scans, shuffles = (
        sum(sum(stage[metric]) >= 90_000 for stage in stages)
        for metric in ("scanned", "shuffled")
    )
    assert 0 < scans <= most_scans and shuffles <= most_shuffles


def generate_daily_lines(spark, num_products=20, num_days=1_000):
    """Generate one synthetic order line per product per day. Every product's attributes change halfway through."""
    day = (col("id") / num_products).cast("int")
    return spark.range(num_products * num_days, numPartitions=4).select(
        (col("id") % num_products).cast("string").alias("product_id"),
        date_from_unix_date(day).alias("order_date"),
        *(
            (day < num_days / 2).cast("string").alias(name)
            for name in PRODUCT_ATTRIBUTES
        ),
    )


def test_product_history_does_not_shuffle_every_daily_row(spark):
    with recorded_stages(spark) as stages:
        assert (
            len(dimensions.product_history(generate_daily_lines(spark)).collect()) == 40
        )
    assert sum(sum(stage["shuffled"]) for stage in stages) < 1_000


def test_filters_are_pushed_below_salted_join(plans_of, without_broadcasts):
    with settings(without_broadcasts, {"spark.sql.shuffle.partitions": "32"}):
        regression_plan = plans_of(analytics.discount_margin_fit, without_broadcasts)
        classifier_plan = plans_of(analytics.loss_line_classifier, without_broadcasts)
    assert "_salt" in regression_plan and "GreaterThan(sales,0" in regression_plan
    assert "EqualTo(year," in classifier_plan


def test_report_uses_column_pruning_and_predicate_pushdown(plans_of, spark):
    plan = plans_of(reports.top_products, spark)
    assert get_scanned_columns(plan, "wh_fact_orders") == [
        {"product_key", "sales", "quantity", "profit"}
    ]
    assert "EqualTo(is_current,true)" in plan
    assert "TakeOrderedAndProject" in plan


def test_order_ids_and_amounts_are_never_shuffled_together(plans_of, spark):
    plan = plans_of(reports.report_pack_export, spark)
    order_id_scans = [
        columns
        for columns in get_scanned_columns(plan, "wh_fact_orders")
        if "order_id" in columns
    ]
    assert order_id_scans
    assert not any("sales" in columns for columns in order_id_scans)
    assert "Expand" not in plan


def test_ranking_applies_window_group_limit_before_shuffle(plans_of, spark):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plans_of(analytics.top_products_per_market, spark),
    )


def test_order_date_is_parsed_once_and_unused_columns_are_pruned(spark, sample_dir):
    plan = get_query_plan(
        feed.loadable_lines(datasets.order_feed(spark, sample_dir))
        .groupBy("order_date")
        .count()
    )
    assert plan.count("regexp_replace") == 1
    assert get_scanned_columns(plan, "order_feed") == [set(feed.REQUIRED_COLUMNS)]


def test_line_parsing_codegen_stays_within_jit_method_limit(spark, sample_dir):
    generated_code = get_query_plan(
        feed.loadable_lines(datasets.order_feed(spark, sample_dir)), "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= JIT_HUGE_METHOD_LIMIT
    )
