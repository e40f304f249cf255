"""Tests for building the star schema, using small cases that can be verified by hand."""

import random
from datetime import date
from tests.support import make_order_line, create_raw_feed_df, rows, table
from tillhouse.plans.dimensions import resolve_same_day
from tillhouse.plans.feed import loadable_lines, rejected_lines
from tillhouse.quality.audits import (
    count_asof_matches,
    misdated_fact_rows,
    find_continuity_violations,
)
from tillhouse.quality.constraints import constraint_report


def make_product_line(product_id, order_date, name, category="C", sub_category="S"):
    return make_order_line(
        product_id=product_id,
        order_date=order_date,
        product_name=name,
        category=category,
        sub_category=sub_category,
    )


def test_rejected_lines_include_all_rejection_reasons(spark):
    raw_df = create_raw_feed_df(
        spark,
        make_order_line(
            order_id=None, order_date=None, customer_name=None, product_id=None
        ),
        make_order_line(order_date="2021-03-01", product_id=None),
        make_order_line(order_id="", customer_name=" ", ship_date="soon", sales="$5"),
    )
    assert sorted(rows(rejected_lines(raw_df), "reasons")) == [
        ("bad_order_date,missing_product_id",),
        (
            "missing_order_id,missing_order_date,missing_customer_name,missing_product_id",
        ),
    ]
    assert rows(loadable_lines(raw_df), "order_id", "ship_date", "sales") == [
        ("", None, None)
    ]


def test_same_day_conflicts_are_resolved_per_column(spark):
    lines = [
        make_product_line("d", "1/1/2012", "B", "C", "S2"),
        *[make_product_line("d", "1/1/2012", "A", None, "S1")] * 2,
    ]
    resolved_df = resolve_same_day(loadable_lines(create_raw_feed_df(spark, *lines)))
    assert rows(resolved_df) == [("d", date(2012, 1, 1), "A", "C", "S1", 3, 2)]
