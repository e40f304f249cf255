"""Tests for batch job output and idempotency across reruns and crash recovery."""

import logging
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    make_arrival,
    create_arrivals_df,
    collect_multiset,
    make_order_line,
    rows,
    stopping_at,
    write_csv,
)
from tillhouse.jobs import full_load
from tillhouse.jobs.publishing import publish_if_valid
from tillhouse.quality.audits import misdated_fact_rows, find_continuity_violations
from tillhouse.quality.checks import quality_report
from tillhouse.quality.constraints import constraint_report
from tillhouse.sources.files import SharedPath
from tillhouse.sources.store import open_store

HISTORY = [
    make_order_line(),
    make_order_line(order_id="O-2", order_date="5/1/2021", ship_date="5/2/2021"),
]

NEW_LINES = [
    make_arrival(
        1,
        order_id="O-3",
        order_date="6/1/2021",
        ship_date="6/9/2021",
        product_name="Pen",
    ),
    make_arrival(
        2,
        order_id="O-4",
        order_date="4/1/2021",
        ship_date=None,
        product_name="Pen",
        state=None,
    ),
    make_arrival(3, order_id="O-5", order_date="2/1/2021", product_id="P-0"),
    make_arrival(4, order_id="O-6", order_date="2/2/2021"),
    make_arrival(5, order_id=None),
]


def read_stored_tables(spark, location):
    release = open_store(spark, location)
    return {name: collect_multiset(release.table(name)) for name in release.tables}


def crash_before_publish(monkeypatch, release_number=1):
    return stopping_at(monkeypatch, SharedPath, "rename_to_new", call=release_number)


def test_ingest_csv_logs_row_count_and_unparsed_dates(spark, tmp_path, caplog):
    write_csv(
        tmp_path / "in" / "a.csv",
        [
            make_order_line(),
            make_order_line(ship_date="soon"),
            make_order_line(ship_date="NA"),
        ],
    )
    with caplog.at_level(logging.INFO, "tillhouse"):
        lines_df = full_load.ingest_csv(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert collect_multiset(lines_df, "file_name", "order_date", "quantity") == {
        ("a.csv", date(2021, 3, 1), 2): 3
    }
    assert caplog.messages == ["Read 3 order lines", "unparsed_ship_date: 2 lines"]
