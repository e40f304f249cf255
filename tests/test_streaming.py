"""Tests that streaming output is the same regardless of micro-batch boundaries and restarts."""

import os
import random
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrival,
    create_arrivals_df,
    create_arrow_table,
    make_order_line,
    rows,
    settings,
    stopping_at,
    write_csv,
)
from tillhouse.schemas import ARRIVALS_SCHEMA, FEED_COLUMNS
from tillhouse.sources.datasets import read_stored_warehouse
from tillhouse.sources.store import open_store
from tillhouse.streaming import csv_landing, monitors, product_history
from tillhouse.streaming.runner import read_arrivals_stream


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def test_late_arriving_lines_split_merge_and_backdate_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(product_history, "BATCHES_PER_COMPACTION", 2)
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()

    def ingest_and_get_history(*observations):
        records = [
            make_arrival(0, order_date=f"1/{day}/2021", product_name=name)
            for day, name in observations
        ]
        pq.write_table(
            create_arrow_table(records, ARRIVALS_SCHEMA),
            source_dir / f"{len(os.listdir(source_dir))}.parquet",
        )
        product_history.start_product_history(
            read_arrivals_stream(spark, str(source_dir)), output_dir
        ).awaitTermination()
        history_df = (
            open_store(spark, output_dir).table("product_history").orderBy("start_date")
        )
        return [
            (start_date.day, name)
            for start_date, name in rows(history_df, "start_date", "product_name")
        ]

    assert ingest_and_get_history((10, "A")) == [(10, "A")]
    assert ingest_and_get_history((20, "A")) == [(10, "A")]
    assert ingest_and_get_history((15, "B")) == [(10, "A"), (15, "B"), (20, "A")]
    assert ingest_and_get_history((15, "A")) == [(10, "A")]
    assert ingest_and_get_history((5, "A")) == [(5, "A")]
    observations_df = open_store(spark, output_dir).table("sightings")
    assert sorted(
        order_date.day for (order_date,) in rows(observations_df, "order_date")
    ) == [5, 10, 15, 15, 20]


def test_batch_rewrites_only_history_partitions_of_changed_products(spark, tmp_path):
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()

    def ingest_and_get_folders(*records):
        pq.write_table(
            create_arrow_table(records, ARRIVALS_SCHEMA),
            source_dir / f"{len(os.listdir(source_dir))}.parquet",
        )
        product_history.start_product_history(
            read_arrivals_stream(spark, str(source_dir)), output_dir, parts=4
        ).awaitTermination()
        return set(open_store(spark, output_dir).tables["product_history"].folders)

    initial_folders = ingest_and_get_folders(
        *(make_arrival(number, product_id=f"P-{number}") for number in range(40))
    )
    assert len(initial_folders) == 4
    assert (
        ingest_and_get_folders(make_arrival(50, order_date="4/1/2021"))
        == initial_folders
    )
    assert (
        len(
            ingest_and_get_folders(
                make_arrival(51, order_date="5/1/2021", product_name="Pen")
            )
            & initial_folders
        )
        == 3
    )


def test_feed_health_uses_utc_regardless_of_session_time_zone(spark):
    arrival = make_arrival(
        1, received_at=datetime(2021, 3, 1, 23, 59, 59, 999_999, tzinfo=UTC)
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        health_rows = rows(
            monitors.aggregate_feed_health(create_arrivals_df(spark, arrival)),
            "hour_start",
            "max_delay_days",
        )
    assert health_rows == [(datetime(2021, 3, 1, 23), 0)]


def test_csv_ingest_loads_each_file_exactly_once(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"

    def run_ingest():
        csv_landing.start_csv_ingest(
            spark, str(landing_dir), str(output_dir), files_per_batch=2
        ).awaitTermination()

    write_csv(
        landing_dir / "a [1].csv",
        [
            make_order_line(),
            make_order_line(order_date="4/1/2021", sales="junk"),
            make_order_line(product_id=None),
        ],
    )
    write_csv(landing_dir / "header only.csv", [])
    with stopping_at(monkeypatch, csv_landing, "append_batch"), pytest.raises(
        StreamingQueryException
    ):
        run_ingest()
    run_ingest()

    delete_last_commit(output_dir)
    write_csv(
        landing_dir / "turned {2}.csv",
        [make_order_line(product_name="two\nlines")],
        columns=FEED_COLUMNS[::-1],
    )
    write_csv(landing_dir / "years old.csv", [make_order_line(order_id=None)])
    os.utime(landing_dir / "years old.csv", (1e9, 1e9))
    run_ingest()
    assert sorted(
        rows(csv_landing.summarize_ingested_files(spark, str(output_dir)))
    ) == [
        ("a [1].csv", 2, 1, 100, date(2021, 3, 1), date(2021, 4, 1)),
        ("turned {2}.csv", 1, 0, 100, date(2021, 3, 1), date(2021, 3, 1)),
        ("years old.csv", 0, 1, None, None, None),
    ]
