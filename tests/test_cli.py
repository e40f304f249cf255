"""Tests for the CLI commands, in typical workflow order."""

import json

import pytest

from tests.support import (
    make_arrival,
    create_arrivals_df,
    make_order_line,
    rows,
    write_csv,
)
from tillhouse.cli import main
from tillhouse.reports.customers import segment_market_pivot
from tillhouse.sources.datasets import read_stored_warehouse
from tillhouse.sources.store import open_store


def run(command, *args, **options):
    flags = [
        token
        for name, value in options.items()
        for token in (f"--{name.replace('_', '-')}", str(value))
    ]
    return main([command, *args, *flags])


def test_watch_command_ingests_available_landing_files(spark, tmp_path):
    write_csv(tmp_path / "in" / "orders.csv", [make_order_line()])
    assert run("watch", input=tmp_path / "in", output=tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out" / "order_lines")).count() == 1


def test_stream_command_processes_available_input(spark, tmp_path, capsys):
    for arrival_id in (1, 2):
        create_arrivals_df(spark, make_arrival(arrival_id)).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        assert (
            run("stream", "daily-sales", input=tmp_path / "in", output=tmp_path / "out")
            == 0
        )
    assert rows(
        open_store(spark, str(tmp_path / "out")).table("daily_sales"), "lines", "sales"
    ) == [(2, 200)]
    assert run("unused", warehouse=tmp_path / "out") == 0
    assert capsys.readouterr().out.count("/data/daily_sales-") == 1


def test_query_command_runs_named_query_with_parameters(spark, sample_dir, tmp_path):
    assert (
        run(
            "query",
            "top_n_products",
            data=sample_dir,
            parameters='{"n": 12}',
            output=tmp_path,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 12


def test_missing_warehouse_is_usage_error_not_check_failure(spark, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("check", warehouse=tmp_path)
