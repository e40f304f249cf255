"""Test helpers for building small DataFrames and comparing results."""

import atexit
import csv
import io
import json
import math
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from dataclasses import replace
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tillhouse.schemas import ARRIVALS_SCHEMA, FEED_COLUMNS, RAW_FEED_SCHEMA

# All people, places and products in the tests are fictional.
_DEFAULT_ORDER_LINE = {
    "order_id": "O-1",
    "order_date": "3/1/2021",
    "ship_date": "3/4/2021",
    "customer_name": "Ada Quill",
    "segment": "Consumer",
    "state": "Fenmark",
    "country": "Orlia",
    "market": "North",
    "region": "Coast",
    "product_id": "P-1",
    "product_name": "Pencil",
    "category": "Stationery",
    "sub_category": "Pens",
    "sales": "100",
    "quantity": "2",
    "discount": "0.1",
    "profit": "10",
    "shipping_cost": "4",
    "ship_mode": "Ground",
    "order_priority": "Normal",
}


def make_order_line(**overrides):
    """Return a raw order line with valid defaults and the given overrides."""
    return _DEFAULT_ORDER_LINE | overrides


def make_arrival(arrival_id, **overrides):
    return {
        "arrival_id": arrival_id,
        "received_at": datetime(2021, 6, 1, 12, tzinfo=UTC),
    } | make_order_line(**overrides)


def create_arrow_table(records, schema):
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(spark, schema, records):
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def create_raw_feed_df(spark, *lines):
    return table(spark, RAW_FEED_SCHEMA, lines)


def create_arrivals_df(spark, *lines):
    return table(spark, ARRIVALS_SCHEMA, lines)


def write_csv(path, lines, columns=FEED_COLUMNS):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(lines)


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def rows(df, *columns):
    """Collect rows as tuples in DataFrame order, converting timestamps to naive UTC."""
    return [
        tuple(map(_normalize_value, row))
        for row in (df.select(*columns) if columns else df).collect()
    ]


def collect_multiset(df, *columns):
    """Collect rows into a Counter, ignoring order but preserving duplicate counts."""
    return Counter(rows(df, *columns))


def collect_warehouse_rows(warehouse):
    return {name: collect_multiset(df) for name, df in warehouse.tables().items()}


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@cache
def duck(data_dir):
    """Return a cached DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


atexit.register(duck.cache_clear)


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df, data_dir, query, ordered=False):
    """Assert that the DataFrame's columns and rows match the DuckDB result, with a small tolerance for floats."""
    sql_result = duck(data_dir).cursor().sql(query)
    assert df.columns == sql_result.columns
    actual, expected = rows(df), sql_result.fetchall()
    if not ordered:
        for result in (actual, expected):
            result.sort(
                key=lambda row: [
                    repr(value) for value in row if not isinstance(value, float)
                ]
            )
    assert len(actual) == len(expected)
    mismatches = [pair for pair in zip(actual, expected) if not all(map(_close, *pair))]
    assert mismatches[:3] == []


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_partition_coalescing(spark):
    """Disable AQE partition coalescing so tiny shuffles use all partitions, as they would on real data."""
    return settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@contextmanager
def recorded_stages(spark):
    """Yield metrics for each stage that runs in the block, populated on exit.

    Each stage holds per-task record counts: `scanned` (input), `fetched` (shuffle read) and `shuffled` (shuffle write).
    """
    sc = spark.sparkContext
    (event_log,) = Path(sc.getConf().get("spark.eventLog.dir")).glob("local-*")
    stages = defaultdict(lambda: defaultdict(list))
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    with event_log.open("rb") as events:
        events.seek(0, io.SEEK_END)
        yield stages.values()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        for event in (
            json.loads(line)
            for line in events
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ):
            if event["Task End Reason"]["Reason"] == "Success":
                stage, metrics = stages[event["Stage ID"]], event["Task Metrics"]
                stage["scanned"].append(metrics["Input Metrics"]["Records Read"])
                stage["fetched"].append(
                    metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
                stage["shuffled"].append(
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(monkeypatch, owner, name, call=1):
    """Patch a function to raise `SimulatedCrash` instead of running on the given call (1-based)."""
    original = getattr(owner, name)
    calls = []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, crash_on_nth_call)
        yield
