"""Tests for approximate analytics: compare sketches with exact results and evaluate models on held-out data."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import duck, rows, table
from tillhouse.analytics import forecast, identity, queries, sketches
from tillhouse.reports.duckdb_sql import DATED_LINES, STAR_LINES
from tillhouse.schemas import DIM_CUSTOMER_SCHEMA
from tillhouse.sources.datasets import read_stored_warehouse


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def negate_amount_from_date(warehouse, date_key, column):
    """Return a copy of the warehouse with `column` negated for fact rows on or after `date_key`."""
    fact_df = warehouse.fact_orders
    adjusted_amount = when(fact_df.date_key >= date_key, -fact_df[column]).otherwise(
        fact_df[column]
    )
    return replace(warehouse, fact_orders=fact_df.withColumn(column, adjusted_amount))


@pytest.mark.parametrize("first_row", [0, 24_950, 49_900])
def test_detects_heavy_hitter_at_threshold_regardless_of_row_position(spark, first_row):
    row_id = col("id")
    product_id = when(row_id.between(first_row, first_row + 99), "hot").otherwise(
        row_id.cast("string")
    )
    feed_df = spark.range(50_000, numPartitions=4).select(
        product_id.alias("product_id")
    )
    assert rows(sketches.heavy_hitter_products(feed_df)) == [("hot", 100, 50_000)]


def test_forecast_beats_market_mean_baseline(spark, large_dir):
    forecast_rows = rows(queries.monthly_sales_forecast(spark, large_dir))
    first_month = min(month for _, month, _, _ in forecast_rows)
    baseline = duck(large_dir).sql(f"""
        SELECT market, avg(total)
        FROM (
            SELECT market, year, month, sum(sales) AS total
            FROM {DATED_LINES} JOIN wh_dim_customer USING (customer_key)
            WHERE full_date < '{first_month}' GROUP BY ALL)
        GROUP BY market""")
    market_means = dict(baseline.fetchall())
    holdout = [
        (market, float(actual), predicted)
        for market, _, actual, predicted in forecast_rows
        if actual is not None
    ]
    assert len(forecast_rows) == 12 * len(market_means)
    total_abs_error = sum(abs(actual - predicted) for _, actual, predicted in holdout)
    assert total_abs_error <= 0.7 * sum(
        abs(actual - market_means[market]) for market, actual, _ in holdout
    )


def test_held_out_sales_do_not_leak_into_forecast(spark, sample_dir):
    warehouse = read_stored_warehouse(spark, sample_dir)
    forecasts = [
        {
            (market, month): predicted
            for market, month, _, predicted in rows(
                forecast.monthly_sales_forecast(variant)
            )
        }
        for variant in (
            warehouse,
            negate_amount_from_date(warehouse, 20230701, "sales"),
        )
    ]
    assert forecasts[0] == pytest.approx(forecasts[1])


def test_loss_classifier_meets_quality_thresholds_on_latest_year(
    spark, sample_dir, tmp_path
):
    scored_df = queries.loss_line_classifier(spark, sample_dir, str(tmp_path))
    labelled = pd.DataFrame(
        rows(scored_df.dropna(), "is_loss", "loss_probability"),
        columns=["loss", "probability"],
    )
    n_pos = labelled.loss.sum()
    n_neg = (~labelled.loss).sum()
    roc_auc = (
        labelled.probability.rank()[labelled.loss].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    brier_score = ((labelled.probability - labelled.loss) ** 2).mean()
    [(base_rate,)] = (
        duck(sample_dir)
        .sql(f"SELECT avg((profit < 0)::INT) FROM {STAR_LINES} WHERE year < 2023")
        .fetchall()
    )
    assert roc_auc >= 0.8
    assert brier_score < ((base_rate - labelled.loss) ** 2).mean()
    [reported_metrics] = rows(spark.read.parquet(str(tmp_path / "quality")))
    assert reported_metrics == pytest.approx(
        (len(labelled), roc_auc, brier_score), abs=1e-3
    )


@pytest.mark.parametrize(
    "query", [queries.loss_line_classifier, queries.customer_clusters]
)
def test_models_return_no_rows_for_empty_warehouse(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_customers_form_five_compact_clusters(spark, request, folder):
    cluster_rows = rows(
        queries.customer_clusters(spark, request.getfixturevalue(folder))
    )
    features = np.log1p(
        np.array([row[1:4] for row in cluster_rows], dtype=float).clip(0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in cluster_rows])
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.9
    assert distances[labels, range(len(labels))].sum() <= 0.35 * (features**2).sum()


def group_customers_by_person(spark, customers):
    keys_by_person = defaultdict(set)
    matched_df = identity.match_customers(table(spark, DIM_CUSTOMER_SCHEMA, customers))
    for customer_key, *person in rows(
        matched_df, "customer_key", "person_key", "person_rows"
    ):
        keys_by_person[*person].add(customer_key)
    return keys_by_person


def test_customers_with_same_name_match_only_when_linked_by_location(spark):
    # These customers are fictional.
    customers = [
        (7, "Ada Quill", "Consumer", "Fenmark", "Orlia", "North", "Coast"),
        (3, "QUILL, ADA", "Consumer", "Dunmark", "Tessia", "North", None),
        (9, "Ada  Quill c/o Reed & Co", None, "Fenmark", "Orlia", None, "Coast"),
        (4, "Ada Quill ", "Consumer", None, None, None, None),
        (5, "Ada Quill", "Consumer", "Elmark", "Varia", "West", "Coast"),
        (6, "Ada Quilt", "Consumer", "Fenmark", "Orlia", "North", "Coast"),
    ]
    assert group_customers_by_person(spark, customers) == {
        (3, 3): {3, 7, 9},
        (4, 1): {4},
        (5, 1): {5},
        (6, 1): {6},
    }


def test_customer_matching_meets_precision_and_recall_thresholds(spark):
    # Synthetic people, a quarter of whom share a name with another. Each ships to a few states, occasionally abroad.
    rng = random.Random(0)
    customers = []
    ground_truth = defaultdict(set)
    name_templates = [
        "Zoé {}",
        "ZOE {}",
        "{}, Zoe",
        " zoe\N{COMBINING ACUTE ACCENT}  {}",
        "Zoe {} c/o Reed & Co",
    ]
    for person_id in range(1_500):
        surname = f"Quill{rng.randrange(5_000)}"
        segment = rng.choice("ABC")
        home_country = rng.randrange(60)
        for _ in range(rng.randint(1, 4)):
            country = rng.choices(
                [home_country, (home_country + 7) % 56, rng.randrange(60)], [85, 13, 2]
            )[0]
            state = rng.randrange(40)
            attributes = [
                segment,
                f"S{state}",
                f"C{country}",
                f"M{country % 7}",
                f"R{(state + country) % 5}",
            ]
            attributes_with_nulls = [
                None if rng.random() < 0.05 else value for value in attributes
            ]
            ground_truth[person_id].add(len(customers))
            customers.append(
                (
                    len(customers),
                    rng.choice(name_templates).format(surname),
                    *attributes_with_nulls,
                )
            )
    true_pairs, predicted_pairs = (
        {
            pair
            for keys in keys_by_person.values()
            for pair in combinations(sorted(keys), 2)
        }
        for keys_by_person in (
            ground_truth,
            group_customers_by_person(spark, customers),
        )
    )
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) >= 0.94
    assert len(predicted_pairs & true_pairs) / len(true_pairs) >= 0.9
