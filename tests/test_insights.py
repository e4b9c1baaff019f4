"""Tests for connected components, market basket analysis and the ML models."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.results import (
    assert_same_rows,
    records,
    query_duckdb,
    collect_sorted_tuples,
)
from tests.support.tables import make_df
from tillworks.operators.baskets import find_frequent_pairs
from tillworks.operators.components import connected_components
from tillworks.plans.insights.favorites import favorite_prediction
from tillworks.plans.insights.forecast import predict_counts, purchase_forecast
from tillworks.plans.insights.segments import RFM_FEATURES, customer_segments
from tillworks.sources.tables import open_tables

BUYING_HABITS_SQL = """
    SELECT customer_id, count(DISTINCT purchase_id) AS purchase_count,
           sum(quantity_kg::DECIMAL(19, 3) * unit_price) AS spend,
           DATE '2026-06-09' - max(purchased_at)::DATE AS idle_days
    FROM (SELECT DISTINCT * FROM purchase_lines)
    JOIN (SELECT DISTINCT * FROM purchases) USING (purchase_id)
    SEMI JOIN store_customers USING (customer_id)
    WHERE quantity_kg > 0 AND unit_price > 0 AND purchased_at < '2026-06-10'
    GROUP BY customer_id
"""
BUYERS_AT_OWN_STORE_SQL = """
    SELECT DISTINCT customer_id, c.store_id, f.product_code AS stated_code
    FROM store_customers c
    JOIN purchases USING (customer_id)
    JOIN (FROM purchase_lines SEMI JOIN products USING (store_id, product_code)) USING (purchase_id, store_id)
    LEFT JOIN products f ON f.store_id = c.store_id AND f.product_code = favorite_code
"""
BEST_SELLERS_SQL = (
    "SELECT store_id, mode(product_code) AS code FROM purchase_lines GROUP BY store_id"
)


def test_long_chains_and_stars_are_single_components(spark):
    shuffled_nodes = random.Random(2).sample(range(1000, 1060), 60)
    components = [list(range(60)), shuffled_nodes, list(range(-50, 0)), [500, 501]]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled_nodes),
        *((n, -1) for n in components[2]),
        (500, 501),
        (501, 500),
    ]
    labeled_df = connected_components(
        make_df(spark, "node bigint, neighbour bigint", edges)
    )
    result_df = labeled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in result_df.collect()) == sorted(
        map(sorted, components)
    )


def test_pruning_preserves_all_frequent_pairs(spark):
    rng = random.Random(4)
    baskets = [
        set(rng.choices(range(30), [1 / (n + 1) for n in range(30)], k=4))
        for _ in range(299)
    ]
    baskets.append(set(range(200)))
    df = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items] * 2,
    )
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    pairs_df = find_frequent_pairs(df, "basket", "item", 2, Fraction(1, 30)).select(
        "item_a", "item_b", "together"
    )
    assert collect_sorted_tuples(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 10
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_segments_are_compact_clusters_of_exact_rfm_features(spark, request, data):
    data_dir = request.getfixturevalue(data)
    buyers = records(customer_segments(spark, data_dir))
    segments = np.array([buyer.pop("segment") for buyer in buyers])
    assert_same_rows(buyers, query_duckdb(data_dir, BUYING_HABITS_SQL))
    assert set(segments) == {0, 1, 2, 3}

    features = np.log1p(
        [[float(buyer[name]) for name in RFM_FEATURES] for buyer in buyers]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize(
    ("prices", "segments"), [([], 0), ([5, 5], 1), ([5] * 200 + [6, 7, 900], 4)]
)
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, prices, segments):
    tables = {
        "store_customers": make_df(
            spark, "store_customers", [(n,) for n in range(len(prices))]
        ),
        "purchases": make_df(
            spark,
            "purchases",
            [(n, n, datetime(2026, 1, 1)) for n in range(len(prices))],
        ),
        "purchase_lines": make_df(
            spark,
            "purchase_lines",
            [(n, "A", "N1", 1, p) for n, p in enumerate(prices)],
        ),
    }
    assert (
        len({row.segment for row in customer_segments(spark, tables).collect()})
        == segments
    )


def test_favorite_prediction_beats_best_seller_baseline_without_label_leakage(
    spark, sample_data, output_dir
):
    predictions = records(favorite_prediction(spark, sample_data, output_dir))
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        0.15
        < len(held_out) / sum(row["stated_code"] is not None for row in predictions)
        < 0.25
    )

    best_seller_by_store = {
        row["store_id"]: row["code"]
        for row in query_duckdb(sample_data, BEST_SELLERS_SQL)
    }
    accuracy = np.mean(
        [row["predicted_code"] == row["stated_code"] for row in held_out]
    )
    assert accuracy >= 0.2 + np.mean(
        [
            best_seller_by_store[row["store_id"]] == row["stated_code"]
            for row in held_out
        ]
    )
    assert collect_sorted_tuples(open_tables(spark, output_dir)["accuracy"]) == [
        (len(held_out), pytest.approx(accuracy))
    ]

    tables = {
        name: df.repartition(3) for name, df in open_tables(spark, sample_data).items()
    }
    is_held_out = F.col("customer_id").isin([row["customer_id"] for row in held_out])
    altered_label = F.when(is_held_out, "N001").otherwise(F.col("favorite_code"))
    tables["store_customers"] = tables["store_customers"].withColumn(
        "favorite_code", altered_label
    )
    rerun_df = favorite_prediction(spark, tables).select(
        "customer_id", "predicted_code"
    )
    assert dict(rerun_df.collect()) == {
        row["customer_id"]: row["predicted_code"] for row in predictions
    }


def test_every_buyer_gets_predicted_product_from_own_store(spark, awkward_data):
    predictions_df = favorite_prediction(spark, awkward_data)
    buyers = query_duckdb(awkward_data, BUYERS_AT_OWN_STORE_SQL)
    assert_same_rows(records(predictions_df.drop("held_out", "predicted_code")), buyers)
    products_df = open_tables(spark, awkward_data)["products"].select(
        "store_id", "product_code"
    )
    assert (
        predictions_df.select("store_id", "predicted_code")
        .subtract(products_df)
        .isEmpty()
    )


def test_forecast_beats_weekday_mean_baseline_without_lookahead(spark, sample_data):
    forecast_pdf = purchase_forecast(spark, sample_data).toPandas()
    assert list(forecast_pdf.sale_date) == [
        date(2026, 3, 1) + timedelta(days=n) for n in range(101)
    ]
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < 0.9 * (
        forecast_pdf.baseline - forecast_pdf.actual
    ).abs().sum()

    timestamped_purchases = query_duckdb(
        sample_data, "SELECT DISTINCT * FROM purchases WHERE purchased_at IS NOT NULL"
    )
    daily_counts = Counter(row["purchased_at"].date() for row in timestamped_purchases)
    assert list(forecast_pdf.actual) == [
        daily_counts[day] for day in forecast_pdf.sale_date
    ]
    sundays = [date(2024, 6, 9) + timedelta(weeks=n) for n in range(90)]
    assert forecast_pdf.baseline[0] == pytest.approx(
        np.mean([daily_counts[day] for day in sundays])
    )

    train_df = open_tables(spark, sample_data)["purchases"].where(
        "purchased_at < '2026-03-01'"
    )
    assert list(
        purchase_forecast(spark, {"purchases": train_df}).toPandas().forecast
    ) == list(forecast_pdf.forecast)


@pytest.mark.parametrize(
    "history",
    [[0] * 630, [0] * 629 + [1], [0] * 620 + [10**9] * 10, [10**6] + [0] * 629],
)
def test_forecast_stays_finite_on_degenerate_histories(history):
    forecast = predict_counts(
        pd.date_range("2024-06-09", periods=731), np.array(history)
    )
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
