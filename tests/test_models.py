"""Test that models match NumPy reference fits, exclude holdout rows and are persisted for reuse."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotelake.plans.research import learning
from tests.support import (
    assert_same_rows,
    bar,
    forced_slicing_settings,
    connect_duckdb,
    collect_rows,
    settings,
    tick,
    write_dataset,
)

START = datetime(2024, 10, 31)


@pytest.fixture(params=["sample_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_range_forecasts_match_least_squares(spark, data, tmp_path):
    series = connect_duckdb(data).sql("""
        SELECT symbol, exchange, bar_interval, list(datetime ORDER BY datetime),
            list(ln(high_price / low_price) ORDER BY datetime)
        FROM stored_bars
        WHERE NOT deleted AND 0 < low_price AND low_price <= high_price AND isfinite(high_price)
        GROUP BY ALL
        """)
    training, holdout = defaultdict(list), []
    for *series_key, times, log_ranges in series.fetchall():
        holdout_start = len(log_ranges) - (len(log_ranges) - 5) // 5
        for i in range(5, len(log_ranges)):
            features = [1, log_ranges[i - 1], np.mean(log_ranges[i - 5 : i])]
            if i < holdout_start:
                training[series_key[2]].append([*features, log_ranges[i]])
            else:
                holdout.append(((*series_key, times[i], log_ranges[i]), features))
    coefficients = {
        interval: np.linalg.lstsq(np.array(rows)[:, :3], np.array(rows)[:, 3])[0]
        for interval, rows in training.items()
    }
    expected = [
        (*row, float(coefficients[row[2]] @ features)) for row, features in holdout
    ]

    forecasts_df = learning.forecast_bar_range(spark, data, str(tmp_path))
    assert_same_rows(collect_rows(forecasts_df), expected, tolerance=1e-7)
    assert pq.read_table(tmp_path / "range_model").num_rows == len(coefficients)


@pytest.mark.parametrize("highs", [[11.0], [11.0, 13.0]])
def test_range_forecast_is_null_without_unique_fit(spark, tmp_path, highs):
    bars = [
        bar(START + timedelta(hours=n), high_price=highs[n % len(highs)])
        for n in range(30)
    ]
    forecasts_df = learning.forecast_bar_range(
        spark, write_dataset(tmp_path, stored_bars=bars)
    )
    assert collect_rows(forecasts_df, "predicted_range") == [(None,)] * 5


def test_quote_move_predictions_match_maximum_likelihood_fit(spark, data, tmp_path):
    examples = connect_duckdb(data).sql("""
        SELECT symbol, exchange, datetime, lead(bid_price_1) OVER same_day > bid_price_1,
            (bid_volume_1 - ask_volume_1) / (bid_volume_1 + ask_volume_1)
        FROM stored_ticks
        WHERE NOT deleted AND isfinite(bid_price_1 + bid_volume_1 + ask_volume_1)
            AND least(bid_price_1, bid_volume_1, ask_volume_1) > 0
        WINDOW same_day AS (PARTITION BY symbol, exchange, datetime::DATE ORDER BY datetime)
        QUALIFY lead(bid_price_1) OVER same_day <> bid_price_1
        """).fetchall()
    training = np.array([row[3:] for row in examples if row[2] < datetime(2024, 11, 1)])
    features, weights = np.column_stack(
        [np.ones(len(training)), training[:, 1]]
    ), np.zeros(2)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features
        weights += np.linalg.solve(hessian, features.T @ (training[:, 0] - probs))
    expected = [
        (*row[:4], float(1 / (1 + np.exp(-weights @ [1, row[4]]))))
        for row in examples
        if row[2] >= datetime(2024, 11, 1)
    ]

    predictions_df = learning.predict_next_quote_move(spark, data, str(tmp_path))
    assert_same_rows(collect_rows(predictions_df), expected, tolerance=1e-3)
    loss = np.mean(
        [-np.log(prob if is_up else 1 - prob) for *_, is_up, prob in expected]
    )
    [metrics] = pq.read_table(tmp_path / "quote_move_loss" / "version=1").to_pylist()
    assert metrics == {
        "examples": len(expected),
        "log_loss": pytest.approx(loss, rel=1e-3),
    }


@pytest.mark.parametrize("bids", [[1, 2, 3, 4, 5, 6], [1, 2, 1, 2, 1, 2]])
def test_probabilities_do_not_saturate_on_single_class_or_separable_data(
    spark, tmp_path, bids
):
    ticks = [
        tick(
            START + timedelta(days=day, seconds=second),
            bid_price_1=bid,
            ask_volume_1=bid * 7,
        )
        for day in range(2)
        for second, bid in enumerate(bids)
    ]
    predictions_df = learning.predict_next_quote_move(
        spark, write_dataset(tmp_path, stored_ticks=ticks)
    )
    probs = collect_rows(predictions_df, "probability_up")
    assert len(probs) == 5 and all(0 < prob < 1 for (prob,) in probs)


def test_liquidity_clustering_is_deterministic_and_assigns_nearest_centroid(
    spark, data, tmp_path
):
    profiles = connect_duckdb(data).sql("""
        SELECT symbol, exchange, count(*), avg((ask_price_1 - bid_price_1) / bid_price_1),
            avg(bid_volume_1 + ask_volume_1)
        FROM stored_ticks
        WHERE NOT deleted AND isfinite(ask_price_1 + bid_volume_1 + ask_volume_1)
            AND least(bid_price_1, bid_volume_1, ask_volume_1) > 0 AND ask_price_1 > bid_price_1
        GROUP BY ALL
        """)
    rows = collect_rows(
        learning.cluster_series_by_liquidity(spark, data, str(tmp_path))
    )
    assert_same_rows((row[:5] for row in rows), profiles.fetchall())
    assert_same_rows(
        collect_rows(learning.cluster_series_by_liquidity(spark, data)), rows
    )

    log_features = np.log([row[2:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    scaled = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == {1, 2, 3, 4}
    centroids = np.array(
        [scaled[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    nearest_labels = (
        np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(axis=1) + 1
    )
    assert list(nearest_labels) == list(labels)
    saved_model = pq.read_table(tmp_path / "liquidity_classes").sort_by("cluster_id")
    assert np.allclose(saved_model["centre"].to_pylist(), centroids)


def test_liquidity_clusters_are_independent_of_partitioning(spark, sample_data):
    def run_clustering(slice_rows: int, num_partitions: int) -> list[tuple]:
        conf = forced_slicing_settings(slice_rows) | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
        with settings(spark, conf):
            return collect_rows(
                learning.cluster_series_by_liquidity(spark, sample_data)
            )

    assert_same_rows(run_clustering(3, 2), run_clustering(20_000, 7))


def test_saved_clusters_are_reused_for_new_series(spark, tmp_path):
    def assign_clusters(*sizes: int) -> list[tuple]:
        ticks = [
            tick(START, symbol=str(size), ask_price_1=11, bid_volume_1=size)
            for size in sizes
        ]
        data_dir = write_dataset(tmp_path / str(len(sizes)), stored_ticks=ticks)
        clusters_df = learning.cluster_series_by_liquidity(
            spark, data_dir, str(tmp_path / "models")
        )
        return collect_rows(clusters_df.orderBy("mean_size"), "cluster_id")

    assert assign_clusters(10, 1000, 100_000, 10_000_000) == [(1,), (2,), (3,), (4,)]
    assert assign_clusters(90_000) == [(3,)]


@pytest.mark.parametrize("sizes", [[5, 5, 5], [5, 5, 9, 9, 9], [5] * 40 + [6, 7, 8]])
def test_cluster_count_is_limited_by_distinct_profiles(spark, tmp_path, sizes):
    ticks = [
        tick(START, symbol=str(i), ask_price_1=11, bid_volume_1=size)
        for i, size in enumerate(sizes)
    ]
    data_dir = write_dataset(tmp_path, stored_ticks=ticks)
    rows = collect_rows(
        learning.cluster_series_by_liquidity(spark, data_dir), "cluster_id", "mean_size"
    )
    assert sorted(cluster_id for cluster_id, _ in set(rows)) == list(
        range(1, len(set(sizes)) + 1)
    )
