"""Tests for approximation, sampling and ML jobs, checked against exact results and held-out labels."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from martwright.operators.profile import sample_groups
from martwright.plans.analytics.accounts import cluster_account_behavior
from martwright.plans.analytics.orders import (
    delivery_time_quantiles,
    predict_late_delivery,
    sample_whole_orders,
)
from martwright.plans.analytics.products import forecast_product_revenue
from martwright.plans.quality.profiles import approx_line_profile
from martwright.plans.tuning.advice import approx_summary_sizes
from martwright.plans.tuning.summaries import distinct_accounts_summary
from tests.comparison import query_duckdb, assert_same_rows

LINES_SQL = "(SELECT DISTINCT * FROM order_lines WHERE voided_at IS NULL)"
HEADERS_SQL = "(SELECT DISTINCT * FROM order_headers)"
DELIVERIES_SQL = """(SELECT order_id, min(occurred_at) AS delivered_at FROM order_milestones
    WHERE milestone = 'delivered' AND occurred_at IS NOT NULL GROUP BY order_id)"""


@pytest.fixture(params=["medium_sources", "awkward_sources"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def observed(spark):
    """Return the session after running a query with an Observation, which makes the session non-serializable."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    return spark


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def test_line_profile(spark, folder):
    profile = approx_line_profile(spark, folder).collect()
    assert len(profile) == 10
    for column, *metrics in profile:
        ((row_count, non_null_count, distinct_count),) = query_duckdb(
            folder,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM order_lines",
        )
        assert metrics == [
            row_count,
            row_count - non_null_count,
            approx_count(distinct_count),
        ]


def test_summary_size_estimates(spark, folder):
    dimensions = ["account", "branch", "channel", "day", "product"]
    columns = "account_id, branch_id, channel, booked_at::DATE, product_id"
    facts = query_duckdb(
        folder,
        f"SELECT {columns} FROM {LINES_SQL} LEFT JOIN {HEADERS_SQL} USING (order_id)",
    )
    estimates = approx_summary_sizes(spark, folder).collect()
    assert len({row.grain for row in estimates}) == 31
    for grain, fact_rows, estimated_rows in estimates:
        indices = [dimensions.index(name) for name in grain.split(",")]
        assert indices == sorted(indices)
        assert fact_rows == len(facts)
        assert estimated_rows == approx_count(
            len({tuple(fact[index] for index in indices) for fact in facts})
        )


def test_distinct_accounts_at_every_rollup_level(spark, folder):
    exact = query_duckdb(
        folder,
        f"""SELECT ['territory_year', NULL, 'year', 'total'][grouping(territory, order_year) + 1], territory,
            order_year, count(*), count(DISTINCT account_id)
        FROM (SELECT *, year(ordered_at) AS order_year FROM {HEADERS_SQL} LEFT JOIN branches USING (branch_id))
        GROUP BY ROLLUP (order_year, territory)""",
    )
    estimates = {
        row[:-1]: row[-1] for row in distinct_accounts_summary(spark, folder).collect()
    }
    assert estimates == {row[:-1]: approx_count(row[-1]) for row in exact}


def test_delivery_quantiles_are_within_rank_error_tolerance(spark, folder):
    seconds = "(epoch_us(delivered_at) - epoch_us(ordered_at)) // 1000000"
    delivered = f"{HEADERS_SQL} JOIN {DELIVERIES_SQL} USING (order_id)"
    durations_by_branch = dict(
        query_duckdb(
            folder,
            f"SELECT branch_id, list({seconds}) FROM {delivered} GROUP BY branch_id",
        )
    )
    for branch, order_count, *quantiles in delivery_time_quantiles(
        spark, folder
    ).collect():
        durations = np.array(durations_by_branch.pop(branch))
        assert order_count == len(durations)
        for level, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in durations
            assert (
                np.mean(durations < estimate) <= level + 0.002
                and np.mean(durations <= estimate) >= level - 0.002
            )
    assert not durations_by_branch


def test_samples_whole_orders_deterministically_by_order_id(spark, folder):
    sample = sample_whole_orders(spark, folder).collect()
    sampled_ids = {row.order_id for row in sample}
    columns = (
        "order_id, line_no, product_id, quantity, amount, booked_at, voided_at, 10"
    )
    lines = query_duckdb(folder, f"SELECT DISTINCT {columns} FROM order_lines")
    order_ids = {line[0] for line in lines}
    assert_same_rows(sample, [line for line in lines if line[0] in sampled_ids])
    assert abs(len(sampled_ids) - len(order_ids) / 10) <= math.sqrt(len(order_ids))
    headers_df = spark.read.parquet(f"{folder}/order_headers.parquet").repartition(3)
    assert {
        row.order_id for row in sample_groups(headers_df, "order_id", 10).collect()
    } & order_ids <= sampled_ids


def test_forecasts_match_least_squares_fit(spark, folder):
    series = defaultdict(lambda: np.zeros(36))
    for product, t, revenue in query_duckdb(
        folder,
        f"""SELECT product_id, date_diff('month', DATE '2022-01-01', booked_at) AS t, sum(amount) FROM {LINES_SQL}
        WHERE product_id IS NOT NULL AND amount IS NOT NULL AND t BETWEEN 0 AND 35 GROUP BY ALL""",
    ):
        series[product][t] = revenue
    t = np.arange(42)
    design_matrix = np.column_stack(
        [np.ones(42), t, np.sin(2 * np.pi * t / 12), np.cos(2 * np.pi * t / 12)]
    )
    expected = {}
    for product, revenue in series.items():
        predictions = design_matrix @ np.linalg.lstsq(design_matrix[:36], revenue)[0]
        rmse = np.sqrt(np.mean((predictions[:36] - revenue) ** 2))
        for month, forecast in enumerate(predictions[36:], 1):
            expected[product, date(2025, month, 1)] = pytest.approx(
                (forecast, rmse), rel=1e-10, abs=1e-6
            )
    assert {
        row[:2]: row[2:] for row in forecast_product_revenue(spark, folder).collect()
    } == expected


def test_behavior_clusters_have_lower_inertia_than_single_feature_quintiles(
    observed, medium_sources
):
    accounts = sorted(cluster_account_behavior(observed, medium_sources).collect())
    expected_rfm = query_duckdb(
        medium_sources,
        f"""SELECT account_id, (SELECT max(ordered_at)::DATE FROM order_headers) - max(ordered_at)::DATE,
            count(DISTINCT order_id), coalesce(sum(amount), 0)
        FROM {HEADERS_SQL} LEFT JOIN {LINES_SQL} USING (order_id) WHERE account_id IS NOT NULL GROUP BY account_id""",
    )
    assert_same_rows([row[:4] for row in accounts], expected_rfm)

    features = np.log1p(
        np.maximum(np.array([row[1:4] for row in accounts], dtype=float), 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = np.array([row.cluster_id for row in accounts])

    def compute_centroids(labels):
        return np.array([features[labels == label].mean(axis=0) for label in range(5)])

    def compute_inertia(labels):
        return ((features - compute_centroids(labels)[labels]) ** 2).sum()

    quintiles = [
        feature.argsort(kind="stable").argsort() * 5 // len(features)
        for feature in features.T
    ]
    nearest_centroids = (
        ((features[:, None] - compute_centroids(clusters)) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert set(clusters) == set(range(5))
    assert np.mean(nearest_centroids == clusters) >= 0.95
    assert compute_inertia(clusters) <= min(map(compute_inertia, quintiles))
    assert list(compute_centroids(clusters)[:, -1]) == sorted(
        compute_centroids(clusters)[:, -1]
    )


def test_late_delivery_model_beats_base_rate_on_brier_score(observed, medium_sources):
    orders = query_duckdb(
        medium_sources,
        f"""SELECT order_id, delivered_at::DATE > due_date, ordered_at >= '2024-01-01'
        FROM {HEADERS_SQL} LEFT JOIN {DELIVERIES_SQL} USING (order_id)""",
    )
    scored = predict_late_delivery(observed, medium_sources).collect()
    assert_same_rows(
        [row[:2] for row in scored], [order[:2] for order in orders if order[2]]
    )
    assert all(0 <= row.late_probability <= 1 for row in scored)

    base_rate = np.mean(
        [
            was_late
            for _, was_late, is_held_out in orders
            if was_late is not None and not is_held_out
        ]
    )
    labels, probabilities = np.array(
        [row[1:] for row in scored if row.was_late is not None], dtype=float
    ).T
    assert np.mean((probabilities - labels) ** 2) <= 0.9 * np.mean(
        (base_rate - labels) ** 2
    )
