"""Check that reports with no exact expected output meet their quality guarantees."""

from datetime import timedelta

import numpy

from tallymill.plans.series.forecast import forecast_daily_flows
from tallymill.plans.series.profiles import cluster_weekly_profiles
from tallymill.plans.usage.churn import predict_user_churn
from tallymill.plans.usage.service import LATENCY_QUANTILES, approx_latency_percentiles
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import VISITS, at, reading, usage_event

WEEKDAY_AVERAGES_SQL = """
    WITH points AS (
        SELECT site_id, metric_id, observed_at,
            last(metric_value ORDER BY received_at, reading_id) AS amount
        FROM readings JOIN metric_defs USING (metric_id)
        WHERE metric_kind = 'flow' AND site_id IS NOT NULL AND observed_at IS NOT NULL
        GROUP BY ALL
    ), averages AS (
        SELECT site_id, metric_id, isodow(observed_at) AS weekday,
            sum(amount)::DOUBLE / count(DISTINCT observed_at::DATE) AS average
        FROM points WHERE amount >= 0 GROUP BY ALL
    )
    SELECT site_id, metric_id, list(average ORDER BY weekday) FROM averages
    GROUP BY ALL HAVING count(*) = 7 AND sum(average) > 0 ORDER BY ALL
"""
EDGE_CASE_READINGS = [
    reading(1, VISITS, "01-02 12:00", -999),
    reading(1, VISITS, "01-03 12:00", None),
    reading(1, VISITS, None, 50, received="01-04"),
    reading(None, VISITS, "01-05", 50),
]


def make_daily_readings(site_id, values):
    """Return one reading per value on consecutive days starting Monday, 1 January."""
    days = (at("01-01") + timedelta(days=offset) for offset in range(len(values)))
    return [reading(site_id, VISITS, day, value) for day, value in zip(days, values)]


def test_forecasts_beat_training_mean_baseline_on_held_out_days(spark, sample_dir):
    mean_rows = run_sql(
        """SELECT site_id, metric_id, count(DISTINCT observed_at::DATE) AS days, sum(amount) / days
        FROM (
            SELECT site_id, metric_id, observed_at,
                last(metric_value ORDER BY received_at, reading_id)::DOUBLE AS amount
            FROM readings JOIN metric_defs USING (metric_id)
            WHERE metric_kind = 'flow' AND site_id IS NOT NULL AND observed_at < '2024-02-16'
            GROUP BY ALL
        )
        WHERE amount >= 0 GROUP BY site_id, metric_id HAVING days >= 28""",
        sample_dir,
    )
    training_means = {
        (site, metric, days): mean for site, metric, days, mean in mean_rows
    }
    rows = forecast_daily_flows(spark, sample_dir).collect()
    assert len(rows) == 14 * len(training_means)
    assert all(0 <= row.forecast_value < float("inf") for row in rows)

    forecast_error = baseline_error = 0
    for site, metric, _, days, actual, forecast in rows:
        if actual is not None:
            forecast_error += abs(forecast - float(actual))
            baseline_error += abs(training_means[site, metric, days] - float(actual))
    assert forecast_error <= 0.6 * baseline_error


def test_forecasts_ignore_future_data_and_handle_zeros_and_unseen_weekdays(
    spark, tables
):
    weekly_pattern = [10, 10, 10, 10, 10, 2, 0]
    with_outliers = [5000, *(weekly_pattern * 7)[1:46], 777, 777]
    weekdays_only = ([8] * 5 + [None] * 2) * 7
    readings = (
        make_daily_readings(1, with_outliers)
        + make_daily_readings(2, [0] * 40)
        + make_daily_readings(3, weekdays_only)
        + make_daily_readings(4, [1] * 27)
    )
    readings += readings[:9] + EDGE_CASE_READINGS
    result_df = forecast_daily_flows(spark, tables(readings=readings), horizon_days=3)
    assert_same_rows(
        result_df.select("site_id", "actual_value", "forecast_value"),
        [(1, 777, 10), (1, 777, 2), (1, None, 0)]
        + [(2, None, 0)] * 3
        + [(3, 8, 8), (3, None, 8), (3, None, 8)],
    )


def test_clusters_are_compact_and_independent_of_partitioning(
    spark, sample_dir, use_settings
):
    rows = sorted(cluster_weekly_profiles(spark, sample_dir).collect())
    expected = run_sql(WEEKDAY_AVERAGES_SQL, sample_dir)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]

    averages = numpy.array([row[2] for row in expected])
    profiles = averages / averages.sum(axis=1, keepdims=True)
    assignments = numpy.array([row.cluster_no for row in rows])
    centroids = numpy.array(
        [profiles[assignments == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    distances = numpy.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[numpy.arange(len(assignments)), assignments]
    assert numpy.allclose([row.centre_distance for row in rows], assigned_distances)
    assert numpy.allclose(
        [row.weekend_share for row in rows], profiles[:, 5:].sum(axis=1)
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    use_settings(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(cluster_weekly_profiles(spark, sample_dir), rows)


def test_identical_profiles_form_one_cluster(spark, tables):
    readings = (
        make_daily_readings(1, [1] * 7)
        + make_daily_readings(2, [9] * 14)
        + make_daily_readings(3, [0] * 7)
        + make_daily_readings(4, [1] * 6)
    )
    assert_same_rows(
        cluster_weekly_profiles(
            spark, tables(readings=readings + readings[:3] + EDGE_CASE_READINGS)
        ),
        [(1, VISITS, 2 / 7, 0, 0), (2, VISITS, 2 / 7, 0, 0)],
    )


def test_approx_latency_percentiles_are_observed_values_within_rank_tolerance(
    spark, awkward_dir
):
    groups = run_sql(
        """SELECT device.platform, device.app_version, date_trunc('week', occurred_at)::DATE,
            list(latency_ms)
        FROM (SELECT DISTINCT * FROM usage_events)
        WHERE occurred_at IS NOT NULL AND latency_ms >= 0 GROUP BY ALL""",
        awkward_dir,
    )
    rows_by_key = {
        row[:3]: row for row in approx_latency_percentiles(spark, awkward_dir).collect()
    }
    assert len(rows_by_key) == len(groups)
    for *key, values in groups:
        row = rows_by_key[tuple(key)]
        assert row.event_count == len(values)
        for name, quantile in LATENCY_QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.005
            ) * len(values)


def test_churn_predictions_beat_base_rate(spark, sample_dir):
    rows = predict_user_churn(spark, sample_dir).collect()
    expected = run_sql(
        """SELECT user_id, count(DISTINCT day) FILTER (known), max(day) FILTER (known),
            NOT bool_or(day BETWEEN '2024-02-16' AND '2024-02-29')
        FROM (
            SELECT user_id, occurred_at::DATE AS day,
                occurred_at < '2024-02-16' AND received_at < '2024-02-16' AS known
            FROM usage_events WHERE user_id IS NOT NULL
        ) GROUP BY user_id HAVING bool_or(known)""",
        sample_dir,
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    base_rate = sum(row.churned for row in rows) / len(rows)
    brier_score = sum((row.churn_probability - row.churned) ** 2 for row in rows) / len(
        rows
    )
    assert brier_score <= 0.9 * base_rate * (1 - base_rate)


def test_churn_predictions_ignore_events_unavailable_at_cutoff(spark, tables):
    def collect_predictions(events):
        return (
            predict_user_churn(spark, tables(usage_events=events))
            .drop("churned")
            .collect()
        )

    visits = [(1, "01-05"), (2, "01-30"), (2, "02-10"), (3, "02-15")]
    history = [usage_event(user, "view", day) for user, day in visits]
    post_cutoff_events = [
        usage_event(1, "view", "02-10", received="02-16"),
        usage_event(2, "view", "02-16", received="02-15"),
        usage_event(4, "view", "02-20"),
    ]
    assert sorted(collect_predictions(history)) == sorted(
        collect_predictions(history * 2 + post_cutoff_events)
    )
