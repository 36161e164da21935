"""Tests for combining the reporting channels. The payloads are synthetic."""

import json
from collections import defaultdict

from tallymill.plans.metrics.channels import combine_reporting_channels
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.tables import FAULTS, ORDERS, VISITS, message, on, reading


def test_fallback_channels_fill_missing_days_without_double_counting(spark, tables):
    def make_json_payload(time, value):
        point = {"metric": "visits", "value": value}
        return json.dumps({"site": "1", "at": f"2024-{time}:00:00Z", "points": [point]})

    json_points = [
        ("01-01T08", 8),
        ("01-02T08", 1),
        ("01-02T08", 2),
        ("01-02T09", 4),
        ("01-02T09", "?"),
    ]
    csv_payload = (
        "site,day,visits,heat\n1,2024-01-02,9,9\n1,2024-01-03,5,\n1,2024-01-03,3,"
    )
    messages = [
        message(message_id, "json", make_json_payload(*point))
        for message_id, point in enumerate(json_points)
    ]
    input_dir = tables(
        readings=[reading(1, VISITS, "01-01", 10), reading(1, VISITS, "01-02", -999)],
        feed_messages=[
            *messages,
            *[message(9, "csv", csv_payload)] * 2,
            message(10, "csv", None),
        ],
    )
    assert_same_rows(
        combine_reporting_channels(spark, input_dir),
        [
            (1, VISITS, on("01-01"), "readings", 10, 2),
            (1, VISITS, on("01-02"), "json", 6, 3),
            (1, VISITS, on("01-03"), "csv", 3, 0),
        ],
    )


def test_combined_channels_match_brute_force_reference(spark, awkward_dir):
    # All messages in the edge-case dataset have the same arrival time, so the id determines order.
    json_rows = sorted(run_reference_sql("ingest_json_feed", awkward_dir))
    csv_rows = sorted(run_reference_sql("ingest_csv_uploads", awkward_dir))
    latest_values = {}
    for site, metric, time, *_, value, _ in run_reference_sql(
        "merge_reading_corrections", awkward_dir
    ):
        latest_values["readings", site, metric, time.date(), time] = value
    for *_, site, time, metric, value, status in json_rows:
        if status == "ok":
            latest_values["json", site, metric, time.date(), time] = value
    for *_, site, day, metric, value, status in csv_rows:
        if status == "ok":
            latest_values["csv", site, metric, day, None] = value

    daily_totals = defaultdict(lambda: defaultdict(int))
    for (channel, site, metric, day, _), value in latest_values.items():
        if value is None or (metric == VISITS and not 0 <= value <= 1000):
            continue
        if metric in (VISITS, ORDERS, FAULTS):
            daily_totals[site, metric, day][channel] += value
    assert any(len(channel_totals) == 3 for channel_totals in daily_totals.values())
    assert_same_rows(
        combine_reporting_channels(spark, awkward_dir),
        [
            (
                *key,
                *next(iter(channel_totals.items())),
                max(channel_totals.values()) - min(channel_totals.values()),
            )
            for key, channel_totals in daily_totals.items()
        ],
    )
