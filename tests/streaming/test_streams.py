from datetime import datetime, timedelta
from pathlib import Path
from shutil import copyfile

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.sources import stored
from tallymill.streaming import board
from tallymill.streaming.board import LatestValues, stream_latest_values
from tallymill.streaming.carts import CartOutcomes, stream_abandoned_carts
from tallymill.streaming.notifications import ThresholdAlerts, stream_threshold_alerts
from tallymill.streaming.sessions import UserSessions, stream_sessions
from tallymill.streaming.visitors import HourlyUsers, stream_active_users
from tallymill.streaming.windows import WindowMetrics, stream_window_metrics
from tests.support.compare import (
    assert_close_counts,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)
from tests.support.stops import stopped_at
from tests.support.tables import HEAT, at, on, reading, make_rule, usage_event


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def drop(tables, inbox):
    """Return a function that writes rows of a job's source table to a Parquet file in the inbox."""

    def write_input_file(job, rows):
        staging_dir = Path(tables(**{job.LOG: rows}))
        copyfile(staging_dir / f"{job.LOG}.parquet", f"{inbox}/_incoming")
        Path(inbox, "_incoming").rename(f"{inbox}/{staging_dir.name}.parquet")

    return write_input_file


@pytest.fixture
def feed(drop, inbox):
    """Return a function that runs a job once per batch, restarting from its checkpoint each time."""

    def run_batches(job, *batches):
        for rows in batches:
            drop(job, rows)
            job.run(inbox)
        return job.result()

    return run_batches


def test_deduplicates_events_across_batches(spark, tables, output_dir, feed):
    on_time = usage_event(
        1, " View", "01-01 10:14", received="01-01 11:14", latency_ms=9
    )
    late = usage_event(1, "view", "01-01 10:13:59", received="01-01 11:14")
    next_slide = usage_event(1, "view", "01-01 10:15", received="01-01 11:15")
    job = WindowMetrics(spark, tables(), output_dir)
    assert_same_rows(
        feed(job, [on_time, late], [on_time, late, next_slide]),
        [
            (at("01-01 09:15"), "view", 1, None, 9),
            *(
                (at(f"01-01 {start}"), "view", 2, None, 9)
                for start in ("09:30", "09:45", "10:00")
            ),
            (at("01-01 10:15"), "view", 1, None, None),
        ],
    )
    quarantined_df = job.set_aside.read().select("event_id", "reason")
    assert_same_rows(quarantined_df, [(late["event_id"], "late")])


def make_log_rows(job, *entries):
    """Build rows for the job's source table from (site or user ID, event name, time) tuples."""
    if job.LOG == "readings":
        return [
            reading(site_id, HEAT, time, 99, received=time)
            for site_id, _, time in entries
        ]
    return [usage_event(*entry) for entry in entries]


ALL_JOBS = [
    WindowMetrics,
    UserSessions,
    HourlyUsers,
    CartOutcomes,
    LatestValues,
    ThresholdAlerts,
]
RULES = [make_rule(1, HEAT, "above", 50)]


@pytest.mark.parametrize("job", ALL_JOBS)
def test_second_replay_ingests_rows_added_anywhere_in_the_log(
    spark, tables, output_dir, job
):
    def replay(rows, target_dir=None):
        return job(
            spark, tables(**{job.LOG: rows}, alert_rules=RULES), target_dir
        ).replay(batches=1)

    rows = make_log_rows(job, (1, "cart", "01-07 23:45"), (1, "view", "01-20 12:00"))
    replay(rows, output_dir)
    tied = (2, "cart", "01-20 12:00")
    earlier = (3, "cart", "01-20 11:50")
    rows += [
        rows[0],
        *make_log_rows(job, tied, earlier, (1, "purchase", "01-08 00:05")),
    ]
    assert_same_rows(replay(rows, output_dir), replay(rows))


@pytest.mark.parametrize("job", ALL_JOBS)
def test_out_of_order_backlog_runs_as_multiple_batches_without_data_loss(
    spark, tables, inbox, drop, job
):
    files = [
        make_log_rows(
            job,
            (1, "cart", "01-01 10:10"),
            (1, "view", "01-01 10:50"),
            (2, "view", "01-09"),
        ),
        make_log_rows(job, (1, "purchase", "01-01 10:30"), (3, "cart", "01-01 10:30")),
    ]
    for rows in (files[0], files[1] + files[0][:1]):
        drop(job, rows)
    single_batch_job, multi_batch_job = (
        job(spark, tables(alert_rules=RULES)) for _ in range(2)
    )
    single_batch_job.run(inbox)
    multi_batch_job.run(inbox, max_batch_bytes=1)
    assert (single_batch_job.table.version(), multi_batch_job.table.version()) == (1, 2)
    assert_same_rows(multi_batch_job.result(), single_batch_job.result())


def test_late_breach_that_would_have_suppressed_a_sent_alert_is_quarantined(
    spark, tables, feed
):
    job = ThresholdAlerts(spark, tables(alert_rules=RULES))
    times = ("01-08 10:00", "01-07 10:01", "01-07 10:00", "01-08 11:00")
    sent, overtaken, outside_cooldown, suppressed = make_log_rows(
        job, *((1, None, time) for time in times)
    )
    result = feed(
        job, [sent], [overtaken, overtaken, outside_cooldown, suppressed], [overtaken]
    )
    assert_same_rows(result.select("received_at"), [(at(times[0]),), (at(times[2]),)])
    quarantined_df = job.set_aside.read().select("reading_id", "reason")
    assert_same_rows(quarantined_df, [(overtaken["reading_id"], "overtaken")])


def test_small_batches_do_not_rewrite_latest_values_table(
    spark, tables, feed, monkeypatch
):
    monkeypatch.setattr(board, "MAX_RECENT_FOLDERS", 1)
    job = LatestValues(spark, tables())
    feed(job, [reading(site, HEAT, "01-01", 1) for site in range(100)])
    base_folders = job.table.folders([False])
    for day in (2, 3):
        result = feed(
            job, [reading(site, HEAT, f"01-0{day}", day) for site in range(0, 100, day)]
        )
    assert job.table.folders([False]) == base_folders and len(job.table.folders()) == 2
    assert_same_rows(
        result.groupBy("metric_value").count(), [(1, 33), (2, 33), (3, 34)]
    )

    feed(job, [reading(site, HEAT, "01-04", 4) for site in range(20)])
    assert job.table.read().count() == 100


@pytest.mark.parametrize("job", [UserSessions, HourlyUsers])
def test_events_at_or_before_unix_epoch_are_not_treated_as_late(
    spark, tables, output_dir, feed, job
):
    times = [datetime(1969, 12, 31, 16), datetime(1970, 1, 1)]
    result = feed(
        job(spark, tables(), output_dir),
        [usage_event(1, "view", time) for time in times],
    )
    assert_same_rows(
        result.select(result.colRegex("`.*_start`")), [(time,) for time in times]
    )


def test_live_stream_can_resume_from_replay(spark, tables, output_dir, feed):
    replayed = usage_event(1, "view", "01-01 10:00")
    new = usage_event(1, "view", "01-01 10:01")
    job = WindowMetrics(spark, tables(usage_events=[replayed]), output_dir)
    job.replay(batches=1)
    assert_same_rows(feed(job, [replayed, new]).select("event_count"), [(2,)] * 4)


def test_stream_fails_without_writing_when_table_is_ahead_of_checkpoint(
    spark, tables, output_dir, feed
):
    job = WindowMetrics(spark, tables(), output_dir)
    job.table.append(job.table.read(), {"batch": 5})
    with pytest.raises(
        StreamingQueryException, match="does not belong to this checkpoint"
    ):
        feed(job, [usage_event(1, "view", "01-01")])
    assert job.result().isEmpty()


def test_out_of_order_event_merges_two_open_sessions(spark, tables, output_dir, feed):
    first_batch = [
        usage_event(2, "view", "01-01 01:00"),
        usage_event(1, "view", "01-01 10:00", page_path=None),
        usage_event(1, "view", "01-01 10:50", page_path="/b"),
    ]
    out_of_order_event = usage_event(
        1, "view", "01-01 10:25", received="01-01 11:25", page_path="/a"
    )
    job = UserSessions(spark, tables(), output_dir)
    assert feed(job, first_batch).count() == 3
    assert_same_rows(job.table.read([on("01-01")]).select("user_id"), [(2,)])
    assert_same_rows(
        feed(job, [out_of_order_event]),
        [
            (1, at("01-01 10:00"), at("01-01 10:50"), 3, None, None),
            (2, at("01-01 01:00"), at("01-01 01:00"), 1, None, None),
        ],
    )


def test_alert_cooldown_persists_across_batches_and_weeks(
    spark, tables, output_dir, feed
):
    def make_breach(received, site_id=1):
        return reading(site_id, HEAT, None, 51, received)

    sunday_noon = at("01-07 12:00")
    monday_noon = sunday_noon + timedelta(hours=24)
    first_breach = make_breach(sunday_noon)
    later_breaches = [
        make_breach("01-08 11:59:59"),
        make_breach(monday_noon),
        make_breach("01-08", site_id=2),
    ]
    job = ThresholdAlerts(
        spark, tables(alert_rules=[make_rule(1, HEAT, "above", 50)]), output_dir
    )
    assert_same_rows(
        feed(job, [first_breach], [first_breach], later_breaches).select(
            "site_id", "received_at"
        ),
        [(1, sunday_noon), (1, monday_noon), (2, at("01-08"))],
    )


def test_hourly_window_accepts_events_at_the_lateness_limit(
    spark, tables, output_dir, feed
):
    first_batch = [
        usage_event(1, "view", "01-01 10:00"),
        usage_event(1, "view", "01-01 11:59"),
    ]
    delayed_event = usage_event(2, "view", "01-01 10:59", received="01-01 11:59")
    assert_same_rows(
        feed(
            HourlyUsers(spark, tables(), output_dir),
            first_batch,
            [delayed_event, delayed_event],
        ),
        [(at("01-01 10:00"), None, 2), (at("01-01 11:00"), None, 1)],
    )


def test_running_latest_values_stream_processes_new_files(
    spark, tables, output_dir, inbox, drop
):
    job = LatestValues(spark, tables(), output_dir)
    retraction = reading(1, HEAT, "01-05", None)
    older = reading(1, HEAT, "01-04", 9, received="01-06")
    future_dated = reading(2, HEAT, "09-09", 9, received="01-06")
    batches = [
        [retraction, reading(2, HEAT, "01-03", 2), reading(3, HEAT, "01-02", 3)],
        [older, future_dated],
    ]
    query = job.start(inbox, every="100 milliseconds")
    try:
        for rows in batches:
            drop(job, rows)
            query.processAllAvailable()
    finally:
        query.stop()
    job.run(inbox)
    assert_same_rows(
        job.result().select("site_id", "metric_value", "is_stale"),
        [(1, None, False), (2, 2, False), (3, 3, True)],
    )


@pytest.mark.parametrize(
    "replay, job",
    [
        (stream_window_metrics, WindowMetrics),
        (stream_sessions, UserSessions),
        (stream_abandoned_carts, CartOutcomes),
        (stream_latest_values, LatestValues),
        (stream_threshold_alerts, ThresholdAlerts),
    ],
)
def test_recovers_from_crashes_before_and_after_commit(
    spark, awkward_dir, output_dir, replay, job
):
    with stopped_at(job.OUTPUT, version=1, committed=True):
        replay(spark, awkward_dir, output_dir, batches=3)
    with stopped_at(job.OUTPUT, version=2):
        replay(spark, awkward_dir, output_dir, batches=2)
    assert_matches_sql(
        replay(spark, awkward_dir, output_dir, batches=1), replay, awkward_dir
    )


def test_hourly_user_estimates_are_within_tolerance(spark, awkward_dir):
    exact_counts = run_sql(
        """SELECT date_trunc('hour', occurred_at), device.platform, count(DISTINCT user_id)
        FROM usage_events
        WHERE received_at BETWEEN occurred_at AND occurred_at + INTERVAL 1 HOUR
            AND user_id IS NOT NULL
        GROUP BY ALL""",
        awkward_dir,
    )
    assert_close_counts(
        stream_active_users(spark, awkward_dir, batches=4), exact_counts
    )


def test_stream_compacts_its_lookup_tables(
    spark, tables, output_dir, feed, monkeypatch
):
    monkeypatch.setattr(stored, "GATHERED_VERSIONS", (3,))
    purchases = [usage_event(user, "purchase", "01-01 10:30") for user in (1, 2)]
    cart = usage_event(1, "cart", "01-01 10:00")
    job = CartOutcomes(spark, tables(), output_dir)
    outcomes_df = feed(job, purchases[:1], purchases, [*purchases, cart])
    assert_same_rows(
        outcomes_df.select("purchase_event_id"), [(purchases[0]["event_id"],)]
    )
    for name, count in [("seen", 3), ("purchases", 2)]:
        table = stored.StoredTable.open(spark, f"{job.table.path}_{name}")
        assert len(table.folders()) == 1 and table.read().count() == count
