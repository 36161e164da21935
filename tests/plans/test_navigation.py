"""Tests for frequent event paths and PageRank against Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from tallymill.operators import subsequences
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING, SLICE_SETTING
from tallymill.plans.usage.navigation import (
    EVENT_NAMES_BY_SYMBOL,
    frequent_event_paths,
    page_flow_importance,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import at, usage_event
from tests.support.work import work_done

SESSION_GAP = timedelta(minutes=30)


def load_event_timelines(input_dir, key_cols, value_expr):
    """Yield each key with the time-ordered (timestamp, value) pairs of its deduplicated events."""
    rows = run_sql(
        f"SELECT DISTINCT {key_cols}, occurred_at, event_id, {value_expr} FROM usage_events ORDER BY ALL",
        input_dir,
    )
    for key, events in groupby(
        (row for row in rows if None not in row), lambda row: row[:-3]
    ):
        yield key, [(row[-3], row[-1]) for row in events]


def brute_force_frequent_paths(input_dir, min_sessions):
    sessions = []
    for user, events in load_event_timelines(
        input_dir, "user_id", "lower(trim(event_name, ' '))"
    ):
        prev_time = None
        for time, name in (
            event for event in events if event[1] in EVENT_NAMES_BY_SYMBOL.values()
        ):
            if prev_time is None or time - prev_time >= SESSION_GAP:
                sessions.append((user, []))
            sessions[-1][1].append(name)
            prev_time = time

    def contains_subsequence(names, path):
        remaining = iter(names)
        return all(name in remaining for name in path)

    stack = [((), sessions)]
    while stack:
        prefix, prefix_sessions = stack.pop()
        for path in ((*prefix, name) for name in EVENT_NAMES_BY_SYMBOL.values()):
            matches = [
                session
                for session in prefix_sessions
                if contains_subsequence(session[1], path)
            ]
            if len(matches) >= max(min_sessions, len(sessions) / 100):
                stack.append((path, matches))
                user_count = len({user for user, _ in matches})
                yield ">".join(path), len(path), len(matches), user_count, len(
                    matches
                ) / len(prefix_sessions)


def solve_exact_pagerank(input_dir):
    pages = defaultdict(set)
    transitions = defaultdict(Counter)
    for (site, _), events in load_event_timelines(
        input_dir, "site_id, user_id", "page_path"
    ):
        pages[site].update(page for _, page in events)
        for (source_time, source), (target_time, target) in pairwise(events):
            transitions[site][source, target] += (
                source != target and target_time - source_time < SESSION_GAP
            )
    for site, paths in pages.items():
        counts = np.array(
            [
                [transitions[site][source, target] for target in paths]
                for source in paths
            ]
        )
        out_degree = counts.sum(axis=1, keepdims=True)
        num_pages = len(paths)
        transition_matrix = (
            0.85 * np.where(out_degree, counts / out_degree.clip(1), 1 / num_pages)
            + 0.15 / num_pages
        )
        ranks = np.linalg.solve(
            np.eye(num_pages) - transition_matrix.T + 1, np.ones(num_pages)
        )
        yield from zip(
            [site] * num_pages, paths, counts.sum(axis=0), out_degree.ravel(), ranks
        )


def assert_matches_exact_pagerank(spark, input_dir):
    actual = {
        row[:-1]: row[-1] for row in page_flow_importance(spark, input_dir).collect()
    }
    expected = {row[:-1]: row[-1] for row in solve_exact_pagerank(input_dir)}
    assert actual == pytest.approx(expected, rel=1e-4)


def make_navigation_events(seed):
    """Generate events for one bot with a single long session and for regular users.

    The data includes tied timestamps, duplicate events and gaps of exactly 30 minutes.
    """
    rng, events = Random(seed), []
    for user, (count, gap_minutes) in enumerate(
        [(300, [0, 7, 29]), *[(12, [0, 1, 29, 30])] * 39]
    ):
        time = at("03-09 20:00")
        for _ in range(count):
            time += timedelta(minutes=rng.choice(gap_minutes))
            name = rng.choice(
                [*["view"] * 6, " View", "search", "CART", "error", "ping", None]
            )
            site = rng.choice([1, 1, 1, 2, 3, None])
            subpage = f"/{rng.randrange(40 if site == 1 else 2)}"
            page = rng.choice(["/", "/", "", None, subpage])
            events.append(usage_event(user, name, time, site_id=site, page_path=page))
    return (
        events
        + events[::9]
        + [usage_event(None, "view", "01-01", site_id=4, page_path="/")]
    )


def test_frequent_paths_match_brute_force_on_sample_data(spark, sample_dir):
    assert_same_rows(
        frequent_event_paths(spark, sample_dir),
        brute_force_frequent_paths(sample_dir, 20),
    )


def test_paths_span_chunk_and_time_slice_boundaries(
    spark, tables, monkeypatch, use_settings
):
    monkeypatch.setattr(subsequences, "CHUNK_SYMBOLS", 3)
    use_settings({HOT_KEY_ROWS_SETTING: "10", SLICE_SETTING: "600"})
    input_dir = tables(usage_events=make_navigation_events(1))
    expected = list(brute_force_frequent_paths(input_dir, 6))
    assert max(length for _, length, *_ in expected) > 3
    assert_same_rows(frequent_event_paths(spark, input_dir, min_sessions=6), expected)


def test_path_can_span_entire_session(spark, tables):
    events = [
        usage_event(user, "view", "01-01") for user in range(20) for _ in range(50)
    ]
    assert_same_rows(
        frequent_event_paths(spark, tables(usage_events=events)),
        [(">".join(["view"] * length), length, 20, 20, 1.0) for length in range(1, 51)],
    )


def test_user_count_does_not_shuffle_every_user_path_pair(spark, tables):
    names = [*EVENT_NAMES_BY_SYMBOL.values()] * 2
    visits = [
        *((user, "01-01") for user in range(200)),
        *((user, "01-02") for user in range(9)),
    ]
    events = [usage_event(user, name, day) for user, day in visits for name in names]
    with work_done(spark) as stats:
        paths = frequent_event_paths(spark, tables(usage_events=events)).collect()
    assert {(row.session_count, row.user_count) for row in paths} == {(209, 200)}
    assert len(paths) > 900 and stats.shuffled_rows < 200 * len(paths) * 0.75


def test_page_importance_matches_exact_pagerank_on_sample_data(spark, sample_dir):
    assert_matches_exact_pagerank(spark, sample_dir)


def test_page_importance_matches_exact_pagerank_for_skewed_site(
    spark, tables, use_settings
):
    use_settings({HOT_KEY_ROWS_SETTING: "12", SLICE_SETTING: "600"})
    isolated_page_event = usage_event(1, "view", "01-01", site_id=5, page_path="/")
    assert_matches_exact_pagerank(
        spark, tables(usage_events=[*make_navigation_events(2), isolated_page_event])
    )
