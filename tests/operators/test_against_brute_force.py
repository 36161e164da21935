"""Compare distributed operators with brute-force loops on seeded random rows with a hot key."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallymill.functions.times import DAY, to_micros
from tallymill.operators.asof import as_of_join
from tallymill.operators.components import connected_components
from tallymill.operators.funnel import compute_daily_funnel_attempts
from tallymill.operators.hierarchy import aggregate_subtrees
from tallymill.operators.percentiles import exact_percentiles
from tallymill.operators.ranking import with_rank
from tallymill.operators.running import with_prefix_sums, with_previous_row
from tallymill.operators.runs import find_runs
from tallymill.operators.sessions import SESSION_GAP, sessionize
from tallymill.operators.throttle import throttle
from tests.support.compare import assert_same_rows
from tests.support.settings import LARGE_SCALE_SETTINGS
from tests.support.tables import at, create_df


@pytest.fixture
def random():
    return Random(7)


def make_random_key_times(random, count, num_steps, step=timedelta(minutes=10)):
    """Return sorted (key, time) pairs on a coarse grid, with duplicates. About half have key 0."""
    keys = [random.choice([0, random.randrange(1, 30)]) for _ in range(count)]
    return sorted(
        (key, at("03-09") + step * random.randrange(num_steps)) for key in keys
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups.items()


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_prefix_sums_carry_across_range_partitions(spark, random, use_settings, keys):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (random.choice([None, None, None, 1, 2]), n, random.randint(-9, 9))
        for n in range(300)
    ]
    expected = []
    for _, group in group_by_key(
        (row[0] if keys else None, *row) for row in reversed(rows)
    ):
        expected += [
            (*row, total)
            for row, total in zip(group, accumulate(record[2] for record in group))
        ]
    df = create_df(spark, rows, "key int, n int, amount int")
    result_df = with_prefix_sums(df, keys, [desc("n")], {"total": col("amount")})
    assert_same_rows(result_df, expected)


def test_previous_row_carries_across_time_slices(spark, random, use_settings):
    use_settings(LARGE_SCALE_SETTINGS)
    rows = [
        (*key_time, n)
        for n, key_time in enumerate(make_random_key_times(random, 300, 200))
    ]
    df = create_df(spark, rows, "key int, time timestamp_ntz, n int")
    assert_same_rows(
        with_previous_row(df, ["key"], ["time", "n"]).select("n", "previous.n"),
        [(n, n - 1 if rows[n - 1][0] == key else None) for key, _, n in rows],
    )


def test_as_of_join(spark, random, use_settings):
    use_settings(LARGE_SCALE_SETTINGS)
    facts = make_random_key_times(random, 300, 200)
    changes = sorted(set(make_random_key_times(random, 60, 200)))
    versions = [(*change, random.choice([None, 1, 2, 3])) for change in changes]

    def get_label_as_of(key, time):
        labels = [
            label
            for version_key, since, label in versions
            if version_key == key and since <= time
        ]
        return labels[-1] if labels else None

    joined_df = as_of_join(
        create_df(spark, facts, "key int, time timestamp_ntz"),
        create_df(spark, versions, "key int, since timestamp_ntz, label int"),
        ["key"],
        "time",
        "since",
    )
    assert_same_rows(joined_df, [(*fact, get_label_as_of(*fact)) for fact in facts])


@pytest.mark.parametrize(
    "minutes_apart, min_points", [(1, 1), (1, 4), (10, 4), (10, 9), (90, 2)]
)
def test_find_runs(spark, random, use_settings, minutes_apart, min_points):
    use_settings(LARGE_SCALE_SETTINGS)
    points = [
        (key, time, random.choice(["on"] * 9 + ["off", None]), random.randrange(9))
        for key, time in sorted(
            set(
                make_random_key_times(
                    random, 600, 250, timedelta(minutes=minutes_apart)
                )
            )
        )
    ]
    expected = []
    for key, series in group_by_key(points):
        runs = [list(run) for _, run in groupby(series, key=lambda point: point[1])]
        for run, next_run in zip(runs, [*runs[1:], None]):
            times, states, values = zip(*run)
            if states[0] and len(run) >= min_points:
                run_timestamps = (
                    times[0],
                    times[min_points - 1],
                    next_run and next_run[0][0],
                )
                expected.append(
                    (key, states[0], *run_timestamps, len(run), sum(values))
                )

    df = create_df(
        spark, points, "key int, time timestamp_ntz, state string, value int"
    )
    runs = find_runs(df, ["key"], "time", "state", {"value": F.sum}, min_points)
    assert_same_rows(runs, expected)


def test_sessionize_in_one_batch_and_incrementally(spark, random):
    events = [
        (*key_time, 1, random.random() < 0.5)
        for key_time in make_random_key_times(random, 400, 300)
    ]
    expected = []
    for key, time, *_ in events:
        if expected and expected[-1][0] == key and time - expected[-1][2] < SESSION_GAP:
            expected[-1][2:] = time, expected[-1][3] + 1
        else:
            expected.append([key, time, time, 1])

    df = create_df(
        spark, events, "key int, time timestamp_ntz, events int, early boolean"
    )
    args = (["key"], "time", {"events": F.sum})
    assert_same_rows(sessionize(df, *args), expected)
    early_sessions_df = sessionize(df.filter("early"), *args)
    assert_same_rows(
        sessionize(df.filter("!early"), *args, earlier_sessions=early_sessions_df),
        expected,
    )


def test_four_step_funnel(spark, random):
    events = [
        (*pair, random.randrange(4))
        for pair in make_random_key_times(random, 4000, 600, timedelta(minutes=7))
    ]
    time_limit = timedelta(hours=7)
    expected = []
    for user, user_events in group_by_key(events):
        starts = {
            time.date(): time for time, step in reversed(user_events) if step == 0
        }
        for day, start in starts.items():
            path = [start]
            while next_step_times := [
                time
                for time, step in user_events
                if step == len(path) and time > path[-1]
            ]:
                path.append(next_step_times[0])
            expected.append(
                (
                    user,
                    day,
                    [to_micros(ts - start) for ts in path if ts - start <= time_limit],
                )
            )

    df = create_df(spark, events, "user_id int, occurred_at timestamp_ntz, step int")
    assert_same_rows(compute_daily_funnel_attempts(df, 4, time_limit), expected)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(
    spark, random, use_settings, accuracy
):
    use_settings(LARGE_SCALE_SETTINGS)
    groups = {
        None: [Decimal(random.randrange(-(10**6), 10**6)) / 1000 for _ in range(3000)],
        "tied": [Decimal(random.choice([0, 0, 0, 1])) for _ in range(500)],
        "beyond doubles": [
            9 * 10**14 + Decimal(random.randrange(999)) / 1000 for _ in range(700)
        ],
        "single": [Decimal(5)],
    }
    percents = [1, 50, 90, 100]
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[-(-len(values) * percent // 100) - 1]
                for percent in percents
            ),
        )
        for key, values in groups.items()
    ]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, rows, "key string, value decimal(18,3)").repartition(7)
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", percents, accuracy), expected
    )


@pytest.mark.parametrize("bands", [1, 17])
def test_rank_handles_ties_that_span_bands(spark, random, bands):
    rows = [
        (n % 3 // 2, random.choice([20, random.randrange(40)]), n) for n in range(300)
    ]
    expected = []
    for key, score, member in rows:
        scores = [other_score for other_key, other_score, _ in rows if other_key == key]
        rank = 1 + sum(other_score < score for other_score in scores)
        expected.append((key, score, member, rank, len(scores), sum(scores)))

    df = create_df(spark, rows, "key int, score int, member int")
    assert_same_rows(
        with_rank(df, ["key"], "score", "member", "score", bands), expected
    )


def test_aggregate_subtrees_on_long_chain_large_cycle_and_random_graph(spark, random):
    parents = {node: node - 1 for node in range(40)}
    parents |= {100 + node: 100 + (node + 1) % 21 for node in range(21)}
    parents |= {
        node: random.choice([None, node, 105, *range(50, 99)]) for node in range(50, 99)
    }
    values = [(node, node % 2, node + 1) for node in [*parents, 999] if node % 7]
    totals = defaultdict(int)
    for node, group, value in values:
        visited = set()
        while node in parents and node not in visited:
            visited.add(node)
            totals[node, group] += value
            node = parents[node]

    result_df = aggregate_subtrees(
        create_df(spark, parents.items(), "node bigint, parent bigint"),
        create_df(spark, values, "node bigint, group int, value bigint"),
        ["group"],
        {"value": F.sum},
    )
    assert_same_rows(result_df, [(*key, total) for key, total in totals.items()])


@pytest.mark.parametrize("events_per_period", [4, 1000])
def test_throttle(spark, random, events_per_period):
    events = [
        (*pair, number)
        for number, pair in enumerate(make_random_key_times(random, 400, 120, DAY / 24))
    ]
    events += random.choices(events, k=50)
    last_emitted, expected = {}, []
    for key, time, number in sorted(events):
        if key not in last_emitted or time >= last_emitted[key] + DAY:
            last_emitted[key] = time
            expected.append((key, time, number))

    throttled_df = throttle(
        create_df(spark, events, "key int, time timestamp_ntz, number int"),
        ["key"],
        ["time", "number"],
        DAY,
        events_per_period,
    )
    assert_same_rows(throttled_df, expected)


def test_connected_components_on_chain_star_null_and_duplicate_edges(spark):
    chain_nodes = Random(1).sample(range(100), 100)
    star_edges = [(300, leaf) for leaf in range(200, 400)]
    degenerate_edges = [(500, None), (None, None), (601, 600), (600, 601)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges,
        *degenerate_edges,
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a bigint, b bigint")),
        [
            *((n, 0) for n in range(1, 100)),
            *((n, 200) for n in range(201, 400)),
            (601, 600),
        ],
    )
