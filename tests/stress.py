"""Stress test for data skew: check that tasks stay balanced when one key holds a third of the rows.

    python -m tests.stress make FOLDER [--copies 4]
    python -m tests.stress run [--no-broadcast] [--verify] FOLDER [query ...]

`make` writes tables with three equal parts: copies of the sample rows with offset IDs, one hot key
(a series, user, site, order or customer), and exact duplicates of a single row. The site hierarchy
contains a wide star, a long chain and one large cycle. `run` uses Spark's event log to report each
query's duration and the maximum shuffle records read by a single task; `--verify` also compares
the result with the query's reference SQL.
"""

import argparse
import json
import os
import tempfile
import time
from collections import defaultdict
from pathlib import Path

from tallymill.catalog import QUERIES
from tallymill.session import build_session
from tests.support.compare import SQL_FILES, assert_matches_sql, connect_duckdb

UNSCALED_TABLES = (
    "metric_defs",
    "metric_terms",
    "alert_rules",
    "nation",
    "region",
    "supplier",
)
ID_OFFSET = 10**12
HOT_SITE = 5_000_000_000
HOT_TIMESTAMP_SQL = (
    "TIMESTAMP '2023-12-01' + to_microseconds((hash(n) % 7862400000000)::BIGINT)"
)

OFFSET_COLUMNS_BY_TABLE = {
    "readings": ["reading_id", "site_id"],
    "usage_events": ["event_id", "user_id", "site_id"],
    "site_changes": ["change_id", "site_id"],
    "feed_messages": ["message_id"],
    "events": ["event_id", "user_id"],
    "lineitem": ["l_orderkey"],
    "orders": ["o_orderkey", "o_custkey"],
    "customer": ["c_custkey"],
    "sites": ["site_id", "parent_site_id"],
    "metric_targets": ["target_id", "site_id"],
}
HOT_KEY_SQL_BY_TABLE = {
    "readings": f"""-n AS reading_id, {HOT_SITE} AS site_id, {HOT_TIMESTAMP_SQL} AS observed_at,
        (101 + [0, 2, 3][1 + n % 3])::BIGINT AS metric_id,
        {HOT_TIMESTAMP_SQL} + INTERVAL 1 MINUTE AS received_at,
        (hash(-n) % 2000000 / 1000)::DECIMAL(18, 3) AS metric_value""",
    "usage_events": f"""-n AS event_id, 7::BIGINT AS user_id, {HOT_SITE} AS site_id,
        {HOT_TIMESTAMP_SQL} AS occurred_at, {HOT_TIMESTAMP_SQL} + INTERVAL 1 MINUTE AS received_at""",
    "site_changes": f"-n AS change_id, {HOT_SITE} AS site_id, {HOT_TIMESTAMP_SQL} AS changed_at",
    "events": f"7::BIGINT AS user_id, {HOT_TIMESTAMP_SQL} AS ts",
    "lineitem": "7::BIGINT AS l_orderkey",
    "orders": "-n AS o_orderkey, 7::BIGINT AS o_custkey",
}
LOG_TABLES = ("readings", "usage_events", "site_changes", "feed_messages", "events")
PATHOLOGICAL_HIERARCHY_SQL = """
    SELECT * EXCLUDE (shape) REPLACE (
        CASE shape
            WHEN 0 THEN min(site_id) OVER ()
            WHEN 1 THEN lag(site_id) OVER alike
            ELSE coalesce(lead(site_id) OVER alike, min(site_id) OVER alike)
        END AS parent_site_id)
    FROM (SELECT *, site_id % 3 AS shape FROM grown)
    WINDOW alike AS (PARTITION BY shape ORDER BY site_id)
"""


def generate_stress_data(source_dir: str, target_dir: str, copies: int) -> None:
    Path(target_dir).mkdir(parents=True)
    connection = connect_duckdb(source_dir)
    for table in (*UNSCALED_TABLES, *OFFSET_COLUMNS_BY_TABLE):
        query = (
            f"FROM {table}"
            if table in UNSCALED_TABLES
            else _build_stress_query(table, copies)
        )
        connection.execute(
            f"COPY ({query}) TO '{target_dir}/{table}.parquet' (ROW_GROUP_SIZE 100000)"
        )


def _build_stress_query(table: str, copies: int) -> str:
    offset_exprs = ", ".join(
        f"{name} + k * {ID_OFFSET} AS {name}" for name in OFFSET_COLUMNS_BY_TABLE[table]
    )
    scaled_sql = f"SELECT * EXCLUDE (k) REPLACE ({offset_exprs}) FROM {table}, range({copies}) AS r(k)"
    subqueries = [PATHOLOGICAL_HIERARCHY_SQL if table == "sites" else "FROM grown"]
    if table in HOT_KEY_SQL_BY_TABLE:
        numbered_sql = "SELECT *, row_number() OVER () AS n FROM grown"
        subqueries.append(
            f"SELECT * EXCLUDE (n) REPLACE ({HOT_KEY_SQL_BY_TABLE[table]}) FROM ({numbered_sql})"
        )
    if table in LOG_TABLES:
        subqueries.append(
            f"SELECT one.* FROM (FROM {table} LIMIT 1 OFFSET 50) AS one, grown"
        )
    return f"WITH grown AS ({scaled_sql}) " + " UNION ALL ".join(
        f"({subquery})" for subquery in subqueries
    )


def run(input_dir: str, query_names: list[str], broadcast: bool, verify: bool) -> None:
    scratch_dir = Path(tempfile.mkdtemp(prefix="run-"))
    (scratch_dir / "events").mkdir()
    settings = {
        "spark.driver.memory": "16g",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(scratch_dir / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
        # Without these, AQE would mask skew by coalescing and splitting partitions.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
        "spark.sql.autoBroadcastJoinThreshold": "10m" if broadcast else "8k",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[8]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    query_timings = {}
    for name in query_names:
        start_time = time.time()
        result = QUERIES[name](spark, input_dir)
        result.write.format("noop").mode("append").save()
        query_timings[name] = (start_time, time.time())
        if verify and name in SQL_FILES:
            assert_matches_sql(result, QUERIES[name], input_dir)
    spark.stop()
    _report_stage_stats(next((scratch_dir / "events").glob("local-*")), query_timings)


def _report_stage_stats(
    event_log: Path, query_timings: dict[str, tuple[float, float]]
) -> None:
    tasks = []
    with event_log.open() as lines:
        for event in (
            json.loads(line) for line in lines if '"SparkListenerTaskEnd"' in line
        ):
            if metrics := event.get("Task Metrics"):
                records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
                tasks.append(
                    (
                        event["Task Info"]["Launch Time"] / 1000,
                        event["Stage ID"],
                        records_read,
                    )
                )

    print(
        f"{'query':32}{'seconds':>8}{'shuffled':>12}{'largest task':>14}{'of its stage':>14}"
    )
    for name, (start_time, end_time) in query_timings.items():
        reads_by_stage = defaultdict(list)
        for launch_time, stage_id, records_read in tasks:
            if start_time <= launch_time <= end_time:
                reads_by_stage[stage_id].append(records_read)
        worst_stage = max(reads_by_stage.values(), key=max)
        total_records = sum(map(sum, reads_by_stage.values()))
        max_task_share = max(worst_stage) / max(sum(worst_stage), 1)
        print(
            f"{name:32}{end_time - start_time:8.1f}{total_records:12,}{max(worst_stage):14,}{max_task_share:14.0%}"
        )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    make_parser = subparsers.add_parser("make")
    make_parser.add_argument("target")
    make_parser.add_argument("--copies", type=int, default=4)
    run_parser = subparsers.add_parser("run")
    run_parser.add_argument(
        "--no-broadcast", action="store_true", help="broadcast catalogues only"
    )
    run_parser.add_argument("--verify", action="store_true")
    run_parser.add_argument("tables")
    run_parser.add_argument("names", nargs="*")
    args = parser.parse_args()
    if args.command == "make":
        generate_stress_data(
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), args.target, args.copies
        )
    else:
        query_names = args.names or list(QUERIES)
        run(args.tables, query_names, not args.no_broadcast, args.verify)


if __name__ == "__main__":
    main()
