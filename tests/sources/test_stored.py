from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.sources import stored
from tallymill.sources.files import Folder
from tallymill.sources.stored import StoredTable, TableSpec
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_at
from tests.support.tables import create_df, on

SPEC = TableSpec("totals", "id int, amount int, day date", partition_by="day")
MONDAY, TUESDAY = on("01-01"), on("01-02")
ROWS = [(1, 10, MONDAY), (2, 20, TUESDAY), (3, 30, None)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SPEC.schema)


@pytest.fixture
def table(spark, output_dir, rows):
    table = SPEC.at(spark, output_dir)
    table.replace(rows(*ROWS))
    return table


def test_table_is_empty_until_written(spark, output_dir):
    assert SPEC.at(spark, output_dir).read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, f"{output_dir}/totals")


def test_table_can_be_opened_by_path(spark, table):
    assert_same_rows(StoredTable.open(spark, table.path).read(), ROWS)


def test_open_table_sees_commits_from_other_writers(spark, table, rows):
    for _ in range(2):
        StoredTable.open(spark, table.path).append(rows((9, 90, MONDAY)))
    assert (table.version(), table.read().count()) == (3, 5)


def test_reader_keeps_its_snapshot_when_table_is_replaced(table, rows):
    snapshot_df = table.read()
    table.replace(rows((9, 90, MONDAY)))
    assert_same_rows(snapshot_df, ROWS)
    assert_same_rows(table.read(), [(9, 90, MONDAY)])


def test_partition_overwrite_clears_partitions_without_new_rows(table, rows):
    table.replace(rows((4, 40, MONDAY)), partitions=[MONDAY, None])
    assert_same_rows(table.read(), [(4, 40, MONDAY), (2, 20, TUESDAY)])


def test_upsert_rewrites_only_affected_partitions(table, rows):
    folders_before = set(table.folders())
    table.upsert(
        rows((1, 5, MONDAY)),
        lambda combined_df: combined_df.groupBy("id", "day").agg(
            F.sum("amount").alias("amount")
        ),
    )
    assert_same_rows(table.read(), [(1, 15, MONDAY), *ROWS[1:]])
    superseded = folders_before - set(table.folders())
    assert [Path(folder).name for folder in superseded] == ["day=2024-01-01"]
    assert set(table.unused_folders()) == superseded


def test_write_with_duplicate_idempotency_key_is_skipped(table, rows):
    for batch_id in (0, 0, 1):
        table.append(rows((7, batch_id, MONDAY)), {"batch": batch_id})
    assert_same_rows(table.read([MONDAY]), [ROWS[0], (7, 0, MONDAY), (7, 1, MONDAY)])


def test_write_that_fails_before_commit_is_never_visible(table, rows):
    with stopped_at(SPEC, version=2):
        table.append(rows((8, 80, MONDAY)))
    assert_same_rows(table.read(), ROWS)
    assert table.unused_folders() == []

    table.append(rows((9, 90, MONDAY)))
    assert_same_rows(table.read(), [*ROWS, (9, 90, MONDAY)])
    assert len(table.unused_folders()) == 1


def test_existing_commit_cannot_be_overwritten(spark, table):
    with pytest.raises(FileExistsError):
        Folder(spark, f"{table.path}/_commits").create_text("00000001.json", "{}")


def test_compaction_limits_folder_count_across_batches(
    spark, output_dir, rows, monkeypatch
):
    monkeypatch.setattr(stored, "GATHERED_VERSIONS", (3, 9))
    table = SPEC.at(spark, output_dir)
    folder_counts = []
    for batch_id in [*range(12), 11]:
        table.append_batch(
            rows((batch_id, 1, MONDAY), (batch_id, 2, None)), {"batch": batch_id}
        )
        folder_counts.append(len(table.folders([MONDAY])))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 2]
    assert_same_rows(
        table.read(),
        [(n, *values) for n in range(12) for values in [(1, MONDAY), (2, None)]],
    )
