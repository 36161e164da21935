from collections import defaultdict
from math import inf
from pathlib import Path
from random import Random

import pyarrow.parquet
import pytest
from pyspark.sql.functions import lit

from tallymill.llm.line_dedup import dedup_lines, dedup_new_lines
from tallymill.llm.line_index import LineIndex
from tests.llm.support import EDGE_CASE_ROWS, generate_prose, make_texts_df
from tests.support.compare import assert_same_rows

BOILERPLATE_LINE = "Twenty code points é"


def brute_force_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(
                -inf if doc_id is None else doc_id
            )

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize_line(line)]
        return (
            len(normalize_line(line)) < 20 or len(doc_ids) < 3 or doc_id == max(doc_ids)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def make_random_rows(doc_ids):
    rng = Random(1)
    lines = [
        BOILERPLATE_LINE,
        f"\t{BOILERPLATE_LINE.replace('T', 't')} \r",
        BOILERPLATE_LINE.upper(),
        BOILERPLATE_LINE[1:],
        "",
    ]
    lines += [generate_prose(seed, 8) for seed in range(70)]
    return [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 6)))) for n in doc_ids]


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_matches_brute_force_for_any_batch_count(spark, batches):
    rows = [
        *make_random_rows(range(100, 160)),
        *EDGE_CASE_ROWS,
        (7, generate_prose(6)),
        (None, BOILERPLATE_LINE),
    ]
    rows += [
        (8, f"{BOILERPLATE_LINE}\nx\n" * 20_000),
        (999, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    extra_columns = {
        name: lit("mine")
        for name in ("n_lines", "n_dropped", "line", "key", "positions")
    }
    deduped_df = dedup_lines(
        make_texts_df(spark, rows).withColumns(extra_columns), batches=batches
    )
    assert_same_rows(
        deduped_df,
        [(*row, "mine", "mine", "mine") for row in brute_force_line_dedup(rows)],
    )


def test_persistent_index_accepts_out_of_order_batches_and_compacts(spark, tmp_path):
    rows = make_random_rows(range(50))
    path = str(tmp_path / "line index")
    batches = [rows[start::5] for start in (2, 0, 4, 1, 3)]
    for batch_number, batch in enumerate(batches):
        index = LineIndex(spark, path, runs_per_level=2, buckets=2)
        dedup_new_lines(make_texts_df(spark, batch), index, f"batch {batch_number}")
    assert list(map(len, index.levels)) == [1, 0, 1]
    for file in Path(index.levels[2][0]).glob("*.parquet"):
        hashes = pyarrow.parquet.read_table(file)["line"].to_pylist()
        assert hashes == sorted(set(hashes))

    replayed_df = dedup_new_lines(
        make_texts_df(spark, batches[0]), LineIndex(spark, path), "batch 0"
    )
    assert_same_rows(replayed_df, list(brute_force_line_dedup(rows))[2::5])
    assert (
        "Exchange"
        not in index.repeated_lines()._jdf.queryExecution().executedPlan().toString()
    )
    assert spark.catalog.listTables(pattern="line_run*") == []


def test_known_duplicate_line_from_older_document_is_not_reindexed(spark, output_dir):
    index = LineIndex(spark, output_dir)
    dedup_new_lines(
        make_texts_df(spark, [(n, BOILERPLATE_LINE) for n in (7, 8, 9)]), index, "newer"
    )
    older_df = dedup_new_lines(
        make_texts_df(spark, [(1, f"{BOILERPLATE_LINE}\n{generate_prose(1)}")]),
        index,
        "older",
    )
    assert_same_rows(older_df, [(1, generate_prose(1), 2, 1)])
    assert spark.read.parquet(index.levels[0][1]).count() == 1


def test_empty_input_returns_no_rows(spark, output_dir):
    assert dedup_lines(make_texts_df(spark, [])).collect() == []
    assert LineIndex(spark, output_dir).repeated_lines().collect() == []
