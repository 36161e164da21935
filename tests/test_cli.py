from pathlib import Path

import pytest

from tallymill.catalog import QUERIES
from tallymill.cli import main
from tallymill.sources.stored import StoredTable
from tests.support.tables import VISITS, reading, target


@pytest.fixture
def input_dir(tables):
    return tables(
        readings=[
            reading(site_id, VISITS, "01-05", site_id * 111) for site_id in (1, 2, 3)
        ],
        metric_targets=[target(1, VISITS, month, 1) for month in ("01-01", "02-01")],
    )


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_help_lists_and_documents_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "--help")
    run_help = capsys.readouterr().out
    for name, query in QUERIES.items():
        assert name in run_help
        with pytest.raises(SystemExit):
            run("run", name, "--help")
        query_help = capsys.readouterr().out
        assert query.__doc__.splitlines()[0] in query_help
        assert all(f"`{option}`" in query_help for option in query.__kwdefaults__ or ())


def test_run_prints_report_or_writes_it_to_output(run, input_dir, output_dir):
    command = ["run", "rank_sites", "--input", input_dir, "--top", 1]
    stdout = run(*command)
    assert "333.000" in stdout and "222.000" not in stdout
    run(*command, "--output", output_dir)
    assert "333.000" in run("show", f"{output_dir}/rank_sites")


def test_job_accepts_options_and_folders_lists_its_partitions(
    run, input_dir, output_dir
):
    io_args = ["--input", input_dir, "--output", output_dir]
    assert "met_count" in run(
        "run", "publish_monthly_scorecard", *io_args, "--month", "2024-01-31"
    )
    (partition_dir,) = run("folders", f"{output_dir}/scorecard").splitlines()
    assert partition_dir.endswith("metric_month=2024-01-01")
    assert run("folders", f"{output_dir}/scorecard", "--unused") == ""


def test_follow_once_processes_available_files(
    spark, run, input_dir, output_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "first.parquet").write_bytes(
        Path(input_dir, "readings.parquet").read_bytes()
    )
    io_args = ["--inbox", inbox, "--input", input_dir, "--output", output_dir]
    assert "is_stale" in run("follow", "latest_values", *io_args, "--once")
    assert StoredTable.open(spark, f"{output_dir}/latest_values").read().count() == 3


@pytest.mark.parametrize("command", [["show"], ["run", "active_users", "--input"]])
def test_missing_table_exits_with_error_message(run, output_dir, capsys, command):
    with pytest.raises(SystemExit, match="1"):
        run(*command, output_dir)
    assert capsys.readouterr().err.startswith("error: ")
