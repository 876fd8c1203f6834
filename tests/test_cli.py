"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from panelstats.cli import main
from panelstats.plans.build import DataFolder


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_inspect_stream_and_query(run, data_dir, tmp_path):
    assert "multi_team_labels" in run(
        "inspect", "--raw", data_dir, "--reports", tmp_path
    )
    inbox = f"{data_dir}/player_totals.parquet"
    run("stream", "player-seasons", "--inbox", inbox, "--output", tmp_path)
    assert "2026" in run("search", ".", "--data", tmp_path, "--rows", 500)
    assert "not a regular expression" in run(
        "search", "(", "--data", tmp_path, status=1
    )
    output_args = ("--output", tmp_path / "highlights", "--format", "csv")
    assert "highest_scoring" in run(
        "query", "season_highlights", "--tables", data_dir, *output_args
    )


def test_build_refresh_and_stream_accept_bucket_size(run, spark, data_dir, tmp_path):
    path_args = ("--raw", data_dir, "--data", tmp_path)
    bucket_args = ("--bucket-mb", 0.008)
    run("build", *path_args, *bucket_args)
    run(
        "refresh",
        *path_args,
        "--updates",
        f"{data_dir}/totals_updates.parquet",
        "--defer",
        *bucket_args,
    )
    inbox = f"{data_dir}/player_totals.parquet"
    run(
        "stream",
        "player-seasons",
        "--inbox",
        inbox,
        "--output",
        tmp_path / "live",
        *bucket_args,
    )
    batch_data = DataFolder(spark, tmp_path)
    stream_data = DataFolder(spark, tmp_path / "live")
    for table in (batch_data.seasons, batch_data.totals.versions, stream_data.seasons):
        assert len({Path(file).parent.name for file in table.read().inputFiles()}) > 8


def test_missing_input_reports_clear_error(run, tmp_path):
    assert "Player Totals" in run(
        "build", "--raw", tmp_path, "--data", tmp_path, status=1
    )
    stderr = run("profile", "--data", tmp_path, "--reports", tmp_path, status=1)
    assert "No complete table" in stderr
    missing_inbox_args = ("--inbox", tmp_path / "absent", "--output", tmp_path)
    assert "no folder to watch" in run(
        "stream", "latest-lines", *missing_inbox_args, status=1
    )
    with pytest.raises(SystemExit):
        run("stream", "scoring", "--inbox", tmp_path, "--output", tmp_path)
