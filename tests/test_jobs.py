"""End-to-end tests for the batch jobs."""

import json
from pathlib import Path

import pandas as pd
import pytest

from panelstats.columns import FEATURES, PLAYER_SEASON_KEYS, TARGET, TOTALS_COLUMNS
from panelstats.models import explain
from panelstats.models.evaluation import ACTUAL_COL
from panelstats.operators.consolidate import player_seasons
from panelstats.plans.build import DataFolder, build_dataset, load_or_build
from panelstats.plans.inspection import inspect_download
from panelstats.queries import jobs
from panelstats.sources.store import COMMIT_MARKER
from tests.brute_force import (
    ReferenceRidge,
    to_tuples,
    read_totals_files,
    split_train_test,
)
from tests.support import assert_close, assert_same_rows, collect_sorted, make_totals_df


@pytest.fixture(scope="module")
def delivered_seasons(spark, data_dir):
    records, _ = read_totals_files(data_dir)
    return player_seasons(
        make_totals_df(spark, (dict(zip(TOTALS_COLUMNS, r[1:])) for r in records))
    )


def test_inspect_csv_directory(spark, data_dir, by_sql, tmp_path):
    per_game = pd.read_parquet(f"{data_dir}/player_per_game.parquet").drop(
        columns="row_ord"
    )
    per_game.to_csv(tmp_path / "Player Per Game.csv", index=False, na_rep="NA")
    reports = inspect_download(spark, tmp_path, tmp_path / "reports")
    assert collect_sorted(reports["csv_inventory"].read()) == [
        ("Player Per Game.csv", len(per_game), 32)
    ]
    assert_same_rows(
        reports["raw_summary"].read().drop("csv_files"), by_sql("raw_table_summary")
    )


def test_build_from_packed_download(spark, data_dir, delivered_seasons):
    assert_same_rows(
        jobs.build_dataset_job(spark, data_dir), delivered_seasons, tolerance=0
    )


def test_rebuild_replaces_previous_version(
    spark, download_dir, delivered_seasons, tmp_path
):
    build_dataset(spark, download_dir, tmp_path)
    data = build_dataset(spark, download_dir, tmp_path)
    assert data.seasons_csv.version() == data.summary.version() == "v000002"
    assert_same_rows(data.seasons_csv.read(), delivered_seasons, tolerance=0)
    assert not data.quarantine.read().isEmpty()

    part_files = sorted(Path(data.seasons_csv.folders()[0]).glob("*.csv"))
    written = pd.concat(map(pd.read_csv, part_files), ignore_index=True)
    ordered = written.sort_values(
        ["season", "player", "player_id"], ascending=[False, True, True]
    )
    assert written.equals(ordered)
    (summary,) = (
        json.loads(f.read_text())
        for f in Path(data.summary.folders()[0]).glob("*.json")
    )
    assert summary["processed_rows"] == len(written)
    assert isinstance(summary["validation"]["counting_stat_mismatch_columns"], dict)


def test_table_is_built_only_when_missing_or_uncommitted(spark, data_dir, tmp_path):
    initial_df, was_built = load_or_build(spark, tmp_path, data_dir)
    assert was_built
    loaded_df, was_built = load_or_build(spark, tmp_path, tmp_path / "no raw data here")
    assert not was_built and sorted(loaded_df.inputFiles()) == sorted(
        initial_df.inputFiles()
    )
    (Path(DataFolder(spark, tmp_path).seasons.folders()[0]) / COMMIT_MARKER).unlink()
    rebuilt_df, was_built = load_or_build(spark, tmp_path, data_dir)
    assert was_built
    assert_same_rows(rebuilt_df, initial_df)


def test_batch_scoring_uses_training_statistics(
    spark, data_dir, labelled, delivered_seasons
):
    model = ReferenceRidge(split_train_test(labelled)[0], FEATURES)
    batch = delivered_seasons.toPandas()
    expected = batch[[*PLAYER_SEASON_KEYS, "player", TARGET]].assign(
        predicted=model.predict(batch),
        residual=model.residuals(batch),
        filled=batch[list(FEATURES)].isna().sum(axis=1),
    )
    assert_close(
        jobs.batch_scoring(spark, data_dir).collect(), to_tuples(expected), 1e-7
    )
