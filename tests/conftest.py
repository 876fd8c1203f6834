"""Shared fixtures: one Spark session and a perturbed copy of the smallest sample tables."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelstats.models.catalog import BOOSTING, FOREST, fit_models
from panelstats.queries import inputs
from panelstats.queries.statements import load_statement
from panelstats.session import start_session
from panelstats.sources.scratch import scratch_scope
from tests.brute_force import read_downloaded_files
from tests.support import connect_duckdb, sample_dir

RAW_TABLES = (
    "player_totals",
    "player_per_game",
    "player_season_info",
    "player_advanced",
    "player_shooting",
    "player_career_info",
    "team_abbrev",
    "totals_updates",
    "snapshot_lines",
)
ENSEMBLE_TEST_FILES = {"test_jobs.py", "test_tree_queries.py"}
NON_NULLABLE_COLUMNS = {
    "row_ord",
    "update_id",
    "published_at",
    "received_at",
    "op",
    "file_name",
    "line_no",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Copy the smallest sample with injected nulls, a hot key and rows shuffled across part files."""
    folder = tmp_path_factory.mktemp("tables")
    rng = np.random.default_rng(7)
    for name in RAW_TABLES:
        table = pq.read_table(Path(sample_dir("sf0.001")) / f"{name}.parquet")
        table = _inject_skew(_inject_nulls(table, rng))
        (folder / f"{name}.parquet").mkdir()
        for part_id, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                folder / f"{name}.parquet" / f"part-{part_id}.parquet",
            )
    return str(folder)


@pytest.fixture(scope="session", autouse=True)
def ensembles_grown_meanwhile(request):
    """Train the full ensembles in the background, in a scratch scope shared by all tests.

    Training takes minutes, so it runs concurrently with earlier tests.
    """
    if not ENSEMBLE_TEST_FILES & {item.path.name for item in request.session.items}:
        yield
        return
    spark, data_dir = map(request.getfixturevalue, ("spark", "data_dir"))
    with scratch_scope(), ThreadPoolExecutor(1) as pool:
        split = inputs.split(spark, data_dir)
        pool.submit(copy_context().run, fit_models, split, [FOREST, BOOSTING])
        yield


def _inject_nulls(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    # Duplicate messages must stay identical, so they share the same random draws.
    ids = (
        table["update_id"]
        if "update_id" in table.column_names
        else np.arange(len(table))
    )
    _, draw_indices = np.unique(ids, return_inverse=True)
    for index, name in enumerate(table.column_names):
        if name not in NON_NULLABLE_COLUMNS:
            null_mask = rng.random(len(table))[draw_indices] < 0.02
            table = table.set_column(
                index, name, pc.if_else(null_mask, None, table[name])
            )
    return table


def _inject_skew(table: pa.Table) -> pa.Table:
    """Duplicate one row without nulls until its duplicates make up a third of the table."""
    if "line_no" in table.column_names:
        return table
    duplicates = table.drop_null().take(np.zeros(len(table) // 2, int))
    if "row_ord" in table.column_names:
        ordinals = pc.max(table["row_ord"]).as_py() + 1 + np.arange(len(duplicates))
        duplicates = duplicates.set_column(0, "row_ord", pa.array(ordinals))
    return pa.concat_tables([table, duplicates])


@pytest.fixture(scope="session")
def download_dir(data_dir, tmp_path_factory) -> str:
    """Unpack the packed download into files on disk and return their directory."""
    folder = tmp_path_factory.mktemp("download")
    for name, lines in read_downloaded_files(data_dir).items():
        (folder / name).write_text(
            "".join(f"{text}\n" for _, text in lines), encoding="utf-8"
        )
    return str(folder)


@pytest.fixture(scope="session")
def by_sql(data_dir):
    """Return a function that runs a named SQL statement on the perturbed tables in DuckDB."""
    connection = connect_duckdb(data_dir)
    return lambda name: connection.sql(load_statement(name)).to_arrow_table()


@pytest.fixture(scope="session")
def labelled(by_sql) -> pd.DataFrame:
    """The player-seasons that have a target, with their side of the split."""
    seasons_df = by_sql("player_season_dataset").to_pandas()
    split_df = by_sql("train_test_split").to_pandas()
    return seasons_df.merge(split_df[["season", "player_id", "split"]])


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dir):
    """Yield futures for the queries of the module's selected tests, run concurrently to save time."""
    tests = (item for item in request.session.items if item.module is request.module)
    queries = [
        test.callspec.params["query"] for test in tests if "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        query: pool.submit(copy_context().run, query, spark, data_dir)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query):
    """Return the result of the test's ``parametrize_queries`` query on the perturbed tables."""
    return started_queries[query].result()
