"""Tests for batch and streaming merges of the update feed, using synthetic messages."""

import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from panelstats.columns import (
    FEATURES,
    FEED_SCHEMA,
    PLAYER_SEASON_KEYS,
    TARGET,
    TOTALS_COLUMNS,
    TOTALS_SCHEMA,
)
from panelstats.operators.consolidate import player_seasons
from panelstats.operators.csv_files import TOTALS_LAYOUT
from panelstats.operators.updates import MERGED_ORDER
from panelstats.plans.build import DataFolder, build_dataset
from panelstats.plans.refresh import refresh_dataset, refresh_seasons
from panelstats.plans.totals import StoredTotals
from panelstats.queries import streams
from panelstats.queries.jobs import incremental_dataset_refresh
from panelstats.sources.folders import Location
from panelstats.sources.keyed import KeyedTable
from panelstats.sources.store import StoredTable
from panelstats.sources.tables import read_table, create_small_df
from panelstats.streaming import feed, jobs
from panelstats.streaming.runner import StreamRun, read_parquet_stream, read_text_stream
from tests.brute_force import (
    ReferenceRidge,
    to_tuples,
    read_totals_files,
    split_train_test,
)
from tests.support import (
    assert_close,
    assert_same_rows,
    make_line_values,
    collect_sorted,
    sample_dir,
    make_totals_df,
)

MIDNIGHT = datetime(2026, 11, 1, tzinfo=UTC)


def make_message(
    update_id: int, hour: float, op: str = "upsert", delay: float = 0, **overrides
) -> tuple:
    published_at = MIDNIGHT + timedelta(hours=hour)
    return (
        update_id,
        published_at,
        published_at + timedelta(seconds=delay),
        op,
        *make_line_values(overrides),
    )


def make_messages_df(spark, *rows):
    return create_small_df(spark, rows, FEED_SCHEMA)


def fail_once_after(monkeypatch, target_class: type, method_name: str) -> None:
    """Patch the method so its next call completes and then raises, simulating a killed job."""
    original = getattr(target_class, method_name)

    def call_then_fail(*args, **kwargs):
        monkeypatch.setattr(target_class, method_name, original)
        original(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(target_class, method_name, call_then_fail)


def test_late_messages_do_not_overwrite_newer_rows_or_undo_deletes(spark, tmp_path):
    totals = StoredTotals(spark, tmp_path)
    player_ids = ("a", "a", "b", "c", None)
    totals.start_from(
        make_totals_df(spark, ({"player_id": player_id} for player_id in player_ids))
    )
    newer_df = make_messages_df(
        spark,
        make_message(11, hour=5, player_id="a", pts=50),
        make_message(12, hour=5, player_id="b", op="delete"),
        make_message(13, hour=5, player_id=None),
    )
    older_df = make_messages_df(
        spark,
        make_message(10, hour=5, player_id="a", pts=40),
        make_message(20, hour=1, player_id="b", pts=10),
        make_message(21, hour=1, player_id="new", pts=7),
    )
    for batch_df in (newer_df, older_df, newer_df):
        totals.merge(batch_df)
    assert collect_sorted(totals.read(), *MERGED_ORDER, "player_id", "pts") == [
        ("snapshot", 4, "c", None),
        ("snapshot", 5, None, None),
        ("update", 11, "a", 50),
        ("update", 21, "new", 7),
    ]
    assert collect_sorted(totals.set_aside(), "update_id") == [(13,)]


def test_refresh_is_resumable_and_idempotent(spark, tmp_path):
    snapshot_df = make_totals_df(
        spark, ({"player_id": player_id, "g": 1, "pts": 2} for player_id in "abcd")
    )
    data = DataFolder(spark, tmp_path)
    totals = StoredTotals(spark, tmp_path)
    data.store_seasons(snapshot_df)
    totals.start_from(snapshot_df)
    batch_df = make_messages_df(
        spark,
        make_message(1, 0, player_id="a", team="BBB", g=1, pts=8),
        make_message(2, 0, player_id="b", op="delete"),
        make_message(3, 0, player_id="c", g=1, pts=2),
        make_message(4, 0, player_id="e", g=2, pts=2),
    )
    totals.merge(batch_df)
    report_columns = (
        "player_id",
        "change",
        f"old_{TARGET}",
        f"new_{TARGET}",
        "new_teams",
    )
    for _ in range(2):
        refresh_seasons(data, batch_df)
    assert collect_sorted(data.changes.read(), *report_columns) == [
        ("a", "changed", 2, 5, "AAA|BBB"),
        ("b", "removed", 2, None, None),
        ("e", "added", None, 1, "AAA"),
    ]
    refresh_seasons(data, batch_df.union(batch_df))
    assert data.changes.read().isEmpty()
    assert_same_rows(data.seasons.read(), player_seasons(totals.read(), MERGED_ORDER))


def test_refreshes_accumulate_until_next_build(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    data = DataFolder(spark, tmp_path)
    snapshot_df = make_totals_df(spark, [{"pts": 1}])
    snapshot_df.write.parquet(str(raw_dir / "player_totals.parquet"))

    def refresh_and_get_points(update: tuple) -> list[tuple]:
        refresh_dataset(spark, raw_dir, tmp_path, make_messages_df(spark, update))
        return collect_sorted(data.seasons.read(), "pts")

    assert refresh_and_get_points(make_message(1, 0, team="BBB", pts=10)) == [(11,)]
    assert refresh_and_get_points(make_message(2, 0, team="CCC", pts=100)) == [(111,)]
    data.store_seasons(snapshot_df)
    assert refresh_and_get_points(make_message(3, 0, team="DDD", pts=1000)) == [(1001,)]


@pytest.mark.parametrize("step", ["report", "table"])
def test_change_report_is_complete_after_failure_and_retry(
    spark, tmp_path, monkeypatch, step
):
    raw_dir = sample_dir("sf0.001")
    updates_df = read_table(spark, raw_dir, "totals_updates")
    target_class, method_name = (
        (StoredTable, "replace") if step == "report" else (KeyedTable, "upsert")
    )
    original = getattr(target_class, method_name)

    def write_with_failure(table, *args, **kwargs):
        if table.location.path.endswith("latest_changes"):
            raise RuntimeError("stopped before the report")
        original(table, *args, **kwargs)
        if table.location.path.endswith("player_season_dataset"):
            raise RuntimeError("stopped after the table")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match=step):
        patch.setattr(target_class, method_name, write_with_failure)
        refresh_dataset(spark, raw_dir, tmp_path, updates_df)
    assert refresh_dataset(spark, raw_dir, tmp_path, updates_df).read().count() == 43


def test_single_message_refresh_reads_one_bucket(spark, tmp_path, monkeypatch):
    snapshot_df = make_totals_df(
        spark, ({"player_id": f"p{n}", "pts": 1} for n in range(100))
    )
    data = DataFolder(spark, tmp_path)
    scanned_buckets = set()
    original_read = KeyedTable.read
    data.store_seasons(snapshot_df)
    data.totals.start_from(snapshot_df)

    def read_and_track_buckets(table, among=None):
        df = original_read(table, among)
        scanned_buckets.update(
            Path(file).parent.name for file in df.inputFiles() if "_bucket=" in file
        )
        return df

    monkeypatch.setattr(KeyedTable, "read", read_and_track_buckets)
    refresh_seasons(
        data, make_messages_df(spark, make_message(1, 0, player_id="p7", pts=5))
    )
    assert len(scanned_buckets) == 1 and collect_sorted(
        data.changes.read(), "player_id", "new_pts"
    ) == [("p7", 5)]
    assert data.seasons.read().count() == 100 and len(scanned_buckets) > 1


@pytest.mark.parametrize("publish", [True, False])
def test_csv_and_summary_reflect_refresh_after_publish_or_resumed_build(
    spark, tmp_path, publish
):
    raw_dir = tmp_path / "raw"
    make_totals_df(spark, [{"pts": 1}]).write.parquet(
        str(raw_dir / "player_totals.parquet")
    )
    data = build_dataset(spark, raw_dir, tmp_path)
    refresh_dataset(
        spark,
        raw_dir,
        tmp_path,
        make_messages_df(spark, make_message(1, 0, season=2027)),
        publish,
    )
    assert data.is_current(data.summary) == data.is_current(data.seasons_csv) == publish
    build_dataset(spark, raw_dir, tmp_path, resume=True)
    assert_same_rows(data.seasons_csv.read(), data.seasons.read())
    summary = data.summary.read().first()
    assert (summary.raw_rows, summary.processed_rows, summary.season_max) == (
        2,
        2,
        2027,
    )


def test_refreshes_table_written_by_stream(spark, tmp_path):
    input_dir = tmp_path / "raw" / "player_totals.parquet"
    make_totals_df(spark, [{"pts": 1}]).write.parquet(str(input_dir))
    job = jobs.player_seasons(Location(spark, tmp_path))
    run = StreamRun(tmp_path / "checkpoint")
    job.start(
        read_parquet_stream(spark, input_dir, TOTALS_SCHEMA), run
    ).awaitTermination()
    refresh_dataset(
        spark,
        input_dir.parent,
        tmp_path,
        make_messages_df(spark, make_message(1, 0, team="B", pts=10)),
    )
    assert collect_sorted(job.read(), "pts", "teams") == [(11, "AAA|B")]


def test_incremental_refresh_changes_match_full_rebuild(spark, data_dir, by_sql):
    rebuilt_table = player_seasons(
        spark.createDataFrame(by_sql("totals_upsert")), MERGED_ORDER
    ).toArrow()
    before, after = (
        {(row["season"], row["player_id"]): row for row in table.to_pylist()}
        for table in (by_sql("player_season_dataset"), rebuilt_table)
    )
    report_columns = ("g", "pts", TARGET, "teams")
    expected = [
        (
            *key,
            "added" if key not in before else "changed" if key in after else "removed",
        )
        + tuple(
            snapshot.get(key, {}).get(column)
            for column in report_columns
            for snapshot in (before, after)
        )
        for key in before | after
        if before.get(key) != after.get(key)
    ]
    assert expected
    assert_close(incremental_dataset_refresh(spark, data_dir).collect(), expected)


def test_daily_activity_groups_by_utc_date_regardless_of_session_time_zone(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    on_time = make_message(1, hour=23.9, delay=86_400)
    late = make_message(2, hour=0, delay=86_400.5)
    activity_df = feed.daily_activity(make_messages_df(spark, on_time, late, late))
    assert collect_sorted(activity_df) == [
        (date(2026, 11, 1), "upsert", 3, 2, 1, 86_400)
    ]


def test_csv_ingest_loads_files_exactly_once_after_failure(
    spark, data_dir, download_dir, tmp_path, monkeypatch
):
    job = jobs.csv_ingest(Location(spark, tmp_path))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_files(files):
        for file in files:
            shutil.copy(file, input_dir)
        stream_df = read_text_stream(spark, input_dir, TOTALS_LAYOUT.pattern)
        job.start(stream_df, StreamRun(tmp_path / "checkpoint")).awaitTermination()

    files = sorted(Path(download_dir).iterdir())
    fail_once_after(monkeypatch, StoredTable, "append")
    with pytest.raises(StreamingQueryException, match="stopped"):
        ingest_files(files[::2])
    ingest_files(files[1::2])
    records, rejected_lines = read_totals_files(data_dir)
    assert_close(job.read().drop("line_no").collect(), records)
    assert StoredTable(spark, tmp_path / "refused_lines").read().count() == len(
        rejected_lines
    )


def test_csv_ingest_control_totals_match_source_files(spark, data_dir):
    records_pdf = pd.DataFrame(
        read_totals_files(data_dir)[0], columns=["file", *TOTALS_COLUMNS]
    )
    expected = [
        (
            file_name,
            len(group),
            sum(group.lg == "NBA"),
            *group.season.agg(["min", "max"]),
            group.pts.sum(),
        )
        for file_name, group in records_pdf.groupby("file")
    ]
    assert_close(streams.stream_csv_ingest(spark, data_dir).collect(), expected)


def make_stream_driver(spark, folder: Path, job: jobs.StreamJob):
    """Return a function that runs the job on a batch of raw rows and returns the stored table."""

    def process_batch(batch_df):
        batch_df.write.mode("append").parquet(str(folder / "inbox"))
        stream_df = read_parquet_stream(spark, folder / "inbox", TOTALS_SCHEMA)
        job.start(stream_df, StreamRun(folder / "checkpoint")).awaitTermination()
        return job.read()

    return process_batch


def test_player_seasons_stream_handles_out_of_order_rows_after_failure(
    spark, tmp_path, monkeypatch
):
    totals_df = make_totals_df(
        spark, [{"team": "2TM", "pts": 99}, {"team": "BBB", "pts": 1}, {"pts": 2}]
    )
    process_batch = make_stream_driver(
        spark, tmp_path, jobs.player_seasons(Location(spark, tmp_path))
    )
    fail_once_after(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(StreamingQueryException, match="stopped"):
        process_batch(totals_df.where("row_ord = 3"))
    assert collect_sorted(
        process_batch(totals_df.where("row_ord = 2")), "team", "pts"
    ) == [("BBB", 3)]
    assert_same_rows(
        process_batch(totals_df.where("row_ord = 1")), player_seasons(totals_df)
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    job = jobs.latest_lines(Location(spark, tmp_path))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    run = StreamRun(
        tmp_path / "checkpoint", interval="200 milliseconds", state_partitions=2
    )
    newer = make_message(1, hour=9, pts=90)
    older = make_message(2, hour=1, pts=10)
    query = job.start(read_parquet_stream(spark, input_dir, FEED_SCHEMA), run)
    try:
        for batch_index, batch in enumerate([[newer], [older, newer]]):
            make_messages_df(spark, *batch).write.parquet(str(tmp_path / "staged"))
            (tmp_path / "staged").rename(input_dir / str(batch_index))
            # The first call may return based on a directory listing that began before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.read(), "update_id", "pts", "versions") == [(1, 90, 2)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_subtotal_mismatch_clears_when_last_detail_row_arrives(spark, tmp_path):
    subtotal = {"team": "2TM", "g": 3, "pts": 30}
    totals_df = make_totals_df(
        spark, [subtotal, subtotal, {"g": 1, "pts": 10}, {"g": 2, "pts": 20}]
    )
    process_batch = make_stream_driver(
        spark, tmp_path, jobs.subtotal_monitor(Location(spark, tmp_path))
    )
    assert collect_sorted(process_batch(totals_df.where("row_ord < 3"))) == [
        (2020, "a", "waiting", 2, 0, 0)
    ]
    assert collect_sorted(process_batch(totals_df.where("row_ord = 3"))) == [
        (2020, "a", "mismatch", 2, 1, 4)
    ]
    assert collect_sorted(process_batch(totals_df.where("row_ord = 4"))) == [
        (2020, "a", "match", 2, 2, 0)
    ]


@pytest.fixture(scope="module")
def ridge(labelled) -> ReferenceRidge:
    return ReferenceRidge(split_train_test(labelled)[0], FEATURES)


@pytest.fixture(scope="module")
def scored(data_dir, ridge) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/totals_updates.parquet").drop_duplicates(
        "update_id"
    )
    pdf = pdf.query("op != 'delete' and lg == 'NBA'").dropna(subset=PLAYER_SEASON_KEYS)
    pdf = pdf.astype({"season": int})
    for column in ("x3p", "x3pa"):
        pdf[column] = pdf[column].mask(pdf[column].isna() & (pdf.season < 1980), 0)
    for column in (*FEATURES, TARGET):
        stat, _, suffix = column.partition("_")
        if suffix:
            divisor = pdf["g" if suffix == "per_game" else f"{stat}a"]
            pdf[column] = pdf[stat] / divisor.where(divisor != 0)
    return pdf.assign(predicted=ridge.predict(pdf), residual=ridge.residuals(pdf))


def test_every_message_is_scored_once(spark, data_dir, scored):
    expected = scored[
        ["update_id", *PLAYER_SEASON_KEYS, "team", TARGET, "predicted", "residual"]
    ]
    assert_close(
        streams.stream_scoring(spark, data_dir).collect(), to_tuples(expected), 1e-7
    )


def test_error_monitor_aggregates_over_seven_day_sliding_windows(
    spark, data_dir, labelled, ridge, scored
):
    residuals = scored.set_index(scored.published_at.dt.floor("D")).residual.dropna()
    windows = pd.concat(residuals.shift(-days, freq="D") for days in range(7)).groupby(
        level=0
    )
    test_mae = ridge.mae(split_train_test(labelled)[1])
    expected = [
        (start.date(), len(r), r.mean(), r.abs().mean(), r.abs().mean() / test_mae)
        for start, r in windows
    ]
    assert_close(
        streams.stream_error_monitor(spark, data_dir).collect(), expected, 1e-7
    )
