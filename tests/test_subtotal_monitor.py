"""Tests for which rows the subtotal monitor reads to recompute statuses, using synthetic data."""

from panelstats.columns import TOTALS_SCHEMA
from panelstats.sources.folders import Location
from panelstats.streaming import jobs, subtotals
from panelstats.streaming.runner import StreamRun, read_parquet_stream
from tests.support import collect_sorted, make_totals_df


def test_seasons_without_a_subtotal_are_not_compared(spark, tmp_path, monkeypatch):
    row_counts = []
    original_statuses = subtotals._statuses
    monkeypatch.setattr(
        subtotals,
        "_statuses",
        lambda df: row_counts.append(df.count()) or original_statuses(df),
    )
    other_players = ({"player_id": f"p{n}", "pts": 1} for n in range(40))
    lines_df = make_totals_df(
        spark, [{"team": "2TM", "pts": 3}, {"pts": 1}, {"pts": 2}, *other_players]
    )
    lines_df.write.parquet(str(tmp_path / "inbox"))
    job = jobs.subtotal_monitor(Location(spark, tmp_path))
    stream_df = read_parquet_stream(spark, tmp_path / "inbox", TOTALS_SCHEMA)
    job.start(
        stream_df, StreamRun(tmp_path / "checkpoint", state_partitions=2)
    ).awaitTermination()
    assert collect_sorted(job.read()) == [
        (2020, "a", "match", 1, 2, 0)
    ] and row_counts == [2]
