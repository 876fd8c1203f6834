"""Tests that stored tables survive interrupted writes and cleanup removes only scratch folders."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import assert_true, col, isnull, lit

from panelstats.session import run_concurrently
from panelstats.sources import scratch
from panelstats.sources.keyed import KeyedTable
from panelstats.sources.scratch import ScratchFolder, materialize, scratch_scope
from panelstats.sources.store import StoredTable
from panelstats.sources.tables import read_table, create_small_df
from tests.support import assert_same_rows, physical_plan, collect_sorted

EDGE_CASE_STRINGS = [
    None,
    "",
    " pad ",
    'a "b", c',
    '"',
    'a\\"\\',
    "a\nb",
    "a\r\nb",
    "#",
    "NA",
    "Ć\xa0ж",
]


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key int, value string")


def refuse(written_df):
    raise ValueError("refused")


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_schema_and_values(spark, tmp_path, file_format):
    flags = [True, False, None]
    rows = [
        (text, n, n / 7 or None, flags[n % 3])
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    source_df = create_small_df(
        spark, rows, "text string, n bigint, share double, flag boolean"
    )
    table = StoredTable(spark, tmp_path, file_format)
    table.replace(source_df)
    assert table.read().schema == source_df.schema
    assert_same_rows(table.read(), source_df, tolerance=0)


def test_csv_output_is_readable_by_pandas(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "csv")
    table.replace(pairs(spark, *enumerate(EDGE_CASE_STRINGS)).coalesce(1))
    (csv_path,) = Path(table.folders()[0]).glob("*.csv")
    values = pd.read_csv(csv_path, na_filter=False).value
    assert values.tolist() == [text or "" for text in EDGE_CASE_STRINGS]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(ValueError, match="refused"):
        table.replace(pairs(spark, (1, "half")), audit=refuse)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(pairs(spark, (1, "first")))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).select(assert_true(col("id") < 8, "broken").isNull())
        )
    assert collect_sorted(table.read()) == [(1, "first")]

    table.replace(pairs(spark, (2, "second")))
    assert collect_sorted(table.read()) == [(2, "second")]
    assert collect_sorted(snapshot_df) == [(1, "first")]
    assert str(tmp_path / "v000002") in table.superseded()
    assert not set(table.superseded()) & set(table.folders())


def test_append_is_idempotent_per_source(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for source in ("batch 0", "batch 1", "batch 1"):
        table.append(pairs(spark, (1, "same")), source)
    assert table.read().count() == 2


def test_upserts_replace_and_delete_by_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=1)
    table.replace(
        pairs(spark, (1, "a"), (1, "again"), (2, "b"), (3, "c"), (None, "keyless"))
    )
    table.upsert(pairs(spark, (1, "A"), (2, None), (4, None)), deleted=isnull("value"))
    table.upsert(pairs(spark, (4, "back"), (5, "e")))
    table.upsert(pairs(spark, (5, "E")))
    assert collect_sorted(table.read()) == [
        (None, "keyless"),
        (1, "A"),
        (3, "c"),
        (4, "back"),
        (5, "E"),
    ]
    assert len(table.folders()) == 1


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=4)
    table.replace(pairs(spark, *((key, "old") for key in range(100))))
    before = set(table.read().inputFiles())
    for value in ("newer", "newest"):
        table.upsert(pairs(spark, (7, value)))
    after = set(table.read().inputFiles())
    assert (len(before), len(before - after), len(after - before)) == (4, 1, 1)
    assert collect_sorted(table.read()) == [
        (key, "newest" if key == 7 else "old") for key in range(100)
    ]
    assert table.superseded() == [str(tmp_path / "v000002")]


def make_random_df(spark, *range_args: int):
    return spark.range(*range_args).selectExpr(
        "id AS key", "sha2(string(id), 256) AS value"
    )


def test_small_upsert_rewrites_at_most_one_bucket_per_key(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["key"], bucket_bytes=20_000).replace(
        make_random_df(spark, 70_000)
    )
    table = KeyedTable(spark, tmp_path, ["key"])
    before = set(table.read().inputFiles())
    table.upsert(make_random_df(spark, 20).withColumn("value", lit("new")))
    assert len(before) > 200 and 0 < len(before - set(table.read().inputFiles())) <= 20
    assert table.read().selectExpr("count(*)", "count_if(value = 'new')").first() == (
        70_000,
        20,
    )


def test_bucket_count_scales_with_table_size(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["key"], bucket_bytes=20_000).upsert(
        make_random_df(spark, 100)
    )
    table = KeyedTable(spark, tmp_path, ["key"])
    file_counts = []
    for start in range(100, 12_000, 3_000):
        table.upsert(make_random_df(spark, start, start + 3_000))
        file_counts.append(len(table.read().inputFiles()))
    assert (
        file_counts[0] == 8 < file_counts[1] == file_counts[2]
        and table.read().distinct().count() == 12_100
    )
    assert collect_sorted(
        table.read(among=make_random_df(spark, 3).select("key"))
    ) == collect_sorted(make_random_df(spark, 3))


def test_buckets_are_sized_from_input_files_without_rewrite(spark, tmp_path):
    make_random_df(spark, 10_000).write.parquet(str(tmp_path / "in put"))
    table = KeyedTable(spark, tmp_path / "table", ["key"], bucket_bytes=20_000)
    table.replace(spark.read.parquet(str(tmp_path / "in put")))
    assert table.version() == "v000001" and 24 <= len(table.read().inputFiles()) <= 48


def test_data_files_contain_only_current_rows_after_upsert(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=2)
    table.replace(pairs(spark, (1, "a"), (2, "b"), (3, "c")))
    table.upsert(pairs(spark, (1, "A"), (2, None)), deleted=isnull("value"))
    assert collect_sorted(spark.read.parquet(*table.read().inputFiles())) == [
        (1, "A"),
        (3, "c"),
    ]
    table.upsert(table.read(), deleted=True)
    assert collect_sorted(table.read()) == [] and table.folders() == [
        str(tmp_path / "v000003")
    ]


def test_partitioned_read_prunes_partitions_and_preserves_columns(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by=["key"])
    table.replace(pairs(spark, (1, "a"), (2, "b")))
    filtered_df = table.read().where("key = 2")
    assert collect_sorted(filtered_df) == [(2, "b")]
    assert "PartitionFilters: [isnotnull(key" in physical_plan(filtered_df)


def test_missing_raw_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="player_totals"):
        read_table(spark, tmp_path, "player_totals")


def test_scratch_scope_removes_only_its_own_folders(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        run_concurrently(
            spark, {n: lambda: materialize(spark.range(3)) for n in range(2)}
        )
        assert len(set(checkpoint_dir.iterdir()) - before) == 2
    assert set(checkpoint_dir.iterdir()) == before
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert materialize(spark.range(3)).count() == 3
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        ScratchFolder(spark)
