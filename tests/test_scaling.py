"""Tests for query plan properties needed to scale far beyond test-sized tables."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from panelstats.columns import PLAYER_SEASON_KEYS, TARGET
from panelstats.models import base
from panelstats.models.array_sums import as_matrix
from panelstats.operators import profile, quantiles
from panelstats.operators.joins import with_group_summary
from panelstats.queries import inputs, jobs, players, preparation, quality
from panelstats.sources import keyed, scratch
from panelstats.sources.keyed import KeyedTable
from panelstats.sources.scratch import as_lookup
from tests.support import physical_plan, collect_sorted


def test_consolidation_uses_one_pruned_scan_and_one_shuffle(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(
        inputs.seasons(spark, data_dir).select(*PLAYER_SEASON_KEYS, TARGET)
    )
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert "partial_sum" in plan and "EqualTo(lg,NBA)" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == ["season", "lg", "player_id", "team", "g", "pts"]


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(("buckets", "shuffles"), [(4, 1), (7, 2)])
def test_grouped_write_skips_extra_shuffle_for_compatible_bucket_count(
    spark, tmp_path, plans, buckets, shuffles
):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=buckets)
    table.replace(spark.range(90).groupBy(expr("id % 30 AS key")).count(), grouped=True)
    assert [plan.count("Exchange") for plan in plans] == [shuffles]
    assert collect_sorted(table.read(among=spark.sql("SELECT int(17) AS key"))) == [
        (17, 3)
    ]


def test_scoring_leaders_apply_group_limit_before_shuffle(spark, data_dir):
    plan = physical_plan(players.season_scoring_leaders(spark, data_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_skewed_group_is_distributed_across_all_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS key")
    result_df = with_group_summary(skewed_df, ["key"], {"size": F.count("*")}, ["id"])
    partition_stats = (
        result_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert sum(count for _, count, _ in partition_stats) == 40_000
    assert all(
        count < 1.2 * 40_000 / 8 and size == 20_000
        for _, count, size in partition_stats
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)
    for num_rows, expect_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(100).join(as_lookup(spark.range(num_rows)), "id")
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == num_rows


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_upsert_and_read_distribute_hot_key_across_partitions(
    spark, configure, monkeypatch, tmp_path, plans, broadcast_bytes
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(keyed, "BROADCAST_KEY_BYTES", broadcast_bytes)
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 9 > 0, -1, id) AS key", "id"
    )
    table = KeyedTable(spark, tmp_path, ["key"], buckets=1)
    table.replace(skewed_df)
    table.upsert(skewed_df.filter("key BETWEEN 0 AND 900"))
    matched_df = table.read(among=skewed_df.select("key").distinct())
    for df in (table.read(), matched_df):
        partition_sizes = [
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 0.3 * 40_000
    for plan in (plans[-1], physical_plan(matched_df)):
        assert ("Broadcast" in plan) == bool(broadcast_bytes)
    assert "Join" not in physical_plan(table.read())


def test_validated_joins_compute_each_side_once(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    for query, num_inputs in (
        (preparation.one_to_one_join, 2),
        (players.enriched_player_seasons, 4),
    ):
        plan = physical_plan(query(spark, data_dir))
        assert (
            plan.count("FileScan") == num_inputs
            and data_dir not in plan
            and "Aggregate" not in plan
        )


def test_reconciliation_aggregates_only_keys_with_subtotals(spark, data_dir):
    plan = physical_plan(quality.subtotal_reconciliation(spark, data_dir))
    assert re.search(r"partial_sum.*BroadcastHashJoin[^\n]*LeftSemi", plan, re.DOTALL)


def test_profile_job_computes_quantiles_twice(spark, data_dir, monkeypatch):
    calls = []
    original_quantiles = quantiles.exact_quantiles

    def record_call(df, group_cols, *args):
        calls.append(group_cols)
        return original_quantiles(df, group_cols, *args)

    for module in (profile, quantiles):
        monkeypatch.setattr(module, "exact_quantiles", record_call)
    jobs.profile_job(spark, data_dir)
    assert sorted(calls) == [["feature"], ["season"]]


def test_overlapping_scopes_join_only_median_buckets(spark):
    values_df = spark.range(3000).selectExpr("id div 1000 AS cell", "id AS value")
    scope_cells_df = spark.range(3).selectExpr(
        "id AS scope", "explode(sequence(0, id)) AS cell"
    )
    membership = quantiles.ScopeMembership(scope_cells_df, "cell", "scope")
    medians_df = quantiles.exact_quantiles(
        values_df, ["scope"], "value", {"median": 0.5}, members=membership
    )
    joins = re.findall(r"Join \[.*", physical_plan(medians_df))
    assert joins and all("_bucket" in join for join in joins)
    assert collect_sorted(medians_df) == [(0, 499.5), (1, 999.5), (2, 1499.5)]


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['panelstats'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(as_matrix)
    subprocess.run(
        [sys.executable, "-c", script], input=payload, check=True, timeout=60
    )
