"""Tests for the tokenization, batch slicing and join helpers shared by the corpus operators."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from panelstats.llm import joins, queries
from panelstats.llm.batches import slice_batches
from panelstats.llm.simhash import drop_near_duplicates
from panelstats.llm.words import TokenizedTexts, alphanumeric, sliding_reduce, verbatim
from panelstats.sources.tables import create_small_df
from tests.support import physical_plan, collect_sorted, sample_dir

NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\0 🦜"), min_size=1))
def test_word_hashes_match_iff_words_match(texts):
    tokenized = TokenizedTexts(texts, verbatim)
    words = [
        texts[row][start:end]
        for row, start, end in zip(tokenized.row, tokenized.start, tokenized.end)
    ]
    assert words == [word for text in texts for word in re.findall(r"[^ \t-\r]+", text)]
    assert (
        len(set(words))
        == len(set(tokenized.hashes))
        == len(set(zip(words, tokenized.hashes)))
    )


def test_alphanumeric_tokenization_ignores_case_and_punctuation():
    tokenized = TokenizedTexts(["“Été”, CHAUD—2.0!", "été chaud 2 0"], alphanumeric)
    assert tokenized.hashes[:4].tolist() == tokenized.hashes[4:].tolist()


@given(st.lists(st.integers(0, 99), max_size=30), st.integers(1, 12))
def test_sliding_reduce_aggregates_each_window(values, width):
    actual = sliding_reduce(np.array(values, np.uint64), width, np.minimum).tolist()
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert actual[: len(expected)] == expected


def test_slice_batches_preserves_rows_and_order():
    texts = ["a" * 4, None, "b" * 30, "c" * 4, "", "d" * 4]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch, batch.slice(0, 0)], "text", 10)
    ]
    assert sum(slices, []) == texts and len(slices) == 3


def test_hot_key_is_spread_across_partitions_without_aqe(spark, configure):
    configure(NO_AQE_CONF)
    skewed_df = spark.range(30_000).select("id", expr("if(id % 3 = 0, -1, id) AS key"))
    counted_df = joins.with_group_aggregates(
        skewed_df, ["key"], {"size": count("*")}, ["id"]
    )
    rows = collect_sorted(counted_df.select("size", spark_partition_id().alias("task")))
    assert Counter(size for size, _ in rows) == {1: 20_000, 10_000: 10_000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 30_000 / 5


def test_results_are_broadcast_only_below_size_threshold(spark, configure, monkeypatch):
    configure(NO_AQE_CONF)
    df = create_small_df(spark, [(1,), (2,), (None,)], "key long")
    results_df = create_small_df(
        spark, [(1, "one"), (None, "none")], "key long, note string"
    )
    broadcast_join_df = joins.join_results(df, results_df, ["key"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    shuffle_join_df = joins.join_results(df, results_df, ["key"])
    assert "Broadcast" in physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in physical_plan(shuffle_join_df)
    assert (
        collect_sorted(broadcast_join_df)
        == collect_sorted(shuffle_join_df)
        == [(None, "none"), (1, "one"), (2, None)]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_change_join_results(spark, monkeypatch, how):
    df = spark.range(900).selectExpr(
        "string(id) AS text", "int(nullif(id % 600, 7)) AS key"
    )
    results_df = spark.range(60).selectExpr("nullif(id * 7, 0) AS key", "id AS note")
    broadcast_join_df = joins.join_results(df, results_df, ["key"], how)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SIEVE_BLOCKS", 2)
    bloom_join_df = joins.join_results(df, results_df, ["key"], how, sparse=True)
    assert "bit_or" in physical_plan(bloom_join_df)
    assert bloom_join_df.columns == broadcast_join_df.columns and collect_sorted(
        bloom_join_df
    ) == collect_sorted(broadcast_join_df)


def test_unmatched_rows_skip_the_shuffle(spark, configure, monkeypatch):
    configure(NO_AQE_CONF | {"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    results_df = spark.range(0, 5000, 100).withColumn("note", lit("found"))
    joined_df = joins.join_results(spark.range(5000), results_df, ["id"], sparse=True)
    rows = collect_sorted(joined_df.select("note", spark_partition_id().alias("task")))
    assert Counter((note, partition_id < 3) for note, partition_id in rows) == {
        ("found", True): 50,
        (None, False): 4950,
    }


def test_benchmark_overlaps_are_unchanged_above_broadcast_threshold(spark, monkeypatch):
    expected = collect_sorted(queries.benchmark_overlaps(spark, sample_dir("sf0.001")))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert any(contaminated for _, contaminated, _ in expected)
    assert (
        collect_sorted(queries.benchmark_overlaps(spark, sample_dir("sf0.001")))
        == expected
    )


def test_removes_duplicates_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (None, "a b c"),
        (3, "x y z"),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_small_df(spark, rows, "doc_id long, text string")
    )
    assert collect_sorted(deduplicated_df) == [(1, "a b c"), (3, "x y z"), (4, None)]


def test_writes_warc_revisit_records_above_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rows = [(1, None, "a" * 100), (2, None, "b" * 100), (3, None, "a" * 100)]
    pages_df = create_small_df(spark, rows, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    records_df = queries.warc_round_trip(spark, str(tmp_path))
    assert collect_sorted(records_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 1),
    ]
