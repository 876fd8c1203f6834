"""End-to-end tests for the five-stage corpus pipeline. All PII here is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from panelstats.llm.pieces import SentencePieceCodec, decode_pieces
from panelstats.sources.scratch import materialize
from panelstats.sources.tables import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    passage,
    generate_words,
    sample_rows,
    add_conflicting_columns,
)
from tests.support import collect_sorted, sample_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = passage(99, 20)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_schema(spark, folder):
    foreign_text = " ".join(generate_words(2, 60, "que sha os ión"))
    long_text = passage(8, 30_000)
    rows = [
        (1, passage(1, 60), "aa"),
        (1, passage(1, 60), "aa"),
        (2, foreign_text, "bb"),
        (3, None, "aa"),
        (4, "", None),
        (5, foreign_text.replace(" ", "\n"), "bb"),
        (6, f"{passage(6, 40)} {BENCHMARK_ITEM}", "aa"),
        (7, f"{passage(7, 40)} kim@example.org", None),
        (None, long_text, "aa"),
    ]
    docs_df = add_conflicting_columns(
        create_small_df(spark, [(*row, None, None) for row in rows], SCHEMA)
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage.append([doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")])
        assert docs_df.dtypes == input_dtypes and set(docs_df.first()[5:]) == {"extra"}
    assert ids_by_stage == [
        [None, 1, 1, 2, 5, 6, 7],
        [None, 1, 2, 6, 7],
        [None, 1, 2, 7],
        [None, 1, 2, 7],
    ]
    masked_text = f"{passage(7, 40)} [EMAIL]"
    masked_rows = collect_sorted(
        docs_df.filter("doc_id = 7"), "text", "lang", "n_chars"
    )
    assert masked_rows == [(masked_text, "aa", len(masked_text))]
    decoded_df = decode_pieces(
        corpus_pipeline.tokenize(spark, docs_df, folder), SentencePieceCodec.load()
    )
    assert collect_sorted(decoded_df) == [
        (None, long_text),
        (1, passage(1, 60)),
        (2, foreign_text),
        (7, masked_text),
    ]


def test_each_stage_handles_edge_cases_in_isolation(spark, folder):
    rows = make_edge_case_rows()
    docs_df = add_conflicting_columns(
        create_small_df(spark, [(*row, None, None, None) for row in rows], SCHEMA)
    )
    *stage_dfs, tokens_df = (
        stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES
    )
    identified, deduplicated, decontaminated, masked = (
        Counter(collect_sorted(df, "doc_id", "text")) for df in stage_dfs
    )
    assert identified == Counter(
        row for row in rows if any(map(str.isalpha, row[1] or ""))
    )
    first_row_by_words = {tuple((row[1] or "").split()): row for row in reversed(rows)}
    assert deduplicated == Counter(first_row_by_words.values())
    assert decontaminated == masked == Counter(rows)
    assert Counter(
        collect_sorted(decode_pieces(tokens_df, SentencePieceCodec.load()))
    ) == Counter(rows)


def test_removes_duplicates_contamination_and_emails_from_sample(spark):
    input_texts = dict(sample_rows("documents", "doc_id", "text"))
    tokens_df = corpus_pipeline.run(spark, sample_dir("sf0.001"))
    output_texts = dict(
        collect_sorted(decode_pieces(tokens_df, SentencePieceCodec.load()))
    )
    assert (
        0.8 * len(input_texts)
        < len(output_texts)
        == len(set(output_texts.values()))
        < len(input_texts)
    )
    assert all(
        text == input_texts[doc_id] or "[" in text
        for doc_id, text in output_texts.items()
    )
    input_corpus, output_corpus = (
        "\n".join(texts.values()) for texts in (input_texts, output_texts)
    )
    for forbidden in (["@"], [text for (text,) in sample_rows("benchmark", "text")]):
        assert any(substring in input_corpus for substring in forbidden)
        assert not any(substring in output_corpus for substring in forbidden)


def test_handles_empty_input(spark, folder):
    create_small_df(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/tokens"])
    result_df = spark.read.parquet(f"{folder}/tokens")
    assert result_df.collect() == [] and "token_ids" in result_df.columns
