"""Tests for substring deduplication against brute-force Python and SQL references."""

import random
from collections import Counter

import pytest

from panelstats.llm import joins, queries
from panelstats.llm.substring_dedup import remove_repeats
from tests.llm.corpora import documents, make_edge_case_rows, passage, generate_words
from tests.support import assert_same_rows, connect_duckdb, collect_sorted, sample_dir


def deduplicate_reference(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram, results = {}, Counter()
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduped_text.decode()] += 1
    return results


def deduplicate_with_spark(spark, rows: list[tuple], window: int) -> Counter:
    result_df = remove_repeats(documents(spark, rows), window)
    return Counter(collect_sorted(result_df, "doc_id", "n_words", "n_removed", "text"))


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    shared_words = generate_words(0, 60)
    rows = [
        (5, " ".join(["a", *shared_words, "b"])),
        (6, " ".join(["c", "d", *shared_words[:50], "e"])),
        (7, " ".join(["c", *shared_words[:49]])),
        (8, "\n\t".join(shared_words)),
        (9, " ".join(shared_words).upper()),
        (4, " ".join([passage(1, 50)] * 2)),
    ]
    result_df = remove_repeats(documents(spark, rows))
    spans = {row.doc_id: list(map(tuple, row.removed)) for row in result_df.collect()}
    assert spans == {4: [], 5: [], 6: [(2, 52)], 7: [], 8: [(0, 60)], 9: []}


def test_matches_reference_on_near_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    sources = [generate_words(seed, 300) for seed in range(4)]
    rows = make_edge_case_rows()
    for doc_id in rng.sample(range(-50, 500), 150):
        words = []
        for source in rng.sample(sources, 2):
            words += source[
                rng.choice([0, 10, rng.randrange(200)]) : rng.choice([300, 260])
            ]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(["edit", "", "two words"])
        rows.append((doc_id, " ".join(words)))
    rows += [(600 + n_words, "la " * n_words) for n_words in (49, 50, 51, 120, 70)]
    rows += [(9100, rows[6][1][1000:]), (9051, " ".join(sources[0]))]
    assert deduplicate_with_spark(spark, rows, 50) == deduplicate_reference(rows, 50)


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(2, "abcdefghijklmno"), (7, "abc"), (16, "aaab")]
)
def test_matches_reference_on_graphs_with_branches_and_cycles(
    spark, monkeypatch, window, vocabulary
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(window)
    rows = [
        (n // 2, " ".join(rng.choices(vocabulary, k=rng.randrange(60))))
        for n in range(120)
    ]
    assert deduplicate_with_spark(spark, rows, window) == deduplicate_reference(
        rows, window
    )


def test_empty_input(spark):
    assert deduplicate_with_spark(spark, [], 50) == {}


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.001")
    expected = (
        connect_duckdb(data_dir)
        .sql(queries.get_reference_sql("substring_dedup"))
        .to_arrow_table()
    )
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(queries.substring_dedup(spark, data_dir), expected)
