"""Tests for quality rules against a pure-Python reference and labelled documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from panelstats.llm import queries
from panelstats.llm.quality_rules import QualityRule, judge_quality
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    passage,
    generate_words,
    sample_rows,
)
from tests.support import physical_plan, collect_sorted, sample_dir

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = sum(map(len, words)), n_symbols, len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        *counts,
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def test_metrics_match_reference_on_random_texts_and_edge_cases(spark):
    rng, fragments = random.Random(4), [*"aabA#|é🦜    \n\n\t\r\x0b ", "a b a "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(300)
    ]
    rows += [
        *make_edge_case_rows(),
        (400, "la " * 100_000),
        (401, "a b"),
        (402, "a a a"),
        (403, "a a a a"),
    ]
    actual = collect_sorted(judge_quality(documents(spark, rows)), *BASE_COLUMNS)
    assert Counter(actual) == Counter(compute_reference_metrics(*row) for row in rows)


def test_values_at_threshold_pass(spark):
    rows = [
        (1, passage(1, 49)),
        (2, f"{passage(1, 50)}#####"),
        (3, f"{passage(1, 50)}######"),
        (4, passage(1, 25) + " la" * 25),
        (5, passage(1, 24) + " la" * 26),
    ]
    result_df = judge_quality(
        documents(spark, rows), [QualityRule("symbol_ratio", high=0.1)]
    )
    assert collect_sorted(
        result_df, "doc_id", "base_failed", "kept", "failed_rules"
    ) == [
        (1, True, False, []),
        (2, False, True, []),
        (3, False, False, ["symbol_ratio"]),
        (4, False, True, []),
        (5, True, False, []),
    ]


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [f"the {passage(seed, 5)}" for seed in range(12)]
    texts_by_rule = {
        "none": "\n".join(lines),
        "length": " ".join(f"the {word}" for word in generate_words(1, 50_001)),
        "mean_word_length": "\n".join(line + "x" * 60 for line in lines),
        "exclamation_ratio": "!!\n".join(lines),
        "non_letter_ratio": " 1234567890 1234567890123\n".join(lines),
        "capital_ratio": "\n".join(lines).upper(),
        "stop_word_ratio": passage(1, 60),
        "duplicate_line_ratio": "\nhome\n".join(lines),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    result_df = judge_quality(documents(spark, enumerate(texts_by_rule.values())))
    failed_rules = [
        names or ["none"]
        for _, names in collect_sorted(result_df, "doc_id", "failed_rules")
    ]
    assert failed_rules == [[name] for name in texts_by_rule]


def test_query_matches_labels_in_single_native_pass(spark):
    result_df = queries.quality_filter_results(spark, sample_dir("sf0.01"))
    plan = physical_plan(result_df)
    assert not re.search("Exchange|Python|Arrow|Join|Generate", plan)
    labels = dict(sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    rows = [
        row for row in result_df.collect() if row.doc_id in labels and row.n_words >= 50
    ]
    assert np.mean([row.kept for row in rows if labels[row.doc_id]]) > 0.97
    assert np.mean([row.kept for row in rows if not labels[row.doc_id]]) < 0.25


def test_empty_rules_empty_input_and_unknown_metric(spark):
    assert collect_sorted(
        judge_quality(documents(spark, [(1, passage(1, 50))]), []), "kept"
    ) == [(True,)]
    assert judge_quality(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="symbol_ratio"):
        QualityRule("sparkle")
