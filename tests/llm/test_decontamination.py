"""Tests for benchmark overlap detection against a brute-force comparison of every alignment."""

import random
import re
from collections import Counter, defaultdict

import pytest

from panelstats.llm import decontamination, queries
from panelstats.llm.decontamination import (
    OverlapConfig,
    find_overlaps,
    flag_contaminated,
)
from panelstats.sources.tables import create_small_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    passage,
    generate_words,
    sample_rows,
    add_conflicting_columns,
)
from tests.support import collect_sorted, sample_dir


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(
        create_small_df(spark, rows, "item_id long, text string")
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def decontaminate_reference(rows: list[tuple], items: list[tuple]) -> Counter:
    inverted_index = defaultdict(list)
    results = Counter()
    for item_id, text in items:
        for pos, word in enumerate(tokenize_words(text)):
            inverted_index[word].append((item_id, pos))
    for doc_id, text in rows:
        matches_by_alignment = defaultdict(list)
        for pos, word in enumerate(tokenize_words(text)):
            for item_id, item_pos in inverted_index[word]:
                matches_by_alignment[item_id, pos - item_pos].append(pos)
        matched_ids = (
            key[0]
            for key, positions in matches_by_alignment.items()
            if any(b - a < 13 for a, b in zip(positions, positions[9:]))
        )
        results[doc_id, frozenset(matched_ids)] += 1
    return results


@pytest.fixture
def items_found(monkeypatch):
    """Return a function that resolves each flagged row's overlaps to benchmark item IDs.

    Spies on ``find_overlaps`` and looks up the IDs in the ``members`` of its latest result.
    """
    search_results = []

    def find_overlaps_spy(*args):
        search_results.append(find_overlaps(*args))
        return search_results[-1]

    def collect_matched_items(flagged_df) -> Counter:
        items_by_passage = defaultdict(list)
        rows = flagged_df.collect()
        for passage_key, item_id in collect_sorted(search_results[-1].members):
            items_by_passage[passage_key].append(item_id)
        assert all(row.contaminated == bool(row.overlaps) for row in rows)
        for hit in (hit for row in rows for hit in row.overlaps):
            assert hit.item_id in items_by_passage[hit.passage] and hit.n_items == len(
                items_by_passage[hit.passage]
            )
        return Counter(
            (
                row.doc_id,
                frozenset(
                    item
                    for hit in row.overlaps
                    for item in items_by_passage[hit.passage]
                ),
            )
            for row in rows
        )

    monkeypatch.setattr(decontamination, "find_overlaps", find_overlaps_spy)
    return collect_matched_items


def test_query_matches_reference_on_sample(spark, items_found):
    actual = items_found(queries.benchmark_overlaps(spark, sample_dir("sf0.001")))
    rows = sample_rows("documents", "doc_id", "text")
    items = sample_rows("benchmark", "item_id", "text")
    assert actual == decontaminate_reference(rows, items) and any(
        hits for _, hits in actual
    )


@pytest.mark.parametrize("blocks", [2**22, 1])
def test_handles_substitutions_and_edge_cases_at_any_filter_size(
    spark, monkeypatch, items_found, blocks
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BLOCKS", blocks)
    rng = random.Random(2)
    rows = make_edge_case_rows()
    items = [(size, passage(100 + size, size)) for size in (9, 10, 13, 14, 25, 40)]
    for doc_id in range(300):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 3]) :]
        substitution_rate = rng.choice([0, 0.15, 0.3, 0.4])
        words = [
            "other" if rng.random() < substitution_rate else word for word in words
        ]
        padded = (
            generate_words(doc_id, rng.choice([0, 20]))
            + words
            + generate_words(-doc_id, rng.choice([0, 20]))
        )
        rows.append((doc_id, " ".join(padded)))
    items += [(50, None), (51, ""), (None, passage(-2, 30))]
    actual = items_found(
        flag_contaminated(documents(spark, rows), make_benchmark_df(spark, items))
    )
    assert actual == decontaminate_reference(rows, items)
    assert 50 < sum(bool(hits) for _, hits in actual) < 250


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item_words = generate_words(7, 20)
    altered_text = ", ".join([*item_words[:6], "changed", *item_words[7:]]).upper()
    benchmark_df = make_benchmark_df(
        spark, [(4, " ".join(item_words)), (3, " ".join(item_words))]
    )
    flagged_df = flag_contaminated(
        documents(spark, [(1, f"two words: {altered_text}! more")]), benchmark_df
    )
    ((doc_id, contaminated, (hit,)),) = collect_sorted(flagged_df)
    assert (doc_id, contaminated, hit[:4], hit.n_items) == (1, True, (2, 22, 3, 19), 2)


def test_prompt_shared_by_all_items_yields_one_overlap_per_document(spark, items_found):
    prompt = passage(1, 12)
    items = [(n, f"{prompt} {passage(1000 + n, 15)}") for n in range(400)]
    rows = [
        (n, f"{passage(2000 + n, 5)} {prompt} {passage(3000 + n, 15)}")
        for n in range(400)
    ]
    flagged_df = flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert items_found(flagged_df) == decontaminate_reference(rows, items)
    overlaps_per_doc = [
        [hit[:5] for hit in row.overlaps] for row in flagged_df.collect()
    ]
    assert (
        overlaps_per_doc.count([(5, 17, 0, 12, 400)]) > 200
        and sum(map(len, overlaps_per_doc)) < 800
    )


def test_detects_partial_overlaps_with_nested_and_repetitive_prompts(
    spark, items_found
):
    rng = random.Random(5)
    prompts = [generate_words(1, 9), generate_words(1, 12), generate_words(2, 3) * 4]

    def generate_padding(max_words: int) -> list[str]:
        return rng.choices("abc", k=rng.randint(0, max_words))

    def generate_noisy_prompt() -> str:
        words = [word if rng.random() < 0.9 else "x" for word in rng.choice(prompts)]
        return " ".join(generate_padding(4) + words + generate_padding(6))

    items, rows = (
        [(row_id, generate_noisy_prompt()) for row_id in range(count)]
        for count in (60, 150)
    )
    actual = items_found(
        flag_contaminated(documents(spark, rows), make_benchmark_df(spark, items))
    )
    assert (
        actual == decontaminate_reference(rows, items)
        and len({hits for _, hits in actual}) > 50
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=["111111"])


def test_handles_empty_inputs(spark):
    rows = [(1, passage(1, 30))]
    result_df = flag_contaminated(documents(spark, rows), make_benchmark_df(spark, []))
    assert collect_sorted(result_df) == [(1, False, [])]
    assert (
        collect_sorted(
            flag_contaminated(documents(spark, []), make_benchmark_df(spark, rows))
        )
        == []
    )
