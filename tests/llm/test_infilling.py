"""Tests for fill-in-the-middle (FIM), using a per-document reference and round-trip checks."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from panelstats.llm import queries
from panelstats.llm.infilling import FimConfig, move_middles, invert_fim
from panelstats.sources.tables import create_small_df
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    physical_plan,
    collect_sorted,
    sample_dir,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t-\r]+[ \t-\r]*|[ \t-\r]+",
    "character": "(?s).",
}


def infill_reference(
    doc_id: int | None, text: str | None, settings: FimConfig
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    digest = sha256(f"{settings.seed}:{doc_id}".encode()).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    has_marker = any(marker in text for marker in settings.markers)
    if (
        not text
        or doc_id is None
        or has_marker
        or hash_values[2] % 100 >= settings.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    segments = [
        "".join(segment) for segment in (units[:start], units[start:end], units[end:])
    ]
    marked_segments = dict(zip("pms", map(str.__add__, settings.markers, segments)))
    form = "spm" if hash_values[3] % 100 < settings.spm_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(segments[0]),
        len(segments[1]),
        "".join(map(marked_segments.get, form)),
    )


@pytest.mark.parametrize(
    "settings",
    [
        FimConfig(),
        FimConfig("word", percent=60, spm_percent=20, seed=1),
        FimConfig("character", markers=("<|before|>", "«m»", "[s]")),
    ],
)
def test_output_matches_reference_and_round_trips(spark, settings):
    rng = random.Random(3)
    fragments = ["a", "é", "🦜", "\n", "\r\n", " ", "<", "P>", "<S", "<M"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for n in range(-50, 600)
    ]
    rows += [*make_edge_case_rows(), (700, "a line\n" * 400_000)]
    fim_df = move_middles(documents(spark, rows), settings)
    expected = [infill_reference(*row, settings) for row in rows]
    assert Counter(collect_sorted(fim_df)) == Counter(expected)
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    restored = collect_sorted(invert_fim(fim_df, settings))
    assert Counter(restored) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_malformed_output_inverts_to_null_without_affecting_other_rows(spark):
    # The malformed rows are synthetic.
    cases = [
        ("psm", "<P>a<S>c<M>b", "abc"),
        ("psm", "<P>a<S>c", None),
        ("psm", "a<S>c<M>b", None),
        ("psm", "<S>c<P>a<M>b", None),
        ("spm", "x<S>c<P>a<M>b", None),
        ("spm", "<S>c<P>a<M>b", "abc"),
        ("spm", "", None),
        ("plain", None, None),
        ("plain", "<P>a<S>c<M>b", "<P>a<S>c<M>b"),
        (None, "as it is", "as it is"),
    ]
    rows = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    fim_df = create_small_df(
        spark, rows, "doc_id long, form string, text string"
    ).coalesce(1)
    assert [text for _, text in collect_sorted(invert_fim(fim_df))] == [
        case[2] for case in cases
    ]


def test_query_matches_reference_sql_without_shuffle(spark):
    folder = sample_dir("sf0.01")
    result_df = queries.fill_in_middle(spark, folder)
    expected = (
        connect_duckdb(folder)
        .sql(queries.get_reference_sql("fill_in_middle"))
        .to_arrow_table()
    )
    assert_same_rows(result_df, expected)
    assert "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize(
    "markers", [("@@", "<M>", "<S>"), ("<P>", "<P>>", "<S>"), ("", "b", "c")]
)
def test_rejects_markers_that_can_overlap(markers):
    with pytest.raises(ValueError, match="overlap"):
        FimConfig(markers=markers)


def test_handles_empty_input_and_empty_texts(spark):
    assert collect_sorted(invert_fim(move_middles(documents(spark, [])))) == []
    fim_df = move_middles(documents(spark, [(1, None), (2, "")]))
    assert collect_sorted(invert_fim(fim_df)) == [(1, ""), (2, "")]
