"""Tests for license scanning against unbanded alignment and known license notices."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelstats.llm import license_templates as wording
from panelstats.llm import queries
from panelstats.llm.license_templates import TEMPLATES, LicenseTemplate
from panelstats.llm.licenses import (
    WINNOW_WINDOW,
    TemplateIndex,
    align,
    scan_licenses,
    winnow,
)
from panelstats.llm.words import TokenizedTexts, alphanumeric
from tests.llm.corpora import documents, make_edge_case_rows, passage, sample_rows
from tests.support import physical_plan, collect_sorted, sample_dir

LICENSE_NOTICES = {
    "GPL-3.0": "under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "CC-BY-NC-4.0": "under CC BY-NC 4.0",
    "MIT": "under the MIT License",
    "Apache-2.0": "under the Apache License, Version 2.0",
}
WORDS = st.lists(st.integers(0, 3), max_size=15)
FULL_TEXTS = {
    template.license: template.text
    for template in TEMPLATES[: len(wording.FULL_TEXT_TITLES)]
}


def find_license_matches(spark, *texts: str, **scan_options) -> list[list]:
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), **scan_options)
    return [row.matches for row in sorted(scanned_df.collect())]


@given(WORDS, WORDS)
def test_wide_band_finds_optimal_local_alignment(template, text):
    score_matrix = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal_score = score_matrix[i, j] + (2 if template[i] == text[j] else -1)
        score_matrix[i + 1, j + 1] = max(
            0, diagonal_score, score_matrix[i, j + 1] - 1, score_matrix[i + 1, j] - 1
        )
    score, matched_positions = align(template, text, -15, 15)
    assert score == score_matrix.max() and all(
        template[i] == text[j] for i, j in matched_positions.items()
    )


def test_winnowing_selects_fingerprint_in_every_window():
    positions = [
        pos for _, pos in winnow(np.random.default_rng(1).integers(2**60, size=500))
    ]
    assert (
        np.diff([-1, *positions, 500]).max() <= WINNOW_WINDOW and len(positions) < 250
    )


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"🦜 {passage(1, 9)}\n{template.text}\n{passage(2, 9)}"
        for template in TEMPLATES
    ]
    for template, text, matches in zip(
        TEMPLATES, texts, find_license_matches(spark, *texts), strict=True
    ):
        assert [(match.license, match.coverage) for match in matches] == [
            (template.license, 1)
        ]
        assert text[matches[0].start : matches[0].end] == template.text.rstrip(".")


def test_span_and_coverage_use_full_license_text(spark):
    partial_text = f"""{wording.MIT} THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,"""
    full_text = f"""{partial_text} EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
    AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
    ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
    OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    texts = wording.MIT, partial_text, full_text
    for text, (match,) in zip(texts, find_license_matches(spark, *texts), strict=True):
        expected_coverage = pytest.approx(
            len(text.split()) / len(full_text.split()), abs=0.005
        )
        assert match[:4] == (0, len(text) - 1, "MIT", expected_coverage)


def test_grant_clause_identifies_license_with_partial_coverage(spark):
    grants = {
        "ISC": wording.ISC,
        "BSD-2-Clause": wording.BSD_TWO_CLAUSES,
        "BSD-3-Clause": f"{wording.BSD_TWO_CLAUSES} {wording.BSD_THIRD_CLAUSE}",
        "Unlicense": wording.UNLICENSE_GRANT,
    }
    for name, (match,) in zip(
        grants, find_license_matches(spark, *grants.values()), strict=True
    ):
        assert match[:3] == (0, len(grants[name]) - 1, name) and match.coverage < 0.5


def test_detects_edited_license_and_reports_coverage(spark):
    words = passage(3, 100).split()
    edited = [
        *words[:20],
        "five",
        "new",
        "words",
        "go",
        "here",
        *words[20:50],
        *words[56:],
    ]
    edited[70] = "changed"
    texts = "\n# ".join(edited).upper(), " ".join(words[:60]), " ".join(reversed(words))
    matches_by_doc = find_license_matches(
        spark, *texts, templates=[LicenseTemplate("Own", " ".join(words))]
    )
    assert [match[:4] for match in matches_by_doc[0]] == [
        (0, len(texts[0]), "Own", 0.93)
    ]
    assert matches_by_doc[1:] == [[], []]


def test_distinguishes_versions_variants_and_repeated_notices(spark):
    expected_by_text = {
        wording.GNU_NOTICE_FORMAT.format("GNU General Public License", "7"): [],
        "Licensed under CC BY-NC-SA 4.0, or under the MIT License.": [
            "CC-BY-NC-SA-4.0",
            "MIT",
        ],
        "All rights reserved. " * 500: ["LicenseRef-All-Rights-Reserved"] * 500,
        f"{wording.MIT} {wording.MIT}": ["MIT", "MIT"],
        "MIT is where all rights were studied under the license": [],
    }
    matches_by_doc = find_license_matches(spark, *expected_by_text)
    assert [[match.license for match in matches] for matches in matches_by_doc] == list(
        expected_by_text.values()
    )


def test_detects_full_texts_in_comments_without_appendix(spark):
    commented = [text.replace("\n", "\n * ") for text in FULL_TEXTS.values()]
    texts = [text.partition(wording.END_OF_TERMS)[0] for text in commented]
    for name, text, (match,) in zip(
        FULL_TEXTS, texts, find_license_matches(spark, *texts), strict=True
    ):
        assert match.license == name and match.end - match.start > 0.99 * len(text)


def test_word_inserted_in_license_name_changes_match(spark):
    license_names = (
        f"GNU {variant} General Public License" for variant in ("Library", "Greater")
    )
    texts = [wording.GNU_NOTICE_FORMAT.format(name, "2") for name in license_names]
    texts.append(
        FULL_TEXTS["GPL-3.0"].upper().replace("GNU GENERAL", "GNU AFFERO GENERAL")
    )
    actual = [
        [match.license for match in matches]
        for matches in find_license_matches(spark, *texts)
    ]
    assert actual == [["LGPL-2.0"], [], ["AGPL-3.0"]]


def test_ties_are_broken_by_license_name(spark):
    tied_templates = [LicenseTemplate(name, passage(1, 30)) for name in ("B", "A")]
    ((match,),) = find_license_matches(spark, passage(1, 30), templates=tied_templates)
    assert match.license == "A"


def test_query_recall_against_exhaustive_unbanded_alignment(spark, tmp_path):
    rng = random.Random(4)
    index = TemplateIndex(TEMPLATES)
    texts = []
    for template in rng.choices(
        [t for t in TEMPLATES if 99 < len(t.text) < 9999], k=120
    ):
        edit_options = (
            [[word], [], ["other"], [word, "more"]] for word in template.text.split()
        )
        sampled_edits = (
            rng.choices(options, [92, 2, 4, 2])[0] for options in edit_options
        )
        texts.append(
            " ".join(
                [
                    passage(len(texts), 9),
                    *(word for edit in sampled_edits for word in edit),
                ]
            )
        )
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    hits = []
    for doc_id, licenses, _ in queries.license_scan(spark, str(tmp_path)).collect():
        words = TokenizedTexts([texts[doc_id]], alphanumeric)
        n_words = len(words.hashes)
        candidate_ids = (
            template_id
            for template_id, grant in enumerate(index.grants)
            if 0.8 * len(grant) <= n_words
        )
        candidate_matches = (
            index.judge(words, 0, n, (-len(index.words[n]), n_words), 0.8)
            for n in candidate_ids
        )
        reference_matches = sorted(
            filter(None, candidate_matches), key=lambda match: -match.score
        )
        assert set(licenses) <= {match.license for match in reference_matches}
        hits += [best.license in licenses for best in reference_matches[:1]]
    print("RECALL", sum(hits), len(hits))
    assert len(hits) > 80 and np.mean(hits) >= 0.97


def test_query_finds_all_notices_without_shuffle(spark):
    result_df = queries.license_scan(spark, sample_dir("sf0.01"))
    texts = dict(sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    assert "Exchange" not in physical_plan(result_df)
    for doc_id, licenses, matches in result_df.collect():
        assert licenses == sorted(
            name for name in LICENSE_NOTICES if LICENSE_NOTICES[name] in texts[doc_id]
        )
        assert all(
            texts[doc_id][m.start : m.end] == LICENSE_NOTICES[m.license]
            for m in matches
        )


def test_edge_cases_empty_input_and_too_short_template(spark):
    actual = collect_sorted(scan_licenses(documents(spark, make_edge_case_rows())))
    assert Counter(row[0] for row in actual) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(row[1:] == ([], []) for row in actual)
    assert find_license_matches(spark) == []
    with pytest.raises(ValueError):
        find_license_matches(spark, templates=[LicenseTemplate("Own", "two words")])
