"""Tests that every operator passes through the columns in ``keep``, regardless of their names."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from panelstats.llm.decontamination import flag_contaminated
from panelstats.llm.infilling import move_middles
from panelstats.llm.language_id import fit_language_model, identify_languages
from panelstats.llm.licenses import scan_licenses
from panelstats.llm.pieces import SentencePieceCodec, encode_pieces
from panelstats.llm.pii import sanitise
from panelstats.llm.quality_rules import judge_quality
from panelstats.llm.simhash import fingerprints
from panelstats.llm.substring_dedup import remove_repeats
from panelstats.llm.whitening import whiten
from panelstats.llm.wrappers import extract_main_text
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, passage


def languages(rows, keep):
    return identify_languages(rows, fit_language_model(rows), keep=keep)


def overlaps(rows, keep):
    return flag_contaminated(
        rows, rows.withColumnRenamed("doc_id", "item_id"), keep=keep
    )


def tokens(rows, keep):
    return encode_pieces(rows, SentencePieceCodec.load(), keep)


def whitened(rows, keep):
    return whiten(rows, keep=keep).rows


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (sanitise, {"spans"}),
        (tokens, {"token_ids"}),
        (scan_licenses, set()),
        (partial(remove_repeats, window=5), set()),
        (languages, {"score", "Rejected"}),
        (extract_main_text, set()),
        (fingerprints, {"fingerprint"}),
        (overlaps, {"contaminated"}),
        (judge_quality, {"kept"}),
        (whitened, {"whitened"}),
        (move_middles, {"form"}),
    ],
)
def test_passthrough_column_is_only_overwritten_by_same_named_output(
    spark, operator, replaced
):
    # The email address is fictitious.
    docs_df = documents(
        spark, [(doc_id, f"{passage(1, 20)} kim@example.org") for doc_id in (1, 2)]
    )
    column_exprs = {
        "lang": "'aa'",
        "url": "''",
        "html": "text",
        "vec_id": "1",
        "embedding": "array(1D)",
    }
    input_df = docs_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    result_df = operator(input_df, keep=CONFLICTING_COLUMNS)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    first, second = (row.asDict() for row in result_df.collect())
    for row in (first, second):
        assert {name for name in row if row[name] == "extra"} == set(
            CONFLICTING_COLUMNS
        ) - replaced
