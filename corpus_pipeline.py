"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns, including extra columns of any name. Stages accept nulls in any column
and duplicate rows, never truncate text, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from panelstats.llm.decontamination import flag_contaminated
from panelstats.llm.language_id import fit_language_model, identify_languages
from panelstats.llm.pieces import SentencePieceCodec, encode_pieces
from panelstats.llm.pii import sanitise
from panelstats.llm.simhash import drop_near_duplicates
from panelstats.session import start_session
from panelstats.sources.scratch import ScratchFolder, scratch_scope
from panelstats.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language.

    The model is trained on the labelled documents. A null ``lang`` is filled with the predicted
    language, which is ``und`` if no document has a label.
    """
    df = _alias_extra_columns(docs)
    predictions_df = identify_languages(df, fit_language_model(df), keep=df.columns)
    accepted_df = predictions_df.filter("NOT rejected").withColumn(
        "lang", coalesce("lang", "lang_pred")
    )
    return accepted_df.select(df.columns).toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls last) in each cluster.

    Texts without words form a single cluster.
    """
    return drop_near_duplicates(_alias_extra_columns(docs)).toDF(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    df = _alias_extra_columns(docs)
    flagged_df = flag_contaminated(
        df, read_table(spark, sf_dir, "benchmark"), keep=df.columns
    )
    return flagged_df.filter("NOT contaminated").select(df.columns).toDF(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and recompute ``n_chars``. No rows are dropped."""
    df = _alias_extra_columns(docs)
    masked_df = sanitise(df, keep=df.columns).withColumn(
        "n_chars", length("text").cast("long")
    )
    return masked_df.select(df.columns).toDF(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source and token ids (null if the text is null)."""
    return encode_pieces(
        docs, SentencePieceCodec.load(), keep=["doc_id", "lang", "source"]
    )


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchFolder(spark, "corpus")
    for _, stage in STAGES:
        with scratch_scope():
            docs = scratch.hold(stage(spark, docs, sf_dir))
    return docs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so they cannot collide with an operator's output columns."""
    names = (
        n if n in DOCUMENT_COLUMNS else f"extra_{i}" for i, n in enumerate(docs.columns)
    )
    return docs.toDF(*names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    args = parser.parse_args(argv)
    with scratch_scope():
        run(start_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
