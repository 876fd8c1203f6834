"""Queries that run each corpus operator on a full table in a data folder, with default settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
)

from panelstats.llm import warc
from panelstats.llm.decontamination import flag_contaminated
from panelstats.llm.identifiers import IDENTIFIER_TYPES
from panelstats.llm.infilling import move_middles, invert_fim
from panelstats.llm.language_id import fit_language_model, identify_languages
from panelstats.llm.licenses import scan_licenses
from panelstats.llm.neighbours import build_index
from panelstats.llm.pieces import SentencePieceCodec, encode_pieces
from panelstats.llm.pii import sanitise
from panelstats.llm.quality_rules import judge_quality
from panelstats.llm.simhash import find_near_duplicate_groups
from panelstats.llm.substring_dedup import remove_repeats
from panelstats.llm.whitening import whiten
from panelstats.llm.wrappers import extract_main_text
from panelstats.sources.scratch import ScratchFolder
from panelstats.sources.tables import read_table

NUM_FOLDS = 4
HELD_OUT_FOLD = 2
QUERY_SAMPLE_INTERVAL = 50


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all of its masked spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("term")).cast("long").alias("n_terms"),
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the input text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), SentencePieceCodec.load()
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the span and coverage of each match."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "licenses", "matches")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read them back. Duplicate payloads become revisit records."""
    pages = read_table(spark, data_dir, "pages")
    segments = warc.write_archives(pages, ScratchFolder(spark, "warc"))
    records = warc.describe_records(warc.read_archives(segments))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences that already occur in an earlier document.

    Returns each document's total and removed word counts and a digest of the remaining text.
    """
    deduplicated_df = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.filter(fold != HELD_OUT_FOLD))
    flagged_df = docs.withColumn("held_out", fold.eqNullSafe(HELD_OUT_FOLD))
    return identify_languages(flagged_df, model, keep=["doc_id", "held_out"])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether and where each document contains a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template, menus, adverts and comments."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    evaluated_df = judge_quality(read_table(spark, data_dir, "documents")).drop(
        "measures"
    )
    return evaluated_df.withColumn("failed_rules", array_join("failed_rules", ","))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened value per valid vector and principal component, with fit statistics."""
    whitened_df, model, identity_error = whiten(
        read_table(spark, data_dir, "embeddings")
    )
    exploded_df = whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "whitened")
    )
    return exploded_df.select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.size).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained).cast("array<double>"), "at").alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and return five approximate nearest neighbours for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM split, with digests of its transformed and restored text."""
    fim_df = move_middles(read_table(spark, data_dir, "documents")).withColumnRenamed(
        "n_units", "n"
    )
    fim_df = fim_df.withColumn("output_sha256", sha2("text", 256))
    restored_df = invert_fim(fim_df, keep=fim_df.columns)
    return restored_df.withColumn("restored_sha256", sha2("text", 256)).drop("text")
