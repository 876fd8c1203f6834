"""Small synthetic corpora and edge-case rows that every operator must handle."""

import math
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelstats.sources.tables import create_small_df
from tests.support import sample_dir

# Column names that operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """text_hash _salt salt score Rejected fingerprint root node start end spans row count
    kept verdict carried contaminated digest term risky host record_id payload token_ids starts ends
    point weight leaves serial draws form whitened rank _kept_0 _passes""".split()


def generate_words(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tus vo del pra"
) -> list[str]:
    """Generate random synthetic words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def passage(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return ``(id, text)`` rows that cover edge cases.

    Includes nulls, blanks, unusual characters, a very long word, a very long text, a duplicate ID
    and duplicate rows.
    """
    texts = [
        None,
        "",
        " \t\r\n",
        "12 + 3",
        "x" * 200_000,
        "Ünï🦜code \0 İ",
        passage(-1, 60_000),
    ]
    duplicate_row = (first_id + 50, passage(-2, 70))
    same_id_rows = [(first_id + 51, passage(seed, 70)) for seed in (-3, -4)]
    null_id_rows = [(None, duplicate_row[1]), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        *null_id_rows,
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts, plus columns with conflicting names."""
    return add_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = create_small_df(spark, rows, "page_id long, url string, html string")
    return add_conflicting_columns(df.repartition(3))


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    df = create_small_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return add_conflicting_columns(df.repartition(3))


def make_invalid_vectors(
    dim: int, first_id: int = 9000
) -> list[tuple[int, list | None]]:
    """Return vectors that are null, empty, the wrong length, or have a null or non-finite element."""
    invalid_vectors = (
        [value] + [1.0] * (dim - 1) for value in (None, math.nan, math.inf, -math.inf)
    )
    return list(enumerate([None, [], *invalid_vectors, [1.0] * (dim + 1)], first_id))


def sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
