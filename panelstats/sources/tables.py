"""Read the raw Parquet tables and create DataFrames from small local results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelstats.sources.folders import Location, PathLike


def table_path(data_dir: PathLike, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: PathLike) -> DataFrame:
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no table at {path}")
    return spark.read.parquet(str(path))


def read_table(spark: SparkSession, data_dir: PathLike, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of part files."""
    return read_parquet(spark, table_path(data_dir, name))


def content_digest(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and partitioning."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38)")
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count} rows with hash {hash_sum}"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as model coefficients.

    The rows are converted through Arrow, so scanning them needs no Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
