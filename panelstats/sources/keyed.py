"""A Parquet table, partitioned by hash bucket, that supports upserts by key.

An upsert rewrites the affected buckets into a new version, so an interrupted write leaves the
previous version readable. The commit marker records each bucket's location and size. The bucket
count scales with the table, so upserting n keys writes at most n buckets of bounded size.
In a large table, unchanged rows are copied without a shuffle.

    totals/v000001/_bucket=2/  an unchanged bucket
    totals/v000007/_bucket=3/  all rows of a rewritten bucket
"""

import math
from collections.abc import Callable, Collection, Sequence
from copy import copy
from statistics import fmean
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelstats.session import borrowed_settings
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.scratch import ScratchFolder
from panelstats.sources.store import WRITE_SETTINGS, StoredTable
from panelstats.sources.tables import create_small_df

BUCKET_BYTES = 64 * 2**20
MAX_SAMPLED_FILES = 16
BROADCAST_KEY_BYTES = 16 * 2**20
KEY_OVERHEAD_BYTES = 32
MAX_BUCKETS_PER_TASK = 4
NUM_SALTS = 1024
# Copying without a shuffle adds files, so small or fragmented buckets are compacted instead.
COALESCE_BYTES = 16 * 2**20
MAX_FILES_PER_BUCKET = 8
# The broadcast size of one Bloom filter word, and the maximum key bytes it can filter effectively.
BYTES_PER_WORD = 32
KEY_BYTES_PER_WORD = 2048
# For wide rows, whole-stage codegen produces a method that is too large to run efficiently.
BUCKET_SETTINGS = WRITE_SETTINGS | {"spark.sql.codegen.hugeMethodLimit": "2000"}


class KeyedTable(StoredTable):
    """A table bucketed on its lookup columns, ``bucket_keys``, which default to all of ``keys``.

    ``bucket_bytes`` is the target bucket size. It defaults to the value used by the last write, or
    64 MB. The table is rebucketed when the average bucket exceeds twice that size. Even a small
    table has one bucket per core or shuffle partition, whichever is fewer. Pass ``buckets`` to use
    a fixed bucket count instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        keys: Sequence[str],
        bucket_keys: Sequence[str] | None = None,
        buckets: int | None = None,
        bucket_bytes: int | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.bucket_keys = list(bucket_keys or keys)
        self._buckets = buckets
        self._bucket_bytes = bucket_bytes

    def sized(self, bucket_bytes: int | None) -> Self:
        """Return a handle to the same table, overriding the target bucket size if one is given."""
        table = copy(self)
        table._bucket_bytes = bucket_bytes or self._bucket_bytes
        return table

    def replace(
        self,
        rows: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        source: str | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the whole table.

        Bucketing uses the same hash as Spark's shuffle. Rows that were just ``grouped`` by the
        bucket keys skip a second shuffle if each partition maps to only a few buckets.
        """
        state = self._new_state(rows) | {"source": source}
        buckets_per_task = state["buckets"] // math.gcd(
            state["buckets"], self._shuffle_partitions()
        )
        self._write(
            rows,
            state,
            audit,
            in_place=grouped and buckets_per_task <= MAX_BUCKETS_PER_TASK,
        )

    def append(self, rows: DataFrame, source: str) -> None:
        self.upsert(rows, source=source)

    def upsert(
        self, rows: DataFrame, deleted: Column | bool = False, source: str | None = None
    ) -> None:
        """Upsert each row, replacing all stored rows for its key; delete them where ``deleted``.

        The input keys must be unique and non-null. The operation is idempotent.
        """
        state = self._state() if self.exists() else self._new_state(rows)
        with ScratchFolder(self.spark) as scratch:
            changes = scratch.hold(rows.withColumn("_deleted", lit(deleted)))
            key_bytes_by_bucket = self._key_bytes(
                self._bucketed(changes, state), self.keys
            )
            existing = self._rows(state, key_bytes_by_bucket)
            key_bytes = sum(key_bytes_by_bucket.values())
            unchanged, candidates = _prefilter_by_keys(
                _add_salt(existing), changes.select(self.keys), key_bytes
            )
            unmatched = _skew_safe_join(
                candidates, changes.select(self.keys), key_bytes, "anti"
            )
            upserts = changes.filter("NOT _deleted").select(unmatched.columns)
            if in_place := self._worth_copying(existing, state, key_bytes_by_bucket):
                upserts = self._gathered(upserts, state)
                unmatched = (
                    unmatched
                    if key_bytes <= BROADCAST_KEY_BYTES
                    else self._gathered(unmatched, state)
                )
            merged = unchanged.drop("_salt").unionByName(unmatched).unionByName(upserts)
            unchanged_folders = {
                b: name
                for b, name in state["folders"].items()
                if b not in key_bytes_by_bucket
            }
            self._write(
                merged,
                state | {"source": source, "folders": unchanged_folders},
                in_place=in_place,
            )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to keys in ``among``; see ``bucket_keys``."""
        state = self._state()
        if among is None:
            return self._rows(state, state["folders"])
        key_bytes_by_bucket = self._key_bytes(
            self._bucketed(among, state), among.columns
        )
        key_bytes = sum(key_bytes_by_bucket.values())
        _, candidates = _prefilter_by_keys(
            _add_salt(self._rows(state, key_bytes_by_bucket)), among, key_bytes
        )
        return _skew_safe_join(candidates, among, key_bytes, "semi")

    @staticmethod
    def _worth_copying(
        existing: DataFrame, state: dict, buckets: Collection[str]
    ) -> bool:
        total_bytes = sum(state.get("bytes", {}).get(bucket, 0) for bucket in buckets)
        max_files = MAX_FILES_PER_BUCKET * len(buckets)
        return total_bytes > COALESCE_BYTES and len(existing.inputFiles()) <= max_files

    def _gathered(self, rows: DataFrame, state: dict) -> DataFrame:
        return self._bucketed(rows, state).hint("rebalance", "_bucket").drop("_bucket")

    def _state(self) -> dict:
        """Return the latest commit marker, whose ``folders`` maps each bucket to its version."""
        return self._marker(self.version())

    def _shuffle_partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _new_state(self, rows: DataFrame) -> dict:
        """Build the initial table state, estimating the bucket count from the input file sizes."""
        target_bytes = self._size_in(self._state() if self.exists() else {})
        min_buckets = min(
            self._shuffle_partitions(), self.spark.sparkContext.defaultParallelism
        )
        num_buckets = self._buckets or min_buckets * max(
            round(_estimate_input_bytes(rows) / target_bytes / min_buckets), 1
        )
        layout = {"buckets": num_buckets, "bucket_bytes": target_bytes, "folders": {}}
        return {"schema": rows.schema.jsonValue()} | layout

    def _size_in(self, state: dict) -> int:
        return self._bucket_bytes or state.get("bucket_bytes", BUCKET_BYTES)

    def _live(self) -> list[str]:
        if not (latest_version := next(self._finished(), None)):
            return []
        return list(
            dict.fromkeys(
                [*self._marker(latest_version)["folders"].values(), latest_version]
            )
        )

    def _bucketed(self, rows: DataFrame, state: dict) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).toNullable()
        key_hash = F.hash(
            *(col(key).cast(schema[key].dataType) for key in self.bucket_keys)
        )
        return rows.withColumn("_bucket", pmod(key_hash, lit(state["buckets"])))

    @staticmethod
    def _key_bytes(bucketed: DataFrame, keys: Sequence[str]) -> dict[str, int]:
        key_bytes = F.sum(
            octet_length(struct(*keys).cast("string")) + KEY_OVERHEAD_BYTES
        )
        return dict(
            bucketed.groupBy(col("_bucket").cast("string")).agg(key_bytes).collect()
        )

    def _write(self, rows: DataFrame, state: dict, audit=None, in_place=False) -> None:
        """Commit complete buckets alongside those in ``state``, rebucketing if oversized."""
        version, state = self._draft(rows, state, in_place)
        if audit:
            audit(self._rows(state, state["folders"]))
        total_bytes = sum(state["bytes"].values())
        target_bytes = self._size_in(state)
        # Tiny files are mostly Parquet footer, which rebucketing cannot shrink, so only rebucket
        # if the table has grown or the target size has changed.
        can_rebucket = total_bytes > 2 * state.get(
            "divided_at", 0
        ) or target_bytes != state.get("bucket_bytes")
        if (
            not self._buckets
            and can_rebucket
            and total_bytes > 2 * target_bytes * state["buckets"]
        ):
            rebucketed_state = state | {
                "buckets": math.ceil(total_bytes / target_bytes),
                "folders": {},
            }
            version, state = self._draft(
                self._rows(state, state["folders"]), rebucketed_state
            )
            state["divided_at"] = sum(state["bytes"].values())
        self._mark(version, state | {"bucket_bytes": target_bytes})

    def _draft(
        self, rows: DataFrame, state: dict, in_place: bool = False
    ) -> tuple[str, dict]:
        """Stage an uncommitted version, and return its name and the resulting table state."""
        version = f"v{self._next_number():06d}"
        bucketed = self._bucketed(rows, state)
        folder = self.location / version
        partitioned = bucketed if in_place else bucketed.hint("rebalance", "_bucket")
        with borrowed_settings(rows.sparkSession, BUCKET_SETTINGS):
            partitioned.write.partitionBy("_bucket").parquet(str(folder))
        bucket_dirs = (
            entry for entry in folder.names() if entry.startswith("_bucket=")
        )
        written_sizes = {
            entry.removeprefix("_bucket="): (folder / entry).size()
            for entry in bucket_dirs
        }
        existing_sizes = {
            bucket: state.get("bytes", {}).get(bucket, 0) for bucket in state["folders"]
        }
        folders = state["folders"] | dict.fromkeys(written_sizes, version)
        return version, state | {
            "folders": folders,
            "bytes": existing_sizes | written_sizes,
        }

    def _rows(self, state: dict, buckets: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).toNullable().toDDL()
        paths = [
            str(self.location / version / f"_bucket={bucket}")
            for bucket, version in state["folders"].items()
            if bucket in buckets
        ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _estimate_input_bytes(rows: DataFrame) -> float:
    files = rows.inputFiles()
    sampled_files = files[:: 1 + len(files) // MAX_SAMPLED_FILES]
    sizes = [
        Location(rows.sparkSession, unquote(file)).size() for file in sampled_files
    ]
    return len(files) * fmean(sizes or [0])


def _add_salt(df: DataFrame) -> DataFrame:
    """Add a ``_salt`` from each row's index in its file, which avoids reading any data column."""
    row_index = col("_metadata.row_index") if df.inputFiles() else lit(0)
    return df.withColumn("_salt", row_index % NUM_SALTS)


def _prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, key_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and candidate matches for ``keys``.

    When the keys are too large to broadcast, a Bloom filter of bounded size is broadcast instead,
    so that few non-matching rows are shuffled. Each key sets three bits of one word.
    """
    num_words = BROADCAST_KEY_BYTES // BYTES_PER_WORD
    if not BROADCAST_KEY_BYTES < key_bytes <= num_words * KEY_BYTES_PER_WORD:
        return rows.limit(0), rows
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in keys.columns)
    )
    word_index = pmod(shiftright("_hash", 18), lit(num_words)).alias("_word")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bitmask = expr(" | ".join(bit_exprs))
    bloom_filter = (
        keys.select(key_hash.alias("_hash"))
        .groupBy(word_index)
        .agg(bit_or(bitmask).alias("_set"))
    )
    probed = rows.withColumn("_hash", key_hash).select("*", word_index)
    probed = probed.join(broadcast(bloom_filter), "_word", "left")
    might_match = col("_set").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(~might_match).select(rows.columns), probed.filter(
        might_match
    ).select(rows.columns)


def _skew_safe_join(
    salted: DataFrame, keys: DataFrame, key_bytes: int, how: str
) -> DataFrame:
    """Run a semi or anti join, avoiding skew by broadcasting small key sets or else salting."""
    columns = salted.drop("_salt").columns
    if key_bytes <= BROADCAST_KEY_BYTES:
        return salted.join(broadcast(keys), keys.columns, how).select(columns)
    matched_keys = (
        salted.select(*keys.columns, "_salt")
        .distinct()
        .join(keys, keys.columns, "semi")
    )
    return salted.join(matched_keys, matched_keys.columns, how).select(columns)
