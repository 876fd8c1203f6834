"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is scanned several times is materialized there as Parquet. This truncates its lineage,
protects it from executor loss, and enables column pruning in later scans.
"""

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache
from threading import Lock
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from panelstats.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_DIRECT_COLLECT_ROWS = 10_000
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 40 * 2**20

Result = TypeVar("Result")


@dataclass
class _Scope:
    folders: list["ScratchFolder"] = field(default_factory=list)
    results: dict = field(default_factory=dict)
    locks: dict = field(default_factory=dict)


_scope: ContextVar[_Scope] = ContextVar("scratch_scope")


def _current_scope() -> _Scope:
    """Return the active scope, or a new one outside ``scratch_scope`` so nothing is retained."""
    return _scope.get(_Scope())


class ScratchFolder(Location):
    """A randomly named temporary folder. It is the only kind of path the library ever deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str = "table"):
        super().__init__(
            spark, f"{_get_shared_root(spark)}/panelstats-{purpose}-{uuid.uuid4().hex}"
        )
        self._held = 0
        _current_scope().folders.append(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write the rows to this folder and read them back, deleting any previous write."""
        self._held += 1
        path = str(self / f"rows-{self._held}")
        rows.write.parquet(path)
        if self._held > 1:
            _delete_scratch_dir(self / f"rows-{self._held - 1}")
        return self.spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        _delete_scratch_dir(self)


def _delete_scratch_dir(scratch_dir: Location) -> None:
    fs, path = scratch_dir.hadoop()
    fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch folder and read them back, so they are computed only once."""
    return ScratchFolder(rows.sparkSession).hold(rows)


def fits_size_limits(df: DataFrame, rows: int, size: int) -> bool:
    """Return whether a materialized table has at most ``rows`` rows and ``size`` bytes as JSON."""
    if df.count() > rows:
        return False
    return (df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0) <= size


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary in driver memory if it is small, otherwise in a scratch folder.

    Only a limited number of rows is collected directly. A larger summary is written out and
    checked against the size limits first.
    """
    collect_limit = min(MAX_DIRECT_COLLECT_ROWS, BROADCAST_ROWS)
    arrow_table = summary.limit(collect_limit + 1).toArrow()
    if arrow_table.num_rows > collect_limit or arrow_table.nbytes > BROADCAST_BYTES:
        folder = ScratchFolder(summary.sparkSession)
        materialized = folder.hold(summary)
        if not fits_size_limits(materialized, BROADCAST_ROWS, BROADCAST_BYTES):
            return materialized
        with folder:
            arrow_table = materialized.toArrow()
    return summary.sparkSession.createDataFrame(arrow_table, summary.schema)


def as_lookup(summary: DataFrame) -> DataFrame:
    """Materialize a summary as a lookup table for joining to a large DataFrame.

    It is broadcast only if its measured size is small. Otherwise the join shuffles a plain scan,
    which lets adaptive query execution split skewed partitions on the other side.
    """
    materialized = materialize_summary(summary)
    return broadcast(materialized) if materialized.isLocal() else materialized


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    DataFrames built inside the block may read from them, so write or collect results first.
    """
    scope = _Scope()
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope.folders:
            folder.discard()


def memoize_in_scope(
    key: Hashable, compute: Callable[[], Result], is_valid: Callable[[Result], bool]
) -> Result:
    """Return the current scope's cached result for ``key``, computing it if missing or invalid."""
    scope = _current_scope()
    with scope.locks.setdefault(key, Lock()):
        if key not in scope.results or not is_valid(scope.results[key]):
            scope.results[key] = compute()
    return scope.results[key]


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_root().name


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="panelstats-", ignore_cleanup_errors=True)
