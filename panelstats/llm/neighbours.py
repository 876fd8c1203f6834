"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

1. The trees' hyperplanes are fitted on a bounded sample. Every row is then indexed by storing its
   leaf id for each tree alongside its vector.
2. Each query traverses all trees with a single priority queue and probes a fixed number of leaves.
   The probe count is calibrated against brute force, so it is small for well-structured vectors.
3. Queries are broadcast in fixed-size blocks. Each task computes exact similarities between its
   vectors and the queries probing their leaves, and only its top results per query are shuffled.

Indexed vectors are never shuffled, so even a leaf holding a third of them causes no task skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    exists,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from panelstats.llm.batches import map_arrow_slices
from panelstats.llm.projection_forest import ProjectionForest
from panelstats.llm.reranking import QueryBlock, l2_normalize_rows
from panelstats.llm.vectors import (
    most_common_length,
    is_bounded,
    to_list_array,
    to_matrix,
)
from panelstats.sources.scratch import ScratchFolder, materialize

DEFAULT_K = 5
BLOCK_BYTES = 32 * 2**20
CHUNK_BYTES = 16 * 2**20
LEAVES_SCHEMA = "leaves array<int>"
NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for fitting the forest and tuning the probe count.

    Trees are fitted on at most ``sample_rows`` vectors, with ``leaf_rows`` distinct vectors per
    leaf. The probe count is the number of leaves that ``trial_queries`` sampled vectors need to
    reach ``target_recall`` on their true top ``neighbours`` within the sample. The full table is
    denser than the sample, so its neighbours are closer and tend to need fewer probes.
    """

    trees: int = 16
    sample_rows: int = 16_384
    leaf_rows: int = 32
    trial_queries: int = 256
    neighbours: int = DEFAULT_K
    target_recall: float = 0.98
    seed: int = 42


@dataclass(frozen=True)
class VectorIndex:
    """An index over ``entries``, a persisted table of ``vec_id``, ``embedding`` and ``leaves``."""

    entries: DataFrame
    forest: ProjectionForest
    leaves_to_visit: int

    def search(
        self, queries: DataFrame, k: int = DEFAULT_K, exact: bool = False
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k results.

        Queries have ``vec_id`` and ``embedding`` columns and are filtered as in ``build_index``.
        The score is double-precision cosine similarity, with ties broken by the smaller id. Entries
        with the query's own id are excluded, and queries with the same id share one result list. A
        query has fewer than k results only if the index has too few entries. ``exact`` runs a
        brute-force search over all entries.
        """
        if k < 1:
            raise ValueError("A search must ask for at least one neighbour")
        with ScratchFolder(queries.sparkSession) as scratch:
            valid_queries = _filter_valid_vectors(queries).filter(
                F.size("embedding") == self.forest.normals.shape[-1]
            )
            valid_queries = scratch.hold(valid_queries.select("vec_id", "embedding"))
            results = self._nearest(valid_queries, k, exact)
            complete_ids = results.filter(col("rank") == k).select("query_id")
            incomplete_queries = valid_queries.join(
                complete_ids, expr("vec_id = query_id"), "left_anti"
            )
            if exact or incomplete_queries.isEmpty():
                return results
            fallback_results = self._nearest(incomplete_queries, k, exact=True)
        return results.join(complete_ids, "query_id", "left_semi").union(
            fallback_results
        )

    def recall(self, queries: DataFrame, k: int = DEFAULT_K) -> float | None:
        """Return recall@k against exact search, or None if there are no true neighbours."""
        ground_truth, approximate = (
            self.search(queries, k, exact) for exact in (True, False)
        )
        hits = approximate.select("query_id", "vec_id", lit(1).alias("hit")).distinct()
        joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
        return joined.agg(avg(coalesce("hit", lit(0)))).first()[0]

    def _nearest(self, queries: DataFrame, k: int, exact: bool) -> DataFrame:
        spark, forest = queries.sparkSession, self.forest
        num_probes = forest.leaves_per_tree if exact else self.leaves_to_visit

        def select_leaves(batch: pa.RecordBatch) -> dict:
            if exact:
                return {
                    "leaves": to_list_array(
                        np.tile(np.arange(num_probes), (len(batch), 1))
                    )
                }
            unit_vectors = l2_normalize_rows(to_matrix(batch["embedding"]))
            return {
                "leaves": to_list_array(forest.first_leaves(unit_vectors, num_probes))
            }

        with ScratchFolder(spark) as scratch, ScratchFolder(spark) as results_dir:
            routed_queries = map_arrow_slices(
                queries, select_leaves, LEAVES_SCHEMA, ["embedding"], queries.columns
            )
            routed_queries = scratch.hold(
                routed_queries.withColumn("serial", monotonically_increasing_id())
            )
            block_size = BLOCK_BYTES // QueryBlock.bytes_per_query(
                forest.normals.shape[-1], num_probes
            )
            results_dir.create_folder()
            for block in _iter_query_blocks(routed_queries, max(block_size, 1)):
                broadcast_block = spark.sparkContext.broadcast(block)
                local_top_k = self.entries.mapInArrow(
                    partial(_scan, block=broadcast_block, k=k), NEIGHBOURS_SCHEMA
                )
                local_top_k.write.parquet(str(results_dir), mode="append")
                broadcast_block.destroy()
            return materialize(
                _merge_top_k(
                    spark.read.schema(NEIGHBOURS_SCHEMA).parquet(str(results_dir)), k
                )
            )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns; other columns are ignored.

    A row is dropped if its id is null, or if its vector is null, empty or zero, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate rows appear once in
    search results. Empty input produces an index that returns no results.
    """
    index_dir = ScratchFolder(vectors.sparkSession, "index")
    valid_vectors = _filter_valid_vectors(vectors).select("vec_id", "embedding")
    dim = most_common_length(valid_vectors, F.size("embedding"))
    valid_vectors = valid_vectors.filter(F.size("embedding") == dim)
    sample = _sample_unit_vectors(valid_vectors, settings) if dim else np.empty((0, 0))
    forest = ProjectionForest.fit(
        sample, settings.trees, settings.leaf_rows, settings.seed
    )
    entries = index_dir.hold(build_index_entries(vectors, forest))
    return VectorIndex(entries, forest, _tune_probe_count(forest, sample, settings))


def build_index_entries(vectors: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Return the valid vectors with their leaf assignments in a ``leaves`` column.

    Rows are filtered as in ``build_index``, and vectors must match the forest's dimension.
    """

    def assign_leaves(batch: pa.RecordBatch) -> dict:
        return {
            "leaves": to_list_array(
                forest.leaves(l2_normalize_rows(to_matrix(batch["embedding"])))
            )
        }

    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == forest.normals.shape[-1]
    )
    return map_arrow_slices(
        valid_vectors,
        assign_leaves,
        LEAVES_SCHEMA,
        ["embedding"],
        valid_vectors.columns,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid_embedding = is_bounded("embedding") & exists("embedding", lambda x: x != 0)
    typed_vectors = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    return typed_vectors.filter(col("vec_id").isNotNull() & is_valid_embedding)


def _sample_unit_vectors(vectors: DataFrame, settings: IndexSettings) -> np.ndarray:
    """Sample the lowest-hash rows as unit vectors, sorting only about twice the sample size."""
    row_hash = xxhash64(lit(settings.seed), "vec_id", "embedding")
    hashed = vectors.withColumn("draw", row_hash / 2.0**64 + 0.5)
    num_rows, min_hash = hashed.agg(count("*"), F.min("draw")).first()
    candidates = hashed.filter(
        col("draw") <= max(2 * settings.sample_rows / num_rows, min_hash)
    ).distinct()
    sample = candidates.orderBy("draw").limit(settings.sample_rows).toArrow()
    return l2_normalize_rows(to_matrix(sample["embedding"]))


def _tune_probe_count(
    forest: ProjectionForest, sample: np.ndarray, settings: IndexSettings
) -> int:
    """Increase the probe count until the calibration queries reach the target recall."""
    queries = sample[: settings.trial_queries]
    k = min(settings.neighbours, len(sample) - 1)
    if k < 1:
        return 1
    similarities = queries @ sample.T
    np.fill_diagonal(similarities, -np.inf)
    neighbour_leaves = forest.leaves(sample)[
        np.argpartition(similarities, -k, axis=1)[:, -k:]
    ]
    retrieved = np.zeros(neighbour_leaves.shape[:2], bool)
    for num_probes, leaves in enumerate(
        zip(*map(forest.search_order, queries)), start=1
    ):
        retrieved |= (neighbour_leaves == np.reshape(leaves, (-1, 1, 1))).any(axis=2)
        if retrieved.mean() >= settings.target_recall:
            break
    return num_probes


def _iter_query_blocks(queries: DataFrame, size: int) -> Iterator[pa.Table]:
    """Yield blocks of at most ``size`` queries. ``serial`` must be persisted and unique."""
    bucket_expr = expr(f"serial div {size}")
    groups, remaining_capacity = [], 0
    for bucket, num_queries in sorted(queries.groupBy(bucket_expr).count().collect()):
        if num_queries > remaining_capacity:
            groups.append([])
            remaining_capacity = size
        groups[-1].append(bucket)
        remaining_capacity -= num_queries
    for group in groups:
        in_block = col("serial").between(group[0] * size, (group[-1] + 1) * size - 1)
        yield queries.filter(in_block).toArrow()


def _scan(
    batches: Iterable[pa.RecordBatch], block: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield top-k results per chunk, combining batches so leaves have enough rows for a matmul."""
    batches = iter(batches)
    queries = QueryBlock(block.value)
    for first_batch in batches:
        chunk = [first_batch, *islice(batches, CHUNK_BYTES // first_batch.nbytes)]
        yield queries.nearest(pa.Table.from_batches(chunk), k)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's deduplicated top k. Spark also applies the limit before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", dense_rank().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()
