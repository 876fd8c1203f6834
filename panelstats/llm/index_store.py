"""Persist a vector index across Spark sessions and append new vectors to it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelstats.llm.neighbours import VectorIndex, build_index_entries
from panelstats.llm.projection_forest import ProjectionForest
from panelstats.llm.vectors import to_list_array, to_matrix
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.store import StoredTable


class IndexStore:
    """Stores an index's ``entries`` and ``trees`` in a directory. Supports one writer at a time.

    The trees are written last, so an interrupted ``save`` leaves no index and can be retried. Each
    tree is stored as one row, whose size is bounded by the index settings.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self._folder = folder = Location(spark, path)
        self._entries = StoredTable(spark, folder / "entries")
        self._trees = StoredTable(spark, folder / "trees")

    def exists(self) -> bool:
        return self._trees.exists()

    def save(self, index: VectorIndex) -> None:
        """Save the index, raising ``FileExistsError`` if one is already stored."""
        if self.exists():
            raise FileExistsError(f"An index is already stored at {self._folder}")
        forest = index.forest
        num_trees = len(index.forest.offsets)
        trees = {
            "tree": np.arange(num_trees),
            "normals": to_list_array(forest.normals.reshape(num_trees, -1)),
            "offsets": to_list_array(forest.offsets),
            "leaves_to_visit": np.full(num_trees, index.leaves_to_visit),
        }
        self._entries.replace(index.entries)
        self._trees.replace(self._folder.spark.createDataFrame(pa.table(trees)))

    def load(self) -> VectorIndex:
        """Load a snapshot of the index that is unaffected by later appends."""
        trees = self._trees.read().toArrow().sort_by("tree")
        offsets = to_matrix(trees["offsets"])
        forest = ProjectionForest(
            to_matrix(trees["normals"]).reshape(*offsets.shape, -1), offsets
        )
        return VectorIndex(
            self._entries.read(), forest, trees["leaves_to_visit"][0].as_py()
        )

    def add(self, vectors_df: DataFrame, batch_id: str) -> None:
        """Index new vectors using the stored trees, without reading or rewriting existing entries.

        Rows are handled as in ``build_index_entries``. Replaying the latest ``batch_id``, as a
        restarted job does, is a no-op. Vectors whose data type differs from the stored type are
        rejected, since rounding them would change their scores. The trees are not refitted, so
        measure ``recall`` if the new vectors have a different distribution.
        """
        index = self.load()
        stored_type, input_type = (
            df.select("embedding").dtypes[0][1] for df in (index.entries, vectors_df)
        )
        if stored_type != input_type:
            raise ValueError(
                f"The index holds vectors of {stored_type}, not {input_type}"
            )
        self._entries.append(build_index_entries(vectors_df, index.forest), batch_id)
