"""Distributed connected components, computed without collecting the graph to the driver.

Large-star and small-star steps alternate, as in Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Neither step adds edges, and a chain of n nodes takes about log n iterations.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from panelstats.llm.joins import with_group_aggregates
from panelstats.sources.scratch import ScratchFolder


def find_connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns, with ``node > root``. Roots have no row of their own.
    Every step is materialized in ``scratch``, which also stores the result.
    """
    edges = scratch.hold(edges.distinct())
    while not _has_converged(edges):
        edges = scratch.hold(_small_star(scratch.hold(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], {"least": F.min("root")}, ["root"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "root > node"
    )
    return larger_neighbours.select(
        col("root").alias("node"), least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        count("*").alias("degree"), F.min("root").alias("least")
    )
    return degrees.filter("least < node AND degree > 1").count() == 0


def compute_local_components(
    left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce a task's edges to one per non-root node, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
