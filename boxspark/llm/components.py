"""Distributed connected components over an edge list.

Each task contracts its partition of the edges into a star forest. Between contractions, one
large-star and one small-star step (Kiveris et al., "Connected Components in MapReduce and Beyond")
merge the forests. No step adds edges or collects all edges of a high-degree node in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.llm.arrays import Batches
from boxspark.operators.distribution import prepare_for_skew_join
from boxspark.storage import Store

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two non-null long columns. Direction, duplicates and self-loops are ignored.
    """
    endpoints = edges.toDF("a", "b").filter("a != b")
    edges = store(
        endpoints.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        )
    )
    while True:
        n_partitions = edges.count() // EDGES_PER_TASK + 1
        partitioned = edges.repartition(n_partitions)
        edges = store(partitioned.mapInArrow(_contract, "node long, root long"))
        if n_partitions == 1 or _is_forest_of_stars(edges):
            return edges
        edges = store(_small_star(store(_large_star(edges))))


def _contract(batches: Batches) -> Batches:
    pairs = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not pairs:
        return
    nodes, (left, right) = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    non_root = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[non_root], "root": nodes[roots[non_root]]})


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent, and that parent is a root."""
    roles = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, below)")
    degrees = roles.groupBy("node").agg(
        F.max("below").alias("below"), F.count("*").alias("edges")
    )
    return degrees.filter("below = 1 AND edges > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _with_min_neighbour(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_with_min_neighbour(edges), "node")
    new_edges = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()
