"""Distributed and task-local connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.lookups import look_up
from meterflow.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``root``, map each non-root node to the smallest in its component.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a forest of stars, which takes
    a logarithmic number of iterations in practice. Neighbours are reduced by partial aggregation, never collected.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node 0 .. num_nodes - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = look_up(edges, min_neighbours, "root", "left", spread=["node"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = look_up(edges, _find_min_neighbours(edges), "node", spread=["root"])
    return joined.select(
        new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and that no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    return (
        endpoints.groupBy("id")
        .agg((F.sum("as_node") + F.max("as_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )
