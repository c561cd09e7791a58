"""Connected components, each identified by its smallest node id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.operators.side_table import MaterializedTable
from pairsim.sources.scratch import materialize


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node 0 to `n_nodes` - 1, for edges that fit in one task."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return the `root` of every `node` that is not the smallest in its component.

    Each iteration makes every node's smallest neighbour its parent, shortcuts the node to its grandparent, and moves
    its other edges to the parents (Liu and Tarjan, 2019). Path lengths halve with every iteration. Each iteration is
    materialized, so losing an executor recomputes at most that iteration.
    """

    def orient_edge(src, dst) -> list:
        return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]

    edges = edge_list.select(orient_edge(*edge_list.columns)).filter(
        F.col("node") != F.col("root")
    )
    while True:
        parents = MaterializedTable(
            edges.groupBy("node").agg(F.min("root").alias("hook")), "hooks"
        )
        with_parent = parents.join_to(edges, ["node"], spread_by=["root"])
        with_parent = with_parent.selectExpr(
            "node AS upper", "hook AS upper_hook", "root AS node"
        )
        is_parent = F.col("upper_hook") == F.col("node")
        endpoints = orient_edge(
            F.when(is_parent, F.col("upper")).otherwise(F.col("upper_hook")),
            F.coalesce("hook", "node"),
        )
        updated_edges = materialize(
            parents.join_to(with_parent, ["node"], "left", spread_by=["upper"])
            .select(*endpoints, (~is_parent | F.isnotnull("hook")).alias("moved"))
            .filter(F.col("node") != F.col("root"))
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved")),
            "links",
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges
