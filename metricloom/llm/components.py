"""Connected components by minimum-neighbor hooking and shortcutting (based on Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.session import materialize, release_materialized


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns, one per endpoint. Each iteration halves the depth of the current trees
    and never increases the edge count. To handle skew, the edges of a high-degree node are aggregated to a
    minimum before any shuffle, and joined only with materialized tables, where Spark can split them. Every
    iteration is materialized to shared storage, so losing an executor recomputes only part of one iteration.
    """
    edges = materialize(_orient_edges(input_edges.toDF("node", "root")), "edges")
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        # Shortcut: each node keeps a single edge, to its grandparent.
        shortcut_edges = _replace_with_parent(
            parents.withColumn("root", F.col("parent")), "root", parents
        )
        shortcut_edges = shortcut_edges.select(
            "node", "root", (F.col("root") != F.col("parent")).alias("has_moved")
        )
        # Move its other edges to its parent, then to the parents of both endpoints, dropping any self-loops.
        other_edges = (
            edges.join(parents, "node")
            .filter("root <> parent")
            .select(F.col("parent").alias("node"), "root")
        )
        other_edges = _orient_edges(
            _replace_with_parent(
                _replace_with_parent(other_edges, "node", parents), "root", parents
            )
        )
        previous_edges = edges
        edges = materialize(
            shortcut_edges.union(other_edges.withColumn("has_moved", F.lit(True))),
            "edges",
        )
        release_materialized(previous_edges, parents)
        if edges.filter("has_moved").isEmpty():
            return edges.drop("has_moved")


def _replace_with_parent(
    edges: DataFrame, endpoint_col: str, parents: DataFrame
) -> DataFrame:
    """Replace the given endpoint of each edge with its parent, if it has one."""
    joined = edges.join(parents.toDF(endpoint_col, "above"), endpoint_col, "left")
    return joined.withColumn(endpoint_col, F.coalesce("above", endpoint_col)).drop(
        "above"
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint to its smaller one, and drop self-loops."""
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.filter("node <> root").select(*endpoints)
