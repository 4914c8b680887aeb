"""Connected components via alternating star operations (Kiveris et al., SoCC 2014), using DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltrace.llm.staging import Stage
from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import exprs


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root ``node`` of the undirected ``(a, b)`` edges to ``root``, the smallest node in its component.

    The number of iterations is logarithmic in the length of the longest chain. A node's neighbours are aggregated
    to their minimum and never collected, so a single component can span any fraction of the graph.
    """
    edges = stage(
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while True:
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        min_parents = (
            edges.groupBy("node")
            .agg(*exprs("min(parent)"))
            .toDF("parent", "grandparent")
        )
        large_star = stage(
            lookup_join(edges, min_parents, "parent").selectExpr(
                "node",
                "coalesce(grandparent, parent) AS parent",
                "grandparent IS NOT NULL AS moved",
            )
        )
        not_converged = "bool_or(moved) OR min(parent) < max(parent) AS unsettled"
        roots = stage(
            large_star.groupBy("node").agg(*exprs("min(parent) AS root", not_converged))
        )
        if not roots.where("unsettled").count():
            return roots.drop("unsettled")
        # Small-star: connect each node's smaller neighbours to its minimum neighbour.
        small_star = lookup_join(
            large_star,
            roots.where("unsettled"),
            "node",
            how="inner",
            where="parent != root",
        )
        edges = (
            roots.select("node", "root")
            .union(small_star.select("parent", "root"))
            .toDF("node", "parent")
        )
        edges = stage(edges.distinct())
