"""Cluster contents into families of edits: the connected components of the match graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltrace.operators.similarity import (
    HOT_SCENE_THRESHOLD,
    build_feature_sets,
    compute_pairwise_overlaps,
    rank_scenes,
)
from reeltrace.operators.skew import lookup_join
from reeltrace.runtime import materialize, materialize_with_metric, exprs, spill
from reeltrace.settings import MatchRule

EDGES_PER_BLOCK = 1_000_000


def cluster_families(
    fingerprints: DataFrame,
    percent: int = MatchRule.sample_percent,
    hot_threshold: int = HOT_SCENE_THRESHOLD,
) -> DataFrame:
    """Return each fingerprinted ``file_md5`` with its family, the family size and its degree in the match graph.

    Feature sets of equal size with the same hot scenes, enough for a match, are *equivalent* (``twins``).
    One representative per group is used for edges that hot scenes alone produce, which avoids a pair explosion
    on near-duplicates. Only edges that need a non-hot scene are computed individually. ``hot_threshold`` never
    changes the result.
    """
    feature_sets = build_feature_sets(
        fingerprints.selectExpr("file_md5", "n_files", "hashes")
    )
    hot_scenes = f"sort_array(filter(scenes, part -> part.n_samples > {hot_threshold}))"
    hot_features = f"flatten(transform({hot_scenes}, part -> sequence(part.scene + 1, part.scene + part.n)))"
    ranked, has_equivalent_sets = materialize_with_metric(
        rank_scenes(feature_sets, MatchRule(percent, percent), mutual=True)
        .selectExpr("*", f"{hot_features} AS common")
        .selectExpr(
            "*",
            "IF(100L * size(common) >= needed, md5(concat(size, string(common))), NULL) AS twins",
        ),
        "count(twins) > 0",
    )
    pairwise_edges = materialize(
        compute_pairwise_overlaps(
            ranked, percent, through=f"n_samples <= {hot_threshold}"
        )
        .where(
            "100L * size(array_intersect(s.common, e.common)) < greatest(s.needed, e.needed)"
        )
        .selectExpr("s.item AS a", "e.item AS b")
    )
    edges = pairwise_edges
    partial_degrees = pairwise_edges.selectExpr(
        "explode(array(a, b)) AS item", "1L AS n"
    )
    if has_equivalent_sets:
        hot_edges, hot_degrees = _build_equivalent_set_edges(
            ranked.where("twins IS NOT NULL"), percent, hot_threshold
        )
        edges = edges.union(hot_edges)
        partial_degrees = partial_degrees.union(hot_degrees)

    degrees = partial_degrees.groupBy("item").agg(*exprs("sum(n) AS n"))
    members = materialize(
        feature_sets.join(degrees, "item", "left")
        .join(connected_components(edges).toDF("item", "component"), "item", "left")
        .selectExpr(
            "file_md5",
            "n_files",
            "coalesce(component, item) AS component",
            "coalesce(n, 0) AS n_links",
        )
    )
    totals = members.groupBy("component").agg(
        *exprs(
            "min(file_md5) AS family_md5",
            "count(*) AS family_size",
            "sum(n_files) AS family_files",
        )
    )
    return lookup_join(members, totals, "component").selectExpr(
        "file_md5", "family_md5", "family_size", "family_files", "n_links"
    )


def connected_components(edges: DataFrame, block: int = EDGES_PER_BLOCK) -> DataFrame:
    """Label each ``node`` of numeric ``(a, b)`` edges with a representative of its connected ``component``.

    Each task finds the local components of one block of edges. Every node is then assigned to one of its
    local components, and the graph is contracted to the edges between them for the next iteration.
    """
    contractions = []
    for seed in count():
        edges, n_edges = materialize_with_metric(edges.selectExpr("a", "b"), "count(*)")
        n_blocks = n_edges // block + 1
        local_roots = materialize(
            edges.repartition(n_blocks, "a", "b").mapInArrow(
                lambda batches, seed=seed: _find_block_roots(batches, seed),
                "node BIGINT, root BIGINT, rank BIGINT",
            )
        )
        if n_blocks == 1:
            break
        assignments = spill(
            local_roots.groupBy("node").agg(*exprs("min_by(root, rank) AS merged"))
        )
        contractions.append(assignments)
        endpoints = lookup_join(
            local_roots.join(assignments, "node"),
            assignments.toDF("root", "other"),
            "root",
        )
        cross_edges = endpoints.where("merged != other")
        edges = spill(
            cross_edges.selectExpr(
                "least(merged, other) a", "greatest(merged, other) b"
            ).distinct()
        )

    components = local_roots.selectExpr("node", "root AS component")
    for assignments in reversed(contractions):
        resolved = lookup_join(
            assignments, components.toDF("merged", "component"), "merged"
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, merged) AS component"
        )
    return components


def _build_equivalent_set_edges(
    feature_sets: DataFrame, percent: int, hot_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges connecting the sets that match on hot scenes alone, and each set's number of such matches."""
    groups = feature_sets.groupBy("twins").agg(
        *exprs("min(item) AS item", "count(*) AS n_twins")
    )
    representatives = materialize(
        feature_sets.join(groups.drop("twins"), "item").selectExpr(
            "* EXCEPT (features)", "common AS features"
        )
    )
    edges = compute_pairwise_overlaps(
        representatives, percent, through=f"n_samples > {hot_threshold}"
    )
    edges = materialize(
        edges.selectExpr(
            "s.item AS a", "e.item AS b", "s.n_twins AS n_a", "e.n_twins AS n_b"
        )
    )
    external_degrees = (
        edges.selectExpr("stack(2, a, n_b, b, n_a) AS (item, n)")
        .groupBy("item")
        .agg(*exprs("sum(n) AS n"))
    )
    group_degrees = representatives.join(external_degrees, "item", "left").selectExpr(
        "twins", "item AS leader", "n_twins - 1 + coalesce(n, 0) AS n"
    )
    members = lookup_join(
        feature_sets.selectExpr("item", "twins"), group_degrees, "twins"
    )
    return edges.selectExpr("a", "b").union(
        members.selectExpr("item", "leader")
    ), members.selectExpr("item", "n")


def _find_block_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one block, mapping each node to its root: the component member with the lowest seeded hash."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    ranks, first_indices, inverse = np.unique(
        _splitmix64(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes, (left, right), root = (
        endpoints[first_indices],
        inverse.reshape(2, -1),
        np.arange(len(ranks)),
    )
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root], "rank": ranks[root]})


def _splitmix64(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Apply the bijective SplitMix64 hash. Without it, a chain in id order would shrink by only one node per iteration."""
    mixed = nodes.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).astype(np.int64)
