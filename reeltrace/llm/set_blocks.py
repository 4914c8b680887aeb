"""Shared framework for the exact set-similarity joins: blocking, candidate generation and link aggregation.

* Sets with the same size and bundles are deduplicated into one node. This covers exact duplicates and texts that
  differ only in words unique to them, such as a date.
* Nodes are assigned to *blocks* of bounded size, keeping similar sets together. Any assignment gives the same result.
* Two blocks form a *tile* only if prefix filtering can't rule out a link between them. A tile is one unit of work,
  so the comparisons for a large cluster of near duplicates are spread over many tasks.
* A tile returns each set's link count and a spanning forest, never the full list of matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.arrays import offsets_to_row_ids
from reeltrace.llm.components import connected_components
from reeltrace.llm.staging import Stage, stored, workspace
from reeltrace.operators.skew import semi_join, lookup_join
from reeltrace.runtime import exprs

BLOCK_SETS = 512
BLOCK_BUNDLES = 100_000

# SQL struct for one set in a block. The ``bundles`` column must hold the bundles to compare.
MEMBER = (
    "struct(node, size, copies, bundles.bundle AS bundles, bundles.weight AS weights)"
)

_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class Members:
    """An array of ``MEMBER`` structs as NumPy arrays. ``owners`` maps each entry of ``bundles`` to its set's index."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    owners: np.ndarray
    bundles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> Members:
        nodes, sizes, copies, bundles, weights = members.flatten()
        columns = (
            nodes,
            sizes,
            copies,
            bundles.offsets,
            bundles.flatten(),
            weights.flatten(),
        )
        nodes, sizes, copies, offsets, bundles, weights = (
            column.to_numpy() for column in columns
        )
        return cls(nodes, sizes, copies, offsets_to_row_ids(offsets), bundles, weights)

    def overlaps(self, other: Members) -> np.ndarray:
        """Return the total weight of the bundles that each of these sets shares with each set in ``other``."""
        shared_bundles = np.intersect1d(self.bundles, other.bundles)
        overlaps = np.zeros((len(self.nodes), len(other.nodes)))
        for start in range(0, len(shared_bundles), _MATRIX_COLUMNS):
            columns = shared_bundles[start : start + _MATRIX_COLUMNS]
            overlaps += self._matrix(columns) @ np.sign(other._matrix(columns)).T
        return overlaps.astype(np.int64)

    def _matrix(self, columns: np.ndarray) -> np.ndarray:
        column_indices = np.searchsorted(columns[:-1], self.bundles)
        present = columns[column_indices] == self.bundles
        matrix = np.zeros((len(self.nodes), len(columns)))
        matrix[self.owners[present], column_indices[present]] = self.weights[present]
        return matrix


@dataclass(frozen=True)
class Comparison:
    """The result of comparing a tile. ``linked`` is the adjacency matrix between its left and right sets."""

    left_nodes: np.ndarray
    left_copies: np.ndarray
    right_nodes: np.ndarray
    right_copies: np.ndarray
    linked: np.ndarray


def meets_jaccard_threshold(
    overlaps: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check ``100 * intersection >= percent * union`` in integer arithmetic, so ties with the threshold match."""
    return (100 + percent) * overlaps >= percent * (left_sizes[:, None] + right_sizes)


def find_linked_groups(
    sets: DataFrame, find_links: Callable[[DataFrame, Stage], DataFrame]
) -> DataFrame:
    """Return ``doc``, ``size``, ``n_links`` and the component's ``first`` document for each ``build_ordered_sets`` row.

    ``find_links`` receives ``node``, ``size``, ``bundles`` and the number of ``copies`` for each deduplicated set,
    and returns the same schema as :func:`compare_tiles`.
    """
    dedup_key = "IF(size(bundles) > 0, unhex(md5(concat(size, string(bundles.bundle)))), NULL) AS twins"
    with workspace(sets.sparkSession) as stage:
        sets = stage(sets.selectExpr("doc", "size", "bundles", dedup_key))
        aggregates = exprs(
            "min(doc) AS doc",
            "count(*) AS copies",
            "first(size) AS size",
            "first(bundles) AS bundles",
        )
        # Sort within partitions so that node ids are deterministic across task retries.
        deduplicated = (
            sets.where("twins IS NOT NULL")
            .groupBy("twins")
            .agg(*aggregates)
            .sortWithinPartitions("twins")
        )
        nodes = stage(deduplicated.withColumn("node", F.monotonically_increasing_id()))
        links = stage(
            find_links(nodes.select("node", "size", "copies", "bundles"), stage)
        )

        degrees = (
            links.groupBy("node")
            .agg(*exprs("sum(n_links) AS n_links"))
            .where("n_links > 0")
        )
        roots = connected_components(links.selectExpr("node AS a", "root AS b"), stage)
        joined = nodes.join(degrees, "node").join(roots, "node", "left")
        linked = stage(
            joined.selectExpr("twins", "doc", "n_links", "coalesce(root, node) AS root")
        )
        labelled = lookup_join(
            linked, linked.groupBy("root").agg(*exprs("min(doc) AS first")), "root"
        )
        all_docs = lookup_join(
            sets.select("doc", "size", "twins"),
            labelled.select("twins", "n_links", "first"),
            "twins",
        )
        return stored(
            all_docs.selectExpr(
                "doc",
                "size",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(first, doc) AS first",
            )
        )


def assign_blocks(
    nodes: DataFrame, percent: int, stage: Stage, sets_per_block: int, within: str = "0"
) -> DataFrame:
    """Add each set's ``block`` and its bucket's ``lead`` block. Sets share these only if they agree on ``within``.

    Each set is bucketed by its prefix bundle that occurs in the most prefixes. This keeps near duplicates together
    and separates sets that only share a common passage. Oversized buckets are split into blocks by hash.
    """
    prefixes = _explode_prefixes(
        nodes.selectExpr("*", f"{within} AS part", "size(bundles) AS n_bundles"),
        percent,
    )
    prefix_counts = prefixes.groupBy("bundle").agg(*exprs("count(*) AS n_prefixes"))
    bucketed = stage(
        lookup_join(
            prefixes.select("node", "part", "n_bundles", "bundle"),
            prefix_counts,
            "bundle",
        )
        .groupBy("node", "part", "n_bundles")
        .agg(*exprs("max(struct(n_prefixes, bundle)).bundle AS bundle"))
        .selectExpr("node", "n_bundles", "xxhash64(part, bundle) AS home")
    )
    n_blocks_sql = f"ceil(greatest(count(*) / {sets_per_block}, sum(n_bundles) / {BLOCK_BUNDLES})) AS n_blocks"
    with_block_counts = lookup_join(
        bucketed, bucketed.groupBy("home").agg(*exprs(n_blocks_sql)), "home"
    )
    block_sql = "xxhash64(home, pmod(xxhash64(node), n_blocks)) AS block"
    blocks = with_block_counts.selectExpr(
        "node", block_sql, "xxhash64(home, 0L) AS lead"
    )
    return stage(nodes.join(blocks, "node"))


def find_candidate_tiles(
    assigned: DataFrame, percent: int, partition: str = "0", probed: str = "array(0)"
) -> DataFrame:
    """Return the block pairs ``left <= right`` that may contain a link.

    The first shared bundle of two linked sets is in both prefixes, and each set's suffix from that bundle is large
    enough to meet the threshold. Frequent bundles sort last, so they generate no candidates. Each set is indexed
    under ``partition``, and searches the ``probed`` partitions for sets no larger than itself.
    """
    keyed = assigned.selectExpr("*", f"{partition} AS part", f"{probed} AS probed")
    bounds = exprs("max(remaining) AS remaining", "min(size) AS size")
    postings = (
        _explode_prefixes(keyed, percent)
        .groupBy("bundle", "block", "part", "probed")
        .agg(*bounds)
    )
    index = postings.where(
        f"{100 + percent} * remaining >= {2 * percent} * size"
    ).alias("smaller")
    probes = postings.withColumn("part", F.explode("probed")).alias("larger")
    positional_filter = f"{100 + percent} * least(smaller.remaining, larger.remaining) >= {percent} * (smaller.size + larger.size)"
    return (
        index.join(probes, ["part", "bundle"])
        .where(positional_filter)
        .selectExpr(
            "least(smaller.block, larger.block) AS left",
            "greatest(smaller.block, larger.block) AS right",
        )
        .distinct()
    )


def find_spanning_links(
    assigned: DataFrame,
    percent: int,
    stage: Stage,
    sets_per_block: int,
    compare: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Find enough links for exact components, with a tile count linear in the size of a near-duplicate cluster.

    Each block of a split bucket is first compared only with the bucket's lead block. Each large component found this
    way is reassigned to its own blocks, which are compared with all other blocks but never with each other.
    ``compare`` takes the sets with their block assignments, and the tiles to compare.
    """
    overflow_nodes = assigned.where("block != lead")
    if overflow_nodes.isEmpty():
        return compare(assigned, find_candidate_tiles(assigned, percent))
    split_buckets = semi_join(assigned, overflow_nodes, "lead")
    lead_tiles = split_buckets.selectExpr(
        "least(block, lead) AS left", "greatest(block, lead) AS right"
    ).distinct()
    lead_links = stage(compare(split_buckets, lead_tiles))
    roots = connected_components(lead_links.selectExpr("node AS a", "root AS b"), stage)
    large_components = roots.groupBy("root").count().where(f"count >= {sets_per_block}")
    clusters = (
        semi_join(roots, large_components, "root")
        .union(large_components.select("root", "root"))
        .toDF("node", "crowd")
    )
    nodes = stage(assigned.drop("block", "lead").join(clusters, "node", "left"))
    assigned = assign_blocks(
        nodes, percent, stage, sets_per_block, "coalesce(crowd, -1)"
    )

    group_key = F.expr("IF(crowd IS NULL, block, xxhash64(crowd))")
    group_blocks = assigned.select(group_key, "block", "crowd").distinct()
    tiles = (
        find_candidate_tiles(assigned.withColumn("block", group_key), percent)
        .join(group_blocks.toDF("left", "one", "crowd"), "left")
        .where("left != right OR crowd IS NULL")
        .join(group_blocks.toDF("right", "other", "other_crowd"), "right")
    )
    return lead_links.union(
        compare(
            assigned,
            tiles.selectExpr(
                "least(one, other) AS left", "greatest(one, other) AS right"
            ),
        )
    )


def compare_tiles(
    tiles: DataFrame, compare: Callable[[pa.Scalar], Comparison]
) -> DataFrame:
    """Run ``compare`` on the ``content`` of each ``(left, right)`` tile.

    Returns one row per linked ``node`` per tile, with its ``n_links`` to documents in that tile and the ``root`` of
    its component within the tile.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            diagonal_mask = batch["left"].to_numpy() == batch["right"].to_numpy()
            forests = [
                _build_spanning_forest(compare(content), is_diagonal)
                for content, is_diagonal in zip(batch["content"], diagonal_mask)
            ]
            yield pa.record_batch(
                list(np.concatenate(forests, axis=1)), ["node", "root", "n_links"]
            )

    return tiles.select("left", "right", "content").mapInArrow(
        compare_batches, "node BIGINT, root BIGINT, n_links BIGINT"
    )


def _explode_prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    return nodes.selectExpr(
        "*",
        f"inline(filter(bundles, entry -> 100 * entry.remaining >= {percent} * size))",
    )


def _build_spanning_forest(tile: Comparison, is_diagonal: bool) -> np.ndarray:
    """Return rows of nodes, roots and link counts. A block compared with itself has each link twice, and self-links."""
    linked = tile.linked
    sentinel = np.iinfo(np.int64).max
    left_roots, converged = tile.left_nodes, False
    while not converged:
        right_roots = np.minimum(
            tile.right_nodes,
            np.where(linked, left_roots[:, None], sentinel).min(axis=0),
        )
        new_left_roots = np.minimum(
            left_roots, np.where(linked, right_roots, sentinel).min(axis=1)
        )
        left_roots, converged = new_left_roots, np.array_equal(
            new_left_roots, left_roots
        )

    left_links = linked @ tile.right_copies
    right_links = tile.left_copies @ linked
    if is_diagonal:
        left_links -= (linked & (tile.left_nodes[:, None] == tile.right_nodes)).any(
            axis=1
        )
        right_links[:] = 0
    left = np.stack([tile.left_nodes, left_roots, left_links])[:, linked.any(axis=1)]
    right = np.stack([tile.right_nodes, right_roots, right_links])[
        :, linked.any(axis=0)
    ]
    return np.concatenate([left, right], axis=1)
