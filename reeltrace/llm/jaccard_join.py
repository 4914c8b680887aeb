"""Exact Jaccard self-join on word n-grams using vertical partitioning (based on Rong et al., "FS-Join", ICDE 2017).

All n-grams in the corpus are ordered by document frequency, and pivots split that order into *fragments*. A document's
n-grams within one fragment form a *segment*. Segments are compared only within the same fragment, giving partial
overlaps; a pair's partial overlaps sum to the size of its intersection.

The first fragment holds the n-grams unique to one document. It is most of the corpus and has no overlaps, so it is
never shuffled. A tile's other fragments are co-located in one task, so summing them needs no shuffle of pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.arrays import unique_per_row
from reeltrace.llm.set_blocks import (
    BLOCK_SETS,
    MEMBER,
    Comparison,
    Members,
    find_candidate_tiles,
    compare_tiles,
    assign_blocks,
    find_linked_groups,
    meets_jaccard_threshold,
    find_spanning_links,
)
from reeltrace.llm.staging import Stage
from reeltrace.llm.texts import row_key
from reeltrace.llm.token_order import SLICE_BYTES, build_ordered_sets
from reeltrace.llm.words import Ragged, shingles, hash_whitespace_words
from reeltrace.operators.skew import lookup_join, materialize_with_join_hint
from reeltrace.runtime import exprs

# Lower document-frequency bound of each fragment of shared n-grams.
PIVOTS = (2, 16, 256, 4096, 65_536)


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_sets: int = BLOCK_SETS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows it is linked to). All links are found regardless of group
    size; ``block_sets`` and ``slice_bytes`` only affect task sizing. Shingles are compared as 64-bit hashes.

    Text is split on ASCII whitespace, with A to Z lower-cased, and is never truncated. A text shorter than ``width``
    words is a single shingle; a null or blank text has no shingles and no links. The threshold is inclusive. Rows with
    a null or duplicate ``doc_id`` are treated as ordinary documents, and ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input gives an empty result.
    """
    groups = _find_duplicate_groups(docs, width, percent, block_sets, slice_bytes)
    return groups.selectExpr(
        "doc.doc_id", "size AS n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Keep the document with the smallest id in each component of :func:`jaccard_join`, with all its columns.

    Ties on id are broken by the smaller text hash. Rows with the same id and text are deduplicated to the one whose
    other columns sort first as JSON. Documents without words have no links, so they are kept.

    Links are not counted, so the cost of a near-duplicate cluster is linear in its size. The keys of dropped rows
    are broadcast if their measured size is small; otherwise the texts are shuffled once.
    """
    groups = _find_duplicate_groups(
        docs, width, percent, block_sets, SLICE_BYTES, count_links=False
    )
    key_stats = groups.groupBy("doc").agg(
        *exprs("bool_or(doc = first) AS leads", "count(*) AS n_rows")
    )
    duplicate_keys = materialize_with_join_hint(
        key_stats.where("NOT leads OR n_rows > 1").select("doc", "leads")
    )
    rows = docs.select(row_key().alias("doc"), F.struct("*").alias("row"))
    deduplicated = lookup_join(rows, duplicate_keys, "doc", how="anti")
    tied_keys = duplicate_keys.where("leads")
    if not tied_keys.isEmpty():
        first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
        deduplicated = deduplicated.union(
            lookup_join(rows, tied_keys, "doc", how="semi")
            .groupBy("doc")
            .agg(first_row)
        )
    return deduplicated.select("row.*")


def _find_duplicate_groups(
    docs: DataFrame,
    width: int,
    percent: int,
    block_sets: int,
    slice_bytes: int,
    count_links: bool = True,
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")

    def build_shingle_sets(texts: pa.Array) -> Ragged:
        return unique_per_row(*shingles(*hash_whitespace_words(texts), width))

    def find_links(nodes: DataFrame, stage: Stage) -> DataFrame:
        blocked_sets = assign_blocks(nodes, percent, stage, block_sets)
        if count_links:
            return compare_blocks(
                blocked_sets, find_candidate_tiles(blocked_sets, percent), stage
            )
        return find_spanning_links(
            blocked_sets,
            percent,
            stage,
            block_sets,
            partial(compare_blocks, stage=stage),
        )

    def compare_blocks(
        blocked_sets: DataFrame, block_pairs: DataFrame, stage: Stage
    ) -> DataFrame:
        segments = stage(_split_at_pivots(blocked_sets))
        left_segments = block_pairs.join(
            segments.toDF("left", "fragment", "left_segments"), "left"
        )
        fragments = left_segments.join(
            segments.toDF("right", "fragment", "right_segments"), ["right", "fragment"]
        )
        content = exprs(
            "collect_list(struct(left_segments, right_segments)) AS content"
        )
        tiles = (
            fragments.repartition("left", "right")
            .groupBy("left", "right")
            .agg(*content)
        )
        return compare_tiles(tiles, partial(_sum_fragment_overlaps, percent=percent))

    return find_linked_groups(
        build_ordered_sets(docs, build_shingle_sets, percent, slice_bytes), find_links
    )


def _split_at_pivots(blocked_sets: DataFrame) -> DataFrame:
    """Split each set at the pivots. Returns one row per block and fragment, with the segments of the block's sets."""
    conditions = [
        f"entry.frequency BETWEEN {low} AND {high - 1}"
        for low, high in zip(PIVOTS, PIVOTS[1:])
    ]
    filters = ", ".join(
        f"filter(bundles, entry -> {cond})"
        for cond in (*conditions, f"entry.frequency >= {PIVOTS[-1]}")
    )
    segments = blocked_sets.selectExpr(
        "* EXCEPT (bundles)", f"posexplode(array({filters})) AS (fragment, segment)"
    )
    non_empty = segments.where("size(segment) > 0").withColumnRenamed(
        "segment", "bundles"
    )
    return non_empty.groupBy("block", "fragment").agg(
        *exprs(f"collect_list({MEMBER}) AS segments")
    )


def _sum_fragment_overlaps(content: pa.ListScalar, percent: int) -> Comparison:
    """Sum a tile's per-fragment overlaps for each pair of sets and apply the Jaccard threshold."""
    lefts, rights = (
        [Members.of(segments.values) for segments in side]
        for side in content.values.flatten()
    )
    left_nodes, left_sizes, left_copies = _collect_fragment_sets(lefts)
    right_nodes, right_sizes, right_copies = _collect_fragment_sets(rights)
    overlaps = np.zeros((len(left_nodes), len(right_nodes)), np.int64)
    for left, right in zip(lefts, rights):
        rows = np.searchsorted(left_nodes, left.nodes)
        columns = np.searchsorted(right_nodes, right.nodes)
        overlaps[rows[:, None], columns] += left.overlaps(right)
    linked = meets_jaccard_threshold(overlaps, left_sizes, right_sizes, percent)
    return Comparison(left_nodes, left_copies, right_nodes, right_copies, linked)


def _collect_fragment_sets(fragments: list[Members]) -> np.ndarray:
    """Return the distinct sets across the fragments as three rows: node ids (ascending), sizes and copy counts."""
    sets = np.concatenate(
        [(members.nodes, members.sizes, members.copies) for members in fragments],
        axis=1,
    )
    return sets[:, np.unique(sets[0], return_index=True)[1]]
