"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008).

A *signature* is a common word, the anchor, with a chain of content words that follow it. Anchors are frequent in
prose and rare in menus and adverts, so the set of signatures, the *fingerprint*, represents a page's prose.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    counts_to_offsets,
    unique_per_row,
    row_sums,
    offsets_to_row_ids,
    to_lists,
)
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
)
from reeltrace.llm.staging import Stage
from reeltrace.llm.texts import map_texts
from reeltrace.llm.token_order import build_ordered_sets
from reeltrace.llm.words import (
    Ragged,
    hash_spans,
    kind_boundaries,
    hash_alphanumeric_words,
)
from reeltrace.runtime import exprs

# Articles and forms of "to be" and "to have": one line each for English, German, French and Spanish.
ANCHORS = """
    a an the am is are was were be been have has had
    der die das den dem des ein eine einen ist sind war hat haben
    le la les un une du est sont était ont
    el los las una es son fue ha han
"""
# Other function words in those languages. Chains skip both these and the anchors.
STOP_WORDS = """
    of to and in that it for on with as by at from this or but not he she we they you i its their
    und zu mit von auf für im nicht sich auch als aus bei nach oder er sie
    de et en à que qui dans pour pas sur par avec au aux ce il elle ne se ou
    y por con para del al lo no su sus como más pero o
"""


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor. A chain takes every ``spot_distance``-th content word, up to ``chain_length`` words.

    An edit can change every chain that spans it, so the default chains are short and dense to keep near duplicates
    similar.

    In a text with no anchors, and in any run of ``stand_in_gap`` or more words without one (such as a list or an
    unsupported language), one word in ``stand_in_rarity`` becomes a fallback anchor. Selection is by word hash, so
    near duplicates select the same words. If none is selected in such a run, the word with the smallest hash is used.
    """

    anchors: tuple[str, ...] = tuple(ANCHORS.split())
    stop_words: tuple[str, ...] = tuple(STOP_WORDS.split())
    spot_distance: int = 1
    chain_length: int = 2
    stand_in_rarity: int = 8
    stand_in_gap: int = 24

    def signatures(self, text: Column | str) -> Column:
        """Return the fingerprint of each untruncated text: its distinct signatures as sorted 64-bit hashes.

        Case and punctuation are ignored, and chains may be shorter at the end of a text. A text with no chains has
        one signature, a hash of all its bytes, so it matches only exact duplicates. Null is treated as empty text.
        """

        def spot_signatures(texts: pa.Array) -> pa.Array:
            return to_lists(*self.signature_sets(texts))

        return map_texts(text, spot_signatures, "ARRAY<BIGINT>")

    def signature_sets(self, texts: pa.Array) -> Ragged:
        """Compute :meth:`signatures` on an Arrow array, for code that already runs in a task."""
        words, offsets = hash_alphanumeric_words(texts)
        is_anchor = _is_in_word_list(words, self.anchors)
        is_content = ~is_anchor & ~_is_in_word_list(words, self.stop_words)
        content = np.append(words[is_content], np.uint64(0))
        content_offsets = counts_to_offsets(is_content)

        anchor_indices = np.flatnonzero(
            is_anchor | self._stand_ins(words, offsets, is_anchor)
        )
        ends = content_offsets[offsets[1:]][
            offsets_to_row_ids(np.searchsorted(anchor_indices, offsets))
        ]
        has_chain = content_offsets[anchor_indices + 1] + self.spot_distance <= ends
        anchor_indices = anchor_indices[has_chain]
        ends = ends[has_chain]
        chains = words[anchor_indices]
        for step in range(1, self.chain_length + 1):
            positions = (
                content_offsets[anchor_indices + 1] + step * self.spot_distance - 1
            )
            chains = (
                chains * GOLDEN_RATIO_64
                + content[np.where(positions < ends, positions, -1)]
            )

        chain_offsets = np.searchsorted(anchor_indices, offsets)
        no_chain_rows = np.flatnonzero(np.diff(chain_offsets) == 0)
        data, byte_offsets = from_binary(texts.take(no_chain_rows))
        signatures = np.insert(
            mix64(chains),
            chain_offsets[no_chain_rows],
            hash_spans(data, byte_offsets[:-1], byte_offsets[1:]),
        )
        return unique_per_row(
            signatures, counts_to_offsets(np.maximum(np.diff(chain_offsets), 1))
        )

    def _stand_ins(
        self, words: np.ndarray, offsets: np.ndarray, is_anchor: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words selected as fallback anchors."""
        run_bounds = np.flatnonzero(kind_boundaries(is_anchor, offsets))
        is_long = np.diff(run_bounds) >= self.stand_in_gap
        unanchored = np.repeat(row_sums(is_anchor, offsets) == 0, np.diff(offsets))
        is_fallback = (unanchored | np.repeat(is_long, np.diff(run_bounds))) & (
            words % self.stand_in_rarity == 0
        )
        for run_index in np.flatnonzero(
            is_long & (row_sums(is_fallback, run_bounds) == 0)
        ):
            run = slice(run_bounds[run_index], run_bounds[run_index + 1])
            is_fallback[run] = words[run] == words[run].min()
        return is_fallback


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / (F.size(left) + F.size(right) - intersection_size)


def signatures_to_hex(signatures: Column | str) -> Column:
    """Format a fingerprint as one string, with 16 hexadecimal digits per signature."""
    return F.lower(
        F.array_join(
            F.transform(signatures, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    spot_sigs: SpotSigs = SpotSigs(),
    percent: int = 80,
    sets_per_block: int = BLOCK_SETS,
) -> DataFrame:
    """Link all documents whose fingerprints have a :func:`jaccard_similarity` of at least ``percent`` percent.

    Fingerprints are partitioned by length so that matches occur only in the same or adjacent partitions.
    Candidates are then pruned by an index of each fingerprint's rarest signatures, and by the upper bound that
    two lengths put on similarity. Pruning never drops a link.

    Returns one row per row of ``docs``, even if its id is null or duplicated: ``doc_id``, ``text_hash`` to
    distinguish such rows, ``n_signatures``, ``length_partition``, ``class_id`` (the smallest id in the connected
    component) and ``n_links``. Other columns are ignored, and an empty table gives an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    # Matching fingerprints differ in length by a factor of at most 100 / percent. The 1% margin absorbs rounding.
    partition = f"floor(log({101 / percent}D, size))"

    def find_links(nodes: DataFrame, stage: Stage) -> DataFrame:
        assigned = assign_blocks(
            nodes, percent, stage, sets_per_block, within=partition
        )
        blocks = stage(
            assigned.groupBy("block").agg(*exprs(f"collect_list({MEMBER}) AS members"))
        )
        tiles = (
            find_candidate_tiles(
                assigned,
                percent,
                partition,
                probed=f"array({partition}, {partition} - 1)",
            )
            .join(blocks.toDF("left", "left_members"), "left")
            .join(blocks.toDF("right", "right_members"), "right")
            .selectExpr(
                "left", "right", "struct(left_members, right_members) AS content"
            )
        )
        return compare_tiles(
            tiles.repartition("left", "right"),
            partial(_pruned_jaccard, percent=percent),
        )

    return find_linked_groups(
        build_ordered_sets(docs, spot_sigs.signature_sets, percent), find_links
    ).selectExpr(
        "doc.doc_id",
        "doc.text_hash",
        "size AS n_signatures",
        f"{partition} AS length_partition",
        "first.doc_id AS class_id",
        "n_links",
    )


def _is_in_word_list(words: np.ndarray, word_list: tuple[str, ...]) -> np.ndarray:
    hashes, _ = hash_alphanumeric_words(pa.array([" ".join(word_list)]))
    return pc.is_in(words, pa.array(hashes)).to_numpy(zero_copy_only=False)


def _pruned_jaccard(content: pa.StructScalar, percent: int) -> Comparison:
    """Compare two blocks, skipping fingerprints whose length alone rules out any match."""
    left, right = (Members.of(side.values) for side in content.values())
    candidates = meets_jaccard_threshold(
        np.minimum(left.sizes[:, None], right.sizes), left.sizes, right.sizes, percent
    )
    overlaps = _filter_members(left, candidates.any(axis=1)).overlaps(
        _filter_members(right, candidates.any(axis=0))
    )
    linked = meets_jaccard_threshold(overlaps, left.sizes, right.sizes, percent)
    return Comparison(left.nodes, left.copies, right.nodes, right.copies, linked)


def _filter_members(members: Members, member_mask: np.ndarray) -> Members:
    mask = member_mask[members.owners]
    return replace(
        members,
        owners=members.owners[mask],
        bundles=members.bundles[mask],
        weights=members.weights[mask],
    )
