"""Sort each document's tokens (shingles or signatures) in one global order, by ascending document frequency.

A token unique to one document can't contribute to any overlap, so it is only counted. Tokens that occur in exactly
the same documents are collapsed into a *bundle*, weighted by its token count: two copies of a long text share one
high-weight bundle instead of thousands of shingles. The overlap of two sets is the total weight of their common
bundles.

Bundles are built in three stages. None loads more than one slice of texts or a hash range of the same size:

1. Each slice of texts emits each of its distinct tokens once, to the range containing the token's hash, along with
   the token's *holder*: the document, or group of documents within the slice, that contains it.
2. Each range bundles the tokens that have the same holders, and emits the bundles to the source slices.
3. Each slice sums the bundle weights across ranges and assigns the bundles to its documents.

As a result, even a token found in a third of all documents is shuffled once per slice, not once per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.arrays import (
    from_lists,
    mix64,
    counts_to_offsets,
    row_sums,
    offsets_to_row_ids,
    run_offsets,
    concat_ranges,
    to_lists,
)
from reeltrace.llm.staging import shuffle_partitions
from reeltrace.llm.texts import MEGABYTE, row_key, slices, sanitize_text
from reeltrace.llm.words import Ragged

SLICE_BYTES = 4 * MEGABYTE

_BUNDLES_SCHEMA = "ARRAY<STRUCT<frequency: BIGINT, bundle: BIGINT, weight: BIGINT, remaining: BIGINT>>"


def build_ordered_sets(
    docs: DataFrame,
    token_sets: Callable[[pa.Array], Ragged],
    percent: int,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``doc`` key, token set ``size`` and shared ``bundles`` for each row of ``docs``.

    ``token_sets`` returns the distinct token hashes of each text. Bundles are sorted by document ``frequency``, and
    ``remaining`` counts the set's tokens in this bundle and all later ones. A set that shares less than ``percent``
    of its tokens with all other sets combined can't reach that similarity with any of them, so it gets no bundles.
    """
    n_partitions = shuffle_partitions(docs.sparkSession)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_ranges = n_partitions * math.ceil(n_bytes / (2 * slice_bytes * n_partitions))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["text"], slice_bytes)
        )
        for slice_id, text_slice in enumerate(
            text_slices, TaskContext.get().partitionId() << 32
        ):
            yield _announce(
                slice_id, text_slice["doc"], *token_sets(text_slice["text"]), n_ranges
            )

    def assign_bundles(range_bundles: pa.Table) -> pa.Table:
        return _assemble_document_rows(range_bundles, percent)

    # Sort so that a retried task produces the same slices.
    texts = docs.select(
        row_key().alias("doc"), sanitize_text("text").alias("text")
    ).sortWithinPartitions("doc")
    doc_type = texts.schema["doc"].dataType.simpleString()
    slice_schema = f"origin BIGINT, roster STRUCT<docs: ARRAY<{doc_type}>, sizes: ARRAY<BIGINT>, members: ARRAY<ARRAY<INT>>>"
    postings_schema = f"{slice_schema}, range INT, tokens ARRAY<BIGINT>, holders ARRAY<INT>, counts ARRAY<INT>"
    range_bundles_schema = f"{slice_schema}, holders ARRAY<INT>, bundles ARRAY<BIGINT>, frequencies ARRAY<BIGINT>, weights ARRAY<INT>"
    return (
        texts.mapInArrow(emit_postings, postings_schema)
        .repartitionById(n_partitions, "range")
        .groupBy("range")
        .applyInArrow(_build_range_bundles, range_bundles_schema)
        .groupBy("origin")
        .applyInArrow(
            assign_bundles, f"doc {doc_type}, size BIGINT, bundles {_BUNDLES_SCHEMA}"
        )
    )


def _announce(
    slice_id: int,
    docs: pa.Array,
    tokens: np.ndarray,
    offsets: np.ndarray,
    n_ranges: int,
) -> pa.RecordBatch:
    """Return a slice's token postings, one row per target hash range.

    One row also holds the slice's document metadata (``roster``), which is passed through to the final stage.
    """
    n_docs = len(docs)
    holders = offsets_to_row_ids(offsets).astype(np.int32)
    order = np.argsort(tokens)
    bounds = run_offsets(tokens[order])
    repeated = np.flatnonzero(np.diff(bounds) > 1)
    counts = bounds[repeated + 1] - bounds[repeated]
    entries = order[concat_ranges(bounds[repeated], counts)]
    entry_offsets = counts_to_offsets(counts)
    _, first_idx, group_ids = np.unique(
        row_sums(mix64(holders[entries]), entry_offsets), True, True
    )

    # Holder ids below n_docs are single documents; the rest are document groups.
    n_members = np.concatenate(
        [np.ones(n_docs, np.int32), counts[first_idx]], dtype=np.int32
    )
    group_members = holders[
        entries[concat_ranges(entry_offsets[first_idx], counts[first_idx])]
    ]
    members = to_lists(
        np.concatenate([np.arange(n_docs, dtype=np.int32), group_members]),
        counts_to_offsets(n_members),
    )
    holders[entries] = -1
    holders[entries[entry_offsets[:-1]]] = n_docs + group_ids
    tokens = tokens[holders >= 0]
    holders = holders[holders >= 0]

    ranges = ((tokens >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(
        np.min_scalar_type(n_ranges)
    )
    order = np.argsort(ranges, kind="stable")
    tokens = tokens[order]
    holders = holders[order]
    ranges = ranges[order]
    metadata_range = int(mix64(np.array([slice_id]))[0]) % n_ranges
    target_ranges = np.union1d(
        ranges[run_offsets(ranges)[:-1]], [metadata_range]
    ).astype(ranges.dtype)
    bounds = np.append(np.searchsorted(ranges, target_ranges), len(ranges))

    metadata = {"docs": docs, "sizes": np.diff(offsets), "members": members}
    metadata = pa.StructArray.from_arrays(
        [to_lists(values, [0, len(values)]) for values in metadata.values()], metadata
    )
    return pa.record_batch(
        {
            "origin": np.full(len(target_ranges), slice_id),
            "roster": metadata.take(
                pa.array(
                    np.zeros(len(target_ranges), np.int32),
                    mask=target_ranges != metadata_range,
                )
            ),
            "range": target_ranges.astype(np.int32),
            "tokens": to_lists(tokens, bounds),
            "holders": to_lists(holders, bounds),
            "counts": to_lists(n_members[holders], bounds),
        }
    )


def _build_range_bundles(announced: pa.Table) -> pa.Table:
    """Return the holders' bundles for each row of one hash range. A bundle's id is the sum of its holders' hashes."""
    tokens, offsets = from_lists(announced["tokens"])
    holders, counts = (from_lists(announced[name])[0] for name in ("holders", "counts"))
    order = np.argsort(tokens)
    bounds = run_offsets(tokens[order])
    frequencies = row_sums(counts[order], bounds)
    shared = np.flatnonzero(frequencies > 1)
    n_holders = bounds[shared + 1] - bounds[shared]
    entries = order[concat_ranges(bounds[shared], n_holders)]
    entry_offsets = counts_to_offsets(n_holders)

    slice_hashes = mix64(announced["origin"].to_numpy())[
        offsets_to_row_ids(offsets)[entries]
    ]
    bundle_ids = row_sums(
        mix64(slice_hashes + holders[entries].astype(np.uint64)), entry_offsets
    )
    bundles, first_idx, weights = np.unique(
        bundle_ids, return_index=True, return_counts=True
    )

    output_entries = entries[
        concat_ranges(entry_offsets[first_idx], n_holders[first_idx])
    ]
    row_order = np.argsort(output_entries)
    output_entries = output_entries[row_order]
    bundle_idx = offsets_to_row_ids(counts_to_offsets(n_holders[first_idx]))[row_order]
    bounds = np.searchsorted(output_entries, offsets)
    return pa.table(
        {
            "origin": announced["origin"],
            "roster": announced["roster"],
            "holders": to_lists(holders[output_entries], bounds),
            "bundles": to_lists(bundles[bundle_idx], bounds),
            "frequencies": to_lists(frequencies[shared[first_idx]][bundle_idx], bounds),
            "weights": to_lists(weights[bundle_idx].astype(np.int32), bounds),
        }
    )


def _assemble_document_rows(range_bundles: pa.Table, percent: int) -> pa.Table:
    """Merge one slice's bundles from all hash ranges into one row per document."""
    (metadata,) = pc.drop_null(range_bundles["roster"])
    sizes, (members, member_offsets) = metadata["sizes"].values.to_numpy(), from_lists(
        metadata["members"].values
    )
    columns = ("holders", "bundles", "frequencies", "weights")
    holders, bundles, frequencies, weights = (
        from_lists(range_bundles[name])[0] for name in columns
    )

    order = np.lexsort((holders, bundles, frequencies))
    bounds = run_offsets(bundles[order], holders[order])
    first_idx = order[bounds[:-1]]
    weights = row_sums(weights[order], bounds)
    n_members = np.diff(member_offsets)[holders[first_idx]]
    docs = members[concat_ranges(member_offsets[holders[first_idx]], n_members)]
    bundle_idx = offsets_to_row_ids(counts_to_offsets(n_members))

    n_shared = np.bincount(docs, weights[bundle_idx], len(sizes))
    candidate_idx = np.flatnonzero((100 * n_shared >= percent * sizes)[docs])
    candidate_idx = candidate_idx[np.argsort(docs[candidate_idx], kind="stable")]
    docs = docs[candidate_idx]
    bundle_idx = bundle_idx[candidate_idx]
    offsets = np.searchsorted(docs, np.arange(len(sizes) + 1))
    cumulative_weights = counts_to_offsets(weights[bundle_idx])
    fields = {
        "frequency": frequencies[first_idx[bundle_idx]],
        "bundle": bundles[first_idx[bundle_idx]],
        "weight": weights[bundle_idx],
        "remaining": cumulative_weights[offsets[docs + 1]] - cumulative_weights[:-1],
    }
    doc_bundles = to_lists(
        pa.StructArray.from_arrays(list(fields.values()), fields), offsets
    )
    return pa.table(
        {"doc": metadata["docs"].values, "size": sizes, "bundles": doc_bundles}
    )
