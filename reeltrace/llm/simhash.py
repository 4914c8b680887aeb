"""SimHash fingerprints of sliding windows, and an index that finds every fingerprint within a Hamming radius."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np

from reeltrace.llm.arrays import counts_to_offsets, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 2**16
_TABLE_STARTS = np.arange(_BLOCKS, dtype=np.int32) * _BLOCK_VALUES


def window_fingerprints(
    features: np.ndarray, window_sizes: Collection[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the 64-bit SimHash (bitwise majority) of every window of feature hashes.

    Prefix sums make the cost per window independent of its size. Several counters are packed into one machine word;
    their carries cancel on subtraction, because no window size exceeds a counter's maximum value.
    """
    counter_dtype = np.min_scalar_type(max(window_sizes))
    lanes = (
        np.unpackbits(features.view(np.uint8))
        .astype(counter_dtype, copy=False)
        .view(np.uint64)
    )
    prefix_sums = np.zeros((len(features) + 1, 8 * counter_dtype.itemsize), np.uint64)
    np.cumsum(
        lanes.reshape(len(features), prefix_sums.shape[1]), axis=0, out=prefix_sums[1:]
    )
    for size in window_sizes:
        bit_counts = (prefix_sums[size:] - prefix_sums[:-size]).view(counter_dtype)
        yield np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) over four blocks of 16 bits.

    A budget of ``radius + 1`` bits is split across the blocks, so fingerprints within the radius differ by less than
    the block's budget in at least one block. Each entry is indexed under every value that close to each of its
    blocks, so four lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        popcounts = np.bitwise_count(np.arange(_BLOCK_VALUES))
        entries = []
        counts = []
        for block, values in enumerate(
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
        ):
            flip_masks = np.flatnonzero(
                popcounts < (radius + 1 + block) // _BLOCKS
            ).astype(np.uint16)
            keys = (values[:, None] ^ flip_masks).ravel()
            entry_ids = np.arange(
                len(values), dtype=np.min_scalar_type(len(values))
            ).repeat(len(flip_masks))
            entries.append(entry_ids[np.argsort(keys, kind="stable")])
            counts.append(np.bincount(keys, minlength=_BLOCK_VALUES))
        self._entries = np.concatenate(entries)
        counts = np.concatenate(counts)
        self._starts = counts_to_offsets(counts).astype(np.int32)
        self._occupied = counts > 0
        self._probes_at_once = max(2**20 // (_BLOCKS * max(counts.max(), 32)), 1)

    def search(self, probes: np.ndarray) -> np.ndarray:
        """Return rows of probe indices, entry indices and distances. A pair appears once per matching block."""
        results = [np.empty((3, 0), np.int64)]
        for batch_start in range(0, len(probes), self._probes_at_once):
            slots = _table_slots(
                probes[batch_start : batch_start + self._probes_at_once]
            )
            hits = np.flatnonzero(self._occupied.take(slots))
            slots = slots.take(hits)
            starts = self._starts.take(slots)
            counts = self._starts.take(slots + 1) - starts
            probe_ids = np.repeat(batch_start + hits // _BLOCKS, counts)
            entry_ids = self._entries.take(concat_ranges(starts, counts))
            distances = np.bitwise_count(
                probes.take(probe_ids) ^ self._fingerprints.take(entry_ids)
            )
            matches = np.flatnonzero(distances <= self._radius)
            results.append(
                np.stack([probe_ids[matches], entry_ids[matches], distances[matches]])
            )
        return np.concatenate(results, axis=1)


def _table_slots(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16) + np.tile(_TABLE_STARTS, len(fingerprints))
