"""Vectorized byte-level BPE: pre-tokenize texts into pieces, then merge each piece's bytes into tokens."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import tiktoken

from reeltrace.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, concat_ranges
from reeltrace.llm.words import Ragged, character_kinds, kind_boundaries

# The pre-tokenization pattern for GPT-2 family vocabularies, with its character classes and contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PIECE_KINDS = (r"\p{White_Space}", r"\p{L}", r"\p{N}")
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Each piece is padded to the smallest width that fits it. The cost per row is quadratic in the width.
BUCKET_WIDTHS = (2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

_PADDING = -1
_NO_MERGE = np.iinfo(np.int32).max


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of all ``SPLIT_PATTERN`` matches, computed for the whole batch from character classes."""
    char_classes = character_kinds(data, _build_char_classifier())
    is_boundary = kind_boundaries(char_classes, offsets)

    # Split off the last character of a whitespace run followed by text. A plain space joins the next piece.
    follows_whitespace = np.zeros(len(is_boundary), bool)
    follows_whitespace[1:] = is_boundary[1:] & (char_classes == 0)
    follows_whitespace[offsets] = False
    follows_space = follows_whitespace[1:] & (data == ord(" "))
    is_boundary[1:] &= ~follows_space
    is_boundary[:-1] |= follows_space
    last_char_pos = np.flatnonzero(follows_whitespace[1:] & ~follows_space)
    while (is_continuation := data[last_char_pos] & 0xC0 == 0x80).any():
        last_char_pos -= is_continuation
    is_boundary[last_char_pos] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for i, byte in enumerate(suffix, 1):
            matches = matches[data[matches + i] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)


def _build_char_classifier() -> Callable[[str], int]:
    """Build a classifier backed by tiktoken so that ids match it, since each Unicode version adds new letters."""
    kwargs = {
        "mergeable_ranks": {bytes([byte]): byte for byte in range(256)},
        "special_tokens": {},
    }
    matchers = [
        tiktoken.Encoding("kind", pat_str=pattern, **kwargs).encode_ordinary
        for pattern in _PIECE_KINDS
    ]
    return lambda char: next(
        (class_id for class_id, matcher in enumerate(matchers) if matcher(char)),
        len(matchers),
    )


class Merger:
    """Applies BPE merges using a rank table. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = _PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> Ragged:
        """Return the token ids of each piece."""
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        buckets = np.searchsorted(BUCKET_WIDTHS, sizes)
        counts = sizes.copy()
        # A piece never has more tokens than bytes, so its tokens can overwrite its leading byte ids in place.
        for bucket, width in enumerate(BUCKET_WIDTHS):
            pieces = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(pieces), width), _PADDING, np.int32)
            matrix[np.arange(width) < sizes[pieces, None]] = ids[
                concat_ranges(starts[pieces], sizes[pieces])
            ]
            for finished, tokens in self._merge_matrix(pieces, matrix):
                is_token = tokens != _PADDING
                counts[finished] = is_token.sum(axis=1)
                ids[concat_ranges(starts[finished], counts[finished])] = tokens[
                    is_token
                ]
        for piece in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            tokens = self._merge_giant(
                data[offsets[piece] : offsets[piece + 1]].tobytes()
            )
            counts[piece] = len(tokens)
            ids[starts[piece] : starts[piece] + len(tokens)] = tokens
        return ids[concat_ranges(starts, counts)], counts_to_offsets(counts)

    def _merge_matrix(
        self, pieces: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Repeatedly merge each row's leftmost lowest-rank pair, yielding rows once they have no merges left."""
        ranks = np.full(ids.shape, _NO_MERGE, np.int32)
        ranks[:, :-1] = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(pieces):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(pos)), pos]
            active = min_rank != _NO_MERGE
            if not active.all():
                yield pieces[~active], ids[~active]
                pieces, ids, ranks, pos, min_rank = (
                    values[active] for values in (pieces, ids, ranks, pos, min_rank)
                )

            rows = np.arange(len(pos))
            width = ids.shape[1] - 1
            shift_mask = np.arange(width) > pos[:, None]
            ids, ranks = (
                np.where(shift_mask, matrix[:, 1:], matrix[:, :-1])
                for matrix in (ids, ranks)
            )
            ids[rows, pos], ranks[rows, pos] = min_rank, _NO_MERGE
            for left in (pos - 1, pos):
                valid_rows = np.flatnonzero((left >= 0) & (left < width - 1))
                flat_indices = valid_rows * width + left[valid_rows]
                ranks.put(
                    flat_indices,
                    self._pairs.ranks(
                        ids.take(flat_indices), ids.take(flat_indices + 1)
                    ),
                )

    def _merge_giant(self, piece: bytes) -> list[int]:
        """Merge a piece longer than the widest bucket by the same rule, using a heap instead of a row scan."""
        ranks, size = self._ranks, len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        for pos in range(size - 1):
            push_candidate(pos, pos + 1, pos + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start > 0:
                    push_candidate(prev_starts[start], start, end)
                if end < size:
                    push_candidate(start, end, ends[end])
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class _PairTable:
    """Linear-probing hash table that maps a pair of token ids to the rank of the merged token."""

    _FREE = np.uint64(2**63 - 1)

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(2**self._bits, self._FREE)
        self._values = np.full(2**self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hashed(left, right)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != self._FREE))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != self._FREE)
            ]
        return self._values[slots].reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.stack([left, right], axis=-1).ravel().view(np.uint64)
        return keys, (keys * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)).view(
            np.int64
        )
