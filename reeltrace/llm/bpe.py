"""Byte-level BPE encoding and decoding as column functions. Neither needs a shuffle.

Token ids match tiktoken's for the same rank file without special tokens. Rank ties go to the leftmost pair, and there
is no limit on text or piece length. Rows are encoded independently, so duplicate rows produce duplicate results,
empty input produces empty output, and other columns are neither read nor modified.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltrace.llm.arrays import (
    from_binary,
    counts_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from reeltrace.llm.bpe_merges import Merger, split_pieces
from reeltrace.llm.texts import MEGABYTE, map_texts
from reeltrace.llm.words import Ragged
from reeltrace.sources import files

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pieces are deduplicated within a slice before merging, so larger slices cost less per byte.
SLICE_BYTES = 4 * MEGABYTE


class Tokenizer:
    """BPE tokenizer whose vocabulary is serialized with the tasks. ``ranks`` must cover all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.size = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self.size + 1)], pa.large_binary()
        )
        self._merger = Merger(ranks)

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a file with a base64 token and rank per line. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        lines = files.read_bytes(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANKS}"
        ).splitlines()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text to token ids without truncation. Null or empty text yields an empty array."""

        def bpe_encode(texts: pa.Array) -> pa.Array:
            return to_lists(*self.encode_slice(texts))

        return map_texts(text, bpe_encode, "ARRAY<INT>", SLICE_BYTES)

    def count(self, text: Column | str) -> Column:
        """Count the tokens that :meth:`encode` would produce, without transferring the ids to Spark."""

        def bpe_count(texts: pa.Array) -> pa.Array:
            (_, id_offsets), (pieces, piece_offsets) = self._encode_distinct(texts)
            return pa.array(
                np.diff(counts_to_offsets(np.diff(id_offsets)[pieces])[piece_offsets])
            )

        return map_texts(text, bpe_count, "BIGINT", SLICE_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode each id array to bytes. Null arrays are treated as empty; null or unknown ids become U+FFFD."""

        def bpe_decode(rows: pa.Array) -> pa.Array:
            counts = pc.list_value_length(rows).fill_null(0).to_numpy()
            return self._decode_slice(
                pc.list_flatten(rows).fill_null(-1).to_numpy(),
                counts_to_offsets(counts),
            )

        return F.arrow_udf(bpe_decode, "BINARY")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of each text's ``ids`` and ``decoded`` bytes, using one Python worker instead of two."""

        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = self.encode_slice(texts)
            return pa.StructArray.from_arrays(
                [to_lists(*ids), self._decode_slice(*ids)], ["ids", "decoded"]
            )

        return map_texts(
            text,
            bpe_round_trip,
            "STRUCT<ids: ARRAY<INT>, decoded: BINARY>",
            SLICE_BYTES,
        )

    def encode_slice(self, texts: pa.Array) -> Ragged:
        """Encode an Arrow array like :meth:`encode`, for code already running on an executor."""
        (ids, id_offsets), (pieces, piece_offsets) = self._encode_distinct(texts)
        data, offsets = from_binary(
            to_binary(ids, id_offsets * ids.itemsize).take(pieces)
        )
        return data.view(ids.dtype), offsets[piece_offsets] // ids.itemsize

    def _decode_slice(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = self._tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        data, byte_offsets = from_binary(
            tokens.take(np.where((ids >= 0) & (ids < self.size), ids, self.size))
        )
        return to_binary(data, byte_offsets[offsets]).cast(pa.binary())

    def _encode_distinct(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the token ids of each distinct piece, and each text as a row of indices into those pieces."""
        data, offsets = from_binary(texts)
        boundaries = split_pieces(data, offsets)
        pieces = to_binary(data, boundaries).dictionary_encode()

        # A piece found in the vocabulary maps directly to that token, even if merging would not produce it.
        vocab_ids = (
            pc.index_in(pieces.dictionary, self._tokens).fill_null(-1).to_numpy()
        )
        oov_indices = np.flatnonzero(vocab_ids < 0)
        merged, merged_offsets = self._merger.merge(
            *from_binary(pieces.dictionary.take(oov_indices))
        )
        counts = np.ones(len(vocab_ids), np.int64)
        counts[oov_indices] = np.diff(merged_offsets)
        ids = np.repeat(vocab_ids, counts)
        id_offsets = counts_to_offsets(counts)
        ids[concat_ranges(id_offsets[oov_indices], counts[oov_indices])] = merged
        return (ids, id_offsets), (
            pieces.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )
