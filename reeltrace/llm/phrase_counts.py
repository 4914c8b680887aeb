"""Compute exact counts of all frequent phrases (n-grams) in two passes over the corpus.

Nearly all phrases are rare, and shuffling them as text would move many times the corpus size. The first pass hashes
phrases into cells and counts those, giving an upper bound on each phrase's count. The second pass builds and counts
the phrase strings in frequent cells. Cells only prune candidates, so hash collisions never affect the final counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    counts_to_offsets,
    offsets_to_row_ids,
    run_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from reeltrace.llm.staging import Stage, shuffle_partitions
from reeltrace.llm.texts import (
    MEGABYTE,
    sum_counts,
    slice_batches,
    sum_counts_streaming,
    sanitize_text,
)
from reeltrace.llm.words import hash_spans, dictionary_encode_words, word_bounds
from reeltrace.runtime import exprs

UNKNOWN_LANGUAGE = "und"
# Phrases never span a piece delimiter. Blanks only separate words.
PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"

_COUNTS_SCHEMA = "lang STRING, phrase STRING, count BIGINT"
_SLICE_BYTES = 2 * MEGABYTE
_CELL_BITS = np.uint64(32)
_CELLS_PER_BATCH = 2_000_000
# Target bytes of input text per bucket. Each bucket of cells must fit in a single task's memory.
_BUCKET_BYTES = 4 * MEGABYTE
_FILTER_BITS_PER_CELL = 32
_MAX_FILTER_BITS = 2**28
_FILTER_PAGE_BITS = 2**16


def find_frequent_phrases(
    docs_df: DataFrame, max_words: int, min_count: int, stage: Stage
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases of up to ``max_words`` seen at least ``min_count`` times.

    Each language's total word count is reported as the empty phrase, subject to the same threshold.
    """
    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    texts_df = docs_df.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    n_bytes = docs_df.agg(*exprs("coalesce(sum(octet_length(text)), 0)")).first()[0]
    n_buckets = max(
        n_bytes // _BUCKET_BYTES + 1, shuffle_partitions(docs_df.sparkSession)
    )
    cell_filter = _BitmapFilter.of(
        stage(_find_frequent_cells(texts_df, n_buckets, max_words, min_count))
    )

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenised_batches = map(_TokenisedTexts, slice_batches(batches, _SLICE_BYTES))
        for partial_counts in sum_counts_streaming(
            counts
            for tokenised in tokenised_batches
            for counts in tokenised.counts(cell_filter, max_words, n_buckets)
        ):
            sorted_counts = partial_counts.sort_by("bucket")
            offsets, counts = (
                run_offsets(sorted_counts["bucket"].to_numpy()),
                sorted_counts.drop_columns("bucket").to_struct_array(),
            )
            yield pa.record_batch(
                {
                    "bucket": sorted_counts["bucket"].take(offsets[:-1]),
                    "counts": to_lists(counts, offsets),
                }
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        totals = sum_counts(
            [pa.Table.from_struct_array(pc.list_flatten(bucket["counts"]))]
        )
        return totals.filter(pc.greater_equal(totals["count"], min_count))

    # Pack partial counts into one array per bucket to avoid shuffling a row per phrase per task.
    partial_counts_df = texts_df.mapInArrow(
        count_phrases, f"bucket BIGINT, counts ARRAY<STRUCT<{_COUNTS_SCHEMA}>>"
    )
    return stage(
        partial_counts_df.groupBy("bucket").applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )


def _find_frequent_cells(
    texts_df: DataFrame, n_buckets: int, max_words: int, min_count: int
) -> DataFrame:
    """Return each ``cell`` with at least ``min_count`` occurrences. Map-side aggregation prevents hot-key skew."""

    def aggregate_cells(buffer: list[np.ndarray]) -> pa.RecordBatch:
        sorted_cells = np.sort(np.concatenate(buffer))
        bounds = run_offsets(sorted_cells)
        cells = sorted_cells[bounds[:-1]]
        counts = np.diff(bounds)
        buckets = cells >> _CELL_BITS
        offsets = run_offsets(cells >> _CELL_BITS)
        duplicate_indices = np.flatnonzero(counts > 1)
        extra_counts = np.column_stack(
            [
                cells[duplicate_indices].astype(np.uint32),
                (counts[duplicate_indices] - 1).astype(np.uint32),
            ]
        )
        columns = {
            "bucket": buckets[offsets[:-1]].astype(np.int64),
            "cells": to_binary(cells.astype(np.uint32), 4 * offsets).cast(pa.binary()),
            "further": to_binary(
                extra_counts.ravel(), 8 * np.searchsorted(duplicate_indices, offsets)
            ).cast(pa.binary()),
        }
        return pa.record_batch(columns)

    def count_partition_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for tokenised in map(_TokenisedTexts, slice_batches(batches)):
            buffer += [
                _hashes_to_cells(hashes[is_valid], n_buckets)
                for hashes, is_valid in tokenised.phrases(max_words)
            ]
            if sum(map(len, buffer)) >= _CELLS_PER_BATCH:
                yield aggregate_cells(buffer)
                buffer = []
        if buffer:
            yield aggregate_cells(buffer)

    def merge_cell_counts(bucket: pa.Table) -> pa.Table:
        all_cells, extra_counts = (
            from_binary(bucket[name].combine_chunks())[0].view(np.uint32)
            for name in ("cells", "further")
        )
        all_cells = np.sort(all_cells)
        bounds = run_offsets(all_cells)
        cells = all_cells[bounds[:-1]]
        counts = np.diff(bounds)
        np.add.at(
            counts,
            np.searchsorted(cells, extra_counts[::2]),
            extra_counts[1::2].astype(np.int64),
        )
        bucket_offset = bucket["bucket"][0].as_py() << int(_CELL_BITS)
        return pa.table(
            {"cell": cells[counts >= min_count].astype(np.int64) + bucket_offset}
        )

    partial_counts_df = texts_df.mapInArrow(
        count_partition_cells, "bucket BIGINT, cells BINARY, further BINARY"
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_cell_counts, "cell BIGINT"
    )


def _hashes_to_cells(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to cell ids, with the bucket id in the high 32 bits and the index within it in the low 32 bits."""
    return (
        (hashes >> _CELL_BITS) * np.uint64(n_buckets) >> _CELL_BITS << _CELL_BITS
    ) | hashes.astype(np.uint32)


@dataclass(frozen=True)
class _BitmapFilter:
    """A bitmap of frequent cells, at most 32 MB. It has no false negatives; false positives increase as it fills."""

    bits: np.ndarray

    @classmethod
    def of(cls, cells_df: DataFrame) -> _BitmapFilter:
        target_bits = 2 ** (cells_df.count() * _FILTER_BITS_PER_CELL).bit_length()
        n_bits = min(max(target_bits, _FILTER_PAGE_BITS), _MAX_FILTER_BITS)

        def pack_page(page: pa.Table) -> pa.Table:
            flags = (
                np.bincount(
                    page["bit"].to_numpy() % _FILTER_PAGE_BITS,
                    minlength=_FILTER_PAGE_BITS,
                )
                > 0
            )
            return pa.table(
                {
                    "page": page["page"][:1],
                    "bits": [np.packbits(flags, bitorder="little").tobytes()],
                }
            )

        set_bits_df = cells_df.selectExpr(
            f"cell % {n_bits} AS bit", f"bit DIV {_FILTER_PAGE_BITS} AS page"
        ).distinct()
        pages = np.zeros(
            (n_bits // _FILTER_PAGE_BITS, _FILTER_PAGE_BITS // 8), np.uint8
        )
        for page, bits in (
            set_bits_df.groupBy("page")
            .applyInArrow(pack_page, "page BIGINT, bits BINARY")
            .collect()
        ):
            pages[page] = np.frombuffer(bits, np.uint8)
        return cls(pages.ravel())

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.astype(np.uint32) & np.uint32(8 * len(self.bits) - 1)
        return (
            self.bits[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)


class _TokenisedTexts:
    """A batch of ``lang`` and ``text`` rows, tokenised into one flat sequence of words."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = from_binary(pc.ascii_lower(batch["text"]))
        class_lookup = bytes(
            2 if byte in PIECE_DELIMITERS else byte in BLANKS for byte in range(256)
        )
        byte_classes = np.frombuffer(data.tobytes().translate(class_lookup), np.uint8)
        self._words = data, *word_bounds(byte_classes == 0, offsets)
        starts = self._words[1]
        word_offsets = np.searchsorted(starts, offsets)
        self._goes_on = np.ones(len(starts) + 1, bool)
        self._goes_on[word_offsets] = self._goes_on[
            np.searchsorted(starts, np.flatnonzero(byte_classes == 2))
        ] = False
        encoded_langs = batch["lang"].dictionary_encode()
        self._langs = encoded_langs.dictionary
        self._lang_of_word = encoded_langs.indices.to_numpy()[
            offsets_to_row_ids(word_offsets)
        ]
        lang_data, lang_offsets = from_binary(self._langs)
        self._lang_hashes = hash_spans(lang_data, lang_offsets[:-1], lang_offsets[1:])

    def phrases(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the n-gram hash at every word and a mask of n-grams that span no delimiter or row boundary."""
        word_hashes = hash_spans(*self._words)
        hashes = self._lang_hashes[self._lang_of_word]
        is_valid = np.ones(len(word_hashes), bool)
        for offset in range(min(max_words, len(word_hashes))):
            hashes = mix64(
                hashes[: len(word_hashes) - offset] * GOLDEN_RATIO_64
                + word_hashes[offset:]
            )
            yield hashes, is_valid
            is_valid = is_valid[:-1] & self._goes_on[offset + 1 : -1]

    def counts(
        self, cell_filter: _BitmapFilter, max_words: int, n_buckets: int
    ) -> Iterator[pa.Table]:
        """Yield exact counts for the empty phrase and each phrase that passes the filter with all its subphrases."""

        def build_counts_table(
            hashes: np.ndarray, langs: pa.Array, phrases: pa.Array, counts: np.ndarray
        ) -> pa.Table:
            buckets = (_hashes_to_cells(hashes, n_buckets) >> _CELL_BITS).astype(
                np.int64
            )
            return pa.table(
                {"bucket": buckets, "lang": langs, "phrase": phrases, "count": counts}
            )

        vocab, word_ids = dictionary_encode_words(*self._words)
        n_words = np.bincount(self._lang_of_word, minlength=len(self._langs))
        yield build_counts_table(
            self._lang_hashes, self._langs, pa.repeat("", len(n_words)), n_words
        )
        # Identical phrases share an id. Each n-gram is encoded from the ids of its prefix and its last word.
        phrase_ids = self._lang_of_word.astype(np.int64)
        is_candidate = np.ones(len(word_ids) + 1, bool)
        for length, (hashes, is_valid) in enumerate(self.phrases(max_words), 1):
            is_candidate = is_candidate[:-1] & is_candidate[1:] & is_valid
            is_candidate[is_candidate] = cell_filter.passes(hashes[is_candidate])
            positions = np.flatnonzero(is_candidate)
            encoded_phrases = pa.array(
                phrase_ids[positions] * len(vocab) + word_ids[positions + length - 1]
            ).dictionary_encode()
            phrase_ids[positions] = encoded_phrases.indices.to_numpy()
            phrase_starts = np.empty(len(encoded_phrases.dictionary), np.int64)
            phrase_starts[phrase_ids[positions]] = positions
            lengths = np.full(len(phrase_starts), length)
            phrases = pc.binary_join(
                to_lists(
                    vocab.take(word_ids[concat_ranges(phrase_starts, lengths)]),
                    counts_to_offsets(lengths),
                ),
                " ",
            )
            langs = self._langs.take(self._lang_of_word[phrase_starts])
            yield build_counts_table(
                hashes[phrase_starts],
                langs,
                phrases,
                np.bincount(phrase_ids[positions]),
            )
