"""Detect exact and lightly edited copies of benchmark items in training documents.

1. Slide windows of roughly the items' length over each full text, one word at a time, and compute a SimHash of each
   window's bigrams. Item lengths are rounded down to size buckets, so cost doesn't grow with each distinct length.
2. Query a multi-index of the items' fingerprints for all entries within the Hamming radius.
3. Verify each candidate exactly against all item-length spans around it.

A complete, exact copy has the same fingerprints as the item, so it is always found. An edited or truncated copy is
missed if all its windows fall outside the radius, which affects a few percent of matches right at the threshold.

The search only scans the corpus. The benchmark is sent to tasks in size-bounded blocks, one block at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reeltrace.llm.arrays import (
    mix64,
    counts_to_offsets,
    run_offsets,
    concat_ranges,
    to_lists,
)
from reeltrace.llm.simhash import HammingIndex, window_fingerprints
from reeltrace.llm.staging import stored, workspace
from reeltrace.llm.texts import map_texts
from reeltrace.llm.words import hash_alphanumeric_words, shingles, hash_shingles
from reeltrace.operators.skew import lookup_join, materialize_with_join_hint
from reeltrace.runtime import exprs, union_all

# SimHash features are word bigrams: an edit changes fewer bigrams than shingles, and unrelated texts share few.
_FEATURE_WORDS = 2
# Windows fingerprinted per strip, sized so that their counters stay in the CPU cache.
_STRIP_WINDOWS = 8192
_STRIPS_PER_BATCH = 32
# A Hamming index uses about 2 KB per entry. Each task caches the first indexes and rebuilds the rest on demand.
_INDEX_ENTRIES = 4096
_MAX_CACHED_ENTRIES = 32_768
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class LeakRule:
    """Leak detection settings. A span leaks an item if it has at least ``percent`` of its distinct shingles by weight.

    Shingles are IDF-weighted as ln(1 + items / items containing it), which down-weights phrases common to many items.
    Spans are verified where a window is within ``radius`` bits of the item's first, middle or last window. A benchmark
    block ends after ``block_items`` items or ``block_words`` words (24 bytes per word) and costs one corpus scan.
    """

    shingle_words: int = 5
    percent: int = 80
    radius: int = 12
    block_items: int = 65_536
    block_words: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < _FEATURE_WORDS
            or not 0 < self.percent <= 100
            or self.radius < 0
        ):
            raise ValueError(f"{self} is out of range")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    Columns: ``doc_id``, ``item_id``, and for the most similar span (the first, on ties) its 0-based ``start_word``,
    ``end_word`` (exclusive), ``hamming_distance`` and ``similarity`` from 0 to 1. The threshold is inclusive.

    Case, punctuation and layout are ignored, and texts are never truncated. Null or empty documents never match, nor
    do items that are empty or shorter than one shingle. Items are deduplicated, while duplicate documents are each
    reported. Null ids are passed through. Other columns are ignored, and empty input gives an empty result.
    """

    def explode_leaks(leaks: Column) -> DataFrame:
        return docs.select("doc_id", F.inline(leaks))

    block_results, leaks = _search_blocks_deferring_last(benchmark, rule, explode_leaks)
    return union_all([*block_results, explode_leaks(leaks)])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return, unchanged, the rows in which :func:`find_leaks` finds no leaks.

    The last benchmark block is applied as a plain filter. Earlier blocks materialize only the digests of contaminated
    texts, which are anti-joined (broadcast if their measured size is small), so the corpus is never copied.
    """
    digest = F.sha2("text", 256).alias("digest")
    block_digests, last_leaks = _search_blocks_deferring_last(
        benchmark, rule, lambda leaks: docs.where(F.size(leaks) > 0).select(digest)
    )
    if block_digests:
        rows = docs.select("doc_id", digest, F.struct("*").alias("row"))
        docs = lookup_join(
            rows,
            materialize_with_join_hint(union_all(block_digests).distinct()),
            "digest",
            how="anti",
        ).select("row.*")
    return docs.where(F.size(last_leaks) == 0)


def window_size(n_features: int) -> int:
    """Return the largest bucket size that fits. Sizes are about 25% apart, and odd to avoid tied SimHash bit votes."""
    size = 1
    while (next_size := max(size + 2, size * 5 // 4 | 1)) <= n_features:
        size = next_size
    return size


def _search_blocks_deferring_last(
    benchmark: DataFrame, rule: LeakRule, build_result: Callable[[Column], DataFrame]
) -> tuple[list[DataFrame], Column]:
    """Return the materialized ``build_result`` of every block but the last, plus the last block's leak column.

    Materializing ensures that no query plan holds more than one block.
    """
    leak_columns = _leak_columns(benchmark, rule)
    block_results, leaks = [], next(leak_columns)
    for next_leaks in leak_columns:
        block_results.append(stored(build_result(leaks)))
        leaks = next_leaks
    return block_results, leaks


def _leak_columns(benchmark: DataFrame, rule: LeakRule) -> Iterator[Column]:
    """Yield an array column of the leaks in ``text`` for each benchmark block. Always yields at least one."""
    return_type = (
        f"ARRAY<STRUCT<item_id: {benchmark.schema['item_id'].dataType.simpleString()}, "
        "start_word: BIGINT, end_word: BIGINT, hamming_distance: INT, similarity: DOUBLE>>"
    )
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def build_leak_column(items: list[_BenchmarkItem]) -> Column:
        return map_texts(
            "text", _BenchmarkBlock(items, rule, arrow_type).find_leaks, return_type
        )

    with workspace(benchmark.sparkSession) as stage:
        items, n_words = [], 0
        for row in stage(
            _add_shingle_weights(stage(_tokenise_benchmark(benchmark, rule)))
        ).toLocalIterator():
            if len(items) == rule.block_items or n_words >= rule.block_words:
                yield build_leak_column(items)
                items, n_words = [], 0
            items.append(_BenchmarkItem.of(row))
            n_words += len(row.words)
        yield build_leak_column(items)


def _tokenise_benchmark(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    def hash_words_and_shingles(texts: pa.Array) -> pa.Array:
        words = hash_alphanumeric_words(texts)
        columns = [to_lists(*words), to_lists(*shingles(*words, rule.shingle_words))]
        return pa.StructArray.from_arrays(columns, ["words", "shingles"])

    hashed = map_texts(
        "text",
        hash_words_and_shingles,
        "STRUCT<words: ARRAY<BIGINT>, shingles: ARRAY<BIGINT>>",
    )
    items = benchmark.select(
        F.struct("item_id", F.md5("text").alias("digest")).alias("item"),
        hashed.alias("hashed"),
    )
    return (
        items.select("item", "hashed.*")
        .where(f"size(words) >= {rule.shingle_words}")
        .distinct()
    )


def _add_shingle_weights(items: DataFrame) -> DataFrame:
    """Return each item with its sorted distinct shingles and their IDF weights over the whole benchmark."""
    item_shingles = items.selectExpr(
        "item", "explode(array_distinct(shingles)) AS shingle"
    )
    weight = (
        f"bigint(round({_WEIGHT_SCALE} * log1p({items.count()} / count(*)))) AS weight"
    )
    weighted = lookup_join(
        item_shingles, item_shingles.groupBy("shingle").agg(*exprs(weight)), "shingle"
    )
    per_item = weighted.groupBy("item").agg(
        *exprs("sort_array(collect_list(struct(shingle, weight))) AS weighted")
    )
    return items.join(per_item, "item").selectExpr(
        "item.item_id", "words", "weighted.shingle", "weighted.weight"
    )


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: object
    words: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, row: Row) -> _BenchmarkItem:
        words, shingle_hashes, weights = (
            np.array(values, np.int64) for values in row[1:]
        )
        return cls(row.item_id, words.view(np.uint64), shingle_hashes, weights)

    def weights_found(
        self, words: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return the matched shingle weight of the item-length span of ``words`` at each of the sorted ``starts``."""
        region = words[starts[0] : starts[-1] + len(self.words)]
        region_shingles = hash_shingles(region, width).view(np.int64)
        shingle_indices = np.searchsorted(self.shingles[:-1], region_shingles)
        positions = np.flatnonzero(self.shingles[shingle_indices] == region_shingles)
        positions = positions[np.argsort(shingle_indices[positions], kind="stable")]
        # Count each shingle once per span: skip spans that also contain its previous occurrence.
        prev_positions = np.roll(positions, 1)
        prev_positions[run_offsets(shingle_indices[positions])[:-1]] = -1
        min_starts = np.maximum(prev_positions + 1, positions + width - len(self.words))
        deltas = np.zeros(len(region) + 1, np.int64)
        np.add.at(deltas, min_starts, self.weights[shingle_indices[positions]])
        np.subtract.at(deltas, positions + 1, self.weights[shingle_indices[positions]])
        return np.cumsum(deltas)[starts - starts[0]]

    def leak(
        self, words: np.ndarray, starts: np.ndarray, width: int, percent: int
    ) -> tuple | None:
        """Return the leak row for the best span at ``starts``, or None if it has under ``percent`` of the weight."""
        span_weights = self.weights_found(words, starts, width)
        total_weight = self.weights.sum()
        if 100 * span_weights.max() < percent * total_weight:
            return None
        start = starts[span_weights.argmax()]
        span = words[start : start + len(self.words)]
        return (
            self.item_id,
            start,
            start + len(span),
            self._distance(span),
            span_weights.max() / total_weight,
        )

    def _distance(self, span: np.ndarray) -> int:
        """Return the Hamming distance between the item's and span's first windows, or last windows if smaller."""
        size = min(
            window_size(len(self.words) - _FEATURE_WORDS + 1),
            len(span) - _FEATURE_WORDS + 1,
        )
        (item_hashes,), (span_hashes,) = (
            window_fingerprints(hash_shingles(words, _FEATURE_WORDS), [size])
            for words in (self.words, span)
        )
        return int(np.bitwise_count(item_hashes[[0, -1]] ^ span_hashes[[0, -1]]).min())


@dataclass(frozen=True)
class _Windows:
    """A batch of item windows of one ``size``, with their item indices (``numbers``) and word offsets (``leads``)."""

    size: int
    fingerprints: np.ndarray
    numbers: np.ndarray
    leads: np.ndarray
    index: HammingIndex | None


@dataclass
class _BenchmarkBlock:
    """A block of benchmark items. Each task builds its own index over them."""

    items: list[_BenchmarkItem]
    rule: LeakRule
    arrow_type: pa.DataType

    def find_leaks(self, texts: pa.Array) -> pa.Array:
        words, offsets = hash_alphanumeric_words(texts)
        leaks = [[] for _ in range(len(texts))]
        docs, item_indices, starts = self._candidates(words, offsets)
        for low, high in pairwise(run_offsets(docs, item_indices)):
            doc = docs[low]
            item = self.items[item_indices[low]]
            doc_words = words[offsets[doc] : offsets[doc + 1]]
            # A truncated copy can be anywhere within its span, so check all spans that overlap the window.
            bounds = np.array(
                [starts[low] - len(item.words), starts[high - 1] + len(item.words)]
            )
            first, last = bounds.clip(0, max(len(doc_words) - len(item.words), 0))
            if leak := item.leak(
                doc_words,
                np.arange(first, last + 1),
                self.rule.shingle_words,
                self.rule.percent,
            ):
                leaks[doc].append(leak)
        return pa.array(leaks, self.arrow_type)

    def _candidates(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return sorted candidate matches as three rows: document indices, item indices and start word offsets.

        Each text gets fixed padding on both sides, so a truncated copy is as likely to be found at the edge as in the
        middle, and no window depends on adjacent texts.
        """
        matches = [np.empty((3, 0), np.int64)]
        sizes = sorted({windows.size for windows in self._windows})
        max_size = max(sizes, default=0)
        lengths = np.diff(offsets)
        padding = np.repeat(np.minimum(lengths, max_size) // 4, 2)
        padded = np.insert(
            words,
            np.repeat(offsets.repeat(2)[1:-1], padding),
            mix64(concat_ranges(0, padding)),
        )
        features = hash_shingles(padded, _FEATURE_WORDS)
        step = max(_STRIP_WINDOWS, max_size)
        offsets = counts_to_offsets(lengths + 2 * padding[::2])
        for strip_starts in batched(
            range(0, len(features) if sizes else 0, step), _STRIPS_PER_BATCH
        ):
            strips = [
                list(window_fingerprints(features[i : i + step + max_size - 1], sizes))
                for i in strip_starts
            ]
            probes = {
                size: np.concatenate([part[:step] for part in parts])
                for size, *parts in zip(sizes, *strips)
            }
            for windows in self._windows:
                index = windows.index or HammingIndex(
                    windows.fingerprints, self.rule.radius
                )
                positions, entries, _ = index.search(probes[windows.size])
                positions = positions + strip_starts[0]
                docs = np.searchsorted(offsets, positions, "right") - 1
                rows = np.stack(
                    [
                        docs,
                        windows.numbers[entries],
                        positions - windows.leads[entries] - offsets[docs],
                    ]
                )
                matches.append(
                    rows[
                        :,
                        positions + windows.size + _FEATURE_WORDS - 1
                        <= offsets[docs + 1],
                    ]
                )
        candidates = np.concatenate(matches, axis=1)
        return candidates[:, np.lexsort(candidates[::-1])]

    @cached_property
    def _windows(self) -> list[_Windows]:
        entries_by_size = defaultdict(list)
        groups = []
        n_entries = 0
        for item_index, item in enumerate(self.items):
            features = hash_shingles(item.words, _FEATURE_WORDS)
            size = window_size(len(features))
            (fingerprints,), last = (
                window_fingerprints(features, [size]),
                len(features) - size,
            )
            entries_by_size[size] += [
                (fingerprints[offset], item_index, offset)
                for offset in {0, last // 2, last}
            ]
        for size, rows in entries_by_size.items():
            for batch in batched(rows, _INDEX_ENTRIES):
                (fingerprints, item_indices, offsets), n_entries = map(
                    np.array, zip(*batch)
                ), n_entries + len(batch)
                index = (
                    HammingIndex(fingerprints, self.rule.radius)
                    if n_entries <= _MAX_CACHED_ENTRIES
                    else None
                )
                groups.append(
                    _Windows(size, fingerprints, item_indices, offsets, index)
                )
        return groups
