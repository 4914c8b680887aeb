"""Vectorized word tokenization and shingling, using 64-bit hashes of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from reeltrace.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    counts_to_offsets,
    row_sums,
    concat_ranges,
    to_binary,
)
from reeltrace.llm.texts import map_texts

Ragged = tuple[np.ndarray, np.ndarray]

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
# Character classes for word separators and for unspaced scripts, where each character counts as a word.
_WORD_KINDS = (r"[^\p{L}\p{N}\p{M}]", r"[\p{Han}\p{Hiragana}\p{Katakana}]")


def hash_whitespace_words(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    data, offsets = from_binary(pc.ascii_lower(texts))
    word_mask = is_not_space(data)
    return _words(data, offsets, word_mask, kind_boundaries(word_mask, offsets))


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def count_whitespace_words(text: Column | str) -> Column:
    """Count the words in each text, tokenized as in :func:`hash_whitespace_words`."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = from_binary(texts)
        starts, _ = word_bounds(is_not_space(data), offsets)
        return pa.array(np.diff(np.searchsorted(starts, offsets)))

    return map_texts(text, count_words, "BIGINT")


def word_bounds(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word marked by ``word_mask``."""
    boundaries = kind_boundaries(word_mask, offsets)
    return (
        np.flatnonzero(boundaries[:-1] & word_mask),
        np.flatnonzero(boundaries[1:] & word_mask) + 1,
    )


def dictionary_encode_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and each word's index in it, for callers that need exact strings rather than hashes."""
    split_offsets = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    encoded = (
        to_binary(data, split_offsets)
        .take(np.arange(0, 2 * len(starts), 2))
        .dictionary_encode()
    )
    return (
        encoded.dictionary.cast(pa.large_string()).cast(pa.string()),
        encoded.indices.to_numpy(),
    )


def hash_alphanumeric_words(texts: pa.Array) -> Ragged:
    """Hash runs of Unicode letters and digits, ignoring case, punctuation and whitespace."""
    data, offsets = from_binary(
        pa.array([text.casefold() for text in texts.to_pylist()], pa.large_string())
    )
    class_ids = character_kinds(data, make_char_classifier(_WORD_KINDS))
    boundaries = kind_boundaries(class_ids, offsets)
    boundaries[:-1] |= (class_ids == 1) & (data >= 0xC0)
    return _words(data, offsets, class_ids != 0, boundaries)


def make_char_classifier(classes: Sequence[str]) -> Callable[[str], int]:
    """Build a function mapping a character to the index of its first matching class, or ``len(classes)`` if none."""
    match = regex.compile(
        "|".join(f"({pattern})" for pattern in (*classes, ".")), regex.DOTALL
    ).match
    return lambda character: match(character).lastindex - 1


def character_kinds(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each byte, calling ``classify`` once per distinct character."""
    ascii_class_ids = bytes(classify(chr(code)) for code in range(0x80)).ljust(
        0x100, b"\0"
    )
    class_ids = np.frombuffer(bytearray(data).translate(ascii_class_ids), np.uint8)

    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    encoded = pa.array(
        _uint64_windows(data)[lead_offsets] & _LOW_BYTE_MASKS[widths]
    ).dictionary_encode()
    characters = (
        value.to_bytes(4, "little").rstrip(b"\0").decode()
        for value in encoded.dictionary.to_pylist()
    )
    multibyte_class_ids = np.fromiter(map(classify, characters), np.uint8)
    class_ids[concat_ranges(lead_offsets, widths)] = np.repeat(
        multibyte_class_ids[encoded.indices.to_numpy()], widths
    )
    return class_ids


def kind_boundaries(class_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries where the character class changes or a text starts or ends."""
    boundaries = np.ones(len(class_ids) + 1, bool)
    np.not_equal(class_ids[1:], class_ids[:-1], out=boundaries[1:-1])
    boundaries[offsets] = True
    return boundaries


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    windows = _uint64_windows(data)
    sizes = ends - starts
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tails = mix64(
        windows[starts[span_ids] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - chunk_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(tails + chunk_offsets.astype(np.uint64)), counts_to_offsets(n_tail_chunks)
    )
    return hashes


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` consecutive words in a single sequence."""
    count = max(len(words) - width + 1, 0)
    hashes = words[:count].copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += words[step : step + count]
    return mix64(hashes)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles. A shorter text yields one shingle, or none if it has no words."""
    counts = np.diff(offsets)
    pad_lengths = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(words, np.repeat(offsets[1:], pad_lengths), 0)
    n_shingles = np.where(counts > 0, counts + pad_lengths - width + 1, 0)
    starts = concat_ranges(counts_to_offsets(counts + pad_lengths)[:-1], n_shingles)
    return hash_shingles(padded, width)[starts], counts_to_offsets(n_shingles)


def _words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray, boundaries: np.ndarray
) -> Ragged:
    starts = np.flatnonzero(boundaries[:-1] & word_mask)
    ends = np.flatnonzero(boundaries[1:] & word_mask) + 1
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
