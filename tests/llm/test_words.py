"""Test that word and shingle hashes are equal if and only if their strings are equal."""

import re
from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltrace.llm.texts import slices
from reeltrace.llm.words import hash_alphanumeric_words, shingles, hash_whitespace_words

TEXT_FRAGMENTS = [*"aAbÉé ßẞ\t\n\x0b\0\xa0,-’7漢字か😀", "abcdefgh", "abcdefghabcdefgh"]
TEXT_LIST_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def assert_one_to_one(hashed, expected):
    hashes, offsets = hashed
    assert [end - start for start, end in pairwise(offsets)] == list(map(len, expected))
    values = [value for row in expected for value in row]
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 5))
def test_whitespace_words_and_shingles_hash_one_to_one(texts, width):
    words = [re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts]
    hashed = hash_whitespace_words(pa.array(["sliced off", *texts])[1:])
    assert_one_to_one(hashed, words)
    expected_shingles = [
        [tuple(row[i : i + width]) for i in range(max(len(row) - width + 1, bool(row)))]
        for row in words
    ]
    assert_one_to_one(shingles(*hashed, width), expected_shingles)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_alphanumeric_word_hashes_ignore_case_and_punctuation(texts):
    words = [
        regex.findall(r"(?V1)[漢字か]|[[\p{L}\p{N}]--[漢字か]]+", text.casefold())
        for text in texts
    ]
    assert_one_to_one(hash_alphanumeric_words(pa.array(texts)), words)


def test_slice_ends_with_text_that_reaches_size_limit():
    texts = pa.array(["ab", "", "cd", "x" * 100, "e", "f"])
    assert [texts[text_slice].to_pylist() for text_slice in slices(texts, 4)] == [
        ["ab", "", "cd"],
        ["x" * 100],
        ["e", "f"],
    ]
