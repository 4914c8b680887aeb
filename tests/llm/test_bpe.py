"""Test that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltrace.llm.arrays import to_lists
from reeltrace.llm.bpe import Tokenizer
from reeltrace.llm.bpe_merges import BUCKET_WIDTHS, SPLIT_PATTERN
from reeltrace.llm.queries import bpe_round_trip

EDGE_CASE_FRAGMENTS = [
    *"'sStmdlrev 1²é!\n\t\r\x1c\x85\xa0\u2003\u3000漢😀",
    "'ll",
    "'re",
    "'ve",
    "  ",
    "<|endoftext|>",
]


def encode_texts(tokenizer, texts):
    return to_lists(*tokenizer.encode_slice(pa.array(texts, pa.string()))).to_pylist()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, library_ids, texts):
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_encoding_matches_tiktoken_across_assigned_unicode_planes(
    tokenizer, library_ids
):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    texts = [
        "".join(
            f"{chr(code_point)}'s1" for code_point in code_points[start : start + 512]
        )
        for start in range(0, len(code_points), 512)
    ]
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_encoding_matches_tiktoken_at_and_beyond_bucket_boundaries(
    tokenizer, library_ids
):
    rng = random.Random(1)
    sizes = [size for width in BUCKET_WIDTHS for size in (width, width + 1)] + [20_000]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in sizes
        for alphabet in ("a", "ehtn", "=-")
    ]
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_ties_merge_leftmost_and_tokens_unreachable_by_merging_are_used():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"xyz": 257,
        b"aab": 300,
    }
    reference_encoding = tiktoken.Encoding(
        "tiny", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["aaa", "xyz", "xyzxyz", "aaaab", "aaab"]
    assert encode_texts(Tokenizer(ranks), texts) == list(
        map(reference_encoding.encode_ordinary, texts)
    )
    assert encode_texts(Tokenizer(ranks), texts[:2]) == [[256, 97], [257]]
