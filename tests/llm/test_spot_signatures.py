"""Test SpotSigs signatures against a per-word reference, and the pruned matcher against an all-pairs comparison."""

import random
import re
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltrace.llm.arrays import to_lists
from reeltrace.llm.spot_signatures import SpotSigs
from reeltrace.llm.words import hash_alphanumeric_words

WORD_LIST_STRATEGY = st.lists(
    st.sampled_from(["the", "The,", "is", "of", "und", "cat", "dog", "été"]),
    max_size=14,
)


def reference_spot_signatures(text, spot_sigs=SpotSigs()):
    words = re.findall(r"\w+", text.lower())
    signatures = set()
    hashes = hash_alphanumeric_words(pa.array([text]))[0].tolist()
    anchor_positions = set()
    skipped_words = {*spot_sigs.anchors, *spot_sigs.stop_words}
    for is_anchor, positions in groupby(
        range(len(words)), lambda i: words[i] in spot_sigs.anchors
    ):
        span = list(positions)
        if is_anchor:
            anchor_positions.update(span)
        elif len(span) >= min(spot_sigs.stand_in_gap, len(words)):
            anchor_positions.update(
                i for i in span if hashes[i] % spot_sigs.stand_in_rarity == 0
            )
            if len(span) >= spot_sigs.stand_in_gap and anchor_positions.isdisjoint(
                span
            ):
                anchor_positions.update(
                    i for i in span if hashes[i] == min(hashes[j] for j in span)
                )
    for i, word in enumerate(words):
        if i in anchor_positions:
            content_words = [
                next_word
                for next_word in words[i + 1 :]
                if next_word not in skipped_words
            ]
            if chain := content_words[
                spot_sigs.spot_distance - 1 :: spot_sigs.spot_distance
            ][: spot_sigs.chain_length]:
                signatures.add((word, *chain))
    return signatures or {text}


@settings(deadline=None)
@given(
    st.lists(WORD_LIST_STRATEGY.map(" ".join), min_size=1, max_size=5),
    *[st.integers(1, 3)] * 3,
    st.integers(1, 15),
)
def test_hashed_signature_overlap_matches_reference(
    texts, spot_distance, chain_length, rarity, gap
):
    spot_sigs = SpotSigs(
        spot_distance=spot_distance,
        chain_length=chain_length,
        stand_in_rarity=rarity,
        stand_in_gap=gap,
    )
    hashed_sets = list(
        map(set, to_lists(*spot_sigs.signature_sets(pa.array(texts))).to_pylist())
    )
    reference_sets = [reference_spot_signatures(text, spot_sigs) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]
