"""Test fingerprinting, index search and verification against brute force, and detection of injected benchmark items."""

import math
import random
import re

import numpy as np
import pytest

from reeltrace.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    window_size,
)
from reeltrace.llm.queries import benchmark_leaks
from reeltrace.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, generate_words


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def five_grams(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def make_text_rows(word_lists):
    return [(row_id, " ".join(words)) for row_id, words in enumerate(word_lists)]


@pytest.mark.parametrize("sizes", [[1, 13, 255], [9, 257, 601]])
def test_window_fingerprints_match_bitwise_majority_vote(sizes):
    features = np.concatenate(
        [random_hashes(1, 300), np.full(300, 2**64 - 1, np.uint64)]
    )
    bits = [[value >> bit & 1 for bit in range(64)] for value in features.tolist()]
    for size, fingerprints in zip(sizes, window_fingerprints(features, sizes)):
        window_bit_counts = (
            np.sum(bits[i : i + size], axis=0).tolist()
            for i in range(len(bits) - size + 1)
        )
        assert fingerprints.tolist() == [
            sum((2 * ones > size) << bit for bit, ones in enumerate(bit_counts))
            for bit_counts in window_bit_counts
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 12, 13])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    entries = random_hashes(2, 50).repeat(2)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(radius + 3)))
        for _ in range(3_000)
    ]
    probes = np.tile(entries, 30) ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(probes[:, None] ^ entries)
    expected = {
        (probe, entry, distances[probe, entry])
        for probe, entry in np.argwhere(distances <= radius)
    }
    assert set(map(tuple, HammingIndex(entries, radius).search(probes).T)) == expected


def test_window_size_is_close_to_item_length():
    assert all(0.75 * n <= window_size(n) <= n for n in range(4, 3_000))


def test_find_leaks_reports_exact_weighted_similarity_for_edited_items(table):
    rng = random.Random(3)
    shared_prefix = "which of the following statements is true".split()
    items = [shared_prefix * (n % 2) + generate_words(n, 40 + 3 * n) for n in range(20)]
    docs = []
    for doc_id in range(200):
        leaked_words = list(items[doc_id % 20])
        for i in rng.sample(range(len(leaked_words)), doc_id // 50):
            leaked_words[i] = "changed"
        docs.append(
            generate_words(100 + doc_id, doc_id)
            + leaked_words
            + generate_words(400 + doc_id, 30)
        )
    item_ngrams = [five_grams(item) for item in items]
    idf = {
        ngram: math.log1p(20 / sum(ngram in ngrams for ngrams in item_ngrams))
        for ngrams in item_ngrams
        for ngram in ngrams
    }
    expected = {}
    for doc_id, words in enumerate(docs):
        size, ngrams = len(items[doc_id % 20]), item_ngrams[doc_id % 20]
        overlap_weights = (
            sum(map(idf.get, ngrams & five_grams(words[i : i + size])))
            for i in range(len(words))
        )
        expected[doc_id, doc_id % 20] = max(overlap_weights) / sum(map(idf.get, ngrams))

    leaks = find_leaks(
        table(DOCUMENTS_SCHEMA, make_text_rows(docs)),
        table(BENCHMARK_SCHEMA, make_text_rows(items)),
        LeakRule(block_items=8),
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks.collect()}
    assert (
        actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=1e-3)
        and min(actual.values()) >= 0.8
    )
    similar_pairs = [pair for pair in expected if expected[pair] >= 0.8]
    assert len(similar_pairs) < len(docs) and set(actual) == set(similar_pairs)
    assert all(pair in actual for pair in expected if expected[pair] > 0.9)


def test_empty_tables(table):
    rows = make_text_rows([generate_words(1, 30)])
    assert (
        find_leaks(table(DOCUMENTS_SCHEMA, []), table(BENCHMARK_SCHEMA, rows)).collect()
        == []
    )
    assert (
        drop_contaminated(
            table(DOCUMENTS_SCHEMA, rows), table(BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
