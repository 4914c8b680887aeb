"""Test that shards contain the full token stream exactly once, in an order determined only by the permutation key."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltrace.llm.feistel import Permutation
from reeltrace.llm.queries import training_order
from reeltrace.llm.training_shards import read_sequences, write_shards
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words

SEPARATOR_TOKEN_ID = 50_256
ROWS = [
    (-1, None),
    (0, ""),
    *((n, " ".join(generate_words(n, n))) for n in range(1, 40)),
    (40, "very long " * 3_000),
    (41, "twice"),
    (41, "twice"),
    (None, "no id"),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 64, "shard_sequences": 10}


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


@settings(deadline=None)
@given(st.integers(0, 1_100), st.text(max_size=3))
def test_permutation_is_bijective_for_any_size_and_key(size, key):
    permutation = Permutation(size, key)
    values = np.arange(size)
    assert sorted(permutation.forward(values)) == list(values)
    assert list(permutation.backward(permutation.forward(values))) == list(values)


def test_permutation_spreads_consecutive_values_over_large_domain():
    size, values = 10**12 + 1, np.arange(10_000)
    permuted = Permutation(size, "first").forward(values)
    assert np.histogram(permuted, 10, (0, size))[0].min() > 850
    assert not (permuted == Permutation(size, "second").forward(values)).any()
    with pytest.raises(ValueError):
        Permutation(5, "").forward(np.array([5]))


def test_shard_bytes_are_independent_of_partitioning_and_wave_count(
    table, tmp_path, tokenizer, settings
):
    write_shards(
        table(DOCUMENTS_SCHEMA, ROWS),
        str(tmp_path / "a"),
        tokenizer,
        waves=1,
        **SMALL_SHARD_OPTIONS,
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(
        table(DOCUMENTS_SCHEMA, ROWS[::-1], n_files=7),
        str(tmp_path / "b"),
        tokenizer,
        waves=2,
        **SMALL_SHARD_OPTIONS,
    )
    assert read_shard_bytes(tmp_path / "a") == read_shard_bytes(tmp_path / "b")


def test_empty_table_writes_no_shards_and_existing_output_is_rejected(
    spark, table, tmp_path, tokenizer
):
    assert (
        write_shards(table(DOCUMENTS_SCHEMA, []), str(tmp_path), tokenizer).n_shards
        == 0
    )
    assert (
        read_sequences(spark, str(tmp_path)).collect()
        == read_shard_bytes(tmp_path)
        == []
    )
    with pytest.raises(FileExistsError):
        write_shards(table(DOCUMENTS_SCHEMA, ROWS), str(tmp_path), tokenizer)
