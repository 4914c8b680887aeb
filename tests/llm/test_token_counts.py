"""Test that histogram statistics match those computed from the raw document lengths."""

import pytest

from reeltrace.llm.queries import token_histogram
from reeltrace.llm.token_counts import (
    length_histogram,
    truncated_totals,
    with_percentiles,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns

LENGTHS = sorted([0, 0, 1, 5, 5, 5, 5, 9, 200, 32_767, 32_768, 100_000])


@pytest.fixture
def histogram(table, tokenizer):
    rows = [(None, None), *((length, " the" * length) for length in LENGTHS[1:])]
    return length_histogram(
        with_conflicting_columns(table(DOCUMENTS_SCHEMA, rows)), tokenizer
    )


def test_empty_table_produces_empty_histogram(table, tokenizer):
    histogram = length_histogram(table(DOCUMENTS_SCHEMA, []), tokenizer)
    assert (
        with_percentiles(histogram).collect()
        == truncated_totals(histogram, [8]).collect()
        == []
    )
