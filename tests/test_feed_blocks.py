"""Test that feed parsing matches Python's CSV reader for any block boundaries. Malformed feeds are synthetic."""

import gzip
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltrace.sources import feeds
from tests.model import read_feed

HEADER = "ad_idc,url,filename,publisher_name\n"
CSV_FRAGMENTS = ['"', '""', ",", ",,,", "\n", "\r", "\r\n", "a", "é", ' 5" ', '"x\ny"']


def parse_feed_rows(content, block_bytes, packed=False):
    with patch.object(feeds, "BLOCK_BYTES", block_bytes):
        blocks = feeds._read_validated_columns(
            lambda: pa.BufferReader(content), packed, feeds.FEED_FIELDS
        )
        return [
            row
            for columns in blocks
            for row in pa.table(columns, feeds.FEED_FIELDS).to_pylist()
        ]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS)), st.integers(8, 64))
def test_parsed_records_are_independent_of_block_size(fragments, block_bytes):
    content = (HEADER + "".join(fragments)).encode()
    assert (
        parse_feed_rows(content, block_bytes)
        == parse_feed_rows(content, 2**20)
        == read_feed("feed.csv", content)
    )


def test_stray_quote_preserves_record_boundaries_and_block_size(monkeypatch):
    content = (
        HEADER
        + '0,u,tv 5" spot.mp4,p\n'
        + "".join(f'{n},u,"two\nlines",p\n' for n in range(1, 3_000))
    ).encode()
    assert parse_feed_rows(gzip.compress(content), 1_024, packed=True) == read_feed(
        "feed.csv", content
    )
    monkeypatch.setattr(feeds, "BLOCK_BYTES", 1_024)
    assert (
        max(map(len, feeds.iter_csv_blocks(pa.BufferReader(content), packed=False)))
        <= 1_024 + 128
    )


@pytest.mark.parametrize("block_bytes", [8, 100, 800])
def test_unterminated_quote_fails_above_max_record_bytes_for_any_block_size(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(feeds, "MAX_RECORD_BYTES", 1_000)
    assert (
        len(parse_feed_rows(f'{HEADER}1,u,n,"{"x" * 993}'.encode(), block_bytes)) == 1
    )
    with pytest.raises(Exception, match="endless_record"):
        parse_feed_rows(f'{HEADER}1,u,n,"{"x" * 994}'.encode(), block_bytes)
