"""Read gzip or plain CSV feed files, mapping columns by header name and numbering each record.

Spark's CSV source maps columns by position, rewrites quoted line breaks and keeps the leading records of a
truncated file. Feeds need the opposite on all three. File locations are therefore distributed across tasks, and each
task streams its files in blocks through Arrow's CSV reader, falling back to Python's for blocks with ragged rows.
"""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, zip_longest
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltrace.functions.text import parse_day_key
from reeltrace.sources.batches import coalesce_batches
from reeltrace.sources.contents import (
    BLOCK_BYTES,
    UNREADABLE_FILE_ERRORS,
    Opener,
    repartition_by_location,
    locate_blobs,
    iter_with_openers,
)

# Required columns in a feed's header.
FEED_FIELDS = ("ad_idc", "url", "filename", "publisher_name")

# A file with a longer record (e.g. from an unclosed quote) is treated as corrupt.
MAX_RECORD_BYTES = 64 * 1024 * 1024

_MAX_FIELD_LENGTH = 2**31 - 1
# Mirrors the CSV parser states: unquoted text, a quoted field (opens only at the start of a field) and a stray quote.
_RECORD_PATTERN = re.compile(
    rb'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+[\r\n]'
)
_RECORDS_PATTERN = re.compile(rb"(?:%b)*+" % _RECORD_PATTERN.pattern)


class _CorruptFeedError(Exception):
    """Raised with a reason code when a file cannot be read in full."""


def parse_feeds(
    feed_files: DataFrame, first: int | None = None, fields: Sequence[str] = FEED_FIELDS
) -> DataFrame:
    """Parse feed files, optionally limited to the ``first`` N records of each.

    The input needs ``folder_day``, ``csv_file`` and either a location or content. Each file produces a status row
    with ``csv_file_number`` 0, followed by its records numbered from 1. If the file cannot be read in full, the
    status row's ``damage`` holds the reason and no records follow.
    """
    files_df = locate_blobs(feed_files).select("folder_day", "csv_file", "location")
    parsed_ddl = ", ".join(
        ["csv_file_number BIGINT", *(f"{name} STRING" for name in ("damage", *fields))]
    )
    output_schema = StructType(
        [*files_df.drop("location").schema, *StructType.fromDDL(parsed_ddl)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def build_batch(
        file: dict, start_number: int, error_reason: str | None, columns: list[pa.Array]
    ) -> pa.RecordBatch:
        n_rows = len(columns[0])
        day, name = (
            pa.repeat(pa.scalar(file[field.name], field.type), n_rows)
            for field in (arrow_schema[0], arrow_schema[1])
        )
        metadata_columns = np.arange(start_number, start_number + n_rows), pa.repeat(
            pa.scalar(error_reason, pa.string()), n_rows
        )
        return pa.record_batch(
            [day, name, *metadata_columns, *columns], schema=arrow_schema
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, open_content in iter_with_openers(
            row for batch in batches for row in batch.to_pylist()
        ):
            try:
                error_reason, column_batches = None, _read_validated_columns(
                    open_content, file["csv_file"].endswith(".gz"), fields
                )
            except _CorruptFeedError as error:
                error_reason, column_batches = str(error), ()
            yield build_batch(
                file, 0, error_reason, [pa.nulls(1, pa.string())] * len(fields)
            )
            record_number = 1
            for columns in column_batches:
                yield build_batch(file, record_number, None, columns)[
                    : None if first is None else first - record_number + 1
                ]
                record_number += len(columns[0])
                if first is not None and record_number > first:
                    break

    return repartition_by_location(files_df).mapInArrow(
        lambda batches: coalesce_batches(parse_partition(batches)), output_schema
    )


def get_feed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the data records from :func:`parse_feeds`. Empty and missing fields are empty strings."""
    return parsed_df.where("csv_file_number > 0").drop("damage")


def get_unreadable_feeds(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("damage IS NOT NULL").select(
        "folder_day", "csv_file", "damage"
    )


def filename_date_sql(name: str) -> str:
    """Return SQL that parses a date from the eight characters before a name's first hyphen, or its end if it has none."""
    return parse_day_key(f"right(substring_index({name}, '-', 1), 8)")


def with_filename_date(records_df: DataFrame) -> DataFrame:
    """Add ``name_day``, the date before the first hyphen in the file name."""
    return records_df.selectExpr(
        "*",
        f"IF(contains(csv_file, '-'), {filename_date_sql('csv_file')}, NULL) AS name_day",
    )


def iter_csv_blocks(stream: BinaryIO, packed: bool) -> Iterator[bytes]:
    """Yield a stream's decompressed bytes in blocks split on record boundaries, so splitting never alters a record."""
    reader = gzip.GzipFile(fileobj=stream, mode="rb") if packed else stream
    buffer = bytearray()
    flush_threshold = BLOCK_BYTES
    for chunk in iter(lambda: reader.read(BLOCK_BYTES // 8), b""):
        buffer += chunk
        if len(buffer) > min(flush_threshold, MAX_RECORD_BYTES):
            if len(buffer) > MAX_RECORD_BYTES and not _RECORD_PATTERN.match(
                buffer, 0, MAX_RECORD_BYTES
            ):
                raise _CorruptFeedError("endless_record")
            if end := _RECORDS_PATTERN.match(buffer).end():
                yield bytes(buffer[:end])
            buffer = buffer[end:]
            flush_threshold = BLOCK_BYTES if end else 2 * flush_threshold
    if buffer:
        yield bytes(buffer)


def parse_csv_columns(
    blocks: Iterable[bytes], positions: Sequence[int], width: int
) -> Iterator[list[pa.Array]]:
    """Yield the selected fields of each block's non-empty rows as Arrow columns. ``width`` is the expected field count."""
    column_names = list(map(str, range(width)))
    selected_names = [column_names[position] for position in positions]
    for block in blocks:
        try:
            # Prepend an empty line so Arrow doesn't strip a byte order mark that is part of a field.
            table = arrow_csv.read_csv(
                pa.BufferReader(b"\n" + block),
                arrow_csv.ReadOptions(
                    column_names=column_names,
                    use_threads=False,
                    block_size=len(block) + 2,
                ),
                arrow_csv.ParseOptions(newlines_in_values=True),
                arrow_csv.ConvertOptions(
                    include_columns=selected_names,
                    column_types=dict.fromkeys(selected_names, pa.string()),
                ),
            )
            yield from (batch.columns for batch in table.to_batches())
        except pa.ArrowInvalid:
            if rows := list(filter(None, _parse_csv_rows(block))):
                columns = list(
                    islice(zip_longest(*rows, [""] * width, fillvalue=""), width)
                )
                yield [
                    pa.array(columns[position][:-1], pa.string())
                    for position in positions
                ]


def _read_validated_columns(
    open_content: Opener, packed: bool, fields: Sequence[str]
) -> Iterator[list[pa.Array]]:
    """Validate the entire file, then return its columns. Only multi-block files are decompressed a second time."""

    def read_blocks() -> Iterator[bytes]:
        with open_content() as stream:
            yield from iter_csv_blocks(stream, packed)

    try:
        blocks = read_blocks()
        first_block = next(blocks, b"")
        n_blocks = sum(1 for _ in map(codecs.decode, chain([first_block], blocks)))
    except UNREADABLE_FILE_ERRORS:
        raise _CorruptFeedError("unreadable") from None
    except (gzip.BadGzipFile, EOFError, zlib.error):
        raise _CorruptFeedError("broken_gzip") from None
    except UnicodeDecodeError:
        raise _CorruptFeedError("broken_utf8") from None

    header_end = (
        header_match.end()
        if (header_match := _RECORD_PATTERN.match(first_block))
        else len(first_block)
    )
    header = next(_parse_csv_rows(first_block[:header_end]), [])
    positions = {name: position for position, name in enumerate(header)}
    if not positions.keys() >= set(fields):
        raise _CorruptFeedError("incomplete_header")
    remaining_blocks = islice(read_blocks(), 1, None) if n_blocks > 1 else ()
    return parse_csv_columns(
        chain([first_block[header_end:]], remaining_blocks),
        [positions[name] for name in fields],
        len(header),
    )


def _parse_csv_rows(block: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_LENGTH)
    return csv.reader(io.StringIO(block.decode(), newline=""))
