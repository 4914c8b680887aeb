"""Reference file contents by ``location`` so that joins, sorts and shuffles carry only narrow rows.

A location points to either a regular file or the ``content`` cell of one row in a Parquet file, into which an upstream
loader has packed many files. Jobs operate on locations, and only the task that needs the bytes reads them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reeltrace.operators.skew import get_task_count
from reeltrace.runtime import spill
from reeltrace.sources import files
from reeltrace.sources.batches import Record, map_partitions

Opener = Callable[[], pa.NativeFile]

UNREADABLE_FILE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)
BLOCK_BYTES = 8 * 1024 * 1024

_MAX_CELLS = 1024


def digests(df: DataFrame) -> DataFrame:
    """Replace the ``content`` column, if present, with ``file_size`` and ``file_md5`` (0 and null if unreadable)."""
    if "content" not in df.columns:
        return df
    size_expr = "bigint(coalesce(octet_length(content), 0)) AS file_size"
    return df.selectExpr("* EXCEPT (content)", size_expr, "md5(content) AS file_md5")


def locate_blobs(df: DataFrame) -> DataFrame:
    """Add ``location`` and apply :func:`digests`, unless ``df`` already has a ``location`` column.

    In a Parquet scan, ``content`` must be unchanged from the source file. Any other input is spilled to Parquet first.
    """
    if "location" in df.columns:
        return df
    if not _is_parquet_scan(df):
        df = spill(df)
    return digests(
        df.selectExpr(
            "*",
            "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS location",
        )
    )


def file_location_sql(uri_expr: str) -> str:
    """Return the SQL expression for the location of a regular file."""
    return f"struct({uri_expr} AS file, bigint(NULL) AS row)"


def repartition_by_location(df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``location`` so that each task reads adjacent cells in a single pass."""
    return df.repartitionByRange(
        get_task_count(df.sparkSession), "location"
    ).sortWithinPartitions("location")


def iter_with_openers(rows: Iterable[Record]) -> Iterator[tuple[Record, Opener]]:
    """Within a task, yield each row with a function that opens its content. Rows must be sorted by ``location``."""
    for parquet_uri, group in groupby(
        rows, lambda row: row["location"]["row"] is not None and row["location"]["file"]
    ):
        if parquet_uri:
            yield from _iter_parquet_cells(unquote(parquet_uri), group)
        else:
            yield from (
                (row, partial(files.open_file, row["location"]["file"]))
                for row in group
            )


def map_contents(
    df: DataFrame,
    func: Callable[[Record, Opener], Iterable[Record]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each row and the opener for its ``location``, and flatten the results."""

    def process_partition(records: Iterator[Record]) -> Iterator[Record]:
        return (
            result
            for row, open_content in iter_with_openers(records)
            for result in func(row, open_content)
        )

    return map_partitions(repartition_by_location(df), process_partition, schema)


def blocks(open_content: Opener) -> Iterator[bytes]:
    with open_content() as source:
        while block := source.read(min(source.size(), BLOCK_BYTES)):
            yield block


def compute_digest(open_content: Opener) -> Record:
    """Stream one file to compute its size and MD5, in the same format as :func:`digests`."""
    digest, size = hashlib.md5(), 0
    try:
        for block in blocks(open_content):
            digest.update(block)
            size += len(block)
    except UNREADABLE_FILE_ERRORS:
        return {"file_size": 0, "file_md5": None}
    return {"file_size": size, "file_md5": digest.hexdigest()}


def with_size_and_md5(df: DataFrame) -> DataFrame:
    """Add the ``file_size`` and ``file_md5`` of the content at each row's ``location``."""
    schema = _extend_schema(df, "file_size BIGINT, file_md5 STRING")
    return map_contents(
        df, lambda row, open_content: [row | compute_digest(open_content)], schema
    )


def with_content(df: DataFrame) -> DataFrame:
    """Replace ``location`` with the ``content`` it points to, dropping rows whose file is no longer readable."""

    def load_content(row: Record, open_content: Opener) -> Iterator[Record]:
        try:
            content = b"".join(blocks(open_content))
        except UNREADABLE_FILE_ERRORS:
            return
        yield row | {"content": content}

    return map_contents(
        df, load_content, _extend_schema(df.drop("location"), "content BINARY")
    )


def _extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(ddl)])


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` exposes each row's source file and row index through ``_metadata``."""
    metadata_columns = df._jdf.queryExecution().analyzed().metadataOutput()
    return (
        metadata_columns.size() == 1
        and "row_index" in metadata_columns.head().dataType().catalogString()
    )


def _iter_parquet_cells(
    path: str, rows: Iterable[Record]
) -> Iterator[tuple[Record, Opener]]:
    with files.open_file(path) as source:
        parquet_file = pq.ParquetFile(source, buffer_size=BLOCK_BYTES)
        row_groups = [
            parquet_file.metadata.row_group(i)
            for i in range(parquet_file.num_row_groups)
        ]
        row_offsets = list(
            accumulate((row_group.num_rows for row_group in row_groups), initial=0)
        )
        for i, requested_rows in groupby(
            rows, lambda row: bisect_right(row_offsets, row["location"]["row"]) - 1
        ):
            n_cells = min(
                BLOCK_BYTES
                * row_groups[i].num_rows
                // (row_groups[i].total_byte_size + 1)
                + 1,
                _MAX_CELLS,
            )
            batches, batch_end = (
                parquet_file.iter_batches(n_cells, [i], ["content"], use_threads=False),
                row_offsets[i],
            )
            for row in requested_rows:
                while batch_end <= row["location"]["row"]:
                    cells = next(batches)["content"]
                    batch_end += len(cells)
                yield row, partial(
                    _open_cell, cells[row["location"]["row"] - batch_end]
                )


def _open_cell(cell: pa.Scalar) -> pa.NativeFile:
    if not cell.is_valid:
        raise FileNotFoundError("the packed file has no content")
    return pa.BufferReader(cell.as_buffer())
