"""Write one named, sorted file per group, regardless of group size.

Rows are range-partitioned by group and sort key, so a large group is sorted, rendered and compressed by many
tasks. Each task writes a *slice* (a part file). The output file is the header and its slices concatenated, which is
also valid for gzip. Slices have unique names and files are committed by rename, so task retries are safe.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrace.functions.layout import slug
from reeltrace.functions.text import csv_field
from reeltrace.operators.skew import repartition_across_cores
from reeltrace.runtime import materialize, qualify_path, new_scratch_path
from reeltrace.sources import files
from reeltrace.sources.batches import Record, flat_map, coalesce_batches
from reeltrace.sources.contents import blocks
from reeltrace.sources.feeds import iter_csv_blocks, parse_csv_columns
from reeltrace.sources.folders import below

GZIP_LEVEL = 3


@dataclass(frozen=True)
class FileLayout:
    """How rows are grouped into output files and sorted within them.

    ``file`` is a SQL struct expression over the ``group`` columns. It holds the file's ``path`` relative to the
    target folder, plus any fields to return to the caller. ``gzipped`` is a SQL predicate on the same columns.
    """

    group: Sequence[str]
    order: Sequence[str]
    file: str
    gzipped: str = "false"


@dataclass(frozen=True)
class Export:
    """Staged slices that are ready to be concatenated into output files."""

    slices: DataFrame
    header: str

    def publish(self, target: str, strict: bool = True) -> DataFrame:
        """Assemble the output files under ``target``, overwriting any with the same name.

        Returns each ``file`` with its ``file_md5``, its ``n_records`` and the byte ``ranges`` of its slices.
        If ``strict`` is false, a write failure is recorded in ``error`` and the remaining files are still written.
        """
        target, header = (
            qualify_path(self.slices.sparkSession, target),
            self.header.encode(),
        )
        file_plans_df = (
            repartition_across_cores(self.slices, "file")
            .groupBy("file", "gzipped")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(task, slice_path, n_records))) AS slices"
                )
            )
        )
        schema = (
            f"{_field_ddl(file_plans_df, 'file')}, gzipped BOOLEAN, file_md5 STRING, n_records BIGINT, error STRING, "
            "ranges ARRAY<STRUCT<start: BIGINT, length: BIGINT, first_record: BIGINT>>"
        )

        def assemble_file(file_plan: Record) -> Iterator[Record]:
            try:
                yield _concatenate_slices(file_plan, target, header)
            except OSError as error:
                if strict:
                    raise
                yield file_plan | {"error": str(error)}

        return materialize(flat_map(file_plans_df, assemble_file, schema))


@contextmanager
def render_lines(
    rows: DataFrame, filing: FileLayout, line: str, header: str = ""
) -> Iterator[Export]:
    """Render each row with the SQL expression ``line`` into slices, which are deleted when the ``with`` block exits."""
    folder = new_scratch_path(rows.sparkSession, "slices")
    sort_keys = [*filing.group, *filing.order]
    group = ", ".join(filing.group)
    lines_df = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            f"struct({group}) AS key",
            f"xxhash64({group}) AS run",
            f"{filing.gzipped} AS gzipped",
            f"{line} AS line",
        )
    )
    slices_df = lines_df.mapInArrow(
        lambda batches: coalesce_batches(_write_slices(batches, folder)),
        f"{_field_ddl(lines_df, 'key')}, gzipped BOOLEAN, slice_path STRING, n_records BIGINT",
    )
    slice_metadata_df = slices_df.selectExpr("*", "key.*").selectExpr(
        f"{filing.file} AS file",
        "gzipped",
        "slice_path",
        "n_records",
        "spark_partition_id() AS task",
    )
    try:
        yield Export(materialize(slice_metadata_df), header)
    finally:
        if files.exists(folder):
            filesystem, path = files.resolve_filesystem(folder)
            filesystem.delete_dir(path)


def render_csv(
    rows: DataFrame, filing: FileLayout, columns: Mapping[str, str]
) -> AbstractContextManager[Export]:
    """Like :func:`render_lines`, for RFC 4180 CSV. ``columns`` maps header names to SQL expressions."""
    record_expr = f"concat_ws(',', {', '.join(map(csv_field, columns.values()))})"
    if len(columns) == 1:
        record_expr = f"""coalesce(nullif({record_expr}, ''), '""')"""
    return render_lines(
        rows, filing, rf"concat({record_expr}, '\r\n')", ",".join(columns) + "\r\n"
    )


def export_groups(
    rows: DataFrame,
    target: str,
    group_by: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    compress: bool = True,
) -> DataFrame:
    """Write one CSV file per value of the SQL expression ``group_by``, treating null as the empty string."""
    keyed_df = rows.selectExpr(
        "*", f"coalesce(CAST({group_by} AS STRING), '') AS group_key"
    )
    path_expr = f"concat({slug('group_key')}, '{'.csv.gz' if compress else '.csv'}')"
    layout = FileLayout(
        ["group_key"],
        order_by,
        f"struct({path_expr} AS path, group_key)",
        gzipped=str(compress),
    )
    with render_csv(keyed_df, layout, {column: column for column in columns}) as export:
        return export.publish(target)


def read_published(
    published_df: DataFrame, target: str, columns: Sequence[str]
) -> DataFrame:
    """Read published CSV files slice by slice, returning ``file``, ``record_no`` and ``columns`` as string columns."""
    target, columns = qualify_path(published_df.sparkSession, target), list(columns)

    def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, split in enumerate(batch.to_pylist()):
                record_no = split["first_record"]
                with files.open_file(f"{target}/{split['file']['path']}") as source:
                    csv_blocks = iter_csv_blocks(
                        source.get_stream(split["start"], split["length"]),
                        split["gzipped"],
                    )
                    for fields in parse_csv_columns(
                        csv_blocks, range(len(columns)), len(columns)
                    ):
                        n_records = len(fields[0])
                        metadata = [
                            batch["file"].take(np.full(n_records, i)),
                            np.arange(record_no, record_no + n_records),
                        ]
                        yield pa.record_batch(
                            metadata + fields, ["file", "record_no", *columns]
                        )
                        record_no += n_records

    schema = ", ".join(
        [
            _field_ddl(published_df, "file"),
            "record_no BIGINT",
            *(f"{name} STRING" for name in columns),
        ]
    )
    splits_df = repartition_across_cores(
        published_df.selectExpr("file", "gzipped", "inline(ranges)")
    )
    return splits_df.mapInArrow(
        lambda batches: coalesce_batches(read_slices(batches)), schema
    )


def _field_ddl(rows: DataFrame, name: str) -> str:
    return f"{name} {rows.schema[name].dataType.simpleString()}"


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Split sorted batches at group boundaries."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch["run"]), 0
        for group_hash, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield group_hash, batch["gzipped"][start].as_py(), batch.slice(
                start, end - start
            )
            start = end


def _write_slices(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    attempt_folder = f"{folder}/{uuid.uuid4().hex}"
    for slice_no, ((_, gzipped), group) in enumerate(
        groupby(_split_batches_by_group(batches), key=itemgetter(0, 1))
    ):
        path = f"{attempt_folder}/{slice_no}"
        n_records = 0
        with files.create(path) as raw_sink:
            with (
                gzip.GzipFile("", "wb", GZIP_LEVEL, raw_sink, mtime=0)
                if gzipped
                else nullcontext(raw_sink)
            ) as sink:
                for *_, batch in group:
                    sink.write(
                        b"".join(
                            batch["line"]
                            .cast(pa.binary())
                            .to_numpy(zero_copy_only=False)
                        )
                    )
                    n_records += batch.num_rows
        slice_info = {
            "gzipped": [gzipped],
            "slice_path": [path],
            "n_records": [n_records],
        }
        yield pa.record_batch({"key": batch["key"].take([0])} | slice_info)


def _concatenate_slices(file_plan: Record, target: str, header: bytes) -> Record:
    encoded_header = (
        gzip.compress(header, mtime=0) if header and file_plan["gzipped"] else header
    )
    digest = hashlib.md5(encoded_header)
    ranges = []
    n_records = 0
    with files.create(below(target, file_plan["file"]["path"])) as sink:
        sink.write(encoded_header)
        for slice_info in file_plan["slices"]:
            start = sink.tell()
            for block in blocks(partial(files.open_file, slice_info["slice_path"])):
                sink.write(block)
                digest.update(block)
            ranges.append(
                {
                    "start": start,
                    "length": sink.tell() - start,
                    "first_record": n_records + 1,
                }
            )
            n_records += slice_info["n_records"]
    return file_plan | {
        "file_md5": digest.hexdigest(),
        "n_records": n_records,
        "ranges": ranges,
    }
