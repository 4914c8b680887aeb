"""Read, write and deduplicate WARC archives, storing each payload once and its duplicates as *revisit* records.

A collection is a DataFrame with one row per ``archive`` path, and each task streams one archive at a time. Only
headers are shuffled: payloads are copied from the source archive to the output archive within a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm.staging import stored, workspace
from reeltrace.llm.warc_records import (
    IDENTICAL_PAYLOAD,
    RESPONSE,
    REVISIT,
    WARCINFO,
    Record,
    read_records,
    record_id,
    sha1_base32,
    target_uri,
    write_records,
)
from reeltrace.operators.skew import lookup_join, add_row_numbers
from reeltrace.runtime import exprs, qualify_path
from reeltrace.sources import files
from reeltrace.sources.batches import flat_map

_LISTING_SCHEMA = "archive STRING, n_records BIGINT, n_bytes BIGINT"
_HEADERS_SCHEMA = (
    "archive STRING, position BIGINT, record_id STRING, record_type STRING, page_id BIGINT, url STRING, date STRING, "
    "payload_digest STRING, payload_bytes BIGINT, refers_to_id STRING"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files in a folder."""
    warc_files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.warc{,.gz}"
    )
    return warc_files.select(F.col("path").alias("archive"))


def write_archives(pages: DataFrame, folder: str, fetched_at: datetime) -> DataFrame:
    """Write one response record per row of ``page_id``, ``url`` and ``html``, with one archive per partition.

    The payload is the full HTML in UTF-8, or empty if null. A null ``page_id`` omits ``WARC-Page-ID``. Duplicate
    rows become separate records and other columns are ignored. Returns the new collection, which is empty for
    empty input. Raises ``FileExistsError`` if the folder is not empty.
    """
    folder, date = _new_folder(pages.sparkSession, folder), _format_warc_date(
        fetched_at
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = _archive_path(folder, TaskContext.get().partitionId())
        records = (
            _build_response_record(page, record_id(path, i), date)
            for i, page in enumerate(_iter_rows(batches))
        )
        if first_record := next(records, None):
            yield pa.RecordBatch.from_pylist(
                [write_records(path, chain([first_record], records), date)]
            )

    content = pages.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    # Sort so that a retried task writes an identical file.
    return stored(
        content.sortWithinPartitions(*content.columns).mapInArrow(
            write_partition, _LISTING_SCHEMA
        )
    )


def read_archives(archives: DataFrame, include_payloads: bool = False) -> DataFrame:
    """Read the headers of all response and revisit records, plus the ``payload`` if ``include_payloads`` is set.

    A response's ``payload_digest`` (SHA-1 in base32) and ``payload_bytes`` are computed from its bytes. A revisit has
    the digest declared in its header, and a null size and payload; :func:`resolve_revisits` fills those in.
    """

    def scan_archive(row: dict) -> Iterator[dict]:
        for position, record in enumerate(read_records(row["archive"])):
            if record.kind in (RESPONSE, REVISIT):
                content = (
                    {"payload": record.payload}
                    if include_payloads and record.kind == RESPONSE
                    else {}
                )
                yield row | {"position": position} | _parse_header(record) | content

    numbered_archives, n_partitions = _number_archives(archives)
    partitioned = numbered_archives.repartitionById(n_partitions, "number").select(
        "archive"
    )
    return flat_map(
        partitioned,
        scan_archive,
        f"{_HEADERS_SCHEMA}, payload BINARY" if include_payloads else _HEADERS_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit record from :func:`read_archives` to its original response.

    The original is the record referenced by ``WARC-Refers-To`` or, if that field is missing, the preferred response
    with the same digest. The revisit inherits its size and payload, and its page id as ``refers_to``. These stay null
    if the original isn't in ``records``. Responses pass through unchanged, with a null ``refers_to``. Existing
    ``refers_to`` and ``original`` columns are dropped first.
    """
    records = stored(records.drop("refers_to", "original"))
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where(f"record_type = '{RESPONSE}'")
    revisits = records.where(f"record_type = '{REVISIT}'").drop(*payload_cols)
    keyed_responses = responses.withColumn(
        "original", F.explode(F.array("record_id", "payload_digest"))
    )
    originals = _select_preferred_responses(
        keyed_responses, "original", *payload_cols
    ).selectExpr("original", "page_id AS refers_to", *payload_cols)
    keyed_revisits = revisits.withColumn(
        "original", F.coalesce("refers_to_id", "payload_digest")
    )
    return responses.unionByName(
        lookup_join(keyed_revisits, originals, "original").drop("original"),
        allowMissingColumns=True,
    )


def deduplicate_archives(
    archives: DataFrame, folder: str, written_at: datetime, min_bytes: int = 0
) -> DataFrame:
    """Write and return a copy of a collection with payloads of at least ``min_bytes`` deduplicated.

    For each digest, the response with the largest page id is kept; null ids rank lowest, and ties go to the last in
    archive order. The others become revisits of it, and existing revisits are updated to reference it. Records of
    other types are copied. Every record gets a new id, and references between records are updated to match.

    Duplicates of a payload are partially aggregated to one header per task before the shuffle, and are joined back in
    a form that adaptive query execution can split, so any degree of skew towards one payload is handled.
    """
    spark = archives.sparkSession
    folder, date = _new_folder(spark, folder), _format_warc_date(written_at)

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (number, source), changes in groupby(
            _iter_rows(batches), itemgetter("number", "archive")
        ):
            records = _rewrite_records(
                source,
                (change for change in changes if change["position"] is not None),
                folder,
            )
            yield pa.RecordBatch.from_pylist(
                [write_records(_archive_path(folder, number), records, date)]
            )

    numbered_archives, n_partitions = _number_archives(archives)
    with workspace(spark) as stage:
        headers = stage(read_archives(numbered_archives))
        eligible = headers.where(
            f"record_type = '{RESPONSE}' AND payload_bytes >= {min_bytes}"
        )
        originals = _select_preferred_responses(
            eligible, "payload_digest", "record_id", "url", "date"
        ).selectExpr(
            "payload_digest",
            "struct(archive, position, record_id, url, date) AS original",
        )
        is_duplicate = "(archive, position) != (original.archive, original.position)"
        record_locations = headers.select("position", "archive", "payload_digest")
        revisits = lookup_join(
            record_locations,
            originals,
            "payload_digest",
            how="inner",
            where=is_duplicate,
        )
        changes = numbered_archives.join(revisits, "archive", "left").repartitionById(
            n_partitions, "number"
        )
        return stored(
            changes.sortWithinPartitions("number", "position").mapInArrow(
                rewrite_partition, _LISTING_SCHEMA
            )
        )


def _select_preferred_responses(
    responses: DataFrame, key: str, *columns: str
) -> DataFrame:
    agg_exprs = exprs(
        f"max(struct(page_id, archive, position, {', '.join(columns)})) AS best"
    )
    return responses.groupBy(key).agg(*agg_exprs).select(key, "best.*")


def _build_response_record(page: dict, identifier: str, date: str) -> Record:
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": identifier,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    return Record(
        fields, _HTTP_HEAD.format(len(page["payload"])).encode(), page["payload"]
    )


def _parse_header(record: Record) -> dict:
    get_field = record.fields.get
    is_response = record.kind == RESPONSE
    page_id = get_field("WARC-Page-ID", "")
    declared_digest = get_field("WARC-Payload-Digest", "").rpartition(":")[2].upper()
    return {
        "record_id": get_field("WARC-Record-ID"),
        "record_type": record.kind,
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": get_field("WARC-Target-URI", "").strip("<>") or None,
        "date": get_field("WARC-Date"),
        "payload_digest": (
            sha1_base32(record.payload) if is_response else declared_digest or None
        ),
        "payload_bytes": len(record.payload) if is_response else None,
        "refers_to_id": get_field("WARC-Refers-To"),
    }


def _rewrite_records(
    source: str, changes: Iterator[dict], folder: str
) -> Iterator[Record]:
    """Yield an archive's rewritten records. ``changes`` lists the records to convert to revisits, in position order."""
    change = next(changes, None)
    for position, record in enumerate(read_records(source)):
        if change and change["position"] == position:
            record, change = _build_revisit_record(
                record, change["payload_digest"], change["original"]
            ), next(changes, None)
        if record.kind != WARCINFO:
            id_fields = record.fields.keys() & {
                "WARC-Record-ID",
                "WARC-Refers-To",
                "WARC-Concurrent-To",
            }
            new_ids = {
                name: record_id(folder, record.fields[name]) for name in id_fields
            }
            yield Record(record.fields | new_ids, record.head, record.payload)


def _build_revisit_record(record: Record, digest: str, original: dict) -> Record:
    """Build a revisit that keeps the record's HTTP headers and replaces its payload with a reference."""
    fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(record.head)}",
    }
    return Record(record.fields | fields, record.head)


def _number_archives(archives: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct archives, each with a dense ``number`` as its partition id, and the partition count."""
    numbered_archives, n_archives = add_row_numbers(
        archives.select("archive").distinct(), ["archive"], "number"
    )
    return numbered_archives.selectExpr("archive", "int(number - 1) AS number"), max(
        n_archives, 1
    )


def _new_folder(spark: SparkSession, folder: str) -> str:
    folder = qualify_path(spark, folder)
    if files.list_folder(folder):
        raise FileExistsError(f"{folder} is not empty")
    return folder


def _archive_path(folder: str, number: int) -> str:
    return f"{folder}/archive-{number:06d}.warc.gz"


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
