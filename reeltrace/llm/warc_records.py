"""Streaming reader and writer for WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa

from reeltrace.sources import files

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Canonical names of the header fields this package reads or replaces. WARC field names are case-insensitive.
_FIELD_NAMES = """
    WARC-Type WARC-Record-ID WARC-Date WARC-Target-URI WARC-Page-ID WARC-Warcinfo-ID WARC-Concurrent-To WARC-Profile
    WARC-Payload-Digest WARC-Block-Digest WARC-Refers-To WARC-Refers-To-Target-URI WARC-Refers-To-Date
    Content-Type Content-Length
"""
_CANONICAL_FIELD_NAMES = {name.lower(): name for name in _FIELD_NAMES.split()}
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")
_GZIP_LEVEL = 1


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields and a content block split into optional HTTP headers and the payload."""

    fields: dict[str, str]
    head: bytes = b""
    payload: bytes = b""

    @property
    def kind(self) -> str | None:
        return self.fields.get("WARC-Type")

    def packed(self) -> bytes:
        """Serialize the record as a standalone gzip member so that readers can seek directly to it."""
        fields = self.fields | {"Content-Length": len(self.head) + len(self.payload)}
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        parts = (
            f"WARC/1.1\r\n{header}\r\n".encode(),
            self.head,
            self.payload,
            b"\r\n\r\n",
        )
        return zlib.compress(b"".join(parts), _GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record ID from ``key_parts`` so that task retries write the same ID."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def target_uri(url: str | None) -> str:
    """Escape a URL for use in a WARC header. The field is mandatory, so a missing URL becomes ``about:blank``."""
    return (
        _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) if url else "about:blank"
    )


def write_records(path: str, records: Iterable[Record], date: str) -> dict[str, object]:
    """Atomically write an archive with a leading ``warcinfo`` record. Return its path, record count and size."""
    warcinfo_id, n_records = record_id(path), 0
    warcinfo_fields = {
        "WARC-Type": WARCINFO,
        "WARC-Record-ID": warcinfo_id,
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    with files.create(path) as sink:
        n_bytes = sink.write(
            Record(
                warcinfo_fields,
                payload=b"software: reeltrace\r\nformat: WARC File Format 1.1\r\n",
            ).packed()
        )
        for record in records:
            linked_record = Record(
                record.fields | {"WARC-Warcinfo-ID": warcinfo_id},
                record.head,
                record.payload,
            )
            n_records, n_bytes = n_records + 1, n_bytes + sink.write(
                linked_record.packed()
            )
    return {"archive": path, "n_records": n_records, "n_bytes": n_bytes}


def read_records(path: str) -> Iterator[Record]:
    """Stream records one at a time from a plain or ``.gz`` archive. Raise an error if the archive is corrupt."""
    with files.open_file(path) as source:
        decompressed = (
            pa.CompressedInputStream(source, "gzip") if path.endswith(".gz") else source
        )
        stream = io.BufferedReader(decompressed, 256 * 1024)
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} has {line[:40]!r} where a record should start"
                )
            fields = _read_fields(stream)
            length = int(fields.get("Content-Length", -1))
            if length < 0 or len(block := stream.read(length)) < length:
                raise ValueError(f"{path} has a record that is cut off")
            payload_offset = 0
            if fields.get("Content-Type", "").startswith("application/http"):
                payload_offset = (
                    separator.end()
                    if (separator := _END_OF_HEAD.search(block))
                    else length
                )
            yield Record(fields, block[:payload_offset], block[payload_offset:])


def _read_fields(stream: io.BufferedReader) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = " ".join(filter(None, [fields[name], line.strip(" \t")]))
        else:
            name, _, value = line.partition(":")
            name = _CANONICAL_FIELD_NAMES.get(name.lower(), name)
            fields[name] = value.strip(" \t")
    return fields
