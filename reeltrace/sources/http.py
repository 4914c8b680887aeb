"""Resumable HTTP downloads with retries, for use as a :class:`~reeltrace.sources.fetching.Fetcher` transfer."""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import (
    HTTPConnection,
    HTTPException,
    HTTPSConnection,
    IncompleteRead,
    InvalidURL,
)
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote

from reeltrace.sources.transfers import EXIT_OK, TransferFailed

# Exit codes match those of command-line download tools, so landed and live responses are consistent.
EXIT_BAD_URL = 1
EXIT_NETWORK_FAILURE = 4
EXIT_SERVER_ERROR = 8
EXIT_TIMEOUT = 124

_READ_CHUNK_BYTES = 256 * 1024


@dataclass(frozen=True)
class HttpTransfer:
    """Download a URL in up to ``tries`` attempts, each resuming where the previous one stopped."""

    tries: int = 3
    connect_seconds: float = 10
    read_seconds: float = 3
    total_seconds: float = 900

    def __call__(self, url: str) -> tuple[int, bytes]:
        """Return the exit code and all bytes received. Use only for content known to be small."""
        buffer = bytearray()
        try:
            for position, block in self.blocks(url):
                buffer[position:] = block
        except TransferFailed as error:
            return error.args[0], bytes(buffer)
        return EXIT_OK, bytes(buffer)

    def blocks(self, url: str, offset: int = 0) -> Iterator[tuple[int, bytes]]:
        """Yield ``(position, block)`` pairs from ``offset``, or from the start if the server ignores range requests."""
        scheme, host, path_and_query = re.fullmatch(
            r"(?:([\w+.-]+)://)?([^/?#]*)(.*)", url, re.DOTALL
        ).groups()
        scheme = (scheme or "http").lower()
        # Feeds are untrusted input, so they must not be able to reference local files on the executor.
        if scheme not in ("http", "https") or not host:
            raise TransferFailed(EXIT_BAD_URL)
        encoded_url = f"{scheme}://{host}" + quote(
            path_and_query, safe="%/?#[]@!$&'()*+,;=:~"
        )
        deadline = time.monotonic() + self.total_seconds
        for _ in range(self.tries):
            try:
                for position, block in self._receive(encoded_url, offset):
                    offset = position + len(block)
                    yield position, block
                    if block and time.monotonic() >= deadline:
                        raise TransferFailed(EXIT_TIMEOUT)
                return
            except HTTPError as http_error:
                if (
                    offset
                    and http_error.code == HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE
                ):
                    return
                raise TransferFailed(EXIT_SERVER_ERROR) from http_error
            except (InvalidURL, ValueError) as error:
                raise TransferFailed(EXIT_BAD_URL) from error
            except (OSError, HTTPException) as error:
                if time.monotonic() >= deadline:
                    raise TransferFailed(EXIT_TIMEOUT) from error
        raise TransferFailed(EXIT_NETWORK_FAILURE)

    def open(self, http_request: request.Request):
        """Send one request. Override this to add credentials or another transport."""
        opener = request.build_opener(_ReadTimeout(self.read_seconds))
        return opener.open(http_request, timeout=self.connect_seconds)

    def _receive(self, encoded_url: str, position: int) -> Iterator[tuple[int, bytes]]:
        headers = {"Range": f"bytes={position}-"} if position else {}
        with self.open(request.Request(encoded_url, headers=headers)) as response:
            if response.status != HTTPStatus.PARTIAL_CONTENT:
                position = 0
                yield position, b""
            content_length = response.headers.get("Content-Length", "")
            expected_size = (
                position + int(content_length) if content_length.isdecimal() else 0
            )
            while block := response.read1(_READ_CHUNK_BYTES):
                yield position, block
                position += len(block)
            if position < expected_size:
                raise IncompleteRead(b"", expected_size - position)


class _ReadTimeout(request.HTTPHandler, request.HTTPSHandler):
    """Switch each connection from the connect timeout to the read timeout once it is established."""

    def __init__(self, seconds: float):
        super().__init__()
        self.seconds = seconds

    def do_open(
        self, http_class: type[HTTPConnection] | type[HTTPSConnection], req, **options
    ):
        seconds = self.seconds

        class Connection(http_class):
            def connect(self) -> None:
                super().connect()
                self.sock.settimeout(seconds)

        return super().do_open(Connection, req, **options)
