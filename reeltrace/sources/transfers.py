"""Move the bytes of one transfer into one file, block by block, so that no file has to fit into memory.

A *transfer* takes a URL and an offset. It yields the content from there on as pairs of a position and the bytes at
that position, and raises :class:`TransferFailed` if it can't reach the end. It may go back to position 0 at any time.
"""

from __future__ import annotations

import hashlib
import inspect
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from typing import Any

from reeltrace.sources import files
from reeltrace.sources.batches import Record

Blocks = Iterable[tuple[int, bytes]]
Transfer = Callable[[str, int], Blocks]

EXIT_OK = 0
EXIT_TRANSFER_CRASHED = 1
# The names of files that are still being written, and of what a failed transfer left.
INCOMPLETE_FILE_PATTERN = r"(^|/)\.[0-9a-f]{32}\.(draft|partial)\z"


class TransferFailed(Exception):
    """A transfer ended early. Its argument is the exit code."""


def as_transfer(given: Any) -> Transfer:
    """Accept a transfer, an object with one as ``blocks``, or a function from a URL to an exit code and all bytes.

    Whatever goes wrong in it, or a gap between its blocks, fails just that transfer.
    """
    given = getattr(given, "blocks", given)

    def at_once(url: str, offset: int) -> Iterator[tuple[int, bytes]]:
        exit_code, content = given(url)
        yield 0, content or b""
        if exit_code != EXIT_OK:
            raise TransferFailed(exit_code)

    def guarded(url: str, offset: int) -> Iterator[tuple[int, bytes]]:
        try:
            for position, block in (
                given if inspect.isgeneratorfunction(given) else at_once
            )(url, offset):
                if position not in (0, offset):
                    raise TransferFailed(EXIT_TRANSFER_CRASHED)
                offset = position + len(block)
                yield position, block
        except Exception as error:
            # A plug-in that is installed on the executors raises its own copy of the class.
            failed = type(error).__name__ == TransferFailed.__name__
            raise TransferFailed(
                *(error.args if failed else [EXIT_TRANSFER_CRASHED])
            ) from error

    return guarded


def download_to_file(blocks: Blocks, target: str) -> Record:
    """Write a new file and hash it on the way. Returns ``exit_code``, ``file_size``, and on success digest and file.

    The file appears at ``target`` only when complete. What a failed transfer brought is kept for :func:`extend`.
    """
    draft = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.draft"
    exit_code = EXIT_OK
    size = 0
    digest = hashlib.md5()
    with ExitStack() as opened:
        try:
            for position, block in blocks:
                if block and not position:
                    opened.close()
                    sink, digest = (
                        opened.enter_context(files.open_sink(draft)),
                        hashlib.md5(),
                    )
                if block:
                    sink.write(block)
                    digest.update(block)
                size = position + len(block)
        except TransferFailed as failure:
            (exit_code,) = failure.args
    if size:
        files.move(draft, target if exit_code == EXIT_OK else _get_partial_path(target))
    stored = (
        {"file_md5": digest.hexdigest(), "file": target}
        if size and exit_code == EXIT_OK
        else {}
    )
    return {"exit_code": exit_code, "file_size": size} | stored


def prepare_resume(target: str) -> int:
    """How many bytes of a file are there. Those that a failed :func:`receive` left are put in its place first."""
    if not files.exists(target) and files.exists(_get_partial_path(target)):
        files.move(_get_partial_path(target), target)
    return files.get_file_size(target)


def resume_download(blocks_from: Callable[[int], Blocks], target: str) -> int | None:
    """Append the bytes that a file lacks as they arrive, and return the exit code. Earlier bytes never change."""
    size, sink = files.get_file_size(target), None
    with ExitStack() as opened:
        try:
            for position, block in blocks_from(size):
                if lacking := block[size - position :]:
                    sink = sink or opened.enter_context(
                        files.open_sink(target, append=True)
                    )
                    size += sink.write(lacking)
        except TransferFailed as failure:
            return failure.args[0]
    return EXIT_OK


def _get_partial_path(target: str) -> str:
    folder, name = posixpath.split(target)
    return f"{folder}/.{hashlib.md5(name.encode()).hexdigest()}.partial"
