"""File operations on a shared file system, usable on both the driver and executors."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Object stores, which rename a folder by copying its files one by one.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "s3n", "gs", "wasb", "wasbs")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a file system and a path on it. Names are not percent-decoded."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):(//[^/]*)?)?(.*)", uri, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
    )
    return filesystem, root.rstrip("/") + path


def list_folder(uri: str, recursive: bool = False) -> list[tuple[str, fs.FileInfo]]:
    """List a folder's entries, sorted by relative path. A missing folder is treated as empty."""
    filesystem, path = resolve_filesystem(uri)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return sorted(
        ((info.path[len(path) :].lstrip("/"), info) for info in file_infos),
        key=lambda entry: entry[0],
    )


def exists(uri: str) -> bool:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def is_folder(uri: str) -> bool:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def get_file_size(uri: str) -> int:
    """Return a file's size in bytes, or 0 if it does not exist."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).size or 0


def size(uri: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder that Spark would read."""
    entries = list_folder(uri, recursive=True) if is_folder(uri) else []
    return get_file_size(uri) + sum(
        info.size
        for _, info in entries
        if info.is_file and info.base_name[0] not in "._"
    )


def supports_atomic_rename(uri: str) -> bool:
    return uri.partition(":")[0].lower() not in _OBJECT_STORE_SCHEMES


def open_sink(uri: str, append: bool = False) -> pa.NativeFile:
    """Open a file for direct, non-atomic writing, in overwrite or append mode."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return (filesystem.open_append_stream if append else filesystem.open_output_stream)(
        path, compression=None
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    try:
        return filesystem.open_input_file(path)
    except OSError as error:
        if error.errno is None and is_folder(uri):
            raise IsADirectoryError(uri) from error
        raise


def read_bytes(uri: str) -> bytes:
    with open_file(uri) as source:
        return source.read()


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place on success, replacing any existing file."""
    filesystem, path = resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            yield sink
        filesystem.move(temp_path, path)
    except Exception:
        filesystem.delete_file(temp_path)
        raise


def write_bytes(uri: str, content: bytes) -> None:
    with create(uri) as sink:
        sink.write(content)


def move(source: str, target: str) -> None:
    filesystem, target_path = resolve_filesystem(target)
    filesystem.create_dir(posixpath.dirname(target_path))
    filesystem.move(resolve_filesystem(source)[1], target_path)


def delete_new_folder(uri: str) -> None:
    """Delete a folder that the caller has just created and that nothing else references."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.delete_dir(path)


def try_create_folder(uri: str, name: str, content: bytes) -> bool:
    """Create a folder with one file of unique content, unless it exists. Exactly one concurrent caller succeeds.

    This works because a rename can replace a file, but not a non-empty folder.
    """
    temp_folder = f"{posixpath.dirname(uri)}/.{uuid.uuid4().hex}.draft"
    write_bytes(f"{temp_folder}/{name}", content)
    try:
        move(temp_folder, uri)
    except OSError:
        delete_new_folder(temp_folder)
        if not exists(uri):
            raise
    return read_bytes(f"{uri}/{name}") == content
