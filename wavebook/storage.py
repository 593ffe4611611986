"""File utilities for shared storage, usable on both the driver and executors.

Spark handles table I/O. Raw files, JSON documents and snapshot records are individual files
with meaningful names, so they use Arrow file systems (mounted disks, HDFS, S3, GCS, ABFS).
"""

import io
import json
import os
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, BinaryIO

from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Split a path or URI into its file system and the literal path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme, separator, rest = path.partition("://")
    if not separator:
        return fs.LocalFileSystem(), path
    authority, _, key = rest.partition("/")
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _connections[base_uri]
    return filesystem, f"{root.rstrip('/')}/{key}"


def file_size(path: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, fs_path = resolve_filesystem(path)
    info = filesystem.get_file_info(fs_path)
    return info.size if info.is_file else None


def exists(path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def make_folder(path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path)


def list_names(directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    filesystem, fs_path = resolve_filesystem(directory)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries)


def open_file(path: str) -> BinaryIO:
    """Open a file for random-access reading."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def write_file(path: str, content: BinaryIO) -> None:
    """Atomically write a stream to ``path``.

    Each attempt uses a unique hidden temporary file, so retried and speculative tasks are safe.
    """
    filesystem, fs_path = resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as target:
        shutil.copyfileobj(content, target)
    filesystem.move(temp_path, fs_path)


@contextmanager
def temporary_file(directory: str, suffix: str) -> Iterator[str]:
    """Yield a unique path in ``directory`` and delete any file at that path on exit."""
    path = f"{directory}/{uuid.uuid4().hex}{suffix}"
    try:
        yield path
    finally:
        if exists(path):
            filesystem, fs_path = resolve_filesystem(path)
            filesystem.delete_file(fs_path)


def is_mounted(path: str) -> bool:
    """Return whether the path is on a local disk or a network mount."""
    return isinstance(resolve_filesystem(path)[0], fs.LocalFileSystem)


def hard_link_files(source: str, target: str) -> bool:
    """Hard-link the files in ``source`` into ``target``; return False if they cannot be linked."""
    if not is_mounted(source):
        return False
    make_folder(target)
    try:
        for name in list_names(source):
            os.link(
                f"{resolve_filesystem(source)[1]}/{name}",
                f"{resolve_filesystem(target)[1]}/{name}",
            )
    except OSError:
        return False
    return True


def read_json(path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    try:
        with open_file(path) as stream:
            return json.loads(stream.read())
    except FileNotFoundError:
        return None


def write_json(path: str, value: Any) -> None:
    """Atomically write a small JSON file."""
    write_file(path, io.BytesIO(json.dumps(value).encode()))
