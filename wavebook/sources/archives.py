"""Select and extract a member by kind from each ZIP archive in a DataFrame of files."""

import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame

from wavebook.functions.text import has_extension
from wavebook.sources.files import (
    Content,
    content_column,
    map_files,
    compute_size_and_hash,
    open_content,
)

# File name patterns for each member kind, in priority order.
MEMBER_PATTERNS = {
    "data": (r"\.xpt\s*\Z",),
    "format": (r"format\d.*\.sas\Z", r"\.sas\Z"),
}

# Standard library errors for truncated, corrupt or encrypted archives, or unsupported compression.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnreadableFile(Exception):
    """Raised when a file's content is unusable. The message is a reason code used in reports."""


class StorageFailure(Exception):
    """Raised when a storage read fails. The file may still be valid, so Spark should retry."""


class _StorageErrorStream:
    """Stream wrapper that raises StorageFailure so read errors aren't mistaken for corruption."""

    def __init__(self, stream: BinaryIO):
        self._read = stream.read
        self.seek = stream.seek
        self.tell = stream.tell
        self.seekable = stream.seekable

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._read(size)
        except OSError as error:
            raise StorageFailure(str(error)) from error


def _choose_member(archive: zipfile.ZipFile, kind: str) -> zipfile.ZipInfo:
    for pattern in MEMBER_PATTERNS[kind]:
        for member in archive.infolist():
            if re.search(pattern, member.filename, re.IGNORECASE | re.DOTALL):
                return member
    raise UnreadableFile("no_member")


@contextmanager
def open_member(content: Content, kind: str) -> Iterator[BinaryIO]:
    """Stream the member of the given kind. Corruption found mid-read also raises UnreadableFile."""
    with open_content(content) as stream:
        try:
            with zipfile.ZipFile(_StorageErrorStream(stream)) as archive:
                with archive.open(_choose_member(archive, kind)) as member:
                    yield member
        except _ARCHIVE_ERRORS as error:
            raise UnreadableFile("bad_archive") from error


def describe_members(
    archives: DataFrame, kinds: Sequence[str] = tuple(MEMBER_PATTERNS)
) -> DataFrame:
    """Return the extraction status, member name, size and hash for each archive and member kind."""

    def describe_archive(content: Content) -> Iterator[tuple]:
        for kind in kinds:
            try:
                with open_member(content, kind) as member:
                    result = ("ok", member.name, *compute_size_and_hash(member))
            except UnreadableFile as error:
                result = (str(error), None, None, None)
            yield kind, *result

    output_ddl = "wanted string, status string, member_name string, n_bytes bigint, sha256 string"
    return map_files(archives, describe_archive, [content_column(archives)], output_ddl)


def unpack(files: DataFrame, kind: str) -> DataFrame:
    """Extract the member of the given kind from each ``*.zip`` file, and read other files as is.

    Returns ``file_bytes``, or null with a ``problem``. For documents only; data files are streamed.
    """

    def read_content(content: Content, is_archive: bool) -> list[tuple]:
        try:
            with (
                open_member(content, kind) if is_archive else open_content(content)
            ) as stream:
                return [(stream.read(), None)]
        except UnreadableFile as error:
            return [(None, str(error))]

    flagged = files.withColumn("is_archive", has_extension("file_name", "zip"))
    input_cols = [content_column(files), "is_archive"]
    return map_files(
        flagged, read_content, input_cols, "file_bytes binary, problem string"
    )
