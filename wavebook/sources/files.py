"""Parallel file processing over DataFrames with one row per file.

Content is stored either inline (``file_bytes``) or on shared storage (``file_path``). With paths,
only names are joined or shuffled and tasks stream the content, so files can be of any size.
"""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavebook import storage
from wavebook.session import ARROW_BATCH_BYTES, limit_arrow_batches

Content = bytes | str

READ_BYTES = 1 << 20
_BATCH_ROWS = 512

# Approximate Python memory footprint of one list entry, such as a variable in a header.
_ENTRY_BYTES = 256


def content_column(files: DataFrame) -> str:
    """Return the name of the column that holds each file's bytes or path."""
    return "file_bytes" if "file_bytes" in files.columns else "file_path"


def open_content(content: Content) -> BinaryIO:
    """Open a file path or inline bytes as a binary stream."""
    return (
        storage.open_file(content) if isinstance(content, str) else io.BytesIO(content)
    )


def compute_size_and_hash(stream: BinaryIO) -> tuple[int, str]:
    """Return the size and SHA-256 of the remaining bytes in a stream."""
    size, digest = 0, hashlib.sha256()
    while chunk := stream.read(READ_BYTES):
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()


def _estimate_size_bytes(value: object) -> int:
    """Estimate the memory used by a value buffered for the next output batch."""
    if isinstance(value, list):
        return len(value) * _ENTRY_BYTES
    return len(value) if isinstance(value, (bytes, str)) else 0


def map_files(
    files: DataFrame,
    fn: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Flat-map ``fn`` over the files, replacing ``input_cols`` with the columns in ``output_ddl``.

    Other columns pass through to every output row without leaving Arrow. Rows are streamed in
    batches of a few MB, so both a task's input and a file's output can exceed available memory.
    """
    limit_arrow_batches(files.sparkSession)
    passthrough = [field for field in files.schema if field.name not in input_cols]
    schema = StructType(passthrough + StructType.fromDDL(output_ddl).fields)
    passthrough_cols = [field.name for field in passthrough]
    array_cols = [
        field.name for field in passthrough if field.dataType.typeName() == "array"
    ]
    output_types = to_arrow_schema(schema).types[len(passthrough) :]

    def build_batch(
        batch: pa.RecordBatch, indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = [batch[name].take(indices) for name in passthrough_cols]
        columns += [
            pa.array(values, dtype) for values, dtype in zip(zip(*rows), output_types)
        ]
        return pa.record_batch(columns, names=schema.names)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, rows, buffered_bytes = [], [], 0
            for index, cells in enumerate(zip(*(batch[name] for name in input_cols))):
                passthrough_bytes = batch.slice(index, 1).select(array_cols).nbytes
                for row in fn(*(cell.as_py() for cell in cells)):
                    indices.append(index)
                    rows.append(row)
                    buffered_bytes += passthrough_bytes + sum(
                        map(_estimate_size_bytes, row)
                    )
                    if buffered_bytes >= ARROW_BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield build_batch(batch, indices, rows)
                        indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(batch, indices, rows)

    return files.mapInArrow(process_batches, schema)


def mark_existing(df: DataFrame, path: Column, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether a file exists at ``path``.

    Each task checks only its own paths, which avoids a centralized directory listing.
    """

    def exists(path: str) -> list[tuple]:
        return [(storage.file_size(path) is not None,)]

    return map_files(
        df.withColumn("_path", path), exists, ["_path"], f"{flag_col} boolean"
    )


def with_file_bytes(files: DataFrame) -> DataFrame:
    """Load each file's content into ``file_bytes``, unless that column already exists."""
    if "file_bytes" in files.columns:
        return files

    def read_file(path: str) -> list[tuple]:
        with storage.open_file(path) as stream:
            return [(stream.read(),)]

    return map_files(files, read_file, ["file_path"], "file_bytes binary")


def write_files(files: DataFrame, path: Column, content: Column) -> int:
    """Write each row's text or bytes to its own path on the executors and return the file count."""

    def write_file(path: str, content: bytes) -> list[tuple]:
        storage.write_file(path, io.BytesIO(content))
        return [(True,)]

    targets = files.select(path.alias("path"), content.cast("binary").alias("content"))
    return map_files(
        targets, write_file, ["path", "content"], "written boolean"
    ).count()


def copy_files(path_pairs: DataFrame) -> int:
    """Copy each row's ``source`` to its ``target`` on the executors and return the file count."""

    def copy_file(source: str, target: str) -> list[tuple]:
        with storage.open_file(source) as stream:
            storage.write_file(target, stream)
        return [(True,)]

    return map_files(
        path_pairs, copy_file, ["source", "target"], "copied boolean"
    ).count()
