"""Read SAS Transport data in parallel.

A compressed archive member is not splittable, so one task streams each archive and splits it into
blocks of complete observations. The blocks are staged as a table that any number of tasks can then
decode. Each task holds or decodes only a few blocks at a time, regardless of file size. Blocks from
small files are decoded in batches, so the cost scales with the number of cells.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructType

from wavebook import storage
from wavebook.operators.scaling import broadcast_if_small
from wavebook.session import limit_arrow_batches
from wavebook.sources.archives import UnreadableFile, open_member
from wavebook.sources.files import READ_BYTES, Content, content_column, map_files
from wavebook.sources.xport_records import (
    LATIN_1,
    RECORD_BYTES,
    Variable,
    count_rows,
    decode_numbers,
    decode_text,
    ibm_floats,
    deduplicate_variables,
    read_header,
    replaced_variables,
    row_bytes,
)
from wavebook.workspace import qualify_path

BLOCK_BYTES = 2 << 20
ADDED_BYTES = "added_bytes"
VARIABLES_TYPE = (
    "array<struct<"
    "var_name: string, is_text: boolean, position: int, n_bytes: int, var_label: string>>"
)

# Small row groups let one file's blocks be split across many tasks. Blocks are unique and never
# looked up by value, so dictionary encoding and statistics would only add overhead.
_STAGING_OPTIONS = {
    "compression": "lz4_raw",
    "parquet.block.row.count.limit": 16,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary#block": False,
    "parquet.column.statistics.enabled#block": False,
}

_OUTPUT_BATCH_BYTES = 4 << 20
_CELL_BYTES = 4
_HEADER_SCHEMA = f"problem string, n_rows bigint, variables {VARIABLES_TYPE}"
_BLOCK_SCHEMA = (
    f"{_HEADER_SCHEMA}, replaced {VARIABLES_TYPE}, "
    "row_bytes int, rows_before bigint, is_last boolean, block binary"
)
_HEADER_COLUMNS = ("problem", "n_rows", "variables", "replaced")
_CONTENT_COLUMNS = ("row_bytes", "rows_before", "is_last", "block")
_BLOCK_COLUMNS = (*_HEADER_COLUMNS, *_CONTENT_COLUMNS)

# Decoded columns keyed by name. A scalar is repeated for every row.
Columns = dict[str, pa.Array | pa.Scalar]

# Row indices and their values, as an Arrow string array or NumPy doubles.
Cells = tuple[np.ndarray, pa.StringArray | np.ndarray]


def _skip_to_end(stream: BinaryIO, tail_bytes: int) -> tuple[int, bytes]:
    size, tail = 0, b""
    while chunk := stream.read(READ_BYTES):
        size += len(chunk)
        tail = (tail + chunk[-tail_bytes:])[-tail_bytes:]
    return size, tail


def _inspect(content: Content) -> list[tuple]:
    try:
        with open_member(content, "data") as member:
            variables = read_header(member)
            width = row_bytes(variables)
            size, tail = _skip_to_end(member, width + RECORD_BYTES)
    except UnreadableFile as error:
        return [(str(error), None, None)]
    try:
        return [(None, count_rows(size, tail, width), variables)]
    except UnreadableFile as error:
        return [(str(error), None, variables)]


def inspect_archives(archives_df: DataFrame) -> DataFrame:
    """Return each archive's ``variables`` and ``n_rows``, or a ``problem`` if it is unreadable.

    No rows are decoded. A file with truncated data reports both a problem and its variables.
    """
    return map_files(
        archives_df, _inspect, [content_column(archives_df)], _HEADER_SCHEMA
    )


def header_variables(headers_df: DataFrame) -> DataFrame:
    """Return one row per inspected file and variable, numbered by ``ord`` in header order."""
    passthrough = [name for name in headers_df.columns if name not in _HEADER_COLUMNS]
    return headers_df.selectExpr(
        *passthrough, "posexplode(variables) AS (pos, variable)"
    ).selectExpr(
        *passthrough,
        "pos + 1 AS ord",
        "variable.var_name",
        "if(variable.is_text, 'char', 'num') AS var_type",
        "variable.n_bytes",
        "variable.var_label",
    )


def _split_archive_into_blocks(content: Content, block_bytes: int) -> Iterator[tuple]:
    """Decompress an archive in a single pass and yield its blocks.

    The checksum and padding can only be validated at the end, so the last row reports the result.
    """
    variables, width, row_offset = [], 0, 0
    try:
        with open_member(content, "data") as member:
            header = read_header(member)
            variables, width = deduplicate_variables(header), row_bytes(header)
            block_rows = max(block_bytes // max(width, 1), 1)
            size = block_rows * max(width, 1)
            tail_bytes = width + RECORD_BYTES
            buffer = member.read(size + tail_bytes)
            while chunk := member.read(size):
                yield None, None, variables, None, width, row_offset, False, buffer[
                    :size
                ]
                buffer, row_offset = buffer[size:] + chunk, row_offset + block_rows
        n_rows = count_rows(
            row_offset // block_rows * size + len(buffer), buffer[-tail_bytes:], width
        )
    except UnreadableFile as error:
        yield str(error), None, variables, [], width, row_offset, True, None
    else:
        block = buffer[: (n_rows - row_offset) * width] or None
        yield None, n_rows, variables, replaced_variables(
            header
        ), width, row_offset, True, block


def stage_blocks(
    archives_df: DataFrame,
    staging_path: str,
    partition_by: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split each archive into blocks, write them to ``staging_path`` and read them back.

    The first column of ``archives_df`` must identify the file. Each block includes its file's other
    columns and header. Every file has one ``is_last`` row, even if it is unreadable or empty; see
    :func:`staged_files`. Data blocks from corrupt files are excluded.
    """
    split_archive = partial(_split_archive_into_blocks, block_bytes=block_bytes)
    key = archives_df.columns[0]
    blocks_df = map_files(
        archives_df, split_archive, [content_column(archives_df)], _BLOCK_SCHEMA
    )
    blocks_df.write.options(**_STAGING_OPTIONS).partitionBy(list(partition_by)).parquet(
        staging_path
    )
    staged_df = archives_df.sparkSession.read.schema(blocks_df.schema).parquet(
        staging_path
    )
    corrupt_df = (
        staged_df.where("problem IS NOT NULL AND rows_before > 0")
        .select(key)
        .toDF("damaged")
    )
    if not corrupt_df.count():
        return staged_df
    is_corrupt_block = (F.col(key) == F.col("damaged")) & ~F.col("is_last")
    return staged_df.join(broadcast_if_small(corrupt_df), is_corrupt_block, "left_anti")


def staged_files(blocks_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``problem``, ``n_rows``, ``variables`` and ``replaced``."""
    return blocks_df.where("is_last").drop(*_CONTENT_COLUMNS)


def file_problems(files_df: DataFrame, key: str) -> DataFrame:
    """Return one row per unreadable staged file and per variable replaced by a later duplicate."""
    unreadable_df = files_df.where("problem IS NOT NULL").selectExpr(
        key, "problem", "NULL AS var_name"
    )
    replaced_df = files_df.selectExpr(
        key, "'replaced_variable'", "explode(replaced.var_name)"
    )
    return unreadable_df.union(replaced_df)


class Block:
    """Executor-side view of one staged row: its observations and passthrough columns."""

    def __init__(self, batch: pa.RecordBatch, index: int):
        self.fields = {name: batch[name][index] for name in batch.schema.names}
        header = (
            column.to_pylist() for column in self.fields["variables"].values.flatten()
        )
        self.variables = [Variable(*variable) for variable in zip(*header)]
        self.content = self.fields["block"].as_py()
        self.width = self.fields["row_bytes"].as_py()
        first_row = self.fields["rows_before"].as_py() + 1
        self.row_numbers = np.arange(
            first_row, first_row + len(self.content) // self.width
        )


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def indices_by_name(names: pa.StringArray) -> dict[str, np.ndarray]:
    """Map each distinct name to the indices where it occurs, in ascending order."""
    encoded = names.dictionary_encode()
    codes = encoded.indices.to_numpy()
    index_groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
    )
    return dict(zip(encoded.dictionary.to_pylist(), index_groups))


class BlockBatch:
    """A batch of staged blocks that are decoded together, even if their headers differ.

    ``owners`` maps each observation to the index of its block in ``batch``.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        sizes, n_rows = _block_sizes(batch)
        self.owners = np.repeat(np.arange(batch.num_rows), n_rows)
        row_in_block = (
            np.arange(len(self.owners)) - (np.cumsum(n_rows) - n_rows)[self.owners]
        )
        self.row_numbers = self.field("rows_before").to_numpy() + row_in_block + 1
        widths = self.field("row_bytes").to_numpy()
        self._starts = (np.cumsum(sizes) - sizes)[self.owners] + row_in_block * widths
        # Pad the buffer so a short numeric field at the end can be read as a full 64-bit word.
        self._content = b"".join([*batch["block"].to_pylist(), bytes(7)])

        names, is_text, positions, n_bytes, _ = batch["variables"].flatten().flatten()
        self.variables = indices_by_name(names)
        self._holders = list_parent_indices(batch["variables"])
        self._positions = positions.to_numpy()
        self._n_bytes = n_bytes.to_numpy()
        self._text_bytes = self._n_bytes * is_text.to_numpy(zero_copy_only=False)

    def __iter__(self) -> Iterator[Block]:
        return (Block(self.batch, index) for index in range(self.batch.num_rows))

    def field(self, name: str) -> pa.Array:
        """Return a block-level column with its values repeated for each observation."""
        return self.batch[name].take(self.owners)

    def decode(self, name: str, encoding: str = LATIN_1) -> list[Cells]:
        """Decode a variable into one chunk for numeric values and one per text field length."""
        var_indices, chunks = self.variables[name], []
        for length in np.unique(self._text_bytes[var_indices]).tolist():
            matching_indices = var_indices[self._text_bytes[var_indices] == length]
            var_index_by_block = np.full(self.batch.num_rows, -1)
            var_index_by_block[self._holders[matching_indices]] = matching_indices
            var_index_by_row = var_index_by_block[self.owners]
            row_indices = np.flatnonzero(var_index_by_row >= 0)
            selected_vars = var_index_by_row[row_indices]
            offsets = self._starts[row_indices] + self._positions[selected_vars]
            if length:
                cells = self._gather(offsets, f"V{length}").tobytes()
                values = decode_text(
                    cells, length, Variable(name, True, 0, length, None), encoding
                )
            else:
                values = ibm_floats(
                    self._gather(offsets, ">u8"), self._n_bytes[selected_vars]
                )
            chunks.append((row_indices, values))
        return chunks

    def _gather(self, offsets: np.ndarray, dtype: str) -> np.ndarray:
        n_offsets = len(self._content) - np.dtype(dtype).itemsize + 1
        return np.ndarray(n_offsets, dtype, self._content, 0, 1)[offsets]

    def column(self, chunks: Iterable[tuple[np.ndarray, pa.Array]]) -> pa.Array:
        """Combine chunks of the same type into a full column, filling missing rows with null."""
        row_indices, values = zip(*chunks)
        if len(row_indices[0]) == len(self.owners):
            return values[0]
        populated_rows = np.concatenate(row_indices)
        take_indices = np.full(len(self.owners), -1)
        take_indices[populated_rows] = np.arange(len(populated_rows))
        return pa.concat_arrays(values).take(
            pa.array(take_indices, mask=take_indices < 0)
        )


def _block_sizes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte size and observation count of each block."""
    sizes = pc.binary_length(batch["block"]).to_numpy().astype(np.int64)
    return sizes, sizes // batch["row_bytes"].to_numpy()


def _iter_block_batches(batch: pa.RecordBatch, n_columns: int) -> Iterator[BlockBatch]:
    """Yield block batches sized for about one output batch, each with at least one observation."""
    _, n_rows = _block_sizes(batch)
    widths = batch["row_bytes"].to_numpy()
    if ADDED_BYTES in batch.schema.names:
        widths = widths + batch[ADDED_BYTES].fill_null(0).to_numpy()
    start, total_bytes = 0, 0
    for index, size in enumerate(
        (n_rows * np.maximum(widths, n_columns * _CELL_BYTES)).tolist()
    ):
        if total_bytes and total_bytes + size > _OUTPUT_BATCH_BYTES:
            yield BlockBatch(batch[start:index])
            start, total_bytes = index, 0
        if size > _OUTPUT_BATCH_BYTES:
            block_rows = max(int(n_rows[index]) * _OUTPUT_BATCH_BYTES // size, 1)
            yield from map(
                BlockBatch, _split_block(batch[index : index + 1], block_rows)
            )
            start = index + 1
        else:
            total_bytes += size
    if total_bytes:
        yield BlockBatch(batch[start:])


def _split_block(row: pa.RecordBatch, block_rows: int) -> Iterator[pa.RecordBatch]:
    """Split a staged row into blocks of ``block_rows`` observations; the last may be smaller."""
    columns = dict(zip(row.schema.names, row.columns))
    block, width, row_offset = (
        row[name][0].as_py() for name in ("block", "row_bytes", "rows_before")
    )
    for start in range(0, len(block) // width, block_rows):
        chunk = block[start * width : (start + block_rows) * width]
        overrides = {"block": [chunk], "rows_before": [row_offset + start]}
        yield pa.RecordBatch.from_pydict(columns | overrides, row.schema)


def map_blocks(
    blocks_df: DataFrame,
    decode: Callable[[BlockBatch], Iterator[Columns]],
    schema: StructType,
) -> DataFrame:
    """Decode every staged block into rows of ``schema``, filling missing columns with null.

    If decoding adds text, an ``added_bytes`` column gives the maximum extra bytes per observation.
    """
    limit_arrow_batches(blocks_df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for block_batch in (
            chunk
            for batch in batches
            for chunk in _iter_block_batches(batch, len(arrow_schema))
        ):
            for output_batch in (
                chunk
                for columns in decode(block_batch)
                for chunk in _conform_to_schema(columns, arrow_schema)
            ):
                n_bytes = output_batch.nbytes
                if buffer and buffered_bytes + n_bytes > _OUTPUT_BATCH_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
                buffer.append(output_batch)
                buffered_bytes += n_bytes
        if buffer:
            yield pa.concat_batches(buffer)

    return blocks_df.where("block IS NOT NULL").mapInArrow(decode_partition, schema)


def _conform_to_schema(columns: Columns, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield output-sized batches in ``schema``. Missing columns share one null array per type."""
    n_rows = next(
        len(column) for column in columns.values() if isinstance(column, pa.Array)
    )
    arrays = []
    get_null_array = cache(partial(pa.nulls, n_rows))
    for name, dtype in zip(schema.names, schema.types):
        column = columns.get(name)
        if column is None:
            column = get_null_array(dtype)
        arrays.append(
            pa.repeat(column, n_rows) if isinstance(column, pa.Scalar) else column
        )
    batch = pa.RecordBatch.from_arrays(arrays, schema=schema)
    slice_rows = n_rows * _OUTPUT_BATCH_BYTES // max(batch.nbytes, 1) + 1
    return (batch[start : start + slice_rows] for start in range(0, n_rows, slice_rows))


def read_cells(blocks_df: DataFrame) -> DataFrame:
    """Decode files of any schema into long format, with one row per observation and variable."""
    passthrough = [
        field for field in blocks_df.schema if field.name not in _BLOCK_COLUMNS
    ]
    cell_schema = StructType.fromDDL(
        "row_no bigint, var_name string, num_value double, text_value string"
    )

    def decode_block(block: Block) -> Iterator[Columns]:
        def build_columns(variables: list[Variable], **values: pa.Array) -> Columns:
            names = pa.array([variable.var_name for variable in variables])
            var_indices = np.repeat(np.arange(len(variables)), len(block.row_numbers))
            row_no = pa.array(np.tile(block.row_numbers, len(variables)))
            return {
                **block.fields,
                "row_no": row_no,
                "var_name": names.take(var_indices),
                **values,
            }

        if numeric_vars := [
            variable for variable in block.variables if not variable.is_text
        ]:
            numbers = decode_numbers(block.content, block.width, numeric_vars).ravel()
            yield build_columns(
                numeric_vars, num_value=pa.array(numbers, from_pandas=True)
            )
        if text_vars := [variable for variable in block.variables if variable.is_text]:
            text_arrays = [
                decode_text(block.content, block.width, variable)
                for variable in text_vars
            ]
            yield build_columns(text_vars, text_value=pa.concat_arrays(text_arrays))

    def decode_batch(block_batch: BlockBatch) -> Iterator[Columns]:
        return (columns for block in block_batch for columns in decode_block(block))

    return map_blocks(
        blocks_df, decode_batch, StructType(passthrough + cell_schema.fields)
    )


def decode_variables(
    content: bytes, width: int, variables: Sequence[Variable], encoding: str = LATIN_1
) -> dict:
    """Return decoded values by variable name: Arrow arrays for text, NumPy doubles for numbers."""
    numeric_vars = [variable for variable in variables if not variable.is_text]
    numbers = iter(decode_numbers(content, width, numeric_vars))
    return {
        variable.var_name: (
            decode_text(content, width, variable, encoding)
            if variable.is_text
            else next(numbers)
        )
        for variable in variables
    }


def read_transport(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Read the given columns (default: all) from one uncompressed transport file.

    Observations are fixed-width, so each task seeks directly to its rows and no staging is needed.
    """
    path = qualify_path(spark, path)
    with storage.open_file(path) as stream:
        variables = read_header(stream)
        width = row_bytes(variables)
        start = stream.tell()
        end = storage.file_size(path)
        stream.seek(max(start, end - width - RECORD_BYTES))
        n_rows = count_rows(end - start, stream.read(), width)
    by_name = {
        variable.var_name: variable for variable in deduplicate_variables(variables)
    }
    variables = [by_name[name.upper()] for name in columns or by_name]
    schema = StructType()
    for variable in variables:
        schema.add(
            variable.var_name, StringType() if variable.is_text else DoubleType()
        )
    block_rows = max(block_bytes // max(width, 1), 1)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with storage.open_file(path) as stream:
            for row_offset in (
                row for batch in batches for row in batch["id"].to_pylist()
            ):
                stream.seek(start + row_offset * width)
                content = stream.read(min(block_rows, n_rows - row_offset) * width)
                values = decode_variables(content, width, variables, encoding)
                yield pa.record_batch(
                    {
                        name: pa.array(column, from_pandas=True)
                        for name, column in values.items()
                    }
                )

    return spark.range(0, n_rows, block_rows).mapInArrow(read_partition, schema)
