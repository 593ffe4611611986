"""Parse the SAS Transport version 5 binary format, as specified in SAS technical paper TS-140.

A file is a sequence of 80-byte records: a header that describes the variables, then fixed-width
observations, then space padding to the end of the last record. These helpers run inside tasks;
:mod:`wavebook.sources.xport` distributes the work.
"""

import struct
from collections.abc import Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from wavebook.sources.archives import UnreadableFile

RECORD_BYTES = 80
LATIN_1 = "iso8859-1"

# Leading fields of a variable descriptor: type, length, name, label and offset in the observation.
_DESCRIPTOR_FORMAT = ">h2xh2x8s40s28xi"
_NUMERIC, _CHARACTER = 1, 2

# A missing numeric value is encoded as one of these bytes followed by zeros.
_MISSING_VALUE_MARKERS = b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_IS_MISSING_VALUE_MARKER = np.isin(np.arange(256), list(_MISSING_VALUE_MARKERS))


class Variable(NamedTuple):
    """Metadata for one field of an observation."""

    var_name: str
    is_text: bool
    position: int
    n_bytes: int
    var_label: str | None


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    chunk = stream.read(size)
    if len(chunk) < size:
        raise UnreadableFile("incomplete_header")
    return chunk


def _read_section(stream: BinaryIO, title: str, n_records: int = 1) -> bytes:
    records = _read_exactly(stream, n_records * RECORD_BYTES)
    if not records.startswith(
        f"HEADER RECORD*******{title:8}HEADER RECORD!!!!!!!".encode()
    ):
        raise UnreadableFile("not_version_5")
    return records


def read_header(stream: BinaryIO) -> list[Variable]:
    """Read up to the first observation and return the variables in header order."""
    _read_section(stream, "LIBRARY", 3)
    size_digits = _read_section(stream, "MEMBER")[74:78]
    _read_section(stream, "DSCRPTR", 3)
    count_digits = _read_section(stream, "NAMESTR")[54:58]
    if size_digits not in (b"0140", b"0136") or not count_digits.isdigit():
        raise UnreadableFile("not_version_5")
    descriptor_bytes = int(size_digits)
    total_bytes = int(size_digits) * int(count_digits)
    descriptors = _read_exactly(stream, total_bytes + -total_bytes % RECORD_BYTES)
    _read_section(stream, "OBS")

    variables = []
    for offset in range(0, total_bytes, descriptor_bytes):
        var_type, n_bytes, name, label, position = struct.unpack_from(
            _DESCRIPTOR_FORMAT, descriptors, offset
        )
        if not (
            var_type == _NUMERIC
            and 1 <= n_bytes <= 8
            or var_type == _CHARACTER
            and n_bytes >= 1
        ):
            raise UnreadableFile("not_version_5")
        name, label = (text.decode("latin-1").rstrip(" ") for text in (name, label))
        label = label if label.strip() else None
        variables.append(
            Variable(name.upper(), var_type == _CHARACTER, position, n_bytes, label)
        )
    width = row_bytes(variables)
    if any(
        not 0 <= variable.position <= width - variable.n_bytes for variable in variables
    ):
        raise UnreadableFile("not_version_5")
    return variables


def deduplicate_variables(variables: Sequence[Variable]) -> list[Variable]:
    """Keep the last variable per name. Header names are uppercased, so case variants collide."""
    return list({variable.var_name: variable for variable in variables}.values())


def replaced_variables(variables: Sequence[Variable]) -> list[Variable]:
    """Return the variables dropped by :func:`deduplicate_variables`."""
    last_index = {variable.var_name: i for i, variable in enumerate(variables)}
    return [
        variable
        for i, variable in enumerate(variables)
        if i < last_index[variable.var_name]
    ]


def row_bytes(variables: Sequence[Variable]) -> int:
    """Return the size of one observation in bytes."""
    return sum(variable.n_bytes for variable in variables)


def count_rows(data_bytes: int, tail: bytes, width: int) -> int:
    """Count rows in ``data_bytes`` bytes, using the last ``width`` + 80 bytes to detect padding.

    Padding is shorter than a record, so a blank row counts as padding only if it starts inside the
    last record.
    """
    n_blank = len(tail) - len(tail.rstrip(b" "))
    n_rows, remainder = divmod(data_bytes, width) if width else (0, data_bytes)
    if remainder > n_blank:
        raise UnreadableFile("incomplete_row")
    padding = min(n_blank, RECORD_BYTES - 1)
    return n_rows - max(padding - remainder, 0) // width if width else 0


def decode_numbers(
    block: bytes, width: int, variables: Sequence[Variable]
) -> np.ndarray:
    """Decode IBM hex floats to a matrix of doubles, one row per variable, with NaN for missing."""
    words_by_offset = np.ndarray(
        (width, len(block) // width), ">u8", block + bytes(7), 0, (1, width)
    )
    n_bytes = np.array([variable.n_bytes for variable in variables])[:, None]
    return ibm_floats(
        words_by_offset[[variable.position for variable in variables]], n_bytes
    )


def ibm_floats(words: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Decode IBM floats from the leading ``n_bytes`` of 64-bit words, with NaN for missing."""
    unused_bits = (64 - 8 * n_bytes).astype("u8")
    words = words >> unused_bits << unused_bits
    first_byte = (words >> 56).astype(np.int32)
    fraction = (words & (2**56 - 1)).astype(np.float64)
    values = np.ldexp(fraction, 4 * ((first_byte & 0x7F) - 64) - 56)
    np.negative(values, out=values, where=first_byte >= 0x80)
    values[(fraction == 0) & _IS_MISSING_VALUE_MARKER[first_byte]] = np.nan
    return values


def decode_text(
    block: bytes, width: int, variable: Variable, encoding: str = LATIN_1
) -> pa.StringArray:
    """Decode a character variable, trimming trailing spaces and replacing invalid bytes."""
    rows = np.frombuffer(block, np.uint8).reshape(-1, width)
    cells = rows[:, variable.position : variable.position + variable.n_bytes]
    content_mask = np.logical_or.accumulate(cells[:, ::-1] != ord(" "), axis=1)[:, ::-1]
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum(content_mask.sum(axis=1) + (cells >= 0x80).sum(axis=1), out=offsets[1:])
    utf8 = cells[content_mask].tobytes().decode("latin-1").encode()
    strings = pa.StringArray.from_buffers(
        len(rows), pa.py_buffer(offsets), pa.py_buffer(utf8)
    )
    if encoding == LATIN_1:
        return strings
    # Latin-1 is lossless, so each distinct value can be decoded again with the requested encoding.
    dict_encoded = strings.dictionary_encode()
    raw_values = (text.encode(LATIN_1) for text in dict_encoded.dictionary.to_pylist())
    decoded = [raw_value.decode(encoding, "replace") for raw_value in raw_values]
    return pa.array(decoded, pa.string()).take(dict_encoded.indices)


def numbers_as_text(values: np.ndarray) -> pa.StringArray:
    """Format whole numbers as exact integers and others in their shortest form; NaN gives null."""
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    strings = [
        str(int(value) if value.is_integer() else value) for value in unique_values
    ]
    return pa.array(strings).take(pa.array(inverse_indices, mask=np.isnan(values)))
