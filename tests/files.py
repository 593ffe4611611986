"""Builders for the synthetic ZIP archives, SAS XPORT files and HTML tables used in tests."""

import io
import math
import struct
import zipfile
from collections.abc import Mapping, Sequence


def build_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def encode_ibm_float(value: float | None) -> bytes:
    if value is None:
        return b"." + bytes(7)
    if value == 0:
        return bytes(8)
    exponent = math.ceil(math.frexp(abs(value))[1] / 4)
    fraction = int(math.ldexp(abs(value), 56 - 4 * exponent))
    return bytes([(value < 0) << 7 | exponent + 64]) + fraction.to_bytes(7)


def _pad_record(content: bytes) -> bytes:
    return content + b" " * (-len(content) % 80)


def _build_header_record(title: str, digits: str = "0" * 30) -> bytes:
    return f"HEADER RECORD*******{title:8}HEADER RECORD!!!!!!!{digits}  ".encode()


def build_xport_file(
    variables: Sequence[tuple], rows: Sequence[Sequence] = ()
) -> bytes:
    """Build an XPORT v5 file. Each variable is (name, 'num' or 'char', byte length[, label]).

    Numeric cells passed as bytes are written without encoding.
    """
    descriptors, offset = b"", 0
    for var_number, (name, var_type, size, *label) in enumerate(variables, start=1):
        text_fields = (
            name.ljust(8).encode("latin-1"),
            "".join(label).ljust(40).encode("latin-1"),
        )
        prefix = struct.pack(
            ">hhhh8s40s",
            1 if var_type == "num" else 2,
            0,
            size,
            var_number,
            *text_fields,
        )
        descriptors += prefix + bytes(28) + struct.pack(">i", offset) + bytes(52)
        offset += size

    def encode_cell(value, var_type: str, size: int) -> bytes:
        if var_type == "char":
            return value.encode("latin-1").ljust(size)
        return (value if isinstance(value, bytes) else encode_ibm_float(value)).ljust(
            8, b"\0"
        )[:size]

    data = b"".join(
        encode_cell(value, *v[1:3]) for row in rows for value, v in zip(row, variables)
    )
    return b"".join(
        [
            _build_header_record("LIBRARY"),
            b"SAS     SAS     SASLIB".ljust(160),
            _build_header_record("MEMBER", "000000000000000001600000000140"),
            _build_header_record("DSCRPTR"),
            b"SAS     SAMPLE  SASDATA".ljust(160),
            _build_header_record("NAMESTR", f"000000{len(variables):04}" + "0" * 20),
            _pad_record(descriptors),
            _build_header_record("OBS"),
            _pad_record(data),
        ]
    )


def build_data_archive(
    variables: Sequence[tuple], rows: Sequence[Sequence] = ()
) -> bytes:
    return build_zip({"DATA.XPT": build_xport_file(variables, rows)})


def build_html_table(*rows: Sequence[object]) -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table>{body}</table>"
