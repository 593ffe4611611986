"""Brute-force reference parsers for the raw files that share no code with the library.

They parse each file one character or cell at a time and return the expected rows for a query.
"""

import io
import json
import re
import struct
import zipfile
import zlib
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser
from xml.etree import ElementTree

import numpy as np

from tests.support import table_rows

SENTINELS = {"7", "77", "777", "7777", "77777", "9", "99", "999", "9999", "99999"}


def find_files_by_extension(folder: str, *extensions: str) -> list[dict]:
    files = table_rows(folder, "raw_files")
    return [file for file in files if file["file_name"].lower().endswith(extensions)]


@cache
def _index_files_by_name(folder: str) -> dict:
    return {
        (f["release_id"], f["file_name"]): f for f in table_rows(folder, "raw_files")
    }


def get_release_file(folder: str, release: dict, kind: str) -> dict | None:
    if not release[kind]:
        return None
    return _index_files_by_name(folder).get(
        (release["release_id"], release[kind].split("/")[-1])
    )


def extract_zip_member(
    content: bytes, member_kind: str
) -> tuple[str, str | None, bytes | None]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if member_kind == "data":
            names = [
                name
                for name in archive.namelist()
                if name.strip().lower().endswith(".xpt")
            ]
        else:
            names = [
                name for name in archive.namelist() if name.lower().endswith(".sas")
            ]
            names.sort(
                key=lambda name: not any(
                    f"format{d}" in name.lower() for d in range(10)
                )
            )
        return (
            ("ok", names[0], archive.read(names[0]))
            if names
            else ("no_member", None, None)
        )
    except (zipfile.BadZipFile, zlib.error):
        return "bad_archive", None, None


def _decode_ibm_float(field: bytes) -> float | None:
    first_byte = field[0]
    fraction = int.from_bytes(field[1:].ljust(7, b"\0"))
    if fraction == 0 and (chr(first_byte) in "._" or "A" <= chr(first_byte) <= "Z"):
        return None
    magnitude = Fraction(fraction, 2**56) * Fraction(16) ** (first_byte % 128 - 64)
    return float(-magnitude if first_byte >= 128 else magnitude)


@cache
def transport(archive: bytes) -> tuple[list[tuple] | None, list[dict] | None]:
    """Parse a zipped XPORT file into (variables, observations); either is None if unreadable."""
    content = extract_zip_member(archive, "data")[2] or b""
    data_start = content.find(b"HEADER RECORD*******OBS     HEADER RECORD") + 80
    if content[20:28] != b"LIBRARY " or not 80 <= data_start <= len(content):
        return None, None
    variables = []
    for index in range(int(content[614:618])):
        var_type, _, size, _, name, label = struct.unpack_from(
            ">hhhh8s40s", content, 640 + 140 * index
        )
        name, label = name.decode("latin-1").rstrip(" ").upper(), label.decode(
            "latin-1"
        )
        label = None if label.isspace() else label.rstrip(" ")
        variables.append((name, "num" if var_type == 1 else "char", size, label))
    stream = io.BytesIO(content[data_start:])
    rows = []
    row_size = sum(size for _, _, size, _ in variables)
    while (remaining := len(content) - data_start - stream.tell()) > 0:
        if remaining < max(80, row_size) and not content[-remaining:].strip(b" "):
            break
        if remaining < row_size:
            return variables, None
        fields = [
            (name, var_type, stream.read(size)) for name, var_type, size, _ in variables
        ]
        rows.append(
            {
                name: (
                    _decode_ibm_float(field)
                    if var_type == "num"
                    else field.decode("latin-1").rstrip(" ")
                )
                for name, var_type, field in fields
            }
        )
    return variables, rows


def read_release_data(
    folder: str, release: dict
) -> tuple[list[tuple] | None, list[dict] | None]:
    file = get_release_file(folder, release, "xpt_zip")
    return transport(file["file_bytes"]) if file else (None, None)


def _scan(text: str, specs: list[str]) -> list[tuple[str, str]]:
    """Return non-overlapping (code spec, label) pairs, trying every pattern at every position."""
    patterns = [re.compile(rf"({spec})\s*=\s*(['\"])", re.IGNORECASE) for spec in specs]
    entries, position = [], 0
    while position < len(text):
        match = next(
            filter(None, (pattern.match(text, position) for pattern in patterns)), None
        )
        end = text.find(match[2], match.end()) if match else -1
        if end >= 0:
            entries.append((match[1], text[match.end() : end].strip()))
        position = max(end, position) + 1
    return entries


@cache
def format_blocks(text: str) -> list[tuple[str, list[tuple[str, str]]]]:
    number = r"-?[0-9]+"
    specs = [rf"{number}\s*-\s*{number}", rf"(?:{number}\s*,\s*)*{number}"]
    specs += ["'[^']*'", '"[^"]*"', "other"]
    blocks, position = [], 0
    while start_match := re.compile(r"(?i)value\s+\$?(\w+)").search(text, position):
        end_match = re.compile(r"(?i)\b(value|run|quit)\b").search(
            text, start_match.end()
        )
        position = end_match.start() if end_match else len(text)
        blocks.append(
            (start_match[1].upper(), _scan(text[start_match.end() : position], specs))
        )
    return blocks


def _tokenize_statements(text: str) -> list[list[str]]:
    """Split each semicolon-terminated statement into string literals and single characters."""
    statements, tokens, pos = [], [], 0
    while pos < len(text):
        if text[pos] in "'\"":
            end = text.find(text[pos], pos + 1)
            while end >= 0 and text[end + 1 : end + 2] == text[pos]:
                end = text.find(text[pos], end + 2)
            token, next_pos = text[pos : end + 1], end + 1
        elif text.startswith("/*", pos):
            end = text.find("*/", pos + 2)
            token, next_pos = " ", end + 2
        else:
            end, token, next_pos = pos, text[pos], pos + 1
        if end < 0:
            break
        if token == ";":
            statements, tokens = [*statements, tokens], []
        else:
            tokens.append(token)
        pos = next_pos
    return statements


def strict_format_blocks(text: str) -> list[tuple[str, list[tuple[str, str]]]]:
    blocks = []
    for tokens in _tokenize_statements(text):
        if start_match := re.match(r"(?i)\s*value\s+\$?(\w+)", "".join(tokens)):
            entries, buffer = [], ""
            for token in tokens[start_match.end() :]:
                if len(token) > 1 and buffer.rstrip().endswith("="):
                    label = token[1:-1].replace(token[0] * 2, token[0])
                    entries.append((buffer.rstrip()[:-1].strip(), label.strip()))
                    buffer = ""
                else:
                    buffer += token
            blocks.append((start_match[1].upper(), entries))
    return blocks


def expand_code_spec(spec: str) -> set[str]:
    if bounds := re.fullmatch(r"(-?[0-9]+)\s*-\s*(-?[0-9]+)", spec):
        codes = range(int(bounds[1]), int(bounds[2]) + 1)[:22]
        return set(map(str, codes)) if 2 <= len(codes) <= 21 else {spec}
    if spec[0] != "'" and "," in spec:
        return set(map(str.strip, spec.split(",")))
    return {spec.strip("\"'")}


def format_dictionary(text: str, strict: bool = False) -> dict[str, dict[str, str]]:
    return {
        name: {
            code: label for spec, label in entries for code in expand_code_spec(spec)
        }
        for name, entries in (strict_format_blocks if strict else format_blocks)(text)
        if entries
    }


@cache
def commented_statements(text: str, style: str) -> list[tuple[str, dict[str, str]]]:
    comment = {"block": r";?\s*/\*([\s\S]*?)\*/", "star": r";\s*\n\s*\*([^;]+);"}[style]
    descriptions = ["'[^']*'", '"[^"]*"', r"[^/;\n]*"]
    end_patterns = [
        re.compile(rf"{description}\s*{comment}") for description in descriptions
    ]
    statements, position = [], 0
    while start_match := re.compile(r"(?i)label\s+(\w+)\s*=\s*").search(text, position):
        end_match = next(
            filter(None, (p.match(text, start_match.end()) for p in end_patterns)), None
        )
        if end_match:
            entries = _scan(end_match[1], [r"-?[0-9]+"])
            codes = {str(int(code)): label for code, label in entries if label}
            statements.append((start_match[1].upper(), codes))
        position = end_match.end() if end_match else start_match.start() + 1
    return statements


def comment_dictionary(text: str) -> dict[str, dict[str, str]]:
    statements = commented_statements(text, "block") + commented_statements(
        text, "star"
    )
    return {name: codes for name, codes in reversed(statements) if codes}


def _parse_strict_entries(line: str) -> list[tuple[str, str]]:
    """Parse (code, label) pairs, taking the longest spec before each '=' followed by a quote."""
    number = r"-?(?:[0-9]+|[0-9]*\.[0-9]+)"
    item = rf"{number}(?:\s*-\s*{number})?"
    spec_pattern = re.compile(rf"{item}(?:\s*,\s*{item})*\s*")
    entry_starts = []
    for equals in re.finditer(r"=\s*(['\"])", line):
        if starts := [
            n
            for n in range(equals.start())
            if spec_pattern.fullmatch(line, n, equals.start())
        ]:
            entry_starts.append((starts[0], equals))
    entries = []
    for (start, equals), (stop, _) in zip(
        entry_starts, [*entry_starts[1:], (len(line), None)]
    ):
        label = (
            line[equals.end() : stop]
            .rpartition(equals[1])[0]
            .replace(equals[1] * 2, equals[1])
            .strip()
        )
        for raw_spec in (
            "".join(line[start : equals.start()].split()).split(",") if label else ()
        ):
            unpadded = re.sub(r"(^|-)0*([0-9])", r"\1\2", raw_spec)
            entries += [(code, label) for code in expand_code_spec(unpadded)]
    return entries


def strict_comment_dictionary(text: str) -> dict[str, dict[str, str]]:
    quoted = re.compile(r"""(('[^']*')+|("[^"]*")+)(?=[^\S\r\n]*(;|\*|/\*|\r|\n|\Z))""")
    unquoted = re.compile(r".*?(?=;|/\*|\r|\n|\Z)")
    comment = re.compile(
        r"(?s)\s*;?\s*(?:/\*(.*?)\*/|\*(.*?);(?=[^\S\r\n]*(?:\r|\n|\Z)))"
    )
    by_style, position = {1: [], 2: []}, 0
    while start_match := re.compile(r"(?i)label\s+(\w+)\s*=\s*").search(text, position):
        description = quoted.match(text, start_match.end()) or unquoted.match(
            text, start_match.end()
        )
        if body := comment.match(text, description.end()):
            lines = re.split("[\r\n]", body[body.lastindex])
            codes = dict(
                entry for line in lines for entry in _parse_strict_entries(line)
            )
            by_style[body.lastindex].append((start_match[1].upper(), codes))
        position = body.end() if body else start_match.start() + 1
    return {name: codes for name, codes in reversed(by_style[1] + by_style[2]) if codes}


def read_label_source(
    folder: str, release: dict, strict: bool = False
) -> tuple[str | None, dict[str, dict[str, str]]]:
    """Return the file kind of a release's label source and its parsed label dictionary."""
    for kind in ("format_zip", "format_sas", "sasout_sas"):
        if file := get_release_file(folder, release, kind):
            content = file["file_bytes"]
            if file["file_name"].lower().endswith(".zip"):
                content = extract_zip_member(content, "format")[2] or b""
            text = content.decode("latin-1")
            if kind != "sasout_sas":
                return kind, format_dictionary(text, strict)
            return kind, (strict_comment_dictionary if strict else comment_dictionary)(
                text
            )
    return None, {}


class _TableTreeParser(HTMLParser):
    """Builds a tree of the table elements, with each text node as a separate element."""

    def __init__(self, page: str):
        super().__init__()
        self.path = [ElementTree.Element("page")]
        self.run = None
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.run = None
        if tag in ("table", "tr", "td", "th"):
            self.path.append(
                ElementTree.SubElement(self.path[-1], tag.replace("th", "td"))
            )

    def handle_endtag(self, tag):
        self.run = None
        if tag in ("table", "tr", "td", "th"):
            self.path.pop()

    def handle_comment(self, data):
        self.run = None

    def handle_data(self, data):
        if not self.cdata_elem:
            if self.run is None:
                self.run = ElementTree.SubElement(self.path[-1], "run")
            self.run.text = (self.run.text or "") + data


@cache
def grid(content: bytes) -> list[list[str]]:
    page = _TableTreeParser(content.decode("utf-8", "replace")).path[0]
    rows = max(
        (list(table.iter("tr")) for table in page.iter("table")), key=len, default=[]
    )

    def get_cell_text(cell, is_header: bool) -> str:
        fragments = [
            fragment.strip() for fragment in cell.itertext() if fragment.strip()
        ]
        return "".join(fragments).lower() if is_header else " ".join(fragments)

    return [
        [get_cell_text(cell, row is rows[0]) for cell in row.iter("td")] for row in rows
    ]


def infer_column_roles(headers: list[str]) -> tuple[list[int | None], bool]:
    """Return column indices (name, label, section, start, length) and a positional fallback flag."""
    keywords_by_role = [
        ["variable name", "variable", "var name", "varname", "name"],
        ["variable label", "label", "description"],
        ["section"],
        ["start", "position"],
        ["length", "len"],
    ]
    indices = [
        next(
            (
                i
                for keyword in keywords
                for i, header in enumerate(headers)
                if keyword in header
            ),
            None,
        )
        for keywords in keywords_by_role
    ]
    if None not in (indices[0], indices[3], indices[4]):
        return indices, False
    indices_by_width = {
        5: [0, 1, 2, 3, 4],
        4: [0, 1, None, 2, 3],
        3: [0, None, None, 1, 2],
    }
    return indices_by_width.get(min(len(headers), 5), [0, None, None, 1, None]), True


def parse_layout(content: bytes) -> list[tuple]:
    """Return (name, start, length, label, section) for each valid field in a layout page."""
    header, *rows = grid(content) or [[]]
    fields = []
    for row in (row for row in rows if len(row) > 1):
        name, label, section, *numeric_cells = (
            dict(enumerate(row)).get(i, "") for i in infer_column_roles(header)[0]
        )
        digits = [cell.replace(",", "") for cell in numeric_cells]
        numbers = [int(text) for text in digits if re.fullmatch(r"[+-]?[0-9]+", text)]
        fits_int32 = len(numbers) == 2 and all(
            -(2**31) <= number < 2**31 for number in numbers
        )
        if fits_int32 and name.upper().isascii() and name.upper().isidentifier():
            fields.append((name.upper(), *numbers, label or None, section or None))
    return fields


def read_release_layout(folder: str, release: dict) -> list[tuple]:
    file = get_release_file(folder, release, "layout_html")
    return parse_layout(file["file_bytes"]) if file else []


def _lookup_label(codes: dict[str, str], cell: float | str | None) -> str | None:
    try:
        key = f"{int(float(cell))}"
    except (TypeError, ValueError, OverflowError):
        return None
    return None if key in SENTINELS else codes.get(key)


@cache
def observations(folder: str) -> dict[int, list[dict]]:
    """Return each loadable release's expected rows: float32 numerics, labels and ``n_labels``."""
    rows_by_release = {}
    for release in table_rows(folder, "releases"):
        variables, rows = read_release_data(folder, release)
        if rows is None:
            continue
        formats = read_label_source(folder, release)[1]
        codes_by_var = {
            v[0]: formats.get(v[0]) or formats.get(re.sub("^_", "S", v[0]))
            for v in variables
        }
        output_rows = rows_by_release[release["release_id"]] = []
        for row in rows:
            labels = {
                f"{n}_lbl": _lookup_label(codes, row[n])
                for n, codes in codes_by_var.items()
                if codes
            }
            downcast = {
                n: float(np.float32(v)) for n, v in row.items() if isinstance(v, float)
            }
            n_labels = sum(label is not None for label in labels.values())
            output_rows.append(row | downcast | labels | {"n_labels": n_labels})
    return rows_by_release


def _read_documents(folder: str, kind: str) -> list[tuple[int, int, object]]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    documents = []
    for file in table_rows(folder, "side_files"):
        if re.fullmatch(rf"[0-9]{{4}}_{kind}\.json", file["file_name"]):
            try:
                content = json.loads(
                    file["json_text"] or "", parse_constant=reject_constant
                )
            except ValueError:
                continue
            documents.append((file["doc_id"], int(file["file_name"][:4]), content))
    return sorted(documents)


def read_label_document_rows(folder: str) -> list[tuple]:
    def is_valid_code_map(codes) -> bool:
        return type(codes) is dict and all(
            isinstance(v, str | None) for v in codes.values()
        )

    return [
        (doc_id, name, code, year, label)
        for doc_id, year, formats in _read_documents(folder, "labels")
        if type(formats) is dict and all(map(is_valid_code_map, formats.values()))
        for name, codes in formats.items()
        for code, label in codes.items()
    ]


def read_layout_document_rows(folder: str) -> list[tuple]:
    schema = {"var": str, "start": int, "length": int, "label": str, "section": str}

    def matches_type(value, dtype) -> bool:
        return (
            value is None
            or type(value) is dtype
            and (dtype is str or -(2**31) <= value < 2**31)
        )

    def is_valid_entry(entry) -> bool:
        return type(entry) is dict and all(
            matches_type(entry.get(f), dtype) for f, dtype in schema.items()
        )

    return [
        (doc_id, position, year, *map(entry.get, schema))
        for doc_id, year, entries in _read_documents(folder, "layout")
        if type(entries) is list and all(map(is_valid_entry, entries))
        for position, entry in enumerate(entries, start=1)
        if entry.get("var") is not None
    ]
