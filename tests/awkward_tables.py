"""Small input tables covering edge cases. All data is synthetic, including the corrupt files."""

import json
import math
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.files import (
    build_data_archive,
    build_html_table,
    build_xport_file,
    build_zip,
)
from wavebook.sources.tables import INTERVIEW_VARIABLES, SCHEMAS, TEXT_VARIABLES

YEARS = [1990, 1999, 2008, 2010, 2011, 2012, 2018, 2019, 2020, 2022, 2024]

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 0.4, -1, 2.9]
_EDGE_CASE_NUMBERS += [7, 9, 77, 88, 99, 1e19, 1e39]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " 2",
    "02",
    "3.0",
    "1e0",
    "1d",
    "nan",
    "-1",
    "+4",
    "1e30",
    "n/a",
    "7",
    "é",
]
_LABELS = [
    "Fair",
    "Poor",
    "Good",
    "FAIR",
    " fair ",
    "",
    None,
    'a "b" \\ c\n',
    "Örrin 😀",
]
_CODES = "1,2,3,4,5,7,9,88,-1,0,01, 2,+3".split(",")
_CODES += "1 - 4,2-3,3-4,5-2,4-4,-3--1,other,OTHER,BLANK,10".split(",")
_BASE_TIMESTAMP = datetime(2019, 12, 31, 23, tzinfo=UTC)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    releases, raw_files = _generate_releases(rng)
    tables = {
        "releases": releases,
        "raw_files": raw_files,
        "stored_outputs": _generate_stored_outputs(rng),
        "side_files": _generate_side_files(rng),
        "layout_entries": _generate_layout_entries(rng),
        "interviews": _generate_interviews(rng),
        "wave_columns": _generate_wave_columns(rng),
        "code_labels": _generate_code_labels(rng),
        "variable_rules": _generate_variable_rules(),
        "population_targets": _generate_population_targets(rng),
        "district_interviews": _generate_interviews(random.Random(seed)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet. Omitted columns are null, except the first, which is auto-numbered."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _TYPES[dtype]) for column, dtype in columns])
    numbered_rows = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=-3)
    ]
    pq.write_table(
        pa.Table.from_pylist(numbered_rows, schema), folder / f"{name}.parquet"
    )


def _generate_interviews(rng: random.Random) -> list[dict]:
    max_codes = {
        "_state": 4,
        "seqno": 90,
        "_ststr": 3,
        "_psu": 12,
        "school": 6,
        "hhincome": 8,
    }
    max_codes |= dict.fromkeys(["sex", "sexvar", "smoke100", "moveany", "phonetyp"], 2)
    rows = []
    for record_id in range(1500):
        year = rng.choice(YEARS)
        is_hot_key = record_id < 500
        row = {
            name: rng.randint(1, max_codes.get(name, 5)) for name in INTERVIEW_VARIABLES
        }
        row |= {name: rng.lognormvariate(3, 1.5) for name in ("_finalwt", "_llcpwt")}
        row |= {"age": rng.uniform(15, 101), "_bmi": round(rng.uniform(17, 40), 1)}
        row |= {
            name: rng.choice(_EDGE_CASE_NUMBERS) for name in row if rng.random() < 0.06
        }
        for measure in ("_finalwt", "_llcpwt", "_bmi"):
            row[measure] = 1e5 if row[measure] in (1e19, 1e39) else row[measure]
        row |= {name: rng.choice(_EDGE_CASE_STRINGS) for name in TEXT_VARIABLES}
        dates = [
            f"0315{year}",
            f"0229{year}",
            f"0101{year + 1}",
            f"0101{year + 2}",
            "123190",
        ]
        row["idate"] = rng.choice(
            [*dates, f"1301{year}", f"0315{year}\n", " 3151990", None]
        )
        row["received_at"] = _BASE_TIMESTAMP + timedelta(
            hours=rng.choice([0, 1, 4368, 4369, 50_000])
        )
        row |= (
            {"survey_year": 2024, "_state": 2} if is_hot_key else {"survey_year": year}
        )
        rows.append(row | {"record_id": record_id * 2**33 - 5})
    return rows + rng.choices(rows, k=40) + [rows[0]] * 60


def _generate_wave_columns(rng: random.Random) -> list[dict]:
    names = [*INTERVIEW_VARIABLES, "record_id", "unknown", "genhlth"]
    return [
        {
            "survey_year": year,
            "var_name": rng.choice([str.upper, str.lower, str.title])(name),
        }
        for year in [1989, *YEARS]
        for name in rng.sample(names, 36)
        if year != 2008
    ]


def _generate_code_labels(rng: random.Random) -> list[dict]:
    formats = "GENHLTH _STATE SSTATE SAGEG5YR DISTRICT CALLLANG YESNO SMOKE100 SEX sex KIDS".split()
    return [
        {"survey_year": year, "format_name": name, "code": code, "code_label": label}
        for year in YEARS
        for name in (formats if year == 2024 else rng.sample(formats, 8))
        for code, label in zip(rng.choices(_CODES, k=20), rng.choices(_LABELS, k=20))
        if year != 1999
    ]


def _generate_variable_rules() -> list[dict]:
    rules = [
        ("GENHLTH", "health", "ABSENT", ["7", "9", "9"]),
        ("_STATE", None, None, []),
        ("SEX", "sex", "YESNO", ["02", None]),
        ("SEXVAR", "sex", None, None),
        ("SMOKE100", None, "YESNO", ["-1", "2", "BLANK"]),
        ("DISTRICT", "health", None, ["3"]),
        ("KIDS", "", None, ["0", "88", "99"]),
        ("ABSENT", "sex", None, ["1"]),
    ]
    return [
        dict(zip(["var_name", "concept", "format_name", "missing_codes"], r))
        for r in rules
    ]


def _generate_population_targets(rng: random.Random) -> list[dict]:
    return [
        {
            "survey_year": year,
            "state_code": state,
            "margin": margin,
            "category": category,
            "adults": rng.choice([None, 0, -5, *range(100, 5000, 100)]),
        }
        for year in (2011, 2018, 2019, 2020, 2024)
        for state in (1, 2, 3)
        for margin, n_categories in (("age", 6), ("sex", 2), ("school", 6))
        for category in range(1, n_categories + 1)
    ]


def _generate_layout_entries(rng: random.Random) -> list[dict]:
    labels = [None, "", " ", "Diabetes", " DIABETES  told", "diabetes told", "Days"]
    variables = ["MENTHLTH", "menthlth", "_STATE", "SEX", "_AGEG5YR", "Q", ""]
    random_entries = [
        {
            "layout_id": rng.choice([1, 1, 2, 3, -4]),
            "survey_year": rng.choice(YEARS),
            "var_name": rng.choice(variables),
            "start_pos": rng.choice([None, -7, 0, 2**31 - 1, *range(1, 60)]),
            "field_length": rng.choice(
                [None, 0, -2, 1, 1, 1, 2, 2, 3, 8, 17, 2**31 - 1]
            ),
            "var_label": rng.choice(labels),
            "section_name": rng.choice([None, "", "Health"]),
        }
        for _ in range(200)
    ]
    names = rng.sample([f"Q{number}" for number in range(60)], 60)
    chained_entries = [
        {
            "layout_id": 9,
            "survey_year": 1950 + step,
            "var_name": name,
            "var_label": f"Step {step}",
        }
        for position, name in enumerate(names)
        for step in (position, position + 1)
    ]
    return (
        random_entries
        + chained_entries
        + [{"layout_id": 9, "survey_year": 2000, "var_name": "ALONE"}]
    )


def _generate_stored_outputs(rng: random.Random) -> list[dict]:
    return [
        {
            "release_id": rng.randint(0, 30),
            "survey_year": rng.choice([1989, *YEARS]),
            "written_at": _BASE_TIMESTAMP,
            "finished": rng.choice([True, False, None]),
        }
        for _ in range(40)
    ]


def _generate_side_files(rng: random.Random) -> list[dict]:
    valid_json = '{"A": {"1": "x"}}'
    labels = [
        *(
            json.dumps({"GENHLTH": dict(zip(rng.sample(_CODES, 9), _LABELS))})
            for _ in range(12)
        ),
        '{"A": {"1": "x", "2": "y", "1": null}, "B": {}, "": {"": ""}}',
        '{"A": {"1": "lost"}, "B": {"1": "kept"}, "A": {"2": "kept"}}',
        *(
            valid_json + suffix
            for suffix in (" \n", " x", "}", ",", valid_json, ', "complete": true}')
        ),
        *(
            valid_json.replace('"x"', value)
            for value in ("5", "true", "[]", "{}", "'x'", '"a\tb"')
        ),
        *(
            None,
            "",
            " ",
            "{}",
            "[]",
            "null",
            '"text"',
            '{"A": null}',
            '{"A": []}',
            valid_json[:-1],
        ),
    ]
    entry = '{"var": "A", "start": 1, "length": 2, "label": "caf\\u00e9", "more": [{"x": 1}]}'
    starts = (
        "2.5",
        '"1"',
        "2147483648",
        "-2147483648",
        "null",
        "true",
        "NaN",
        "01",
        '""',
    )
    layouts = [
        f'[{entry}, {{}}, {{"var": null}}, {{"var": "", "label": null, "section": ""}}, {entry}]',
        '[{"var": "A", "var": "B", "VAR": "C"}]',
        *(f'[{entry}, {{"var": "B", "start": {start}}}]' for start in starts),
        *(
            f"[{entry}, {bad_entry}]"
            for bad_entry in ("null", "5", "[]", '{"var": 5}', '{"label": {}}')
        ),
        *(None, "", "[]", "{}", entry, f"[{entry}", f"[{entry}]]", f"[{entry},]"),
    ]
    files = [
        {
            "file_name": f"{rng.choice([2020, 2024, 1989])}_{kind}.json",
            "json_text": text,
        }
        for kind, texts in (("labels", labels), ("layout", layouts))
        for text in texts
    ]
    # JSON injection cases: an unmatched closing bracket, then content for an enclosing document.
    files += [
        {"file_name": "2024_labels.json", "json_text": valid_json + '],"z":[1'},
        {
            "file_name": "2024_labels.json",
            "json_text": '{}],"documents":[' + valid_json,
        },
        {"file_name": "2024_layout.json", "json_text": f'[{entry}]],"z":[1'},
    ]
    invalid_names = [
        "2024_labels.json.bak",
        "24_labels.json",
        "2024_LABELS.json",
        "2024_labels.json\n",
    ]
    return files + [
        {"file_name": name, "json_text": valid_json} for name in invalid_names
    ]


_FORMAT_FRAGMENTS = [
    *(
        "VALUE GENHLTH ",
        "value $district ",
        "Value SSTATE\n",
        "VALUE _STATE ",
        "INVALUE é² ",
    ),
    *(
        "1='Good' ",
        '4 = "Fair"\r\n',
        "5\xa0=\xa0' Poor\x85' ",
        "2,3 , 2='Both' ",
        "7='Unsure' ",
    ),
    *(
        "1-3='Low' ",
        "-3--1='Below' ",
        "1 - 30='Days' ",
        "5-5='Five' ",
        "008-010='Padded' ",
    ),
    *(
        "1.5='Half' ",
        "'01'='Padded' ",
        "\"a, b\"='Split' ",
        "' x,y'='Kept' ",
        "other='' ",
    ),
    *(
        "3='Don''t know' ",
        "2='we run; daily' ",
        "/* it's 9='hidden' */ ",
        "; ",
        ";\n",
        "RUN; ",
    ),
    *(
        "=",
        "'",
        "/",
        "9223372036854775807-9223372036854775809='Huge' ",
        "prevalue values ",
    ),
]
_COMMENT_FRAGMENTS = [
    *(
        "LABEL GENHLTH = 'Health';",
        'label _state="a/b"',
        "LABEL SEX = Bare words\n",
        "\n",
        ";",
    ),
    *(
        "LABEL DISTRICT = 'It's here'; \r\n",
        "LABEL GENHLTH=;\n",
        " /* no codes */",
        "/* 1='Open'",
    ),
    *(
        "/* 01='Good' 4=\"Fair\" 04='' 00='Zero' -0='Nil' 1-40='Span' -007='Low' */",
        "/*5='Poor'*/",
    ),
    *("****\n* 2 = 'Boxed' *\n* 9 = 'Can't' *\n****;", "* 3='a;b' 5='Poor';", "*;"),
]


def _generate_sas_program(rng: random.Random, fragments: list[str]) -> bytes:
    return "".join(rng.choices(fragments, k=120)).encode("latin-1")


def _generate_layout_page(rng: random.Random) -> bytes:
    headers = [
        ["Variable <b>Name</b>", "Variable Label", "Section", "Start", "Length"],
        ["Position", "Var Name", "LEN"],
        *(list("abcdef"[:size]) for size in range(7)),
    ]
    cells = ["GENHLTH", "sex", "_state", "4X", "A B", "straße", "", "&nbsp;2,048 "]
    cells += ["+3", "-1", "2.0", "7", "12", "2147483648"]
    cells += ["a<!-- <td> -->b", "1 < 2", build_html_table(["SUB", 1, 2])]
    rows = [rng.choices(cells, k=rng.randint(0, 6)) for _ in range(60)]
    rows += [["GENHLTH", "", "", 1, 2], ["SEX", "Sex", "Core", 3, 1]]
    rows += [["SEX", "", 4, 1], [1, "SEX", 1]]
    page = "<script>'<table><tr>'</script>" + build_html_table(["decoy"])
    page += build_html_table(rng.choice(headers), *rows).replace(
        "td>", rng.choice(["TD>", "th>"])
    )
    return rng.choice(
        [page.encode() + b"\xed\xa0\x80\xe2\x82"] * 8 + [b"<table></table>", b""]
    )


def _generate_data_archive(rng: random.Random, release_id: int) -> bytes:
    type_drift_columns = ("_state", "SEQNO", "DISTRICT")
    var_types = {
        name: rng.choice(["num"] * 3 + ["char"]) for name in type_drift_columns
    }
    var_types |= dict.fromkeys(["GenHlth", "SEX", "_LLCPWT", "_FINALWT"], "num")
    variables = [
        (name, var_types[name], rng.randint(4, 8), rng.choice(["", "\xa0", " Café "]))
        for name in rng.sample(list(var_types), rng.randint(4, 7))
    ]
    numbers = [None, b"Z", b"_", 0, 1, 2.9, -1, 4, 5, 7, 2009000012, 1e20, 1e35]
    texts = ["", " 2", "02", "1e0", "1d", "é ", "5."]
    rows = [
        [
            rng.choice(texts if var_type == "char" else numbers)
            for _, var_type, *_ in variables
        ]
        for _ in range({1: 400, 2: 0}.get(release_id, 25))
    ]
    content = build_xport_file(variables, rows)
    uncompressed_zip = build_zip({"a.xpt": content}, zipfile.ZIP_STORED)
    return {
        3: b"",
        4: uncompressed_zip[:-30],
        5: uncompressed_zip.replace(b"SAMPLE", b"SIMPLE"),
        6: build_zip({"readme.txt": b"no data"}),
        7: build_zip({"a.xpt": content[:700]}),
        8: build_zip({"a.xpt": content.replace(b"LIBRARY", b"LIBV8  ")}),
        9: build_zip({"a.xpt": build_xport_file(variables) + b"cut"}),
        10: build_zip({"folder/a.XPT ": content, "b.xpt": b"second"}),
        11: build_data_archive([("NOTE", "char", 8)], [["x"]] + [[""]] * 12),
    }.get(release_id, uncompressed_zip)


def _generate_releases(rng: random.Random) -> tuple[list[dict], list[dict]]:
    releases, files = [], []
    for release_id in range(1, 31):
        program = _generate_sas_program(rng, _FORMAT_FRAGMENTS)
        archives = [
            build_zip(
                {"reader.sas": b"VALUE A 1='decoy'", "lists/FORMAT24.SAS": program}
            ),
            build_zip({"format1.txt": b"", "formats.sas": program, "other.sas": b""}),
            b"<html>not found</html>",
        ]
        contents = {
            "xpt_zip": ("Data 100%.ZIP", _generate_data_archive(rng, release_id)),
            "format_zip": ("codes[1].zip", rng.choice(archives)),
            "format_sas": ("_codes.SAS", program),
            "sasout_sas": (
                "reader#1.sas",
                _generate_sas_program(rng, _COMMENT_FRAGMENTS),
            ),
            "layout_html": ("fields:é.htm", _generate_layout_page(rng)),
            "codebook_zip": ("book.gz", b"documentation"),
        }
        year = rng.choice([1994, 2010, 2020, 2024, 2024])
        release = {
            "release_id": release_id,
            "survey_year": year,
            "base_url": "https://a.example",
        }
        for kind, (name, content) in contents.items():
            is_required = kind == "xpt_zip" and release_id < 26
            release[kind] = rng.choice(
                [f"/files/{name}", name] + [None, ""] * (not is_required)
            )
            fetched_name = (
                name if is_required or rng.random() < 0.8 else name.swapcase()
            )
            file = {
                "file_name": fetched_name,
                "fetched_at": _BASE_TIMESTAMP,
                "file_bytes": content,
            }
            files.append({"release_id": release_id, **file})
        releases.append(release)
    return releases, files + [files[0] | {"release_id": 999}]
