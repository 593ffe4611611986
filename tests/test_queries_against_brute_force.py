"""Compare raw file and document queries with brute-force readers that process one file at a time."""

import hashlib
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest

from tests import brute_force as plain
from tests.support import assert_rows, collect_rows, run_sql, table_rows
from wavebook.queries import catalog, code_lists, documents, raw, waves
from wavebook.sources.manifest import ALL_KINDS


def size_and_hash(content):
    return (
        (None, None)
        if content is None
        else (len(content), hashlib.sha256(content).hexdigest())
    )


def read_programs(folder):
    files = plain.find_files_by_extension(folder, ".sas")
    return [(file["file_id"], file["file_bytes"].decode("latin-1")) for file in files]


def read_html_pages(folder):
    return [
        (f["file_id"], f["file_bytes"])
        for f in plain.find_files_by_extension(folder, ".htm", ".html")
    ]


def read_archives(folder):
    return [
        (file["file_id"], file["file_bytes"])
        for file in plain.find_files_by_extension(folder, ".zip")
    ]


def releases(folder):
    return [
        (r["release_id"], r["survey_year"], r) for r in table_rows(folder, "releases")
    ]


def read_release_header(folder, release):
    return plain.read_release_data(folder, release)[0] or []


def flatten_dictionary(dictionary):
    return [
        (name, *entry) for name, codes in dictionary.items() for entry in codes.items()
    ]


def test_land_raw_files(spark, folder):
    expected = []
    for release_id, _, release in releases(folder):
        for kind in filter(release.get, ALL_KINDS):
            file = plain.get_release_file(folder, release, kind)
            status = (
                "not_found"
                if not file
                else "copied" if kind == "codebook_zip" else "skipped"
            )
            expected.append(
                (release_id, kind, status, *size_and_hash(file and file["file_bytes"]))
            )
    assert_rows(raw.land_raw_files(spark, folder), expected)


def test_archive_members(spark, folder):
    expected = []
    for file_id, content in read_archives(folder):
        for member_kind in ("data", "format"):
            status, name, extracted = plain.extract_zip_member(content, member_kind)
            expected.append(
                (file_id, member_kind, status, name, *size_and_hash(extracted))
            )
    assert_rows(raw.archive_members(spark, folder), expected)


def test_decode_documents(spark, folder):
    texts = [(file_id, "latin-1", text) for file_id, text in read_programs(folder)]
    texts += [
        (file_id, "utf-8", page.decode(errors="replace"))
        for file_id, page in read_html_pages(folder)
    ]
    expected = [
        (*row, len(row[2]), row[2].count("\N{REPLACEMENT CHARACTER}")) for row in texts
    ]
    assert_rows(raw.decode_documents(spark, folder), expected)


def test_read_xport(spark, folder):
    expected = [
        (
            file_id,
            row_no,
            name,
            *((None, value) if isinstance(value, str) else (value, None)),
        )
        for file_id, content in read_archives(folder)
        for row_no, row in enumerate(plain.transport(content)[1] or [], start=1)
        for name, value in row.items()
    ]
    assert_rows(raw.read_xport(spark, folder), expected)


def test_scan_transport_files(spark, folder):
    def to_string(value, encoding):
        if isinstance(value, float):
            return str(int(value) if value.is_integer() else value)
        return value and value.encode("latin-1").decode(encoding, "replace")

    expected = []
    for (file_id, content), encoding in product(
        read_archives(folder), ["latin-1", "utf-8"]
    ):
        for row_no, row in enumerate(plain.transport(content)[1] or [], start=1):
            strings = [
                to_string(row.get(name), encoding)
                for name in ("SEQNO", "DISTRICT", "REMARK")
            ]
            values = map(row.get, ("_STATE", "GENHLTH", "_FINALWT", "_LLCPWT"))
            numbers = [value if isinstance(value, float) else None for value in values]
            n_non_null = sum(value is not None for value in row.values())
            expected.append((encoding, file_id, row_no, *strings, *numbers, n_non_null))
    assert_rows(raw.scan_transport_files(spark, folder), expected)


def test_xport_variables(spark, folder):
    expected = [
        (file_id, position, *variable)
        for file_id, content in read_archives(folder)
        for position, variable in enumerate(plain.transport(content)[0] or [], start=1)
    ]
    assert_rows(raw.xport_variables(spark, folder), expected)


def test_variable_coverage(spark, folder):
    releases_by_variable = defaultdict(dict)
    for release_id, year, release in releases(folder):
        for name, *_ in read_release_header(folder, release):
            releases_by_variable[name][release_id] = year
    expected = []
    for name, release_years in releases_by_variable.items():
        years = sorted(set(release_years.values()))
        has_gap = years != list(range(years[0], years[-1] + 1))
        years_csv = ",".join(map(str, years))
        expected.append(
            (
                name,
                years[0],
                years[-1],
                len(years),
                years_csv,
                len(release_years),
                has_gap,
            )
        )
    assert_rows(raw.variable_coverage(spark, folder), expected)


def test_schema_drift(spark, folder):
    schemas = defaultdict(dict)
    for _, year, release in releases(folder):
        for name, var_type, *_ in read_release_header(folder, release):
            schemas[year][name] = (
                "char" if schemas[year].get(name) == "char" else var_type
            )
    expected = []
    for prev_year, year in zip(sorted(schemas), sorted(schemas)[1:]):
        for name in schemas[prev_year] | schemas[year]:
            old_type = schemas[prev_year].get(name)
            new_type = schemas[year].get(name)
            if old_type != new_type:
                drift = (
                    "retyped"
                    if old_type and new_type
                    else "added" if new_type else "dropped"
                )
                expected.append((year, name, prev_year, drift, old_type, new_type))
    assert_rows(raw.schema_drift(spark, folder), expected)


def test_validate_row_counts(spark, folder):
    expected = []
    for release_id, year, release in releases(folder):
        rows = plain.read_release_data(folder, release)[1]
        expected_count = release["expected_records"]
        if rows is None:
            expected.append((release_id, year, expected_count, None, "not_loaded"))
        else:
            status = {None: "no_expectation", len(rows): "ok"}.get(
                expected_count, "mismatch"
            )
            expected.append((release_id, year, expected_count, len(rows), status))
    assert_rows(raw.validate_row_counts(spark, folder), expected)


def reference_format_entries(folder, parse_blocks):
    return [
        (file_id, block_pos, entry_pos, name, spec, label)
        for file_id, text in read_programs(folder)
        for block_pos, (name, entries) in enumerate(parse_blocks(text), start=1)
        for entry_pos, (spec, label) in enumerate(entries, start=1)
    ]


def test_extract_format_entries(spark, folder):
    expected = reference_format_entries(folder, plain.format_blocks)
    assert_rows(code_lists.extract_format_entries(spark, folder), expected)


def test_extract_format_entries_strict(spark, folder):
    expected = reference_format_entries(folder, plain.strict_format_blocks)
    assert_rows(code_lists.extract_format_entries_strict(spark, folder), expected)


def test_expand_code_specs(spark, folder):
    expected = [
        (*entry_key, code, name, label)
        for *entry_key, name, spec, label in reference_format_entries(
            folder, plain.format_blocks
        )
        for code in plain.expand_code_spec(spec)
    ]
    assert_rows(code_lists.expand_code_specs(spark, folder), expected)


@pytest.mark.parametrize(
    "query, style",
    [
        (code_lists.extract_block_comment_labels, "block"),
        (code_lists.extract_star_comment_labels, "star"),
    ],
)
def test_extract_comment_labels(spark, folder, query, style):
    expected = [
        (file_id, position, code, name, label)
        for file_id, text in read_programs(folder)
        for position, (name, codes) in enumerate(
            plain.commented_statements(text, style), start=1
        )
        for code, label in codes.items()
    ]
    assert_rows(query(spark, folder), expected)


@pytest.mark.parametrize(
    "query, read",
    [
        (code_lists.extract_format_labels, plain.format_dictionary),
        (code_lists.merge_comment_labels, plain.comment_dictionary),
    ],
)
def test_dictionary_per_program(spark, folder, query, read):
    expected = [
        (file_id, *row)
        for file_id, text in read_programs(folder)
        for row in flatten_dictionary(read(text))
    ]
    assert_rows(query(spark, folder), expected)


@pytest.mark.parametrize(
    "query, kinds",
    [
        (code_lists.parse_format_labels, ("format_zip", "format_sas")),
        (code_lists.parse_comment_labels, ("sasout_sas",)),
    ],
)
def test_dictionary_per_release(spark, folder, query, kinds):
    expected = []
    for release_id, year, release in releases(folder):
        kind, dictionary = plain.read_label_source(folder, release)
        if kind in kinds:
            expected += [
                (release_id, name, code, year, label)
                for name, code, label in flatten_dictionary(dictionary)
            ]
    assert_rows(query(spark, folder), expected)


def test_repair_comment_labels(spark, folder):
    expected = []
    for release_id, year, release in releases(folder):
        if plain.read_label_source(folder, release)[0] == "sasout_sas":
            text = plain.get_release_file(folder, release, "sasout_sas")[
                "file_bytes"
            ].decode("latin-1")
            entries = flatten_dictionary(plain.strict_comment_dictionary(text))
            expected += [
                (release_id, name, code, year, label) for name, code, label in entries
            ]
    assert_rows(code_lists.repair_comment_labels(spark, folder), expected)


def test_strict_reading_audit(spark, folder):
    expected = []
    for release_id, year, release in releases(folder):
        dictionaries = (
            plain.read_label_source(folder, release, strict)[1]
            for strict in (False, True)
        )
        old, new = (
            {(name, code): label for name, code, label in flatten_dictionary(d)}
            for d in dictionaries
        )
        for key in {key for key, _ in old.items() ^ new.items()}:
            drift = (
                "added"
                if key not in old
                else "dropped" if key not in new else "reworded"
            )
            expected.append((release_id, *key, year, drift, old.get(key), new.get(key)))
    assert expected
    assert_rows(code_lists.strict_reading_audit(spark, folder), expected)


def test_dictionary_conflicts(spark, folder):
    labels_by_key = defaultdict(list)
    for _, year, release in sorted(releases(folder)):
        for name, code, label in flatten_dictionary(
            plain.read_label_source(folder, release)[1]
        ):
            labels_by_key[year, name, code].append(label)
    expected = [
        (*key, label, labels.count(label), label == labels[-1])
        for key, labels in labels_by_key.items()
        if len(set(labels)) > 1
        for label in set(labels)
    ]
    assert expected
    assert_rows(code_lists.dictionary_conflicts(spark, folder), expected)


def test_read_label_documents(spark, folder):
    assert_rows(
        documents.read_label_documents(spark, folder),
        plain.read_label_document_rows(folder),
    )


def test_read_layout_documents(spark, folder):
    assert_rows(
        documents.read_layout_documents(spark, folder),
        plain.read_layout_document_rows(folder),
    )


def read_rows_in_entry_order(folder, table):
    return sorted(table_rows(folder, table), key=lambda row: row["entry_id"])


def test_export_label_documents(spark, folder):
    labels_by_year = defaultdict(lambda: defaultdict(dict))
    for row in read_rows_in_entry_order(folder, "code_labels"):
        labels_by_year[row["survey_year"]][row["format_name"]][row["code"]] = row[
            "code_label"
        ]
    exported = collect_rows(documents.export_label_documents(spark, folder))
    assert sorted(row[0] for row in exported) == sorted(labels_by_year)
    for year, file_name, text, n_formats, n_codes in exported:
        parsed = json.loads(text)
        assert parsed == labels_by_year[year] and file_name == f"{year}_labels.json"
        assert (n_formats, n_codes) == (len(parsed), len(flatten_dictionary(parsed)))
        assert all(list(keys) == sorted(keys) for keys in (parsed, *parsed.values()))


def test_export_layout_documents(spark, folder):
    entries_by_layout = defaultdict(list)
    for row in read_rows_in_entry_order(folder, "layout_entries"):
        fields = {
            "var": row["var_name"],
            "start": row["start_pos"],
            "length": row["field_length"],
        }
        fields |= {
            "label": row["var_label"] or None,
            "section": row["section_name"] or None,
        }
        non_null_fields = [field for field in fields.items() if field[1] is not None]
        entries_by_layout[row["layout_id"], row["survey_year"]].append(non_null_fields)
    exported = collect_rows(documents.export_layout_documents(spark, folder))
    assert sorted(row[:2] for row in exported) == sorted(entries_by_layout)
    for layout_id, year, file_name, text, *summary in exported:
        entries = entries_by_layout[layout_id, year]
        assert json.loads(text, object_pairs_hook=list) == entries
        n_labelled = sum("label" in dict(entry) for entry in entries)
        assert summary == [
            len(entries),
            n_labelled,
            entries[0][0][1],
            entries[-1][0][1],
        ]
        assert file_name == f"{year}_layout.json"


def read_delivered_labels(folder):
    rows = plain.read_label_document_rows(folder)
    return {
        (name, year, code): (label, doc_id) for doc_id, name, code, year, label in rows
    }


def test_merge_value_labels(spark, folder):
    merged = {}
    for row in read_rows_in_entry_order(folder, "code_labels"):
        key = (row["format_name"], row["survey_year"], row["code"])
        merged[key] = (row["code_label"], "unchanged", None)
    for key, (label, doc_id) in read_delivered_labels(folder).items():
        is_unchanged = key in merged and merged[key][0] == label
        action = (
            "unchanged" if is_unchanged else "updated" if key in merged else "inserted"
        )
        merged[key] = (label, action, doc_id)
    assert_rows(
        catalog.merge_value_labels(spark, folder), [k + v for k, v in merged.items()]
    )


def test_build_value_labels(spark, folder):
    years = {row[0] for row in run_sql(folder, "FROM ${available_waves}").fetchall()}
    delivered_labels = read_delivered_labels(folder).items()
    expected = [
        (*key, label) for key, (label, _) in delivered_labels if key[1] in years
    ]
    assert_rows(catalog.build_value_labels(spark, folder), expected)


def test_build_catalog(spark, folder):
    wave_stats = run_sql(
        folder,
        """WITH listed AS (FROM ${filled_cells} SEMI JOIN releases USING (survey_year))
        SELECT survey_year, n_rows, max(ord), count_if(is_label),
               (SELECT count(DISTINCT column_name) FROM listed)
        FROM listed GROUP BY survey_year, n_rows""",
    )
    variable_labels = {
        (row[2], row[3]): row[6] for row in plain.read_layout_document_rows(folder)
    }
    value_labels = read_delivered_labels(folder)
    expected = []
    for year, *wave_counts, n_unified in wave_stats.fetchall():
        labels = [
            label
            for (label_year, _), label in variable_labels.items()
            if label_year == year
        ]
        label_counts = (
            len(labels),
            len(labels) - labels.count(None),
            sum(k[1] == year for k in value_labels),
        )
        expected.append((year, *wave_counts, *label_counts, n_unified))
    assert_rows(catalog.build_catalog(spark, folder), expected)


def reference_observations(folder):
    return [
        (release_id, row_no, year, row)
        for release_id, year, _ in releases(folder)
        for row_no, row in enumerate(
            plain.observations(folder).get(release_id, []), start=1
        )
    ]


def test_load_waves(spark, folder):
    expected = []
    for release_id, row_no, year, row in reference_observations(folder):
        numbers = {
            name: value for name, value in row.items() if isinstance(value, float)
        }
        state = (numbers.get("_STATE"), row.get("_STATE_lbl"))
        health = (numbers.get("GENHLTH"), row.get("GENHLTH_lbl"))
        weight = numbers.get("_LLCPWT" if year >= 2011 else "_FINALWT")
        expected.append(
            (release_id, row_no, year, *state, *health, weight, row["n_labels"])
        )
    assert_rows(waves.load_waves(spark, folder), expected)


def test_unify_waves(spark, folder):
    def to_string(value):
        if not isinstance(value, float):
            return value
        return str(int(value)) if value.is_integer() else str(np.float32(value))

    other_columns = "DISTRICT_lbl SEX SEX_lbl SEXVAR SEXVAR_lbl "
    other_columns += "DIABETE2 DIABETE3 DIABETE4 _FINALWT _LLCPWT"
    expected = [
        (
            *row_key,
            to_string(row.get("SEQNO")),
            to_string(row.get("DISTRICT")),
            *map(row.get, other_columns.split()),
        )
        for *row_key, row in reference_observations(folder)
    ]
    assert_rows(waves.unify_waves(spark, folder), expected)


def test_build_dataset(spark, folder):
    rows_by_release = plain.observations(folder)
    expected = []
    for year in {year for _, year, _ in releases(folder)}:
        listed = [
            release
            for _, release_year, release in releases(folder)
            if release_year == year
        ]
        loaded = [
            release for release in listed if release["release_id"] in rows_by_release
        ]
        rows = [
            row for release in loaded for row in rows_by_release[release["release_id"]]
        ]
        health_labels = [
            row["GENHLTH_lbl"] for row in rows if row.get("GENHLTH_lbl") is not None
        ]
        fair_poor_pct = None
        if health_labels:
            exact_pct = Decimal(
                100 * sum(label in ("Fair", "Poor") for label in health_labels)
            ) / len(health_labels)
            fair_poor_pct = float(exact_pct.quantize(Decimal("0.1"), ROUND_HALF_UP))
        distinct_keys = [
            {
                variable[0]
                for release in loaded
                for variable in read_release_header(folder, release)
            },
            {
                field[0]
                for release in listed
                for field in plain.read_release_layout(folder, release)
            },
            {
                row[:2]
                for release in listed
                for row in flatten_dictionary(
                    plain.read_label_source(folder, release)[1]
                )
            },
        ]
        expected_count = sum(release["expected_records"] or 0 for release in loaded)
        if rows:
            expected.append(
                (
                    year,
                    len(loaded),
                    len(rows),
                    expected_count,
                    *map(len, distinct_keys),
                    fair_poor_pct,
                )
            )
    assert_rows(catalog.build_dataset(spark, folder), expected)


def reference_loaded_releases(folder):
    """Return successfully loaded releases, oldest first, for years that have observations."""
    rows_by_release = plain.observations(folder)
    years = {
        year
        for release_id, year, _ in releases(folder)
        if rows_by_release.get(release_id)
    }
    return sorted(
        entry
        for entry in releases(folder)
        if entry[0] in rows_by_release and entry[1] in years
    )


def test_describe_stored_variables(spark, folder):
    entries = {}
    for _, year, release in reference_loaded_releases(folder):
        for name, _, _, label in read_release_header(folder, release):
            if label or (name, year) not in entries:
                entries[name, year] = (label, None, False)
    years = {year for _, year in entries}
    for _, year, release in sorted(
        entry for entry in releases(folder) if entry[1] in years
    ):
        header_labels = {
            name: label
            for name, _, _, label in read_release_header(folder, release)
            if label
        }
        for name, _, _, label, section in plain.read_release_layout(folder, release):
            entries[name, year] = (label or header_labels.get(name), section, True)
    expected = [key + entry for key, entry in entries.items()]
    assert_rows(catalog.describe_stored_variables(spark, folder), expected)


def test_publish_dataset(spark, folder):
    column_types, rows_by_year = {}, defaultdict(list)
    for release_id, year, release in reference_loaded_releases(folder):
        rows_by_year[year] += [
            row | {"YEAR": year} for row in plain.observations(folder)[release_id]
        ]
        column_types[year, "YEAR"], formats = (
            "smallint",
            plain.read_label_source(folder, release)[1],
        )
        for name, var_type, _, _ in read_release_header(folder, release):
            column_types[year, name] = (
                "string"
                if var_type == "char"
                else column_types.get((year, name), "float")
            )
            if formats.get(name) or formats.get(re.sub("^_", "S", name)):
                column_types[year, f"{name}_lbl"] = "string"
    expected = [
        (
            year,
            name,
            dtype,
            len(rows_by_year[year]),
            sum(row.get(name) is not None for row in rows_by_year[year]),
        )
        for (year, name), dtype in column_types.items()
    ]
    assert_rows(catalog.publish_dataset(spark, folder), expected)


def test_query_catalog_sql(spark, folder):
    columns = run_sql(
        folder, "SELECT survey_year, column_name FROM ${filled_cells}"
    ).fetchall()
    labels = dict(
        run_sql(
            folder, "SELECT record_id, genhlth_lbl FROM ${attach_labels}"
        ).fetchall()
    )
    columns = set(columns)
    years = {year for _, year, _ in releases(folder)}
    groups = defaultdict(list)
    row_counts = defaultdict(int)
    for row in table_rows(folder, "interviews"):
        year, value = row["survey_year"], row["genhlth"]
        has_value = (
            (year, "GENHLTH") in columns and value is not None and not np.isnan(value)
        )
        with np.errstate(over="ignore"):
            stored_value = float(np.float32(value)) if has_value else None
        groups[year, stored_value].append(
            has_value and labels[row["record_id"]] is not None
        )
        row_counts[year] += 1
    variable_labels = {
        (row[2], row[3]): row[6] for row in plain.read_layout_document_rows(folder)
    }
    value_labels = read_delivered_labels(folder)
    expected = []
    for (year, value), label_flags in groups.items():
        code = str(int(value)) if value is not None and np.isfinite(value) else "BLANK"
        catalog_labels = (
            value_labels.get(("GENHLTH", year, code), [None])[0],
            variable_labels.get((year, "GENHLTH")),
        )
        if year in years:
            expected.append(
                (
                    year,
                    value,
                    len(label_flags),
                    sum(label_flags),
                    row_counts[year],
                    *catalog_labels,
                )
            )
    assert_rows(catalog.query_catalog_sql(spark, folder), expected)
