"""Tests for the SAS XPORT reader, using synthetic valid and corrupt files."""

import io
import zipfile

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.files import build_xport_file, build_zip
from tests.support import assert_rows, collect_rows
from wavebook import storage
from wavebook.session import local_frame
from wavebook.sources import xport
from wavebook.sources.archives import StorageFailure, open_member
from wavebook.workspace import new_folder

NUMERIC_VARIABLE = ("N", "num", 8)


def create_archives_df(spark, *contents):
    rows = [
        (index, build_zip({"a.xpt": content})) for index, content in enumerate(contents)
    ]
    return local_frame(spark, rows, "file_id bigint, file_bytes binary")


def read_xport_cells(spark, content, block_bytes=xport.BLOCK_BYTES):
    staging_dir = new_folder(spark, "test")
    blocks_df = xport.stage_blocks(
        create_archives_df(spark, content), staging_dir, block_bytes=block_bytes
    )
    return xport.read_cells(blocks_df).orderBy("row_no", "var_name")


def test_decodes_published_number_encodings(spark):
    expected_by_hex = {
        "4110": 1.0,
        "C276A0": -118.625,
        "4080": 0.5,
        "00": 0.0,
        "2E": None,
        "41": None,
    }
    expected_by_hex |= {"5F": None, "2E10": 16.0**-19, "40": 0.0}
    cells_df = read_xport_cells(
        spark,
        build_xport_file(
            [NUMERIC_VARIABLE], [[bytes.fromhex(digits)] for digits in expected_by_hex]
        ),
    )
    assert [row.num_value for row in cells_df.collect()] == list(
        expected_by_hex.values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.floats(1e-70, 1e70) | st.floats(-1e70, -1e-70),
            st.text(st.characters(max_codepoint=255), max_size=6),
        ),
        min_size=30,
    )
)
def test_numeric_and_text_values_round_trip(spark, rows):
    cells = read_xport_cells(
        spark, build_xport_file([NUMERIC_VARIABLE, ("t", "char", 6)], rows)
    ).collect()
    assert [cell.num_value for cell in cells[::2]] == [number for number, _ in rows]
    assert [cell.text_value for cell in cells[1::2]] == [
        text.rstrip(" ") for _, text in rows
    ]


def test_cells_are_independent_of_block_size(spark):
    content = build_xport_file(
        [("A", "num", 3), ("B", "char", 4)], [[i, f"r{i}"] for i in range(500)]
    )
    assert_rows(
        read_xport_cells(spark, content, block_bytes=50),
        collect_rows(read_xport_cells(spark, content)),
    )


def test_chunked_read_of_uncompressed_file_matches_pandas(spark, tmp_path):
    rows = [[i + 0.1, i + 1, f"caf\xe9 {i}"] for i in range(300)]
    content = build_xport_file(
        [NUMERIC_VARIABLE, ("short", "num", 4), ("T", "char", 90)], rows
    )
    (tmp_path / "a.xpt").write_bytes(content)
    actual_df = xport.read_transport(spark, str(tmp_path / "a.xpt"), block_bytes=1000)
    assert actual_df.columns == ["N", "SHORT", "T"]
    expected_pdf = pd.read_sas(io.BytesIO(content), format="xport", encoding="latin-1")
    assert_rows(actual_df, expected_pdf.itertuples(index=False, name=None))
    pruned_df = xport.read_transport(spark, str(tmp_path / "a.xpt"), columns=["short"])
    assert_rows(pruned_df, [(row[1],) for row in rows])


def test_blank_rows_are_padding_only_in_last_record(spark):
    variables = [("T", "char", 8)]
    contents = [
        build_xport_file(variables, [["x"]] + [[""]] * n_blank)
        for n_blank in (0, 9, 10)
    ]
    files_df = xport.inspect_archives(
        create_archives_df(spark, build_xport_file(variables), *contents)
    )
    assert_rows(files_df.select("file_id", "n_rows"), [(0, 0), (1, 1), (2, 1), (3, 11)])


def test_reports_failure_reason_for_each_unreadable_file(spark):
    valid_content = build_xport_file([NUMERIC_VARIABLE], [[0.1]] * 10)
    corrupt_contents = [
        valid_content[:500],
        valid_content.replace(b"LIBRARY", b"LIBV8  "),
        valid_content[:-3],
    ]
    invalid_archives = [
        (3, b"not an archive"),
        (4, build_zip({"a.txt": valid_content})),
    ]
    files_df = create_archives_df(spark, *corrupt_contents).union(
        local_frame(spark, invalid_archives, "id bigint, bytes binary")
    )
    expected_reasons = [
        "incomplete_header",
        "not_version_5",
        "incomplete_row",
        "bad_archive",
        "no_member",
    ]
    blocks_df = xport.stage_blocks(files_df, new_folder(spark, "test"))
    assert_rows(
        xport.staged_files(blocks_df).select("file_id", "problem"),
        enumerate(expected_reasons),
    )
    assert xport.read_cells(blocks_df).isEmpty()


def test_keeps_last_variable_on_case_insensitive_name_collision(spark):
    content = build_xport_file(
        [("a", "num", 8), ("B", "num", 3), ("A", "char", 2)], [[1, 2, "x"]]
    )
    assert_rows(
        read_xport_cells(spark, content),
        [(0, 1, "A", None, "x"), (0, 1, "B", 2.0, None)],
    )
    files_df = xport.staged_files(
        xport.stage_blocks(create_archives_df(spark, content), new_folder(spark, "t"))
    )
    assert_rows(
        xport.file_problems(files_df, "file_id"), [(0, "replaced_variable", "A")]
    )


def test_excludes_blocks_staged_before_corruption_is_detected(spark):
    valid_content = build_xport_file([NUMERIC_VARIABLE], [[0.1]] * 5000)
    corrupt_archive = build_zip({"a.xpt": valid_content}, zipfile.ZIP_STORED).replace(
        b"SAMPLE", b"SIMPLE"
    )
    files_df = create_archives_df(spark, valid_content, valid_content[:-3])
    files_df = files_df.union(
        local_frame(spark, [(2, corrupt_archive)], files_df.schema)
    )
    blocks_df = xport.stage_blocks(files_df, new_folder(spark, "test"), block_bytes=800)
    problems_df = xport.staged_files(blocks_df).select("file_id", "problem")
    assert_rows(problems_df, enumerate([None, "incomplete_row", "bad_archive"]))
    assert_rows(xport.read_cells(blocks_df).groupBy("file_id").count(), [(0, 5000)])


def test_storage_failure_is_not_reported_as_corrupt_archive(monkeypatch):
    class TimeoutStream(io.BytesIO):
        def read(self, size=-1):
            raise TimeoutError

    monkeypatch.setattr(storage, "open_file", lambda path: TimeoutStream(bytes(100)))
    with pytest.raises(StorageFailure), open_member("a.zip", "data"):
        pass
