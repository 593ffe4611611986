"""Test scanning zipped SAS transport files into one wide table, using valid and corrupt synthetic files."""

import pytest

from tests.awkward_tables import write_table
from tests.files import build_data_archive, build_xport_file, build_zip
from tests.support import assert_rows
from wavebook.cli import main
from wavebook.queries import raw
from wavebook.sources.transport_scan import scan_transport_files

# The UTF-8 bytes of "é" followed by a truncated sequence, written as Latin-1 characters.
MIXED_BYTES = "Ã© \xe2\x82"
FILES = {
    "2009.zip": build_data_archive(
        [("seqno", "num", 8), ("Weight", "num", 8), ("NOTE", "char", 8)],
        [[2009000012, 1234.56789012, MIXED_BYTES], [2.0**70, None, ""]],
    ),
    "2016.ZIP": build_data_archive(
        [("SEQNO", "char", 4), ("a.b", "num", 3)], [[" 07", 1]]
    ),
    "cut.zip": build_zip(
        {"a.xpt": build_xport_file([("WEIGHT", "char", 50)], [["x" * 50]] * 2)[:-70]}
    ),
    "empty.zip": b"",
    "no rows.zip": build_data_archive([("UNASKED", "num", 8)]),
}


@pytest.fixture(scope="module")
def archives(tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    for name, content in FILES.items():
        (folder / name).write_bytes(content)
    return folder


def test_scan_unions_paths_and_globs_and_reports_bad_files(spark, archives, tmp_path):
    paths = [
        f"{archives}/{name}" for name in ("*.zip", "2009.zip", "2016.ZIP", "gone.zip")
    ]
    scanned_df = scan_transport_files(spark, paths, reports=str(tmp_path))
    assert scanned_df.dtypes[2:] == [
        ("SEQNO", "string"),
        ("WEIGHT", "double"),
        ("NOTE", "string"),
        ("A.B", "double"),
        ("UNASKED", "double"),
    ]
    assert_rows(
        scanned_df,
        [
            (
                f"file:{archives}/2009.zip",
                1,
                "2009000012",
                1234.56789012,
                MIXED_BYTES,
                None,
                None,
            ),
            (f"file:{archives}/2009.zip", 2, str(2**70), None, "", None, None),
            (f"file:{archives}/2016.ZIP", 1, " 07", None, None, 1, None),
        ],
    )
    report_df = spark.read.parquet(f"{tmp_path}/scan_transport_files/*")
    assert_rows(
        report_df.selectExpr("substring_index(source_file, '/', -1)", "problem"),
        [
            ("cut.zip", "incomplete_row"),
            ("empty.zip", "bad_archive"),
            ("gone.zip", "absent"),
        ],
    )


@pytest.mark.parametrize(("encoding", "note"), [("UTF8", "é �"), ("cp1252", "Ã© â‚")])
def test_scan_reads_selected_columns_with_custom_encoding(
    spark, archives, encoding, note
):
    scanned_df = scan_transport_files(
        spark, f"{archives}/2009.zip", encoding, ["note", "other"]
    )
    assert_rows(scanned_df.drop("source_file"), [(1, note, None), (2, "", None)])


def test_cli_runs_sql_on_archives(spark, archives, capsys):
    main(["scan", "SELECT max(SEQNO) FROM transport", "--files", f"{archives}/20*"])
    assert capsys.readouterr().out.split()[-1] == "2009000012"


def test_numeric_column_is_nulled_only_for_files_storing_it_as_text(spark, tmp_path):
    contents = [
        build_data_archive(
            [("_STATE", "num", 8), ("SEQNO", "num", 8)], [[0.1, 41], [None, None]]
        ),
        build_data_archive([("_STATE", "char", 2)], [["12"]]),
    ]
    files = [
        {"file_id": n, "file_name": "a.zip", "file_bytes": c}
        for n, c in enumerate(contents)
    ]
    write_table(tmp_path, "raw_files", files)
    scanned_df = raw.scan_transport_files(spark, str(tmp_path), ["latin-1"])
    assert_rows(
        scanned_df.select("file_id", "seqno", "_state", "n_filled"),
        [(0, "41", 0.1, 2), (0, None, None, 0), (1, None, None, 1)],
    )
