"""Tests for the wave store, stored tables and the jobs that write interviews to them."""

import io
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, get_physical_plan, collect_rows, create_input_df
from wavebook import storage
from wavebook.operators.binding import get_latest_dictionary
from wavebook.operators.catalog import variable_labels
from wavebook.operators.waves import normalize_wave, union_by_name
from wavebook.plans.cataloging import Catalog, materialize, register_year_views
from wavebook.plans.corrections import RespondentStore
from wavebook.plans.interview_waves import write_waves
from wavebook.plans.screening import ScreenedInterviews
from wavebook.session import local_frame
from wavebook.sources.stored_table import StoredTable
from wavebook.sources.tables import read_table, read_tables
from wavebook.sources.wave_store import WaveFolder, WaveStore


def list_parquet_files(store, year):
    folders = (
        Path(storage.resolve_filesystem(store.path(folder))[1])
        for folder in store.folders([year])
    )
    return [file for folder in folders for file in folder.glob("*.parquet")]


def put(store, year, batch, column_exprs, n_rows=1):
    wave_df = normalize_wave(
        store.spark.range(n_rows).coalesce(1).selectExpr(*column_exprs), year
    )
    return store.write_folder(WaveFolder(year, batch), wave_df)


@pytest.fixture
def drifting(spark, tmp_path):
    store = WaveStore(spark, str(tmp_path / "waves"))
    folder_2001 = put(store, 2001, "a", ["float(3) AS c", "float(41) AS a"])
    store.commit([folder_2001, put(store, 2002, "a", ["float(2) AS b", "'07' AS a"])])
    return store


def test_union_keeps_first_seen_column_order_and_widens_to_string(spark, drifting):
    expected = [(2002, 2.0, "07", None), (2001, None, "41", 3.0)]
    views = register_year_views(drifting)
    for union_df in (drifting.read(), union_by_name(list(views.values()))):
        assert (
            union_df.schema.simpleString()
            == "struct<YEAR:smallint,B:float,A:string,C:float>"
        )
        assert_rows(union_df, expected)
    schema_2001 = spark.table("waves_2001").schema
    assert schema_2001.simpleString() == "struct<YEAR:smallint,C:float,A:float>"


def test_year_filter_prunes_partitions(drifting):
    plan = get_physical_plan(drifting.read().filter("YEAR = 2002"))
    assert "PartitionFilters: [isnotnull(YEAR" in plan


def test_uncommitted_and_replaced_folders_are_never_read(drifting):
    replaced = drifting.folders([2001])[0]
    uncommitted = put(drifting, 2003, "b", ["1 AS z"])
    drifting.commit([put(drifting, 2001, "c", ["float(5) AS d"])], replace_years=[2001])
    assert drifting.years() == [2002, 2001]
    assert_rows(drifting.read([2001, 1900]), [(2001, 5.0)])
    for year, batch in (replaced, uncommitted):
        assert not storage.exists(f"{drifting.year_path(year)}/write_batch={batch}")
    unused_tables = [
        pq.read_table(storage.resolve_filesystem(path)[1])
        for path in drifting.unused_paths()
    ]
    assert {tuple(table.column_names) for table in unused_tables} == {
        ("YEAR", "C", "A"),
        ("YEAR", "Z"),
    }


def test_files_are_zstd_with_statistics_and_bounded_row_groups(spark, tmp_path):
    store = WaveStore(spark, str(tmp_path))
    store.commit([put(store, 2024, "a", ["id"], n_rows=120_000)])
    metadata = pq.read_metadata(*list_parquet_files(store, 2024))
    row_groups = [metadata.row_group(index) for index in range(metadata.num_row_groups)]
    assert [group.num_rows for group in row_groups] == [50_000, 50_000, 20_000]
    assert row_groups[1].column(1).compression == "ZSTD"
    assert row_groups[1].column(1).statistics.min == 50_000


def test_materialized_copy_does_not_read_source_files(drifting, tmp_path):
    materialized_df = materialize(drifting.read(), str(tmp_path / "copy")).read()
    assert materialized_df.dtypes == drifting.read().dtypes
    assert_rows(materialized_df, collect_rows(drifting.read()))
    assert all("/copy/" in path for path in materialized_df.inputFiles())


def test_overwriting_one_year_leaves_other_years_unchanged(spark, awkward, tmp_path):
    tables = read_tables(spark, awkward, "interviews", "wave_columns")
    dictionary = get_latest_dictionary(read_table(spark, awkward, "code_labels"))
    store = WaveStore(spark, str(tmp_path))
    assert write_waves(*tables, dictionary, store, [2020, 2024, 1900]) == [2024, 2020]
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in list_parquet_files(store, 2020)
    }
    n_rows = store.read().count()

    write_waves(
        *tables, dictionary, store, [2024], keep_double=["age", "_BMI", "seqno"]
    )
    assert {
        file: file.stat().st_mtime_ns for file in list_parquet_files(store, 2020)
    } == mtimes_before
    assert (
        store.read().count()
        == spark.read.parquet(f"{store.root}/*/*/*").count()
        == n_rows
    )
    double_columns = {
        name for name, dtype in store.read([2024]).dtypes if dtype == "double"
    }
    assert double_columns and double_columns == {"AGE", "_BMI", "SEQNO"} & set(
        store.read([2024]).columns
    )
    for year in (2020, 2024):
        assert (
            pq.read_schema(list_parquet_files(store, year)[0]).names
            == store.read([year]).columns
        )


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_skewed_year_is_written_by_multiple_tasks(spark, tmp_path, is_partitioned):
    skewed_df = spark.range(0, 9000, 1, 6).selectExpr(
        "id AS record_id",
        "smallint(if(id = 0, 2020, 2024)) AS survey_year",
        "1D AS sex",
    )
    store = WaveStore(spark, str(tmp_path / "waves"))
    lookup_dfs = (
        create_input_df(spark, name, []) for name in ("wave_columns", "code_labels")
    )
    write_waves(skewed_df, *lookup_dfs, store, is_partitioned=is_partitioned)
    row_counts = [
        pq.read_metadata(file).num_rows for file in list_parquet_files(store, 2024)
    ]
    assert sum(row_counts) == 8999 and max(row_counts) <= 4500


def test_table_replaces_partitions_atomically(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by="part")
    table.replace(spark.range(3).selectExpr("int(id) AS part", "id AS value"))
    table.replace(
        table.read([1]).selectExpr("part", "value + 10 AS value"), partitions=[1, 2]
    )
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            table.read().selectExpr(
                "part", "bigint(raise_error('on purpose')) AS value"
            )
        )
    assert_rows(table.read(), [(0, 0), (1, 11)])
    [failed_write_path] = table.unused_paths()
    assert not any(
        failed_write_path.rpartition("/")[2] in path
        for path in table.read().inputFiles()
    )


def test_interrupted_write_does_not_create_target_file(tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            if self.tell():
                raise ConnectionError
            return super().read(2)

    with pytest.raises(ConnectionError):
        storage.write_file(str(tmp_path / "a.zip"), FailingStream(b"content"))
    assert not (tmp_path / "a.zip").exists()


def test_upsert_is_idempotent_and_order_independent(spark, awkward, tmp_path):
    interviews = read_table(spark, awkward, "interviews")
    first_batch, second_batch = interviews.randomSplit([1.0, 1.0], seed=2)
    bulk_store, incremental_store = (
        RespondentStore(spark, str(tmp_path / name)) for name in "ab"
    )
    bulk_store.upsert(interviews)
    for batch in (
        second_batch,
        first_batch.filter("survey_year = 2024"),
        first_batch,
        second_batch,
    ):
        incremental_store.upsert(batch)
    for name in ("latest", "quarantine"):
        actual, expected = (
            getattr(store, name).read() for store in (incremental_store, bulk_store)
        )
        assert actual.columns[: len(interviews.columns)] == interviews.columns
        assert (
            actual.count() == expected.count() > 0
            and actual.exceptAll(expected).isEmpty()
        )


def test_screening_writes_each_row_to_exactly_one_table(spark, awkward, tmp_path):
    interviews = read_table(spark, awkward, "interviews")
    screened = ScreenedInterviews(spark, str(tmp_path))
    screened.write(interviews)
    union_df = screened.clean().union(screened.quarantine().drop("problems"))
    assert (
        union_df.count() == interviews.count()
        and union_df.exceptAll(interviews).isEmpty()
    )
    assert screened.clean().count() > 0
    assert screened.clean().join(screened.problems(), "record_id").isEmpty()


def test_catalog_upserts_labels_unless_forced(spark, drifting, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    releases = create_input_df(
        spark, "releases", [{"survey_year": 2002}, {"survey_year": 2025}]
    )
    variable_labels_df = variable_labels(
        create_input_df(spark, "layout_entries", []), ["entry_id"]
    )

    def build(labels, force=False):
        schema = (
            "format_name string, survey_year smallint, code string, code_label string"
        )
        rows = [
            ("A", year, *entry) for entry in labels.items() for year in (2001, 2002)
        ]
        value_labels_df = local_frame(spark, rows, schema)
        assert catalog.build(
            drifting, releases, variable_labels_df, value_labels_df, force
        ) == [2002]
        return spark.sql("SELECT value, label FROM value_labels")

    build({"1": "One", "2": "Two"})
    assert_rows(
        build({"2": None, "3": "Three"}), [("1", "One"), ("2", None), ("3", "Three")]
    )
    assert_rows(build({"3": "Third"}, force=True), [("3", "Third")])
    assert spark.table("waves").columns == ["YEAR", "B", "A"]


def test_catalog_script_recreates_views_in_new_session(spark, drifting, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "it's a catalog"))
    releases = create_input_df(
        spark, "releases", [{"survey_year": 2001}, {"survey_year": 2002}]
    )
    variable_labels_df = variable_labels(
        create_input_df(spark, "layout_entries", []), ["entry_id"]
    )
    new_session = spark.newSession()
    for label in ("Old", "New"):
        schema = (
            "format_name string, survey_year smallint, code string, code_label string"
        )
        value_labels_df = local_frame(spark, [("A", 2001, "1", label)], schema)
        catalog.build(drifting, releases, variable_labels_df, value_labels_df)
        for statement in (
            Path(storage.resolve_filesystem(catalog.script)[1])
            .read_text()
            .split(";")[:-1]
        ):
            new_session.sql(statement)
    for name in (
        "waves",
        "waves_2001",
        "value_labels",
        "variable_labels",
        "build_info",
    ):
        assert new_session.table(name).dtypes == spark.table(name).dtypes
        assert_rows(new_session.table(name), collect_rows(spark.table(name)))
    assert (
        get_physical_plan(
            new_session.sql("SELECT * FROM waves WHERE YEAR = 2001")
        ).count("FileScan")
        == 1
    )
    catalog.merge_value_labels(value_labels_df.selectExpr("*", "1L AS doc_id"))
    version = catalog.value_labels.paths()[0].rpartition("/")[2]
    assert version in Path(storage.resolve_filesystem(catalog.script)[1]).read_text()
