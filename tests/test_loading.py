"""Tests for loading synthetic releases into a wave store that any Parquet reader can open."""

from itertools import product
from unittest.mock import DEFAULT, patch

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.files import build_data_archive
from tests.support import assert_rows, get_physical_plan, collect_rows, create_input_df
from wavebook.plans.dictionaries import read_dictionaries
from wavebook.plans.loading import load_archives, load_waves, read_as_numeric
from wavebook.plans.publishing import publish_waves
from wavebook.sources import staging
from wavebook.sources.manifest import DATA_KIND, list_artifacts
from wavebook.sources.raw_files import RawTable
from wavebook.sources.wave_store import WaveStore
from wavebook.sources.yearly_files import open_years


def release(release_id, format_program=b"", year=2020, **answers):
    """Build a release with a single row of the given answers and a SAS format program."""
    variables = [
        (n, "char" if isinstance(v, str) else "num", 8) for n, v in answers.items()
    ]
    return (
        release_id,
        year,
        build_data_archive(variables, [list(answers.values())]),
        format_program,
    )


def create_load_inputs(spark, *releases):
    paths = {"base_url": "", "xpt_zip": "a.zip", "format_sas": "b.sas"}
    manifest_rows = [
        {"release_id": release_id, "survey_year": year, **paths}
        for release_id, year, *_ in releases
    ]
    file_rows = [
        {
            "file_id": 2 * release_id + i,
            "release_id": release_id,
            "file_name": name,
            "file_bytes": content,
        }
        for release_id, _, *contents in releases
        for i, (name, content) in enumerate(zip(["a.zip", "b.sas"], contents))
    ]
    manifest_df = create_input_df(spark, "releases", manifest_rows)
    raw = RawTable(create_input_df(spark, "raw_files", file_rows))
    return manifest_df, raw, read_dictionaries(manifest_df, raw)


def load(store, *releases, **options):
    return load_waves(*create_load_inputs(store.spark, *releases), store, **options)


def assert_store_matches_duckdb(store):
    waves_df = store.read()
    parquet_glob = f"{store.root.removeprefix('file:')}/**/*.parquet"
    query = f"SELECT {', '.join(waves_df.columns)} FROM read_parquet('{parquet_glob}', union_by_name = true)"
    assert_rows(waves_df, duckdb.connect().sql(query).fetchall())


@pytest.fixture
def store(spark, tmp_path):
    return WaveStore(spark, str(tmp_path / "waves"))


def test_releases_with_conflicting_types_share_one_directory_and_scan(store):
    combinations = list(product([2009000012, "07"], repeat=5))
    load(
        store,
        *(
            release(i, **dict(zip("ABCDE", values)))
            for i, values in enumerate(combinations)
        ),
    )
    assert (
        len(store.folders()) == get_physical_plan(store.read()).count("FileScan") == 1
    )
    assert_rows(store.read().select(*"ABCDE"), product(["2009000064", "07"], repeat=5))
    assert_rows(
        read_as_numeric(store, ["A"]).select("A"), [(2009000064,), (None,)] * 16
    )


def test_late_arriving_release_widens_column_to_string(store):
    load(store, release(1, b"VALUE A 4='Four';", A=4, B=1))
    load(store, release(2, A="x"))
    assert_rows(
        store.read(), [(2020, 1, 1, "4", "Four", 1), (2020, 2, 1, "x", None, None)]
    )
    assert_store_matches_duckdb(store)


def test_relabeling_release_removes_stale_rows_and_columns(spark, store):
    load(store, release(1, b"VALUE AGE 2='Old';", AGE=2, SEX=1), release(2, SEX=2))
    manifest_df, raw, dictionaries_df = create_load_inputs(
        spark, release(1, b"VALUE SEX 1='Man';", AGE=2, SEX=1)
    )
    archives_df = raw.present(list_artifacts(manifest_df, kinds=[DATA_KIND]))
    load_archives(archives_df, raw, dictionaries_df, store)
    assert store.read().columns[3:] == ["AGE", "SEX", "SEX_lbl"]
    assert_rows(store.read(), [(2020, 1, 1, 2, 1, "Man"), (2020, 2, 1, None, 2, None)])
    assert_rows(store.releases().select("release_id"), [(1,), (2,)])
    assert_store_matches_duckdb(store)


@pytest.mark.parametrize("ranges", [False, True])
def test_wide_range_and_other_labels_require_ranges_option(store, ranges):
    format_program = (
        b"VALUE A 1-52='Weeks' 30-90='Late' 40='Forty' 060='Sixty' OTHER='Rest';"
    )
    format_program += b"VALUE B 9='Declined';"
    labels = {
        1: "Weeks",
        52.9: "Weeks",
        53: "Late",
        60: "Sixty",
        -1: "Rest",
        1e30: "Rest",
    }
    expected = (labels if ranges else dict.fromkeys(labels)) | {
        40: "Forty",
        7: None,
        None: None,
    }
    archive = build_data_archive(
        [("A", "num", 8), ("B", "num", 8)], [[value, 9] for value in expected]
    )
    load(store, (1, 2020, archive, format_program), keep_double=["A"], ranges=ranges)
    assert_rows(
        store.read().filter("B_lbl IS NULL").select("A", "A_lbl"), expected.items()
    )


def test_uncommitted_load_is_not_visible_and_resumes_on_retry(store):
    first_release = release(1, A=1)
    late_release = release(2, A=2)
    load(store, first_release)
    with patch.object(store, "commit", side_effect=OSError), pytest.raises(OSError):
        load(store, first_release, late_release)
    assert store.read().count() == len(store.unused_paths()) == 1
    assert_store_matches_duckdb(store)
    report_df = load(store, first_release, late_release)
    assert_rows(
        report_df.select("release_id", "action"), [(1, "skipped"), (2, "loaded")]
    )
    assert_rows(store.read().select("A"), [(1,), (2,)])


def test_next_load_completes_overwrite_interrupted_between_renames(spark, store):
    load(store, release(1, A=1))
    with patch.object(
        staging, "hadoop_path", wraps=staging.hadoop_path
    ) as mock_hadoop_path:
        mock_hadoop_path.side_effect = [DEFAULT, DEFAULT, OSError]
        with pytest.raises(OSError):
            load(store, release(1, A=2), force=True)
    assert_rows(WaveStore(spark, store.root).read().select("A"), [(1,)])
    report_df = load(WaveStore(spark, store.root), release(1, A=3))
    assert_rows(report_df.select("action"), [("skipped",)])
    assert_rows(store.read().select("A"), [(2,)])
    assert_store_matches_duckdb(store)


def test_variable_is_renamed_only_on_label_column_collision(store):
    labeled_release = release(2, b"VALUE MY 1='One';", year=2021, MY=1, MY_LBL=6)
    report_df = load(store, release(1, MY_LBL=5, a=0, A=7), labeled_release)
    assert_rows(
        report_df.select("release_id", "replaced_variables"), [(1, ["A"]), (2, [])]
    )
    assert store.read_year(2020).columns[3:] == ["MY_LBL", "A"]
    assert_rows(
        store.read().select("MY_lbl", "MY_LBL_VARIABLE"), [(None, 5), ("One", 6)]
    )


def test_published_year_has_single_schema_and_stays_in_sync_with_store(
    spark, store, tmp_path
):
    target = tmp_path / "published"
    assert publish_waves(store, str(target)) == [] and not target.exists()
    load(store, release(1, A=1), release(3, year=2021, A=3))
    assert publish_waves(store, str(target)) == [2021, 2020]
    load(store, release(2, B="x"))
    assert publish_waves(store, str(target)) == [2020]
    schemas = {
        tuple(pq.read_schema(file).names) for file in target.glob("2020/*.parquet")
    }
    assert schemas == {("YEAR", "RELEASE_ID", "ROW_NUMBER", "A", "B")}
    assert pq.read_table(target / "2020").num_rows == 2

    pq.write_table(pq.read_table(target / "2020"), tmp_path / "survey_2020.parquet")
    for pattern in (str(target), store.root, f"{tmp_path}/survey_*.parquet"):
        [wave_df] = open_years(spark, pattern, [2020, 1900]).values()
        assert_rows(wave_df, collect_rows(store.read_year(2020)))

    (tmp_path / "other/2020").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        publish_waves(store, str(tmp_path / "other"))
