"""End-to-end CLI build tests against a synthetic site with schema drift across three years."""

import json
import zipfile
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.files import (
    build_data_archive,
    build_html_table,
    build_xport_file,
    build_zip,
)
from tests.support import assert_rows, create_input_df
from wavebook.cli import main
from wavebook.plans.dataset import Dataset
from wavebook.plans.metadata import parse_format_labels
from wavebook.sources import json_documents
from wavebook.sources.manifest import read_manifest
from wavebook.sources.raw_files import RawFolder

FORMATS = (
    b"VALUE SSTATE 1='North'; VALUE GENHLTH 1='Good' 4='Fair' 5='Poor' 9='Declined';"
)
VARIABLES = [
    ("_state", "num", 3, "Home state"),
    ("GenHlth", "num", 8, "General health"),
]
LAYOUT_PAGE = build_html_table(
    ["Name", "Start", "Length"], ["_STATE", 1, 2], ["GENHLTH", 3, 1], ["X", 4, 1]
)
SITE_FILES = {
    2024: {
        "xpt_zip": ("a.zip", build_data_archive(VARIABLES, [[1, 1], [1, 4], [1, 9]])),
        "format_zip": ("b.ZIP", build_zip({"FORMAT24.sas": FORMATS})),
        "sasout_sas": ("c.sas", b"LABEL GENHLTH='h'; /* 1='From a comment' */"),
        "layout_html": ("d.html", LAYOUT_PAGE.encode()),
    },
    1995: {
        "xpt_zip": (
            "a.zip",
            build_data_archive([VARIABLES[1], ("YEAR", "char", 2)], [[5, "95"]]),
        ),
        "sasout_sas": ("c.sas", b"LABEL GENHLTH='h'; /* 05='Poor' */"),
        "layout_html": ("d.html", b"<p>moved</p>"),
    },
    1990: {"xpt_zip": ("a.zip", b"an error page instead of an archive")},
}


class MirrorSite:
    """A manifest and a local mirror of its files, with helpers for running CLI commands."""

    def __init__(self, spark, root):
        self.root = root
        self.dataset = Dataset(spark, str(root / "out"))
        years = {}
        for year, files in SITE_FILES.items():
            years[year] = {"records": 3} | {
                k: f"/{year}/{name}" for k, (name, _) in files.items()
            }
            (root / f"mirror/a.example/{year}").mkdir(parents=True)
            for name, content in files.values():
                (root / f"mirror/a.example/{year}/{name}").write_bytes(content)
        manifest = {"base_url": "https://a.example", "years": years}
        (root / "years.json").write_text(json.dumps(manifest))
        self.releases = read_manifest(spark, str(root / "years.json"))
        self.raw = RawFolder(spark, str(root / "raw"))
        self.run("land --manifest {0}/years.json --source {0}/mirror --raw {0}/raw")

    def run(self, command):
        main(command.format(self.root).split())

    def stage(self, command):
        self.run(command + " --manifest {0}/years.json --raw {0}/raw --output {0}/out")

    def written(self, pattern):
        return {
            file: file.stat().st_mtime_ns for file in (self.root / "out").glob(pattern)
        }


@pytest.fixture
def site(spark, tmp_path):
    return MirrorSite(spark, tmp_path)


def test_built_dataset_is_queryable_with_sql(spark, site, capsys):
    site.stage("build")
    prevalence_query = """SELECT _STATE_lbl, YEAR,
                       100 * count(*) FILTER (WHERE GENHLTH_lbl IN ('Fair', 'Poor')) / count(*)
                FROM waves WHERE GENHLTH_lbl IS NOT NULL GROUP BY 1, 2"""
    assert_rows(spark.sql(prevalence_query), [("North", 2024, 50), (None, 1995, 100)])
    assert_rows(spark.table("waves_1995"), [(1995, 1995, 1, 5, "Poor", "95")])
    assert_rows(
        spark.sql("SELECT var, label FROM variable_labels WHERE year = 2024"),
        [("_STATE", "Home state"), ("GENHLTH", "General health"), ("X", None)],
    )
    labels_df = spark.sql(
        "SELECT value, label FROM value_labels WHERE var = 'GENHLTH' AND year = 2024"
    )
    assert_rows(
        labels_df, [("1", "Good"), ("4", "Fair"), ("5", "Poor"), ("9", "Declined")]
    )
    build_info = spark.table("build_info").first()
    assert build_info.years_loaded == [2024, 1995]
    assert datetime.now(UTC) - build_info.built_at.astimezone(UTC) < timedelta(
        minutes=5
    )

    capsys.readouterr()
    site.run("validate --manifest {0}/years.json --output {0}/out")
    site.run("materialize --output {0}/out --to {0}/copy")
    main(["sql", "--output", f"{site.root}/out", "SELECT max(GENHLTH_lbl) FROM waves"])
    output_tokens = capsys.readouterr().out.replace("|", " ").split()
    assert {"mismatch", "not_loaded", "4", "Poor"} <= set(output_tokens)


def test_late_arriving_archive_backfills_year_with_existing_metadata(spark, site):
    releases_df = site.releases.withColumn(
        "xpt_zip", F.expr("if(survey_year = 2024, '', xpt_zip)")
    )
    site.dataset.build(releases_df, site.raw)
    assert site.dataset.catalog.years() == [1995]
    site.dataset.build(site.releases, site.raw)
    assert_2024_matches_catalog(spark, "Good", ["_STATE", "GENHLTH", "X"])
    counts_df = site.dataset.catalog.summary().select(
        "survey_year", "n_rows", "n_described"
    )
    assert_rows(counts_df, [(2024, 3, 2), (1995, 1, 0)])


def test_force_rebuilds_only_selected_year_from_updated_files(spark, site):
    for stage in ("layouts", "formats", "comments", "load"):
        site.stage(stage)
    mtimes_before = site.written("waves/YEAR=1995/**/*.parquet")
    (site.root / "raw/2024/2024/b.ZIP").write_bytes(
        build_zip({"a.sas": b"VALUE GENHLTH 1='Don''t';"})
    )
    (site.root / "raw/2024/2024/a.zip").write_bytes(
        build_data_archive(VARIABLES[1:], [[1.1]])
    )

    site.stage("build --years 2024 --force --strict --keep-double genhlth")
    assert_rows(spark.table("waves_2024"), [(2024, 2024, 1, 1.1, "Don't")])
    labels_df = spark.sql("SELECT year, label FROM value_labels")
    assert_rows(labels_df, [(2024, "Don't"), (1995, "Poor")])
    assert (
        mtimes_before and site.written("waves/YEAR=1995/**/*.parquet") == mtimes_before
    )


def test_force_ignores_document_with_missing_source(spark, site):
    site.stage("formats")
    releases_df = site.releases.withColumn("format_zip", F.lit("/withdrawn.zip"))
    site.dataset.build(releases_df, site.raw, years=[2024], force=True)
    assert_rows(spark.sql("SELECT max(GENHLTH_lbl) FROM waves"), [("From a comment",)])


def assert_2024_matches_catalog(spark, label, variables):
    """Assert the 2024 label for GENHLTH=1 in both data and catalog, and the cataloged variables."""
    data_query = "SELECT GENHLTH_lbl FROM waves WHERE YEAR = 2024 AND GENHLTH = 1"
    catalog_query = (
        "SELECT label FROM value_labels WHERE year = 2024 AND var || value = 'GENHLTH1'"
    )
    assert_rows(spark.sql(f"{data_query} UNION ALL {catalog_query}"), [(label,)] * 2)
    assert_rows(
        spark.sql("SELECT var FROM variable_labels WHERE year = 2024"), zip(variables)
    )


def test_data_and_catalog_stay_consistent_when_metadata_sources_are_removed(
    spark, site
):
    site.dataset.build(site.releases, site.raw, years=[2024])
    releases_df = site.releases.withColumns(
        {"format_zip": F.lit(""), "layout_html": F.lit("/gone")}
    )
    for force in (True, False):
        site.dataset.build(
            releases_df, site.raw, years=[2024] if force else None, force=force
        )
        assert_2024_matches_catalog(spark, "From a comment", [])
    site.dataset.refresh_catalog(releases_df, force=True)
    assert_2024_matches_catalog(spark, "From a comment", [])


def test_force_preserves_existing_year_when_archive_is_corrupt(spark, site):
    site.dataset.build(site.releases, site.raw, years=[2024])
    (site.root / "raw/2024/2024/b.ZIP").write_bytes(
        build_zip({"a.sas": b"VALUE GENHLTH 1='New';"})
    )
    (site.root / "raw/2024/2024/a.zip").write_bytes(b"broken on purpose")
    for force in (True, False):
        site.dataset.build(
            site.releases, site.raw, years=[2024] if force else None, force=force
        )
        assert_2024_matches_catalog(spark, "Good", ["_STATE", "GENHLTH", "X"])
    site.dataset.refresh_catalog(site.releases, force=True)
    assert_2024_matches_catalog(spark, "Good", ["_STATE", "GENHLTH", "X"])


def test_forced_stage_removes_documents_with_missing_source(site):
    site.stage("formats")
    releases_df = site.releases.withColumn("format_zip", F.lit(""))
    parse_format_labels(releases_df, site.raw, site.dataset.metadata, force=True)
    assert site.dataset.metadata.dictionaries(releases_df).isEmpty()


def test_archive_corrupted_after_header_adds_no_descriptions(spark, site):
    content = build_xport_file(
        [*VARIABLES, ("T", "char", 4)], [[1, 1, "good"]] * 9000 + [[1, 1, "last"]]
    )
    corrupt_archive = build_zip({"a.xpt": content}, zipfile.ZIP_STORED).replace(
        b"last", b"lost"
    )
    (site.root / "raw/2024/2024/a.zip").write_bytes(corrupt_archive)
    site.stage("build --describe-all")
    assert_rows(
        site.dataset.metadata.layouts(site.releases).select("var_label"), [(None,)] * 3
    )
    variable_labels_df = spark.sql(
        "SELECT var, year, label, in_layout FROM variable_labels"
    )
    expected = [("GENHLTH", 1995, "General health", False), ("YEAR", 1995, None, False)]
    assert_rows(variable_labels_df, expected)


def test_publish_command_runs_full_pipeline(site):
    path_args = "--source {0}/mirror --raw {0}/new --output {0}/out --to {0}/public"
    site.run("publish --manifest {0}/years.json --years 2024 1990 " + path_args)
    assert [path.name for path in (site.root / "public").iterdir()] == ["2024"]
    published_table = pq.read_table(site.root / "public/2024")
    assert published_table["GENHLTH_lbl"].to_pylist() == ["Good", "Fair", None]


def test_publish_forwards_strict_ranges_and_describe_all_options(spark, site):
    comments = b"LABEL GENHLTH='h'; /* 3-4='CAN WALK'\n 01 - 52='CAN'T WALK' */"
    (site.root / "raw/1995/1995/c.sas").write_bytes(comments)
    site.stage(
        "publish --years 1995 --skip-landing --strict --ranges --describe-all --to {0}/pub"
    )
    assert pq.read_table(site.root / "pub/1995")["GENHLTH_lbl"].to_pylist() == [
        "CAN'T WALK"
    ]
    assert_rows(
        spark.sql("SELECT value FROM value_labels"), [("3",), ("4",), ("1-52",)]
    )
    assert_rows(spark.sql("SELECT var FROM variable_labels"), [("GENHLTH",), ("YEAR",)])


def test_repairs_are_reported_without_building_dataset(spark, site):
    comments = b"LABEL GENHLTH='h'; /* 1-52='WEEKS'\n 88='NONE'\n 77='DON'T KNOW' */"
    (site.root / "raw/1995/1995/c.sas").write_bytes(comments)
    site.run(
        "repairs --manifest {0}/years.json --raw {0}/raw --years 1995 1990 --save {0}/repairs"
    )
    expected = [
        ("1-52", 1995, "added", None, "WEEKS"),
        ("-52", 1995, "dropped", "WEEKS", None),
        ("77", 1995, "reworded", "DON", "DON'T KNOW"),
    ]
    repairs_df = spark.read.parquet(f"{site.root}/repairs")
    assert_rows(repairs_df.drop("release_id", "format_name"), expected)
    assert not (site.root / "out").exists()


def test_empty_release_is_stored_with_its_schema(spark, site):
    (site.root / "raw/1990/1990/a.zip").write_bytes(build_data_archive(VARIABLES))
    site.stage("load --years 1990")
    assert_rows(
        site.dataset.waves.releases().select("release_id", "n_rows"), [(1990, 0)]
    )
    wave_df = site.dataset.waves.read()
    assert wave_df.isEmpty() and wave_df.columns[-2:] == ["_STATE", "GENHLTH"]


def test_catalog_is_not_built_when_no_years_are_loaded(spark, site):
    assert (
        site.dataset.refresh_catalog(
            create_input_df(spark, "releases", [{"survey_year": 2024}])
        )
        == []
    )
    assert not (site.root / "out/catalog").exists()


def test_reads_label_documents_from_directory(spark, tmp_path):
    (tmp_path / "1995_labels.json").write_text('{"A": {"1": "é"}}', encoding="utf-8")
    (tmp_path / "draft_labels.json").write_text('{"B": {"2": "x"}}')
    files_df = json_documents.scan_documents(spark, str(tmp_path))
    parsed_df = json_documents.parse_label_documents(
        json_documents.yearly_documents(files_df, "labels")
    )
    assert_rows(
        json_documents.label_rows(parsed_df).drop("doc_id"), [(1995, "A", "1", "é")]
    )
