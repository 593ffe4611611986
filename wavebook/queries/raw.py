"""Queries over the release manifest and the fetched raw files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.functions.numbers import sum_sql
from wavebook.functions.text import has_extension, quote_name
from wavebook.operators import drift, load_status
from wavebook.operators.scaling import broadcast_if_small
from wavebook.plans import landing
from wavebook.session import tune_for_wide_rows
from wavebook.sources import xport
from wavebook.sources.archives import describe_members
from wavebook.sources.documents import decode_by_extension
from wavebook.sources.manifest import DATA_KIND, list_artifacts
from wavebook.sources.raw_files import RawFolder, RawTable
from wavebook.sources.reports import write_report
from wavebook.sources.tables import read_table, read_tables
from wavebook.sources.transport_scan import ROW_NUMBER, SOURCE_FILE, TransportFiles
from wavebook.workspace import process_temp_folder, new_folder

_OUTPUT_TEXT_COLUMNS = ["SEQNO", "DISTRICT", "REMARK"]
_OUTPUT_NUMERIC_COLUMNS = ["_STATE", "GENHLTH", "_FINALWT", "_LLCPWT"]


def read_releases_and_files(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, RawTable]:
    """Read the release manifest and the raw files table."""
    return read_table(spark, folder, "releases"), RawTable(
        read_table(spark, folder, "raw_files")
    )


def read_files_by_extension(
    spark: SparkSession, folder: str, *extensions: str
) -> DataFrame:
    """Read the ID and bytes of raw files matching ``extensions``, even if not in the manifest."""
    files = read_table(spark, folder, "raw_files").filter(
        has_extension("file_name", *extensions)
    )
    return files.select("file_id", "file_bytes")


def inspect_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header and row count of each release's data file."""
    releases, raw = read_releases_and_files(spark, folder)
    archives = raw.of_kind(releases, DATA_KIND)
    return xport.inspect_archives(
        archives.select("release_id", "survey_year", "file_bytes")
    )


def manifest_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """List each manifest artifact with its URL, local path and, if fetched, file ID."""
    releases, raw = read_releases_and_files(spark, folder)
    artifacts = list_artifacts(releases)
    return raw.with_file_id(artifacts).select(*artifacts.columns, "file_id")


def choose_label_source(spark: SparkSession, folder: str) -> DataFrame:
    """Select the source file for each release's value labels."""
    releases, raw = read_releases_and_files(spark, folder)
    label_sources = raw.label_sources(releases)
    return label_sources.select(
        "release_id", "survey_year", "kind", "file_id", "file_name"
    )


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw files without codebooks, then with them, and return the second run's report."""
    releases, source = read_releases_and_files(spark, folder)
    target = RawFolder(spark, new_folder(spark, "raw"))
    landing.land_raw_files(releases, source, target, skip_codebook=True)
    report = landing.land_raw_files(releases, source, target)
    return report.select("release_id", "kind", "status", "n_bytes", "sha256")


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the data member and format program in each ZIP archive."""
    return describe_members(read_files_by_extension(spark, folder, "zip"))


def decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every SAS program and HTML page to text."""
    files = read_table(spark, folder, "raw_files").select(
        "file_id", "file_name", "file_bytes"
    )
    return decode_by_extension(files).drop("file_name")


def read_xport(spark: SparkSession, folder: str) -> DataFrame:
    """Read all cells from every readable transport file.

    Unreadable archives and variables overwritten by a later one of the same name are reported.
    """
    staging_path = f"{process_temp_folder(spark, 'transport-blocks')}/blocks"
    blocks = xport.stage_blocks(
        read_files_by_extension(spark, folder, "zip"), staging_path
    )
    write_report(
        xport.file_problems(xport.staged_files(blocks), "file_id"), "read_xport"
    )
    return xport.read_cells(blocks)


def scan_transport_files(
    spark: SparkSession, folder: str, encodings: Sequence[str] = ("latin-1", "utf-8")
) -> DataFrame:
    """Scan all transport files as one wide table for each encoding, decompressing only once.

    Returns each observation's main variables and non-null cell count. Unreadable archives are
    reported.
    """
    tune_for_wide_rows(spark)
    files = TransportFiles(read_files_by_extension(spark, folder, "zip"))
    write_report(files.problems(), "scan_transport_files")

    def scan(encoding: str) -> DataFrame:
        wide_df = files.read(
            encoding,
            [*files.is_text, *_OUTPUT_TEXT_COLUMNS, *_OUTPUT_NUMERIC_COLUMNS],
            _OUTPUT_TEXT_COLUMNS,
        )
        non_null_count_sql = sum_sql(
            [f"int({quote_name(name)} IS NOT NULL)" for name in wide_df.columns[2:]]
        )
        output_columns = [
            SOURCE_FILE,
            ROW_NUMBER,
            *_OUTPUT_TEXT_COLUMNS,
            *_OUTPUT_NUMERIC_COLUMNS,
        ]
        return wide_df.select(
            F.lit(encoding).alias("encoding"),
            *output_columns,
            F.expr(f"{non_null_count_sql} n_filled"),
        )

    df = _restore_numeric_columns(reduce(DataFrame.union, map(scan, encodings)), files)
    column_names = map(str.lower, [*_OUTPUT_TEXT_COLUMNS, *_OUTPUT_NUMERIC_COLUMNS])
    return df.toDF("encoding", "file_id", "row_no", *column_names, "n_filled")


def _restore_numeric_columns(df: DataFrame, files: TransportFiles) -> DataFrame:
    """Cast numeric output columns that were widened to string back to double.

    Values from files that declare the column as text are set to null.
    """
    widened_columns = [
        name for name in _OUTPUT_NUMERIC_COLUMNS if files.is_text.get(name)
    ]
    if not widened_columns:
        return df
    numeric_vars = files.variables().filter(
        F.col("var_name").isin(widened_columns) & (F.col("var_type") == "num")
    )
    numeric_by_file = numeric_vars.groupBy(SOURCE_FILE).agg(
        F.collect_set("var_name").alias("numeric")
    )
    cast_exprs = {
        name: F.when(F.array_contains("numeric", name), F.col(name).try_cast("double"))
        for name in widened_columns
    }
    joined = df.join(broadcast_if_small(numeric_by_file), SOURCE_FILE, "left")
    return joined.withColumns(cast_exprs).select(*df.columns)


def xport_variables(spark: SparkSession, folder: str) -> DataFrame:
    """List the variable names, types and labels in each transport file header."""
    return xport.header_variables(
        xport.inspect_archives(read_files_by_extension(spark, folder, "zip"))
    )


def variable_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List the years in which each variable exists. Check this before comparing across years."""
    return drift.variable_coverage(
        xport.header_variables(inspect_releases(spark, folder))
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find variables that are added, dropped or change type in each year's data files."""
    return drift.schema_drift(xport.header_variables(inspect_releases(spark, folder)))


def validate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the row count of each release's data file with the manifest."""
    releases = read_table(spark, folder, "releases")
    return load_status.reconcile_row_counts(releases, inspect_releases(spark, folder))


def available_waves(spark: SparkSession, folder: str) -> DataFrame:
    """List the years that are both in the manifest and stored, most recent first."""
    releases, outputs = read_tables(spark, folder, "releases", "stored_outputs")
    return load_status.rank_by_recency(load_status.available_years(releases, outputs))


def pending_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the release queues for an incremental load and a forced reload."""
    releases, raw = read_releases_and_files(spark, folder)
    data_artifacts = raw.present(list_artifacts(releases, kinds=[DATA_KIND]))
    return load_status.build_load_queues(
        data_artifacts, read_table(spark, folder, "stored_outputs")
    )


def pending_waves(spark: SparkSession, folder: str) -> DataFrame:
    """List the years that an incremental load needs to process."""
    releases, raw = read_releases_and_files(spark, folder)
    data_artifacts = raw.present(list_artifacts(releases, kinds=[DATA_KIND]))
    return load_status.pending_years(
        data_artifacts, read_table(spark, folder, "stored_outputs")
    )
