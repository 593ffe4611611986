"""Queries that extract codes and value labels from the fetched SAS programs."""

from pyspark.sql import DataFrame, SparkSession

from wavebook.operators import comment_programs, drift, format_programs
from wavebook.plans import metadata
from wavebook.plans.dictionaries import read_dictionaries, diff_strict_dictionaries
from wavebook.queries.raw import read_files_by_extension, read_releases_and_files
from wavebook.sources.documents import PROGRAM_EXTENSIONS, decode_programs
from wavebook.workspace import new_folder

_DICTIONARY_COLUMNS = ["release_id", "format_name", "code", "survey_year", "code_label"]


def _read_sas_programs(spark: SparkSession, folder: str) -> DataFrame:
    return decode_programs(read_files_by_extension(spark, folder, *PROGRAM_EXTENSIONS))


def extract_format_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the entries of all VALUE blocks in the default, non-strict mode."""
    return format_programs.parse_format_entries(_read_sas_programs(spark, folder))


def extract_format_entries_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all VALUE block entries, preserving apostrophes, decimals and keywords in labels."""
    return format_programs.parse_format_entries(
        _read_sas_programs(spark, folder), strict=True
    )


def expand_code_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Expand short ranges and lists into one row per format entry and code."""
    codes = format_programs.expand_code_specs(extract_format_entries(spark, folder))
    return codes.select(
        "file_id", "block_pos", "entry_pos", "code", "format_name", "code_label"
    )


def extract_format_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dictionary from each program's VALUE blocks, even if it is not in the manifest."""
    return format_programs.format_dictionaries(
        _read_sas_programs(spark, folder), ["file_id"]
    )


def extract_block_comment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the codes documented in block comments after LABEL statements."""
    entries = comment_programs.parse_comment_entries(
        _read_sas_programs(spark, folder), ["file_id"], ["block"]
    )
    return entries.drop("style_pos")


def extract_star_comment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the codes documented in star-style comments after LABEL statements."""
    entries = comment_programs.parse_comment_entries(
        _read_sas_programs(spark, folder), ["file_id"], ["star"]
    )
    return entries.drop("style_pos")


def merge_comment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Merge labels from block and star-style comments into one dictionary per program."""
    return comment_programs.comment_dictionaries(
        _read_sas_programs(spark, folder), ["file_id"]
    )


def parse_format_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write a label document from each release's format program and return the stored entries."""
    releases, raw = read_releases_and_files(spark, folder)
    documents = metadata.MetadataFolder(spark, new_folder(spark, "metadata"))
    metadata.parse_format_labels(releases, raw, documents)
    return documents.dictionaries(releases).select(*_DICTIONARY_COLUMNS)


def parse_comment_labels(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Write label documents for releases labelled only in comments and return the entries."""
    releases, raw = read_releases_and_files(spark, folder)
    documents = metadata.MetadataFolder(spark, new_folder(spark, "metadata"))
    metadata.parse_comment_labels(releases, raw, documents, strict=strict)
    return documents.dictionaries(releases).select(*_DICTIONARY_COLUMNS)


def repair_comment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Parse comment labels in strict mode, preserving ranges, lists and apostrophes."""
    return parse_comment_labels(spark, folder, strict=True)


def strict_reading_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List each release's codes that non-strict parsing drops, wrongly adds or mislabels."""
    return diff_strict_dictionaries(*read_releases_and_files(spark, folder))


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes with conflicting labels across releases of the same year."""
    releases, raw = read_releases_and_files(spark, folder)
    years = releases.select("release_id", "survey_year")
    return drift.dictionary_conflicts(
        read_dictionaries(releases, raw).join(years, "release_id")
    )
