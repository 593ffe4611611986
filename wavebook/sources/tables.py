"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# The variables of the interviews table, in column order.
INTERVIEW_VARIABLES = tuple("""
    _state seqno _ststr _psu idate callend district calllang phonetyp remark sex sexvar age
    _ageg5yr school hhincome jobstat homelife kids genhlth menthlth bodydays sleephrs diabete2
    diabete3 diabete4 diabonst bphigh4 heartdx wheeze smoke100 smokenow vapenow drinkfrq moveany
    beltuse insured lastseen _bmi _finalwt _llcpwt
    """.split())
TEXT_VARIABLES = ("idate", "district", "calllang", "remark")

SCHEMAS = {
    "releases": (
        "release_id bigint, survey_year smallint, base_url string, xpt_zip string, "
        "format_zip string, format_sas string, sasout_sas string, layout_html string, "
        "codebook_zip string, expected_records bigint, notes string"
    ),
    "raw_files": (
        "file_id bigint, release_id bigint, file_name string, fetched_at timestamp, "
        "file_bytes binary"
    ),
    "stored_outputs": (
        "output_id bigint, release_id bigint, survey_year smallint, written_at timestamp, "
        "finished boolean"
    ),
    "side_files": "doc_id bigint, file_name string, json_text string",
    "layout_entries": (
        "entry_id bigint, layout_id bigint, survey_year smallint, var_name string, start_pos int, "
        "field_length int, var_label string, section_name string"
    ),
    "interviews": "record_id bigint, survey_year smallint, received_at timestamp, "
    + ", ".join(
        f"{name} {'string' if name in TEXT_VARIABLES else 'double'}"
        for name in INTERVIEW_VARIABLES
    ),
    "district_interviews": (
        "record_id bigint, survey_year smallint, _state double, district string, genhlth double, "
        "_llcpwt double"
    ),
    "wave_columns": "column_id bigint, survey_year smallint, var_name string",
    "code_labels": (
        "entry_id bigint, survey_year smallint, format_name string, code string, code_label string"
    ),
    "variable_rules": (
        "var_name string, concept string, format_name string, missing_codes array<string>"
    ),
    "population_targets": (
        "target_id bigint, survey_year smallint, state_code int, margin string, category int, "
        "adults bigint"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder``."""
    return [read_table(spark, folder, name) for name in names]
