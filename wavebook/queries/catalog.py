"""Queries that build the catalog and the full dataset, and look up catalog entries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook import storage
from wavebook.functions.codes import code_key_sql
from wavebook.functions.constants import literal_column
from wavebook.functions.questionnaire import FAIR_OR_POOR_LABELS
from wavebook.operators import catalog
from wavebook.operators.frequencies import prevalence
from wavebook.operators.load_status import available_years
from wavebook.operators.waves import YEAR, column_or_null, count_non_null
from wavebook.operators.years import Years
from wavebook.plans.cataloging import Catalog
from wavebook.plans.dataset import Dataset
from wavebook.plans.landing import land_raw_files
from wavebook.plans.publishing import land_build_and_publish
from wavebook.plans.view_script import STATEMENT_TERMINATOR
from wavebook.queries.documents import (
    load_parsed_label_documents,
    load_parsed_layout_documents,
)
from wavebook.queries.raw import read_releases_and_files
from wavebook.queries.waves import store_interviews
from wavebook.session import empty_frame
from wavebook.sources.json_documents import label_rows, layout_rows
from wavebook.sources.raw_files import RawFolder
from wavebook.sources.release_waves import RELEASE_ID, ROW_NUMBER
from wavebook.sources.tables import read_table, read_tables
from wavebook.sources.yearly_files import open_years
from wavebook.workspace import new_folder

_DESCRIPTIONS_SCHEMA = (
    "var_name string, survey_year smallint, var_label string, section_name string, "
    "in_layout boolean"
)
_PUBLISHED_COLUMNS_SCHEMA = "survey_year smallint, column_name string, column_type string, n_rows bigint, n_filled bigint"
_HEALTH_CODES_SCHEMA = (
    "survey_year smallint, genhlth float, n_rows bigint, n_labelled bigint, n_year_rows bigint, "
    "code_label string, var_label string"
)
_HEALTH_CODES_QUERY = """
    WITH answers AS (
        SELECT YEAR AS survey_year, {code} AS genhlth, count(*) AS n_rows,
               count({label}) AS n_labelled
        FROM waves GROUP BY 1, 2
    ), sizes (survey_year, n_year_rows) AS ({sizes})
    SELECT survey_year, genhlth, n_rows, n_labelled, n_year_rows,
           codes.label AS code_label, variables.label AS var_label
    FROM answers JOIN sizes USING (survey_year)
    LEFT JOIN value_labels codes
        ON codes.var = 'GENHLTH' AND codes.year = survey_year AND codes.value = {key}
    LEFT JOIN variable_labels variables
        ON variables.var = 'GENHLTH' AND variables.year = survey_year
"""


def _read_variable_labels(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.variable_labels(
        read_table(spark, folder, "layout_entries"), ["entry_id"]
    )


def _read_value_labels(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.value_labels(read_table(spark, folder, "code_labels"), ["entry_id"])


def _read_delivered_value_labels(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.value_labels(
        label_rows(load_parsed_label_documents(spark, folder)), ["doc_id"]
    )


def _filter_available_years(labels: DataFrame, folder: str) -> DataFrame:
    years = available_years(
        *read_tables(labels.sparkSession, folder, "releases", "stored_outputs")
    )
    return labels.join(years, "survey_year", "left_semi").select(*labels.columns)


def build_variable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write one label per variable and available year, and return the stored table."""
    table = Catalog(spark, new_folder(spark, "catalog")).variable_labels
    table.replace(_filter_available_years(_read_variable_labels(spark, folder), folder))
    return table.read()


def build_value_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the latest delivered label per format, available year and code."""
    table = Catalog(spark, new_folder(spark, "catalog")).value_labels
    table.replace(
        _filter_available_years(_read_delivered_value_labels(spark, folder), folder)
    )
    return table.read()


def merge_value_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the value labels, upsert the delivered documents and return each key's merge result."""
    target_catalog = Catalog(spark, new_folder(spark, "catalog"))
    target_catalog.value_labels.replace(_read_value_labels(spark, folder))
    return target_catalog.merge_value_labels(
        label_rows(load_parsed_label_documents(spark, folder))
    )


def describe_variable(
    spark: SparkSession, folder: str, name: str = "MENTHLTH"
) -> DataFrame:
    """Return a variable's description for each year."""
    return catalog.describe_variable(_read_variable_labels(spark, folder), name)


def list_codes(
    spark: SparkSession, folder: str, format_name: str = "GENHLTH", year: int = 2024
) -> DataFrame:
    """List a format's codes and labels for one year, in numeric order."""
    return catalog.list_codes(_read_value_labels(spark, folder), format_name, year)


def search_variables(
    spark: SparkSession, folder: str, text: str = "diabet"
) -> DataFrame:
    """Search all years for variables whose description contains ``text``."""
    return catalog.search_variables(_read_variable_labels(spark, folder), text)


def _build_interview_catalog(spark: SparkSession, folder: str) -> Catalog:
    layouts = layout_rows(load_parsed_layout_documents(spark, folder))
    interview_catalog = Catalog(spark, new_folder(spark, "catalog"))
    interview_catalog.build(
        store_interviews(spark, folder),
        read_table(spark, folder, "releases"),
        catalog.variable_labels(layouts, ["doc_id", "ord"]),
        _read_delivered_value_labels(spark, folder),
    )
    return interview_catalog


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the waves, catalog them with the delivered documents and return counts per year."""
    return _build_interview_catalog(spark, folder).summary()


def query_catalog_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Query general health codes and labels by year.

    Runs in a new session initialized only by the catalog's view script.
    """
    interview_catalog = _build_interview_catalog(spark, folder)
    if not interview_catalog.years():
        return empty_frame(spark, _HEALTH_CODES_SCHEMA)
    session = spark.newSession()
    with storage.open_file(interview_catalog.script) as script:
        for statement in script.read().decode().split(STATEMENT_TERMINATOR)[:-1]:
            session.sql(statement)

    years = session.sql("SELECT years_loaded FROM build_info").first()[0]
    columns = session.table("waves").columns
    count_queries = (
        f"SELECT smallint({year}), count(*) FROM `waves_{year}`" for year in years
    )
    return session.sql(
        _HEALTH_CODES_QUERY.format(
            code="GENHLTH" if "GENHLTH" in columns else "float(NULL)",
            label="GENHLTH_lbl" if "GENHLTH_lbl" in columns else "NULL",
            sizes=" UNION ALL ".join(count_queries),
            key=code_key_sql("genhlth"),
        )
    )


def _land_and_build_dataset(
    spark: SparkSession, folder: str, describe_all: bool = False
) -> Dataset:
    releases, source = read_releases_and_files(spark, folder)
    location = new_folder(spark, "dataset")
    dataset = Dataset(spark, location)
    raw = RawFolder(spark, f"{location}/raw")
    land_raw_files(releases, source, raw, skip_codebook=True, reports=dataset.reports)
    dataset.build(releases, raw, describe_all=describe_all)
    return dataset


def describe_stored_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dataset and return the variable descriptions for non-empty years.

    Includes descriptions from transport file headers so that every variable has an entry.
    """
    dataset = _land_and_build_dataset(spark, folder, describe_all=True)
    if not dataset.catalog.years():
        return empty_frame(spark, _DESCRIPTIONS_SCHEMA)
    descriptions = dataset.catalog.variable_labels.read()
    non_empty_years = (
        dataset.waves.releases().filter("n_rows > 0").select("survey_year").distinct()
    )
    return descriptions.join(F.broadcast(non_empty_years), "survey_year").select(
        *descriptions.columns
    )


def publish_dataset(
    spark: SparkSession, folder: str, rebuild_years: Years = (2024,)
) -> DataFrame:
    """Land, build and publish the dataset, then force a rebuild of ``rebuild_years`` and republish.

    Returns the type, row count and non-null count of each published column by year.
    """
    releases, source = read_releases_and_files(spark, folder)
    root = new_folder(spark, "publication")
    raw = RawFolder(spark, f"{root}/raw")
    dataset = Dataset(spark, f"{root}/build")
    target = f"{root}/published"
    land_build_and_publish(releases, source, raw, dataset, target)
    land_build_and_publish(
        releases, source, raw, dataset, target, rebuild_years, force=True
    )

    def profile_columns(wave: DataFrame) -> DataFrame:
        column_types = literal_column(
            [dtype for _, dtype in wave.dtypes], "array<string>"
        )
        column_type = F.element_at(column_types, F.col("ord"))
        return count_non_null(wave).select(
            YEAR, "column_name", column_type, "n_rows", "n_filled"
        )

    waves = open_years(spark, target).values()
    profiles = (profile_columns(wave.drop(RELEASE_ID, ROW_NUMBER)) for wave in waves)
    return reduce(
        DataFrame.union, profiles, empty_frame(spark, _PUBLISHED_COLUMNS_SCHEMA)
    )


def build_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw files and run the full build.

    Returns summary counts and the prevalence of fair or poor health for each year.
    """
    dataset = _land_and_build_dataset(spark, folder)
    releases = read_table(spark, folder, "releases")
    waves = dataset.waves.read()
    health = waves.select(
        YEAR, column_or_null(waves, "genhlth_lbl", "string").alias("health")
    )
    rates = prevalence(health, "health", FAIR_OR_POOR_LABELS, [YEAR])
    return dataset.summary(releases).join(
        rates.selectExpr(f"{YEAR} AS survey_year", "pct AS pct_fair_poor"),
        "survey_year",
        "left",
    )
