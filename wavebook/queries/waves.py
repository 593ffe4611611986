"""Queries that build yearly Parquet waves from interviews or raw release files and read them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wavebook.functions.numbers import finite
from wavebook.functions.questionnaire import (
    PRE_CUTOVER_WEIGHT,
    FRAME_CHANGE_YEAR,
    POST_CUTOVER_WEIGHT,
)
from wavebook.operators.waves import (
    YEAR,
    cast_to_string,
    column_or_null,
    downcast_doubles,
    count_non_null,
    count_labels,
    normalize_wave,
)
from wavebook.operators.years import Years
from wavebook.plans import cataloging, interview_waves, loading
from wavebook.plans.dictionaries import read_dictionaries
from wavebook.queries.labels import yearly_dictionary
from wavebook.queries.raw import read_releases_and_files
from wavebook.session import tune_for_wide_rows
from wavebook.sources.tables import read_table, read_tables
from wavebook.sources.wave_store import WaveStore
from wavebook.workspace import new_folder

_WEIGHTS = [POST_CUTOVER_WEIGHT.upper(), PRE_CUTOVER_WEIGHT.upper()]
_DRIFT_COLUMNS_SCHEMA = (
    "seqno string, district string, district_lbl string, sex float, sex_lbl string, sexvar float, "
    "sexvar_lbl string, diabete2 float, diabete3 float, diabete4 float, _finalwt float, "
    "_llcpwt float"
)


def store_interviews(
    spark: SparkSession,
    folder: str,
    store: WaveStore | None = None,
    years: Years = None,
) -> WaveStore:
    """Write the interviews as yearly waves to ``store``, creating a store if none is given."""
    tune_for_wide_rows(spark)
    store = store or WaveStore(spark, new_folder(spark, "waves"))
    interviews, columns = read_tables(spark, folder, "interviews", "wave_columns")
    interview_waves.write_waves(
        interviews, columns, yearly_dictionary(spark, folder), store, years
    )
    return store


def store_releases(spark: SparkSession, folder: str) -> WaveStore:
    """Load all releases into a new store, using each release's highest-priority label source."""
    tune_for_wide_rows(spark)
    releases, raw_files = read_releases_and_files(spark, folder)
    store = WaveStore(spark, new_folder(spark, "waves"))
    loading.load_waves(
        releases, raw_files, read_dictionaries(releases, raw_files), store
    )
    return store


def _stored_weight(waves: DataFrame) -> Column:
    post_cutover, pre_cutover = (
        column_or_null(waves, name, "float")
        for name in (POST_CUTOVER_WEIGHT, PRE_CUTOVER_WEIGHT)
    )
    return F.when(F.col(YEAR) >= FRAME_CHANGE_YEAR, post_cutover).otherwise(pre_cutover)


def _observation_columns(waves: DataFrame) -> list[Column]:
    return [
        column_or_null(waves, "release_id", "bigint").alias("release_id"),
        column_or_null(waves, "row_number", "bigint").alias("row_no"),
        F.col(YEAR).alias("survey_year"),
    ]


def store_summary(store: WaveStore) -> DataFrame:
    """Return release, row, label and file counts and the total weight for each non-empty year."""
    waves = loading.read_as_numeric(store, _WEIGHTS)
    weight = _stored_weight(waves).alias("weight")
    n_labels = count_labels(waves).alias("n_labels")
    totals = (
        waves.select(*_observation_columns(waves), weight, n_labels)
        .groupBy("survey_year")
        .agg(
            F.expr("count(DISTINCT release_id) AS n_releases"),
            F.expr("count(*) AS n_rows"),
            F.expr("sum(n_labels) AS n_labels"),
            F.sum(finite("weight")).alias("weight_sum"),
        )
    )
    file_counts = (
        store.file_sizes()
        .groupBy("survey_year")
        .agg(F.expr("int(count(*)) AS n_files"))
    )
    return totals.join(file_counts, "survey_year")


def compact_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Return all interviews with wave column names and downcast types, keeping IDs exact."""
    tune_for_wide_rows(spark)
    interviews = read_table(spark, folder, "interviews").drop("received_at")
    return normalize_wave(downcast_doubles(interviews, keep_double=["seqno", "_psu"]))


def write_waves(
    spark: SparkSession, folder: str, rewrite_years: Years = (2024,)
) -> DataFrame:
    """Write all waves, overwrite ``rewrite_years``, and return per-wave counts and total weight."""
    store = store_interviews(spark, folder)
    store_interviews(spark, folder, store, rewrite_years)
    waves = store.read()
    totals = (
        waves.withColumn("weight", _stored_weight(waves))
        .groupBy(F.col(YEAR).alias("survey_year"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.sum(count_labels(waves)).alias("n_labels"),
            F.sum(finite("weight")).alias("weight_sum"),
        )
    )
    column_counts = (
        store.inventory().groupBy("survey_year").agg(F.max("ord").alias("n_columns"))
    )
    return totals.join(column_counts, "survey_year").select(
        "survey_year", "n_rows", "n_columns", "n_labels", "weight_sum"
    )


def scan_waves(
    spark: SparkSession, folder: str, years: Years = (2024, 2010, 1999, 1990, 1900)
) -> DataFrame:
    """Reopen the store from its path and count non-null values per column for the given years."""
    store = WaveStore(spark, store_interviews(spark, folder).root)
    cataloging.register_year_views(store, years)
    counts = count_non_null(store.read(years)).withColumnRenamed(YEAR, "survey_year")
    return counts.join(
        store.inventory(), ["survey_year", "column_name"], "left_semi"
    ).drop("ord")


def column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, type and position of each column for every stored year."""
    return store_interviews(spark, folder).inventory()


def materialize_unified(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the unified view as a table, refresh it, and return per-column completeness."""
    unified = store_interviews(spark, folder).read()
    location = new_folder(spark, "unified")
    cataloging.materialize(unified, location)
    table = cataloging.materialize(unified, location)
    return (
        count_non_null(table.read())
        .groupBy("column_name", "ord")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_filled) AS n_filled"),
            F.expr("int(count_if(n_filled > 0)) AS n_years"),
        )
    )


def load_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Load all releases and return each observation's state, health, weight and label count."""
    waves = loading.read_as_numeric(
        store_releases(spark, folder), ["_STATE", "GENHLTH", *_WEIGHTS]
    )
    return waves.select(
        *_observation_columns(waves),
        column_or_null(waves, "_state", "float").alias("state_code"),
        column_or_null(waves, "_state_lbl", "string").alias("state_lbl"),
        column_or_null(waves, "genhlth", "float").alias("genhlth"),
        column_or_null(waves, "genhlth_lbl", "string").alias("genhlth_lbl"),
        _stored_weight(waves).alias("weight"),
        count_labels(waves).alias("n_labels"),
    )


def unify_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Load all releases and select the columns affected by schema drift from the unified view."""
    unified = cataloging.register_unified_view(store_releases(spark, folder))
    column_types = {field.name.lower(): field.dataType for field in unified.schema}

    def cast_field(field: StructField) -> Column:
        if field.name not in column_types:
            return F.lit(None).cast(field.dataType)
        if field.dataType == StringType():
            return cast_to_string(field.name, column_types[field.name])
        return F.col(field.name).try_cast(field.dataType)

    columns = (
        cast_field(field).alias(field.name)
        for field in StructType.fromDDL(_DRIFT_COLUMNS_SCHEMA)
    )
    return unified.select(*_observation_columns(unified), *columns)
