"""Store already decoded interviews as compact, labelled waves."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.functions.questionnaire import get_answer_columns
from wavebook.functions.text import quote_name
from wavebook.operators.binding import var_name_in, build_exact_lookup, resolve_formats
from wavebook.operators.labeling import Labeler
from wavebook.operators.waves import downcast_doubles, normalize_wave
from wavebook.operators.years import Years, in_years, years_in
from wavebook.session import run_concurrently
from wavebook.sources.stored_table import write_partitioned
from wavebook.sources.wave_store import WaveFolder, WaveStore
from wavebook.workspace import scratch_folder, unique_name


def plan_wave_columns(
    wave_columns: DataFrame, dictionary: DataFrame, variables: Sequence[str]
) -> dict[int, dict[str, bool]]:
    """Return each year's variables in column order, and whether each is bound to a format.

    Names not in ``variables`` are ignored, which limits the rows collected to the driver.
    """
    columns_by_upper_name = {name.upper(): name for name in variables}
    year_variables = (
        wave_columns.groupBy("survey_year", F.upper("var_name").alias("var_name"))
        .agg(F.min("column_id").alias("column_id"))
        .filter(var_name_in(variables))
    )
    plan = defaultdict(dict)
    for row in sorted(
        resolve_formats(year_variables, dictionary).collect(),
        key=lambda row: row.column_id,
    ):
        plan[row.survey_year][columns_by_upper_name[row.var_name]] = (
            row.format_name is not None
        )
    return plan


def write_waves(
    interviews: DataFrame,
    wave_columns: DataFrame,
    dictionary: DataFrame,
    store: WaveStore,
    years: Years = None,
    keep_double: Collection[str] = (),
    is_partitioned: bool = False,
) -> list[int]:
    """Overwrite the given years (all by default) in the store and return the years written.

    Each year has its own schema and needs a separate write; the writes run concurrently. The input
    is first staged by year, without a shuffle, unless it already ``is_partitioned`` by year.
    """
    spark = store.spark
    variables = get_answer_columns(interviews)
    selected_interviews, dictionary = in_years(interviews, years), in_years(
        dictionary, years
    )

    with store.writing(), scratch_folder(spark, "interviews-by-year") as scratch:
        (available_years, read_year), plan, labeler = run_concurrently(
            spark,
            [
                lambda: _split_by_year(
                    selected_interviews, is_partitioned, f"{scratch}/rows"
                ),
                lambda: plan_wave_columns(
                    in_years(wave_columns, years), dictionary, variables
                ),
                lambda: Labeler(build_exact_lookup(dictionary, variables)),
            ],
        )

        def write_year(year: int) -> WaveFolder:
            columns = ["survey_year", "record_id", *map(quote_name, plan[year])]
            year_df = read_year(year).selectExpr(*columns)
            bound_columns = [name for name, is_bound in plan[year].items() if is_bound]
            wave = normalize_wave(
                downcast_doubles(
                    labeler.label(year_df, bound_columns, year), keep_double
                )
            )
            return store.write_folder(WaveFolder(year, unique_name()), wave)

        available_years.sort(reverse=True)
        store.commit(
            run_concurrently(
                spark, (partial(write_year, year) for year in available_years)
            ),
            available_years,
        )
    return available_years


def _split_by_year(
    df: DataFrame, is_partitioned: bool, staging_path: str
) -> tuple[list[int], Callable[[int], DataFrame]]:
    """Return the years present in ``df`` and a function that reads a single year."""
    if is_partitioned:
        return years_in(df), lambda year: in_years(df, [year])

    def read_year(year: int) -> DataFrame:
        reader = df.sparkSession.read.schema(df.schema).option("basePath", staging_path)
        return reader.parquet(f"{staging_path}/survey_year={year}")

    partition_names = write_partitioned(df, staging_path, "survey_year")
    return [int(name.partition("=")[2]) for name in partition_names], read_year
