"""Filter rows by survey year."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A survey year filter; None selects all years.
Years = Collection[int] | None


def in_years(df: DataFrame, years: Years) -> DataFrame:
    """Filter rows to the given years, or return all rows if ``years`` is None."""
    return df if years is None else df.filter(F.col("survey_year").isin(list(years)))


def years_in(df: DataFrame) -> list[int]:
    """Collect the distinct survey years. Years are 16-bit integers, so the result is bounded."""
    return [year for (year,) in df.select("survey_year").distinct().collect()]
