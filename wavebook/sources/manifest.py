"""Read the manifest, which lists the releases and the files each one publishes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.operators.keyed import first_per_key
from wavebook.operators.years import Years, in_years
from wavebook.sources.tables import SCHEMAS

DATA_KIND = "xpt_zip"
LAYOUT_KIND = "layout_html"
CODEBOOK_KIND = "codebook_zip"
COMMENT_KIND = "sasout_sas"
FORMAT_KINDS = ("format_zip", "format_sas")

# Value label sources, in priority order.
LABEL_KINDS = (*FORMAT_KINDS, COMMENT_KIND)
ALL_KINDS = (DATA_KIND, *LABEL_KINDS, LAYOUT_KIND, CODEBOOK_KIND)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the releases from a Parquet table, or from a JSON document with one release per year.

    The document is ``{"base_url": ..., "years": {"2024": {<kind>: <path>, "records": ...}}}``, and
    the year is also used as the ``release_id``.
    """
    if not path.endswith(".json"):
        return spark.read.schema(SCHEMAS["releases"]).parquet(path)
    fields = ", ".join(f"{kind}: string" for kind in ALL_KINDS)
    schema = f"base_url string, years map<string, struct<{fields}, records: bigint, notes: string>>"
    return (
        spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
        .selectExpr("base_url", "explode(years) AS (year, entry)")
        .selectExpr(
            "bigint(year) AS release_id",
            "smallint(year) AS survey_year",
            "base_url",
            *(f"entry.{kind}" for kind in ALL_KINDS),
            "entry.records AS expected_records",
            "entry.notes",
        )
    )


def list_artifacts(
    releases: DataFrame,
    years: Years = None,
    kinds: Sequence[str] = ALL_KINDS,
    skip_codebook: bool = False,
) -> DataFrame:
    """Return one row per release file, with its URL and its path relative to the raw folder."""
    selected_kinds = [
        kind for kind in kinds if not (skip_codebook and kind == CODEBOOK_KIND)
    ]
    file_name_expr = "substring_index(path, '/', -1)"
    return (
        in_years(releases, years)
        .unpivot(
            ["release_id", "survey_year", "base_url"], selected_kinds, "kind", "path"
        )
        .filter("path != ''")
        .selectExpr(
            "release_id",
            "kind",
            "survey_year",
            "base_url || path AS url",
            f"{file_name_expr} AS file_name",
            f"concat_ws('/', survey_year, release_id, {file_name_expr}) AS local_path",
        )
    )


def best_label_source(available: DataFrame) -> DataFrame:
    """Return the highest-priority available label artifact for each release."""
    rank = F.array_position(F.lit(list(LABEL_KINDS)), F.col("kind"))
    return first_per_key(available.filter(rank > 0), ["release_id"], [rank])
