"""Load status reporting: available years, pending releases and row count reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.operators.scaling import running_totals


def available_years(releases: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return manifest years that have a finished output, with listed and stored release counts."""
    manifest_counts = releases.groupBy("survey_year").agg(
        F.expr("count(*) AS n_listed")
    )
    finished_by_year = outputs.filter("finished").groupBy("survey_year")
    stored_counts = finished_by_year.agg(
        F.expr("count(DISTINCT release_id) AS n_stored")
    )
    return manifest_counts.join(stored_counts, "survey_year")


def rank_by_recency(years: DataFrame) -> DataFrame:
    """Add a ``recency`` rank, starting at 1 for the latest year.

    Expects one row per 16-bit year, which bounds the size of the collected array.
    """
    other_cols = [name for name in years.columns if name != "survey_year"]
    newest_first = F.sort_array(
        F.collect_list(F.struct("survey_year", *other_cols)), asc=False
    )
    return years.select(F.posexplode(newest_first).alias("pos", "year")).selectExpr(
        "year.survey_year",
        "pos + 1 AS recency",
        *(f"year.{name}" for name in other_cols),
    )


def _with_attempts(input_releases: DataFrame, outputs: DataFrame) -> DataFrame:
    attempts = outputs.groupBy("release_id").agg(
        F.expr("count(*) AS n_attempts"), F.expr("any(finished) AS done")
    )
    return input_releases.join(attempts, "release_id", "left").fillna(
        {"n_attempts": 0, "done": False}
    )


def pending_years(input_releases: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return years with input releases that lack a finished output (``n_pending`` of ``n_inputs``)."""
    return (
        _with_attempts(input_releases, outputs)
        .groupBy("survey_year")
        .agg(F.expr("count_if(NOT done) AS n_pending"), F.expr("count(*) AS n_inputs"))
        .filter("n_pending > 0")
    )


def build_load_queues(input_releases: DataFrame, outputs: DataFrame) -> DataFrame:
    """Build the release queues for incremental and ``forced`` loads, newest year first."""
    queued = _with_attempts(input_releases, outputs).selectExpr(
        "explode(if(done, array(true), array(false, true))) AS forced",
        "release_id",
        "survey_year",
        "n_attempts",
    )
    ranked = running_totals(
        queued, ["forced"], [F.desc("survey_year"), "release_id"], releases=F.lit(1)
    )
    return ranked.selectExpr(
        "forced",
        "release_id",
        "survey_year",
        "running_releases AS queue_pos",
        "n_attempts",
    )


def reconcile_row_counts(releases: DataFrame, loaded_counts: DataFrame) -> DataFrame:
    """Compare each release's expected record count with its ``n_rows`` in ``loaded_counts``."""
    counts = releases.join(
        loaded_counts.select("release_id", "n_rows"), "release_id", "left"
    )
    return counts.selectExpr(
        "release_id",
        "survey_year",
        "expected_records AS expected",
        "n_rows AS actual",
        """CASE WHEN n_rows IS NULL THEN 'not_loaded'
                WHEN expected_records IS NULL THEN 'no_expectation'
                WHEN n_rows = expected_records THEN 'ok' ELSE 'mismatch' END AS status""",
    )
