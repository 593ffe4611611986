"""Job reports: write per-release or per-file outcomes to a table and log a summary."""

import logging

from pyspark.sql import DataFrame

from wavebook.workspace import shared_folder, unique_name

logger = logging.getLogger("wavebook")


def write_report(
    outcomes: DataFrame, job_name: str, folder: str | None = None
) -> DataFrame:
    """Write one run's outcomes under ``<folder>/<job_name>/`` and return the persisted report.

    Logs a warning with row counts by non-null ``problem``, a low-cardinality column of short reasons.
    ``folder`` defaults to ``reports`` in the shared folder.
    """
    spark = outcomes.sparkSession
    path = f"{folder or shared_folder(spark) + '/reports'}/{job_name}/{unique_name()}"
    outcomes.write.parquet(path)
    report = spark.read.schema(outcomes.schema).parquet(path)
    problem_counts = (
        report.filter("problem IS NOT NULL").groupBy("problem").count().collect()
    )
    if problem_counts:
        summary = ", ".join(
            f"{count} {problem}" for problem, count in sorted(problem_counts)
        )
        logger.warning("%s: %s; see %s", job_name, summary, path)
    return report


def report_problems(files: DataFrame, key_column: str, job_name: str) -> DataFrame:
    """Write a report of ``key_column`` and ``problem`` for files with a non-null ``problem``."""
    return write_report(
        files.filter("problem IS NOT NULL").select(key_column, "problem"), job_name
    )
