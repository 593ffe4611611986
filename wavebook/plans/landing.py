"""Copy the files listed in the manifest into the raw folders."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook import storage
from wavebook.operators.years import Years
from wavebook.sources.files import (
    Content,
    content_column,
    map_files,
    mark_existing,
    compute_size_and_hash,
    open_content,
)
from wavebook.sources.manifest import list_artifacts
from wavebook.sources.raw_files import RawFiles, RawFolder, has_plain_name
from wavebook.sources.reports import write_report
from wavebook.workspace import checkpoint


def _land_file(
    content: Content, target: str, already_there: bool, force: bool
) -> list[tuple]:
    if force or not already_there:
        with open_content(content) as source:
            storage.write_file(target, source)
    with storage.open_file(target) as target_file:
        return [
            (
                "skipped" if already_there and not force else "copied",
                *compute_size_and_hash(target_file),
            )
        ]


def land_raw_files(
    releases: DataFrame,
    source: RawFiles,
    target: RawFolder,
    years: Years = None,
    skip_codebook: bool = False,
    force: bool = False,
    reports: str | None = None,
) -> DataFrame:
    """Copy listed files from ``source`` to ``target``, skipping existing files unless forced.

    Returns a report with one row per release and kind: the status ('copied', 'skipped' or
    'not_found') and the current size and SHA-256 of the target file.
    """
    artifacts = list_artifacts(releases, years, skip_codebook=skip_codebook)
    available_artifacts = source.present(artifacts.filter(has_plain_name()))
    # Checkpoint before copying so a retried task does not treat its own output as pre-existing.
    copy_plan = checkpoint(
        mark_existing(available_artifacts, target.path(), "already_there")
    )
    files = source.with_content(copy_plan)
    input_columns = [content_column(files), "target", "already_there"]
    copy_results = map_files(
        files.withColumn("target", target.path()).select(
            "release_id", "kind", *input_columns
        ),
        partial(_land_file, force=force),
        input_columns,
        "status string, n_bytes bigint, sha256 string",
    )
    outcomes = (
        artifacts.select("release_id", "kind", "survey_year", "url")
        .join(copy_results, ["release_id", "kind"], "left")
        .withColumn("problem", F.expr("if(status IS NULL, 'not_found', NULL)"))
        .fillna({"status": "not_found"})
    )
    return write_report(outcomes, "land_raw_files", reports)
