"""Parse each release's layout page and label source into JSON documents."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook import storage
from wavebook.operators.comment_programs import comment_dictionaries
from wavebook.operators.format_programs import format_dictionaries
from wavebook.operators.layouts import backfill_labels, layout_fields
from wavebook.operators.scaling import (
    estimate_partition_count,
    hint_shuffle_join,
    repartition_across_cores,
)
from wavebook.operators.years import Years, in_years, years_in
from wavebook.session import run_concurrently
from wavebook.sources import json_documents
from wavebook.sources.documents import read_programs
from wavebook.sources.files import map_files, mark_existing, write_files
from wavebook.sources.html_tables import largest_tables
from wavebook.sources.manifest import (
    COMMENT_KIND,
    DATA_KIND,
    FORMAT_KINDS,
    LAYOUT_KIND,
    list_artifacts,
)
from wavebook.sources.raw_files import RawFiles
from wavebook.sources.reports import write_report
from wavebook.sources.xport import header_variables, inspect_archives
from wavebook.workspace import checkpoint, qualify_path, unique_name

LAYOUT = "layout"
FORMAT_LABELS = "format_labels"
COMMENT_LABELS = "comment_labels"

# Limits sort size: downstream steps sort the rows of all documents read by a task.
DOCUMENTS_PER_TASK = 2000

_RELEASE_KEY = ["release_id", "survey_year"]


class MetadataFolder:
    """Release metadata documents stored at ``<root>/<survey_year>/<release_id>_<name>.json``.

    Dictionaries parsed from comments use a separate name, so they never overwrite a dictionary
    from a format program. They are read only as a fallback for releases without one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = qualify_path(spark, root)

    def path(self, name: str) -> Column:
        """Return a column expression for the path of each release's ``name`` document."""
        return F.concat(
            F.lit(self.root),
            F.expr(f"'/' || survey_year || '/' || release_id || '_{name}.json'"),
        )

    def layouts(self, releases: DataFrame) -> DataFrame:
        """Read the fields from the layout documents of the given releases."""
        documents = _fetch_documents(releases.select(*_RELEASE_KEY), self.path(LAYOUT))
        return json_documents.layout_rows(
            json_documents.parse_layout_documents(documents)
        )

    def dictionaries(self, releases: DataFrame) -> DataFrame:
        """Read the codes from each release's preferred labels document."""
        paths = map(self.path, (FORMAT_LABELS, COMMENT_LABELS))
        return _parse_code_labels(
            _fetch_documents(releases.select(*_RELEASE_KEY), *paths)
        )

    def version(self, year: int) -> str:
        """Return a version token that changes whenever any of the year's documents changes."""
        return storage.read_json(f"{self.root}/{year}/_version") or ""

    def announce_change(self, years: Iterable[int]) -> None:
        """Bump each year's version. Call this before modifying documents so no change is missed."""
        for year in years:
            storage.write_json(f"{self.root}/{year}/_version", unique_name())

    def withdraw(self, releases: DataFrame, name: str) -> None:
        """Soft-delete each release's ``name`` document by renaming it."""
        flagged_releases = mark_existing(
            repartition_across_cores(releases.select(*_RELEASE_KEY)),
            self.path(name),
            "found",
        )
        affected_releases = checkpoint(flagged_releases.filter("found"))
        suffix = f".withdrawn-{unique_name()}"

        def rename(path: str) -> list[tuple]:
            if storage.exists(path):
                filesystem, fs_path = storage.resolve_filesystem(path)
                filesystem.move(fs_path, fs_path + suffix)
            return [(True,)]

        self.announce_change(years_in(affected_releases))
        paths = affected_releases.select(self.path(name).alias("path"))
        map_files(paths, rename, ["path"], "withdrawn boolean").count()


def _fetch_documents(releases: DataFrame, *paths: Column) -> DataFrame:
    repartitioned = releases.repartition(
        estimate_partition_count(releases, DOCUMENTS_PER_TASK)
    )
    return json_documents.fetch_documents(repartitioned, *paths)


def _parse_code_labels(documents: DataFrame) -> DataFrame:
    return json_documents.label_rows(json_documents.parse_label_documents(documents))


def parse_layouts(
    releases: DataFrame,
    raw: RawFiles,
    folder: MetadataFolder,
    years: Years = None,
    force: bool = False,
    reports: str | None = None,
) -> DataFrame:
    """Write the validated fields of each release's layout page and return the report."""
    releases = in_years(releases, years)
    artifacts = _flag_existing_documents(_find_layout_pages(releases, raw), folder)
    outcomes = _layout_job().run(releases, artifacts, raw, folder, force)
    return write_report(outcomes, "parse_layouts", reports)


def parse_format_labels(
    releases: DataFrame,
    raw: RawFiles,
    folder: MetadataFolder,
    years: Years = None,
    force: bool = False,
    reports: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each release's zipped or plain format program as a dictionary and return the report."""
    releases = in_years(releases, years)
    artifacts = _flag_existing_documents(raw.label_sources(releases), folder)
    outcomes = _format_job(strict).run(releases, artifacts, raw, folder, force)
    return write_report(outcomes, "parse_format_labels", reports)


def parse_comment_labels(
    releases: DataFrame,
    raw: RawFiles,
    folder: MetadataFolder,
    years: Years = None,
    force: bool = False,
    reports: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write dictionaries from comments where no format program exists and return the report."""
    releases = in_years(releases, years)
    artifacts = _flag_existing_documents(raw.label_sources(releases), folder)
    outcomes = _comment_job(strict).run(releases, artifacts, raw, folder, force)
    return write_report(outcomes, "parse_comment_labels", reports)


def write_missing_documents(
    releases: DataFrame, raw: RawFiles, folder: MetadataFolder, strict: bool = False
) -> dict[str, DataFrame]:
    """Run the three parsing jobs concurrently, checking each file's existence only once.

    Returns the outcomes keyed by job name, so the caller can report them while other work runs.
    """
    source_files = _find_layout_pages(releases, raw).unionByName(
        raw.label_sources(releases)
    )
    artifacts = _flag_existing_documents(source_files, folder)
    jobs = {
        "parse_layouts": _layout_job(),
        "parse_format_labels": _format_job(strict),
        "parse_comment_labels": _comment_job(strict),
    }
    runs = (
        partial(job.run, releases, artifacts, raw, folder, force=False)
        for job in jobs.values()
    )
    return dict(zip(jobs, run_concurrently(releases.sparkSession, runs)))


def _find_layout_pages(releases: DataFrame, raw: RawFiles) -> DataFrame:
    return raw.present(list_artifacts(releases, kinds=[LAYOUT_KIND]))


def _flag_existing_documents(
    source_files: DataFrame, folder: MetadataFolder
) -> DataFrame:
    """Add ``has_document`` to each source file and checkpoint the result before any writes."""
    path = (
        F.when(F.col("kind") == LAYOUT_KIND, folder.path(LAYOUT))
        .when(F.col("kind") == COMMENT_KIND, folder.path(COMMENT_LABELS))
        .otherwise(folder.path(FORMAT_LABELS))
    )
    return checkpoint(
        mark_existing(repartition_across_cores(source_files), path, "has_document")
    )


@dataclass(frozen=True)
class _DocumentJob:
    """Shared logic for the three parsing jobs: skip, read, render, write and report per release.

    A job reads files of its ``kinds`` and skips releases that have a source in ``better_kinds``.
    """

    name: str
    kinds: Sequence[str]
    read: Callable[[DataFrame], DataFrame]
    render: Callable[[DataFrame], DataFrame]
    empty_document: str
    better_kinds: Sequence[str] = ()

    def run(
        self,
        releases: DataFrame,
        artifacts: DataFrame,
        raw: RawFiles,
        folder: MetadataFolder,
        force: bool,
    ) -> DataFrame:
        """Write documents for this job's files in ``artifacts``; return each release's status."""
        preferred_sources = artifacts.filter(
            F.col("kind").isin(list(self.better_kinds))
        )
        expected_artifacts = list_artifacts(releases, kinds=self.kinds)
        expected_artifacts = expected_artifacts.join(
            preferred_sources, "release_id", "left_anti"
        )
        artifacts = artifacts.filter(F.col("kind").isin(list(self.kinds)))
        pending = artifacts if force else artifacts.filter("NOT has_document")
        sources = checkpoint(self.read(raw.with_content(pending)))

        # No document is written for an unreadable source, so the next run retries it.
        readable = sources.filter("problem IS NULL")
        if force:
            folder.withdraw(
                releases.join(readable, "release_id", "left_anti"), self.name
            )
        if changed_years := years_in(readable):
            folder.announce_change(changed_years)
            rendered = hint_shuffle_join(self.render(readable))
            documents = readable.select(*_RELEASE_KEY).join(
                rendered, _RELEASE_KEY, "left"
            )
            content = F.coalesce("json_text", F.lit(self.empty_document))
            write_files(documents, folder.path(self.name), content)

        attempts = sources.selectExpr("release_id", "problem", "true AS attempted")
        return (
            expected_artifacts.select(*_RELEASE_KEY)
            .distinct()
            .join(artifacts.select("release_id", "kind"), "release_id", "left")
            .join(attempts, "release_id", "left")
            .selectExpr(
                *_RELEASE_KEY,
                "kind",
                """CASE WHEN kind IS NULL THEN 'absent' WHEN attempted IS NULL THEN 'skipped'
                        WHEN problem IS NULL THEN 'written' ELSE 'unreadable' END AS status""",
                "if(kind IS NULL, 'absent', problem) AS problem",
            )
        )


def _layout_job() -> _DocumentJob:
    def render(tables: DataFrame) -> DataFrame:
        fields = layout_fields(tables.select(*_RELEASE_KEY, "grid"))
        return json_documents.render_layout_documents(fields, _RELEASE_KEY)

    return _DocumentJob(
        LAYOUT, [LAYOUT_KIND], largest_tables, render, json_documents.EMPTY_LAYOUT
    )


def _format_job(strict: bool) -> _DocumentJob:
    return _labels_job(
        FORMAT_LABELS, FORMAT_KINDS, partial(format_dictionaries, strict=strict)
    )


def _comment_job(strict: bool) -> _DocumentJob:
    extract = partial(comment_dictionaries, strict=strict)
    return _labels_job(COMMENT_LABELS, [COMMENT_KIND], extract, FORMAT_KINDS)


def _labels_job(
    name: str,
    kinds: Sequence[str],
    extract: Callable[..., DataFrame],
    better_kinds: Sequence[str] = (),
) -> _DocumentJob:
    def render(programs: DataFrame) -> DataFrame:
        dictionaries = extract(programs.select(*_RELEASE_KEY, "doc_text"), _RELEASE_KEY)
        return json_documents.render_label_documents(dictionaries, _RELEASE_KEY)

    return _DocumentJob(
        name, kinds, read_programs, render, json_documents.EMPTY_LABELS, better_kinds
    )


def backfill_layout_labels(
    releases: DataFrame,
    raw: RawFiles,
    folder: MetadataFolder,
    years: Years = None,
    ledger: DataFrame | None = None,
    layouts: DataFrame | None = None,
) -> DataFrame:
    """Backfill missing labels in layout documents from the headers of the releases' data files.

    Headers come from the wave store's ``ledger`` when available. For other releases with missing
    labels, the archive is read in full, because a corrupt archive must not supply labels. Only
    changed documents are rewritten. If the documents have already been read, pass their fields as
    ``layouts``. Returns all fields with their ``label_origin``.
    """
    releases = in_years(releases, years)
    if layouts is None:
        layouts = checkpoint(folder.layouts(releases))
    releases_to_scan = releases.join(
        layouts.filter("var_label IS NULL"), "release_id", "left_semi"
    )
    if ledger is not None:
        releases_to_scan = releases_to_scan.join(ledger, "release_id", "left_anti")
    headers = inspect_archives(raw.of_kind(releases_to_scan, DATA_KIND)).select(
        "release_id", "variables"
    )
    if ledger is not None:
        ledger_headers = in_years(ledger, years).select(
            "release_id", F.concat("replaced", "variables")
        )
        headers = headers.union(ledger_headers)
    backfilled_layouts = checkpoint(backfill_labels(layouts, header_variables(headers)))

    updated_fields = backfilled_layouts.filter("label_origin = 'header'")
    if changed_years := years_in(updated_fields):
        folder.announce_change(changed_years)
        fields = backfilled_layouts.join(updated_fields, "release_id", "left_semi")
        documents = json_documents.render_layout_documents(fields, _RELEASE_KEY)
        write_files(documents, folder.path(LAYOUT), F.col("json_text"))
    return backfilled_layouts
