"""Build labelled yearly Parquet data, views and a catalog from a manifest and raw files."""

from collections.abc import Collection, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.operators.catalog import (
    complete_variable_labels,
    value_labels,
    variable_labels,
)
from wavebook.operators.years import Years, in_years, years_in
from wavebook.plans import metadata
from wavebook.plans.cataloging import Catalog
from wavebook.plans.loading import load_waves
from wavebook.session import local_frame, run_concurrently
from wavebook.sources.raw_files import RawFiles
from wavebook.sources.release_waves import ORIGIN_COLUMNS
from wavebook.sources.reports import write_report
from wavebook.sources.staging import Move
from wavebook.sources.wave_store import WaveStore
from wavebook.sources.xport import header_variables
from wavebook.workspace import checkpoint, qualify_path, unique_name


class Dataset:
    """The build outputs under ``location``: metadata, waves, catalog and reports."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.metadata = metadata.MetadataFolder(spark, f"{location}/metadata")
        self.waves = WaveStore(spark, f"{location}/waves")
        self.catalog = Catalog(spark, f"{location}/catalog")
        self.reports = qualify_path(spark, f"{location}/reports")

    def build(
        self,
        releases: DataFrame,
        raw_files: RawFiles,
        years: Years = None,
        force: bool = False,
        keep_double: Collection[str] = (),
        strict: bool = False,
        describe_all: bool = False,
        ranges: bool = False,
    ) -> dict[str, DataFrame]:
        """Run every stage for the given years (default: all), then catalog the years that changed.

        Completed work is skipped unless ``force`` is set. A forced year's data and documents are
        replaced in one commit; a stored year with no readable archives is left unchanged.
        A missing or unreadable file does not block other releases. With ``describe_all``,
        stored variables missing from the layout pages are described from their XPORT headers.
        With ``strict``, dictionaries generated by this run preserve ranges and apostrophes.
        With ``ranges``, wide ranges and OTHER also label the data. Returns each stage's report.
        """
        options = (years, force, keep_double, strict, describe_all, ranges)
        with self.waves.writing():
            return self._build(releases, raw_files, *options)

    def _build(
        self,
        releases: DataFrame,
        raw_files: RawFiles,
        years: Years,
        force: bool,
        keep_double: Collection[str],
        strict: bool,
        describe_all: bool,
        ranges: bool,
    ) -> dict[str, DataFrame]:
        manifest_years = set(years_in(releases))
        initial_folders = set(self.waves.folders())
        target_years = manifest_years if years is None else manifest_years & set(years)
        metadata_folder = self.metadata
        get_document_moves = None
        if force:
            metadata_folder = metadata.MetadataFolder(
                self.spark, self.waves.staging.path(unique_name())
            )
            new_years = target_years - {folder.year for folder in initial_folders}
            get_document_moves = partial(
                self._document_moves, metadata_folder, new_years
            )
        selected_releases = in_years(releases, years)
        stage_results = metadata.write_missing_documents(
            selected_releases, raw_files, metadata_folder, strict
        )
        if years is not None:
            stage_results["unknown_years"] = self._unknown_years(releases, years)

        # Parse documents once when both the load and the catalog need them.
        parsed_years = (
            target_years if force else self._changed_years(manifest_years, describe_all)
        )
        fields, codes = self._read_documents(
            metadata_folder, in_years(releases, parsed_years)
        )
        dictionaries = codes
        if unparsed_years := target_years - parsed_years:
            pending_releases = self._pending(in_years(releases, unparsed_years))
            dictionaries = codes.unionByName(
                self.metadata.dictionaries(pending_releases)
            )

        # The load leaves cores idle between steps, so run independent jobs concurrently with it.
        options = (years, force, self.reports, keep_double, get_document_moves, ranges)
        jobs = {
            stage: partial(write_report, stage_results[stage], stage, self.reports)
            for stage in stage_results
        }
        jobs["load_waves"] = partial(
            load_waves, releases, raw_files, dictionaries, self.waves, *options
        )
        checkpoint_labels = partial(checkpoint, value_labels(codes, ["release_id"]))
        value_labels_df, *reports = run_concurrently(
            self.spark, [checkpoint_labels, *jobs.values()]
        )
        if force:
            parsed_years = parsed_years - {
                folder.year
                for folder in initial_folders.intersection(self.waves.folders())
            }

        changed_years = self._changed_years(manifest_years, describe_all)
        if changed_years or self.catalog.years() != self.waves.years(manifest_years):
            fields, value_labels_df = (
                in_years(df, changed_years & parsed_years)
                for df in (fields, value_labels_df)
            )
            if unparsed_years := changed_years - parsed_years:
                extra_fields, codes = self._read_documents(
                    self.metadata, in_years(releases, unparsed_years)
                )
                fields = fields.unionByName(extra_fields)
                value_labels_df = value_labels_df.unionByName(
                    value_labels(codes, ["release_id"])
                )
            layouts = self._fill_layouts(releases, raw_files, changed_years, fields)
            self._catalog(
                releases, layouts, value_labels_df, changed_years, describe_all
            )
        elif self.catalog.years():
            self.catalog.register_views()
        return dict(zip(jobs, reports))

    def _read_documents(
        self, metadata_folder: metadata.MetadataFolder, releases: DataFrame
    ) -> list[DataFrame]:
        """Eagerly read and checkpoint the releases' layouts and dictionaries, concurrently."""
        document_dfs = (
            metadata_folder.layouts(releases),
            metadata_folder.dictionaries(releases),
        )
        return run_concurrently(
            self.spark, [partial(checkpoint, df) for df in document_dfs]
        )

    def _document_moves(
        self,
        staged_metadata: metadata.MetadataFolder,
        new_years: set[int],
        loaded_years: Collection[int],
    ) -> Iterator[Move]:
        """Yield the moves that publish staged documents for reloaded years or those without data."""
        for year in new_years.union(loaded_years):
            target_path = f"{self.metadata.root}/{year}"
            yield self.waves.staging.retirement(target_path)
            yield f"{staged_metadata.root}/{year}", target_path

    def _pending(self, releases: DataFrame) -> DataFrame:
        return releases.join(self.waves.releases(), "release_id", "left_anti")

    def _fill_layouts(
        self,
        releases: DataFrame,
        raw_files: RawFiles,
        years: Years,
        fields: DataFrame | None = None,
    ) -> DataFrame:
        ledger = self.waves.ledger()
        return metadata.backfill_layout_labels(
            releases, raw_files, self.metadata, years, ledger, fields
        )

    def _version(self, year: int, describe_all: bool) -> str:
        """Return a version string covering every input to a year's catalog entries."""
        batches = (folder.batch for folder in self.waves.folders([year]))
        return " ".join(
            [self.metadata.version(year), *batches, f"describe_all={describe_all}"]
        )

    def _changed_years(self, years: Collection[int], describe_all: bool) -> set[int]:
        catalog_versions = self.catalog.versions()
        return {
            year
            for year in years
            if catalog_versions.get(year) != self._version(year, describe_all)
        }

    def _catalog(
        self,
        releases: DataFrame,
        layouts: DataFrame,
        value_labels_df: DataFrame,
        changed_years: Collection[int],
        describe_all: bool,
    ) -> list[int]:
        """Overwrite the changed years' labels, keeping the highest release ID for each key."""
        variable_labels_df = variable_labels(layouts, ["release_id", "ord"])
        if describe_all:
            ledger_entries = in_years(self.waves.ledger(), changed_years).selectExpr(
                "release_id", "survey_year", "concat(replaced, variables) AS variables"
            )
            variable_labels_df = complete_variable_labels(
                variable_labels_df, header_variables(ledger_entries)
            )
        versions = self.catalog.versions()
        versions |= {year: self._version(year, describe_all) for year in changed_years}
        return self.catalog.build(
            self.waves,
            releases,
            variable_labels_df,
            value_labels_df,
            True,
            changed_years,
            versions,
        )

    def _unknown_years(self, releases: DataFrame, years: Collection[int]) -> DataFrame:
        requested_df = local_frame(
            self.spark, [(year,) for year in years], "survey_year bigint"
        )
        unknown_df = requested_df.subtract(releases.select("survey_year"))
        return unknown_df.withColumn("problem", F.lit("year_not_in_manifest"))

    def load(
        self,
        releases: DataFrame,
        raw_files: RawFiles,
        years: Years = None,
        force: bool = False,
        keep_double: Collection[str] = (),
        ranges: bool = False,
    ) -> DataFrame:
        """Load data using the stored dictionaries and backfill layout labels from its headers."""
        pending_releases = in_years(
            releases if force else self._pending(releases), years
        )
        options = (years, force, self.reports, keep_double)
        dictionaries = self.metadata.dictionaries(pending_releases)
        report = load_waves(
            releases, raw_files, dictionaries, self.waves, *options, ranges=ranges
        )
        self._fill_layouts(releases, raw_files, years)
        return report

    def refresh_catalog(
        self, releases: DataFrame, force: bool = False, describe_all: bool = False
    ) -> list[int]:
        """Rebuild the catalog for the stored years that changed, or for all with ``force``."""
        manifest_years = years_in(releases)
        changed_years = (
            manifest_years
            if force
            else self._changed_years(manifest_years, describe_all)
        )
        selected_releases = in_years(releases, changed_years)
        value_labels_df = value_labels(
            self.metadata.dictionaries(selected_releases), ["release_id"]
        )
        return self._catalog(
            releases,
            self.metadata.layouts(selected_releases),
            value_labels_df,
            changed_years,
            describe_all,
        )

    def summary(self, releases: DataFrame) -> DataFrame:
        """Count releases, actual and expected rows, variables and labels per non-empty year."""
        release_stats = (
            self.waves.releases()
            .join(
                releases.select("release_id", "expected_records"), "release_id", "left"
            )
            .groupBy("survey_year")
            .agg(
                F.expr("count(*) AS n_releases"),
                F.expr("sum(expected_records) AS announced"),
            )
        )
        year_stats = (
            self.catalog.summary()
            .filter("n_rows > 0")
            .join(release_stats, "survey_year")
        )
        return year_stats.selectExpr(
            "survey_year",
            "n_releases",
            "n_rows",
            "nvl(announced, 0) AS expected_rows",
            f"bigint(n_columns - n_label_columns - {len(ORIGIN_COLUMNS)}) AS n_variables",
            "n_variable_labels",
            "n_value_labels",
        )
