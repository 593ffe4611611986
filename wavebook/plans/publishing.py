"""Publish a dataset as one self-contained Parquet folder per year."""

import posixpath
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from wavebook import storage
from wavebook.operators.scaling import repartition_across_cores
from wavebook.operators.years import Years, years_in
from wavebook.plans.dataset import Dataset
from wavebook.plans.landing import land_raw_files
from wavebook.session import local_frame, run_concurrently
from wavebook.sources.files import copy_files
from wavebook.sources.raw_files import RawFiles, RawFolder
from wavebook.sources.staging import Staging
from wavebook.sources.wave_store import PARQUET_OPTIONS, WaveStore
from wavebook.workspace import qualify_path, unique_name

# Hidden lineage file in each published year that lists its source batches in the wave store.
_ORIGIN_FILE = ".origin.json"


def land_build_and_publish(
    releases: DataFrame,
    source: RawFiles | None,
    raw: RawFolder,
    dataset: Dataset,
    target: str,
    years: Years = None,
    force: bool = False,
    skip_codebook: bool = False,
    keep_double: Collection[str] = (),
    strict: bool = False,
    describe_all: bool = False,
    ranges: bool = False,
) -> dict[str, DataFrame]:
    """Land and build the given years (all by default), then publish to ``target``.

    Without a ``source``, landing is skipped and the existing files in ``raw`` are used. The
    last four options are passed to ``Dataset.build``. Returns the reports keyed by stage.
    """
    reports = {}
    if source is not None:
        landing_options = (years, skip_codebook, force, dataset.reports)
        reports["land_raw_files"] = land_raw_files(
            releases, source, raw, *landing_options
        )
    reports |= dataset.build(
        releases, raw, years, force, keep_double, strict, describe_all, ranges
    )
    publish_waves(dataset.waves, target)
    return reports


def publish_waves(store: WaveStore, target: str) -> list[int]:
    """Sync each loaded year to ``<target>/<year>/`` and return the years that changed.

    All files for a year share one schema. Files that already match it are copied without being
    decoded. Years with no rows get no folder, and folders not written by this function are never
    modified.
    """
    target = qualify_path(store.spark, target)
    staging = Staging(store.spark, target)
    with staging.writing():
        return _publish_changes(store, target, staging)


def _publish_changes(store: WaveStore, target: str, staging: Staging) -> list[int]:
    spark = store.spark
    stored_folders = store.folders()
    staging_prefix = staging.path(unique_name())
    non_empty_years = years_in(store.ledger(stored_folders).filter("n_rows > 0"))
    changed_years = []
    copies = []
    rewrite_jobs = []
    moves = []
    for year, schema in store.columns_of(stored_folders).items():
        folders = [
            folder
            for folder in stored_folders
            if folder.year == year and year in non_empty_years
        ]
        batches = [folder.batch for folder in folders]
        published_path = f"{target}/{year}"
        published_batches = storage.read_json(f"{published_path}/{_ORIGIN_FILE}")
        if batches == (published_batches or []):
            continue
        if published_batches is None and storage.exists(published_path):
            raise FileExistsError(
                f"{published_path} was not published from a wave store"
            )
        staging_path = f"{staging_prefix}-{year}"
        changed_years.append(year)
        moves += [staging.retirement(published_path), (staging_path, published_path)]
        if folders:
            storage.write_json(f"{staging_path}/{_ORIGIN_FILE}", batches)
        if all(
            folder_schema.names == schema.names
            for folder_schema in store.schemas(folders)
        ):
            files = (file for folder in folders for file in store.files(folder))
            copies += [
                (file, f"{staging_path}/{posixpath.basename(file)}") for file in files
            ]
        else:
            writer = (
                store.read_year(year, folders)
                .write.mode("append")
                .options(**PARQUET_OPTIONS)
            )
            rewrite_jobs.append(partial(writer.parquet, staging_path))

    copy_plan = repartition_across_cores(
        local_frame(spark, copies, "source string, target string")
    )
    run_concurrently(spark, [partial(copy_files, copy_plan), *rewrite_jobs])
    staging.apply(moves)
    return changed_years
