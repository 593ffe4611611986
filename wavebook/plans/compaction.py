"""Compact the small files left by incremental loads without changing the data."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.operators.waves import conform_to_schema
from wavebook.operators.years import Years
from wavebook.session import run_concurrently
from wavebook.sources.wave_store import WaveFolder, WaveStore
from wavebook.workspace import unique_name

TARGET_ROWS_PER_FILE = 1_000_000

# A compacted folder is sealed at this many files and not compacted again. This bounds the data
# rewritten by a later compaction or by replacing a single release.
FILES_PER_FOLDER = 32


class FolderSize(NamedTuple):
    """File and row counts for a stored folder."""

    folder: WaveFolder
    n_files: int
    n_rows: int


class MergePlan(NamedTuple):
    """Source folders from one year to merge into a single folder of at most ``n_files`` files."""

    sources: list[WaveFolder]
    n_files: int


def compact_store(
    store: WaveStore,
    years: Years = None,
    rows_per_file: int = TARGET_ROWS_PER_FILE,
    min_folders: int = 1,
) -> list[int]:
    """Compact the given years (default: all) to one file per ``rows_per_file`` rows, rounded up.

    Returns the years that changed. A year is skipped if it already meets the target or has fewer
    than ``min_folders`` folders with small files. Only the store is read, and no rows are shuffled.
    Ledger entries are carried over, so releases stay complete and can be replaced individually.

    The compacted files are published in one commit. Superseded files are retained for in-flight
    scans and other Parquet readers until ``WaveStore.clear_superseded`` is called.
    """
    if rows_per_file < 1:
        raise ValueError("Expected a positive number of rows per file")
    with store.writing():
        batch_prefix, plans = unique_name(), {}
        for year, sizes in groupby(
            _get_folder_sizes(store, years), lambda size: size.folder.year
        ):
            year_plans = plan_merges(list(sizes), rows_per_file, min_folders)
            plans |= {
                WaveFolder(year, f"{batch_prefix}-{i}"): plan
                for i, plan in enumerate(year_plans)
            }
        if not plans:
            return []

        sources_by_batch = defaultdict(list)
        for target, plan in plans.items():
            sources_by_batch[target.batch] += plan.sources
        jobs = [partial(_merge_folders, store, *task) for task in plans.items()]
        for batch, sources in sources_by_batch.items():
            jobs.append(partial(store.write_ledger, batch, store.ledger(sources)))
        run_concurrently(store.spark, jobs)

        superseded = [source for plan in plans.values() for source in plan.sources]
        store.commit_same_rows(list(plans), superseded)
        return list(dict.fromkeys(target.year for target in plans))


def plan_merges(
    sizes: Sequence[FolderSize], rows_per_file: int, min_folders: int = 1
) -> list[MergePlan]:
    """Plan one year's compaction, skipping folders whose average file meets the target size."""

    def count_rows(group: Sequence[FolderSize]) -> int:
        return sum(size.n_rows for size in group)

    def count_files(group: Sequence[FolderSize]) -> int:
        return sum(size.n_files for size in group)

    def count_required_files(group: Sequence[FolderSize]) -> int:
        return max(-(-count_rows(group) // rows_per_file), 1)

    candidates = [size for size in sizes if size.n_files * rows_per_file > size.n_rows]
    if (
        count_files(sizes) <= count_required_files(sizes)
        or len(candidates) < min_folders
    ):
        return []
    if not count_rows(candidates):
        # Empty folders still have columns and releases, so merge them with a non-empty folder.
        merge_target = min(sizes, key=lambda size: (not size.n_rows, size.n_rows))
        candidates = [size for size in sizes if size is merge_target or not size.n_rows]

    groups, remaining_capacity = [[]], FILES_PER_FOLDER * rows_per_file
    for size in candidates:
        if remaining_capacity <= 0 and size.n_rows:
            groups, remaining_capacity = [*groups, []], FILES_PER_FOLDER * rows_per_file
        groups[-1].append(size)
        remaining_capacity -= size.n_rows
    # Only the last group may end with an undersized file.
    file_limits = [count_rows(group) // rows_per_file for group in groups[:-1]] + [
        count_required_files(groups[-1])
    ]
    return [
        MergePlan([size.folder for size in group], max_files)
        for group, max_files in zip(groups, file_limits)
        if count_files(group) > max_files
    ]


def _get_folder_sizes(store: WaveStore, years: Years) -> list[FolderSize]:
    folders = store.folders(years)
    files_by_folder = store.file_sizes(folders).groupBy("survey_year", "write_batch")
    totals = {
        row[:2]: row[2:]
        for row in files_by_folder.agg(F.count("*"), F.sum("n_rows")).collect()
    }
    return [FolderSize(folder, *totals[folder]) for folder in folders]


def _merge_folders(store: WaveStore, target: WaveFolder, merge: MergePlan) -> None:
    schema = store.columns_of(merge.sources)[target.year]
    merged_df = reduce(
        DataFrame.union,
        (conform_to_schema(scan, schema) for scan in store.scans(merge.sources)),
    )
    store.write_folder(target, merged_df.coalesce(merge.n_files))
