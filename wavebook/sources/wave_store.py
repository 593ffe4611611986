"""Store labelled observations as Parquet partitioned by year, with a separate schema per year.

Files are stored in ``<root>/YEAR=<year>/write_batch=<name>/``. These folders are always complete
and never overlap in their observations, so any Parquet reader can open a year's path or a glob.
Columns shared by the folders of a year have the same type. The ledger in ``<root>/_ledgers/``
records which releases each folder contains.

This library's readers use a versioned snapshot of the current folders instead of a directory
listing. They never write, and see each commit atomically. Use ``WaveStore.pinned`` for consistency
across multiple reads. Writers are serialized by a lease.
"""

import copy
import posixpath
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, ShortType, StringType, StructField, StructType

from wavebook import storage
from wavebook.functions.codes import LABEL_SUFFIX, label_name
from wavebook.functions.constants import literal_column
from wavebook.operators.scaling import repartition_across_cores
from wavebook.operators.waves import (
    YEAR,
    disambiguate_column_name,
    merge_schemas,
    union_by_name,
)
from wavebook.operators.years import Years
from wavebook.session import empty_frame, local_frame
from wavebook.sources import footers, snapshots
from wavebook.sources.files import copy_files
from wavebook.sources.staging import Move, Staging
from wavebook.sources.xport import VARIABLES_TYPE
from wavebook.workspace import qualify_path, unique_name

ROW_GROUP_ROWS = 50_000
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 3,
    "parquet.column.statistics.enabled": True,
    "parquet.block.row.count.limit": ROW_GROUP_ROWS,
}

# Metadata recorded per release: its header, the variables replaced by a later one with the same
# name, and the names of the variables bound to a format.
LEDGER_COLUMNS = {
    "release_id": "bigint",
    "survey_year": "smallint",
    "label_kind": "string",
    "n_rows": "bigint",
    "variables": VARIABLES_TYPE,
    "replaced": VARIABLES_TYPE,
    "bound": "array<string>",
}

_MAX_NULL_PADDING = 200
_BATCH_COLUMN = "write_batch"
_KEEP_ORIGINALS_KEY = "keep_originals"


class WaveFolder(NamedTuple):
    """The partition folder for one year and write batch. All its rows share a schema."""

    year: int
    batch: str


class _Snapshot(NamedTuple):
    """Folders to read (``current``) and under the root (``shown``); differ after compaction."""

    current: list[WaveFolder]
    shown: list[WaveFolder]


class WaveStore:
    """Year-partitioned Parquet store at ``root``, with a ledger of the loaded releases.

    Each folder is first staged under ``<root>.work``. With ``keep_originals``, it stays there for
    reads and a replica is published to the root, so later commits cannot remove files from a
    running scan. This is the default on mounted disks, where replicas are hard links. Other storage
    requires copies, so folders are renamed by default, and a scan must be reopened if its folder is
    replaced. The setting is persisted in the store.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_originals: bool | None = None
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.staging = Staging(spark, self.root)
        if keep_originals is None:
            keep_originals = snapshots.latest(self.root).get(
                _KEEP_ORIGINALS_KEY, storage.is_mounted(self.root)
            )
        self._keeps = keep_originals
        self._originals = f"{self.staging.root}/written"
        self._schemas: dict[WaveFolder, StructType] = {}
        self._pin: _Snapshot | None = None

    def pinned(self) -> Self:
        """Return a read-only snapshot view whose years, rows and ledger ignore later commits.

        The view stays readable until a retention job deletes the folders those commits replaced.
        """
        view = copy.copy(self)
        view._pin = self._snapshot()
        return view

    def year_path(self, year: int) -> str:
        """Return the year's partition path, under which any reader can find all its files."""
        return f"{self.root}/{YEAR}={year}"

    def path(self, folder: WaveFolder) -> str:
        """Return the read path of a committed folder."""
        return _folder_path(self._base(folder), folder)

    def files(self, folder: WaveFolder) -> list[str]:
        """List the Parquet files in a committed folder."""
        return footers.list_parquet_files(self.path(folder))

    def _base(self, folder: WaveFolder) -> str:
        primary, fallback = (
            (self._originals, self.root)
            if self._keeps
            else (self.root, self._originals)
        )
        return primary if storage.exists(_folder_path(primary, folder)) else fallback

    def writing(self, patience: float = 0) -> AbstractContextManager[None]:
        """Hold the write lease from reading the store's state until commit; see ``Staging``."""
        if self._pin is not None:
            raise ValueError("A pinned store is for reading only")
        return self.staging.writing(patience)

    def write_folder(self, folder: WaveFolder, wave_df: DataFrame) -> WaveFolder:
        """Stage rows in a new folder. They are not visible to readers until :meth:`commit`."""
        wave_df.write.options(**PARQUET_OPTIONS).parquet(
            _folder_path(self._originals, folder)
        )
        return folder

    def write_ledger(self, batch: str, releases_df: DataFrame) -> None:
        """Write a batch's releases to the ledger. Entries apply while their folder is committed."""
        entries_df = releases_df.select(
            *LEDGER_COLUMNS, F.lit(batch).alias(_BATCH_COLUMN)
        )
        entries_df.write.json(f"{self.root}/_ledgers/{batch}", compression="gzip")

    def commit(
        self,
        new_folders: Sequence[WaveFolder],
        replace_years: Collection[int] = (),
        replace_folders: Collection[WaveFolder] = (),
        extra_moves: Iterable[Move] = (),
    ) -> None:
        """Publish new folders, retire replaced ones and apply ``extra_moves`` in one commit."""
        with self.writing():
            before = self._snapshot()
            replaced = {
                *replace_folders,
                *(f for f in before.current if f.year in replace_years),
            }
            current = _replace_folders(before.current, replaced, new_folders)
            rewritten_years = {folder.year for folder in replaced}
            published = _refresh_year_folders(
                [*before.shown, *new_folders], current, rewritten_years
            )
            self._publish(before, _Snapshot(current, published), extra_moves)

    def commit_same_rows(
        self, new_folders: Sequence[WaveFolder], superseded: Collection[WaveFolder]
    ) -> None:
        """Replace folders in the snapshot with ones holding the same rows. No files move yet."""
        with self.writing():
            before = self._snapshot()
            current = _replace_folders(before.current, set(superseded), new_folders)
            self._publish(before, _Snapshot(current, before.shown))

    def clear_superseded(self, years: Years = None) -> list[int]:
        """Remove folders superseded by compaction from the store and return the affected years.

        Scans opened after the compaction are unaffected. Removed files appear in ``unused_paths``.
        """
        with self.writing():
            before = self._snapshot()
            stale_years = {
                folder.year for folder in set(before.shown) ^ set(before.current)
            }
            if target_years := (
                stale_years if years is None else stale_years.intersection(years)
            ):
                published = _refresh_year_folders(
                    before.shown, before.current, target_years
                )
                self._publish(before, _Snapshot(before.current, published))
            return sorted(target_years, reverse=True)

    def _publish(
        self, before: _Snapshot, after: _Snapshot, extra_moves: Iterable[Move] = ()
    ) -> None:
        """Move folders out of and into the root, then publish the new snapshot last."""
        if before == after and not (extra_moves := list(extra_moves)):
            return
        if not snapshots.latest(self.root):
            snapshots.publish(self.root, before._asdict())
        removal_moves = map(
            self._departure, sorted(set(before.shown) - set(after.shown))
        )
        added = sorted(set(after.shown) - set(before.shown))
        in_use = added if self._keeps else set(added).intersection(before.current)
        sources = {folder: _folder_path(self._originals, folder) for folder in added}
        sources |= self._twins(in_use)
        snapshot_path = self.staging.path(f"{unique_name()}.json")
        storage.write_json(
            snapshot_path, after._asdict() | {_KEEP_ORIGINALS_KEY: self._keeps}
        )
        publish_moves = (
            (source, _folder_path(self.root, folder))
            for folder, source in sources.items()
        )
        self.staging.apply(
            [
                *removal_moves,
                *publish_moves,
                *extra_moves,
                (snapshot_path, snapshots.next_path(self.root)),
            ]
        )

    def _departure(self, folder: WaveFolder) -> Move:
        """Return the move that unpublishes a folder, keeping it staged for older snapshots."""
        published = _folder_path(self.root, folder)
        original = _folder_path(self._originals, folder)
        return (
            self.staging.retirement(published)
            if storage.exists(original)
            else (published, original)
        )

    def _twins(self, folders: Iterable[WaveFolder]) -> dict[WaveFolder, str]:
        """Replicate folders with hard links, falling back to copies, and return the new paths."""
        replicas = {folder: self.staging.path(unique_name()) for folder in folders}
        pending_copies = []
        for folder, replica in replicas.items():
            original = _folder_path(self._originals, folder)
            if not storage.hard_link_files(original, replica):
                files = footers.list_parquet_files(original)
                pending_copies += [
                    (file, f"{replica}/{posixpath.basename(file)}") for file in files
                ]
        if pending_copies:
            copies_df = local_frame(
                self.spark, pending_copies, "source string, target string"
            )
            copy_files(repartition_across_cores(copies_df))
        return replicas

    def _snapshot(self) -> _Snapshot:
        return self._newest_snapshot() if self._pin is None else self._pin

    def _newest_snapshot(self) -> _Snapshot:
        """Load the latest snapshot, falling back to listing the root if none exists yet."""
        if not (metadata := snapshots.latest(self.root)):
            folders = _list_wave_folders(self.root)
            # Check again: a first commit started during the listing would have written a snapshot.
            metadata = (
                snapshots.latest(self.root) or _Snapshot(folders, folders)._asdict()
            )
        return _Snapshot(
            *([WaveFolder(*f) for f in metadata[name]] for name in _Snapshot._fields)
        )

    def ledger(self, folders: Sequence[WaveFolder] | None = None) -> DataFrame:
        """Return one row per release in ``folders`` (default: all), with its ``write_batch``."""
        folders = self.folders() if folders is None else folders
        schema = ", ".join(
            map(" ".join, [*LEDGER_COLUMNS.items(), (_BATCH_COLUMN, "string")])
        )
        ledger_batches = set(storage.list_names(f"{self.root}/_ledgers"))
        batches = ledger_batches & {folder.batch for folder in folders}
        if not batches:
            return empty_frame(self.spark, schema)
        entries_df = self.spark.read.json(
            [f"{self.root}/_ledgers/{name}" for name in batches], schema
        )
        folder_keys = literal_column(
            [f"{year} {batch}" for year, batch in folders], "array<string>"
        )
        return entries_df.filter(
            F.array_contains(
                folder_keys, F.concat_ws(" ", "survey_year", _BATCH_COLUMN)
            )
        )

    def releases(self) -> DataFrame:
        """Return one row per loaded release, including releases with no observations."""
        return self.ledger().drop("variables", "replaced", "bound")

    def folders(self, years: Years = None) -> list[WaveFolder]:
        """List the committed folders, newest year first and in write order within a year."""
        return [f for f in self._snapshot().current if years is None or f.year in years]

    def years(self, year_filter: Years = None) -> list[int]:
        """List the stored years, newest first."""
        return list(dict.fromkeys(folder.year for folder in self.folders(year_filter)))

    def unused_paths(self) -> list[str]:
        """List folders left by replaced data and aborted runs, for a retention job to delete."""
        current, published = self._newest_snapshot()
        in_use = set(current) if self._keeps else set(current) - set(published)
        unused = (
            folder
            for folder in _list_wave_folders(self._originals)
            if folder not in in_use
        )
        return self.staging.unused_paths(
            _folder_path(self._originals, folder) for folder in unused
        )

    def schemas(self, folders: Sequence[WaveFolder]) -> list[StructType]:
        """Return each folder's schema. Footers are read once, on executors if there are many."""
        uncached = [folder for folder in folders if folder not in self._schemas]
        loaded_schemas = footers.read_folder_schemas(
            self.spark, [*map(self.path, uncached)]
        )
        self._schemas.update(zip(uncached, loaded_schemas))
        return [self._schemas[folder] for folder in folders]

    def columns(self, years: Years = None) -> dict[int, StructType]:
        """Return the merged schema of each stored year, newest year first."""
        return self.columns_of(self.folders(years))

    def columns_of(self, folders: Sequence[WaveFolder]) -> dict[int, StructType]:
        """Return the merged schema of each year, using only the given folders."""
        by_year = groupby(
            zip(folders, self.schemas(folders)), key=lambda pair: pair[0].year
        )
        return {
            year: _order_labels_after_variables(
                merge_schemas(schema for _, schema in group)
            )
            for year, group in by_year
        }

    def file_sizes(self, folders: Sequence[WaveFolder] | None = None) -> DataFrame:
        """Return ``n_rows`` and ``n_bytes`` per file in ``folders`` (default: all in the root)."""
        folders = self._snapshot().shown if folders is None else folders
        folder_rows = [(*folder, self.path(folder)) for folder in folders]
        schema = f"survey_year smallint, {_BATCH_COLUMN} string, folder string"
        return footers.file_sizes(local_frame(self.spark, folder_rows, schema))

    def inventory(self) -> DataFrame:
        """Return one row per stored year and column, reading only Parquet footers."""
        rows = [
            (year, position, field.name, field.dataType.simpleString())
            for year, fields in self.columns().items()
            for position, field in enumerate(fields, start=1)
        ]
        schema = "survey_year smallint, ord int, column_name string, column_type string"
        is_label = F.col("column_name").endswith(LABEL_SUFFIX)
        return local_frame(self.spark, rows, schema).withColumn("is_label", is_label)

    def row_counts(self, years: Years = None) -> DataFrame:
        """Return ``n_rows`` per non-empty ``survey_year``, in one scan reading no data columns."""
        df = self._scan({YEAR: ShortType()}, self.folders(years))
        return df.groupBy(YEAR).count().toDF("survey_year", "n_rows")

    def read_year(
        self, year: int, folders: Sequence[WaveFolder] | None = None
    ) -> DataFrame:
        """Read one stored year, or the given folders of that year, with its own schema."""
        folders = self.folders([year]) if folders is None else folders
        reader = self.spark.read.schema(self.columns_of(folders)[year])
        return reader.parquet(*map(self.path, folders), recursiveFileLookup=True)

    def read(self, years: Years = None) -> DataFrame:
        """Read the given stored years (default: all) into a single DataFrame.

        Columns are ordered by first appearance, newest year first, and are null in years that lack
        them. A variable stored as a string in any year is a string in all. Filters on YEAR prune
        partitions.
        """
        return self.read_folders(self.folders(years))

    def read_folders(self, folders: Sequence[WaveFolder]) -> DataFrame:
        """Read a list returned by :meth:`folders` into a single DataFrame, as in :meth:`read`.

        Pass the same list to :meth:`ledger` to get entries consistent with these rows.
        """
        if not folders:
            return empty_frame(self.spark, f"{YEAR} smallint")
        return union_by_name(
            self.scans(folders), merge_schemas(self.columns_of(folders).values())
        )

    def scans(self, folders: Sequence[WaveFolder]) -> list[DataFrame]:
        """Return one scan per group of schema-compatible folders, preserving column types."""
        # Parquet reads a missing column as null, so folders can share a scan. This keeps the query
        # plan small regardless of the number of folders.
        groups: list[tuple[dict, list[WaveFolder]]] = []
        for folder, schema in zip(folders, self.schemas(folders)):
            folder_types = {field.name: field.dataType for field in schema}
            for group_types, group_folders in groups:
                if _can_share_scan(group_types, folder_types):
                    group_types.update(folder_types)
                    group_folders.append(folder)
                    break
            else:
                groups.append((folder_types, [folder]))
        return [
            self._scan(group_types, group_folders)
            for group_types, group_folders in groups
        ]

    def _scan(self, column_types: dict, folders: Sequence[WaveFolder]) -> DataFrame:
        schema = StructType([StructField(*column) for column in column_types.items()])
        paths_by_base = defaultdict(list)
        for folder in folders:
            base = self._base(folder)
            paths_by_base[base].append(_folder_path(base, folder))
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_BATCH_COLUMN, StringType())])
        )
        scans = [
            reader.option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
        if not scans:
            return empty_frame(self.spark, schema)
        return reduce(DataFrame.union, scans).drop(_BATCH_COLUMN)


def _folder_path(base: str, folder: WaveFolder) -> str:
    return f"{base}/{YEAR}={folder.year}/{_BATCH_COLUMN}={folder.batch}"


def _list_wave_folders(base: str) -> list[WaveFolder]:
    matches = (
        re.fullmatch(rf"{YEAR}=(-?\d+)", name) for name in storage.list_names(base)
    )
    return [
        WaveFolder(year, name.removeprefix(f"{_BATCH_COLUMN}="))
        for year in sorted((int(match[1]) for match in matches if match), reverse=True)
        for name in storage.list_names(f"{base}/{YEAR}={year}")
        if name.startswith(f"{_BATCH_COLUMN}=")
    ]


def _replace_folders(
    current: Sequence[WaveFolder],
    replaced: set[WaveFolder],
    new_folders: Sequence[WaveFolder],
) -> list[WaveFolder]:
    """Swap in new folders at their year's first replaced position, or append them to the year."""
    if missing := replaced.difference(current):
        raise ValueError(f"Another commit has already replaced {sorted(missing)}")
    insert_at = {
        f.year: index for index, f in reversed([*enumerate(current)]) if f in replaced
    }
    positions = {
        folder: index for index, folder in enumerate(current) if folder not in replaced
    }
    positions |= {
        folder: insert_at.get(folder.year, len(current)) for folder in new_folders
    }
    return sorted(positions, key=lambda folder: (-folder.year, positions[folder]))


def _refresh_year_folders(
    published: Sequence[WaveFolder],
    current: Sequence[WaveFolder],
    years: Collection[int],
) -> list[WaveFolder]:
    """Return the current folders for the given years and the published folders for all others."""
    return [f for f in published if f.year not in years] + [
        f for f in current if f.year in years
    ]


def _can_share_scan(left: dict[str, DataType], right: dict[str, DataType]) -> bool:
    """Check that two schemas merge without name or type conflicts or excessive null padding."""
    merged = left | right
    return (
        len(merged) - min(len(left), len(right)) <= _MAX_NULL_PADDING
        and all(left[name] == right[name] for name in left.keys() & right)
        and all(disambiguate_column_name(name, merged) == name for name in merged)
    )


def _order_labels_after_variables(types: dict[str, DataType]) -> StructType:
    names = dict.fromkeys(
        name for variable in types for name in (variable, label_name(variable))
    )
    return StructType(
        [StructField(name, types[name]) for name in names if name in types]
    )
