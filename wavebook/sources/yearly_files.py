"""Read yearly Parquet data by path or glob, including files written by other tools."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavebook.operators.waves import YEAR, normalize_wave
from wavebook.operators.years import Years
from wavebook.session import run_concurrently
from wavebook.sources import snapshots
from wavebook.sources.wave_store import WaveStore
from wavebook.workspace import hadoop_path

_YEAR_IN_NAME = re.compile(r"[/=_-]((?:19|20)\d\d)(?:\.parquet)?\Z")


def open_years(
    spark: SparkSession, pattern: str, years: Years = None
) -> dict[int, DataFrame]:
    """Return one DataFrame per requested year (default: all), newest first.

    Each DataFrame has its own schema, with a 16-bit YEAR as the first column.

    ``pattern`` is a path or glob matching files or folders named like ``2024``, ``YEAR=2024`` or
    ``survey_2024.parquet``, or their parent folder. Other entries are ignored.
    All years of a wave store are read from the same snapshot, so concurrent loads are safe.
    """
    paths = _year_paths(spark, pattern)
    if stores := _pinned_stores(spark, paths):
        # List again after pinning. A year's path is created before the snapshot that references
        # it, so this listing includes every pinned year.
        paths = _year_paths(spark, pattern)

    def read_files(year: int) -> DataFrame:
        df = spark.read.parquet(
            *paths[year], mergeSchema=True, recursiveFileLookup=True
        )
        return normalize_wave(df.drop(YEAR), year)

    readers = {}
    for year in sorted(
        (year for year in paths if years is None or year in years), reverse=True
    ):
        store = stores.get(posixpath.dirname(paths[year][0]))
        if store is None or paths[year] != [store.year_path(year)]:
            readers[year] = partial(read_files, year)
        elif store.folders([year]):
            readers[year] = partial(store.read_year, year)
    return dict(zip(readers, run_concurrently(spark, readers.values())))


def _pinned_stores(
    spark: SparkSession, paths: Mapping[int, Sequence[str]]
) -> dict[str, WaveStore]:
    """Return pinned views of the wave stores containing the paths, keyed by root."""
    roots = {posixpath.dirname(year_paths[0]) for year_paths in paths.values()}
    stores = {root: WaveStore(spark, root).pinned() for root in roots}
    return {
        root: store
        for root, store in stores.items()
        if store.folders() or snapshots.latest(root)
    }


def _year_paths(spark: SparkSession, pattern: str) -> dict[int, list[str]]:
    return _by_year(spark, f"{pattern}/*") or _by_year(spark, pattern)


def _by_year(spark: SparkSession, pattern: str) -> dict[int, list[str]]:
    filesystem, glob = hadoop_path(spark, pattern)
    paths = defaultdict(list)
    for status in filesystem.globStatus(glob) or ():
        path = status.getPath().toString()
        if match := _YEAR_IN_NAME.search(path):
            paths[int(match[1])].append(path)
    return paths
