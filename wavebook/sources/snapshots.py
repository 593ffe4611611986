"""Atomic commits of Parquet folders using versioned snapshots.

Jobs always write to new folders, then commit a small JSON snapshot listing the folders that make up
the table. Readers use the latest snapshot, so uncommitted output from an interrupted run is never
read. Nothing is deleted or overwritten. Writers hold a lease while committing.
"""

from bisect import bisect_left

from wavebook import storage


def _path(root: str, version: int) -> str:
    return f"{root}/_snapshots/{version:010}.json"


def _find_latest_version(root: str) -> int:
    """Find the latest version by exponential search, avoiding a listing. Versions are contiguous from 1."""

    def is_missing(version: int) -> bool:
        return not storage.exists(_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def latest(root: str) -> dict:
    """Return the latest snapshot of the table at ``root``, or an empty dict if there is none."""
    return storage.read_json(_path(root, _find_latest_version(root))) or {}


def next_path(root: str) -> str:
    """Return the path of the next snapshot version."""
    return _path(root, _find_latest_version(root) + 1)


def publish(root: str, snapshot: dict) -> None:
    """Commit ``snapshot`` as the latest version."""
    storage.write_json(next_path(root), snapshot)
