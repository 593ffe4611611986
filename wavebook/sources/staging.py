"""Staged writes that update a folder without exposing partial files to concurrent readers.

Output is written to a sibling folder and renamed into place, and replaced data is moved out. The
renames are recorded in a write-ahead log so that the next writer can complete an interrupted commit.
A lease allows one writer at a time, reads have no side effects, and no data is deleted.
"""

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wavebook import storage
from wavebook.sources.lease import Lease
from wavebook.workspace import hadoop_path, unique_name

Move = tuple[str, str]


class Staging:
    """Staging area at ``<output_path>.work`` for uncommitted and replaced output."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.root = f"{output_path}.work"
        self._record = f"{self.root}/pending_moves.json"
        self._lease = Lease(f"{self.root}/leases")

    def path(self, name: str) -> str:
        """Return the staging path for the named output."""
        return f"{self.root}/staged/{name}"

    def retirement(self, path: str) -> Move:
        """Return the move that archives a replaced folder under ``retired/``."""
        return path, f"{self.root}/retired/{unique_name()}-{posixpath.basename(path)}"

    @contextmanager
    def writing(self, patience: float = 0) -> Iterator[None]:
        """Hold the write lease for the block, first completing any interrupted commit.

        Reentrant. Raises ``LeaseError`` if the lease is not acquired within ``patience`` seconds.
        """
        with self._lease.held(patience) as is_outermost:
            if is_outermost:
                self._finish()
            yield

    def apply(self, moves: Iterable[Move]) -> None:
        """Apply the moves in order, skipping any whose source does not exist."""
        with self.writing():
            if self.pending():
                raise OSError(
                    f"The renames in {self._record} failed; begin writing anew"
                )
            if applicable_moves := [move for move in moves if storage.exists(move[0])]:
                self._lease.confirm()
                storage.write_json(self._record, applicable_moves)
                self._finish()

    def pending(self) -> list[Move]:
        """Return the moves in the write-ahead log. Some may already have been applied."""
        return storage.read_json(self._record) or []

    def unused_paths(self, extra_paths: Iterable[str] = ()) -> list[str]:
        """List replaced folders, orphaned output and ``extra_paths``, or nothing during a commit.

        A retention job may delete these paths while no writer is active.
        """
        folders = (f"{self.root}/retired", f"{self.root}/staged")
        work_paths = (
            f"{folder}/{name}"
            for folder in folders
            for name in storage.list_names(folder)
        )
        return [] if self.pending() else [*work_paths, *extra_paths]

    def _finish(self) -> None:
        """Apply pending moves, checking the lease at each step in case another writer took over."""
        moves = self.pending()
        for source, target in moves:
            if storage.exists(source) and not storage.exists(target):
                storage.make_folder(posixpath.dirname(target))
                filesystem, source_path = hadoop_path(self.spark, source)
                self._lease.confirm()
                if not filesystem.rename(
                    source_path, hadoop_path(self.spark, target)[1]
                ):
                    raise OSError(f"Could not rename {source} to {target}")
        if moves:
            self._lease.confirm()
            storage.write_json(self._record, [])
