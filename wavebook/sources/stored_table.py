"""A single-schema Parquet table that can be overwritten from its own data, fully or by partition."""

from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavebook import storage
from wavebook.session import default_settings, empty_frame
from wavebook.sources import snapshots
from wavebook.sources.lease import Lease
from wavebook.workspace import qualify_path, unique_name

LEASE_TIMEOUT_SECONDS = 600

_VERSION_PREFIX = "table_version="


def write_partitioned(
    df: DataFrame, folder: str, partition_by: str, **options: str | int
) -> list[str]:
    """Write partitioned Parquet to a new folder and return the partition folder names.

    ``partition_by`` should have low cardinality: each task keeps one file open per value to avoid
    sorting its wide rows first.
    """
    with default_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "64"}
    ):
        df.write.options(**options).partitionBy(partition_by).parquet(folder)
    return [
        name
        for name in storage.list_names(folder)
        if name.startswith(f"{partition_by}=")
    ]


class StoredTable:
    """A versioned table at ``root``, optionally partitioned by one low-cardinality, non-null column.

    A write's ``batch_id`` is committed with its rows, so a stream that replays its last batch after
    a restart can detect that it was already written. Commits are serialized to prevent lost updates,
    and readers never block or write.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.partition_by = partition_by
        self._lease = Lease(f"{self.root}/_leases")

    def writing(
        self, patience: float = LEASE_TIMEOUT_SECONDS
    ) -> AbstractContextManager:
        """Hold the exclusive write lease for a read-modify-write cycle.

        Raises ``LeaseError`` if the lease is not acquired within ``patience`` seconds.
        """
        return self._lease.held(patience)

    def exists(self) -> bool:
        """Return whether any write has been committed, including an empty one."""
        return bool(snapshots.latest(self.root))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the latest commit was for the given streaming batch."""
        return snapshots.latest(self.root).get("batch_id") == batch_id

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the latest snapshot, optionally filtered to the given partition values."""
        snapshot = snapshots.latest(self.root)
        if not snapshot:
            raise FileNotFoundError(f"No table has been written at {self.root}")
        schema = StructType.fromJson(snapshot["schema"])
        folders = [
            folder
            for folder in snapshot["folders"]
            if _matches_partitions(folder, partitions)
        ]
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        df = reader.parquet(*(f"{self.root}/{folder}" for folder in folders))
        return df.to(StructType([df.schema[name] for name in schema.names]))

    def paths(self, partitions: Collection | None = None) -> list[str]:
        """List the latest snapshot's data folders, optionally filtered to the given partitions."""
        folders = snapshots.latest(self.root).get("folders", [])
        return [
            f"{self.root}/{folder}"
            for folder in folders
            if _matches_partitions(folder, partitions)
        ]

    def unused_paths(self) -> list[str]:
        """List version folders not referenced by the latest snapshot, for a retention job to delete."""
        active_versions = {
            folder.split("/")[0]
            for folder in snapshots.latest(self.root).get("folders", [])
        }
        versions = (
            name
            for name in storage.list_names(self.root)
            if name.startswith(_VERSION_PREFIX)
        )
        return [
            f"{self.root}/{name}" for name in versions if name not in active_versions
        ]

    def append(self, df: DataFrame, *, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace(df, partitions=(), batch_id=batch_id)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        *,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, or the whole table if ``partitions`` is None."""
        version = _VERSION_PREFIX + unique_name()
        version_path = f"{self.root}/{version}"
        if self.partition_by:
            partition_names = write_partitioned(
                df, version_path, self.partition_by, compression="zstd"
            )
            new_folders = [f"{version}/{name}" for name in partition_names]
        else:
            df.write.parquet(version_path, compression="zstd")
            new_folders = [version]
        metadata = {"schema": df.schema.jsonValue(), "batch_id": batch_id}
        with self.writing():
            current_folders = snapshots.latest(self.root).get("folders", [])
            retained_folders = [
                folder
                for folder in current_folders
                if not _matches_partitions(folder, partitions)
            ]
            self._lease.confirm()
            snapshots.publish(
                self.root, metadata | {"folders": retained_folders + new_folders}
            )


def _matches_partitions(folder: str, partitions: Collection | None) -> bool:
    return partitions is None or folder.rpartition("=")[2] in map(str, partitions)
