"""Locate the manifest's files in a table of downloaded content or in the raw folders."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.operators.scaling import broadcast_if_small, repartition_across_cores
from wavebook.sources.files import content_column, mark_existing
from wavebook.sources.manifest import LABEL_KINDS, best_label_source, list_artifacts
from wavebook.workspace import qualify_path

FILE_KEY = ["release_id", "file_name"]


def has_plain_name() -> Column:
    """Check that an artifact's ``file_name`` is not empty, ``.`` or ``..``."""
    return ~F.col("file_name").isin("", ".", "..")


class RawFiles(ABC):
    """Resolves rows from :func:`wavebook.sources.manifest.list_artifacts` to raw files."""

    @abstractmethod
    def present(self, artifacts: DataFrame) -> DataFrame:
        """Return the artifacts whose file exists, without reading any content."""

    @abstractmethod
    def with_content(self, available: DataFrame) -> DataFrame:
        """Add the content column to artifacts returned by :meth:`present`."""

    def of_kind(self, releases: DataFrame, kind: str) -> DataFrame:
        """Return each release's file of the given kind with its content, skipping missing files."""
        return self.with_content(self.present(list_artifacts(releases, kinds=[kind])))

    def label_sources(self, releases: DataFrame) -> DataFrame:
        """Return the highest-priority available value label source for each release."""
        return best_label_source(
            self.present(list_artifacts(releases, kinds=LABEL_KINDS))
        )


class RawTable(RawFiles):
    """Files stored as rows of ``release_id``, ``file_name`` and ``file_bytes`` or ``file_path``.

    Duplicate file names within a release resolve to the highest ``file_id``.
    """

    def __init__(self, files: DataFrame):
        self.files = files

    def with_file_id(self, artifacts: DataFrame) -> DataFrame:
        """Add each artifact's ``file_id``, which is null if it has not been fetched."""
        latest_file_ids = self.files.groupBy(*FILE_KEY).agg(
            F.max("file_id").alias("file_id")
        )
        return artifacts.join(latest_file_ids, FILE_KEY, "left")

    def present(self, artifacts: DataFrame) -> DataFrame:
        return self.with_file_id(artifacts).filter("file_id IS NOT NULL")

    def with_content(self, available: DataFrame) -> DataFrame:
        contents = self.files.select("file_id", content_column(self.files))
        return contents.join(broadcast_if_small(available), "file_id")


class RawFolder(RawFiles):
    """Files on shared storage, at ``<root>/<survey_year>/<release_id>/<file_name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = qualify_path(spark, root)

    def path(self) -> Column:
        """Return each artifact's full storage path."""
        return F.concat(F.lit(self.root + "/"), "local_path")

    def present(self, artifacts: DataFrame) -> DataFrame:
        flagged = mark_existing(
            repartition_across_cores(artifacts), self.path(), "is_present"
        )
        return flagged.filter("is_present").drop("is_present")

    def with_content(self, available: DataFrame) -> DataFrame:
        return repartition_across_cores(available).withColumn("file_path", self.path())


class SiteMirror(RawFolder):
    """A mirror of the publishers' sites on shared storage, at ``<root>/<host>/<path>``."""

    def path(self) -> Column:
        return F.concat(
            F.lit(self.root + "/"), F.expr("substring_index(url, '://', -1)")
        )
