"""Load releases as their files arrive, in any order."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavebook.operators.scaling import broadcast_if_small
from wavebook.plans.compaction import TARGET_ROWS_PER_FILE, compact_store
from wavebook.plans.dictionaries import parse_release_dictionaries
from wavebook.plans.loading import load_archives
from wavebook.sources.documents import read_programs
from wavebook.sources.files import write_files
from wavebook.sources.manifest import (
    DATA_KIND,
    LABEL_KINDS,
    best_label_source,
    list_artifacts,
)
from wavebook.sources.raw_files import FILE_KEY, RawFolder, RawTable, has_plain_name
from wavebook.sources.reports import write_report
from wavebook.sources.wave_store import WaveStore
from wavebook.streaming import streams
from wavebook.workspace import checkpoint, qualify_path

# Compact a year once it has accumulated this many directories of small files.
MAX_SMALL_FOLDERS = 8

# How long a batch waits for a lease held by another writer, such as a manual compaction.
LEASE_TIMEOUT_SECONDS = 3600


class ReleaseLoader:
    """Keep the wave store under ``location`` equivalent to a full load of all received files.

    Files are staged in raw directories because a release's data and labels can arrive far apart.
    Comparing those directories with the store's ledger determines what to load, so replaying a
    batch is idempotent. Releases awaiting a preferred label source are stored separately, so
    relabelling them does not rewrite other releases. Small files are compacted as they accumulate,
    so the directory count scales with the row count rather than the stream's age.
    See ``Dataset.build`` for ``strict`` and ``ranges``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        releases: DataFrame,
        strict: bool = False,
        ranges: bool = False,
        rows_per_file: int = TARGET_ROWS_PER_FILE,
    ):
        self.releases = releases
        self.rows_per_file = rows_per_file
        self.strict, self.ranges = strict, ranges
        self.raw = RawFolder(spark, f"{location}/raw")
        self.waves = WaveStore(spark, f"{location}/waves")
        self.reports = qualify_path(spark, f"{location}/reports")
        self.progress = f"{location}/progress"

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of fetched files."""
        writer = files.writeStream.foreachBatch(self.apply_batch)
        return streams.start(writer, self.progress, interval)

    def apply_batch(self, files: DataFrame, _batch_id: int) -> None:
        """Stage a batch's files and load releases that are new or have a better label source."""
        with self.waves.writing(LEASE_TIMEOUT_SECONDS):
            self._load(files)
            self._compact()

    def _compact(self) -> None:
        """Compact years that have too many directories of small files.

        Superseded files are retained for in-flight scans until the year's next compaction.
        """
        folder_counts = Counter(folder.year for folder in self.waves.folders())
        if years_to_compact := [
            year for year, count in folder_counts.items() if count >= MAX_SMALL_FOLDERS
        ]:
            self.waves.clear_superseded(years_to_compact)
            compact_store(
                self.waves, years_to_compact, self.rows_per_file, MAX_SMALL_FOLDERS
            )

    def _load(self, files: DataFrame) -> None:
        artifacts_df = list_artifacts(self.releases)
        required_df = artifacts_df.filter(
            F.col("kind").isin(DATA_KIND, *LABEL_KINDS) & has_plain_name()
        )
        batch = RawTable(files)
        write_files(
            batch.with_content(batch.present(required_df)),
            self.raw.path(),
            F.col("file_bytes"),
        )

        available_df = checkpoint(
            self.raw.present(required_df.join(files, "release_id", "left_semi"))
        )
        label_sources_df = best_label_source(available_df)
        stored_df = self.waves.releases().selectExpr(
            "release_id", "struct(label_kind) AS stored"
        )
        pending_df = checkpoint(
            available_df.filter(F.col("kind") == DATA_KIND)
            .join(
                label_sources_df.selectExpr("release_id", "kind AS label_kind"),
                "release_id",
                "left",
            )
            .join(stored_df, "release_id", "left")
            .filter("stored IS NULL OR NOT stored.label_kind <=> label_kind")
            .drop("stored")
        )
        pending_sources_df = label_sources_df.join(
            pending_df, "release_id", "left_semi"
        )
        programs_df = checkpoint(
            read_programs(self.raw.with_content(pending_sources_df))
        )
        dictionaries = parse_release_dictionaries(programs_df, self.strict)
        best_sources_df = broadcast_if_small(
            best_label_source(required_df.select("release_id", "kind"))
        )
        options = {"ranges": self.ranges, "best_sources": best_sources_df}
        load_results_df = load_archives(
            pending_df, self.raw, dictionaries, self.waves, **options
        )

        unlisted_df = files.select(*FILE_KEY).join(artifacts_df, FILE_KEY, "left_anti")
        problems_df = (
            unlisted_df.withColumn("problem", F.lit("unlisted"))
            .union(programs_df.select(*FILE_KEY, "problem"))
            .union(
                pending_df.join(load_results_df, "release_id").select(
                    *FILE_KEY, "problem"
                )
            )
        )
        write_report(
            problems_df.filter("problem IS NOT NULL"), "load_releases", self.reports
        )
