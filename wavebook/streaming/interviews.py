"""Streaming jobs for interviews. Each stores its output and checkpoint under one ``location``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavebook.functions.codes import label_name
from wavebook.functions.questionnaire import CODED_VARIABLES, state_code
from wavebook.operators.labeling import attach_labels
from wavebook.session import default_settings
from wavebook.sources.stored_table import StoredTable
from wavebook.sources.tables import SCHEMAS
from wavebook.streaming import streams

# State grows with the number of records, so keep it off-heap in RocksDB.
_DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LabelledInterviews:
    """Deduplicate records, label them from their year's dictionary and partition by survey year."""

    def __init__(self, spark: SparkSession, location: str, dictionary: DataFrame):
        self.spark = spark
        self.dictionary = dictionary
        self.data = f"{location}/interviews"
        self.progress = f"{location}/progress"

    def start(
        self, interviews: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, writing each record exactly once.

        The state store tracks record IDs, and the file sink commits each micro-batch.
        """
        deduplicated_df = streams.deduplicate_stream(interviews, "record_id")
        labelled_df = attach_labels(deduplicated_df, self.dictionary, CODED_VARIABLES)
        writer = labelled_df.writeStream.format("parquet").partitionBy("survey_year")
        with default_settings(self.spark, _DISK_STATE_SETTINGS):
            return streams.start(
                writer.options(path=self.data, compression="zstd"),
                self.progress,
                interval,
            )

    def read(self) -> DataFrame:
        """Return the committed records."""
        labels_ddl = "".join(f", {label_name(name)} string" for name in CODED_VARIABLES)
        return self.spark.read.schema(SCHEMAS["interviews"] + labels_ddl).parquet(
            self.data
        )


def monthly_intake(interviews: DataFrame) -> DataFrame:
    """Count total, broken-off and late interview rows by UTC arrival month and state.

    A row is late if it arrives on or after 1 July of the year after its survey year.
    Supports both batch and streaming DataFrames.
    """
    date_expr = "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400)))"
    return interviews.groupBy(
        F.expr(f"trunc({date_expr}, 'month') AS month_start"), state_code()
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(callend = 2) AS n_broken_off"),
        F.expr(f"count_if(year(add_months({date_expr}, -6)) > survey_year) AS n_late"),
    )


class IntakeCounts:
    """Maintain a table of :func:`monthly_intake` counts, overwritten on every micro-batch."""

    def __init__(self, spark: SparkSession, location: str):
        self.counts = StoredTable(spark, f"{location}/counts")
        self.progress = f"{location}/progress"

    def start(
        self, interviews: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. The state store holds the counts, so replay is idempotent."""
        writer = monthly_intake(interviews).writeStream.outputMode("complete")
        writer = writer.foreachBatch(
            lambda counts_df, _batch_id: self.counts.replace(counts_df)
        )
        return streams.start(writer, self.progress, interval)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.counts.read()
