"""Upsert late-arriving and corrected interviews, keeping the latest record per respondent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.functions.questionnaire import (
    RESPONDENT_KEY,
    VERSION_ORDER,
    has_respondent_key,
)
from wavebook.functions.text import quote_name
from wavebook.operators.keyed import last_per_key
from wavebook.operators.scaling import broadcast_if_small
from wavebook.operators.years import Years, in_years, years_in
from wavebook.session import run_concurrently
from wavebook.sources.stored_table import StoredTable


class RespondentStore:
    """Respondent records stored in three tables at ``location``.

    ``latest`` holds each respondent's full latest record and its ``n_versions``. ``versions``
    holds the ID of every record seen, which avoids storing an array of IDs per row.
    ``quarantine`` holds the records without a valid respondent key.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.latest = StoredTable(
            spark, f"{location}/latest", partition_by="survey_year"
        )
        self.versions = StoredTable(spark, f"{location}/versions")
        self.quarantine = StoredTable(spark, f"{location}/quarantine")

    def upsert(self, batch: DataFrame) -> None:
        """Upsert a batch. Idempotent, even after a failure, and independent of batch order.

        Only the batch's year partitions are rewritten. Duplicates are detected from the key columns
        alone, and all other rows pass directly from the scan to the writer. Concurrent upserts
        are serialized.
        """
        with self.latest.writing():
            self._merge(batch)

    def _merge(self, batch: DataFrame) -> None:
        valid_df = batch.filter(has_respondent_key())
        years = years_in(valid_df)
        records = valid_df.withColumn("n_versions", F.expr("1L"))
        if self.latest.exists():
            records = records.unionByName(self.latest.read(years))
        duplicate_counts = records.groupBy(*RESPONDENT_KEY).count().filter("count > 1")
        versions = valid_df.select("record_id", *RESPONDENT_KEY)
        duplicate_keys, *_ = run_concurrently(
            batch.sparkSession,
            [
                lambda: broadcast_if_small(duplicate_counts.drop("count")),
                lambda: _append_new_records(self.versions, versions, years),
                lambda: _append_new_records(
                    self.quarantine, batch.filter(~has_respondent_key())
                ),
            ],
        )

        duplicates = records.join(duplicate_keys, RESPONDENT_KEY, "left_semi").drop(
            "n_versions"
        )
        version_counts = (
            in_years(self.versions.read(), years)
            .join(duplicate_keys, RESPONDENT_KEY, "left_semi")
            .groupBy(*RESPONDENT_KEY)
            .agg(F.expr("count(*) AS n_versions"))
        )
        latest_df = last_per_key(duplicates, RESPONDENT_KEY, VERSION_ORDER).join(
            version_counts, RESPONDENT_KEY
        )
        merged_df = records.join(
            duplicate_keys, RESPONDENT_KEY, "left_anti"
        ).unionByName(latest_df)
        self.latest.replace(
            merged_df.selectExpr(*map(quote_name, records.columns)), years
        )


def _append_new_records(
    table: StoredTable, records: DataFrame, years: Years = None
) -> None:
    new_records = records.distinct()
    if table.exists():
        new_records = new_records.join(
            in_years(table.read(), years), "record_id", "left_anti"
        )
    # Sort so that later batches can skip other years using Parquet statistics.
    table.append(new_records.sortWithinPartitions("survey_year"))
