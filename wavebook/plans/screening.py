"""Separate valid interviews from those that fail a data quality rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.operators.quality import flag_problems
from wavebook.sources.stored_table import StoredTable


class ScreenedInterviews:
    """Clean and quarantined interviews stored at ``location``, written in a single pass."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = StoredTable(spark, location, partition_by="verdict")

    def write(self, interviews: DataFrame) -> None:
        """Validate all interviews and overwrite any previous results."""
        verdict = F.expr("if(size(problems) = 0, 'clean', 'quarantine')")
        self._table.replace(flag_problems(interviews).withColumn("verdict", verdict))

    def clean(self) -> DataFrame:
        """Return the records that passed validation."""
        return self._table.read(["clean"]).drop("problems", "verdict")

    def quarantine(self) -> DataFrame:
        """Return the invalid rows as received, including duplicates, with their ``problems``."""
        return self._table.read(["quarantine"]).drop("verdict")

    def problems(self) -> DataFrame:
        """Return one row per quarantined record and problem."""
        problem = F.explode("problems").alias("problem")
        return self.quarantine().select("record_id", problem, "survey_year").distinct()
