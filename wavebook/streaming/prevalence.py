"""Weighted estimates by year and state, using only each respondent's latest record.

A correction retracts an earlier answer, which streaming aggregations do not support. Each batch
looks up its respondents in a narrow version log, subtracts their previous contributions and adds
their current ones. Weights are summed as integer multiples of powers of two, so retractions leave
no rounding error, regardless of weight magnitude or job duration. Every few batches, a year's log
is compacted to one row per respondent, so lookup cost does not grow with the stream's age.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavebook.functions.questionnaire import (
    RESPONDENT_KEY,
    VERSION_ORDER,
    sampling_frame_weight,
    has_respondent_key,
)
from wavebook.operators.keyed import last_per_key
from wavebook.operators.scaling import broadcast_if_small
from wavebook.operators.years import years_in
from wavebook.sources.stored_table import StoredTable
from wavebook.streaming import streams

MAX_FOLDERS_PER_YEAR = 8

_SUM_KEY = ["survey_year", "state_code", "outcome", "unit"]

# A power of two below the lowest bit of the weight's 53-bit significand, clamped to the smallest
# positive double.
_UNIT = "pow(2, greatest(floor(log2(answer.weight)) - 54, -1074))"


class LivePrevalence:
    """Incrementally estimate the weighted prevalence of a 0/1 ``outcome``.

    The job's tables and checkpoint are stored under ``location``.
    """

    def __init__(self, spark: SparkSession, location: str, outcome: Column):
        self.outcome = outcome
        self.versions = StoredTable(spark, f"{location}/versions", "survey_year")
        self.sums = StoredTable(spark, f"{location}/sums")
        self.estimates = StoredTable(spark, f"{location}/estimates")
        self.progress = f"{location}/progress"

    def start(
        self, interviews: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query."""
        answer = F.struct(
            self.outcome.alias("outcome"), sampling_frame_weight().alias("weight")
        )
        keyed_df = interviews.filter(has_respondent_key())
        versions_df = keyed_df.select(
            *RESPONDENT_KEY, *VERSION_ORDER, answer.alias("answer")
        )
        writer = versions_df.writeStream.foreachBatch(self.apply_batch)
        return streams.start(writer, self.progress, interval)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the sums, version log and estimates. Replaying a batch is idempotent.

        The sums are updated first because they need the version log as it was before the batch.
        """
        years = years_in(batch_df)
        if not self.sums.has_batch(batch_id):
            self.sums.replace(self._sums_after(batch_df, years), batch_id=batch_id)
        if not self.versions.has_batch(batch_id):
            self.versions.append(batch_df, batch_id=batch_id)
        if years_to_compact := [
            y for y in years if len(self.versions.paths([y])) > MAX_FOLDERS_PER_YEAR
        ]:
            latest_df = last_per_key(
                self.versions.read(years_to_compact), RESPONDENT_KEY, VERSION_ORDER
            )
            self.versions.replace(latest_df, years_to_compact, batch_id=batch_id)
        grouped_sums = self.sums.read().groupBy("survey_year", "state_code")
        self.estimates.replace(
            grouped_sums.agg(
                F.expr("sum(n_answers) AS n_answers"),
                F.expr("sum(n_units * unit) AS weight_sum"),
                F.expr(
                    "sum(n_units * unit * outcome) / sum(n_units * unit) AS prevalence"
                ),
            )
        )

    def _sums_after(self, batch_df: DataFrame, years: list[int]) -> DataFrame:
        versions_df = batch_df.withColumn("is_earlier", F.lit(False))
        if self.versions.exists():
            respondent_keys_df = broadcast_if_small(
                batch_df.select(*RESPONDENT_KEY).distinct()
            )
            history_df = self.versions.read(years).join(
                respondent_keys_df, RESPONDENT_KEY, "left_semi"
            )
            versions_df = versions_df.unionByName(
                history_df.withColumn("is_earlier", F.lit(True))
            )
        contributions_df = _compute_deltas(versions_df)
        if self.sums.exists():
            contributions_df = contributions_df.unionByName(self.sums.read())
        return (
            contributions_df.groupBy(*_SUM_KEY)
            .agg(
                F.expr("sum(n_answers) AS n_answers"), F.expr("sum(n_units) AS n_units")
            )
            .filter("n_answers > 0")
        )

    def read(self) -> DataFrame:
        """Return the current estimates."""
        return self.estimates.read()


def _compute_deltas(versions_df: DataFrame) -> DataFrame:
    """Return signed deltas that add each respondent's latest answer and retract the previous one.

    Answers with a null outcome or weight are excluded.
    """
    latest_expr = f"max_by(answer, struct({', '.join(VERSION_ORDER)}))"
    return (
        versions_df.groupBy(*RESPONDENT_KEY)
        .agg(
            F.expr(f"{latest_expr} AS new"),
            F.expr(f"{latest_expr} FILTER (WHERE is_earlier) AS old"),
        )
        .selectExpr(
            "survey_year", "_state", "stack(2, 1, new, -1, old) AS (sign, answer)"
        )
        .filter("answer.outcome IS NOT NULL AND answer.weight IS NOT NULL")
        .selectExpr(
            "survey_year",
            "_state AS state_code",
            "answer.outcome",
            f"{_UNIT} AS unit",
            "sign AS n_answers",
            f"CAST(sign * bigint(answer.weight / {_UNIT}) AS DECIMAL(38)) AS n_units",
        )
    )
