"""Helpers for reading input tables as streams, deduplicating them and starting queries."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wavebook.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession, directory: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``directory`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` value, including null, regardless of how late duplicates arrive.

    Spark's streaming deduplication has no map-side step and would shuffle all duplicates of a
    record to one task. To limit skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_dir``.

    With a trigger ``interval`` such as '5 minutes', the query runs indefinitely. Without one, it
    processes all available data and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
