"""Corpus table schemas, and helpers to read the tables and recover their stored row order."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.operators.scaling import broadcast_if_small, running_totals
from wavebook.workspace import checkpoint

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with an explicit schema to skip the inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based index of each row in the order Spark wrote the table.

    Scans order files by size, so a sorted table is not read back in order. Positions are derived
    from per-file row counts, which require no data columns to be read. Rows that were not read from
    Parquet have no stored order and get a null position.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.select(metadata["file_path"], metadata["row_index"], F.struct("*"))
    except AnalysisException:
        return df.withColumn("position", F.lit(None).cast("long"))
    indexed = indexed.toDF("file", "index", "row")
    row_counts = indexed.groupBy("file").agg(F.expr("max(index) + 1 AS n_rows"))
    # Part numbers can exceed five digits, so sort by path length first.
    totals = running_totals(
        checkpoint(row_counts), [], [F.length("file"), "file"], rows=F.col("n_rows")
    )
    file_offsets = broadcast_if_small(
        totals.selectExpr("file", "running_rows - n_rows AS start")
    )
    row_with_position = F.col("row").withField("position", F.expr("start + index"))
    return (
        indexed.join(file_offsets, "file")
        .select(row_with_position.alias("row"))
        .select("row.*")
    )
