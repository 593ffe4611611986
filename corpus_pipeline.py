"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last preserve their input columns. The first stage drops null and empty texts, and no later stage
produces any. Empty input yields empty output; see the operators' docstrings for other edge cases.
Because results are evaluated lazily, a stage called directly limits the session's Arrow batch size
unless the user has already set it; ``run`` restores the original session settings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.llm.line_dedup import drop_repeated_lines
from wavebook.llm.mixing import mix_sources, schedule_mixture
from wavebook.llm.quality_rules import drop_low_quality, train_quality_model
from wavebook.llm.queries import tokenize_documents
from wavebook.llm.remnants import is_remnant
from wavebook.llm.simhash import drop_near_duplicates
from wavebook.llm.tables import read_corpus_table, with_stored_position
from wavebook.llm.text_batches import LONG_TEXT_SETTINGS, tune_for_long_texts
from wavebook.session import default_settings
from wavebook.workspace import new_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules trained on the ``labels`` table."""
    tune_for_long_texts(spark)
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines shared by three or more documents only in the last, and recompute ``n_chars``.

    Documents with too little text remaining, such as full duplicates, are dropped.
    """
    tune_for_long_texts(spark)
    packed_df = docs.selectExpr(
        "doc_id", "text", "text AS original", "struct(*) AS row"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    # Drop rows with explode: a filter would make Spark evaluate the line removal twice per text.
    row_array_or_null = F.when(
        ~is_remnant(F.col("original"), F.col("text")), F.array(row)
    )
    deduped_df = drop_repeated_lines(packed_df, keep="last")
    return deduped_df.select(F.explode(row_array_or_null).alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 3)."""
    tune_for_long_texts(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources in proportion to the square roots of their sizes until exhausted."""
    return mix_sources(docs, schedule_mixture(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, token count, and digests of ids and decoded text.

    ``position`` is the document's index in the stored mixture and defines the training order.
    It is null if ``docs`` was not read from Parquet, as only stored rows have an order.
    """
    tune_for_long_texts(spark)
    return tokenize_documents(with_stored_position(docs), carried=["position"])


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mix_sources", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed as Parquet in a new directory under ``spark.checkpoint.dir`` and read
    back, so losing an executor only requires recomputing tasks of the current stage.
    """
    checkpoint_dir = new_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    with default_settings(spark, LONG_TEXT_SETTINGS):
        for name, stage in STAGES:
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{checkpoint_dir}/{name}")
            docs = spark.read.schema(result.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
