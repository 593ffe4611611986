"""Split documents into contiguous shards of nearly equal byte size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavebook.llm.columns import join_lookup_table, unique_column_name, expand_struct
from wavebook.operators.scaling import broadcast_if_small
from wavebook.session import local_frame
from wavebook.workspace import checkpoint

# The unique row number breaks ties, so even duplicate rows can be split across range partitions.
_SORT_COLUMNS = ["doc_id", "size", "number"]


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one separator byte. A null text has size 1."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, n_shards: int, size: Column | None = None
) -> DataFrame:
    """Add ``size`` (default ``text_size``), ``shard`` and ``slot`` (zero-based index in the shard).

    Rows are ordered by ``doc_id``, their total size is split into ``n_shards`` equal ranges, and
    each row is assigned to the range containing its midpoint. Shard sizes deviate from the mean by
    at most the largest row's size. Each id range is summed in its own task, and only the partition
    totals are accumulated globally. That shuffle includes all columns, so pass precomputed sizes
    instead of text when the text is not needed.

    Null ids sort first, ties are broken by size, and duplicate rows each get a slot. A size that is
    null or below 1 counts as 1. Shards can be empty if there are too few rows or one row spans
    several shards.
    """
    if n_shards < 1:
        raise ValueError("Expected at least one shard")
    size = F.greatest((text_size() if size is None else size).cast("long"), F.lit(1))
    # Range partitioning needs an extra sampling pass, so checkpoint to avoid recomputing the sizes.
    sized = df.select("doc_id", size, F.monotonically_increasing_id(), F.struct("*"))
    prefix_sums, total_bytes = _compute_prefix_sums(
        checkpoint(sized.toDF(*_SORT_COLUMNS, "row"))
    )
    twice_midpoint = "CAST(2 * running_bytes - size AS DECIMAL(20))"
    shard = F.expr(
        f"CAST({twice_midpoint} * {n_shards} DIV {2 * max(total_bytes, 1)} AS INT)"
    )
    sharded = prefix_sums.withColumn("shard", shard)

    shard_starts = sharded.groupBy("shard").agg(
        F.min("running_rows").alias("first_row")
    )
    assignment = F.struct("size", "shard", F.expr("running_rows - first_row AS slot"))
    temp_column = unique_column_name(df, "_place")
    result = sharded.join(F.broadcast(shard_starts), "shard").select(
        "row.*", assignment.alias(temp_column)
    )
    return expand_struct(result, F.col(temp_column)).drop(temp_column)


def _compute_prefix_sums(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with inclusive ``running_bytes`` and ``running_rows``, and the total size.

    Collects one total per partition, then broadcasts each partition's starting offsets.
    """
    partitioned = df.repartitionByRange(*_SORT_COLUMNS).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    partition_totals = partitioned.groupBy("part").agg(F.sum("size"), F.count("*"))
    offsets, n_bytes, n_rows = [], 0, 0
    for partition_id, partition_bytes, partition_rows in sorted(
        partition_totals.collect()
    ):
        offsets.append((partition_id, n_bytes, n_rows))
        n_bytes = n_bytes + partition_bytes
        n_rows = n_rows + partition_rows

    offset_lookup = local_frame(
        df.sparkSession, offsets, "part int, n_bytes long, n_rows long"
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        "running_bytes": F.col("n_bytes") + F.sum("size").over(running_window),
        "running_rows": F.col("n_rows") + F.count("*").over(running_window),
    }
    return (
        partitioned.join(F.broadcast(offset_lookup), "part").withColumns(prefix_sums),
        n_bytes,
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents in id order to ``shard=<n>`` partitions under ``path``, which must not exist.

    Shard boundaries are computed from sizes alone. Multiple tasks may write one shard, each
    handling a contiguous range. Rows with the same id all go to the first such row's shard.
    """
    assignments = assign_shards(
        docs.select("doc_id", text_size().alias("size")), n_shards, F.col("size")
    )
    shard_lookup = broadcast_if_small(
        assignments.groupBy("doc_id").agg(F.min("shard").alias("shard"))
    )
    sharded = join_lookup_table(docs, shard_lookup, {"doc_id": F.col("doc_id")})
    sharded.orderBy("shard", "doc_id").write.partitionBy("shard").parquet(path)
