"""Read Parquet footer metadata, using Spark tasks to scale to many folders."""

import json
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wavebook import storage
from wavebook.operators.scaling import repartition_across_cores
from wavebook.session import local_frame
from wavebook.sources.files import map_files

# Up to this many footers, reading on the driver is faster than starting a Spark job.
MAX_DIRECT_READS = 64


def list_parquet_files(folder: str) -> list[str]:
    """List the Parquet files in a folder, non-recursively."""
    return [
        f"{folder}/{name}"
        for name in storage.list_names(folder)
        if name.endswith(".parquet")
    ]


def read_folder_schemas(
    spark: SparkSession, folders: Sequence[str]
) -> list[StructType]:
    """Read each folder's schema from its first file. Only distinct schemas are collected."""
    if len(folders) <= MAX_DIRECT_READS:
        return [_read_first_file_schema(folder) for folder in folders]

    def read_schema_json(folder: str) -> list[tuple]:
        return [(_read_first_file_schema(folder).json(),)]

    folders_df = repartition_across_cores(
        local_frame(spark, [*enumerate(folders)], "place int, folder string")
    )
    schemas_df = map_files(folders_df, read_schema_json, ["folder"], "schema string")
    schemas = {}
    for schema_json, indices in (
        schemas_df.groupBy("schema").agg(F.collect_list("place")).collect()
    ):
        schemas |= dict.fromkeys(indices, StructType.fromJson(json.loads(schema_json)))
    return [schemas[index] for index in range(len(folders))]


def file_sizes(folders: DataFrame) -> DataFrame:
    """Expand each ``folder`` into one row per Parquet file, with ``n_rows`` and ``n_bytes``."""

    def read_stats(path: str) -> list[tuple]:
        with storage.open_file(path) as stream:
            return [(pq.read_metadata(stream).num_rows, stream.size())]

    def list_files(folder: str) -> list[tuple]:
        return [(path,) for path in list_parquet_files(folder)]

    files = map_files(
        repartition_across_cores(folders), list_files, ["folder"], "path string"
    )
    return map_files(
        repartition_across_cores(files),
        read_stats,
        ["path"],
        "n_rows bigint, n_bytes bigint",
    )


def _read_first_file_schema(folder: str) -> StructType:
    files = list_parquet_files(folder)
    if not files:
        raise FileNotFoundError(f"No Parquet file in {folder}")
    with storage.open_file(files[0]) as stream:
        return from_arrow_schema(pq.read_schema(stream))
