"""Spark session helpers: configuration, small local DataFrames and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CONCURRENT_JOBS = 12

ARROW_BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the CLI and tests. The library also works with any other session."""
    builder = SparkSession.builder.appName("wavebook").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.codegen.cache.maxEntries": "1000",
            _HUGE_METHOD_LIMIT_SETTING: _MAX_JIT_METHOD_BYTES,
            # Rows are expensive to process, so even small files are worth splitting across cores.
            "spark.sql.files.openCostInBytes": "512k",
            # Avoid zeroing 64 MB for each sort, aggregation and broadcast in the many small jobs.
            "spark.buffer.pageSize": "4m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    Fusing one expression per variable into a single method leaves it running as interpreted
    bytecode, about eight times slower. Results are unaffected, and a user-set value is preserved.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_SETTING, _MAX_JIT_METHOD_BYTES)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few MB, for rows that contain whole files.

    By default a batch grows to 10,000 rows or 64 MB, and a worker allocates several times that
    without releasing it. Results are unaffected, and a user-set value is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def local_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently. The first failure cancels jobs not yet started."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
