"""The working space that jobs share with their executors, below ``spark.checkpoint.dir``."""

import atexit
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wavebook import storage

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

# Tracks temporary directories created by this process and deletes them on exit.
_cleanup_stack = ExitStack()
atexit.register(_cleanup_stack.close)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a path."""
    sc = spark.sparkContext
    jvm_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path against the cluster's default file system so it resolves consistently."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def unique_name() -> str:
    """Generate a unique name for a run's output. Names sort by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir
            or _cleanup_stack.enter_context(
                tempfile.TemporaryDirectory(prefix="wavebook-")
            )
        )
    return qualify_path(
        spark, configured_dir or posixpath.dirname(sc.getCheckpointDir())
    )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{shared_folder(spark)}/{prefix}-{unique_name()}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory in the shared directory and delete it when the context exits."""
    temp_dir = new_folder(spark, prefix)
    filesystem, fs_path = storage.resolve_filesystem(temp_dir)
    filesystem.create_dir(fs_path)
    try:
        yield temp_dir
    finally:
        if storage.exists(temp_dir):
            filesystem.delete_dir(fs_path)


def process_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory that lasts until process exit, for data that is read lazily."""
    return _cleanup_stack.enter_context(scratch_folder(spark, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_partitioning(df: DataFrame) -> DataFrame:
    """Run :func:`checkpoint`, preserving partitioning so joins only shuffle the other side.

    Adaptive plans do not expose their output partitioning, so AQE is disabled during planning.
    """
    conf = df.sparkSession.conf
    original_aqe_setting = conf.get(_ADAPTIVE_SETTING)
    conf.set(_ADAPTIVE_SETTING, False)
    try:
        df._jdf.queryExecution().executedPlan()
    finally:
        conf.set(_ADAPTIVE_SETTING, original_aqe_setting)
    return checkpoint(df)


def drop_size_estimates(df: DataFrame) -> DataFrame:
    """Return the same rows with the optimizer's size estimate reset to unknown.

    A checkpoint retains its plan's size estimate, and a self-join squares it. In iterative jobs,
    the estimate quickly grows to millions of digits and planning takes longer than execution.
    """
    spark = df.sparkSession
    jdf = spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema())
    return DataFrame(jdf, spark)
