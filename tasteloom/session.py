"""Session configuration, shared scratch space and concurrent Spark actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from posixpath import normpath
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Joined rows often feed expensive dot products, so split skewed partitions at lower thresholds than the defaults.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The JVM takes seconds to optimise the code generated for vector sums, so avoid evicting it from the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("tasteloom").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is CPU-bound rather than I/O-bound."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder until the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or normpath(urlparse(configured_dir).path).lstrip(".") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="tasteloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize `df` like `checkpoint`, but as Parquet, for accurate size statistics and column pruning."""
    return _materialize_to_parquet(df, scratch_folder(df.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `scratch_table` for large intermediate results, which are deleted on exit.

    Within the block, each action also cleans up its shuffle files as soon as it finishes, so that a multi-step job
    needs only as much disk space as its largest step.
    """
    folder = scratch_folder(spark, "workspace")
    try:
        with session_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield lambda df: _materialize_to_parquet(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
