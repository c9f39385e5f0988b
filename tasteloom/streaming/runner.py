"""Streaming sources and the exactly-once sink shared by all streaming jobs."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tasteloom.session import session_settings
from tasteloom.sources.dataset import RATING_SCHEMA, REQUEST_SCHEMA
from tasteloom.sources.versioned import VersionedTable

# There is no watermark by default, so state grows with the data. RocksDB keeps it on disk instead of the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def rating_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ratings from the Parquet files that land in `input_dir`."""
    return _parquet_stream(spark, input_dir, RATING_SCHEMA, files_per_batch)


def request_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream requests from the Parquet files that land in `input_dir`."""
    return _parquet_stream(spark, input_dir, REQUEST_SCHEMA, files_per_batch)


def start_merge_stream(
    stream: DataFrame,
    table: VersionedTable,
    transform: Callable[
        [DataFrame, str], DataFrame | AbstractContextManager[DataFrame]
    ] = lambda batch, label: batch,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies `transform` to each micro-batch of `stream` and merges the result into `table`.

    The query processes the available data and stops, unless `every` sets a trigger interval such as "1 minute".
    The checkpoint is stored in the table's directory and each merge is labelled with its batch ID, so replaying a
    batch after a restart is idempotent. `transform` receives the label to make its own writes idempotent too.
    If its result depends on cached tables, it can return a context manager, which is exited after the merge.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if table.has(label):
            # Stateful operators save their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        # Spark disables adaptive query execution for stateful queries, but `transform` needs it to handle key skew.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            transformed = transform(batch, label)
            with (
                nullcontext(transformed)
                if isinstance(transformed, DataFrame)
                else transformed
            ) as changes:
                table.merge(changes, label)

    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK:
        state_settings = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        with session_settings(spark, state_settings):
            return writer.foreachBatch(merge_batch).start()


def _parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)
