"""Helpers for reading streaming sources and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from staypower.sources.files import is_file

MAX_BATCH_BYTES = 64 * 2**30

# Late data is never dropped, so state never expires. Store it on disk in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger: run every `interval`, or with `catch_up`, process all available data and stop."""

    interval: str = "30 seconds"
    catch_up: bool = False


CATCH_UP = TriggerConfig(catch_up=True)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    return (
        _create_stream_reader(spark, max_bytes)
        .schema(schema)
        .parquet(_as_stream_path(spark, path))
    )


def stream_text(
    spark: SparkSession, path: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream text files from a directory recursively. A file is never split across micro-batches."""
    return _create_stream_reader(spark, max_bytes).text(
        _as_stream_path(spark, path), recursiveFileLookup=True
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and its zero-based batch ID.

    The checkpoint is stored in ``checkpoint`` under `folder`. After a restart the last batch may be replayed
    with the same ID, so `process_batch` must be idempotent and overwrite its earlier output for that ID.
    """
    spark = stream_df.sparkSession
    trigger_options = (
        {"availableNow": True}
        if trigger.catch_up
        else {"processingTime": trigger.interval}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    unset_keys = _STATE_DEFAULTS.keys() - spark.conf.getAll.keys()
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        return writer.option("checkpointLocation", checkpoint_folder(folder)).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint_folder(folder: str) -> str:
    """Return the checkpoint location for the job that uses `folder`."""
    return f"{folder}/checkpoint"


def _create_stream_reader(spark: SparkSession, max_bytes: int) -> DataStreamReader:
    # Raise maxFileAge: by default Spark skips files a week older than the newest, such as those restored from an archive.
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")


def _as_stream_path(spark: SparkSession, path: str) -> str:
    # The file source only accepts directories and globs, so wrap a single file name in a glob that matches only it.
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}" if is_file(spark, path) else path
