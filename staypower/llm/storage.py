"""Checkpointing for intermediate results, so they survive executor loss without retaining shuffle files."""

from pyspark.sql import DataFrame

from staypower.session import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and clean up its upstream shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created.
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(cleanup_enabled_df)
