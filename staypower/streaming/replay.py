"""Replay historical sales as a live feed to test consumers of the live table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staypower.operators.sampling import IndexedSampler
from staypower.session import materialize
from staypower.streaming.live_table import LiveTransactions
from staypower.streaming.runner import TriggerConfig

# Assumes a 30-second trigger interval.
BATCHES_PER_HOUR = 120
BATCH_SIZE = 10


def start_replay(
    sampler: IndexedSampler,
    live_table: LiveTransactions,
    trigger: TriggerConfig = TriggerConfig(),
    batch_size: int = BATCH_SIZE,
    per_trigger: int = 1,
) -> StreamingQuery:
    """Insert the next `per_trigger` random batches on every trigger, indefinitely.

    Each batch is sampled independently from all sales and determined by its batch number, so a restart
    continues the same sequence of samples.
    """

    def sample_batches(ticks_df: DataFrame) -> DataFrame:
        # Materialize because the live table reads each batch more than once.
        return materialize(
            sampler.draw([tick.value + 1 for tick in ticks_df.collect()], batch_size)
        )

    rate_reader = sampler.stored.sparkSession.readStream.format("rate-micro-batch")
    return live_table.start(
        rate_reader.options(rowsPerBatch=per_trigger, numPartitions=1).load(),
        trigger,
        lines_of=sample_batches,
    )
