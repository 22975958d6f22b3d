"""Streaming deduplication that avoids the skew of shuffling every duplicate of a row to one task."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Nulls compare as equal.

    Unlike the batch version, streaming ``dropDuplicates`` does no partial aggregation before the shuffle.
    Rows are therefore first deduplicated within each Arrow batch (up to 10,000 rows by default).
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
