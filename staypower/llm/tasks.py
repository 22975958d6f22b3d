"""Helpers for processing text with Python inside Spark tasks, in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from staypower.llm.columns import text_bytes


def apply_text_udf(
    func: Callable[[bytes], object], return_type: pa.DataType, column: str | None = None
) -> Column:
    """Apply `func` as an Arrow UDF to the UTF-8 bytes of `text`, or to another binary `column`."""

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return arrow_udf(apply_to_batch, from_arrow_type(return_type))(
        column or text_bytes()
    )


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to about `limit` bytes of a binary `column`, or elements of an array column."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for start, stop in split_by_size(
            length_func(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split `sizes` into (start, stop) index ranges, each summing to less than `limit` plus its last size."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]
