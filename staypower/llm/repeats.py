"""Exact substring deduplication by merging the Burrows-Wheeler transforms (BWTs) of shards.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the shorter substring
with the lowest hash. Equal windows have equal anchors, so only windows that share one need to be indexed together.

1. Split texts into *segments*, runs of windows with the same anchor, and drop anchors that occur only once.
2. Count identical segments, keyed by the 64-bit anchor and a 64-bit digest, and fetch one copy of each.
3. Partition segments by anchor into buckets of bounded size, shard each bucket round-robin, and merge the
   shards' BWTs. Rows that share a full window form an interval, which is a repeat if its count is at least two.
4. Join the repeated windows back to every copy of their segment.

An anchor with too many distinct segments for one bucket, such as at the edge of a very common passage, is split:
its segments are reprocessed with longer anchors, and finally with full windows. Very frequent segments are
pre-aggregated before any shuffle, and joins on them use join types that support Spark's skew optimization.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    inline,
    inline_outer,
    lit,
    lpad,
    octet_length,
    pmod,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from staypower.functions.numbers import sum_or_zero
from staypower.llm.bwt import merge, transform
from staypower.llm.columns import row_key, text_bytes
from staypower.llm.hashing import reduce_windows, hash_windows
from staypower.llm.storage import checkpoint_and_release
from staypower.llm.tasks import (
    mark_run_starts,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from staypower.session import broadcast_if_small, get_shuffle_partitions

MIN_REPEAT_BYTES = 200
BUCKET_BYTES = 1 << 18
SHARDS_PER_BUCKET = 4

# Long texts are hashed in chunks of this many windows. The position in the chunk is stored in a hash's low bits.
_STRIDE = 1 << 16
_POSITION_BITS = np.uint64((1 << 20) - 1)

_MAX_BROADCAST_ANCHORS = 1_000_000

_SEGMENT_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "anchor": pa.int64(),
        "digest": pa.int64(),
        "anchor_uses": pa.int8(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "kept": pa.binary()})


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the input.

    Returns per document: doc_id, n_bytes, the maximal removed `spans` (start, stop) and the `kept` bytes.
    All occurrences are removed, including the first, so duplicate texts and rows become empty. Occurrences may
    overlap or be in the same text, but never cross document boundaries. Texts shorter than `min_bytes`,
    including empty ones, are unchanged.
    """
    deduplicated = _with_repeats_removed(
        docs.select("doc_id", "text"), min_bytes, bucket_bytes, whole_characters=False
    )
    return deduplicated.select("row.doc_id", "n_bytes", "cut.*")


def strip_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Deduplicate `text` as in `remove_repeats`, keeping all rows and columns. Partial characters are dropped."""
    deduplicated = _with_repeats_removed(
        docs, min_bytes, BUCKET_BYTES, whole_characters=True
    )
    row = col("row").withField(
        "text", when(col("row.text").isNotNull(), col("cut.kept").cast("string"))
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _with_repeats_removed(
    docs: DataFrame, window_bytes: int, bucket_bytes: int, whole_characters: bool
) -> DataFrame:
    if not 2 <= window_bytes <= _STRIDE:
        raise ValueError(
            f"The length of a repeat must be between 2 and {_STRIDE} bytes"
        )
    texts = docs.select(
        row_key().alias("key"),
        text_bytes().alias("bytes"),
        lit(1).cast("long").alias("copies"),
    )
    anchor_lengths = sorted(
        {max(window_bytes // 4, 1), window_bytes - window_bytes // 12, window_bytes}
    )
    spans = _find_repeated_spans(texts, anchor_lengths, bucket_bytes)
    spans_by_key = checkpoint_and_release(
        spans.groupBy("key").agg(collect_set(struct("start", "stop")).alias("spans"))
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    text = text_bytes("row.text")

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans, strict=True)
        return pa.array(
            [
                _remove_spans(text.as_py(), text_spans.as_py() or [], whole_characters)
                for text, text_spans in pairs
            ],
            _REMOVAL_RESULT_TYPE,
        )

    return keyed_docs.join(spans_by_key.hint("shuffle_hash"), "key", "left").select(
        "row",
        octet_length(text).cast("long").alias("n_bytes"),
        remove_spans_udf(text, sort_array("spans")).alias("cut"),
    )


def _find_repeated_spans(
    texts: DataFrame, anchor_lengths: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans (key, start, stop) of the repeated windows in `texts` (key, bytes, copies)."""
    window_bytes, (anchor_bytes, *remaining_lengths) = (
        anchor_lengths[-1],
        anchor_lengths,
    )
    segments = _segments_with_shared_anchors(texts, window_bytes, anchor_bytes)
    distinct_segments = _fetch_distinct_segments(segments, texts)
    anchor_sizes = checkpoint_and_release(
        distinct_segments.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("size"))
    )
    is_skewed = (col("size") > bucket_bytes) & bool(remaining_lengths)
    total_bytes, has_skew = anchor_sizes.agg(
        sum_or_zero(col("size"), ~is_skewed), bool_or(is_skewed)
    ).first()
    num_buckets = total_bytes // bucket_bytes + 1

    if has_skew:
        skewed_anchors = broadcast_if_small(
            anchor_sizes.where(is_skewed).select("anchor"), _MAX_BROADCAST_ANCHORS
        )
        repeats = _search_buckets(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti"),
            window_bytes,
            num_buckets,
        )
        repeats = repeats.union(
            _find_repeated_spans(
                distinct_segments.join(skewed_anchors, "anchor", "left_semi"),
                remaining_lengths,
                bucket_bytes,
            )
        )
    else:
        repeats = _search_buckets(distinct_segments, window_bytes, num_buckets)

    # All windows of a segment overlap, so its repeated windows form a single span.
    segment_spans = repeats.groupBy(col("key").alias("segment")).agg(
        F.min("start").alias("from"), F.max("stop").alias("to")
    )
    return segments.join(
        checkpoint_and_release(segment_spans).hint("shuffle_hash"), "segment"
    ).select(
        "key",
        (col("start") + col("from")).alias("start"),
        (col("start") + col("to")).alias("stop"),
    )


def _segments_with_shared_anchors(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    segment_array = apply_text_udf(
        lambda text: list(_extract_segments(text, window_bytes, anchor_bytes)),
        pa.list_(_SEGMENT_TYPE),
        "bytes",
    )
    segments = checkpoint_and_release(
        texts.select("key", "copies", segment_array.alias("cut"))
    ).select("key", "copies", inline("cut"))
    anchor_count = F.sum(col("copies") * col("anchor_uses")).alias("uses")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(anchor_count)
        .where(col("uses") > 1)
        .select("anchor")
    )
    segment_key = unhex(
        concat(*(lpad(F.hex(column), 16, "0") for column in ("anchor", "digest")))
    ).alias("segment")
    candidates = segments.join(
        checkpoint_and_release(shared_anchors).hint("shuffle_hash"),
        "anchor",
        "left_semi",
    )
    return checkpoint_and_release(
        candidates.select("key", "start", "length", "copies", "anchor", segment_key)
    )


def _fetch_distinct_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment: its segment key as `key`, anchor, bytes and number of copies."""
    first_occurrence = F.min(struct("key", "start", "length")).alias("first")
    segment_counts = segments.groupBy("segment", "anchor").agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    slice_spec = struct("segment", "anchor", "copies", "first.start", "first.length")
    slices_by_key = segment_counts.groupBy("first.key").agg(
        collect_list(slice_spec).alias("wishes")
    )
    segment_bytes = arrow_udf(_slice_texts, "array<binary>")(
        "bytes", "wishes.start", "wishes.length"
    ).alias("bytes")
    sliced_texts = (
        texts.select("key", "bytes")
        .join(slices_by_key.hint("shuffle_hash"), "key")
        .select("wishes", segment_bytes)
    )
    segment_rows = sliced_texts.select(
        inline_outer(arrays_zip("wishes", "bytes"))
    ).select("wishes.*", "bytes")
    # Duplicate input rows share a join key and each produce a match, so deduplicate the result.
    return checkpoint_and_release(
        segment_rows.select(
            col("segment").alias("key"), "anchor", "bytes", "copies"
        ).distinct()
    )


def _search_buckets(
    distinct_segments: DataFrame, window_bytes: int, num_buckets: int
) -> DataFrame:
    # Merging is expensive per byte, so assign buckets to partitions round-robin instead of hashing and coalescing.
    num_partitions = get_shuffle_partitions(distinct_segments.sparkSession)
    bucket = pmod(xxhash64("anchor"), lit(num_buckets))
    bucketed_segments = distinct_segments.withColumns(
        {"bucket": bucket, "task": (bucket % num_partitions).cast("int")}
    )
    return (
        bucketed_segments.repartitionById(num_partitions, "task")
        .groupBy("task", "bucket")
        .applyInArrow(
            lambda segments: _search_bucket(segments, window_bytes),
            "key binary, start int, stop int",
        )
    )


def _extract_segments(
    text: bytes, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield (start, length, anchor, digest, anchor_uses) for each segment of `text`.

    `anchor_uses` is 2 if the anchor recurs within the segment, since its windows may then duplicate each other.
    """
    for offset in range(0, len(text) - window_bytes + 1, _STRIDE):
        chunk = text[offset : offset + _STRIDE + window_bytes - 1]
        hashes = hash_windows(np.frombuffer(chunk, np.uint8), anchor_bytes)
        indexed_hashes = hashes & ~_POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchor_positions = (
            reduce_windows(indexed_hashes, window_bytes - anchor_bytes + 1, np.minimum)
            & _POSITION_BITS
        ).view(np.int64)
        anchors = hashes.view(np.int64)[anchor_positions]
        for run_start, run_stop in pairwise(
            [*np.flatnonzero(mark_run_starts(anchors)).tolist(), len(anchors)]
        ):
            for first in range(run_start, run_stop, window_bytes):
                last = min(first + window_bytes, run_stop) - 1
                digest = xxhash.xxh3_64_intdigest(
                    chunk[first : last + window_bytes]
                ) - (1 << 63)
                anchor_uses = (
                    1
                    if anchor_positions.item(first) == anchor_positions.item(last)
                    else 2
                )
                yield offset + first, last - first + window_bytes, anchors.item(
                    first
                ), digest, anchor_uses


def _search_bucket(segments: pa.Table, window_bytes: int) -> pa.Table:
    # Spread each anchor's segments across shards, so that long matches are handled by the merge step.
    anchor_order = np.argsort(segments["anchor"].to_numpy())
    shard_tables = [
        segments.take(anchor_order[shard::SHARDS_PER_BUCKET])
        for shard in range(SHARDS_PER_BUCKET)
    ]
    shards = [b"".join(table["bytes"].to_pylist()) for table in shard_tables]
    transforms = [transform(shard) for shard in shards]
    merged = merge([bwt.symbols for bwt in transforms], window_bytes)
    shard_offsets = lengths_to_offsets(map(len, shards))
    positions = np.concatenate(
        [bwt.positions + offset for bwt, offset in zip(transforms, shard_offsets)]
    )[merged.interleave]

    # Weight each suffix by its segment's occurrence count, or by zero if its window extends past the segment.
    segments = pa.concat_tables(shard_tables)
    starts = lengths_to_offsets(map(len, segments["bytes"].to_pylist()))
    num_windows = np.diff(starts) - window_bytes + 1
    counts = np.zeros(starts[-1] + 1, np.int64)
    counts[concat_ranges(starts[:-1], num_windows)] = np.repeat(
        segments["copies"].to_numpy(), num_windows
    )
    interval_ids = np.cumsum(merged.common < window_bytes)
    is_repeated = np.zeros(len(counts), bool)
    is_repeated[positions] = (
        np.bincount(interval_ids, counts[positions])[interval_ids] > 1
    )

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated & (counts > 0), prepend=False))
        .reshape(-1, 2)
        .T
    )
    segment_indices = np.searchsorted(starts, run_starts, "right") - 1
    bounds = {
        "start": run_starts - starts[segment_indices],
        "stop": run_stops - 1 + window_bytes - starts[segment_indices],
    }
    return pa.table(
        {
            "key": segments["key"].take(segment_indices),
            **{name: bound.astype(np.int32) for name, bound in bounds.items()},
        }
    )


def _slice_texts(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), starts.to_pylist(), lengths.to_pylist(), strict=True)
    slices = [
        [text[start : start + length] for start, length in zip(*spans, strict=True)]
        for text, *spans in rows
    ]
    return pa.array(slices, pa.list_(pa.binary()))


def _remove_spans(
    text: bytes, sorted_spans: list[dict], whole_characters: bool
) -> dict:
    merged_spans = []
    for span in sorted_spans:
        if merged_spans and span["start"] <= merged_spans[-1]["stop"]:
            merged_spans[-1]["stop"] = max(merged_spans[-1]["stop"], span["stop"])
        else:
            merged_spans.append(span)
    bounds = [
        0,
        *(bound for span in merged_spans for bound in span.values()),
        len(text),
    ]
    remaining_parts = [
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    if whole_characters and merged_spans:
        remaining_parts = [
            part.decode(errors="ignore").encode() for part in remaining_parts
        ]
    return {"spans": merged_spans, "kept": b"".join(remaining_parts)}
