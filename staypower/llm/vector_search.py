"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

Each vector is split into segments of w components and summarized by sqrt(w) times each segment's mean and
standard deviation. The distance between two summaries is a lower bound on the distance between their vectors
(Hwang, Han and Ahn, 2012). A summary has the same norm as its vector, which gives an upper bound on the
score: q.x <= summary(q).summary(x).

Queries and candidates are both partitioned into blocks of bounded size, and each pair of blocks (a tile) is
one unit of work. Neither side is broadcast, so both can be arbitrarily large.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from staypower.session import materialize, get_shuffle_partitions

SEGMENT_WIDTHS = (16, 4, 2)
BLOCK_COMPONENTS = 1 << 21

_QUERY_BATCH_SIZE = 128
_COMPONENT_BATCH_SIZE = 1 << 15
# Inner products cannot overflow int64 while squared norms stay below this limit.
_MAX_SQUARED_NORM = 2.0**62
_NO_SCORE = -np.iinfo(np.int64).max


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x), and materialize vec_id and `vector`.

    Drops rows with a null id or vector, and vectors with a component that is null, non-finite or large
    enough for a score to overflow int64. Duplicate ids keep the lexicographically smallest vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Also rejects nulls and NaNs: a null component makes the sum null, and NaN compares greater than any number.
    is_valid = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_NORM
    )
    vectors = embeddings.where(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return materialize(vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, as query_id, rank (1-based), vec_id and score.

    Both inputs must come from `quantize`. Candidates with the query's own id are excluded, and ties are
    broken by ascending id. Shorter vectors are zero-padded.
    """
    num_tasks = get_shuffle_partitions(queries.sparkSession)
    grid_rows = _count_blocks(queries, block_components)
    grid_columns = max(
        _count_blocks(candidates, block_components), math.ceil(num_tasks / grid_rows)
    )

    def replicate_to_tiles(
        vectors: DataFrame,
        axis: str,
        num_blocks: int,
        other_axis: str,
        num_replicas: int,
    ) -> DataFrame:
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).alias(axis)
        other_block_id = explode(sequence(lit(0), lit(num_replicas - 1))).alias(
            other_axis
        )
        return vectors.select(
            "vec_id",
            "vector",
            lit(axis == "row").alias("is_query"),
            block_id,
            other_block_id,
        )

    tile_id = col("row") * grid_columns + col("column")
    matches_df = (
        replicate_to_tiles(queries, "row", grid_rows, "column", grid_columns)
        .unionByName(
            replicate_to_tiles(candidates, "column", grid_columns, "row", grid_rows)
        )
        .withColumn("task", (tile_id % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "row", "column")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def summarize_segments(vectors: np.ndarray, width: int) -> np.ndarray:
    """Return the scaled means and standard deviations of each vector's segments of `width` components."""
    segments = vectors.reshape(len(vectors), vectors.shape[1] // width, width)
    return np.sqrt(width) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


@dataclass(frozen=True)
class _Block:
    ids: np.ndarray
    vectors: np.ndarray
    summaries: list[np.ndarray]

    def __getitem__(self, rows: slice) -> Self:
        return type(self)(
            self.ids[rows],
            self.vectors[rows],
            [summary[rows] for summary in self.summaries],
        )

    def __len__(self) -> int:
        return len(self.ids)

    def lengths(self) -> np.ndarray:
        return np.linalg.norm(self.summaries[0], axis=1)


def _count_blocks(vectors: DataFrame, block_components: int) -> int:
    count, dimensions = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return max(1, math.ceil(count * (dimensions or 1) / block_components))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by([("is_query", "descending"), ("vec_id", "ascending")])
    sizes = pc.list_value_length(tile["vector"]).to_numpy()
    dimensions = max(1, math.ceil(sizes.max() / SEGMENT_WIDTHS[0])) * SEGMENT_WIDTHS[0]
    vectors = np.zeros((len(tile), dimensions), np.int64)
    vectors[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(
        tile["vector"]
    ).to_numpy()
    block = _Block(
        tile["vec_id"].to_numpy(),
        vectors,
        [summarize_segments(vectors, width) for width in SEGMENT_WIDTHS],
    )

    num_queries = pc.sum(tile["is_query"]).as_py()
    queries = block[:num_queries]
    candidates = block[num_queries:]
    matches = [
        _scan_candidates(queries[i : i + _QUERY_BATCH_SIZE], candidates, k)
        for i in range(0, num_queries, _QUERY_BATCH_SIZE)
    ]
    return pa.table(
        list(np.hstack([np.empty((3, 0), np.int64), *matches])),
        ["query_id", "vec_id", "score"],
    )


def _scan_candidates(queries: _Block, candidates: _Block, k: int) -> np.ndarray:
    """Find each query's top `k`, scanning candidates by ascending id in batches that grow as the thresholds rise."""
    scores = np.full((len(queries), k), _NO_SCORE)
    ids = np.zeros((len(queries), k), np.int64)
    start = 0
    max_batch_size = max(1, _COMPONENT_BATCH_SIZE // candidates.vectors.shape[1])
    while start < len(candidates):
        batch = candidates[start : start + min(start + k, max_batch_size)]
        start += len(batch)
        query_idx, candidate_idx = _prune_candidates(queries, batch, scores[:, -1])
        exact_scores = np.einsum(
            "ij,ij->i", queries.vectors[query_idx], batch.vectors[candidate_idx]
        )

        merged_query_idx = np.concatenate(
            [np.repeat(np.arange(len(queries)), k), query_idx]
        )
        scores = np.append(scores, exact_scores)
        ids = np.append(ids, batch.ids[candidate_idx])
        order = np.lexsort((ids, -scores, merged_query_idx))
        top_idx = order[
            np.searchsorted(merged_query_idx[order], np.arange(len(queries)))[:, None]
            + np.arange(k)
        ]
        scores, ids = scores[top_idx], ids[top_idx]
    has_score = scores > _NO_SCORE
    return np.stack(
        [queries.ids[np.nonzero(has_score)[0]], ids[has_score], scores[has_score]]
    )


def _prune_candidates(
    queries: _Block, candidates: _Block, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of the (query, candidate) pairs that pass every upper-bound check.

    Scores are integers and earlier candidates win ties, so a pair must exceed its threshold by at least 1.
    """
    min_scores = (
        thresholds + 1.0 - 1e-9 * queries.lengths() * candidates.lengths().max()
    )
    keep_mask = queries.ids[:, None] != candidates.ids
    for query_summaries, candidate_summaries in zip(
        queries.summaries, candidates.summaries, strict=True
    ):
        rows = keep_mask.any(axis=1)
        columns = keep_mask.any(axis=0)
        keep_mask[np.ix_(rows, columns)] &= (
            query_summaries[rows] @ candidate_summaries[columns].T
            >= min_scores[rows, None]
        )
    return np.nonzero(keep_mask)
