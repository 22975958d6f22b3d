"""Random batch sampling, for replaying historical data as a stream.

Sampling needs no unique key and is independent of input order: rows are sorted by a hash of their content
(the `_lot` column). Each draw is a position in that order, determined only by the seed and the batch number.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, floor, from_json, lit

from staypower.functions.chance import random_fraction
from staypower.session import get_shuffle_partitions
from staypower.settings import SEED
from staypower.sources.files import is_file, write_parquet
from staypower.sources.tables import create_local_df

# Sort keys are split into 2**bits buckets, with increasing bits, until no sampled bucket exceeds this row count.
MAX_BUCKET_ROWS = 256
_BUCKET_BITS = (16, 24, 32, 40, 48)

# Skew threshold: only duplicates can make a bucket exceed twice the average size by this many rows.
CROWD_ROWS = 10_000


def sample_batches(
    df: DataFrame, batches: int, size: int, seed: int = SEED
) -> DataFrame:
    """Sample independent batches of `size` rows each, uniformly and without replacement within a batch.

    Row counts alone narrow each draw down to a small bucket. Only rows in those buckets are shuffled, with
    duplicates collapsed, so the number of shuffled rows doesn't grow with the table.
    """
    spark = df.sparkSession
    columns = df.columns
    sort_key = col("_lot")
    candidates = df.withColumn("_lot", _random_sort_key(df, seed))
    draws = None
    for prev_bits, bits in zip((0, *_BUCKET_BITS), _BUCKET_BITS, strict=False):
        candidates = candidates.withColumn("_bucket", floor(sort_key * 2.0**bits))
        stats = (
            candidates.groupBy("_bucket")
            .agg(F.count("*"), F.min(sort_key) < F.max(sort_key))
            .toArrow()
            .sort_by("_bucket")
        )
        buckets, sizes, splittable = (column.to_numpy() for column in stats.columns)
        starts = np.cumsum(sizes) - sizes
        if draws is None:
            draws = _sample_positions(
                int(sizes.sum()), range(1, batches + 1), size, seed
            )
            draw_buckets = np.zeros(len(draws), np.int64)
            offsets = draws[:, 2]
        positions = (
            starts[np.searchsorted(buckets >> (bits - prev_bits), draw_buckets)]
            + offsets
        )
        bucket_indexes = np.searchsorted(starts, positions, side="right") - 1
        draw_buckets = buckets[bucket_indexes]
        offsets = positions - starts[bucket_indexes]
        locations = np.column_stack([draws[:, :2], draw_buckets, offsets]).tolist()
        draws_df = broadcast(
            create_local_df(
                spark,
                locations,
                "batch_no int, draw_no int, _bucket bigint, _index bigint",
            )
        )
        candidates = candidates.join(draws_df, "_bucket", "semi")
        if not (splittable & (sizes > MAX_BUCKET_ROWS))[bucket_indexes].any():
            break

    deduplicated = candidates.groupBy("_bucket", sort_key, *columns).agg(
        F.count("*").alias("copies")
    )
    window = (
        Window.partitionBy("_bucket")
        .orderBy(sort_key, *columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = deduplicated.withColumn("rows_so_far", F.sum("copies").over(window))
    matches_draw = (col("rows_so_far") - col("_index")).between(1, col("copies"))
    return (
        cumulative.join(draws_df, "_bucket")
        .where(matches_draw)
        .select("batch_no", "draw_no", *columns)
    )


@dataclass(frozen=True)
class IndexedSampler:
    """Sampler that indexes and stores rows once, so any `sample_batches` batch reads only a few Parquet pages."""

    stored: DataFrame
    count: int
    seed: int

    @classmethod
    def open(cls, df: DataFrame, path: str, seed: int = SEED) -> Self:
        """Open the indexed copy of `df` under `path`, writing it first if no earlier run has completed it."""
        spark = df.sparkSession
        path = f"{path}/seed={seed}"
        if not is_file(spark, f"{path}/_SUCCESS"):
            write_parquet(_with_positions(df, seed), path)
        stored = spark.read.parquet(path)
        return cls(stored, stored.agg(F.max("last_position") + 1).first()[0] or 0, seed)

    def draw(self, batches: Iterable[int], size: int) -> DataFrame:
        """Return the sampled rows for a small set of 1-based batch numbers."""
        draws = _sample_positions(self.count, batches, size, self.seed).tolist()
        predicate = " OR ".join(
            f"first_position <= {position} AND last_position >= {position}"
            for *_, position in draws
        )
        matching_draws = F.filter(
            from_json(lit(json.dumps(draws)), "array<array<bigint>>"),
            lambda draw: draw[2].between(col("first_position"), col("last_position")),
        )
        # `predicate` enables Parquet page skipping but is slow per row, so a set lookup filters out most rows first.
        first_pos = col("first_position")
        prefilter = first_pos.isin([position for *_, position in draws]) | (
            first_pos < col("last_position")
        )
        sampled = self.stored.where(prefilter & expr(predicate or "false")).withColumn(
            "_draw", explode(matching_draws)
        )
        id_columns = expr("int(_draw[0]) AS batch_no"), expr("int(_draw[1]) AS draw_no")
        return sampled.select(*id_columns, *self.stored.columns[2:])


def _with_positions(df: DataFrame, seed: int) -> DataFrame:
    """Order rows by their random sort key and prepend the `first_position` and `last_position` each one covers.

    Bucket start positions come from row counts, so the rows are shuffled only once. Duplicates in skewed
    buckets are collapsed into one row.
    """
    spark = df.sparkSession
    num_buckets = 2 ** _BUCKET_BITS[0]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn("_lot", _random_sort_key(df, seed)).withColumn(
        "_bucket", floor(col("_lot") * num_buckets)
    )
    buckets, sizes = (
        column.to_numpy()
        for column in bucketed.groupBy("_bucket")
        .count()
        .toArrow()
        .sort_by("_bucket")
        .columns
    )
    starts = spark.createDataFrame(
        pa.table({"_bucket": buckets, "_start": np.cumsum(sizes) - sizes})
    )
    weighted = bucketed.withColumn("_copies", lit(1))
    if skewed_buckets := buckets[
        sizes > 2 * sizes.sum() / num_buckets + CROWD_ROWS
    ].tolist():
        is_skewed = col("_bucket").isin(skewed_buckets)
        deduplicated = (
            bucketed.where(is_skewed)
            .groupBy(bucketed.columns)
            .agg(F.count("*").alias("_copies"))
        )
        weighted = weighted.where(~is_skewed).unionByName(deduplicated)

    partitioned = weighted.withColumn(
        "_task", expr(f"int(_bucket * {num_partitions} DIV {num_buckets})")
    ).repartitionById(num_partitions, "_task")
    window = Window.partitionBy("_bucket", "_task").orderBy("_lot", *df.columns)
    cumulative = partitioned.withColumn(
        "_so_far",
        F.sum("_copies").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    bounds = expr("_start + _so_far - _copies AS first_position"), expr(
        "_start + _so_far - 1 AS last_position"
    )
    return cumulative.join(broadcast(starts), "_bucket", "left").select(
        *bounds, *df.columns
    )


def _random_sort_key(df: DataFrame, seed: int) -> Column:
    return random_fraction(seed, "draw", *df.columns)


def _sample_positions(
    num_rows: int, batches: Iterable[int], size: int, seed: int
) -> np.ndarray:
    """Return one (batch number, draw number, 0-based position) row per draw."""
    draws = [
        (batch, draw, position)
        for batch in batches
        for draw, position in enumerate(
            np.random.default_rng([seed, batch]).choice(
                num_rows, min(size, num_rows), False
            ),
            1,
        )
    ]
    return np.array(draws, np.int64).reshape(-1, 3)
