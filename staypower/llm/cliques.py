"""Detect large cliques of near duplicates without pairwise comparisons.

Given any shingle set C and Jaccard threshold t, a text with m shingles missing from C and e extra shingles has
a *distance* of m + t * e. Two texts have an intersection of at least |C| - m1 - m2 and a union of at most
|C| + e1 + e2, so they meet the threshold if their distances sum to at most (1 - t) * |C|. All texts within half
that bound therefore form a *clique*, at the cost of one comparison per text.

The *centroid* C of a candidate cluster (the `crowd` column) holds the shingles found in most of its sampled
texts. A poor choice of cluster or centroid only shrinks the clique and leaves more pairs to compare.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from staypower.functions.numbers import sum_or_zero
from staypower.llm.minhash import SimilarityConfig, hash_shingles
from staypower.llm.node_blocks import count_required_blocks, join_texts
from staypower.llm.storage import checkpoint_and_release
from staypower.operators.joins import join_lookup
from staypower.session import get_shuffle_partitions
from staypower.sources.tables import create_local_df

# Maximum number of texts sampled per cluster to compute its centroid.
_CENTROID_SAMPLE_SIZE = 9
# Exclude texts exactly on the distance bound so rounding errors can't create false matches.
_ROUNDING_TOLERANCE = 1e-9


def find_cliques(
    members_df: DataFrame,
    nodes_df: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Find cliques among the members of buckets too large to fit in one block.

    Return one row per clique member: `node`, `clique` (minimum node ID) and `links` (other members' document count).
    """
    oversized_df = members_df.where(col("bucket_room") > block_size)
    if oversized_df.isEmpty():
        return create_local_df(
            members_df.sparkSession, [], "node long, clique long, links long"
        )
    clusters_df = checkpoint_and_release(
        _assign_candidate_clusters(oversized_df).join(
            nodes_df.select("node", "key", "count", "room"), "node"
        )
    )
    matched_df = _filter_near_centroid(clusters_df, docs, similarity, block_size)
    agg_exprs = (
        F.min("node").alias("clique"),
        F.sum("count").alias("documents"),
        count("*").alias("count"),
    )
    cliques_df = checkpoint_and_release(matched_df.groupBy("crowd").agg(*agg_exprs))
    assigned_df = join_lookup(matched_df, cliques_df.drop("count"), "crowd", cliques_df)
    return checkpoint_and_release(
        assigned_df.select(
            "node", "clique", (col("documents") - col("count")).alias("links")
        )
    )


def compute_centroid(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that appear in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def is_near_centroid(
    shingles: np.ndarray, centroid: np.ndarray, threshold: float
) -> bool:
    """Check whether a set is close enough to the centroid to meet `threshold` with every other such set."""
    overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
    distance = len(centroid) - overlap + threshold * (len(shingles) - overlap)
    return 2 * distance < (1 - threshold - _ROUNDING_TOLERANCE) * len(centroid)


def _assign_candidate_clusters(oversized_df: DataFrame) -> DataFrame:
    """Assign clusters by vote: each node votes for its largest bucket, then adopts that bucket's most common vote."""
    largest_bucket = F.max(struct("bucket_room", "bucket"))["bucket"].alias("pick")
    node_buckets_df = checkpoint_and_release(
        oversized_df.groupBy("node").agg(
            largest_bucket, collect_list("bucket").alias("buckets")
        )
    )
    votes_df = (
        node_buckets_df.select("pick", explode("buckets").alias("bucket"))
        .groupBy("bucket", "pick")
        .count()
    )
    cluster_id = F.max(struct("count", "pick"))["pick"].alias("crowd")
    node_count = sum_or_zero(col("count"), col("pick") == col("bucket")).alias("count")
    bucket_clusters_df = checkpoint_and_release(
        votes_df.groupBy("bucket").agg(cluster_id, node_count)
    )
    largest_buckets_df = node_buckets_df.select("node", col("pick").alias("bucket"))
    return join_lookup(
        largest_buckets_df,
        bucket_clusters_df.drop("count"),
        "bucket",
        bucket_clusters_df,
    ).select("node", "crowd")


def _filter_near_centroid(
    clusters_df: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Keep nodes near their cluster's centroid. Samples are replicated so every block computes the same centroid."""

    def filter_block(block: pa.Table) -> pa.Table:
        samples = block.filter(block["witness"])
        candidates = block.filter(pc.invert(block["witness"]))
        centroid = compute_centroid(
            [
                hash_shingles(text.as_py(), similarity.shingle_words)
                for text in samples["bytes"]
            ]
        )
        shingle_sets = (
            hash_shingles(text.as_py(), similarity.shingle_words)
            for text in candidates["bytes"]
        )
        is_near = np.array(
            [
                is_near_centroid(shingles, centroid, similarity.threshold)
                for shingles in shingle_sets
            ],
            bool,
        )
        return candidates.select(["crowd", "node", "count"]).filter(is_near)

    num_blocks = count_required_blocks(count("*"), F.sum("room"), block_size).alias(
        "blocks"
    )
    cluster_sizes_df = checkpoint_and_release(
        clusters_df.groupBy("crowd").agg(num_blocks, count("*").alias("count"))
    )
    members_df = join_lookup(
        clusters_df, cluster_sizes_df.drop("count"), "crowd", cluster_sizes_df
    )
    candidates_df = members_df.select(
        "crowd", "key", "node", "count", pmod(xxhash64("node"), "blocks").alias("block")
    )
    sample_groups = members_df.groupBy(
        "crowd", "blocks", pmod(xxhash64("key"), lit(_CENTROID_SAMPLE_SIZE))
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    samples_df = sample_groups.agg(F.min("key").alias("key")).select(
        "crowd", "key", block_ids
    )

    combined_df = checkpoint_and_release(
        candidates_df.unionByName(samples_df, allowMissingColumns=True).withColumn(
            "witness", isnull("node")
        )
    )
    partitioned_df = join_texts(combined_df, docs).repartition(
        get_shuffle_partitions(docs.sparkSession), "crowd", "block"
    )
    return checkpoint_and_release(
        partitioned_df.groupBy("crowd", "block").applyInArrow(
            filter_block, "crowd long, node long, count long"
        )
    )
