"""Connected components, using pointer jumping within a task and star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, when

from staypower.llm.storage import checkpoint_and_release
from staypower.operators.joins import join_lookup


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's updated root (the minimum node in its component) after adding edges (src, dst)."""
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (node, root) with node > root, return (node, root) for all but each component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., 2014). In practice this converges in a logarithmic
    number of iterations, even for long chains, and it never increases the edge count.
    """
    edges_df = checkpoint_and_release(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = _small_star_step(_large_star_step(edges_df))
    return edges_df


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    with_self_loops_df = edges_df.unionByName(
        edges_df.select(col("root").alias("node"), "root")
    )
    min_neighbors_df = _find_min_neighbors(with_self_loops_df).withColumnRenamed(
        "node", "root"
    )
    return checkpoint_and_release(
        join_lookup(edges_df, min_neighbors_df, "root", min_neighbors_df).select(
            "node", col("least").alias("root")
        )
    )


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors_df = _find_min_neighbors(edges_df)
    src_node = (
        when(col("root") == col("least"), col("node"))
        .otherwise(col("root"))
        .alias("node")
    )
    return checkpoint_and_release(
        join_lookup(edges_df, min_neighbors_df, "node", min_neighbors_df)
        .select(src_node, col("least").alias("root"))
        .distinct()
    )


def _find_min_neighbors(edges_df: DataFrame) -> DataFrame:
    return checkpoint_and_release(
        edges_df.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("count")
        )
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("end", "node")
    )
    return (
        endpoints_df.groupBy("node")
        .agg(((F.min("end") == 0) & (count("*") > 1)).alias("torn"))
        .where("torn")
        .isEmpty()
    )
