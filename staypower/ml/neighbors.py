"""A k-nearest-neighbour self-join that avoids a cross join.

1. Partition the feature space into cells with similar point counts. Identical points are split by customer id.
2. Search for each query point's neighbours in its own cell.
3. Search other cells only if they are closer than the query's current k-th neighbour.

Cell boundaries come from a sample, which affects only task skew, never the resulting distances.
Each cell has dedicated tasks, so more points mean more tasks rather than larger ones.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    element_at,
    explode,
    expr,
    inline,
    lit,
    row_number,
)

from staypower.functions.chance import random_fraction
from staypower.ml.cells import (
    KDTree,
    to_point_matrix,
    place,
    search_remote_queries,
    search_local_queries,
)
from staypower.session import materialize
from staypower.settings import SEED
from staypower.sources.tables import create_local_df

# Small inputs are partitioned into FEW_CELLS cells of at least MIN_CELL_POINTS, large ones into cells of CELL_POINTS.
CELL_POINTS = 100_000
MIN_CELL_POINTS = 1_000
FEW_CELLS = 16

# Together, these cap the sample used to build the k-d tree at about 200 MB.
MAX_CELLS = 50_000
SAMPLE_PER_CELL = 32

_CELL_ASSIGNMENT_SCHEMA = (
    "customer_id bigint, point array<double>, seeks boolean, cell int"
)
_NEIGHBORS_SCHEMA = "neighbor_id array<bigint>, distance array<double>"


def nearest_neighbors(
    points: DataFrame,
    num_points: int,
    k: int,
    eps: float = 0.0,
    cell_points: int = CELL_POINTS,
    seekers: DataFrame | None = None,
) -> DataFrame:
    """Find the `k` nearest other customers for each of `num_points` rows (customer_id, point), by Euclidean distance.

    Returns customer_id, neighbor_rank (1-based), neighbor_id and distance. The search is exact unless `eps` is
    positive, which prunes the search space and allows a distance up to 1 + `eps` times the true distance at that
    rank. If `seekers` is given, only those customers are queried, but all customers remain candidates.
    """
    points = points.select("customer_id", "point")
    cell_points = max(cell_points, num_points // MAX_CELLS)
    tree = _build_kd_tree(points, max(num_points, 1), cell_points)
    local_results = _search_own_cells(_flag_query_points(points, seekers), tree, k, eps)
    candidates = (
        local_results.select("customer_id", "neighbor_id", "distance")
        .unionByName(_search_other_cells(local_results, k, eps, cell_points))
        .select("customer_id", inline(arrays_zip("neighbor_id", "distance")))
        .where(col("distance") < float("inf"))
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("distance", "neighbor_id")
    )
    ranked = candidates.select(
        "customer_id", rank.alias("neighbor_rank"), "neighbor_id", "distance"
    )
    return ranked.where(col("neighbor_rank") <= k)


def _flag_query_points(points: DataFrame, seekers: DataFrame | None) -> DataFrame:
    if seekers is None:
        return points.withColumn("seeks", lit(True))
    query_flags = (
        seekers.select("customer_id").distinct().withColumn("seeks", lit(True))
    )
    return points.join(query_flags, "customer_id", "left").fillna({"seeks": False})


def _build_kd_tree(points: DataFrame, num_points: int, cell_points: int) -> KDTree:
    num_cells = max(
        num_points / cell_points, min(num_points / MIN_CELL_POINTS, FEW_CELLS)
    )
    sample = points.where(
        random_fraction(SEED, "cells", "customer_id")
        < num_cells * SAMPLE_PER_CELL / num_points
    )
    return KDTree(
        to_point_matrix(sample.toArrow().sort_by("customer_id")),
        min(SAMPLE_PER_CELL, cell_points),
    )


def _search_own_cells(points: DataFrame, tree: KDTree, k: int, eps: float) -> DataFrame:
    assignments = points.mapInArrow(
        lambda batches: place(tree, batches), _CELL_ASSIGNMENT_SCHEMA
    )
    local_results = _group_by_task(assignments, tree.cell_count, "cell").applyInArrow(
        lambda group: search_local_queries(tree, k, eps, group),
        f"{_CELL_ASSIGNMENT_SCHEMA}, {_NEIGHBORS_SCHEMA}, other_cells array<int>",
    )
    return materialize(local_results)


def _search_other_cells(
    local_results: DataFrame, k: int, eps: float, cell_points: int
) -> DataFrame:
    """Run cross-cell queries. Cells with over `cell_points` queries are salted into separately searched batches."""
    search_radius = element_at("distance", -1).alias("reach")
    queries = local_results.select(
        "customer_id", "point", search_radius, explode("other_cells").alias("cell")
    )
    batch_plan, num_tasks = _plan_query_batches(queries, cell_points)
    salted_queries = queries.join(batch_plan, "cell").withColumn(
        "shift", expr("pmod(xxhash64(customer_id), shifts)")
    )
    candidates = local_results.select("customer_id", "point", "cell").join(
        batch_plan, "cell"
    )
    replicated_candidates = candidates.withColumn(
        "shift", expr("explode(sequence(0, shifts - 1))")
    )
    combined = salted_queries.unionByName(
        replicated_candidates, allowMissingColumns=True
    )
    return _group_by_task(
        combined.withColumn("task", expr("int(first_task + shift)")), num_tasks, "task"
    ).applyInArrow(
        lambda group: search_remote_queries(k, eps, group),
        f"customer_id bigint, {_NEIGHBORS_SCHEMA}",
    )


def _plan_query_batches(queries: DataFrame, cell_points: int) -> tuple[DataFrame, int]:
    """Return each queried cell's batch count (`shifts`) and task offset (`first_task`), plus the total task count."""
    plan, num_tasks = [], 0
    # Safe to collect: one row per cell, and the cell count is bounded by the sample size.
    for cell, num_batches in sorted(
        queries.groupBy("cell").agg(ceil(count("*") / cell_points)).collect()
    ):
        plan.append((cell, num_batches, num_tasks))
        num_tasks += num_batches
    return (
        broadcast(
            create_local_df(
                queries.sparkSession, plan, "cell int, shifts bigint, first_task int"
            )
        ),
        num_tasks,
    )


def _group_by_task(points: DataFrame, num_tasks: int, task_col: str) -> GroupedData:
    # The search is CPU-heavy per byte, so give each group its own partition instead of hashing and coalescing.
    return points.repartitionById(max(num_tasks, 1), task_col).groupBy(task_col)
