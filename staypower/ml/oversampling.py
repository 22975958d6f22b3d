"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zip_with

from staypower.functions.chance import random_below, random_fraction
from staypower.ml.neighbors import nearest_neighbors
from staypower.ml.splitting import ClassSizes, get_class_sizes, get_minority_class
from staypower.operators.ranking import RangePartitionedOrdering
from staypower.reporting import log
from staypower.session import materialize
from staypower.settings import Training

# Lineage columns that record how a synthetic row was generated.
_ORIGIN_TYPES = {"draw_no": "bigint", "neighbor_id": "bigint", "gap": "double"}


def minority_neighbors(points: DataFrame, k: int, eps: float = 0.0) -> DataFrame:
    """Find each minority-class customer's `k` nearest neighbours within that class."""
    sizes = get_class_sizes(points)
    minority = get_minority_class(sizes)
    return nearest_neighbors(
        points.where(col("churned") == minority), sizes[minority], k, eps
    )


def balanced_sizes(sizes: ClassSizes) -> ClassSizes:
    """Return the class sizes after oversampling. Classes with fewer than two rows can't be interpolated."""
    return {
        label: max(sizes.values()) if size > 1 else size
        for label, size in sizes.items()
    }


def oversample(
    points: DataFrame, sizes: ClassSizes, training: Training = Training()
) -> DataFrame:
    """Add synthetic minority-class rows to (customer_id, churned, point) until the classes are balanced.

    Each row is interpolated at a random fraction `gap` between a random customer and one of their nearest
    neighbours (`neighbor_id`), and is identified by `draw_no`. Original rows have nulls in those three columns.
    """
    minority = get_minority_class(sizes)
    new_sizes = balanced_sizes(sizes)
    log.info("Class sizes before balancing: %s; after: %s", sizes, new_sizes)
    customers = points.select("customer_id", "churned", "point")
    real = customers.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in _ORIGIN_TYPES.items()}
    )
    if new_sizes == sizes:
        return real
    parents = customers.where(col("churned") == minority)
    return real.unionByName(
        _generate_synthetic_rows(
            parents, sizes[minority], new_sizes[minority] - sizes[minority], training
        )
    )


def _generate_synthetic_rows(
    parents: DataFrame, num_parents: int, num_samples: int, training: Training
) -> DataFrame:
    sampled_parents = materialize(
        _sample_parents(parents, num_parents, num_samples, training)
    )
    neighbors = nearest_neighbors(
        parents, num_parents, training.neighbors, seekers=sampled_parents
    )
    neighbor_points = parents.select(
        col("customer_id").alias("neighbor_id"), col("point").alias("end_point")
    )
    interpolated = zip_with(
        "point", "end_point", lambda start, end: start + col("gap") * (end - start)
    )
    return (
        sampled_parents.join(neighbors, ["customer_id", "neighbor_rank"])
        .join(neighbor_points, "neighbor_id")
        .select("customer_id", "churned", interpolated.alias("point"), *_ORIGIN_TYPES)
    )


def _sample_parents(
    parents: DataFrame, num_parents: int, num_samples: int, training: Training
) -> DataFrame:
    """Sample parents uniformly with replacement, each with a random neighbour rank and interpolation fraction."""
    seed = training.seed
    num_neighbors = min(training.neighbors, num_parents - 1)
    samples = parents.sparkSession.range(num_samples).select(
        col("id").alias("draw_no"),
        (random_below(num_parents, seed, "parent", "id") + 1).alias("position"),
        (random_below(num_neighbors, seed, "neighbor", "id") + 1)
        .cast("int")
        .alias("neighbor_rank"),
        random_fraction(seed, "gap", "id").alias("gap"),
    )
    random_key = random_fraction(seed, "parent order", "customer_id")
    return samples.join(
        RangePartitionedOrdering.by_lot(
            parents, random_key, ["customer_id"]
        ).numbered(),
        "position",
    )
