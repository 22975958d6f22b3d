"""Training data preparation for the classifiers."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from staypower.ml.oversampling import balanced_sizes, oversample
from staypower.ml.splitting import ClassSizes, get_class_sizes, with_class_weight
from staypower.session import materialize
from staypower.settings import Training

# Each forest training task sends statistics for all trees, so it needs enough rows to amortize that overhead.
# Small datasets use up to MIN_TASKS partitions of at least MIN_TASK_ROWS; large ones use partitions of MAX_TASK_ROWS.
MIN_TASK_ROWS = 4_000
MAX_TASK_ROWS = 200_000
MIN_TASKS = 8

_GRIDS = {"_coarse": "x > 0", "_fine": "floor(2 * x)"}


def feature_vector() -> Column:
    """Convert `point` to the `features` vector column expected by Spark ML."""
    return array_to_vector(col("point")).alias("features")


@dataclass(frozen=True)
class TrainingSet:
    """Labelled points and their class sizes, materialized once and reused across fits."""

    points: DataFrame
    sizes: ClassSizes

    @classmethod
    def of(cls, points: DataFrame, sizes: ClassSizes, num_fits: int = 1) -> Self:
        """Partition and sort rows deterministically by value, because bootstrap samples depend on row position.

        Similar points are sorted together. They traverse the same tree nodes, which cuts forest training cost by
        about a third. For small datasets, the task budget is divided among `num_fits` concurrent fits.
        """
        num_rows = sum(sizes.values())
        num_tasks = math.ceil(
            max(
                num_rows / MAX_TASK_ROWS,
                min(num_rows / MIN_TASK_ROWS, MIN_TASKS / num_fits),
                1,
            )
        )
        # Precompute the grid keys once per row. As sort expressions, they would be evaluated on every comparison.
        grid_keys = {
            name: expr(f"transform(point, x -> {cell_expr})")
            for name, cell_expr in _GRIDS.items()
        }
        keyed_df = points.repartition(
            num_tasks, *points.drop("point").columns
        ).withColumns(grid_keys)
        return cls(
            materialize(
                keyed_df.sortWithinPartitions(*grid_keys, "point", "churned").drop(
                    *grid_keys
                )
            ),
            sizes,
        )

    @classmethod
    def balanced(
        cls, points: DataFrame, training: Training = Training(), num_fits: int = 1
    ) -> Self:
        """Build a class-balanced training set by oversampling the minority class."""
        sizes = get_class_sizes(points)
        return cls.of(
            oversample(points, sizes, training), balanced_sizes(sizes), num_fits
        )

    @property
    def count(self) -> int:
        """The number of rows, which is also the sum of their weights."""
        return sum(self.sizes.values())

    def where(self, condition: Column) -> Self:
        """Return the subset matching `condition`, with class weights recomputed for that subset."""
        subset = self.points.where(condition)
        return type(self)(subset, get_class_sizes(subset))

    def examples(self) -> DataFrame:
        """Return the rows in Spark ML format: `features`, `label` and a class-balancing `weight`."""
        if not self.count:
            raise ValueError("There are no customers to train on")
        label = col("churned").cast("double").alias("label")
        return with_class_weight(self.points, self.sizes).select(
            feature_vector(), label, "weight"
        )
