"""Class sizes, class weights, and exact stratified splits that don't depend on row order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, try_divide, when

from staypower.functions.chance import random_fraction
from staypower.operators.ranking import RangePartitionedOrdering, at_or_after
from staypower.settings import Training

ClassSizes = Mapping[int, int]


def get_class_sizes(labelled: DataFrame) -> ClassSizes:
    """Return the row count for each `churned` label (0 and 1)."""
    return {0: 0, 1: 0, **dict(labelled.groupBy("churned").count().collect())}


def get_minority_class(sizes: ClassSizes) -> int:
    """Return the minority class label, or 1 (churned) on a tie."""
    return 1 if sizes[1] <= sizes[0] else 0


def with_class_weight(labelled: DataFrame, sizes: ClassSizes) -> DataFrame:
    """Add `class_size`, and a `weight` that averages 1 and gives every class the same total."""
    class_size = when(col("churned") == 1, sizes[1]).otherwise(sizes[0]).cast("bigint")
    num_classes = sum(size > 0 for size in sizes.values())
    weight = try_divide(lit(sum(sizes.values())), num_classes * class_size)
    return labelled.withColumns({"class_size": class_size, "weight": weight})


def with_split(labelled: DataFrame, training: Training = Training()) -> DataFrame:
    """Add `data_split`: 'test' for a random fraction of each class, exact to the nearest row, else 'train'.

    Each customer gets a random sort key, and those at or above a per-class cutoff are held out. Finding the
    cutoffs reads only ids and labels, so the full rows are never shuffled.
    """
    random_key = random_fraction(training.seed, "split", "customer_id")
    keyed_df = labelled.select("customer_id", "churned", random_key.alias("lot"))
    cutoff_rank = expr(
        f"group_size - bigint(round(group_size * {training.test_share:f})) + 1"
    )
    is_test = lit(False)
    for cutoff in RangePartitionedOrdering.by_lot(
        keyed_df, col("lot"), ["customer_id"], ["churned"]
    ).rows_at([cutoff_rank]):
        meets_cutoff = at_or_after(
            random_key, col("customer_id"), cutoff.lot, cutoff.customer_id
        )
        is_test |= (col("churned") == cutoff.churned) & meets_cutoff
    return labelled.withColumn("data_split", when(is_test, "test").otherwise("train"))


def with_fold(
    labelled: DataFrame,
    training: Training = Training(),
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Add a random 0-based `fold_no`. Fold sizes differ by at most one, both per class and overall."""
    ranked = RangePartitionedOrdering.by_lot(
        labelled, random_fraction(training.seed, "fold", *keys), keys, ["churned"]
    ).numbered()
    return ranked.select(
        *labelled.columns, _round_robin_fold(training.folds).alias("fold_no")
    )


def _round_robin_fold(num_folds: int) -> Column:
    # Assign the two classes in opposite fold order so their remainder rows don't accumulate in the same folds.
    signed_index = when(col("churned") == 1, -col("position")).otherwise(
        col("position") - 1
    )
    return pmod(signed_index, lit(num_folds)).cast("int")
