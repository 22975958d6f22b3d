"""Explain churn probabilities with sampled Shapley values (Štrumbelj and Kononenko, 2014).

For each customer and each row of a small background sample, a random feature permutation (a *walk*) replaces
the background values with the customer's, one feature at a time. A feature's marginal contribution is the
change in probability at its step. Every permutation ends at the customer's values, so the contributions are
exactly additive, and their mean over the permutations is an unbiased estimate of the Shapley value. Forests
score the steps of many permutations at once (see `leaves`). Other models batch-score one row per step.
"""

import json
from collections.abc import Sequence
from functools import partial
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    desc,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from staypower.functions.chance import random_bits, random_fraction
from staypower.ml.classifiers import Classifier, Forest
from staypower.ml.leaves import MaskedForest, credit_features, get_max_depth
from staypower.ml.scaling import Scaler, feature_value
from staypower.ml.training_set import TrainingSet
from staypower.session import get_shuffle_partitions
from staypower.settings import SEED

CANDIDATES_PER_ROW = 32

# Masks are combined for every node of a full tree, so direct traversal is cheaper for unusually deep trees.
MAX_MASKED_TREE_NODES = 2_048


def sample_background(
    training_set: TrainingSet, classifier: Classifier, size: int, seed: int = SEED
) -> list[Row]:
    """Sample training rows (point, probability) at evenly spaced probability quantiles, so a small sample is representative."""
    random_value = random_fraction(
        seed, "background", *training_set.points.drop("point").columns
    )
    candidates = training_set.points.where(
        random_value < size * CANDIDATES_PER_ROW / training_set.count
    ).select("point")
    scored_rows = sorted(
        classifier.with_probability(candidates).collect(),
        key=lambda row: (row.probability, row.point),
    )
    size = min(size, len(scored_rows))
    return [scored_rows[int((i + 0.5) * len(scored_rows) / size)] for i in range(size)]


def explain(
    features: DataFrame,
    classifier: Classifier,
    scaler: Scaler,
    background: Sequence[Row],
    seed: int = SEED,
) -> DataFrame:
    """Return one row per customer and feature. `base_value` plus a customer's contributions equals their `probability`."""
    input_df = features.select("customer_id", *scaler.names)
    # Each customer expands to over 100 steps. Partition by customer first to aggregate them without a shuffle.
    partitioned_df = input_df.repartition(
        get_shuffle_partitions(features.sparkSession), "customer_id"
    )
    customers = classifier.with_probability(scaler.with_point(partitioned_df))
    nodes = (
        classifier.nodes(features.sparkSession)
        if isinstance(classifier, Forest)
        else None
    )
    if nodes is not None and 2 ** (get_max_depth(nodes) + 1) <= MAX_MASKED_TREE_NODES:
        contributions_df = _attribute_by_masks(customers, nodes, background, seed)
    else:
        contributions_df = _attribute_by_rows(customers, classifier, background, seed)
    per_feature = arrays_zip(
        lit(scaler.names).alias("feature_name"),
        array(*map(feature_value, scaler.names)).alias("feature_value"),
        "contribution",
    )
    base_value = lit(fmean(row.probability for row in background)).alias("base_value")
    return contributions_df.select(
        "customer_id", inline(per_feature), base_value, "probability"
    )


def rank_features(explanations: DataFrame) -> DataFrame:
    """Rank the features by their mean absolute contribution in the result of `explain`."""
    importance_df = explanations.groupBy("feature_name").agg(
        avg(F.abs("contribution")).alias("mean_abs_contribution")
    )
    rank_window = Window.orderBy(desc("mean_abs_contribution"), "feature_name")
    return importance_df.withColumn("importance_rank", row_number().over(rank_window))


def _attribute_by_masks(
    customers: DataFrame, nodes: pa.Table, background: Sequence[Row], seed: int
) -> DataFrame:
    """Replace each scored customer's `point` with a `contribution` array computed from a forest's `nodes`."""
    background_points = np.array([row.point for row in background])
    num_permutations, num_features = background_points.shape
    sort_keys = transform(
        expr(f"sequence(0, {num_permutations * num_features - 1})"),
        lambda i: random_bits(
            seed,
            "walk",
            "customer_id",
            (i / num_features).cast("int"),
            i % num_features,
        ),
    )
    schema = (
        customers.drop("point")
        .withColumn("contribution", lit(None).cast("array<double>"))
        .schema
    )
    compute_contributions = partial(
        credit_features, MaskedForest(nodes, num_features), background_points
    )
    return customers.withColumn("lots", sort_keys).mapInArrow(
        compute_contributions, schema
    )


def _attribute_by_rows(
    customers: DataFrame, classifier: Classifier, background: Sequence[Row], seed: int
) -> DataFrame:
    """Compute `contribution` for any classifier, using the same permutations as `_attribute_by_masks`."""
    steps_df = classifier.with_probability(
        _build_permutation_steps(customers, background, seed), "reached"
    ).withColumns(
        {
            "entered_credit": expr("reached - if(step = 1, start.probability, 0)"),
            "entering_credit": expr(
                "if(step = size(turns) - 1, probability, 0) - reached"
            ),
        }
    )
    feature_indices = range(len(background[0].point))
    return steps_df.groupBy(customers.drop("point").columns).agg(
        array(
            *(_marginal_contribution(i) / len(background) for i in feature_indices)
        ).alias("contribution")
    )


def _build_permutation_steps(
    points: DataFrame, background: Sequence[Row], seed: int
) -> DataFrame:
    """Return one row per permutation step.

    Each row has the step's `point`, the background row (`start`), the feature just replaced (`entered`) and
    the next one to replace (`entering`). Features with the same value in the customer and the background row
    have no effect and are skipped. Both endpoints are already scored, so they are omitted unless the
    permutation would otherwise have no rows.
    """
    feature_indices = range(len(background[0].point))
    background_json = json.dumps([row.asDict() for row in background])
    background_array = from_json(
        lit(background_json), "array<struct<point array<double>, probability double>>"
    )
    differing_indices = expr(
        "filter(sequence(0, size(point) - 1), place -> point[place] != start.point[place])"
    )
    sort_keys = transform(
        differing_indices,
        lambda place: struct(
            random_bits(seed, "walk", "customer_id", "walk", place),
            place.alias("place"),
        ),
    )
    point_exprs = (
        f"if(array_contains(taken, {i}), point[{i}], start.point[{i}])"
        for i in feature_indices
    )
    return (
        points.select("*", posexplode(background_array).alias("walk", "start"))
        .withColumn("turns", sort_array(sort_keys)["place"])
        .withColumn("step", expr("explode(sequence(1, greatest(size(turns) - 1, 1)))"))
        .withColumn("taken", expr("slice(turns, 1, step)"))
        .withColumns(
            {
                "entered": expr("get(turns, step - 1)"),
                "entering": expr("get(turns, step)"),
                "point": array(*map(expr, point_exprs)),
            }
        )
    )


def _marginal_contribution(place: int) -> Column:
    """Sum the change in probability from replacing the feature at index `place`, across all permutations."""
    return expr(
        f"sum(CASE {place} WHEN entered THEN entered_credit WHEN entering THEN entering_credit ELSE 0 END)"
    )
