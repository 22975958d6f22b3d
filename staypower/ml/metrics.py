"""Per-group classification metrics for predictions with columns (churned, probability).

Curves are built from one row per distinct probability using distributed cumulative sums, so they are
exact regardless of the number of predictions or ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from staypower.functions.numbers import safe_divide, sum_or_zero, unit_interval_bin
from staypower.operators.joins import join_lookup
from staypower.operators.ranking import RangePartitionedOrdering, with_bucket_index
from staypower.session import materialize

DECISION_THRESHOLD = 0.5
BY_MODEL = ("model_name",)
CALIBRATION_BINS = 10

# The approximate curves use 2^10 - 1 bin edges per model.
_CUT_BITS = 10


def predicts_churn() -> Column:
    """Return whether `probability` exceeds the decision threshold."""
    return col("probability") > DECISION_THRESHOLD


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the confusion matrix counts and the F1 score of the churned class."""
    churned = col("churned") == 1
    predicted = predicts_churn()
    counts = predictions.groupBy(*group_cols).agg(
        count_if(predicted & churned).alias("true_pos"),
        count_if(predicted & ~churned).alias("false_pos"),
        count_if(~predicted & churned).alias("false_neg"),
        count_if(~predicted & ~churned).alias("true_neg"),
    )
    return counts.withColumn(
        "f1_score",
        _compute_class_metrics("true_pos", "false_pos", "false_neg")["f1_score"],
    )


def class_report(
    predictions: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    active = _compute_class_metrics("true_neg", "false_neg", "false_pos")
    churned = _compute_class_metrics("true_pos", "false_pos", "false_neg")
    negatives = expr("true_neg + false_pos")
    positives = expr("true_pos + false_neg")
    total = negatives + positives
    report_rows = {
        "0": (active, negatives),
        "1": (churned, positives),
        "macro": ({name: (active[name] + churned[name]) / 2 for name in active}, total),
        "weighted": (
            {
                name: (active[name] * negatives + churned[name] * positives) / total
                for name in active
            },
            total,
        ),
    }
    row_structs = [
        struct(
            lit(label).alias("class_label"),
            *(score.alias(name) for name, score in scores.items()),
            support.alias("support"),
        )
        for label, (scores, support) in report_rows.items()
    ]
    accuracy = (expr("true_pos + true_neg") / total).alias("accuracy")
    return confusion_counts(predictions, group_cols).select(
        *group_cols, inline(array(*row_structs)), accuracy
    )


def curve_areas(
    predictions: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute class sizes and the exact `roc_auc` (ties count half) and `pr_auc`; null where undefined.

    `pr_auc` uses the trapezoidal rule on a curve that starts at recall 0 and precision 1.
    """
    return _integrate_curves(_compute_curve_points(predictions, group_cols), group_cols)


def precision_recall_points(
    predictions: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return the precision-recall curve: its starting point, then one point per distinct probability."""
    predicted_positives = col("running_positives") + col("running_negatives")
    point = struct(
        col("position").alias("point_no"),
        col("probability").alias("threshold"),
        predicted_positives.alias("selected"),
        (col("running_positives") / predicted_positives).alias("precision_score"),
        (col("running_positives") / col("total_positives")).alias("recall_score"),
    )
    start = {
        "point_no": 0,
        "threshold": None,
        "selected": 0,
        "precision_score": 1.0,
        "recall_score": 0.0,
    }
    with_start = array(
        struct(*(lit(value).alias(name) for name, value in start.items())), point
    )
    points = _compute_curve_points(predictions, group_cols).where(
        col("total_positives") > 0
    )
    return points.select(
        *group_cols,
        inline(when(col("position") == 1, with_start).otherwise(array(point))),
    )


def approx_curve_areas(predictions: DataFrame) -> DataFrame:
    """Approximate `curve_areas` per model without sorting, or shuffling a large model's predictions.

    Uses about 2,000 bins, at and between quantiles of the churned customers' probabilities. No bin with more
    than one distinct probability holds much over 0.1% of the churned customers, which keeps ROC-AUC within
    0.001 and PR-AUC within 0.01, regardless of score range or class imbalance.
    """
    last_idx = 2**_CUT_BITS - 2
    quantile_levels = expr(
        f"array({', '.join(f'{i} / {last_idx}' for i in range(last_idx + 1))})"
    )
    churned_probability = when(col("churned") == 1, col("probability"))
    bin_edges = percentile_approx(churned_probability, quantile_levels).alias("cuts")
    model_stats = materialize(
        predictions.groupBy("model_name").agg(bin_edges, count("*").alias("count"))
    )
    with_edges = join_lookup(
        predictions, model_stats.drop("count"), "model_name", key_rows=model_stats
    )
    bucketed = with_bucket_index(
        with_edges, "below", col("probability"), col("cuts"), _CUT_BITS
    )
    is_on_edge = get("cuts", col("below")).eqNullSafe(col("probability")).cast("int")
    bin_counts = _count_classes(
        bucketed, "model_name", (2 * col("below") + is_on_edge).alias("bin")
    )

    model_window = Window.partitionBy("model_name")
    windows = {"running": model_window.orderBy(desc("bin")), "total": model_window}
    points = bin_counts.withColumns(
        {
            f"{prefix}_{name}": F.sum(name).over(window)
            for prefix, window in windows.items()
            for name in ("positives", "negatives")
        }
    )
    return _integrate_curves(points, BY_MODEL).withColumn(
        "pr_auc", when(col("negatives") > 0, col("pr_auc"))
    )


def calibration(
    predictions: DataFrame, customers: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted and actual churn per model and probability bin, by customers and by `monetary` value.

    Customers missing from `customers` are counted with a spend of 0.
    """
    joined = predictions.join(
        customers.select("customer_id", "monetary"), "customer_id", "left"
    )
    return joined.groupBy(
        "model_name", unit_interval_bin(col("probability"), num_bins).alias("bin_no")
    ).agg(
        count("*").alias("customers"),
        avg("probability").alias("mean_probability"),
        avg((col("churned") == 1).cast("int")).alias("churn_rate"),
        sum_or_zero(col("monetary") * col("probability")).alias("revenue_at_risk"),
        sum_or_zero(col("monetary"), col("churned") == 1).alias("churned_monetary"),
    )


def _compute_class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return {
        "precision_score": safe_divide(tp, tp + fp),
        "recall_score": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _count_classes(predictions: DataFrame, *keys: Column | str) -> DataFrame:
    return predictions.groupBy(*keys).agg(
        count_if(col("churned") == 1).alias("positives"),
        count_if(col("churned") == 0).alias("negatives"),
    )


def _compute_curve_points(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    counts = _count_classes(predictions, *group_cols, "probability")
    return RangePartitionedOrdering.by(
        counts, [desc("probability")], group_cols
    ).numbered(["positives", "negatives"])


def _integrate_curves(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Apply the trapezoidal rule. Subtracting a row's own counts gives the previous point, so no lag is needed."""
    tp = col("running_positives")
    predicted_positives = expr("running_positives + running_negatives")
    prev_tp = tp - col("positives")
    prev_predicted_positives = predicted_positives - expr("positives + negatives")
    prev_precision = coalesce(try_divide(prev_tp, prev_predicted_positives), lit(1.0))
    positives = F.max("total_positives")
    negatives = F.max("total_negatives")
    concordant_pairs = F.sum((tp + prev_tp) / 2 * col("negatives"))
    precision_sum = F.sum(
        (tp / predicted_positives + prev_precision) / 2 * col("positives")
    )
    return points.groupBy(*group_cols).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        try_divide(precision_sum, positives).alias("pr_auc"),
    )
