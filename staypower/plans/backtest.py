"""Walk-forward backtesting of the churn model."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from staypower.functions.numbers import sum_or_zero
from staypower.ml.classifiers import Forest
from staypower.ml.metrics import curve_areas
from staypower.ml.model import ChurnModel
from staypower.ml.scaling import Scaler
from staypower.ml.training_set import TrainingSet
from staypower.operators.countries import CountryGroups
from staypower.operators.features import build_leak_free_snapshots
from staypower.reporting import log_table
from staypower.session import run_concurrently, materialize
from staypower.settings import LABEL_MONTHS, Periods, Training
from staypower.sources.files import write_parquet

_SCORED_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "churned",
    "churn_probability",
    "revenue_at_risk",
)


def backtest_model(
    lines: DataFrame,
    month_ends: Sequence[date],
    output_dir: str,
    training: Training = Training(),
) -> DataFrame:
    """Score customers at each month end with a point-in-time model, keeping their actual churn labels.

    Each model is trained on all customers in the latest snapshot whose labels were complete by that month end.
    Overwrites ``backtest_scores`` and ``backtest_summary`` under `output_dir` and returns the scores.
    """
    spark = lines.sparkSession
    folds = {
        day: (_periods_before(day, LABEL_MONTHS), _periods_before(day, 0))
        for day in month_ends
    }
    if invalid_dates := [
        str(day)
        for day, (_, test_periods) in folds.items()
        if test_periods.cutoff.date() != day
    ]:
        raise ValueError(f"Not the last day of a month: {', '.join(invalid_dates)}")

    unique_periods = list(
        {periods: None for fold in folds.values() for periods in fold}
    )
    snapshot_tasks = (
        partial(materialize, snapshot)
        for snapshot in build_leak_free_snapshots(lines, unique_periods)
    )
    snapshots = dict(
        zip(unique_periods, run_concurrently(spark, *snapshot_tasks), strict=True)
    )

    def predict(day: date) -> DataFrame:
        train_df, test_df = (snapshots[periods] for periods in folds[day])
        scored = _fit_on_all_customers(train_df, training, len(folds)).score_profiles(
            test_df
        )
        return scored.select(
            lit(day.isoformat()).cast("date").alias("snapshot_date"), *_SCORED_COLUMNS
        )

    predictions = run_concurrently(spark, *(partial(predict, day) for day in folds))
    scores = write_parquet(
        reduce(DataFrame.unionByName, predictions), f"{output_dir}/backtest_scores"
    )
    log_table(
        "Backtest",
        write_parquet(
            _summarize_backtest(scores), f"{output_dir}/backtest_summary"
        ).orderBy("snapshot_date"),
    )
    return scores


def _periods_before(day: date, months_before: int) -> Periods:
    year, month = divmod(day.year * 12 + day.month - 1 - months_before, 12)
    return Periods.at_month_end(year, month + 1)


def _fit_on_all_customers(
    profiles: DataFrame, training: Training, num_fits: int
) -> ChurnModel:
    countries = CountryGroups.fit(profiles)
    features = countries.encode(profiles)
    scaler = Scaler.fit(features)
    balanced = TrainingSet.balanced(scaler.with_point(features), training, num_fits)
    return ChurnModel(Forest.fit(balanced, training), scaler, countries)


def _summarize_backtest(scores: DataFrame) -> DataFrame:
    """Compute ROC-AUC for the forest and a recency baseline, plus predicted and actual revenue loss, per snapshot."""
    stacked_scores = expr(
        "stack(2, 'forest_auc', churn_probability, 'recency_auc', double(recency))"
    )
    unpivoted = scores.select(
        "snapshot_date", "churned", stacked_scores.alias("name", "probability")
    )
    auc_metrics = curve_areas(unpivoted, ["snapshot_date", "name"])
    revenue_totals = scores.groupBy("snapshot_date").agg(
        count("*").alias("customers"),
        F.sum("revenue_at_risk").alias("revenue_at_risk"),
        sum_or_zero(col("monetary"), col("churned") == 1).alias("churned_monetary"),
    )
    auc_by_snapshot = (
        auc_metrics.groupBy("snapshot_date")
        .pivot("name", ["forest_auc", "recency_auc"])
        .max("roc_auc")
    )
    return revenue_totals.join(auc_by_snapshot, "snapshot_date")
