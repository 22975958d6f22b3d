"""End-to-end tests that run the jobs in sequence through the CLI."""

import re
from datetime import date, datetime

import pandas as pd
import pytest

from staypower.cli import batch, build_parser, main, streams
from staypower.cli.options import build_kwargs
from staypower.operators.segments import summarize_revenue_at_risk
from staypower.plans.intake import CleanFiles
from staypower.queries import cleaning, cleaning_sql, common_sql, marts_sql
from staypower.session import today
from staypower.settings import Periods
from staypower.sources.tables import table_path
from tests.odd_tables import HEADER
from tests.support import (
    assert_same_rows,
    executed_plans,
    pairwise_auc,
    read_pandas,
    collect_sorted_rows,
    run_sql,
    write_export_files,
)

FAST_TRAINING_OPTIONS = {
    "trees": 5,
    "max_depth": 3,
    "max_iterations": 5,
    "folds": 2,
    "background_rows": 2,
}


def run_cli(job, *flags, **options):
    return main(
        [
            job,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def list_output_tables(output_dir):
    return {marker.parent.name for marker in output_dir.glob("*/_SUCCESS")}


@pytest.fixture(scope="module")
def workspace(spark, small_dir, tmp_path_factory):
    """Return a directory containing raw exports, cleaned data, features and a small trained model."""
    work_dir = tmp_path_factory.mktemp("workspace")
    run_cli(
        "clean",
        exports=write_export_files(small_dir, work_dir / "raw"),
        output=work_dir,
    )
    run_cli("features", cleaned=work_dir, output=work_dir)
    run_cli("train", features=work_dir, output=work_dir, **FAST_TRAINING_OPTIONS)
    return work_dir


def test_cli_options_populate_settings_classes():
    options = build_parser().parse_args(
        ["features", "--cleaned=a", "--output=b", "--cutoff=2011-06-30T12:00"]
    )
    expected = {
        "cleaned": "a",
        "output": "b",
        "periods": Periods(cutoff=datetime(2011, 6, 30, 12)),
    }
    assert build_kwargs(options.job, options) == expected | {"table_format": "parquet"}


@pytest.mark.parametrize(
    "setting",
    [{"cutoff": "2012-01-01"}, {"cutoff": "soon"}, {"test_share": 20}, {"folds": 1}],
)
def test_invalid_settings_fail_fast(tmp_path, capsys, setting):
    with pytest.raises(SystemExit):
        run_cli("targets", lines="nowhere", output=tmp_path, **setting)
    assert "error:" in capsys.readouterr().err


def test_cleaning_publishes_sales_and_return_rates(spark, small_dir, workspace):
    cleaned = CleanFiles.read(spark, str(workspace))
    assert_same_rows(cleaned.sales, run_sql(cleaning_sql.EXPORT_SALES, small_dir))
    rates_sql = (
        f"WITH {common_sql.PARSED_EXPORT_CTE} {cleaning_sql.return_rates_sql('parsed')}"
    )
    assert_same_rows(cleaned.return_rates, run_sql(rates_sql, small_dir))


def test_training_writes_every_report(workspace):
    assert list_output_tables(workspace / "reports") == {
        "attributions",
        "best_thresholds",
        "class_balance",
        "class_metrics",
        "cross_validation",
        "feature_ranking",
        "first_targets",
        "model_comparison",
        "precision_recall",
        "revenue_at_risk",
        "threshold_sweep",
    }


def test_training_reports_are_consistent_with_scores(workspace):
    reports = {
        name: pd.read_parquet(workspace / "reports" / name)
        for name in list_output_tables(workspace / "reports")
    }
    scored_pdf = pd.read_parquet(workspace / "scored")
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.data_split == split] for split in ("train", "test")
    )

    class_balance = reports["class_balance"].set_index("churned")
    assert dict(class_balance.rows_before) == dict(train_pdf.churned.value_counts())
    assert set(class_balance.rows_after) == {class_balance.rows_before.max()}
    forest_metrics = reports["model_comparison"].set_index("model_name").loc["forest"]
    assert forest_metrics.roc_auc == pytest.approx(
        pairwise_auc(test_pdf.churned, test_pdf.churn_probability)
    )
    accuracy = reports["class_metrics"].groupby("model_name").accuracy.max()["forest"]
    assert accuracy == pytest.approx(
        ((test_pdf.churn_probability > 0.5) == test_pdf.churned).mean()
    )
    assert reports["revenue_at_risk"].total_revenue_at_risk[0] == pytest.approx(
        scored_pdf.revenue_at_risk.sum()
    )
    top_targets = scored_pdf[scored_pdf.churn_probability > 0.7].nlargest(
        10, "revenue_at_risk"
    )
    assert set(reports["first_targets"].customer_id) == set(top_targets.customer_id)

    attributions = reports["attributions"]
    reconstructed_scores = (
        attributions.groupby("customer_id").contribution.sum()
        + attributions.base_value[0]
    )
    assert dict(reconstructed_scores) == pytest.approx(
        dict(test_pdf.set_index("customer_id").churn_probability)
    )
    top_feature = (
        attributions.contribution.abs()
        .groupby(attributions.feature_name)
        .mean()
        .idxmax()
    )
    assert (
        reports["feature_ranking"].set_index("importance_rank").feature_name[1]
        == top_feature
    )
    folds = reports["cross_validation"]
    assert (
        folds.positives + folds.negatives
    ).sum() == 2 * class_balance.rows_after.sum()


def test_downstream_jobs_read_training_outputs(spark, small_dir, workspace, tmp_path):
    model_path = workspace / "model"
    lines_path = table_path(small_dir, "invoice_lines")
    run_cli(
        "score", lines=lines_path, model=model_path, as_of="2011-12-31", output=tmp_path
    )
    run_cli(
        "what-if",
        scenarios=table_path(small_dir, "scenarios"),
        model=model_path,
        output=tmp_path,
    )
    run_cli(
        "dashboard",
        scores=tmp_path / "scored",
        output=tmp_path,
        cost_per_customer=3,
        target_count=2,
    )
    run_cli("explore", cleaned=workspace, features=workspace, output=tmp_path)
    assert list_output_tables(tmp_path) >= {
        "scenarios",
        "action_list",
        "probability_histogram",
        "returns_and_spend",
    }
    overview = spark.read.parquet(str(tmp_path / "overview")).first()
    assert overview.customers == spark.read.parquet(str(tmp_path / "scored")).count()
    assert overview.campaign_spend == 3 * min(2, overview.high_risk_customers)


def test_predict_scores_single_customer_from_cli_options(workspace, caplog):
    run_cli("predict", model=workspace / "model", recency=200, monetary=1_000)
    probability, revenue_at_risk, _, action = (
        caplog.messages[-1].splitlines()[-1].split()
    )
    assert float(revenue_at_risk) == pytest.approx(1_000 * float(probability), abs=0.01)
    assert action in {"retention_offer", "email_campaign", "none"}


def test_invoice_line_jobs_write_expected_tables(spark, small_dir, tmp_path):
    lines_path = table_path(small_dir, "invoice_lines")
    run_cli("features-from-lines", "--leak-free", lines=lines_path, output=tmp_path)
    run_cli("targets", lines=lines_path, output=tmp_path, **FAST_TRAINING_OPTIONS)
    run_cli("merge", lines=lines_path, ledger=tmp_path / "ledger", load_no=0)
    assert list_output_tables(tmp_path) == {
        "features",
        "country_groups",
        "scored",
        "targets",
    }
    assert list_output_tables(tmp_path / "ledger/totals/level=0/after=start") == {
        "batch=0"
    }


def test_refresh_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert (
            run_cli(
                "refresh",
                exports=write_export_files(odd_dir, tmp_path / "raw"),
                output=tmp_path,
            )
            == 0
        )
    summary_df = summarize_revenue_at_risk(spark.table("revenue_at_risk"))
    assert_same_rows(summary_df, run_sql(marts_sql.EXPORT_SEGMENT_SUMMARY, odd_dir))


@pytest.mark.parametrize(("invoice", "status"), [(b"1", 0), (b"", batch.CHECK_FAILED)])
def test_publish_exit_code_reflects_data_quality_checks(
    spark, small_dir, tmp_path, invoice, status
):
    (tmp_path / "shop.csv").write_bytes(
        HEADER + b"\n" + invoice + b",A,Mug,2,1/2/2011 3:04,2.5,7,France"
    )
    run_cli("clean", exports=tmp_path / "shop.csv", output=tmp_path)
    run_cli(
        "load",
        cleaned=tmp_path,
        features=table_path(small_dir, "prior_features"),
        warehouse=tmp_path / "warehouse",
    )
    assert (
        run_cli(
            "publish", warehouse=tmp_path / "warehouse", reporting_date="2011-01-05"
        )
        == status
    )
    assert spark.table("customer_segments").first().recency_days == 3


def test_marts_use_current_date_and_reflect_incremental_loads(
    spark, small_dir, tmp_path
):
    (tmp_path / "shop.csv").write_bytes(
        HEADER + b"\n1,A,Mug,2,02.01.2011 03:04,2.5,7,France"
    )
    run_cli(
        "clean",
        exports=tmp_path / "shop.csv",
        output=tmp_path,
        date_format="dd.MM.yyyy HH:mm",
    )
    run_cli(
        "load",
        cleaned=tmp_path,
        features=table_path(small_dir, "prior_features"),
        warehouse=tmp_path / "warehouse",
    )
    expected_days = (today(spark) - date(2011, 1, 2)).days
    run_cli("publish", warehouse=tmp_path / "warehouse", reporting_date="today")
    assert spark.table("customer_segments").first().recency_days in (
        expected_days,
        expected_days + 1,
    )
    run_cli(
        "add-sales",
        lines=table_path(small_dir, "invoice_feed"),
        warehouse=tmp_path / "warehouse",
        load_no=1,
    )
    assert spark.table("customer_segments").count() > 1


def test_cleaning_infers_date_format_and_logs_summary(spark, tmp_path, caplog):
    lines = [
        b"1,A,Blue mug,%d,2011-01-02 03:04:05,2.5,7,France" % quantity
        for quantity in (2, 3, -1)
    ]
    (tmp_path / "shop.csv").write_bytes(
        b"\n".join([HEADER, *lines, b"a line made up to be unreadable"])
    )
    run_cli("clean", exports=tmp_path / "shop.csv", output=tmp_path)
    sales_df = CleanFiles.read(spark, str(tmp_path)).sales
    assert (
        collect_sorted_rows(sales_df, "invoice_date")
        == [(datetime(2011, 1, 2, 3, 4, 5),)] * 2
    )
    logs_by_title = {
        message.splitlines()[0]: message.splitlines()[2:] for message in caplog.messages
    }
    assert "Sales: 2; returns: 1" in logs_by_title
    assert ["Blue mug" in row for row in logs_by_title["First rows"]] == [True] * 3
    assert [row.split() for row in logs_by_title["Unreadable lines set aside"]] == [
        ["bad_fields", "1"]
    ]


def test_profiling_logs_first_five_rows(spark, small_dir, caplog):
    with caplog.at_level("INFO", "staypower"):
        cleaning.profile_invoice_columns(spark, small_dir)
    title, header, *rows = caplog.messages[-1].splitlines()
    expected_pdf = read_pandas(small_dir, "invoice_lines").head(5)
    assert (title, header.split()) == ("First rows", list(expected_pdf.columns))
    assert [row.split()[0] for row in rows] == list(expected_pdf.invoice_no.astype(str))


@pytest.mark.parametrize("job", ["features", "explore", "refresh"])
def test_job_scans_sales_csv_once(spark, workspace, tmp_path, job):
    inputs = {"cleaned": workspace, "features": workspace, "exports": workspace / "raw"}
    with executed_plans(spark) as plans:
        run_cli(
            job,
            output=tmp_path,
            **{
                name: inputs[name]
                for name in inputs
                if name in vars(batch)[job].__annotations__
            },
        )
    assert len(re.findall(r"\) Scan csv *\nOutput.*quantity", "".join(plans))) == 1


def test_features_and_scores_support_csv_format(spark, workspace, tmp_path):
    run_cli("features", cleaned=workspace, output=tmp_path, table_format="csv")
    run_cli(
        "train",
        features=tmp_path,
        output=tmp_path,
        table_format="csv",
        **FAST_TRAINING_OPTIONS,
    )
    run_cli("dashboard", scores=tmp_path / "scored", output=tmp_path)
    scored_pdf = pd.concat(
        pd.read_csv(part) for part in (tmp_path / "scored").glob("*.csv")
    ).set_index("customer_id")
    expected_pdf = pd.read_parquet(workspace / "scored").set_index("customer_id")
    assert any((tmp_path / "features").glob("*.csv"))
    pd.testing.assert_frame_equal(
        scored_pdf.sort_index(), expected_pdf.sort_index(), check_dtype=False
    )
    assert pd.read_parquet(tmp_path / "overview").customers[0] == len(expected_pdf)


def test_dashboard_from_exports_runs_end_to_end(workspace, tmp_path):
    run_cli(
        "dashboard-from-exports",
        exports=workspace / "raw",
        output=tmp_path,
        **FAST_TRAINING_OPTIONS,
    )
    assert list_output_tables(tmp_path / "dashboard") == {
        "overview",
        "segment_summary",
        "probability_histogram",
        "action_list",
    }
    revenue_at_risk = pd.read_parquet(
        tmp_path / "dashboard/overview"
    ).total_revenue_at_risk[0]
    assert revenue_at_risk == pytest.approx(
        pd.read_parquet(workspace / "scored").revenue_at_risk.sum()
    )


@pytest.mark.parametrize("job", streams.JOBS)
def test_streaming_job_commits_output_in_catch_up_mode(
    small_dir, workspace, tmp_path, job
):
    inputs = {
        "feed": table_path(small_dir, "invoice_feed"),
        "lines": table_path(small_dir, "invoice_lines"),
        "exports": workspace / "raw",
        "cleaned": workspace,
        "scores": workspace / "scored",
        "model": workspace / "model",
        "as_of": "2012-03-01",
    }
    job_options = {
        name: value for name, value in inputs.items() if name in job.__annotations__
    }
    assert (
        run_cli(
            job.__name__.replace("_", "-"), "--catch-up", output=tmp_path, **job_options
        )
        == 0
    )
    assert any(tmp_path.rglob("checkpoint/commits/0")) and any(
        tmp_path.rglob("part-*.parquet")
    )
