"""Test customer profile snapshots at multiple cutoffs, built from shared scans of the invoice lines."""

from datetime import date, datetime

from staypower.operators import features
from staypower.plans.backtest import backtest_model
from staypower.queries.inputs import read_lines
from staypower.settings import Periods, Training
from tests.support import assert_same_rows, executed_plans


def test_each_snapshot_matches_profiles_for_its_split(spark, odd_dir):
    lines_df = read_lines(spark, odd_dir)
    split_with_gap = Periods(
        datetime(2011, 3, 31), datetime(2011, 6, 30), datetime(2011, 10, 1)
    )
    splits = [split_with_gap, Periods.at_month_end(2011, 6), Periods()]
    for split, snapshot_df in zip(
        splits, features.build_leak_free_snapshots(lines_df, splits), strict=True
    ):
        assert_same_rows(
            snapshot_df,
            features.build_labelled_profiles(lines_df, split, leak_free=True).toArrow(),
        )


def test_backtest_snapshots_share_two_scans_of_invoice_lines(spark, odd_dir, tmp_path):
    with executed_plans(spark) as plans:
        backtest_model(
            read_lines(spark, odd_dir),
            [date(2011, 9, 30)],
            str(tmp_path),
            Training(trees=2, max_depth=2),
        )
    assert (
        sum(
            line.startswith("ReadSchema") and "unit_price" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 2
    )
