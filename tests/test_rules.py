"""Test business rule edge cases against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from staypower.functions.dates import (
    calendar_days_between,
    timestamp_ntz_literal,
    full_days_between,
)
from staypower.functions.labels import (
    campaign_segment,
    risk_band,
    rule_segment,
    score_segment,
)
from staypower.functions.numbers import as_percent, as_pounds
from staypower.operators import campaigns, cohorts, thresholds
from staypower.operators.cleaning import filter_sales
from staypower.operators.countries import CountryGroups
from staypower.operators.features import build_labelled_profiles
from staypower.operators.quality import NotNull, Unique, run_checks
from staypower.operators.segments import flat_revenue_at_risk, quintile_segments
from staypower.plans.feature_table import FeatureTable, build_features
from staypower.settings import Campaign, Periods
from staypower.sources.tables import create_local_df
from tests.support import (
    make_invoice_line,
    create_invoice_lines_df,
    collect_sorted_rows,
)


def evaluate_rule(spark, rule, inputs, schema):
    df = create_local_df(spark, inputs, schema)
    return [row[0] for row in df.select(rule(*map(col, df.columns))).collect()]


def test_full_days_and_calendar_days_differ_for_partial_day(spark):
    morning = timestamp_ntz_literal(datetime(2011, 9, 29, 10))
    midnight = timestamp_ntz_literal(datetime(2011, 9, 30))
    days_df = spark.range(1).select(
        full_days_between(morning, midnight),
        calendar_days_between(morning, date(2011, 9, 30)),
    )
    assert collect_sorted_rows(days_df) == [(0, 1)]


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            rule_segment,
            {
                (30, 5): "Champion",
                (31, 5): "Loyal",
                (60, 3): "Loyal",
                (30, 2): "New Customer",
            },
        ),
        (
            rule_segment,
            {(120, 3): "Potential Loyalist", (181, 3): "At Risk", (181, 2): "Lost"},
        ),
        (
            campaign_segment,
            {
                (30, 5): "Champion",
                (30, 4): "Loyal",
                (120, 9): "Other",
                (121, 0): "At Risk",
            },
        ),
        (
            score_segment,
            {(4, 4): "Champion", (5, 3): "Loyal Customer", (4, 2): "New Customer"},
        ),
        (
            score_segment,
            {(3, 3): "Potential Loyalist", (2, 5): "At Risk", (3, 2): "Lost Customer"},
        ),
    ],
)
def test_segment_rule_boundaries(spark, rule, cases):
    assert evaluate_rule(spark, rule, cases, "r int, f int") == list(cases.values())


def test_risk_band_upper_bounds_are_inclusive(spark):
    bands = evaluate_rule(
        spark, risk_band, [(0.4,), (0.41,), (0.7,), (0.71,)], "p double"
    )
    assert bands == ["low", "moderate", "moderate", "high"]


def test_number_formatting_matches_python_rounding(spark):
    fractions = [step / 4000 for step in range(4001)]
    amounts = [0.0, 0.5, 1.5, 2.5, 999.5, 1_234_567.49]
    assert evaluate_rule(spark, as_percent, zip(fractions), "x double") == [
        f"{fraction:.1%}" for fraction in fractions
    ]
    assert evaluate_rule(spark, as_pounds, zip(amounts), "x double") == [
        f"£{amount:,.0f}" for amount in amounts
    ]


def test_customer_profile_matches_hand_calculated_values(spark):
    lines = [
        make_invoice_line(
            date="2011-01-01 12:00",
            invoice="1",
            quantity=2,
            price="1.5",
            country="Spain",
        ),
        make_invoice_line(
            date="2011-09-01 10:00",
            invoice="2",
            quantity=4,
            price="2",
            country="France",
            stock="a",
        ),
        make_invoice_line(
            date="2011-09-01 10:00",
            invoice=None,
            quantity=1,
            price="1",
            country=None,
            stock=None,
        ),
        make_invoice_line(
            date="2011-09-30 08:00", invoice="3", quantity=2, country="Spain"
        ),
        make_invoice_line(date="2011-11-01", invoice="C4", quantity=-3, price=None),
    ]
    assert build_labelled_profiles(
        create_invoice_lines_df(spark, lines), Periods()
    ).first().asDict() == {
        "customer_id": 1,
        "recency": 28,
        "frequency": 2,
        "monetary": 12.0,
        "avg_order_value": 4.0,
        "unique_products": 2,
        "total_items": 7,
        "tenure": 242,
        "return_rate": 0.25,
        "last_purchase_month": 9,
        "season": 3,
        "country": "France",
        "churned": 1,
    }


def test_feature_table_uses_given_periods_and_logs_counts(spark, tmp_path, caplog):
    lines = [
        make_invoice_line(1, "2011-03-31"),
        make_invoice_line(1, "2011-06-30"),
        make_invoice_line(2, "2011-03-01", country=None),
        make_invoice_line(3, "2011-04-01"),
    ]
    with caplog.at_level("INFO", "staypower"):
        build_features(
            create_invoice_lines_df(spark, lines),
            str(tmp_path),
            Periods.at_month_end(2011, 3),
        )
    features_df = FeatureTable.read(spark, str(tmp_path)).rows
    assert collect_sorted_rows(
        features_df, "customer_id", "country_france", "country_other", "churned"
    ) == [(1, 1, 0, 0), (2, 0, 1, 1)]
    assert "training period: 2; in the label period: 2" in caplog.text
    assert "Customers: 2; churned: 1; active: 1" in caplog.text


def test_label_period_must_follow_cutoff():
    with pytest.raises(ValueError):
        Periods(cutoff=datetime(2011, 10, 1))


def test_country_column_names_are_sanitized_and_unique():
    columns = CountryGroups.named(["France", "france ", "Åland Islands", "🎁"]).columns
    assert list(columns.values()) == [
        "country_france",
        "country_france_2",
        "country_aland_islands",
        "country_unnamed",
    ]


def test_month_offsets_ignore_days(spark):
    sales_df = filter_sales(
        create_invoice_lines_df(
            spark,
            [
                make_invoice_line(date="2010-12-31 23:59"),
                make_invoice_line(date="2011-01-01"),
            ],
        )
    )
    assert collect_sorted_rows(
        cohorts.with_cohort(sales_df), "cohort_month", "month_offset"
    ) == [("2010-12", 0), ("2010-12", 1)]


def test_flat_revenue_at_risk_rounds_half_up(spark):
    segments_df = quintile_segments(
        filter_sales(create_invoice_lines_df(spark, [make_invoice_line(price="0.1")])),
        date(2011, 6, 3),
    )
    empty_labels_df = create_local_df(
        spark, [], "customer_id bigint, return_rate double, churned int"
    )
    at_risk_df = flat_revenue_at_risk(segments_df, empty_labels_df)
    assert collect_sorted_rows(
        at_risk_df, "recency_days", "churned", "estimated_revenue_at_risk"
    ) == [(2, None, Decimal("0.04"))]


def test_checks_count_null_rows_and_duplicate_values(spark):
    df = create_local_df(
        spark, zip([None, None, "", "a", "a", "a", "A"]), "code string"
    )
    results_df = run_checks(
        {"codes": df}, [NotNull("codes", ["code"]), Unique("codes", ["code"])]
    )
    assert collect_sorted_rows(
        results_df, "check_name", "rows_checked", "failures"
    ) == [("not_null", 7, 2), ("unique", 7, 1)]


def test_high_cost_campaign_selects_interior_grid_threshold(spark):
    predictions_df = create_local_df(
        spark, [(0.29, 100.0), (0.8, 1000.0)], "probability double, monetary double"
    )
    sweep_df = thresholds.profit_sweep(
        predictions_df, Campaign(cost_per_customer=50, success_pct=50)
    )
    assert tuple(thresholds.best_thresholds(sweep_df).first()) == (
        1,
        30,
        1,
        400.0,
        50,
        350.0,
    )


@pytest.mark.parametrize("target_count", [0, 7, 10_001])
def test_campaign_targets_top_n_customers_by_revenue_at_risk(spark, target_count):
    num_customers = 10_050
    at_risk_df = spark.range(num_customers).selectExpr(
        "id AS customer_id", "double(id) AS revenue_at_risk"
    )
    customers_df = at_risk_df.withColumn("churn_probability", lit(1.0))
    overview = campaigns.campaign_overview(
        customers_df, Campaign(2, 50, target_count)
    ).first()
    assert overview.campaign_spend == 2 * target_count
    assert (
        overview.revenue_saved
        == sum(range(num_customers - target_count, num_customers)) / 2
    )
