"""Tests for merging incremental loads into customer totals and profiles."""

from datetime import datetime

import pytest

from staypower.operators.cleaning import filter_sales
from staypower.operators.customers import customer_totals
from staypower.operators.features import build_customer_profiles
from staypower.plans.ledger import IncrementalProfileStore, IncrementalTotalsStore
from staypower.sources.batches import BucketedTable, UpsertTable
from staypower.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_invoice_line,
    create_invoice_lines_df,
    sum_plan_metric,
    collect_sorted_rows,
)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("limit", [0, 1_000])
def test_incremental_merge_is_idempotent_and_matches_full_recompute(
    spark, odd_dir, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("staypower.plans.ledger.MAX_HASHED_LINES", limit)
    monkeypatch.setattr("staypower.sources.batches.MAX_PUSHED_KEYS", limit)
    sales_df = filter_sales(read_table(spark, odd_dir, "invoice_feed"))
    for load_no in (0, 1, 1, 2, 0):
        IncrementalTotalsStore(spark, str(tmp_path)).merge(
            sales_df.where(f"batch_no % 3 = {load_no}"), load_no
        )
    expected_df = customer_totals(sales_df)
    assert_same_rows(
        IncrementalTotalsStore(spark, str(tmp_path)).read().select(expected_df.columns),
        expected_df.toArrow(),
    )


def test_interrupted_load_can_be_retried(spark, tmp_path, monkeypatch):
    def interrupt_upsert(*_):
        raise InterruptedError

    store = IncrementalTotalsStore(spark, str(tmp_path))
    store.merge(
        filter_sales(create_invoice_lines_df(spark, [make_invoice_line(invoice="1")])),
        0,
    )
    second_load_df = filter_sales(
        create_invoice_lines_df(
            spark, [make_invoice_line(invoice="1"), make_invoice_line(invoice="2")]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", interrupt_upsert)
        store.merge(second_load_df, 1)
    assert collect_sorted_rows(store.read(), "frequency", "line_count") == [(1, 1)]

    store.merge(second_load_df, 1)
    assert collect_sorted_rows(store.read(), "frequency", "line_count") == [(2, 3)]
    with pytest.raises(ValueError, match="Load 2 is the next"):
        store.merge(second_load_df, 3)


def test_small_load_avoids_full_table_scan(spark, configure, tmp_path, monkeypatch):
    configure({"parquet.page.row.count.limit": "500"})
    store = IncrementalTotalsStore(spark, str(tmp_path))
    original_append = BucketedTable.append
    scanned_row_counts = []
    store.merge(
        create_invoice_lines_df(
            spark, [make_invoice_line(customer_id) for customer_id in range(50_000)]
        ),
        0,
    )

    def measure_and_append(table, df, batch):
        scanned_row_counts.append(sum_plan_metric(df, "Scan parquet", "numOutputRows"))
        return original_append(table, df, batch)

    monkeypatch.setattr(BucketedTable, "append", measure_and_append)
    store.merge(
        create_invoice_lines_df(spark, [make_invoice_line(customer=777, invoice="2")]),
        1,
    )
    assert 0 < scanned_row_counts[0] <= 2_000
    assert collect_sorted_rows(
        store.read().where("last_load = 1"),
        "customer_id",
        "frequency",
        "unique_products",
    ) == [(777, 2, 1)]


def test_profile_reflects_earlier_returns_and_primary_country_change(spark, tmp_path):
    as_of, loaded_lines = datetime(2012, 1, 1), []
    store = IncrementalProfileStore(spark, str(tmp_path), as_of)
    for load_no, new_lines in enumerate(
        [
            [make_invoice_line(quantity=-2)],
            [make_invoice_line()] * 2,
            [make_invoice_line(country="Spain", invoice="2")] * 3,
        ]
    ):
        store.merge(create_invoice_lines_df(spark, new_lines), load_no)
        loaded_lines += new_lines
        expected_df = build_customer_profiles(
            create_invoice_lines_df(spark, loaded_lines), as_of
        )
        assert_same_rows(
            store.last_changed_profiles().drop("last_load"), expected_df.toArrow()
        )
