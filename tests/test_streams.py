"""Test that streaming results match batch results across multiple deliveries, out-of-order data and crash recovery."""

import os
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from staypower.functions.lines import invoiced_on_or_before
from staypower.operators.cleaning import filter_sales
from staypower.operators.customers import customer_totals
from staypower.operators.features import build_customer_profiles
from staypower.operators.sampling import IndexedSampler
from staypower.plans.feature_table import FeatureTable
from staypower.plans.training import train_model
from staypower.queries import cleaning_sql, streams_sql
from staypower.queries.inputs import read_features, read_lines, read_sales
from staypower.queries.streams import RESCORING_MOMENT
from staypower.settings import Training
from staypower.sources import schemas
from staypower.sources.batches import UpsertTable
from staypower.sources.tables import read_table, table_path
from staypower.sources.warehouse import CatalogWarehouse
from staypower.streaming import summaries
from staypower.streaming.customers import LiveScores
from staypower.streaming.landing import LandingCleaner
from staypower.streaming.live_table import LiveTransactions
from staypower.streaming.replay import start_replay
from staypower.streaming.runner import CATCH_UP, TriggerConfig, stream_parquet
from staypower.streaming.sales import DistinctSales, HighRiskPurchases
from tests.support import (
    assert_same_rows,
    make_invoice_line,
    collect_sorted_rows,
    run_sql,
    write_export_files,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    """Stream the edge-case invoice feed as three micro-batches, spreading each delivery's rows across all three."""
    feed_table = pq.read_table(table_path(odd_dir, "invoice_feed"))
    (tmp_path / "feed").mkdir()
    for part in range(3):
        pq.write_table(
            feed_table.take(list(range(part, len(feed_table), 3))),
            tmp_path / "feed" / f"{part}.parquet",
        )
        os.utime(tmp_path / "feed" / f"{part}.parquet", (part + 1, part + 1))
    return stream_parquet(
        spark, str(tmp_path / "feed"), schemas.INVOICE_FEED, max_bytes=1
    )


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a runner that crashes a job between writing and committing its second micro-batch, then restarts it."""
    call_counter = count(1)
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_batch_with_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if next(call_counter) == 2:
                raise OSError("This crash is made up for the test")

        return original_foreach_batch(writer, process_batch_with_crash)

    def run(start_query):
        with pytest.raises(StreamingQueryException, match="made up"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return run


@pytest.mark.parametrize(
    ("summary", "sql"),
    [
        pytest.param(
            summaries.RETURN_RATES, streams_sql.FEED_RETURN_RATES, id="return rates"
        ),
        pytest.param(
            summaries.MONTHLY_REVENUE,
            streams_sql.FEED_MONTHLY_REVENUE,
            id="monthly revenue",
        ),
        pytest.param(
            summaries.DELIVERY_LOG, streams_sql.DELIVERY_LOG, id="delivery log"
        ),
    ],
)
def test_summaries(spark, odd_dir, feed, output, run_with_crash, summary, sql):
    run_with_crash(lambda: summary.start(feed, output, CATCH_UP))
    assert_same_rows(summary.read(spark, output), run_sql(sql, odd_dir))


def test_customer_totals(spark, odd_dir, feed, output, run_with_crash):
    run_with_crash(lambda: summaries.CUSTOMER_TOTALS.start(feed, output, CATCH_UP))
    expected_df = customer_totals(
        filter_sales(read_table(spark, odd_dir, "invoice_feed"))
    )
    assert_same_rows(
        summaries.CUSTOMER_TOTALS.read(spark, output), expected_df.toArrow()
    )


def test_distinct_sales(spark, odd_dir, feed, output, run_with_crash):
    job = DistinctSales(spark, output)
    run_with_crash(lambda: job.start(feed, CATCH_UP))
    assert_same_rows(job.read(), run_sql(streams_sql.DISTINCT_FEED_SALES, odd_dir))


def test_high_risk_purchases(spark, odd_dir, feed, output, run_with_crash):
    job = HighRiskPurchases(spark, output)
    run_with_crash(
        lambda: job.start(feed, read_table(spark, odd_dir, "prior_scores"), CATCH_UP)
    )
    assert_same_rows(job.read(), run_sql(streams_sql.HIGH_RISK_PURCHASES, odd_dir))


def test_live_table(spark, odd_dir, feed, output, run_with_crash):
    job = LiveTransactions(
        spark, output, CatalogWarehouse(spark, f"{output}/warehouse")
    )
    run_with_crash(lambda: job.start(feed, CATCH_UP))
    assert_same_rows(
        job.read().drop("inserted_at"),
        run_sql(streams_sql.LIVE_ROWS_WITHOUT_INSERT_TIME, odd_dir),
    )
    sales_df = filter_sales(read_table(spark, odd_dir, "invoice_feed"))
    assert job.read().count() + job.rejected.read().count() == sales_df.count()


def test_landing_csv_files(spark, odd_dir, tmp_path, output, run_with_crash):
    landing_dir = str(write_export_files(odd_dir, tmp_path / "landing"))
    job = LandingCleaner(spark, output)
    run_with_crash(lambda: job.start_on_files(landing_dir, CATCH_UP, max_bytes=1))
    reconciliation = run_sql(streams_sql.FILE_RECONCILIATION, odd_dir)
    assert_same_rows(job.accounts(), reconciliation)
    assert_same_rows(job.sales.read(), run_sql(cleaning_sql.EXPORT_SALES, odd_dir))
    assert job.returns.read().count() == sum(reconciliation["return_count"].to_pylist())
    assert job.quarantine.read().count() == sum(
        reconciliation["unreadable_count"].to_pylist()
    )


def test_late_file_with_old_modification_time_is_ingested(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    job = LandingCleaner(spark, output)
    landing_dir.mkdir()
    for file_name, mtime in [
        ("recent.csv", 1_700_000_000),
        ("from the archive.csv", 1_000_000_000),
    ]:
        (landing_dir / file_name).write_bytes(b"header\n,,,,,,,")
        os.utime(landing_dir / file_name, (mtime, mtime))
        job.start_on_files(str(landing_dir), CATCH_UP).awaitTermination()
    assert collect_sorted_rows(job.accounts(), "file_name", "dropped_count") == [
        ("from the archive.csv", 1),
        ("recent.csv", 1),
    ]


def test_same_named_files_in_different_folders_are_reconciled_separately(
    spark, tmp_path, output
):
    for subfolder, num_lines in [("a", 1), ("b", 2)]:
        (tmp_path / "landing" / subfolder).mkdir(parents=True)
        (tmp_path / "landing" / subfolder / "2011-01.csv").write_bytes(
            b"header" + b"\n,,,,,,," * num_lines
        )
    job = LandingCleaner(spark, output)
    job.start_on_files(f"{tmp_path}/landing", CATCH_UP).awaitTermination()
    assert collect_sorted_rows(job.accounts(), "file_name", "dropped_count") == [
        ("a/2011-01.csv", 1),
        ("b/2011-01.csv", 2),
    ]


def test_live_scores_match_batch_scores_after_every_micro_batch(
    spark, odd_dir, feed, tmp_path, output, run_with_crash, monkeypatch
):
    model = train_model(
        FeatureTable.of(read_features(spark, odd_dir)), Training(trees=20)
    )
    model.save(spark, f"{output}/model")
    read_lines(spark, odd_dir).repartition(3).write.parquet(f"{output}/history")
    history_df = spark.read.parquet(f"{output}/history")
    job = LiveScores(spark, output, RESCORING_MOMENT)
    score_snapshots = []
    original_upsert = UpsertTable.upsert

    def upsert_and_capture_scores(table, batch_df, batch_id):
        original_upsert(table, batch_df, batch_id)
        if "churn_probability" in batch_df.columns:
            score_snapshots.append((batch_id, job.read().toArrow()))

    monkeypatch.setattr(UpsertTable, "upsert", upsert_and_capture_scores)
    run_with_crash(lambda: job.start(history_df, feed, f"{output}/model", CATCH_UP))

    assert [batch_id for batch_id, _ in score_snapshots] == [0, 1, 1, 2]
    for batch_id, scores in score_snapshots:
        ingested_df = spark.read.parquet(
            *(f"{tmp_path}/feed/{part}.parquet" for part in range(batch_id + 1))
        )
        profiles_df = build_customer_profiles(
            history_df.union(ingested_df.select(history_df.columns)), RESCORING_MOMENT
        )
        buyers_df = profiles_df.join(
            filter_sales(ingested_df).where(invoiced_on_or_before(RESCORING_MOMENT)),
            "customer_id",
            "semi",
        )
        assert_same_rows(
            model.score_profiles(buyers_df).select(scores.column_names), scores
        )
    assert LiveScores(spark, output, RESCORING_MOMENT.replace(month=4)).read().isEmpty()


def test_live_table_rejects_revenue_that_overflows_after_rounding(
    spark, tmp_path, output, caplog
):
    sales = [
        make_invoice_line(quantity=4, price="0.005"),
        make_invoice_line(quantity=35, price="2857142.857"),
    ]
    write_tables(tmp_path, {"invoice_lines": sales})
    job = LiveTransactions(
        spark, output, CatalogWarehouse(spark, f"{output}/warehouse")
    )
    stream_df = stream_parquet(
        spark, table_path(tmp_path, "invoice_lines"), schemas.INVOICE_LINES
    )
    with caplog.at_level("INFO", "staypower"):
        query = job.start(stream_df, TriggerConfig(interval="1 second"))
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(job.read(), "unit_price", "revenue") == [
        (Decimal("0.01"), Decimal("0.02"))
    ]
    assert collect_sorted_rows(job.rejected.read(), "revenue") == [
        (Decimal("99999999.995"),)
    ]
    assert "1 rows inserted, 1 set aside" in caplog.text


def test_replay_resumes_from_checkpoint_and_fresh_start_truncates_table(
    spark, small_dir, output
):
    warehouse = CatalogWarehouse(spark, f"{output}/warehouse")
    row_counts = []
    sampler = IndexedSampler.open(read_sales(spark, small_dir), f"{output}/sales")
    for run_name in ("first", "first", "second"):
        job = LiveTransactions(spark, f"{output}/{run_name}", warehouse)
        start_replay(sampler, job, CATCH_UP).awaitTermination()
        row_counts.append(job.read().drop("inserted_at").distinct().count())
    assert row_counts == [10, 20, 10]
