"""Test random sampling of sales batches."""

from collections import Counter

from staypower.operators.sampling import IndexedSampler, sample_batches
from staypower.queries import cleaning, streams
from staypower.queries.inputs import read_sales
from staypower.sources.tables import create_local_df
from tests.support import executed_plans, sum_plan_metric, collect_sorted_rows


def test_each_batch_is_sampled_without_replacement(spark, odd_dir):
    source_counts = Counter(map(tuple, read_sales(spark, odd_dir).collect()))
    sampled_rows = cleaning.draw_sales_batches(spark, odd_dir).collect()
    assert sorted(row[:2] for row in sampled_rows) == [
        (batch_no, draw_no) for batch_no in range(1, 121) for draw_no in range(1, 11)
    ]
    sample_counts = Counter((row.batch_no, row[2:]) for row in sampled_rows)
    assert all(
        count <= source_counts[sale] for (_, sale), count in sample_counts.items()
    )


def test_small_table_is_fully_sampled_including_duplicates(spark):
    df = create_local_df(spark, zip(["a", "a", "b", None]), "code string")
    sampled_rows = sample_batches(df, batches=3, size=10).collect()
    assert Counter(row.code for row in sampled_rows) == {"a": 6, "b": 3, None: 3}


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(3_000).selectExpr("greatest(id, 999) AS value")
    sampled_rows = collect_sorted_rows(sample_batches(df, batches=300, size=10))
    bin_counts = Counter(value // 1_000 for _, _, value in sampled_rows)
    assert all(abs(bin_counts[bin_index] - 1_000) < 100 for bin_index in range(3))
    assert sampled_rows == collect_sorted_rows(
        sample_batches(df.repartition(5), batches=300, size=10)
    )
    assert sampled_rows != collect_sorted_rows(
        sample_batches(df, batches=300, size=10, seed=1)
    )


def test_replay_inserts_exactly_the_sampled_sales(spark, small_dir):
    columns = ["invoice_no", "stock_code", "customer_id", "quantity", "invoice_date"]
    live_df = streams.replay_sales_to_live_table(spark, small_dir)
    sampled_df = cleaning.draw_sales_batches(spark, small_dir)
    assert Counter(live_df.select(columns).collect()) == Counter(
        sampled_df.select(columns).collect()
    )
    assert live_df.select("inserted_at").distinct().count() == streams.REPLAY_TRIGGERS


def test_smaller_buckets_give_same_sample_with_bounded_shuffle(spark, monkeypatch):
    df = spark.range(1_000_000)
    expected = collect_sorted_rows(sample_batches(df, batches=5, size=10))
    monkeypatch.setattr("staypower.operators.sampling.MAX_BUCKET_ROWS", 1)
    sampled_df = sample_batches(df, batches=5, size=10)
    assert sum_plan_metric(sampled_df, "Exchange", "shuffleRecordsWritten") <= 2 * 50
    assert collect_sorted_rows(sampled_df) == expected


def test_later_batches_are_independent_and_reproducible_after_restart(spark, tmp_path):
    sampler = IndexedSampler.open(spark.range(200_000), str(tmp_path))
    first_ids, second_ids = (
        set(collect_sorted_rows(sampler.draw(range(start, start + 120), 2), "id"))
        for start in (1, 121)
    )
    assert (
        min(len(first_ids), len(second_ids)) > 235 and len(first_ids & second_ids) < 5
    )

    after_restart_df = IndexedSampler.open(spark.range(0), str(tmp_path)).draw(
        [1_000_000], 1
    )
    assert sum_plan_metric(after_restart_df, "Scan parquet", "numOutputRows") <= 20_000
    assert (
        collect_sorted_rows(after_restart_df)
        == collect_sorted_rows(sampler.draw([1_000_000], 1))
        != []
    )


def test_sampling_empty_table_returns_no_rows(spark, tmp_path):
    assert sample_batches(spark.range(0), batches=2, size=10).isEmpty()
    assert IndexedSampler.open(spark.range(0), str(tmp_path)).draw([1], 10).isEmpty()


def test_sampler_index_is_built_without_grouping_all_rows(spark, tmp_path):
    df = spark.range(3_000).selectExpr("id DIV 2 AS value")
    with executed_plans(spark) as plans:
        sampler = IndexedSampler.open(df, str(tmp_path))
    assert not [plan for plan in plans if "hashpartitioning(value" in plan]
    assert collect_sorted_rows(sampler.draw(range(1, 6), 10)) == collect_sorted_rows(
        sample_batches(df, batches=5, size=10)
    )


def test_sampler_stores_heavily_duplicated_row_once(spark, tmp_path):
    df = spark.range(30_000).selectExpr("greatest(id, 14999) AS value")
    sampler = IndexedSampler.open(df, str(tmp_path))
    assert (sampler.count, sampler.stored.count()) == (30_000, 15_001)
    assert collect_sorted_rows(sampler.draw(range(1, 6), 10)) == collect_sorted_rows(
        sample_batches(df, batches=5, size=10)
    )
