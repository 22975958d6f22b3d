"""Tests for the catalog and JDBC warehouses. JDBC tests use Spark's bundled Derby, in memory in the test JVM."""

import logging
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from staypower.operators.cleaning import filter_sales
from staypower.plans import marts
from staypower.queries import marts_sql
from staypower.queries.inputs import read_features, read_sales
from staypower.queries.marts import (
    load_warehouse_tables,
    refresh_marts_with_new_sales,
    stage_transactions,
)
from staypower.session import today
from staypower.sources.tables import read_table, create_local_df
from staypower.sources.warehouse import (
    SETTINGS_PREFIX,
    CatalogWarehouse,
    JdbcWarehouse,
    get_warehouse,
)
from tests.support import (
    assert_same_rows,
    executed_plans,
    make_invoice_line,
    create_invoice_lines_df,
    collect_sorted_rows,
    run_sql,
)


def make_unique_name():
    return f"shop_{uuid.uuid4().hex}"


@pytest.fixture(params=["database", "jdbc.url"])
def warehouse(request, spark, configure, tmp_path):
    targets = {
        "database": make_unique_name(),
        "jdbc.url": f"jdbc:derby:memory:{make_unique_name()};create=true",
    }
    configure({SETTINGS_PREFIX + request.param: targets[request.param]})
    return get_warehouse(spark, str(tmp_path))


def test_reload_and_publish_preserve_all_rows(spark, warehouse, odd_dir):
    sales = read_sales(spark, odd_dir)
    features = read_features(spark, odd_dir)
    for _ in range(2):
        load_report = marts.load_tables(warehouse, sales, features)
    assert_same_rows(load_report, run_sql(marts_sql.LOAD_REPORT, odd_dir))
    assert_same_rows(warehouse.read(marts.TRANSACTIONS), sales.toArrow())

    marts.publish_models(warehouse)
    assert_same_rows(
        marts.check_models(warehouse), run_sql(marts_sql.MART_CHECK_RESULTS, odd_dir)
    )


@pytest.mark.parametrize(
    ("level", "passes"), [(logging.WARNING, (0, 1)), (logging.INFO, (1, 0))]
)
def test_load_report_scans_sales_once_and_only_if_logged_or_used(
    spark, odd_dir, tmp_path, caplog, level, passes
):
    def count_sales_scans(plans):
        return sum(
            f"Scan parquet spark_catalog.{database}.{marts.TRANSACTIONS}" in plan
            for plan in plans
        )

    caplog.set_level(level, "staypower")
    warehouse = CatalogWarehouse(spark, str(tmp_path), database := make_unique_name())
    with executed_plans(spark) as load_plans:
        load_report = marts.load_tables(
            warehouse, read_sales(spark, odd_dir), read_features(spark, odd_dir)
        )
    with executed_plans(spark) as report_plans:
        assert_same_rows(load_report, run_sql(marts_sql.LOAD_REPORT, odd_dir))
    assert (count_sales_scans(load_plans), count_sales_scans(report_plans)) == passes
    assert ("Loaded tables" in caplog.text) == (level == logging.INFO)


def test_load_report_is_pinned_to_its_table_versions(
    spark, odd_dir, empty_dir, tmp_path
):
    warehouse = CatalogWarehouse(spark, str(tmp_path), make_unique_name())
    reports = {}
    for data_dir in (odd_dir, empty_dir):
        reports[data_dir] = marts.load_tables(
            warehouse, read_sales(spark, data_dir), read_features(spark, data_dir)
        )
        warehouse.append_load(marts.TRANSACTIONS, read_sales(spark, odd_dir))
    for data_dir, load_report in reports.items():
        assert_same_rows(load_report, run_sql(marts_sql.LOAD_REPORT, data_dir))


def test_retried_batch_overwrites_previous_attempt(spark, warehouse):
    warehouse.reset_batch_table("live", "id bigint")
    for batch_id, row_id in [(0, 10), (1, 11), (1, 12)]:
        warehouse.put_batch(
            "live", create_local_df(spark, [(row_id,)], "id bigint"), batch_id
        )
    assert collect_sorted_rows(warehouse.read("live")) == [(10, 0), (12, 1)]

    warehouse.reset_batch_table("live", "id bigint")
    assert warehouse.read("live").isEmpty()


def test_new_catalog_discovers_tables_from_previous_session(spark, tmp_path):
    old_warehouse = CatalogWarehouse(spark, str(tmp_path), make_unique_name())
    old_warehouse.replace_table("plain", spark.range(2))
    old_warehouse.reset_batch_table("live", "id bigint")
    old_warehouse.put_batch("live", spark.range(1), 0)
    old_warehouse.reset_batch_table("unused", "id bigint")

    new_warehouse = CatalogWarehouse(spark, str(tmp_path), make_unique_name())
    for table_name in ("live", "unused"):
        new_warehouse.put_batch(table_name, spark.range(1), 1)
    assert collect_sorted_rows(new_warehouse.read("plain")) == [(0,), (1,)]
    assert collect_sorted_rows(new_warehouse.read("live")) == [(0, 0), (0, 1)]
    assert collect_sorted_rows(new_warehouse.read("unused")) == [(0, 1)]


def test_register_does_not_overwrite_managed_table(spark, tmp_path):
    database = make_unique_name()
    warehouse = CatalogWarehouse(spark, str(tmp_path), database)
    spark.range(3).write.saveAsTable(f"{database}.theirs")
    spark.range(1).write.parquet(f"{tmp_path}/files")
    with pytest.raises(FileExistsError):
        warehouse.register("theirs", f"{tmp_path}/files")
    assert warehouse.read("theirs").count() == 3


def test_failed_publish_preserves_existing_table(spark, warehouse):
    warehouse.replace_table("mart", spark.range(2))
    with pytest.raises(Exception, match="made up"):
        warehouse.replace_table(
            "mart",
            spark.range(3).where("id < 2 OR raise_error('A made up failure') IS NULL"),
        )
    assert collect_sorted_rows(warehouse.read("mart")) == [(0,), (1,)]
    assert collect_sorted_rows(
        warehouse.replace_table("mart", warehouse.read("mart").where("id > 0"))
    ) == [(1,)]


def test_retried_incremental_load_is_idempotent(spark, warehouse, odd_dir):
    feed = filter_sales(read_table(spark, odd_dir, "invoice_feed"))
    reporting_date = date(2012, 3, 1)
    marts.load_tables(
        warehouse, read_sales(spark, odd_dir), read_features(spark, odd_dir)
    )
    marts.publish_models(warehouse, reporting_date)
    for _ in range(2):
        changes = marts.append_sales(warehouse, feed, 1, reporting_date).drop(
            "reporting_date", "recency_days"
        )
    assert_same_rows(changes, run_sql(marts_sql.SEGMENT_CHANGES_AFTER_FEED, odd_dir))
    with pytest.raises(ValueError, match="Load 2 is the next"):
        marts.append_sales(warehouse, feed, 3, reporting_date)
    warehouse.replace_table(marts.TRANSACTIONS, feed)
    assert warehouse.load_count(marts.TRANSACTIONS) == 0


def test_load_interrupted_before_catalog_update_is_recovered(
    spark, tmp_path, monkeypatch
):
    warehouse = CatalogWarehouse(spark, str(tmp_path), make_unique_name())
    warehouse.replace_table("sales", spark.range(2))
    with monkeypatch.context() as patch:
        patch.setattr(CatalogWarehouse, "_point_at", lambda *_: None)
        warehouse.append_load("sales", spark.range(3))
    assert (warehouse.load_count("sales"), warehouse.read("sales").count()) == (1, 5)


def test_refreshed_marts_are_as_of_today(spark, small_dir):
    start_date = today(spark)
    changes = refresh_marts_with_new_sales(spark, small_dir)
    expected = run_sql(marts_sql.SEGMENT_CHANGES_AFTER_FEED, small_dir)
    assert_same_rows(changes.drop("reporting_date", "recency_days"), expected)
    for row in changes.dropna(subset="last_purchase_date").collect():
        assert 0 <= (row.reporting_date - start_date).days <= 1
        assert (
            row.recency_days
            == (row.reporting_date - row.last_purchase_date.date()).days
        )


def test_staging_raw_lines_does_not_modify_loaded_sales(spark, configure, small_dir):
    configure({f"{SETTINGS_PREFIX}database": (database := make_unique_name())})
    load_warehouse_tables(spark, small_dir)
    stage_transactions(spark, small_dir)
    assert_same_rows(
        spark.table(f"{database}.{marts.TRANSACTIONS}"),
        read_sales(spark, small_dir).toArrow(),
    )


def test_batch_table_is_compacted_after_many_batches(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, f"{tmp_path}/with blank", make_unique_name())
    warehouse.reset_batch_table("live", "id bigint")
    for batch_id in range(22):
        warehouse.put_batch(
            "live", spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    live_df = warehouse.read("live")
    assert collect_sorted_rows(live_df) == [
        (batch_id, batch_id) for batch_id in range(22)
    ]
    assert len({file.rpartition("/")[0] for file in live_df.inputFiles()}) <= 4


@pytest.fixture
def derby():
    return {"url": f"jdbc:derby:memory:{make_unique_name()};create=true"}


def test_jdbc_read_partitions_are_balanced_despite_customer_skew(spark, derby):
    days = (f"2011-{1 + i % 12:02}-{1 + i % 28:02}" for i in range(600))
    lines = [make_invoice_line(max(i, 200), day) for i, day in enumerate(days)] + [
        make_invoice_line(date=None)
    ]
    loaded_df = JdbcWarehouse(spark, derby).replace_table(
        "lines", create_invoice_lines_df(spark, lines)
    )
    partition_sizes = [
        row["count"]
        for row in loaded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(lines) and max(partition_sizes) < len(lines) / 5


def test_jdbc_batch_table_is_indexed_by_batch(spark, derby):
    JdbcWarehouse(spark, derby).reset_batch_table("live", "id bigint")
    indexes = spark.read.jdbc(
        derby["url"],
        "(SELECT conglomeratename FROM sys.sysconglomerates WHERE isindex) t",
    )
    assert ("LIVE_BY_BATCH",) in collect_sorted_rows(indexes)
