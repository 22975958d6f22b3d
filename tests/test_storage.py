"""Test CSV and Parquet I/O, incremental batch tables, and the shared folder."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from staypower.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_run_folder,
    get_shared_folder,
)
from staypower.sources.batches import AppendTable, BucketedTable, UpsertTable
from staypower.sources.files import read_csv, write_csv, write_parquet
from staypower.sources.tables import create_local_df
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = "id bigint, value string"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


def test_second_write_overwrites_previous_output(spark, frame, tmp_path):
    for df in (frame((1, "old"), (2, "old")), frame((3, "new"))):
        write_csv(df, f"{tmp_path}/csv")
        parquet_df = write_parquet(df, f"{tmp_path}/parquet")
    assert (
        collect_sorted_rows(parquet_df)
        == collect_sorted_rows(read_csv(spark, f"{tmp_path}/csv", SCHEMA))
        == [(3, "new")]
    )


@pytest.mark.parametrize("write", [write_csv, write_parquet])
@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(frame, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(frame((1, "a")), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    strings = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('"\\,\n\r #\0\ufeffa', repeat=length)
    ]
    df = create_local_df(
        spark, zip(strings, reversed(strings), strict=True), "first string, last string"
    )
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), "first string, last string")
    ) == collect_sorted_rows(df)


def test_read_csv_rejects_header_schema_mismatch(spark, frame, tmp_path):
    write_csv(frame((1, "2")), str(tmp_path))
    with pytest.raises(Py4JJavaError):
        read_csv(spark, str(tmp_path), "value bigint, id string").collect()


def test_append_table_replaces_retried_batches_and_ignores_uncommitted_ones(
    spark, frame, tmp_path
):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id, value in [(0, "first"), (1, "attempt"), (1, "retry")]:
        table.append(frame((batch_id, value)), batch_id)
    writer_without_marker = frame((2, "stopped")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(table.folders()[-1].replace("batch=1", "batch=2"))
    assert collect_sorted_rows(table.read()) == [(0, "first"), (1, "retry")]


def test_compaction_limits_number_of_folders_read(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, compact_every=2)
    expected = {}
    for attempt, batch_id in enumerate([0, 1, 2, 2, 5, 6, 6, 7, 8, 9, 12, 12]):
        expected[batch_id] = f"attempt {attempt}"
        table.append(frame((batch_id, expected[batch_id])), batch_id)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert len(table.folders()) <= 4
    assert (len(table.folders()), table.read(before=12).count()) == (
        2,
        len(expected) - 1,
    )
    with pytest.raises(ValueError, match="later batches"):
        table.append(frame((3, "too late")), 3)


def test_upserts_keep_the_latest_row_across_compaction_and_retries(
    spark, frame, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "id", compact_every=2)
    expected = {}
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 5):
        changes = {batch_id: "inserted", batch_id // 2: f"updated in {batch_id}"}
        table.upsert(frame(*changes.items()), batch_id)
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_join_does_not_shuffle_bucketed_table(
    spark, as_if_large, configure, frame, tmp_path
):
    table = BucketedTable.open(spark, f"{tmp_path}/with blank", SCHEMA)
    for batch_id in (0, 1):
        table.append(table.aligned(frame((batch_id, "a"), (batch_id, "b"))), batch_id)

    configure({"spark.sql.shuffle.partitions": "13"})
    reopened_table = BucketedTable.open(spark, f"{tmp_path}/with blank", SCHEMA)
    new_rows_df = reopened_table.aligned(frame((0, "a"), (1, "b"), (1, "c"))).join(
        reopened_table.read(), ["id", "value"], "anti"
    )
    assert get_physical_plan(new_rows_df).count("Exchange") == 1
    assert collect_sorted_rows(new_rows_df) == [(1, "c")]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    existing_checkpoints = set(Path(shared_folder).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(shared_folder).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert new_run_folder(spark, "job").startswith(shared_folder)


def test_cluster_does_not_fall_back_to_local_folder():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)


def test_csv_from_single_large_partition_is_read_in_parallel(spark, tmp_path):
    write_csv(spark.range(600_000, numPartitions=1), str(tmp_path))
    by_partition = (
        read_csv(spark, str(tmp_path), "id bigint")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    partition_sizes = [size for _, size in by_partition.count().collect()]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 600_000
