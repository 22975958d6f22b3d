"""Tests for virtual-slot sharding and slot map versioning."""

import zlib

import pytest

from staypower.llm import queries
from staypower.llm.sharding import (
    SlotMap,
    with_size_and_hash,
    assign_shards,
    rebalance,
    write_shards,
)
from tests.llm.corpus import sort_rows, create_documents_df, make_edge_case_rows, prose
from tests.support import get_physical_plan, read_pandas


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed corpus where one text makes up a third of the rows and all other texts occur twice."""
    texts = [prose(seed, 20 + seed % 40) for seed in range(2_000)] * 2 + [
        prose(-1, 20)
    ] * 2_000
    return with_size_and_hash(create_documents_df(spark, enumerate(texts)))


def assert_contiguous_positions(sharded_pdf, position_col="position"):
    assert all(
        sorted(group[position_col]) == list(range(len(group)))
        for _, group in sharded_pdf.groupby("shard")
    )


def assert_balanced_shards(sharded_pdf, num_shards):
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(num_shards))
        and sizes.max() / sizes.min() < 1.03
    )


def test_balances_shards_and_splits_only_oversized_groups(lopsided, tmp_path):
    sharded_df = assign_shards(lopsided, rebalance(lopsided, str(tmp_path), 10))
    sharded_pdf = sharded_df.toPandas()
    assert_balanced_shards(sharded_pdf, 10)
    assert_contiguous_positions(sharded_pdf)
    shards_per_text = sharded_pdf.groupby("text").shard.nunique()
    assert shards_per_text.max() == 10 and (shards_per_text > 1).sum() <= 2
    assert "Python" not in get_physical_plan(sharded_df)


def test_adding_shard_minimizes_data_movement_and_increments_version(
    spark, lopsided, tmp_path
):
    initial, unchanged, expanded = (
        rebalance(lopsided, str(tmp_path), num_shards) for num_shards in (10, 10, 11)
    )
    assert [initial.version, unchanged.version, expanded.version] == [1, 1, 2]
    assert [
        SlotMap.load(spark, str(tmp_path), version) for version in (1, None, 3)
    ] == [initial, expanded, None]

    before, after = (
        assign_shards(lopsided, slot_map).toPandas().set_index("doc_id").sort_index()
        for slot_map in (initial, expanded)
    )
    assert_balanced_shards(after, 11)
    assert (
        after["size"][before.shard != after.shard].sum()
        < 1.1 * after["size"].sum() / 11
    )
    assert_balanced_shards(
        assign_shards(lopsided, rebalance(lopsided, str(tmp_path), 4)).toPandas(), 4
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_every_row_is_written_once(spark, tmp_path, rows):
    write_shards(
        create_documents_df(spark, rows), f"{tmp_path}/shards", f"{tmp_path}/map", 3
    )
    reader = spark.read.schema(
        "doc_id long, text string, size long, task string, position long, shard int"
    )
    sharded_df = reader.parquet(f"{tmp_path}/shards")
    expected = [
        (doc_id, text, len((text or "").encode()) + 16, "extra")
        for doc_id, text in rows
    ]
    assert sort_rows(row[:4] for row in sharded_df.collect()) == sort_rows(expected)
    assert_contiguous_positions(sharded_df.toPandas())


def test_document_shards_query_on_sample_corpus(spark, medium_dir):
    sharded_pdf = (
        queries.document_shards(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "documents"))
    )
    assert list(sharded_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in sharded_pdf.text
    ]
    assert_balanced_shards(sharded_pdf, queries.SHARDS)
    assert_contiguous_positions(sharded_pdf, "slot")
