"""Tests for top-k vector search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest

from staypower.llm import queries
from staypower.llm.vector_search import (
    SEGMENT_WIDTHS,
    quantize,
    summarize_segments,
    top_k,
)
from staypower.sources.tables import create_local_df, table_path
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def create_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).selectExpr("*", "1 AS vector")


def brute_force_knn(rows, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(int.__mul__, query, vectors[other_id])), other_id)
            for other_id in vectors
            if other_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("block_components", [2_000, 1_000_000])
def test_top_k_is_exact_with_clusters_ties_and_varying_norms(
    spark, as_if_large, block_components
):
    rng = np.random.default_rng(0)
    random_walks = np.cumsum(rng.normal(size=(200, 21)), axis=1) * rng.random((200, 1))
    vectors = rng.permutation(
        np.vstack(
            [
                random_walks,
                np.tile(random_walks[0], (150, 1)),
                rng.normal(size=(100, 21)) / 200,
            ]
        )
    )
    rows = list(enumerate(vectors.tolist(), -100))
    quantized_df = quantize(create_embeddings_df(spark, rows))
    neighbors_df = top_k(quantized_df, quantized_df, 5, block_components)
    assert collect_sorted_rows(neighbors_df) == sorted(brute_force_knn(rows, 5))
    assert "Join" not in get_physical_plan(neighbors_df)


def test_excludes_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, []),
        (2, [-0.5, 2.0, 3.0]),
        (3, [4e6, 4e6]),
        (4, [4e6, 4e6 + 1 / 256]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    quantized_df = quantize(
        create_embeddings_df(spark, valid_rows + invalid_rows + valid_rows[:1])
    )
    assert collect_sorted_rows(top_k(quantized_df, quantized_df, 5)) == sorted(
        brute_force_knn(valid_rows, 5)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    quantized_df = quantize(create_embeddings_df(spark, rows))
    assert top_k(quantized_df, quantized_df, 5).collect() == []


def test_inner_product_upper_bounds_hold_and_tighten_with_finer_segments():
    vectors = np.random.default_rng(0).integers(-256, 256, (50, 64))
    bounds = [
        summarize_segments(vectors, width) @ summarize_segments(vectors, width).T
        for width in SEGMENT_WIDTHS
    ]
    assert (np.diff([*bounds, vectors @ vectors.T], axis=0) < 1e-6).all()


def test_nearest_embeddings_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_dir, "embeddings")).create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(queries.nearest_embeddings(spark, medium_dir), expected)
