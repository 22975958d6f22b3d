"""Tests for the near-duplicate join and its components, checked against a brute-force implementation."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from staypower.llm import jaccard_join as join_steps
from staypower.llm import queries
from staypower.llm.cliques import compute_centroid, is_near_centroid
from staypower.llm.components import connected_components
from staypower.llm.jaccard_join import drop_near_duplicates, jaccard_join
from staypower.llm.minhash import (
    SIGNATURE_LENGTH,
    SIGNATURE_DTYPE,
    SimilarityConfig,
    hash_shingles,
    compute_signature,
)
from staypower.sources.tables import create_local_df
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    make_near_duplicate,
    make_edge_case_rows,
    prose,
)
from tests.support import read_pandas, collect_sorted_rows


def brute_force_jaccard_join(rows):
    """Yield (doc_id, class_id, n_links, n_copies) for each row by comparing all pairs."""
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if 9 * len(a & b) >= 4 * (len(a) + len(b))
        }
        for a in shingle_sets
    ]
    for i, (doc_id, _) in enumerate(rows):
        members = {i}
        while members != (
            expanded := set().union(*(neighbors[member] for member in members))
        ):
            members = expanded
        class_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, class_id, len(neighbors[i]) - 1, shingle_sets.count(
            shingle_sets[i]
        ) - 1


def test_matches_brute_force_on_edge_cases_chains_and_threshold_pairs(spark):
    base, long_text = prose(1, 104), prose(2, 200)
    boundary_texts = [base, " ".join(base.split()[:84]), " ".join(base.split()[21:])]
    chain = [
        " ".join(long_text.split()[start : start + 100]) for start in range(0, 100, 10)
    ]
    rows = make_edge_case_rows() + list(
        enumerate(
            [
                *boundary_texts,
                *chain,
                make_near_duplicate(prose(-5, 40_000), 7),
                "word\n",
                prose(-9),
            ],
            100,
        )
    )
    actual = jaccard_join(create_documents_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(brute_force_jaccard_join(rows))
    assert {(101, 100, 1, 0), (102, 102, 0, 0), (112, 103, 1, 0)} <= set(
        sort_rows(actual)
    )


@pytest.mark.usefixtures("as_if_large")
def test_tiling_large_group_does_not_drop_or_duplicate_links(spark):
    rng = Random(0)
    base = prose(1)
    passage = prose(2, 60)
    near_duplicates = [
        make_near_duplicate(base, *rng.sample(range(120), rng.randrange(4)))
        for _ in range(150)
    ]
    rows = list(
        enumerate(
            near_duplicates
            + [f"{passage} {prose(seed, 20)}" for seed in range(10, 110)]
            + [prose(3)] * 100
        )
    )
    assert sort_rows(
        jaccard_join(create_documents_df(spark, rows), block_nodes=16).collect()
    ) == sort_rows(brute_force_jaccard_join(rows))


@pytest.mark.usefixtures("as_if_large")
def test_cliques_preserve_links_to_outliers_and_other_cliques(spark):
    rng, base = Random(1), prose(1, 200)
    variant = make_near_duplicate(base, 20, 60, 100)
    near_duplicates = [
        make_near_duplicate(
            text, *rng.sample(range(200), rng.choice([1, 1, 1, 2, 2, 3, 4, 6]))
        )
        for text in [base] * 90 + [variant] * 60 + [prose(2, 200)] * 50
    ]
    rows = make_edge_case_rows() + list(
        enumerate(near_duplicates + near_duplicates[::7], 100)
    )
    assert sort_rows(
        jaccard_join(create_documents_df(spark, rows), block_nodes=24).collect()
    ) == sort_rows(brute_force_jaccard_join(rows))


def test_large_near_duplicate_clique_skips_tiling(spark, monkeypatch):
    assignment_counts = []
    original_prune = join_steps._prune

    def prune_spy(assignments_df, similarity):
        assignment_counts.append(assignments_df.count())
        return original_prune(assignments_df, similarity)

    monkeypatch.setattr(join_steps, "_prune", prune_spy)
    rows = [(doc_id, f"{prose(1)} page{doc_id}") for doc_id in range(5_000)]
    assert collect_sorted_rows(jaccard_join(create_documents_df(spark, rows))) == [
        (doc_id, 0, 4_999, 0) for doc_id in range(5_000)
    ]
    assert assignment_counts == [0]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_sets_near_centroid_meet_pairwise_threshold_in_worst_case(threshold):
    centroid = np.arange(100)
    changes = [(removed, added) for removed in range(30) for added in range(60)]
    shifted_right = [np.arange(removed, 100 + added) for removed, added in changes]
    shifted_left = [np.arange(-added, 100 - removed) for removed, added in changes]
    near_sets = [
        set(shingles.tolist())
        for shingles in shifted_right + shifted_left
        if is_near_centroid(shingles, centroid, threshold)
    ]
    assert (
        threshold
        <= min(len(a & b) / len(a | b) for a, b in combinations(near_sets, 2))
        < threshold + 0.02
    )


def test_centroid_contains_shingles_shared_by_most_samples():
    assert compute_centroid(
        [np.array([1, 2, 3]), np.array([2, 3, 4]), np.array([3, 5])]
    ).tolist() == [2, 3]


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    docs_df = create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (0, make_near_duplicate(prose(-7), 50)),
            (8, prose(-8)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip([0, 1, 4, 5, 6, 7, None, -(2**62)])
    )
    assert deduplicated_df.where("doc_id = 7").first().text == prose(-8)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_classes_match_brute_force(spark, small_dir):
    rows = list(
        read_pandas(small_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    assert sort_rows(
        queries.near_duplicate_classes(spark, small_dir).collect()
    ) == sort_rows(brute_force_jaccard_join(rows))


@pytest.mark.parametrize(("shared_words", "survivors"), [(84, 500), (44, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    texts = [
        prose(seed, 104).split()[:word_count]
        for seed in range(500)
        for word_count in (104, shared_words)
    ]
    signature_bytes = b"".join(
        compute_signature(hash_shingles(" ".join(words).encode(), 5)) for words in texts
    )
    signatures = np.frombuffer(signature_bytes, SIGNATURE_DTYPE).reshape(
        -1, SIGNATURE_LENGTH
    )
    row_indices = np.arange(1_000)
    pairs = SimilarityConfig().promising_pairs(
        signatures, np.zeros(1_000, int), row_indices + 1, 1 - row_indices % 2
    )
    assert sum(len(left) for left, _ in pairs) == survivors


def test_rejects_threshold_too_low_for_signatures():
    with pytest.raises(ValueError, match="reliably"):
        SimilarityConfig(threshold=0.01)


def test_each_long_chain_forms_one_connected_component(spark):
    chains = [Random(start).sample(range(start, 80, 2), 40) for start in (0, 1)]
    edges = [
        (max(pair), min(pair))
        for chain in chains
        for pair in zip(chain, chain[1:], strict=False)
    ]
    roots_df = connected_components(
        create_local_df(spark, edges, "node bigint, root bigint")
    )
    assert collect_sorted_rows(roots_df) == [(node, node % 2) for node in range(2, 80)]
