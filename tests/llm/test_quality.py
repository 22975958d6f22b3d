"""Tests for text statistics, the rule-based label model and the kernel classifier."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staypower.llm import queries
from staypower.llm.quality_classifier import (
    FourierMap,
    fit_isotonic_curve,
    score_quality,
)
from staypower.llm.quality_rules import (
    drop_low_quality,
    estimate_accuracies,
    evaluate_quality,
)
from staypower.llm.text_statistics import count_text
from staypower.sources.tables import create_local_df
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    junk,
    make_edge_case_rows,
    prose,
)
from tests.support import pairwise_auc, read_pandas

TEXT_FRAGMENTS = [
    "a ",
    "a b c d ",
    "é",
    "\xa0",
    "🎁",
    "\n",
    "\r\n",
    "\x0b",
    "\x1c",
    " ",
    "<#>",
    "a\n",
]
LABELS_SCHEMA = "doc_id bigint, label int"


def compute_expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_mixed_quality_corpus():
    """Return documents with IDs starting at 100, where every fifth document is low quality."""
    return [
        (seed, (prose if seed % 5 else junk)(seed, 30 + seed % 200))
        for seed in range(100, 500)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join))
def test_base_counts_match_reference_implementation(text):
    assert count_text(text.encode())[:5] == compute_expected_counts(text)


def test_computes_counts_and_verdicts_for_edge_case_rows(spark):
    boundary_texts = [
        prose(1, 19),
        prose(1, 20),
        prose(2, 15) + f" {prose(3, 70)} " + prose(2, 15),
    ]
    rows = make_edge_case_rows() + list(
        enumerate(
            [*boundary_texts, prose(2, 15) + f" {prose(3, 69)} " + prose(2, 15)], 100
        )
    )
    results = evaluate_quality(create_documents_df(spark, rows)).collect()
    assert sort_rows(row[:6] for row in results) == sort_rows(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )
    assert {row.doc_id for row in results if row.base_failed} == {
        None,
        1,
        2,
        3,
        4,
        -(2**62),
        100,
        103,
    }
    assert all(row.kept != row.base_failed for row in results)


def test_drops_low_quality_text_but_keeps_prose_failing_one_rule(spark):
    repeated_lines_text = "\n".join(
        f"{prose(seed, 30)}\nAnd so on." for seed in range(6)
    )
    docs_df = create_documents_df(
        spark, [*make_mixed_quality_corpus(), (1, repeated_lines_text)]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {
        1,
        *(doc_id for doc_id, _ in make_mixed_quality_corpus() if doc_id % 5),
    }
    assert evaluate_quality(docs_df).where("doc_id = 1").first().against == [
        "repeated_lines"
    ]


def test_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    positive_prior, estimated_accuracies = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    np.testing.assert_allclose(
        [positive_prior, *estimated_accuracies], [0.7, *accuracies], atol=0.02
    )


def test_rules_agree_with_sample_labels(spark, medium_dir):
    verdicts_pdf = (
        queries.quality_verdicts(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "labels"))
    )
    assert (verdicts_pdf.kept == verdicts_pdf.quality)[
        ~verdicts_pdf.base_failed
    ].mean() > 0.99


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 5))
    features = FourierMap.draw(np.zeros(5), np.ones(5), 20_000, seed=1)(
        pa.array(points.tolist())
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 5))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_calibration_pools_adjacent_violators():
    points = [(0.1, 0, 1), (0.2, 3, 3), (0.3, 0, 1), (0.4, 1, 1)]
    assert fit_isotonic_curve(points) == ([0.1, 0.2, 0.3, 0.4], [0, 0.75, 0.75, 1])


def test_classifier_scores_unlabeled_and_edge_case_rows(spark):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(100, 400)] + [
        (101, 1),
        (None, 0),
        (4, None),
        (999, 0),
    ]
    rows = make_mixed_quality_corpus() + make_edge_case_rows()
    scored_rows = score_quality(
        create_documents_df(spark, rows), create_local_df(spark, labels, LABELS_SCHEMA)
    ).collect()
    assert sort_rows(row[:1] for row in scored_rows) == sort_rows(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        (row.score > 0.5) == (row.doc_id % 5 > 0)
        for row in scored_rows
        if (row.doc_id or 0) >= 400
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(4, 1)], 1.0)])
def test_too_few_labels_produce_constant_score(spark, labels, score):
    scored_df = score_quality(
        create_documents_df(spark, make_edge_case_rows()),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )
    assert {row.score for row in scored_df.collect()} == {score}


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        evaluate_quality(docs_df).collect()
        == score_quality(docs_df, create_local_df(spark, [], LABELS_SCHEMA)).collect()
        == []
    )


def test_classifier_is_accurate_on_held_out_sample_labels(spark, medium_dir):
    scored_pdf = queries.quality_scores(spark, medium_dir).toPandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    test_pdf = scored_pdf[scored_pdf.held_out].merge(read_pandas(medium_dir, "labels"))
    assert (test_pdf.predicted == test_pdf.quality).mean() > 0.97 and pairwise_auc(
        test_pdf.quality, test_pdf.score
    ) > 0.97
    assert (
        queries.read_training_labels(spark, medium_dir, "quality")
        .where(queries.held_out())
        .isEmpty()
    )
