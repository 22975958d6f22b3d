"""Tests for the toxicity labeling functions (voters), label model and classifier. The abusive texts are synthetic."""

from random import Random

import numpy as np
import pytest

from staypower.llm import queries
from staypower.llm.label_model import LabelModel
from staypower.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from staypower.llm.toxicity_voters import Voters
from staypower.sources.tables import create_local_df
from tests.llm.corpus import sort_rows, create_documents_df, make_edge_case_rows, prose
from tests.support import pairwise_auc, read_pandas


@pytest.mark.parametrize(
    ("text", "votes"),
    [
        ("You are such an IDIOT.", ["#insult", "#name_calling"]),
        (
            "Shut up, pathetic scum",
            ["#contempt", "#disgust", "#dismissal", "#several_words"],
        ),
        ("f*ck this, I'll hurt you", ["#masked_profanity", "#threat"]),
        ("Zorblatts and a grumph", ["#mined_stem", "#mined_word", "#several_words"]),
        ("An oxymoron from Scunthorpe, grumphy", []),
    ],
)
def test_labeling_functions_return_expected_votes(text, votes):
    assert Voters(mined=["zorbl", "grumph "]).clues(text.encode()) == votes


def test_correlated_labeling_functions_are_detected_and_not_double_counted():
    rng = np.random.default_rng(0)
    y_true = rng.random((100_000, 1)) < 0.2
    independent_votes = rng.random((100_000, 5)) < np.where(
        y_true, [0.8, 0.7, 0.6, 0.7, 0.5], [0.01, 0.02, 0.01, 0.02, 0.1]
    )
    votes = np.column_stack(
        [independent_votes, independent_votes[:, 4] ^ (rng.random(100_000) < 0.01)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(patterns), np.nan))

    np.testing.assert_allclose(
        model.accuracies(), (votes & y_true).sum(axis=0) / votes.sum(axis=0), atol=0.03
    )
    assert [
        set(pair)
        for pair, correlation in model.correlations().items()
        if correlation > 0.5
    ] == [{4, 5}]
    assert model.posterior(np.array([[False] * 4 + [True] * 2])) < 0.05


@pytest.mark.parametrize("toxic", [3, 12, 10_000])
def test_agreeing_labeling_functions_give_confident_posteriors(toxic):
    patterns = np.array([[False] * 12, [True] * 4 + [False] * 8])
    model = LabelModel.fit(patterns, np.array([100_000, toxic]), np.full(2, np.nan))
    np.testing.assert_allclose(model.posterior(patterns), [0, 1], atol=0.01)


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    lexicon_words = (
        "stupid loser worthless moron disgusting idiot pathetic scum".split()
    )
    toxic_words_by_doc = {
        seed: [*Random(seed).sample(lexicon_words, 1 + seed % 3), "snerk"]
        for seed in range(0, 400, 7)
    }
    rows = [
        (seed, " ".join([prose(seed), *toxic_words_by_doc.get(seed, [])]))
        for seed in range(400)
    ]
    model = fit_toxicity_model(create_documents_df(spark, rows), max_examples=300)
    texts = [
        prose(-1),
        f"{prose(-1)} snerk",
        f"{prose(-5, 40_000)} stupid worthless scum",
    ]
    scored_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score()
    )
    clean_score, new_word_score, toxic_score = (
        score for _, score in sort_rows(scored_df.collect())
    )
    assert clean_score < 0.05 and toxic_score > 0.5
    assert model.weights["snerk "] > 1 and new_word_score > clean_score


def test_drop_toxic_learns_new_language_from_labels_and_keeps_edge_case_rows(spark):
    rows = [
        (seed, prose(seed) + (f" zorbl{seed}é" if seed % 7 == 0 else ""))
        for seed in range(100, 500)
    ]
    labels = [(seed, int(seed % 7 == 0)) for seed in range(100, 350)] + [
        (105, 1),
        (None, 1),
        (4, None),
        (999, 1),
    ]
    docs_df = create_documents_df(spark, rows + make_edge_case_rows())
    filtered_df = drop_toxic(
        docs_df, create_local_df(spark, labels, "doc_id bigint, label int")
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        [row for row in rows if row[0] % 7] + make_edge_case_rows()
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_non_toxic_corpus_scores_low(spark, rows):
    scored_rows = score_toxicity(create_documents_df(spark, rows)).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )


def test_classifier_is_accurate_on_holdout_set(spark, large_dir):
    scored_pdf = queries.toxicity_scores(spark, large_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.held_out].merge(read_pandas(large_dir, "labels"))
    assert pairwise_auc(test_pdf.toxic, test_pdf.score) > 0.93
    assert (
        test_pdf.predicted[test_pdf.toxic == 1].mean() > 0.88
        and test_pdf.predicted[test_pdf.toxic == 0].mean() < 0.015
    )
