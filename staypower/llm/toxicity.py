"""Toxicity scoring with weak supervision.

1. Labeling functions (lexicon and regex voters) vote on every document. If labels are provided, additional
   terms are mined from the labeled documents.
2. A generative label model learns the voters' accuracies and correlations from the votes on the whole
   corpus, and assigns each document a posterior probability of being toxic.
3. A logistic regression over votes, words and stems is trained on those posteriors. It also learns
   words that co-occur with abuse but are not in any lexicon.

Texts are deduplicated at every stage so that large groups of duplicates cannot bias the models.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    lit,
    posexplode,
    struct,
)

from staypower.llm.columns import row_key, text_bytes
from staypower.llm.label_model import LabelModel
from staypower.llm.sampling import bounded_sample
from staypower.llm.storage import checkpoint_and_release
from staypower.llm.tasks import bounded_batches, apply_text_udf
from staypower.llm.toxicity_voters import VOTES, Voters, extract_terms, extract_words
from staypower.reporting import log
from staypower.sources.tables import create_local_df

MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000

# Minimum log-likelihood ratio for a mined term. Terms used for voting must also meet the minimum precision.
_MIN_EVIDENCE = 10
_MIN_VOTER_PRECISION = 0.8
# L2 penalty, relative to the summed loss rather than the mean loss.
_REGULARIZATION = 0.1
_COUNTED_BYTES = 1 << 22
_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the features extracted by `voters`."""

    voters: Voters
    weights: dict[str, float]
    intercept: float

    def score(self) -> Column:
        """Return the probability that each row's full `text` is toxic."""

        def compute_margin(text: bytes) -> float:
            return self.intercept + sum(
                self.weights.get(feature, 0) for feature in self.voters.clues(text)
            )

        return 1 / (1 + exp(-apply_text_udf(compute_margin, pa.float64())))


def score_toxicity(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Return doc_id and a `score` in [0, 1] per document. Empty texts score the same as texts with no features."""
    return docs.select(
        "doc_id", fit_toxicity_model(docs, labels).score().alias("score")
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame | None = None, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns. No text is shuffled."""
    return docs.where(fit_toxicity_model(docs, labels).score() < threshold)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame | None = None, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the label model on all documents, using at most `max_examples` for term mining and the classifier.

    `labels` has doc_id and `label` (1 for toxic, 0 for clean). Rows with a null or no matching document
    are ignored. A text with conflicting labels is treated as toxic.
    """
    labels = (
        create_local_df(docs.sparkSession, [], "doc_id long, label int")
        if labels is None
        else labels
    )
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max("label").cast("double").alias("label")
    )

    def deduplicate_texts(*columns: Column) -> DataFrame:
        keyed_df = (
            docs.select(row_key().alias("key"), *columns)
            .select("key.*", "*")
            .drop("key")
        )
        grouped = keyed_df.join(doc_labels_df, "doc_id", "left").groupBy(
            *keyed_df.columns[1:]
        )
        return checkpoint_and_release(
            grouped.agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("target"))
        )

    labeled_df = _sample_examples(
        docs, deduplicate_texts().dropna(subset="target"), max_examples
    )
    mined_terms = _mine_toxic_terms(labeled_df, _MIN_VOTER_PRECISION)
    votes_df = deduplicate_texts(_extract_features(Voters(mined_terms)))
    examples = _sample_examples(docs, _with_posteriors(votes_df), max_examples)
    return _fit_classifier(examples, Voters(mined_terms, _mine_toxic_terms(examples)))


def _extract_features(voters: Voters) -> Column:
    return apply_text_udf(voters.clues, pa.list_(pa.string())).alias("clues")


def _sample_examples(docs: DataFrame, texts: DataFrame, max_examples: int) -> DataFrame:
    """Return `text` and `target` for a sample of texts. The sample is bounded, so a broadcast join is safe."""
    sample_df = bounded_sample(
        texts.select("doc_id", "text_hash", "target"), "text_hash", max_examples
    )
    targets_df = sample_df.select(struct("doc_id", "text_hash").alias("key"), "target")
    return docs.select(row_key().alias("key"), "text").join(
        broadcast(targets_df), "key"
    )


def _mine_toxic_terms(examples: DataFrame, min_precision: float = 0.0) -> list[str]:
    """Return up to MAX_TERMS terms significantly overrepresented in toxic examples, ranked by log-likelihood ratio.

    A stem is dropped if it is a prefix of a longer term that scores at least as high.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "bytes", _COUNTED_BYTES):
            doc_freq, toxic_freq = Counter(), Counter()
            for text, is_toxic in set(
                zip(
                    batch["bytes"].to_pylist(),
                    batch["is_toxic"].to_pylist(),
                    strict=True,
                )
            ):
                # Add an empty sentinel term to every text to track the total document counts.
                terms = extract_terms(extract_words(text)[1]) | {""}
                doc_freq.update(terms)
                toxic_freq.update(terms if is_toxic else ())
            yield pa.record_batch(
                {
                    "term": [*doc_freq],
                    "texts": [*doc_freq.values()],
                    "toxic": [toxic_freq[t] for t in doc_freq],
                }
            )

    labeled_df = examples.select(
        text_bytes().alias("bytes"), (col("target") >= 0.5).alias("is_toxic")
    )
    partial_counts_df = labeled_df.mapInArrow(
        count_terms, "term string, texts long, toxic long"
    )
    aggregated_df = partial_counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    counts_df = checkpoint_and_release(aggregated_df.where(col("toxic") > 1))
    totals = counts_df.where(col("term") == "").first()
    if not totals or totals.toxic == totals.texts:
        return []

    prior = totals.toxic / totals.texts
    precision = col("toxic") / col("texts")
    divergence = precision * F.log(precision / prior) + coalesce(
        (1 - precision) * F.log((1 - precision) / (1 - prior)), lit(0)
    )
    log_likelihood_ratio = col("texts") * divergence
    significant_df = counts_df.where(
        (precision > prior)
        & (precision >= min_precision)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    terms, redundant_prefixes = [], set()
    for row in (
        significant_df.orderBy(log_likelihood_ratio.desc(), desc("term"))
        .limit(MAX_TERMS)
        .collect()
    ):
        if row.term not in redundant_prefixes:
            terms.append(row.term)
            redundant_prefixes.update(
                row.term[:length] for length in range(len(row.term))
            )
    return terms


def _with_posteriors(votes_df: DataFrame) -> DataFrame:
    """Fill null targets with label model posteriors. Only counts per vote pattern are collected to the driver."""
    pattern_counts = (
        votes_df.groupBy("clues", "target").count().orderBy("clues", "target").collect()
    )
    votes = np.array(
        [[vote in row.clues for vote in VOTES] for row in pattern_counts], bool
    ).reshape(-1, len(VOTES))
    counts, labels = (
        np.array([row[name] for row in pattern_counts], float)
        for name in ("count", "target")
    )
    model = LabelModel.fit(votes, counts, labels)
    log.info(
        "Voter accuracies: %s",
        dict(zip(VOTES, model.accuracies().round(3).tolist(), strict=True)),
    )
    for (voter, other_voter), correlation in model.correlations().items():
        log.info(
            "Voters %s and %s correlate at %.2f",
            VOTES[voter],
            VOTES[other_voter],
            correlation,
        )

    posteriors = dict(
        zip(
            (tuple(row.clues) for row in pattern_counts),
            model.posterior(votes).tolist(),
            strict=True,
        )
    )
    posteriors_df = create_local_df(
        votes_df.sparkSession,
        posteriors.items(),
        "clues array<string>, posterior double",
    )
    return votes_df.join(broadcast(posteriors_df), "clues").withColumn(
        "target", coalesce("target", "posterior")
    )


def _fit_classifier(examples: DataFrame, voters: Voters) -> ToxicityModel:
    """Fit a logistic regression on soft labels.

    Each example becomes one weighted row per class, and weights are summed across examples with identical features.
    """
    features_df = examples.select("key", "target", _extract_features(voters)).distinct()
    weighted_df = features_df.select(
        "clues", posexplode(array(1 - col("target"), "target")).alias("label", "weight")
    )
    train_df = checkpoint_and_release(
        weighted_df.groupBy("clues", "label")
        .agg(F.sum("weight").alias("weight"))
        .where("weight > 0")
    )
    class_totals = dict(train_df.groupBy("label").sum("weight").collect())
    if len(class_totals) < 2:
        return ToxicityModel(voters, {}, math.inf if 1 in class_totals else -math.inf)

    vocabulary = [*VOTES, *sorted(voters.watched)]
    vectors_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "clues", "features"
    ).transform(train_df)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / sum(class_totals.values()),
        standardization=False,
    )
    model = estimator.setMaxIter(60).fit(
        vectors_df.coalesce(train_df.count() // _ROWS_PER_TASK + 1)
    )
    weights = dict(zip(vocabulary, model.coefficients.toArray().tolist(), strict=True))
    return ToxicityModel(voters, weights, model.intercept)
