"""License scanning with a trained paragraph classifier, confirmed by template matching.

A multinomial logistic regression with an L1 penalty learns the license families from the unigrams and
bigrams of noise-augmented copies of their notices. The "unknown" class is calibrated on held-out
copies. The scan itself is one SQL expression over each text, with no Python UDF, join or shuffle.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    get,
    inline,
    lit,
    log,
    lower,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from staypower.functions.chance import random_below, random_fraction
from staypower.llm.columns import typed_literal
from staypower.llm.license_texts import HARD_NEGATIVES, NOTICES
from staypower.session import materialize
from staypower.settings import SEED

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.5

# A blank line, or a line break after a sentence. Other breaks only wrap a paragraph.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"
# Non-letter ASCII, plus Latin-1 and Unicode punctuation. Versions and years are dropped: they don't identify a family.
_WORD_BREAK = r"[\x00-`{-\xbf\u2000-\u206f]+"

# Augmented copies per training text, and word deletion and insertion rates. Every fourth copy is held out for calibration.
_COPIES, _WORD_LOSS, _WORD_GAIN = 24, 0.08, 0.05
_L1_PENALTY = 0.0002


@dataclass(frozen=True)
class LicenseModel:
    """The classifier's classes (unknown first), its non-zero weights, and each family's templates.

    A template maps each bigram of a notice to a normalized weight. Bigrams that also occur elsewhere are down-weighted.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[dict[str, float]]]

    def findings(self, text: Column) -> Column:
        """Return the zero-based index, family, probability and similarity of each paragraph classified as a license."""
        vocabulary = sorted(
            {
                *self.weights,
                *(
                    bigram
                    for templates in self.templates.values()
                    for template in templates
                    for bigram in template
                ),
            }
        )
        paragraphs = split(lower(coalesce(text, lit(""))), _PARAGRAPH_BREAK)
        paragraph_words = transform(
            paragraphs, lambda paragraph: split(paragraph, _WORD_BREAK)
        )
        paragraph_ngrams = transform(
            paragraph_words, lambda words: _extract_known_ngrams(words, vocabulary)
        )
        scored = transform(
            paragraph_ngrams,
            lambda ngrams, index: struct(
                index.alias("paragraph"), ngrams.alias("ngrams"), self._logits(ngrams)
            ),
        )
        return transform(
            F.filter(
                scored,
                lambda paragraph: paragraph.logits[0] < array_max(paragraph.logits),
            ),
            self._finding,
        )

    def _logits(self, ngrams: Column) -> Column:
        weights = typed_literal(self.weights, "map<string, array<double>>")
        return aggregate(
            F.filter(ngrams, lambda ngram: ngram.isin(*self.weights)),
            typed_literal(self.intercepts, "array<double>"),
            lambda logits, ngram: zip_with(logits, weights[ngram], lambda a, b: a + b),
        ).alias("logits")

    def _finding(self, scored: Column) -> Column:
        max_logit = array_max(scored.logits)
        family = typed_literal(self.families, "array<string>")[
            array_position(scored.logits, max_logit) - 1
        ]
        similarities = transform(
            typed_literal(self.templates, "map<string, array<map<string, double>>>")[
                family
            ],
            lambda template: _array_sum(
                transform(scored.ngrams, lambda ngram: try_element_at(template, ngram))
            ),
        )
        return struct(
            scored.paragraph.alias("paragraph"),
            family.alias("family"),
            (
                1
                / _array_sum(
                    transform(scored.logits, lambda logit: exp(logit - max_logit))
                )
            ).alias("probability"),
            F.round(array_max(similarities), 6).alias("similarity"),
        )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per document: doc_id, license, licenses and the classifier's `findings`, confirmed or not.

    A finding is confirmed if its paragraph scores at least `min_similarity` against a template of its family.
    `licenses` lists the confirmed families sorted by name, and `license` is the first to appear in the text.
    If none is confirmed, as for an empty text, `licenses` is empty and `license` is "unknown".
    """
    confirmed = F.filter(
        "findings", lambda finding: finding.similarity >= min_similarity
    ).family
    return docs.select("doc_id", model.findings(col("text")).alias("findings")).select(
        "doc_id",
        coalesce(get(confirmed, 0), lit(UNKNOWN)).alias("license"),
        array_sort(array_distinct(confirmed)).alias("licenses"),
        "findings",
    )


def fit_license_model(
    spark: SparkSession,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
) -> LicenseModel:
    """Train on the `notices` of each family, with `hard_negatives` as examples of the unknown class."""
    families = [UNKNOWN, *notices]
    labeled_texts = [
        (label, _split_words(text))
        for label, texts in enumerate([("", *hard_negatives), *notices.values()])
        for text in texts
    ]
    vocabulary = sorted(
        {
            ngram
            for _, words in labeled_texts
            for ngram in (*words, *_build_bigrams(words))
        }
    )
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "ngrams", "features")
    examples = materialize(
        vectorizer.transform(_augment_with_noise(spark, labeled_texts, vocabulary))
    )

    is_held_out = col("copy") % 4 == 3
    estimator = LogisticRegression(
        family="multinomial",
        regParam=_L1_PENALTY,
        elasticNetParam=0.8,
        standardization=False,
    )
    classifier = estimator.setMaxIter(40).fit(examples.where(~is_held_out))
    scale, shift = _calibrate(classifier.transform(examples.where(is_held_out)))

    intercepts = [
        scale * value for value in classifier.interceptVector.toArray().tolist()
    ]
    intercepts[0] += shift
    coefficients = (scale * classifier.coefficientMatrix.toArray().T).tolist()
    weights = {
        ngram: column
        for ngram, column in zip(vocabulary, coefficients, strict=True)
        if any(column)
    }
    return LicenseModel(
        families, intercepts, weights, _build_templates(notices, hard_negatives)
    )


def _augment_with_noise(
    spark: SparkSession,
    labeled_texts: Sequence[tuple[int, list[str]]],
    vocabulary: Sequence[str],
) -> DataFrame:
    """Copy each text with random word deletions and insertions, and add an equal number of short random-word negatives."""
    word_pool = [word for _, words in labeled_texts for word in words]
    originals = [{"label": label, "words": words} for label, words in labeled_texts]
    rows = typed_literal(originals, "array<struct<label: int, words: array<string>>>")
    copies = spark.range(_COPIES, numPartitions=1).select(
        col("id").alias("copy"), inline(rows)
    )

    def sample_word(position: Column) -> Column:
        return typed_literal(word_pool, "array<string>")[
            random_below(len(word_pool), SEED, "stray", "copy", "words", position)
        ]

    def add_noise(word: Column, position: Column) -> Column:
        draw = random_fraction(SEED, "damage", "copy", "words", position)
        return array_compact(
            array(
                when(draw >= _WORD_LOSS, word),
                when(draw > 1 - _WORD_GAIN, sample_word(position)),
            )
        )

    noisy_copies = copies.withColumn("words", flatten(transform("words", add_noise)))
    random_words = transform(sequence(lit(0), col("copy") % 7), sample_word)
    negatives = copies.withColumns({"label": lit(0), "words": random_words})
    return (
        noisy_copies.unionByName(negatives)
        .withColumn("ngrams", _extract_known_ngrams(col("words"), vocabulary))
        .coalesce(1)
    )


def _calibrate(predictions: DataFrame) -> tuple[float, float]:
    """Grid-search the logit scale and unknown-class shift that maximize the likelihood of the held-out labels."""
    scale = explode(array(*(lit(2 ** (step / 4)) for step in range(-6, 7)))).alias(
        "scale"
    )
    shift = explode(array(*(lit(step / 4) for step in range(-12, 13)))).alias("shift")
    grid = predictions.select(
        "label", vector_to_array("rawPrediction").alias("raw"), scale
    ).select("*", shift)
    odds = transform(
        "raw",
        lambda logit, index: exp(
            col("scale") * logit + col("shift") * (index == 0).cast("int")
        ),
    )
    losses = grid.groupBy("scale", "shift").agg(
        F.sum(-log(odds[col("label")] / _array_sum(odds))).alias("loss")
    )
    return losses.orderBy("loss", "scale", "shift").first()[:2]


def _build_templates(
    notices: Mapping[str, Sequence[str]], hard_negatives: Sequence[str]
) -> dict[str, list[dict[str, float]]]:
    family_bigrams = {
        family: [set(_build_bigrams(_split_words(text))) for text in texts]
        for family, texts in notices.items()
    }
    class_counts = Counter(
        bigram
        for templates in family_bigrams.values()
        for bigram in set().union(*templates)
    )
    class_counts.update(
        {
            bigram
            for text in hard_negatives
            for bigram in _build_bigrams(_split_words(text))
        }
    )

    def compute_weights(template: set[str]) -> dict[str, float]:
        total = sum(class_counts[bigram] ** -2 for bigram in sorted(template))
        return {
            bigram: class_counts[bigram] ** -2 / total for bigram in sorted(template)
        }

    return {
        family: [compute_weights(template) for template in templates]
        for family, templates in family_bigrams.items()
    }


def _extract_known_ngrams(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a paragraph's distinct unigrams and bigrams that are in `vocabulary`."""
    first_words = sorted({ngram.split()[0] for ngram in vocabulary})
    bigrams = transform(
        words,
        lambda word, index: when(
            word.isin(first_words), concat(word, lit(" "), get(words, index + 1))
        ),
    )
    return array_union(
        *(
            F.filter(ngrams, lambda ngram: ngram.isin(*vocabulary))
            for ngrams in (words, bigrams)
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(
        values, lit(0.0), lambda total, value: total + coalesce(value, lit(0.0))
    )


def _split_words(text: str) -> list[str]:
    return [word for word in re.split(_WORD_BREAK, text.lower()) if word]


def _build_bigrams(words: Sequence[str]) -> list[str]:
    return [" ".join(pair) for pair in pairwise(words)]
