"""Quality filtering by weak supervision, without any labels.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy from the
agreement between rules over the whole corpus, and documents are filtered on their posterior probability of
being good. A single failed rule therefore doesn't reject a text that more accurate rules vote good.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, lit, when

from staypower.llm.text_statistics import (
    compute_document_stats,
    compute_text_ratios,
    text_counts,
)
from staypower.reporting import log

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

GOOD, BAD = 1, -1

# Rules that vote bad when their predicate on a text's ratios is true, and abstain otherwise.
NEGATIVE_RULES = {
    "many_symbols": lambda ratios: ratios.symbols > 0.1,
    "much_punctuation": lambda ratios: ratios.letters + ratios.digits < 0.8,
    "few_bare_words": lambda ratios: ratios.bare_words < 0.55,
    "many_digits": lambda ratios: ratios.digits > 0.3,
    "odd_word_length": lambda ratios: ~ratios.word_length.between(3, 10),
    "shouting": lambda ratios: ratios.capitals > 0.4,
    "many_exclamations": lambda ratios: ratios.exclamations > 0.25,
    "stuttering": lambda ratios: ratios.stutters > 0.2,
    "repeated_passages": lambda ratios: ratios.repeats > 0.25,
    "repeated_lines": lambda ratios: ratios.dup_lines > 0.3,
    "repeated_pairs": lambda ratios: ratios.distinct_pairs < 0.6,
    "one_word_dominates": lambda ratios: ratios.top_word > 0.25,
    "small_vocabulary": lambda ratios: ratios.variety < 0.78,
}

# Rules that vote good when their predicate is true, and bad otherwise.
POSITIVE_RULES = {
    "runs_in_sentences": lambda ratios: (
        ratios.sentences.between(0.01, 0.35)
        & (ratios.bare_words >= 0.6)
        & (ratios.stutters < 0.15)
    ),
    "varied_plain_words": lambda ratios: (
        (ratios.letters + ratios.digits >= 0.85)
        & (ratios.symbols < 0.05)
        & (ratios.top_word + ratios.stutters < 0.3)
    ),
}
RULES = (*NEGATIVE_RULES, *POSITIVE_RULES)

# The prior equals nine correct votes out of ten. Clipping stops a rule from being fully trusted or inverted.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 10
_ACCURACY_RANGE = (0.5, 0.99)
_MAX_STEPS, _SETTLED = 500, 1e-9


@dataclass(frozen=True)
class RuleModel:
    """Label model holding the fraction of good documents and each rule's accuracy when it doesn't abstain."""

    good_share: float
    accuracies: dict[str, float]

    def probability(self, counts: Column) -> Column:
        """Return the posterior probability that a text with these `counts` is good."""
        weighted_votes = (
            vote * float(_logit(self.accuracies[rule]))
            for rule, vote in compute_rule_votes(counts).items()
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(float(_logit(self.good_share))))))

    def keeps(self, counts: Column, min_probability: float) -> Column:
        """Return whether a text passes the base checks and has a posterior of at least `min_probability`."""
        return ~base_failed(counts) & (self.probability(counts) >= min_probability)


def evaluate_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns doc_id, the `TextCounts` fields, base_failed, kept, probability and `against` (the rules that voted bad).
    An empty text has zero counts and fails the base checks.
    """
    doc_stats = compute_document_stats(docs)
    counts = col("counts")
    model = fit_rules(doc_stats)
    failed_rules = (
        when(vote == BAD, rule) for rule, vote in compute_rule_votes(counts).items()
    )
    return doc_stats.select(
        "doc_id",
        "counts.*",
        base_failed(counts).alias("base_failed"),
        model.keeps(counts, min_probability).alias("kept"),
        model.probability(counts).alias("probability"),
        array_compact(array(*failed_rules)).alias("against"),
    )


def drop_low_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns. Texts are read twice and never shuffled."""
    model = fit_rules(docs.select(text_counts().alias("counts")))
    return docs.where(model.keeps(text_counts(), min_probability))


def base_failed(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive, which rejects it regardless of the votes."""
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def compute_rule_votes(counts: Column) -> dict[str, Column]:
    """Return each rule's vote: GOOD, BAD, or 0 where it abstains."""
    ratios = compute_text_ratios(counts)
    negative_votes = {
        rule: when(predicate(ratios), BAD).otherwise(0)
        for rule, predicate in NEGATIVE_RULES.items()
    }
    return negative_votes | {
        rule: when(predicate(ratios), GOOD).otherwise(BAD)
        for rule, predicate in POSITIVE_RULES.items()
    }


def fit_rules(doc_stats: DataFrame) -> RuleModel:
    """Fit the label model on the `counts` of all documents. Collects only one row per vote pattern, 2^15 at most."""
    pattern = array(*compute_rule_votes(col("counts")).values()).alias("pattern")
    pattern_counts = sorted(
        doc_stats.select(pattern).groupBy("pattern").count().collect()
    )
    patterns = np.array([row.pattern for row in pattern_counts]).reshape(-1, len(RULES))
    good_share, accuracies = estimate_accuracies(
        patterns, np.array([row["count"] for row in pattern_counts])
    )
    model = RuleModel(good_share, dict(zip(RULES, accuracies.tolist(), strict=True)))
    log.info("Quality rules: %s", model)
    return model


def estimate_accuracies(
    patterns: np.ndarray, pattern_counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the fraction of good documents and the accuracy of each vote column by expectation-maximisation."""
    good_share = 0.5
    accuracies = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    total_votes = pattern_counts @ (patterns != 0)
    for _ in range(_MAX_STEPS):
        p_good = 1 / (1 + np.exp(-_logit(good_share) - patterns @ _logit(accuracies)))
        correct_votes = (pattern_counts * p_good) @ (patterns == GOOD) + (
            pattern_counts * (1 - p_good)
        ) @ (patterns == BAD)
        prev_params = np.append(accuracies, good_share)
        accuracies = np.clip(
            (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES)
            / (total_votes + _PRIOR_VOTES),
            *_ACCURACY_RANGE
        )
        good_share = float((pattern_counts @ p_good + 1) / (pattern_counts.sum() + 2))
        if np.abs(np.append(accuracies, good_share) - prev_params).max() < _SETTLED:
            break
    return good_share, accuracies


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
