"""Document quality scoring with weak supervision: rule votes are weighted by estimated accuracy.

Every rule votes good or bad on a document, or abstains. No labels are needed: expectation-
maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and on bad documents
from the agreement between rules. A document is then scored by its posterior probability of being
good, so one noisy rule cannot reject it. Documents are processed with built-in functions only.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from coverlake.llm.text_signals import compute_text_signals
from coverlake.sources.scratch import materialise

GOOD, ABSTAIN, BAD = 1, 0, -1
# All rules abstain below this word count, because the ratios are too noisy.
MIN_EVIDENCE_WORDS = 20
# Documents that are too short or mostly repetition are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Priors, and their weight as a pseudo-count of documents. A bad document is usually bad in only
# some ways, so a single rule is expected to miss half of the bad documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.5
PRIOR_WEIGHT = 20
TOLERANCE = 1e-5


class VotingRule(NamedTuple):
    """A labelling function that thresholds ``measure``, a SQL expression over the text signals.

    The rule votes good inside ``good``, bad outside ``tolerable``, and otherwise abstains. Both
    ranges are inclusive.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = when(col("n_words") >= MIN_EVIDENCE_WORDS, expr(self.measure))
        is_good = value.between(*self.good)
        is_bad = ~value.between(*self.tolerable)
        return when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


RULES = (
    VotingRule("symbols", "n_symbols / n_words", (0, 0.03), (0, 0.15)),
    VotingRule("repeated_phrases", "n_repeat_words / n_words", (0, 0.2), (0, 0.4)),
    VotingRule("repeated_lines", "n_dup_lines / n_lines", (0, 0.1), (0, 0.5)),
    VotingRule("word_length", "word_chars / n_words", (3.5, 7), (2.5, 10)),
    VotingRule("non_letters", "n_non_letters / word_chars", (0, 0.1), (0, 0.25)),
    VotingRule("capitals", "n_capitals / word_chars", (0, 0.1), (0, 0.4)),
    VotingRule("letterless_words", "n_letterless_words / n_words", (0, 0.08), (0, 0.2)),
    VotingRule("function_words", "n_short_words / n_words", (0.12, 0.7), (0.08, 0.9)),
)


class LabelModel(NamedTuple):
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of good and the log-likelihood ratios of good and bad votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        prior_log_odds, good_weights, bad_weights = self.weights()
        evidence = (
            when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior_log_odds))))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Run expectation-maximisation to convergence on the document counts per vote pattern."""
    patterns = sorted(pattern_counts)
    counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
    votes = np.array(patterns).reshape(len(patterns), n_rules)
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    voted = votes != ABSTAIN

    def smooth_rate(successes, trials, prior: float):
        return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)

    def run_m_step(n_good: np.ndarray, n_bad: np.ndarray) -> LabelModel:
        acc_good = smooth_rate(
            n_good @ voted_good, n_good @ voted, PRIOR_ACCURACY_ON_GOOD
        )
        acc_bad = smooth_rate(n_bad @ voted_bad, n_bad @ voted, PRIOR_ACCURACY_ON_BAD)
        # A rule may be uninformative, but a bad vote must never raise a document's score.
        good_trials = n_good @ voted + PRIOR_WEIGHT
        bad_trials = n_bad @ voted + PRIOR_WEIGHT
        pooled = (acc_good * good_trials + (1 - acc_bad) * bad_trials) / (
            good_trials + bad_trials
        )
        is_below_chance = acc_good + acc_bad < 1
        return LabelModel(
            smooth_rate(n_good.sum(), n_good.sum() + n_bad.sum(), PRIOR_GOOD_SHARE),
            np.where(is_below_chance, pooled, acc_good),
            np.where(is_below_chance, 1 - pooled, acc_bad),
        )

    model = run_m_step(0 * counts, 0 * counts)
    while True:
        prior_log_odds, good_weights, bad_weights = model.weights()
        n_good = counts / (
            1
            + np.exp(
                -(prior_log_odds + voted_good @ good_weights + voted_bad @ bad_weights)
            )
        )
        previous = model
        model = run_m_step(n_good, counts - n_good)
        if np.abs(np.hstack(model) - np.hstack(previous)).max() < TOLERANCE:
            return model


def fit_label_model_from_votes(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model on ``votes``, collecting at most 3 ** n_rules pattern counts to the driver."""
    patterns = votes_df.groupBy("votes").count().collect()
    return fit_label_model({tuple(votes): count for votes, count in patterns}, n_rules)


def score_quality(
    docs: DataFrame,
    rules: Sequence[VotingRule] = RULES,
    min_probability: float = 0.5,
    with_rows: bool = False,
) -> DataFrame:
    """Return each row's key, signals, ``votes``, ``good_probability``, ``base_failed``, ``kept``.

    Regardless of the votes, a row fails the base check if it has under 50 words or over half of
    them are in repeated phrases, so null and empty texts are never kept. The model is fitted on all
    rows, including duplicates. Long texts are not truncated, null ids are retained, other columns
    are ignored, and empty input gives empty output.
    ``with_rows`` adds the whole input ``row``, so that the input can be filtered without a join.
    """
    signals_df = materialise(compute_text_signals(docs, with_rows), "text-signals")
    votes_df = signals_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    probability = fit_label_model_from_votes(votes_df, len(rules)).probability(
        col("votes")
    )
    scored_df = votes_df.withColumns(
        {"good_probability": probability, "base_failed": expr(BASE_FAILURE_CONDITION)}
    )
    is_likely_good = col("good_probability") >= min_probability
    return scored_df.withColumn("kept", ~col("base_failed") & is_likely_good)


def drop_low_quality(docs: DataFrame, rules: Sequence[VotingRule] = RULES) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all their input columns."""
    return score_quality(docs, rules, with_rows=True).filter("kept").select("row.*")
