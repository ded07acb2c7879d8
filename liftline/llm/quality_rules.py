"""Weakly supervised quality filtering using only built-in functions: rules vote or abstain, and EM learns their weights.

Requiring every rule to pass would drop a good text on any single false positive. Instead, each rule's accuracy is
estimated without labels, from the agreement between rules across the corpus. Each text is then scored by the posterior
probability that it is good.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftline.llm.frames import materialize
from liftline.llm.text_statistics import text_statistics

GOOD, ABSTAIN, BAD = 1, 0, -1
# EM runs on one count per distinct vote pattern, and there can be up to 3 ** n_rules patterns.
MAX_RULES = 12
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

Rules = Callable[[], Mapping[str, Column]]


def vote(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a rule's vote column. The rule abstains where both conditions are false or null."""
    good, bad = (
        F.lit(False) if condition is None else condition for condition in (good, bad)
    )
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def prose_rules() -> dict[str, Column]:
    """Return votes based on the ``text_statistics`` columns. A rule votes good only on positive evidence of prose."""

    def per_word(count_col: str) -> Column:
        return F.try_divide(count_col, "n_words")

    punct_ratio, upper_ratio = (
        F.try_divide(count_col, "word_chars") for count_col in ("n_marks", "n_capitals")
    )
    short_ratio = per_word("n_short_words")
    sentence_ratio = per_word("n_sentence_ends")
    distinct_ratio = per_word("n_distinct_words")
    long_enough = F.col("n_words") >= 30
    return {
        "symbols": vote(bad=per_word("n_symbols") > 0.1),
        "punctuation": vote(
            good=punct_ratio.between(0.01, 0.08), bad=punct_ratio > 0.12
        ),
        "capitals": vote(bad=upper_ratio > 0.4),
        "word_length": vote(bad=~per_word("word_chars").between(3, 10)),
        "function_words": vote(
            good=short_ratio.between(0.2, 0.6), bad=long_enough & (short_ratio < 0.05)
        ),
        "sentences": vote(
            good=sentence_ratio.between(0.03, 0.3),
            bad=long_enough & (sentence_ratio < 0.015),
        ),
        "variety": vote(
            good=distinct_ratio > 0.6,
            bad=(distinct_ratio < 0.3) & (F.col("n_distinct_words") < 500),
        ),
        "stutter": vote(bad=per_word("n_stutters") > 0.15),
        "repeated_phrases": vote(bad=per_word("n_repeat_words") > 0.15),
        "repeated_lines": vote(bad=F.try_divide("n_dup_lines", "n_lines") > 0.3),
    }


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each rule's accuracy when it does not abstain."""

    prior: float
    accuracies: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        votes: Mapping[str, Column],
        initial_accuracy: float = 0.8,
        pseudo_count: float = 10,
        n_iter: int = 200,
    ) -> LabelModel:
        """Fit by expectation-maximisation over all of ``df``, assuming votes are independent given the class.

        Each rule is smoothed with ``pseudo_count`` votes at ``initial_accuracy``, which stabilises low-coverage rules.
        Accuracies are floored at 0.5, so a rule's weight can reach zero but never becomes negative.
        """
        if len(votes) > MAX_RULES:
            raise ValueError(f"At most {MAX_RULES} rules can vote")
        pattern_counts = np.array(
            sorted(df.groupBy(*votes.values()).count().collect())
        ).reshape(-1, len(votes) + 1)
        patterns = pattern_counts[:, :-1]
        counts = pattern_counts[:, -1]
        prior = 0.5
        accuracies = np.full(len(votes), initial_accuracy)
        for _ in range(n_iter):
            p_good = 1 / (
                1
                + np.exp(
                    -_logit(prior) - patterns @ np.log(accuracies / (1 - accuracies))
                )
            )
            n_correct = (counts * p_good) @ (patterns == GOOD) + (
                counts * (1 - p_good)
            ) @ (patterns == BAD)
            accuracies = np.maximum(
                (n_correct + pseudo_count * initial_accuracy)
                / (counts @ (patterns != ABSTAIN) + pseudo_count),
                0.5,
            )
            prior = (counts @ p_good + 1) / (counts.sum() + 2)
        return cls(float(prior), dict(zip(votes, accuracies.tolist(), strict=True)))

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the probability that a text is good given its votes."""
        weighted_votes = (
            votes[name] * _logit(accuracy) for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(_logit(self.prior)))))


def apply_quality_rules(
    documents: DataFrame,
    rules: Rules = prose_rules,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Return each row's id, ``text_statistics``, ``base_failed``, ``probability`` and ``kept``, plus the fitted model.

    A text fails the base check if it has fewer than ten words (including null and empty texts) or over 20% of its
    words are in repeated n-grams. Other texts are kept if their posterior is at least ``min_probability``. Duplicate
    rows are each scored and counted, and other columns are ignored. The texts are scanned once.
    """
    stats_df = documents.select(
        id_col, F.inline(F.array(text_statistics(F.col(text_col))))
    )
    statistics = materialize(stats_df, "text-statistics")
    votes = rules()
    model = LabelModel.fit(statistics, votes)
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = statistics.withColumns(
        {"base_failed": base_failed, "probability": model.posterior(votes)}
    )
    return (
        scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)
        ),
        model,
    )
