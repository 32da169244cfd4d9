"""Score text quality using weak supervision.

Each rule votes good, votes bad or abstains. No labels are needed: expectation-maximisation (EM) estimates each rule's
accuracy from the agreement between rules, and documents are filtered on their posterior probability of being good. A
single unreliable rule can therefore be outvoted, whereas a chain of filters would have dropped the document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import unwrap_rows, wrap_rows
from skytally.llm.text_signals import with_signals

MAX_VOTE_PATTERNS = 1 << 20

# Prior pseudo-counts: each rule starts with 16 correct votes out of 20. This stabilises the fit on a small corpus.
PRIOR_VOTES = 20
PRIOR_ACCURACY = 0.8

# Hard filter for documents too short or too repetitive to train on, regardless of the rules' votes.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class LabelingRule:
    """Votes -1 if the SQL condition ``bad`` is true, else 1 if ``good`` is true, and otherwise abstains with 0."""

    name: str
    bad: str | None = None
    good: str | None = None

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad or "false"), -1)
            .when(F.expr(self.good or "false"), 1)
            .otherwise(0)
        )


LABELING_RULES = (
    LabelingRule(
        "prose",
        bad="n_prose_words < 0.65 * n_words",
        good="n_prose_words > 0.85 * n_words",
    ),
    LabelingRule(
        "stop_words",
        good="n_stop_words > 0.1 * n_words AND n_stop_words < 0.7 * n_words",
    ),
    LabelingRule("length", bad="n_words < 30"),
    LabelingRule(
        "word_length", bad="word_chars < 2.5 * n_words OR word_chars > 12 * n_words"
    ),
    LabelingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabelingRule("letterless_words", bad="n_letterless_words > 0.2 * n_words"),
    LabelingRule("capitals", bad="n_capital_words > 0.5 * n_words"),
    LabelingRule("punctuation_runs", bad="n_loud_words > 0.2 * n_words"),
    LabelingRule("stutter", bad="n_echo_words > 0.2 * n_words"),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it votes. Assumes independent rule errors."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    accuracies: tuple[float, ...]

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        weighted_votes = (
            rule.vote() * float(_logit(accuracy))
            for rule, accuracy in zip(self.rules, self.accuracies)
        )
        return 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_logit(self.good_share)))))
        )


def fit_label_model(
    signals_df: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    max_iterations: int = 1000,
) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows. Accuracies are floored at chance level (0.5).

    The likelihood depends only on the frequency of each vote pattern, so Spark counts the patterns once and EM
    iterates on those counts. The number of patterns is bounded by the rules, not by the corpus size.
    """
    if (
        math.prod(1 + bool(rule.bad) + bool(rule.good) for rule in rules)
        > MAX_VOTE_PATTERNS
    ):
        raise ValueError(f"these rules can vote in more than {MAX_VOTE_PATTERNS} ways")
    patterns = (
        signals_df.groupBy(F.array(*(rule.vote() for rule in rules))).count().collect()
    )
    patterns.sort()
    votes = np.array([pattern for pattern, _ in patterns], float).reshape(
        len(patterns), len(rules)
    )
    counts = np.array([count for _, count in patterns], float)

    good_share = 0.5
    accuracies = np.full(len(rules), PRIOR_ACCURACY)
    for _ in range(max_iterations):
        n_good = counts / (1 + np.exp(-_logit(good_share) - votes @ _logit(accuracies)))
        n_correct = n_good @ (votes > 0) + (counts - n_good) @ (votes < 0)
        previous_params = np.append(accuracies, good_share)
        good_share = (n_good.sum() + PRIOR_VOTES / 2) / (counts.sum() + PRIOR_VOTES)
        accuracies = np.maximum(
            (n_correct + PRIOR_VOTES * PRIOR_ACCURACY)
            / (counts @ (votes != 0) + PRIOR_VOTES),
            0.5,
        )
        if np.abs(np.append(accuracies, good_share) - previous_params).max() < 1e-10:
            break
    return LabelModel(tuple(rules), float(good_share), tuple(accuracies.tolist()))


def score_quality(
    signals_df: DataFrame, model: LabelModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality`` (the posterior), ``objections`` (the rules that vote bad), ``base_failed`` and ``kept``.

    ``signals_df`` is the output of ``with_signals``. If no ``model`` is given, one is fitted on all rows, which costs
    an extra scan. A row is kept if it passes the base filter and its quality is at least ``threshold``, so null and
    empty texts are never kept. Duplicate rows each count towards the fit and get the same result.
    """
    model = model or fit_label_model(signals_df)
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.vote() < 0, rule.name) for rule in model.rules))
    )
    quality_columns = {
        "quality": model.probability(),
        "objections": failed_rules,
        "base_failed": F.expr(BASE_FAILURE_CONDITION),
    }
    return signals_df.withColumns(quality_columns).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def filter_by_quality(
    docs_df: DataFrame, model: LabelModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows kept by ``score_quality``, unchanged. Text is scanned to fit and to filter, but never shuffled."""
    signals_df = with_signals(wrap_rows(docs_df, text=F.col("text")))
    return unwrap_rows(score_quality(signals_df, model, threshold).filter("kept"))


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
