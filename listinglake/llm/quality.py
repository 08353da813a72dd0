"""Quality filtering by weak supervision.

Each labeling rule votes positive, votes negative or abstains. Expectation-maximization estimates
each rule's accuracy from their agreement, without labels (Dawid and Skene, 1979). Documents are
filtered on their posterior probability of being good, so no single unreliable rule can reject one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.execution import checkpoint_with_metrics
from listinglake.llm.text_measures import add_text_metrics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_THRESHOLD = 0.5

# One row per vote pattern is collected to the driver, up to 3 ** MAX_RULES rows.
MAX_RULES = 12

# The priors assume a rule passes most good documents but catches only half of the bad ones, since
# it detects a single kind of defect. _PRIOR_DOCUMENTS is the priors' weight as a pseudo-count.
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.5
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_DOCUMENTS = 4
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelingRule:
    """A rule on the ratio of two metrics that votes +1 within `usual` and -1 outside `tolerable`.

    It abstains (0) otherwise, including when the denominator is zero.
    """

    name: str
    measure: str
    per: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        ratio = F.try_divide(self.measure, self.per)
        out_of_range = ~ratio.between(*self.tolerable)
        return F.when(ratio.between(*self.usual), 1).when(out_of_range, -1).otherwise(0)


RULES = (
    LabelingRule("few_symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    LabelingRule("word_length", "word_chars", "n_words", (3.5, 8), (3, 10)),
    LabelingRule("lettered_words", "n_lettered_words", "n_words", (0.9, 1), (0.8, 1)),
    LabelingRule("plain_words", "n_plain_words", "n_words", (0.9, 1), (0.7, 1)),
    LabelingRule(
        "function_words", "n_short_words", "n_words", (0.15, 0.7), (0.08, 0.9)
    ),
    LabelingRule("no_shouting", "n_shouted_words", "n_words", (0, 0.1), (0, 0.3)),
    LabelingRule("calm_punctuation", "n_mark_runs", "n_words", (0, 0.02), (0, 0.15)),
    LabelingRule(
        "has_sentences", "n_sentence_ends", "n_words", (0.02, 0.3), (0.005, inf)
    ),
    LabelingRule("distinct_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.5)),
    LabelingRule("distinct_phrases", "n_repeat_words", "n_words", (0, 0.2), (0, 0.5)),
    LabelingRule("no_stutter", "n_echo_words", "n_words", (0, 0.05), (0, 0.2)),
)


@dataclass(frozen=True)
class LabelModel:
    """Per-rule accuracy on good and bad documents, and the class prior for good documents."""

    rules: Sequence[LabelingRule]
    right_on_good: np.ndarray
    right_on_bad: np.ndarray
    good_share: float

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of being good and each rule's weights for votes -1, 0, +1."""
        neg_weights = np.log((1 - self.right_on_good) / self.right_on_bad)
        pos_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        # Clip at zero so that a rule no better than chance is ignored rather than inverted.
        weights = [
            np.minimum(neg_weights, 0),
            np.zeros(len(self.rules)),
            np.maximum(pos_weights, 0),
        ]
        return float(np.log(self.good_share / (1 - self.good_share))), np.column_stack(
            weights
        )

    def judge(
        self, metrics_df: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Add the quality score and filter decision to a DataFrame of text metrics.

        base_failed: under `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` in repeated phrases.
        quality: the posterior probability of being good.
        kept: not `base_failed`, and `quality` is at least `threshold`.
        objections: comma-separated names of the rules that voted negative.
        """
        prior, weights = self.evidence()
        votes = [rule.vote() for rule in self.rules]
        log_odds = sum(
            (F.lit(w.tolist())[v + 1] for w, v in zip(weights, votes)), F.lit(prior)
        )
        is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
            "n_words"
        )
        failed_rules = [
            F.when(vote < 0, rule.name) for rule, vote in zip(self.rules, votes)
        ]
        scored_df = metrics_df.withColumns(
            {
                "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
                "quality": 1 / (1 + F.exp(-log_odds)),
                "objections": F.concat_ws(",", *failed_rules),
            }
        )
        return scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
        )


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Count vote patterns across all rows and estimate the rule accuracies from the counts."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules, not {len(rules)}")
    vote_cols = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    *votes, counts = metrics_df.groupBy(*vote_cols).count().toArrow().columns
    return estimate_accuracies(rules, np.column_stack(votes), counts.to_numpy())


def estimate_accuracies(
    rules: Sequence[LabelingRule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximization on the patterns in `votes`, weighted by document `counts`."""

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)

    posterior = 0.5 ** np.sum(votes < 0, axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            rules,
            smooth_rate(
                good_counts @ (votes > 0), good_counts @ (votes != 0), _PRIOR_ON_GOOD
            ),
            smooth_rate(
                bad_counts @ (votes < 0), bad_counts @ (votes != 0), _PRIOR_ON_BAD
            ),
            float(smooth_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE)),
        )
        prior, weights = model.evidence()
        log_odds = prior + weights[np.arange(len(rules)), votes + 1].sum(axis=1)
        prev_posterior = posterior
        posterior = np.exp(-np.logaddexp(0, -log_odds))
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def assess_quality(docs: DataFrame, rules: Sequence[LabelingRule] = RULES) -> DataFrame:
    """Return `doc_id`, the text metrics and the `LabelModel.judge` columns for each input row.

    Texts are read once. Null or empty texts fail the length check, with every rule abstaining.
    Duplicate rows each count toward the accuracy estimates, and other columns are ignored.
    """
    metrics_df, _ = checkpoint_with_metrics(
        add_text_metrics(docs.select("doc_id", "text")).drop("text")
    )
    return fit_label_model(metrics_df, rules).judge(metrics_df)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> DataFrame:
    """Return the rows that `assess_quality` would keep, with all columns unchanged.

    Metrics are computed twice, for fitting and for scoring, to avoid shuffling or persisting text.
    """
    model = fit_label_model(add_text_metrics(docs.select("text")), rules)
    metrics_df = add_text_metrics(docs.select(F.struct("*").alias("row"), "text"))
    return model.judge(metrics_df).filter("kept").select("row.*")
