"""Estimate the accuracy of labelling rules from unlabelled votes (Dawid and Skene 1979).

A vote is 1 for good, -1 for bad or 0 to abstain. Votes are assumed conditionally independent given
the true class. Each rule has separate accuracies on good and bad documents, so a rule that detects
only one kind of defect gives strong evidence when it votes bad and weak evidence when it votes good.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from footfall.plans.staging import materialize

# Priors for the model parameters, and their strength as a pseudo-count of documents.
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_RATE_GIVEN_GOOD = 0.98
_PRIOR_RATE_GIVEN_BAD = 0.5
_PRIOR_PSEUDO_COUNT = 20


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    @classmethod
    def fit(
        cls,
        votes: DataFrame,
        rules: Sequence[str],
        tolerance: float = 1e-3,
        max_iter: int = 100,
    ) -> "LabelModel":
        """Fit by expectation-maximisation (EM) on all of ``votes``, which has one column per rule.

        Rows are aggregated by vote pattern, so an iteration reads at most ``3 ** len(rules)`` rows.
        """
        pattern_counts = votes.groupBy(*rules).agg(count("*").alias("n_rows"))
        patterns = materialize(pattern_counts.repartition(1)).coalesce(1)
        sensitivity = dict.fromkeys(rules, _PRIOR_RATE_GIVEN_GOOD)
        specificity = dict.fromkeys(rules, _PRIOR_RATE_GIVEN_BAD)
        model = cls(_PRIOR_GOOD_FRACTION, sensitivity, specificity)
        for _ in range(max_iter):
            previous, model = model, model._improved(patterns)
            if math.dist(previous._parameters(), model._parameters()) < tolerance:
                break
        return model

    def probability_good(self) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        # Split the prior log-odds across the rules so that all parameters are in array literals.
        # Spark keeps those out of its generated code, so it compiles once for all EM iterations.
        prior = math.log(self.good_share / (1 - self.good_share)) / len(self.on_good)
        terms = []
        for rule, sensitivity in self.on_good.items():
            # A rule that is no better than chance gets zero weight; its votes are never inverted.
            specificity = max(self.on_bad[rule], 1 - sensitivity)
            pos_weight = math.log(sensitivity / (1 - specificity))
            neg_weight = math.log((1 - sensitivity) / specificity)
            terms.append(
                f"array({prior + neg_weight}D, {prior}D, {prior + pos_weight}D)[{rule} + 1]"
            )
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def _improved(self, patterns: DataFrame) -> "LabelModel":
        """Run one EM iteration: compute expected class counts, then re-estimate the parameters."""

        def build_accuracy_sql(count_expr: str, correct_vote: int, prior: float) -> str:
            rates = (
                _smoothed_rate_sql(
                    f"IF({rule} = {correct_vote}, {count_expr}, 0)",
                    f"abs({rule}) * {count_expr}",
                    prior,
                )
                + f" AS {rule}"
                for rule in self.on_good
            )
            return f"struct({', '.join(rates)})"

        expected_counts = patterns.withColumn(
            "n_good", patterns.n_rows * self.probability_good()
        )
        good_fraction, sensitivity, specificity = expected_counts.selectExpr(
            _smoothed_rate_sql("n_good", "n_rows", _PRIOR_GOOD_FRACTION),
            build_accuracy_sql("n_good", 1, _PRIOR_RATE_GIVEN_GOOD),
            build_accuracy_sql("(n_rows - n_good)", -1, _PRIOR_RATE_GIVEN_BAD),
        ).first()
        return LabelModel(good_fraction, sensitivity.asDict(), specificity.asDict())

    def _parameters(self) -> list[float]:
        return [self.good_share, *self.on_good.values(), *self.on_bad.values()]


def _smoothed_rate_sql(successes: str, trials: str, prior: float) -> str:
    """Build SQL for the success rate, smoothed toward ``prior`` when there are few trials."""
    successes = f"zeroifnull(sum({successes}))"
    trials = f"zeroifnull(sum({trials}))"
    return f"({successes} + {prior * _PRIOR_PSEUDO_COUNT}D) / ({trials} + {_PRIOR_PSEUDO_COUNT})"
