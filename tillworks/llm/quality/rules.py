"""Rule ensembles (RuleFit): rules extracted from boosted tree paths, weighted by lasso logistic regression.

See Friedman and Popescu, "Predictive learning via rule ensembles", 2008.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.llm.common.fitting import fit_logistic, sigmoid_column, sigmoid

_SPLITS_PER_FEATURE = 127
_MIN_LEAF_ROWS = 2
_LEARNING_RATE = 0.3
# Fraction of features sampled per tree, so the rules do not all depend on the same few features.
_FEATURE_FRACTION = 0.6

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A predicate on one feature: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: Statistics | Column) -> np.ndarray | Column:
    """Return whether each row meets all of the rule's conditions. Accepts named arrays or a struct column."""
    predicates = (
        (operator.gt if above else operator.le)(features[name], threshold)
        for name, above, threshold in rule
    )
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model where the log odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 as a single expression over the feature struct."""
        terms = [
            F.when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return sigmoid_column(sum(terms, F.lit(self.intercept)))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    features: Statistics, labels: np.ndarray, num_trees: int = 40, max_depth: int = 3
) -> RuleEnsemble:
    """Fit boosted trees, extract the path to each node as a rule, and keep the rules with nonzero lasso weight.

    The penalty scales with the square root of the row count, as does the gradient of a rule that only fits
    noise. Single-class input produces no rules, and empty input produces a model that always scores 0.5.
    """
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(
            fit_logistic(np.empty((len(labels), 0)), labels, lasso=0, ridge=1)[0], {}
        )
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(_boosted_paths(features, labels, num_trees, max_depth), key=len):
        rules_by_mask.setdefault(np.packbits(holds(rule, features)).tobytes(), rule)
    rules = list(rules_by_mask.values())
    indicators = (
        np.array([holds(rule, features) for rule in rules])
        .reshape(len(rules), len(labels))
        .T
    )
    intercept, weights = fit_logistic(
        indicators, labels, lasso=0.05 * len(labels) ** 0.5
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def _boosted_paths(
    features: Statistics, labels: np.ndarray, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    thresholds = {name: _split_thresholds(values) for name, values in features.items()}
    bins = {
        name: thresholds[name].searchsorted(values) for name, values in features.items()
    }
    rng = np.random.default_rng(0)
    logits = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(num_trees):
        feature_subset = rng.choice(
            list(bins), max(1, round(_FEATURE_FRACTION * len(bins))), replace=False
        ).tolist()
        predicted = sigmoid(logits)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            splits = [
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in feature_subset
            ]
            gain, split_bin, name = max(splits)
            if len(path) == max_depth or gain <= 0:
                logits[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for above in (False, True):
                child_path = (
                    *path,
                    Condition(name, above, float(thresholds[name][split_bin])),
                )
                nodes.append(
                    (child_path, rows[(bins[name][rows] > split_bin) == above])
                )
                # A later condition on the same feature and direction makes the earlier one redundant.
                yield tuple(
                    {condition[:2]: condition for condition in child_path}.values()
                )


def _split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate thresholds midway between each evenly spaced quantile and the next distinct value."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, _SPLITS_PER_FEATURE), method="lower"
    )
    lower_idx = np.unique(distinct.searchsorted(quantiles))
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best second-order gain and the bin to split after. Ties go to the middle candidate."""
    counts, grad_sum, hess_sum = (
        np.cumsum(np.bincount(bins, weights)) for weights in (None, residuals, hessians)
    )
    left_score = grad_sum**2 / (hess_sum + 1)
    right_score = (grad_sum[-1] - grad_sum) ** 2 / (hess_sum[-1] - hess_sum + 1)
    gains = left_score + right_score - left_score[-1]
    gains[np.minimum(counts, len(bins) - counts) < _MIN_LEAF_ROWS] = 0
    best_bins = np.flatnonzero(gains == gains.max())
    return float(gains.max()), int(best_bins[len(best_bins) // 2])
