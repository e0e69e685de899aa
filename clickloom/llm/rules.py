"""Sparse rule ensembles (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Gradient-boosted trees generate one candidate rule per root-to-node path, and lasso logistic regression selects a
sparse subset. The final model is a weighted sum of conjunctions, which Spark evaluates as a native column expression.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from clickloom.llm.learning import fit_logistic, probability, sigmoid

_LEARNING_RATE, _LEAST_LEAF = 0.2, 3

# A small L2 penalty keeps the intercept finite when all labels are equal. More would spread weight over similar rules.
_RIDGE = 1e-3


class Condition(NamedTuple):
    """A threshold predicate (``>`` or ``<=``) on a single feature."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the predicate on a Spark column or NumPy array of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over columns named after the features."""
        terms = (
            when(_conjunction(rule, col), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return probability(sum(terms, lit(self.intercept)))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    lasso: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels in [0, 1]. A larger ``lasso`` penalty selects fewer rules."""
    shortest_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _boosted_paths(
            features, labels, num_trees, max_depth, np.random.default_rng(seed)
        ),
        key=len,
    ):
        # Deduplicate rules with identical or complementary masks, since they are equivalent in the regression.
        mask = _conjunction(rule, features.get)
        shortest_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(shortest_by_mask.values())
    design_matrix = np.reshape(
        [_conjunction(rule, features.get) for rule in rules], (len(rules), len(labels))
    ).T
    intercept, *weights = fit_logistic(design_matrix, labels, _RIDGE, lasso).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def _conjunction(rule: Rule, get_feature):
    return reduce(
        operator.and_,
        (condition.holds(get_feature(condition.statistic)) for condition in rule),
    )


def _boosted_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, yielding every root-to-node path."""
    margins = np.full(
        len(labels), math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )

    def grow_tree(
        path: Rule, row_indices: np.ndarray, feature_names: list[str], probs: np.ndarray
    ) -> Iterator[Rule]:
        residuals = labels[row_indices] - probs[row_indices]
        split = (
            _find_best_split(
                {name: features[name][row_indices] for name in feature_names}, residuals
            )
            if len(path) < max_depth
            else None
        )
        if split:
            for condition in (split, split._replace(above=False)):
                yield (*path, condition)
                child_indices = row_indices[
                    condition.holds(features[condition.statistic][row_indices])
                ]
                yield from grow_tree(
                    (*path, condition), child_indices, feature_names, probs
                )
        elif path:
            newton_step = residuals.sum() / (
                np.sum(probs[row_indices] * (1 - probs[row_indices])) + 1
            )
            margins[_conjunction(path, features.get)] += _LEARNING_RATE * newton_step

    for _ in range(num_trees):
        row_indices = rng.permutation(len(labels))[: math.ceil(len(labels) / 2)]
        feature_names = rng.permutation(list(features))[
            : math.ceil(len(features) * 0.6)
        ].tolist()
        yield from grow_tree((), row_indices, feature_names, sigmoid(margins))


def _find_best_split(
    features: Mapping[str, np.ndarray], residuals: np.ndarray
) -> Condition | None:
    """Return the split that most reduces residual variance, if any. Thresholds are midpoints of adjacent values."""
    if len(residuals) < 2 * _LEAST_LEAF:
        return None
    best_split, best_gain = None, 1e-9
    left_counts = np.arange(1, len(residuals))
    right_counts = len(residuals) - left_counts
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        is_valid = (values[1:] > values[:-1]) & (
            np.minimum(left_counts, right_counts) >= _LEAST_LEAF
        )
        gains = left_sums**2 * (1 / left_counts + 1 / right_counts) * is_valid
        if gains[index := gains.argmax()] > best_gain:
            best_split = Condition(name, True, float(values[index : index + 2].mean()))
            best_gain = gains[index]
    return best_split
