"""A sparse rule ensemble classifier (RuleFit; Friedman and Popescu, 2008).

A forest of shallow trees is trained on a bounded sample. The path to each node is a candidate rule,
and L1-regularised logistic regression selects a small subset of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tramita.llm.documents import probability

# Number of features sampled per split, and minimum number of examples in each child node.
STATISTICS_PER_SPLIT = 3
MIN_SAMPLES_LEAF = 3

LASSO_STEPS = 1500

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions, each a feature name, ``<=`` or ``>``, and a threshold."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def narrowed(self, name: str, op: str, threshold: float) -> Rule:
        """Return a copy with this condition, replacing a looser one on the same feature and op."""
        other_conditions = (cond for cond in self.conditions if cond[:2] != (name, op))
        return Rule(tuple(sorted([*other_conditions, (name, op, threshold)])))

    def holds(self, features: Statistics) -> np.ndarray:
        """Return a mask of the examples that satisfy all conditions."""
        masks = [
            (features[name] > threshold) == (op == ">")
            for name, op, threshold in self.conditions
        ]
        return np.logical_and.reduce(masks)

    def __str__(self) -> str:
        """Render the rule as a Spark SQL predicate."""
        return " AND ".join(
            f"{name} {op} {threshold!r}D" for name, op, threshold in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over the named feature columns."""
        terms = (
            f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        )
        return probability(expr(_balanced_sum([f"{self.intercept!r}D", *terms])))


def fit_ensemble(
    features: Statistics, labels: np.ndarray, trees: int, depth: int, l1: float
) -> RuleEnsemble:
    """Fit a rule ensemble on examples with 0/1 labels. Training is deterministic."""
    rng = np.random.default_rng(0)
    candidate_rules = set()
    for _ in range(trees):
        bootstrap = rng.integers(len(labels), size=len(labels))
        candidate_rules.update(
            _generate_tree_rules(features, labels, bootstrap, Rule(), depth, rng)
        )
    # Deduplicate rules that match the same examples, keeping the one with the fewest conditions.
    longest_first = sorted(
        candidate_rules, key=lambda rule: (-len(rule.conditions), rule)
    )
    rules = sorted(
        {rule.holds(features).tobytes(): rule for rule in longest_first}.values()
    )
    indicators = np.column_stack(
        [labels == 1, *(rule.holds(features) for rule in rules)]
    )
    unique_rows, counts = np.unique(
        np.packbits(indicators, axis=1), axis=0, return_counts=True
    )
    unique_rows = np.unpackbits(unique_rows, axis=1, count=indicators.shape[1]).astype(
        float
    )
    intercept, weights = _fit_logistic_lasso(
        unique_rows[:, 1:], unique_rows[:, 0], counts, l1
    )
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, weights.tolist()) if w}
    )


def _generate_tree_rules(
    features: Statistics,
    labels: np.ndarray,
    indices: np.ndarray,
    parent_rule: Rule,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Grow a decision tree on the rows at ``indices`` and yield a rule for each non-root node."""
    if (
        depth == 0
        or len(indices) < 2 * MIN_SAMPLES_LEAF
        or np.ptp(labels[indices]) == 0
    ):
        return
    sampled_names = rng.permutation(sorted(features))[:STATISTICS_PER_SPLIT].tolist()
    gain, threshold, name = max(
        (*_find_best_split(features[n][indices], labels[indices]), n)
        for n in sampled_names
    )
    if gain > 0:
        is_above = features[name][indices] > threshold
        for op, child_indices in (("<=", indices[~is_above]), (">", indices[is_above])):
            yield (child_rule := parent_rule.narrowed(name, op, threshold))
            yield from _generate_tree_rules(
                features, labels, child_indices, child_rule, depth - 1, rng
            )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the best Gini gain and its threshold, the midpoint between adjacent values."""
    order = np.argsort(values)
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    gains = (np.cumsum(labels[order])[:-1] - n_left * labels.mean()) ** 2 / (
        n_left * n_right
    )
    gains[
        (values[:-1] == values[1:]) | (np.minimum(n_left, n_right) < MIN_SAMPLES_LEAF)
    ] = 0
    best = gains.argmax()
    return float(gains[best]), float(values[best] + values[best + 1]) / 2


def _fit_logistic_lasso(
    rule_matrix: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, l1: float
) -> tuple[float, np.ndarray]:
    """Minimise the summed log loss plus ``l1`` times the L1 norm of the weights using FISTA."""
    means = np.average(rule_matrix, axis=0, weights=sample_weights)
    design = np.column_stack([np.ones(len(labels)), rule_matrix - means])
    penalty = np.append(0.0, np.full(len(means), l1))

    def log_loss(margins: np.ndarray) -> float:
        return sample_weights @ (np.logaddexp(0, margins) - labels * margins)

    weights = lookahead = np.zeros(len(penalty))
    step_size = 1.0
    for iteration in range(LASSO_STEPS):
        margins = design @ lookahead
        gradient = (sample_weights * ((1 + np.tanh(margins / 2)) / 2 - labels)) @ design
        # The loss flattens as the fit improves, so increase the step size and backtrack if it
        # overshoots.
        step_size *= 1.1
        while True:
            gradient_update = lookahead - step_size * gradient
            new_weights = np.sign(gradient_update) * np.maximum(
                abs(gradient_update) - step_size * penalty, 0
            )
            delta = new_weights - lookahead
            loss_change_bound = gradient @ delta + delta @ delta / (2 * step_size)
            if (
                log_loss(design @ new_weights)
                <= log_loss(margins) + loss_change_bound + 1e-9
            ):
                break
            step_size /= 2
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _balanced_sum(terms: list[str]) -> str:
    """Sum SQL terms as a balanced tree, since chained additions would nest one level per rule."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
