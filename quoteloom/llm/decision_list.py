"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.functions.numbers import all_of

MIN_SUPPORT = 3

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    is_above: bool
    threshold: float

    def holds[Values: (Column, np.ndarray)](self, values: Values) -> Values:
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctions of threshold conditions. The first matching rule rejects a row; unmatched rows pass."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            matches = all_of(
                condition.holds(F.col(condition.statistic)) for condition in rule
            )
            case_expr = case_expr.when(matches, format_rule(rule))
        return case_expr


def _match_rule(rule: Rule, statistics: Statistics, indices: np.ndarray) -> np.ndarray:
    for condition in rule:
        indices = indices[condition.holds(statistics[condition.statistic][indices])]
    return indices


def _find_best_condition(
    statistics: Statistics, is_bad: np.ndarray, indices: np.ndarray
) -> Condition | None:
    """Return the condition with the highest information gain on the bad rows, breaking ties by the widest margin."""
    best_condition, best_score = None, (0.0, np.inf)
    for name, column in statistics.items():
        order = indices[np.argsort(column[indices])]
        values = column[order]
        cumulative_bad = np.cumsum(is_bad[order])
        splits = np.flatnonzero(np.diff(values))
        below = (splits + 1, cumulative_bad[splits])
        above = (len(indices) - splits - 1, cumulative_bad[-1] - cumulative_bad[splits])
        for is_above, (num_covered, num_bad) in (
            ((False, below), (True, above)) if splits.size else ()
        ):
            gains = num_bad * np.log2(
                np.maximum(num_bad, 1) / num_covered / is_bad[indices].mean()
            )
            low, high = values[splits[gains.argmax()] :][:2]
            if (
                score := (round(gains.max(), 9), (high - low) / values.std())
            ) > best_score:
                best_condition = Condition(name, is_above, float(low + high) / 2)
                best_score = score
    return best_condition


def _grow_rule(statistics: Statistics, is_bad: np.ndarray, indices: np.ndarray) -> Rule:
    """Add conditions until the rule covers only bad rows or no condition improves it."""
    rule = ()
    while 0 < is_bad[indices].sum() < len(indices) and (
        condition := _find_best_condition(statistics, is_bad, indices)
    ):
        rule = (*rule, condition)
        indices = _match_rule((condition,), statistics, indices)
    return rule


def _prune_rule(
    rule: Rule, statistics: Statistics, is_bad: np.ndarray, holdout_indices: np.ndarray
) -> Rule:
    """Prune the rule to its shortest prefix with the best score on the held-out rows."""

    def score_prefix(prefix: Rule) -> int:
        return np.where(
            is_bad[_match_rule(prefix, statistics, holdout_indices)], 1, -1
        ).sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)


def learn_decision_list(
    statistics: Statistics, is_bad: np.ndarray, min_support: int = MIN_SUPPORT
) -> DecisionList:
    """Learn rules that reject the rows marked by ``is_bad``.

    Each rule is grown on two thirds of the remaining rows and pruned on the other third. Learning stops at the first
    rule that does not reject at least ``min_support`` more bad rows than good ones. The list is empty unless both
    classes are present.
    """
    rules = []
    indices = np.argsort(is_bad, kind="stable")
    while is_bad[indices].any() and (
        rule := _grow_rule(statistics, is_bad, np.delete(indices, np.s_[::3]))
    ):
        rule = _prune_rule(rule, statistics, is_bad, indices[::3])
        rejected = _match_rule(rule, statistics, indices)
        if np.where(is_bad[rejected], 1, -1).sum() < min_support:
            break
        rules.append(rule)
        indices = indices[~np.isin(indices, rejected)]
    return DecisionList(tuple(rules))
