"""Decision lists: ordered threshold rules learned by sequential covering.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). Each
rule is grown on two thirds of the examples not yet covered, and pruned on the remaining third.
The list compiles to a readable Spark ``CASE`` expression that can be reviewed and stored as text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test: either ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def sql(self) -> str:
        """Return the condition as a Spark SQL predicate."""
        return f"`{self.feature}` {'>' if self.is_above else '<='} {self.threshold!r}D"

    def holds(self, examples: Examples) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (examples[self.feature] > self.threshold) == self.is_above


Rule = Sequence[Condition]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first matching rule applies."""

    rules: Sequence[Rule] = ()

    @classmethod
    def learn(
        cls,
        examples: Examples,
        is_positive: np.ndarray,
        min_precision: float = 0.8,
        min_support: int = 3,
    ) -> Self:
        """Learn rules that identify the positive class. The examples must be shuffled.

        Learning stops at the first rule whose precision is below ``min_precision`` or that covers
        fewer than ``min_support`` positives. Ties between conditions go to the earlier feature.
        No rules are learned unless both classes are present.
        """
        rules = []
        remaining = np.ones(len(is_positive), bool)
        is_holdout = np.arange(len(is_positive)) % 3 == 2
        while grown_rule := _grow_rule(examples, is_positive, remaining & ~is_holdout):
            rule = _prune_rule(
                grown_rule, examples, is_positive, remaining & is_holdout
            )
            covered = _coverage_mask(rule, examples, remaining)
            if is_positive[covered].sum() < max(
                min_support, min_precision * covered.sum()
            ):
                break
            rules.append(rule)
            remaining &= ~covered
        return cls(tuple(rules))

    def sql(self) -> str:
        """Return Spark SQL for the 1-based index of the first matching rule, or null if none."""
        branches = [
            f"  WHEN {' AND '.join(condition.sql() for condition in rule)} THEN {index}"
            for index, rule in enumerate(self.rules, 1)
        ]
        return (
            "\n".join(["CASE", *branches, "END"]) if branches else "CAST(NULL AS INT)"
        )

    def first_match(self) -> Column:
        """Return a column with the 1-based index of the first matching rule, or null if none."""
        return F.expr(self.sql())


def _coverage_mask(rule: Rule, examples: Examples, mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(examples) for condition in rule)]
    )


def _grow_rule(examples: Examples, is_positive: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add conditions until only positives remain or there is no information gain."""
    rule = ()
    while 0 < is_positive[mask].sum() < mask.sum():
        splits = (
            _find_best_condition(name, v[mask], is_positive[mask])
            for name, v in examples.items()
        )
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & condition.holds(examples)
    return rule


def _find_best_condition(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest information gain over a feature's thresholds, and its condition."""
    distinct, codes = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return 0.0, None
    counts_below = np.cumsum(np.bincount(codes))[:-1]
    positives_below = np.cumsum(np.bincount(codes, is_positive))[:-1]
    covered = np.stack([counts_below, len(values) - counts_below])
    positives = np.stack([positives_below, is_positive.sum() - positives_below])
    gains = positives * np.log2(np.maximum(positives, 1) / covered / is_positive.mean())
    is_above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    threshold = _rounded_midpoint(
        float(distinct[split_index]), float(distinct[split_index + 1])
    )
    return float(gains.max()), Condition(feature, bool(is_above), threshold)


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value with few decimal places near the midpoint, falling back to ``low``."""
    midpoint = (low + high) / 2
    rounded = (round(midpoint, digits) for digits in range(16))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 10), low
    )


def _prune_rule(
    rule: Rule, examples: Examples, is_positive: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the best score on the held-out examples."""

    def score_prefix(prefix: Rule) -> int:
        covered_labels = is_positive[_coverage_mask(prefix, examples, mask)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max((rule[: length + 1] for length in range(len(rule))), key=score_prefix)
