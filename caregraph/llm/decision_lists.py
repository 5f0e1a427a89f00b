"""Decision lists, learned by sequential covering with reduced-error pruning (Cohen, 1995).

Each rule is grown on two thirds of the rows, one condition at a time, until it covers no negative rows.
Its trailing conditions are then pruned using the held-out third. The rows it covers are removed,
and the next rule is learned from the remaining rows.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

type Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``is_above``, otherwise ``<=``."""

    feature: str
    is_above: bool
    threshold: float

    def holds[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Features,
    is_positive: np.ndarray,
    margin: float = 0.0,
    min_precision: float = 0.9,
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules that match the positive rows. Input rows should be shuffled.

    Thresholds are offset from the negative rows by ``margin`` times those rows' standard deviation. This
    favours features that separate the classes widely over ones with higher coverage but a narrow gap.

    Learning stops at the first rule that covers fewer than ``min_support`` positives, has precision below
    ``min_precision``, or is wrong on most of the held-out rows it covers. No rules are returned unless both
    classes are present.
    """
    is_train = np.zeros(len(is_positive), bool)
    for class_mask in (is_positive, ~is_positive):
        is_train[class_mask] = np.arange(class_mask.sum()) % 3 < 2

    rules = []
    is_remaining = np.ones(len(is_positive), bool)
    while conditions := _grow_rule(
        features, is_positive, is_remaining & is_train, margin
    ):
        rule = _prune_rule(conditions, features, is_positive, is_remaining & ~is_train)
        is_covered = is_remaining & rule.holds(features)
        labels = is_positive[is_covered]
        holdout_labels = is_positive[is_covered & ~is_train]
        fails_holdout = 2 * holdout_labels.sum() < len(holdout_labels)
        if labels.sum() < min_support or labels.mean() < min_precision or fails_holdout:
            break
        rules.append(rule)
        is_remaining &= ~is_covered
    return rules


def _grow_rule(
    features: Features, is_positive: np.ndarray, is_covered: np.ndarray, margin: float
) -> list[Condition]:
    conditions = []
    while is_positive[is_covered].any() and not is_positive[is_covered].all():
        splits = [
            _find_best_split(
                name, is_above, values[is_covered], is_positive[is_covered], margin
            )
            for name, values in features.items()
            for is_above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        is_covered = is_covered & condition.holds(features)
    return conditions


def _find_best_split(
    feature: str,
    is_above: bool,
    values: np.ndarray,
    is_positive: np.ndarray,
    margin: float,
) -> tuple[float, float, Condition | None]:
    """Return (gain, relative gap width, condition) for the threshold with the highest FOIL gain."""
    values = values + ~is_positive * values[~is_positive].std() * (
        margin if is_above else -margin
    )
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    n_rows = np.bincount(inverse).cumsum()[:-1]
    n_positive = np.bincount(inverse, is_positive).cumsum()[:-1]
    if is_above:
        n_rows = len(values) - n_rows
        n_positive = is_positive.sum() - n_positive
    gains = n_positive * np.log2(
        np.maximum(n_positive, 1) / n_rows / is_positive.mean()
    )
    best = gains.argmax()
    low, high = unique_values[best : best + 2].tolist()
    return (
        round(gains[best], 9),
        (high - low) / values.std(),
        Condition(feature, is_above, _rounded_midpoint(low, high)),
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint with few significant digits, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 8 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: Sequence[Condition],
    features: Features,
    is_positive: np.ndarray,
    is_holdout: np.ndarray,
) -> Rule:
    """Return the shortest prefix with the best holdout precision, or the full rule if no prefix covers a holdout row."""

    def smoothed_precision(rule: Rule) -> float:
        labels = is_positive[is_holdout & rule.holds(features)]
        return (labels.sum() + 1) / (len(labels) + 2)

    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return (
        max(prefixes, key=smoothed_precision)
        if (is_holdout & prefixes[0].holds(features)).any()
        else prefixes[-1]
    )
