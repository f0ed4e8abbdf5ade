"""Decision lists by sequential covering with reduced-error pruning (after Fürnkranz and Widmer, and Cohen).

A rule is grown on two thirds of the rows that no rule covers yet, cut back to what the other third confirms,
and put at the end of the list. The rows that it covers are removed, until no further rule holds up.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]

_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds. It applies alike to arrays of features and to a struct column of them."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Features | Column) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """The list as one ``CASE WHEN``: the wording of the first rule that covers a row, or null."""
    case = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.covers(features), str(rule))
    return case


def learn_rules(
    features: Features,
    wanted: np.ndarray,
    after: Sequence[Rule] = (),
    min_rows: int = 3,
    min_precision: float = 0.85,
    beam: int = 4,
) -> list[Rule]:
    """Ordered rules for the ``wanted`` rows, to come ``after`` some given ones; none if no row is wanted, or all.

    Each covers at least ``min_rows`` of those that earlier rules left, reaches ``min_precision`` on rows that it
    was not grown on, and is the best of ``beam`` that start differently. Rows should come in random order.
    """
    for rule in after:
        features, wanted = _rows(features, wanted, ~rule.covers(features))
    rules, failures = [], 0
    while failures < _FOLDS and wanted.any():
        held_back = (
            np.where(wanted, np.cumsum(wanted), np.cumsum(~wanted)) + failures
        ) % _FOLDS == 0
        growing, pruning = (
            _rows(features, wanted, part) for part in (~held_back, held_back)
        )
        grown = (
            _grow_rule(start, *growing) for start in _best_conditions(*growing)[:beam]
        )
        options = [
            rule
            for each in grown
            if (
                rule := _select_best_rule(_rule_prefixes(each), *pruning, min_precision)
            )
        ]
        options = [
            rule for rule in options if wanted[rule.covers(features)].sum() >= min_rows
        ]
        if rule := _select_best_rule(options, features, wanted, min_precision):
            rules.append(rule)
            (features, wanted), failures = (
                _rows(features, wanted, ~rule.covers(features)),
                0,
            )
        else:
            failures += 1
    return rules


def _rows(
    features: Features, wanted: np.ndarray, chosen: np.ndarray
) -> tuple[Features, np.ndarray]:
    return {name: values[chosen] for name, values in features.items()}, wanted[chosen]


def _grow_rule(
    start: Condition, features: Features, wanted: np.ndarray
) -> list[Condition]:
    """Add the condition with the highest information gain for as long as there is any."""
    conditions = [start]
    while True:
        features, wanted = _rows(features, wanted, conditions[-1].holds(features))
        if not (further := _best_conditions(features, wanted)):
            return conditions
        conditions.append(further[0])


def _best_conditions(features: Features, wanted: np.ndarray) -> list[Condition]:
    if wanted.all() or not wanted.any():
        return []
    rated = (
        each
        for name, values in features.items()
        for each in _best_splits(name, values, wanted)
    )
    return [
        condition
        for _, condition in sorted(rated, key=lambda each: each[0], reverse=True)
    ]


def _best_splits(
    name: str, values: np.ndarray, wanted: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """The best useful threshold of a feature in either direction, rated by FOIL gain and then by its margin."""
    distinct, places = np.unique(values, return_inverse=True)
    hits = np.cumsum(np.bincount(places, wanted))[:-1]
    rows = np.cumsum(np.bincount(places))[:-1]
    options = []
    for above, hit, covered in (
        (False, hits, rows),
        (True, wanted.sum() - hits, len(wanted) - rows),
    ):
        gains = hit * np.log(np.maximum(hit, 1) / covered / wanted.mean())
        if gains.max(initial=0) > 1e-9:
            low, high = distinct[gains.argmax() :][:2]
            threshold = min((low + high) / 2, np.nextafter(high, low))
            options.append(
                (
                    (gains.max(), (high - low) / values.std()),
                    Condition(name, above, float(threshold)),
                )
            )
    return options


def _rule_prefixes(conditions: list[Condition]) -> list[Rule]:
    return [Rule(tuple(conditions[: last + 1])) for last in range(len(conditions))]


def _select_best_rule(
    rules: list[Rule], features: Features, wanted: np.ndarray, min_precision: float
) -> Rule | None:
    """The first of the rules with the most wanted rows beyond what ``min_precision`` asks, if any has that many."""

    def surplus(rule: Rule) -> float:
        covered = wanted[rule.covers(features)]
        return covered.sum() - min_precision * len(covered) if covered.any() else -1

    best = max(rules, key=surplus, default=None)
    return best if best and surplus(best) >= 0 else None
