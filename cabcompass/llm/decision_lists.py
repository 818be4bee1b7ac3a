"""Learn an ordered list of threshold rules by sequential covering, using only DataFrame operations.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994). Each rule is grown on a growing
set and pruned on a separate pruning set; the examples it covers are then removed. Each step is a single
aggregation over all examples, and only a bounded histogram is collected to the driver.
"""

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    log2,
    signum,
    struct,
    when,
)

from cabcompass.scratch import Workspace

# Log-scale bins bound the histogram size without an extra pass to compute quantiles.
_BINS_PER_DOUBLING = 8
# A rule's precision must exceed 50% with 95% confidence.
_Z_SCORE = 1.645


@dataclass(frozen=True)
class Condition:
    """A predicate of the form `feature > threshold` or `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column]) -> Column:
        value = features[self.feature]
        return coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


def _combine_conditions(
    conditions: Sequence[Condition], features: Mapping[str, Column]
) -> Column:
    return reduce(
        operator.and_,
        (condition.holds(features) for condition in conditions),
        lit(True),
    )


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its true (`right`) and false (`wrong`) positive counts on the pruning set."""

    conditions: tuple[Condition, ...]
    right: int
    wrong: int

    @property
    def is_reliable(self) -> bool:
        return self.right - self.wrong > _Z_SCORE * math.sqrt(self.right + self.wrong)

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(
                _combine_conditions(rule.conditions, features), str(rule)
            )
        return case_expr


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the interval's middle half, falling back to `low`."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 7))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _candidate_splits(
    feature: str, bins: list[Row]
) -> Iterator[tuple[float, Condition]]:
    """Yield (gain, condition) for each split of the sorted bins with positive information gain (Quinlan's FOIL)."""
    positives = sum(row.positives for row in bins)
    total = sum(row.total for row in bins)
    positives_below = total_below = 0
    for lower, upper in pairwise(bins):
        positives_below = positives_below + lower.positives
        total_below = total_below + lower.total
        counts_by_side = {
            False: (positives_below, total_below),
            True: (positives - positives_below, total - total_below),
        }
        for above, (true_positives, covered) in counts_by_side.items():
            if true_positives * total > positives * covered:
                gain = true_positives * math.log2(
                    true_positives * total / (covered * positives)
                )
                yield gain, Condition(
                    feature, above, _rounded_midpoint(lower.highest, upper.lowest)
                )


def _find_best_condition(
    examples: DataFrame, features: Mapping[str, Column]
) -> Condition | None:
    """Return the condition with the highest information gain, or None if none improves precision."""
    value = col("value")
    feature_structs = [
        struct(lit(name).alias("feature"), column.alias("value"))
        for name, column in features.items()
    ]
    unpivoted = examples.select("positive", inline(array(feature_structs))).filter(
        F.abs(value) < math.inf
    )
    histogram = unpivoted.groupBy(
        "feature", signum(value), floor(log2(F.abs(value)) * _BINS_PER_DOUBLING)
    ).agg(
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        count_if("positive").alias("positives"),
        count("*").alias("total"),
    )
    bins = sorted(histogram.collect(), key=lambda row: (row.feature, row.lowest))
    splits = [
        split
        for name, rows in groupby(bins, lambda row: row.feature)
        for split in _candidate_splits(name, list(rows))
    ]
    return max(splits, key=operator.itemgetter(0))[1] if splits else None


def _grow_rule(
    examples: DataFrame, features: Mapping[str, Column], max_conditions: int
) -> list[Condition]:
    conditions: list[Condition] = []
    while len(conditions) < max_conditions:
        condition = _find_best_condition(
            examples.filter(_combine_conditions(conditions, features)), features
        )
        if condition is None:
            break
        conditions.append(condition)
    return conditions


def _prune_rule(
    conditions: list[Condition], examples: DataFrame, features: Mapping[str, Column]
) -> Rule:
    """Prune a rule to the shortest prefix that maximises true positives minus false positives."""
    prefixes = [tuple(conditions[:length]) for length in range(1, len(conditions) + 1)]
    predicates = [_combine_conditions(prefix, features) for prefix in prefixes]
    is_positive = col("positive")
    counts = examples.agg(
        *(
            array(count_if(predicate & is_positive), count_if(predicate & ~is_positive))
            for predicate in predicates
        )
    )
    rules = [
        Rule(prefix, *prefix_counts)
        for prefix, prefix_counts in zip(prefixes, counts.first())
    ]
    return max(rules, key=lambda rule: rule.right - rule.wrong)


def learn_decision_list(
    examples: DataFrame,
    features: Mapping[str, Column],
    is_positive: Column,
    in_pruning_set: Column,
    max_rules: int = 12,
    max_conditions: int = 3,
) -> DecisionList:
    """Learn rules over the numeric `features` that predict the label `is_positive`, ignoring rows with a null label.

    `in_pruning_set` marks the examples, about a third, that are held out for pruning. Training stops
    at the first rule that is not reliable on that set, so empty input yields no rules.
    """
    feature_struct = struct(
        *(column.cast("double").alias(name) for name, column in features.items())
    )
    training_data = examples.select(
        is_positive.alias("positive"),
        in_pruning_set.alias("for_pruning"),
        feature_struct.alias("features"),
    )
    staged_features = {name: col("features")[name] for name in features}
    rules: list[Rule] = []
    with Workspace(examples.sparkSession, "examples") as workspace:
        uncovered = workspace.stage(training_data.filter(col("positive").isNotNull()))
        while len(rules) < max_rules:
            conditions = _grow_rule(
                uncovered.filter(~col("for_pruning")), staged_features, max_conditions
            )
            if not conditions:
                break
            rule = _prune_rule(
                conditions, uncovered.filter(col("for_pruning")), staged_features
            )
            if not rule.is_reliable:
                break
            rules.append(rule)
            uncovered = uncovered.filter(
                ~_combine_conditions(rule.conditions, staged_features)
            )
    return DecisionList(tuple(rules))
