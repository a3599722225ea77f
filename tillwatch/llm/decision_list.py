"""Learn an ordered list of threshold rules by sequential covering, as in IREP (Fürnkranz, 1994).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the rest.
The examples it covers are then removed. Every step is a single aggregation over the examples.
"""

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, log2, signum, struct, when

# Log-scale bins per factor of two, independent of the data. Candidate thresholds lie between bins.
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Condition:
    """A threshold comparison (`>` or `<=`) on a single feature."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:g}"

    def holds(self, features: Mapping[str, Column] | DataFrame) -> Column:
        """Return the condition as a boolean column expression."""
        value = features[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleLearnerConfig:
    """Rule learner limits. A rule must reach `min_hits` true positives and `min_precision`."""

    min_hits: int = 3
    min_precision: float = 0.8
    max_conditions: int = 4
    max_rules: int = 20


def rule_matches(rule: Rule, features: Mapping[str, Column] | DataFrame) -> Column:
    """Return whether a row satisfies every condition of the rule."""
    return reduce(
        operator.and_, (condition.holds(features) for condition in rule), lit(True)
    )


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column] | DataFrame
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            rule_matches(rule, features), " AND ".join(map(str, rule))
        )
    return case_expr


def _candidate_splits(
    examples: DataFrame, feature_cols: Sequence[str]
) -> Iterator[tuple[Condition, int, int]]:
    """Yield each split between non-empty bins, with the positive and negative counts it covers."""
    value = col("value")
    bin_index = floor(log2(F.abs(value)) * _BINS_PER_DOUBLING)
    histogram = (
        examples.unpivot("is_target", list(feature_cols), "statistic", "value")
        .filter(value.isNotNull())
        .groupBy("statistic", signum(value), bin_index)
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count_if("is_target").alias("hits"),
            count_if(~col("is_target")).alias("errors"),
        )
    )
    # Safe to collect: the range of a double bounds the number of bins.
    sorted_bins = sorted(
        histogram.collect(),
        key=lambda row: (feature_cols.index(row.statistic), row.low),
    )
    for feature, group in groupby(sorted_bins, key=lambda row: row.statistic):
        bins, n_pos, n_neg = list(group), 0, 0
        total_pos = sum(row.hits for row in bins)
        total_neg = sum(row.errors for row in bins)
        for lower_bin, upper_bin in pairwise(bins):
            n_pos = n_pos + lower_bin.hits
            n_neg = n_neg + lower_bin.errors
            threshold = (lower_bin.high + upper_bin.low) / 2
            yield Condition(feature, False, threshold), n_pos, n_neg
            yield Condition(
                feature, True, threshold
            ), total_pos - n_pos, total_neg - n_neg


def _count_by_class(
    examples: DataFrame, predicates: Sequence[Column]
) -> list[tuple[int, int]]:
    """Count the positive and negative examples matching each predicate in a single pass."""
    is_target = col("is_target")
    counts = (
        struct(count_if(pred & is_target), count_if(pred & ~is_target))
        for pred in predicates
    )
    return [tuple(pair) for pair in examples.agg(*counts).first()]


def _grow_rule(
    examples: DataFrame, feature_cols: Sequence[str], config: RuleLearnerConfig
) -> Rule:
    """Greedily add the condition with the highest FOIL gain to eliminate false positives."""
    rule: Rule = ()
    [(n_pos, n_neg)] = _count_by_class(examples, [lit(True)])
    while n_pos and n_neg and len(rule) < config.max_conditions:
        base_log_precision = math.log(n_pos / (n_pos + n_neg))
        candidates = [
            (tp * (math.log(tp / (tp + fp)) - base_log_precision), condition, tp, fp)
            for condition, tp, fp in _candidate_splits(
                examples.filter(rule_matches(rule, examples)), feature_cols
            )
            if tp
        ]
        gain, condition, n_pos, n_neg = max(
            candidates, key=lambda x: x[0], default=(0, None, 0, 0)
        )
        if gain <= 0:
            break
        rule += (condition,)
    return rule


def _prune_rule(rule: Rule, examples: DataFrame, config: RuleLearnerConfig) -> Rule:
    """Return the most accurate rule prefix on the pruning set, or `()` if none qualifies."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    predicates = [rule_matches(prefix, examples) for prefix in prefixes]
    counts = _count_by_class(
        examples, [*(pred & ~col("is_growing") for pred in predicates), *predicates]
    )
    best_rule, best_score = (), 0
    for i, prefix in enumerate(prefixes):
        (holdout_tp, holdout_fp), (tp, fp) = counts[i], counts[len(prefixes) + i]
        meets_thresholds = tp >= max(config.min_hits, config.min_precision * (tp + fp))
        if meets_thresholds and holdout_tp - holdout_fp > best_score:
            best_rule = prefix
            best_score = holdout_tp - holdout_fp
    return best_rule


def learn_rules(
    examples: DataFrame,
    feature_cols: Sequence[str],
    config: RuleLearnerConfig = RuleLearnerConfig(),
) -> list[Rule]:
    """Learn rules over `feature_cols` that predict `is_target`.

    Rules are grown on the examples marked `is_growing`. Ties are broken by feature order, then the
    lower threshold, then the shorter rule. Returns an empty list unless both classes are present.
    """
    rules = []
    while len(rules) < config.max_rules:
        grown_rule = _grow_rule(examples.filter("is_growing"), feature_cols, config)
        rule = grown_rule and _prune_rule(grown_rule, examples, config)
        if not rule:
            break
        rules.append(rule)
        examples = examples.filter(~rule_matches(rule, examples).eqNullSafe(True))
    return rules
