"""Quality filtering with a decision list learned from labelled documents by sequential covering.

Each rule is a conjunction of thresholds on text ratios. It is grown on two thirds of the examples
that no earlier rule covers and pruned on the rest (Cohen 1995). The list compiles to a single
CASE WHEN expression.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgersync.functions.columns import alias_columns
from ledgersync.llm.frames import MAX_EXAMPLES, sample_labels, join_texts
from ledgersync.llm.text_statistics import (
    COUNT_FIELDS,
    RATIOS,
    compute_text_counts,
    compute_text_ratios,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Minimum number of junk examples a rule must cover, so that one wrong label cannot create a rule.
_MIN_SUPPORT = 2


@dataclass(frozen=True)
class Threshold:
    """A predicate on a text ratio: ``ratio > value`` if ``above``, else ``ratio <= value``."""

    ratio: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.value:.3g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents matching all of its thresholds."""

    thresholds: tuple[Threshold, ...]

    def covers(self, ratios: Mapping[str, Column] | pd.DataFrame) -> Column | pd.Series:
        conditions = (
            (operator.gt if threshold.above else operator.le)(
                ratios[threshold.ratio], threshold.value
            )
            for threshold in self.thresholds
        )
        return reduce(operator.and_, conditions)

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules from at most ``max_examples`` documents with ``labels.quality`` 0 (junk) or 1.

    Examples that already fail the base rules are excluded. Returns an empty list without junk.
    """
    sample = join_texts(sample_labels(docs, labels, "quality", max_examples), docs)
    counts = compute_text_counts("text")
    flags = {"junk": col("label") == 0, "base_failed": _fails_base_rules(counts)}
    examples = (
        sample.select("doc_id", *alias_columns(flags | compute_text_ratios(counts)))
        .toArrow()
        .to_pandas()
    )
    return fit_sequential_covering(
        examples[~examples.base_failed].sort_values("doc_id")
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``COUNT_FIELDS`` columns, ``base_failed``, ``kept`` and the first matching ``rule``.

    The base rules reject texts under ``MIN_WORDS`` words (including null and empty ones) and texts
    with over ``MAX_REPEATED_PERCENT`` of their words in repeated windows. Each row is evaluated
    independently on its full text, so there is no shuffle and duplicates get the same result.
    Existing columns with the same names are replaced. Empty input gives empty output.
    """
    counts = compute_text_counts("text")
    result_cols = {
        "base_failed": _fails_base_rules(counts),
        "kept": _passes_all_rules(counts, rules),
        "rule": _first_matching_rule(counts, rules),
    }
    return docs.withColumns({name: counts[name] for name in COUNT_FIELDS} | result_cols)


def filter_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as ``kept``, with the input schema."""
    return docs.where(_passes_all_rules(compute_text_counts("text"), rules))


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _first_matching_rule(counts: Column, rules: Sequence[Rule]) -> Column:
    ratios = compute_text_ratios(counts)
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.covers(ratios), str(rule))
    return case_expr


def _passes_all_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    return ~_fails_base_rules(counts) & _first_matching_rule(counts, rules).isNull()


def fit_sequential_covering(examples: pd.DataFrame) -> list[Rule]:
    """Learn rules for the ``junk`` examples, fitting each on the examples not yet covered."""
    rules: list[Rule] = []
    examples = examples.sample(frac=1, random_state=0)
    while examples.junk.any():
        in_pruning_set = examples.groupby("junk").cumcount() % 3 == 2
        thresholds = _grow_rule(examples[~in_pruning_set])
        if not thresholds:
            break
        rule = _prune_rule(thresholds, examples[in_pruning_set])
        covered = rule.covers(examples)
        if (
            examples.junk[covered].sum() < _MIN_SUPPORT
            or examples.junk[covered].mean() <= 0.5
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
    return rules


def _grow_rule(examples: pd.DataFrame) -> list[Threshold]:
    """Greedily add the highest-gain threshold until only junk is covered or no gain remains."""
    thresholds: list[Threshold] = []
    while not examples.junk.all():
        splits = [
            _find_best_split(examples, name, above)
            for name in RATIOS
            for above in (True, False)
        ]
        gain, _, threshold = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        thresholds.append(threshold)
        examples = examples[Rule((threshold,)).covers(examples)]
    return thresholds


def _find_best_split(
    examples: pd.DataFrame, ratio: str, above: bool
) -> tuple[float, float, Threshold | None]:
    """Return the FOIL gain, relative margin and threshold of the best split on ``ratio``."""
    order = np.argsort(examples[ratio].to_numpy())[:: -1 if above else 1]
    values = examples[ratio].to_numpy()[order]
    n_junk = examples.junk.to_numpy()[order].cumsum()
    splits = np.flatnonzero((np.diff(values) != 0) & (n_junk[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, None
    gains = n_junk[splits] * np.log2(
        n_junk[splits] * len(values) / ((splits + 1) * n_junk[-1])
    )
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / np.ptp(values)
    return (
        gains.max(),
        margin,
        Threshold(ratio, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(thresholds: Sequence[Threshold], examples: pd.DataFrame) -> Rule:
    """Return the shortest rule prefix that maximises junk minus clean matches on the pruning set.

    If no example matches any prefix, there is no evidence to prune on and the full rule is kept.
    """
    prefixes = [
        Rule(tuple(thresholds[:length])) for length in range(1, len(thresholds) + 1)
    ]
    if not prefixes[0].covers(examples).any():
        return prefixes[-1]
    return max(
        prefixes, key=lambda rule: (2 * examples.junk[rule.covers(examples)] - 1).sum()
    )
