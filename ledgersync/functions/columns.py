"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return reduce(operator.add, (condition.cast("int") for condition in conditions))


def count_or_zero(name: str) -> Column:
    """Replace nulls in a count column with 0, e.g. after an outer join."""
    return coalesce(name, lit(0)).alias(name)


def collect_true_labels(
    conditions: Mapping[str, Column] | Mapping[int, Column],
) -> Column:
    """Return an array of the labels whose condition is true for each row, in mapping order."""
    label_arrays = (
        when(condition, lit([label])) for label, condition in conditions.items()
    )
    return concat(*(label_array.otherwise(array()) for label_array in label_arrays))


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive expressions in a generator so that downstream filters do not recompute them.

    Predicate pushdown copies an ordinary expression into every filter on it, but not a generator.
    """
    return inline(array(struct(*alias_columns(columns))))


def digest(names: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the given columns that is sensitive to which of them are null."""
    return xxhash64(*(expr for name in names for expr in (isnull(name), col(name))))


def estimate_total_bytes() -> Column:
    """Return an aggregate that estimates the in-memory size of all rows and columns, in bytes."""
    row_overhead = 32
    return zeroifnull(F.sum(octet_length(struct("*").cast("string")) + row_overhead))
