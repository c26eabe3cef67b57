"""Search term normalization and case-insensitive, in-order token matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    nullif,
    position,
    regexp_replace,
    split,
    trim,
)

from ledgersync.functions.text import fold_case


def term_or_empty(term: Column | str) -> Column:
    """Replace a null term with an empty string."""
    return coalesce(term, lit(""))


def normalize_spaces(term: Column | str) -> Column:
    """Trim a term and collapse repeated spaces."""
    return trim(regexp_replace(term_or_empty(term), " {2,}", " "))


def normalize_query(term: Column | str, regex: bool = False) -> Column:
    """Convert a term to a search query, normalizing spacing and, for non-regex terms, case."""
    return (
        regexp_replace(term_or_empty(term), " +", ".*")
        if regex
        else fold_case(normalize_spaces(term))
    )


def contains_in_order(text: Column, query: Column) -> Column:
    """Check whether the space-separated tokens of ``query`` occur in order and without overlap.

    Each token is matched at its earliest position, so the cost is linear with no backtracking.
    """

    def advance_past_token(start: Column, token: Column) -> Column:
        return nullif(position(token, text, start), lit(0)) + length(token)

    return aggregate(split(query, " "), lit(1), advance_past_token).isNotNull()
