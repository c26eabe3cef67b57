"""Column expressions for prices, quantities and invoice posting state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    replace,
    trim,
    when,
)

from ledgersync.functions.columns import count_true

POSTING_FIELDS = ("post_txn", "post_lot", "post_acc")
PRICE_TYPE = "decimal(11,2)"
AMOUNT_TYPE = "decimal(38,2)"


def parse_price(text: Column | str) -> Column:
    """Parse a price with a comma or point as the decimal separator. Return null if it is invalid."""
    trimmed = trim(text)
    is_valid = trimmed.rlike(r"\A-?[0-9]{1,9}(?:[.,][0-9]{1,2})?\z")
    return when(is_valid, replace(trimmed, lit(","), lit(".")).try_cast(PRICE_TYPE))


def compute_entry_amount() -> Column:
    """Multiply an entry's quantity by its price. Return null if either is missing or invalid."""
    return col("quantity") * parse_price("price")


def amount_or_zero(amount: Column | str) -> Column:
    """Cast a monetary amount to ``AMOUNT_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(AMOUNT_TYPE)


def is_digits(text: Column) -> Column:
    """Check for a non-empty string of ASCII digits only. A trailing newline is rejected."""
    return text.rlike(r"\A[0-9]+\z")


def derive_billing_state() -> Column:
    """Return ``billed`` if all posting fields are set, ``open`` if none are, otherwise ``partial``."""
    n_non_null = count_true(isnotnull(field) for field in POSTING_FIELDS)
    is_complete = n_non_null == len(POSTING_FIELDS)
    return (
        when(is_complete, "billed").when(n_non_null == 0, "open").otherwise("partial")
    )


def format_article_label() -> Column:
    """Format an article's id and description as its invoice label."""
    return concat("article_id", lit(" - "), "description")
