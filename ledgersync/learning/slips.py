"""Detect likely data entry errors on invoices that can still be corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log10,
    max_by,
    percentile_approx,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ledgersync.functions.billing import derive_billing_state, parse_price
from ledgersync.functions.columns import collect_true_labels
from ledgersync.operators.joins import skew_join

# Number of other lines with the same description at which a deviation gets half weight.
_CONFIDENCE_SMOOTHING = 2
# Quantities up to this quantile of all lines are considered normal for any item.
_QUANTITY_QUANTILE = 0.99
# A sign that occurs on only 1 in this many lines scores 1.0; 1 in 10 scores 0.5.
_MAX_SIGN_RARITY = 100.0


def _compute_description_stats(lines: DataFrame) -> DataFrame:
    """Compute the median price, quantity statistics and most frequent account per description."""
    numeric_stats = lines.groupBy("description").agg(
        percentile_approx("unit_price", 0.5).alias("usual_price"),
        count("unit_price").alias("n_priced"),
        percentile_approx("quantity", 0.75).alias("large_quantity"),
        count_if(col("quantity") > 0).alias("n_sold"),
        count_if(col("quantity") < 0).alias("n_returned"),
    )
    by_account = lines.filter(isnotnull("income_account")).groupBy(
        "description", "income_account"
    )
    account_stats = (
        by_account.count()
        .groupBy("description")
        .agg(
            max_by("income_account", struct("count", "income_account")).alias(
                "usual_account"
            ),
            F.max("count").alias("n_usual"),
            F.sum("count").alias("n_booked"),
        )
    )
    return numeric_stats.join(account_stats, "description", "left")


def _log10_ratio(value: Column, baseline: Column) -> Column:
    """Return ``log10(abs(value / baseline))``, or null if either is zero."""
    return log10(F.abs(try_divide(value.cast("double"), baseline.cast("double"))))


def score_line_anomalies(
    entries: DataFrame, invoices: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Score each unbilled invoice line from 0 to 1 against all lines with the same description.

    A price scores high if it cannot be parsed, has the wrong sign or is off by a decimal place. A
    quantity scores high if it is missing, zero, ten times the normal size or has a rare sign for
    the description. An account scores high if it is missing or differs from the one the description
    is almost always booked to. ``suspects`` lists the fields that score at least ``threshold``.
    """
    lines = entries.withColumn("unit_price", parse_price("price"))
    price = col("unit_price")
    median_price = col("usual_price")
    quantity = col("quantity")
    quantity_cutoff = entries.select(
        percentile_approx("quantity", _QUANTITY_QUANTILE)
    ).scalar()
    price_deviation = when(signum(price) != signum(median_price), 1.0).otherwise(
        least(zeroifnull(F.abs(_log10_ratio(price, median_price))), lit(1.0))
    )
    n_others = col("n_priced") - 1
    quantity_log_ratio = _log10_ratio(
        quantity, greatest("large_quantity", quantity_cutoff, lit(1))
    )
    n_same_sign = when(quantity < 0, col("n_returned")).otherwise(col("n_sold"))
    sign_rarity = log(
        _MAX_SIGN_RARITY, try_divide(col("n_sold") + col("n_returned"), n_same_sign)
    )
    quantity_deviation = least(greatest(quantity_log_ratio, sign_rarity), lit(1.0))
    scores = {
        "price": when(price.isNull(), 1.0).otherwise(
            price_deviation * n_others / (n_others + _CONFIDENCE_SMOOTHING)
        ),
        "quantity": when(quantity_log_ratio.isNull(), 1.0).otherwise(
            quantity_deviation
        ),
        "account": when(isnull("income_account"), 1.0).when(
            col("income_account") != col("usual_account"),
            col("n_usual") / (col("n_booked") - 1 + _CONFIDENCE_SMOOTHING),
        ),
    }
    scores = {field: greatest(score, lit(0.0)) for field, score in scores.items()}
    score_columns = {f"{field}_score": score for field, score in scores.items()}
    flagged_fields = collect_true_labels(
        {name: col(f"{name}_score") >= threshold for name in scores}
    )

    unbilled_invoices = (
        invoices.filter(derive_billing_state() != "billed")
        .select("guid")
        .toDF("invoice_guid")
    )
    unbilled_lines = skew_join(lines, unbilled_invoices, "invoice_guid", "left_semi")
    return (
        skew_join(unbilled_lines, _compute_description_stats(lines), "description")
        .withColumns(score_columns)
        .select(
            "entry_id",
            "invoice_guid",
            "description",
            "quantity",
            "price",
            "usual_price",
            "income_account",
            "usual_account",
            *score_columns,
            greatest(*score_columns).alias("score"),
            array_join(flagged_fields, ",").alias("suspects"),
        )
    )
