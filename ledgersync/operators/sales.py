"""Article sales metrics from invoice lines: best sellers, buyer counts and price quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    percentile_approx,
    row_number,
)

from ledgersync.functions.billing import AMOUNT_TYPE, compute_entry_amount, parse_price
from ledgersync.functions.columns import evaluate_once
from ledgersync.functions.times import start_of_month
from ledgersync.operators.billing import filter_sales_invoices
from ledgersync.operators.joins import skew_join

# Maximum rank error of the approximate quantiles, as a fraction of a group's row count.
_RANK_ERROR = 0.001


def rank_top_articles(
    entries: DataFrame, invoices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` descriptions by amount on billed sales invoices."""
    billed = filter_sales_invoices(invoices).filter(col("billed_state") == "billed")
    lines = entries.select(
        "invoice_guid",
        start_of_month(col("entry_ts")).alias("month"),
        "description",
        "quantity",
        evaluate_once({"amount": compute_entry_amount()}),
    ).dropna(subset=["description", "amount"])
    sales = (
        skew_join(lines, billed, "invoice_guid", "left_semi")
        .groupBy("month", "description")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("amount").cast(AMOUNT_TYPE).alias("amount"),
        )
    )
    # Spark applies the limit per partition first, so no task receives all of a month's articles.
    rank_window = Window.partitionBy("month").orderBy(desc("amount"), "description")
    ranked = sales.withColumn("place", row_number().over(rank_window))
    top_articles = ranked.filter(col("place") <= top_n)
    return top_articles.select("month", "place", "description", "quantity", "amount")


def count_buyers_by_article(entries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the entry count and exact distinct customer count for each description."""
    buyers = filter_sales_invoices(invoices).filter(isnotnull("owner_guid"))
    purchases = skew_join(
        entries.filter(isnotnull("description")), buyers, "invoice_guid", "inner"
    )
    counts_per_buyer = purchases.groupBy("description", "owner_guid").count()
    return counts_per_buyer.groupBy("description").agg(
        F.sum("count").alias("n_entries"), count("*").alias("n_buyers")
    )


def compute_price_quantiles(entries: DataFrame) -> DataFrame:
    """Approximate each description's p10, p50 and p90 price using mergeable sketches."""
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    prices = entries.select(
        "description", evaluate_once({"price": parse_price("price")})
    ).dropna()
    quantiles = percentile_approx(
        "price", list(percentiles.values()), int(1 / _RANK_ERROR)
    )
    return (
        prices.groupBy("description")
        .agg(count("*").alias("n_priced"), quantiles.alias("quantiles"))
        .select(
            "description",
            "n_priced",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
    )
