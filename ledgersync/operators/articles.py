"""Article catalogue parsing, validation and comparison against sales."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    split,
    struct,
    when,
)

from ledgersync.functions.billing import AMOUNT_TYPE, format_article_label, parse_price
from ledgersync.functions.columns import collect_true_labels
from ledgersync.functions.text import is_blank
from ledgersync.operators.joins import skew_join, union_by_name

ARTICLE_FIELDS = ("article_id", "description", "price", "rest")


def parse_articles(
    lines: DataFrame, sep: str = ";", header: Column | None = None
) -> DataFrame:
    """Parse ``(line_no, line)`` rows into ``line_no``, the four article fields and ``line``.

    Blank lines and the header are dropped. ``header`` is the header's line number and defaults to
    the smallest. Fields are positional strings, with no quote handling or trimming. Missing fields
    become empty strings.
    """
    if header is None:
        header = lines.select(F.min("line_no")).scalar()
    fields = split("line", re.escape(sep), len(ARTICLE_FIELDS))
    return lines.filter((col("line_no") > header) & ~is_blank("line")).select(
        "line_no",
        *(
            coalesce(get(fields, index), lit("")).alias(name)
            for index, name in enumerate(ARTICLE_FIELDS)
        ),
        "line",
    )


def find_catalog_issues(articles: DataFrame) -> DataFrame:
    """Find catalogue lines that would cause invalid invoice lines or ambiguous searches."""
    distinct_lines = articles.groupBy("article_id", "line").agg(
        F.min("line_no").alias("first_line_no"), count("*").alias("n_copies")
    )
    duplicate_lines = distinct_lines.filter(col("n_copies") > 1).select(
        "line", "first_line_no"
    )
    conflicting_ids = (
        distinct_lines.groupBy("article_id").count().filter(col("count") > 1)
    )
    issues = {
        "missing_id": is_blank("article_id"),
        "missing_description": is_blank("description"),
        "bad_price": parse_price("price").isNull(),
        "repeated_line": col("line_no") > col("first_line_no"),
        "conflicting_id": ~is_blank("article_id") & isnotnull("count"),
    }
    joined = skew_join(
        skew_join(articles, duplicate_lines, "line"), conflicting_ids, "article_id"
    )
    issue = explode(collect_true_labels(issues)).alias("issue")
    return joined.select("line_no", issue, "article_id", "line")


def classify_article_usage(articles: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each article label or entry description as ``sold``, ``unsold`` or ``unlisted``."""
    listed = articles.select(format_article_label().alias("description"), "line_no")
    invoiced = entries.filter(isnotnull("description")).select(
        "description", "entry_ts"
    )
    usage = (
        union_by_name([listed, invoiced])
        .groupBy("description")
        .agg(
            count("line_no").alias("n_articles"),
            count_if(isnull("line_no")).alias("n_entries"),
            F.max("entry_ts").alias("last_entry_ts"),
        )
    )
    status = (
        when(col("n_entries") == 0, "unsold")
        .when(col("n_articles") == 0, "unlisted")
        .otherwise("sold")
    )
    return usage.select(
        "description",
        status.alias("status"),
        "n_articles",
        "n_entries",
        "last_entry_ts",
    )


def compute_price_deviations(articles: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each article's invoiced prices with its last parseable catalogue price."""
    list_prices = (
        articles.filter(parse_price("price").isNotNull())
        .groupBy(format_article_label().alias("description"))
        .agg(max_by(parse_price("price"), "line_no").alias("list_price"))
    )
    sales = (
        entries.filter(isnotnull("quantity"))
        .groupBy("description", "price")
        .agg(
            count("*").alias("n"),
            F.sum(col("quantity").cast("decimal(19,0)")).alias("units"),
        )
        .withColumn("price", parse_price("price"))
        .filter(isnotnull("price"))
    )
    deviation = col("price") - col("list_price")
    buckets = {
        "n_below": deviation < 0,
        "n_equal": deviation == 0,
        "n_above": deviation > 0,
    }
    return (
        skew_join(sales, list_prices, "description", "inner")
        .groupBy(struct("description", "list_price").alias("article"))
        .agg(
            *(
                F.sum(col("n") * cond.cast("long")).alias(name)
                for name, cond in buckets.items()
            ),
            F.sum(col("units") * deviation).cast(AMOUNT_TYPE).alias("difference"),
        )
        .select("article.*", *buckets, "difference")
    )
