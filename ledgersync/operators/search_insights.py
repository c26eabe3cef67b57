"""Search analytics from the request log: frequent terms, corrections and typos."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    length,
    struct,
    trim,
    when,
)

from ledgersync.functions.terms import normalize_query, term_or_empty, normalize_spaces
from ledgersync.functions.text import to_lower_case, words
from ledgersync.operators.invoice_lines import select_articles
from ledgersync.operators.joins import skew_join
from ledgersync.operators.ordered import next_value, scan
from ledgersync.operators.search import find_matches
from ledgersync.operators.spelling import edit_distance_join
from ledgersync.session import checkpoint


def find_frequent_terms(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the terms used in at least ``min_share`` of all requests, ignoring case and spacing."""
    term = to_lower_case(normalize_spaces("term")).alias("term")
    term_counts = requests.groupBy(term).agg(count("*").alias("n_requests"))
    total = term_counts.select(F.sum("n_requests")).scalar()
    return term_counts.filter(col("n_requests") / total >= min_share)


def infer_search_corrections(
    requests: DataFrame, articles: DataFrame, within: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Infer corrections for unmatched terms from the article selected by the invoice's next request."""
    invoice_requests = requests.filter(isnotnull("invoice_guid"))
    selections = select_articles(
        invoice_requests, find_matches(invoice_requests, articles)
    ).select(
        "invoice_guid",
        "ts",
        "request_id",
        "article_id",
        when(col("status") == "no_match", term_or_empty("term")).alias("term"),
    )
    next_selection = next_value(struct("ts", "article_id"))
    pairs = scan(
        checkpoint(selections),
        "invoice_guid",
        ["ts", "request_id"],
        next=next_selection,
    )
    is_corrected = isnotnull("next.article_id") & (col("next.ts") <= col("ts") + within)
    return (
        pairs.filter(isnotnull("term") & is_corrected)
        .groupBy("term", "next.article_id")
        .agg(count("*").alias("n_corrections"), F.max("ts").alias("last_ts"))
    )


def suggest_fuzzy_matches(
    requests: DataFrame,
    articles: DataFrame,
    min_letters: int = 6,
    max_distance: int = 2,
) -> DataFrame:
    """Suggest articles with a word within ``max_distance`` edits of an unmatched one-word term."""
    terms = requests.select(to_lower_case(trim("term")).alias("term"))
    single_word_terms = terms.filter(
        col("term").rlike(rf"\A\p{{L}}{{{min_letters},}}\z")
    ).distinct()
    queries = single_word_terms.withColumn("query", normalize_query("term"))
    matched_queries = (
        find_matches(single_word_terms, articles).select("query").distinct()
    )
    unmatched_terms = checkpoint(
        queries.join(matched_queries, "query", "left_anti").select("term")
    )

    word = explode(array_distinct(words(to_lower_case("description"), r"\p{L}"))).alias(
        "word"
    )
    occurrences = articles.select("line_no", "article_id", word).filter(
        length("word") >= min_letters - max_distance
    )
    fuzzy_matches = edit_distance_join(
        unmatched_terms, occurrences.select("word").distinct(), max_distance
    )
    return (
        skew_join(occurrences, fuzzy_matches.hint("merge"), "word", "inner")
        .groupBy("term", "line_no", "article_id")
        .agg(F.min("distance").alias("distance"))
    )
