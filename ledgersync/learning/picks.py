"""Predict which article a user selects when a search returns several matches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, zeroifnull

from ledgersync.functions.billing import format_article_label
from ledgersync.functions.terms import normalize_query
from ledgersync.functions.times import start_of_day
from ledgersync.learning.splits import TRAINING_CUTOFF
from ledgersync.operators.invoice_lines import (
    selected_position,
    with_hit_numbers,
    with_match_count,
)
from ledgersync.operators.joins import skew_join
from ledgersync.operators.search import find_matches

# One previous selection for the same query has the weight of this many sales of the article.
_SALES_PER_PICK = 2


def predict_article_selections(
    requests: DataFrame,
    articles: DataFrame,
    entries: DataFrame,
    training_cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the selected hit for each ambiguous request on or after ``training_cutoff``.

    Hits are ranked by a weighted sum of their sales and selections before the cutoff.
    """
    cutoff_ts = start_of_day(training_cutoff)
    matches = find_matches(requests, articles).withColumn(
        "description", format_article_label()
    )
    hits = with_hit_numbers(matches.select("query", "line_no", "description"))

    sales = entries.filter(col("entry_ts") < cutoff_ts).groupBy("description")
    selected_hit = (col("offset") + selected_position()).alias("hit_no")
    selections = with_match_count(requests.filter(col("ts") < cutoff_ts), hits).groupBy(
        selected_hit
    )
    hit_stats = skew_join(hits, sales.agg(count("*").alias("n_sales")), "description")
    hit_stats = hit_stats.join(
        selections.agg(count("*").alias("n_picks")), "hit_no", "left"
    )
    score = zeroifnull("n_sales") + _SALES_PER_PICK * zeroifnull("n_picks")
    top_hit = max_by("hit_no", struct(score, -col("hit_no")))
    predictions = hit_stats.groupBy("query").agg(
        count("*").alias("n_matches"),
        (top_hit - F.min("hit_no") + 1).cast("int").alias("predicted_pick"),
    )
    test_requests = requests.filter(col("ts") >= cutoff_ts).withColumn(
        "query", normalize_query("term")
    )
    return skew_join(
        test_requests, predictions.filter(col("n_matches") > 1), "query", "inner"
    ).select(
        "request_id",
        "n_matches",
        selected_position().cast("int").alias("label"),
        "predicted_pick",
    )
