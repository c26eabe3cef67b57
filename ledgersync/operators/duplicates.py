"""Fuzzy duplicate detection for accounts and articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
)

from ledgersync.functions.addresses import get_address_parts
from ledgersync.functions.text import is_blank, normalize_alphanumeric
from ledgersync.operators.graphs import assign_clusters
from ledgersync.operators.joins import skew_join
from ledgersync.operators.similarity import expand_group_pairs, find_similar_pairs
from ledgersync.operators.spelling import build_one_edit_edges
from ledgersync.session import checkpoint


def cluster_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Return ``(account_id, cluster_id, cluster_size)`` for likely duplicate accounts.

    Two accounts are duplicates if they share a billing postal code and their names, normalised to
    alphanumerics, are within edit distance 1. Clusters are connected components of these pairs.
    """
    postal_code = trim("billing_address_postal_code")
    name = normalize_alphanumeric("name")
    normalized = checkpoint(
        accounts.select("id", postal_code, name).toDF("member", "area", "name")
    )
    normalized = normalized.filter((col("area") != "") & (col("name") != ""))
    distinct_names = normalized.select("area", "name").distinct()
    distinct_names = checkpoint(
        distinct_names.withColumn("node", monotonically_increasing_id())
    )
    members = skew_join(normalized, distinct_names, ["name", "area"], "inner").select(
        "member", "node"
    )
    clusters = assign_clusters(members, build_one_edit_edges(distinct_names))
    return clusters.filter(col("cluster_size") > 1).withColumnRenamed(
        "member", "account_id"
    )


def find_similar_accounts(accounts: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of accounts whose concatenated name and billing address are similar."""
    street, postal_code, city, _, _ = get_address_parts("billing").values()
    texts = accounts.filter(~is_blank("name") & ~is_blank(street)).select(
        col("id").alias("member"),
        lit("").alias("scope"),
        normalize_alphanumeric(concat_ws("", "name", street, postal_code, city)).alias(
            "text"
        ),
    )
    return find_similar_pairs(texts, threshold).toDF(
        "account_id_a", "account_id_b", "similarity"
    )


def find_similar_articles(articles: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of articles with different ids, the same price and similar descriptions.

    Repeated lines of the same listing do not count as a pair, so they are deduplicated first.
    """
    text = normalize_alphanumeric("description").alias("text")
    listing_key = struct("article_id", col("price").alias("scope"), text)
    lines = checkpoint(
        articles.select(listing_key.alias("group"), col("line_no").alias("member"))
    )
    listings = lines.select(
        col("group").alias("member"), "group.scope", "group.text"
    ).distinct()
    pairs = find_similar_pairs(listings, threshold)
    cross_article_pairs = checkpoint(
        pairs.filter(col("a.article_id") != col("b.article_id"))
    )
    return expand_group_pairs(cross_article_pairs, lines).toDF(
        "line_no_a", "line_no_b", "similarity"
    )
