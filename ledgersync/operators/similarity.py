"""Near-duplicate text detection by trigram similarity, without an all-pairs comparison.

Identical texts are deduplicated first. The rest are bucketed by MinHash LSH band, a bitmap filter
prunes most false positives, and exact similarity is computed for the remaining candidates. Hot
buckets are split on rare trigrams instead of truncated, which drops no qualifying pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from ledgersync.functions.columns import evaluate_once, estimate_total_bytes
from ledgersync.functions.sketches import (
    choose_lsh_bands,
    may_reach_threshold,
    build_trigram_sketch,
)
from ledgersync.functions.text import jaccard_similarity, extract_char_ngrams
from ledgersync.operators.joins import (
    broadcast_if_small,
    skew_join,
    split_by_keys,
    union_by_name,
    tiled_join,
)
from ledgersync.session import checkpoint, repartition_for_fanout

# Buckets with more than roughly this many texts are split before pairs are generated.
HOT_BUCKET_SIZE = 128
# Fraction of texts sampled to detect hot buckets. Affects performance only, never the result.
_PROBE_FRACTION = 1 / 16

# The only per-text columns carried into the bucket join.
_SUMMARY_COLUMNS = ("group", "size", "low", "high")


def find_similar_pairs(
    df: DataFrame, threshold: float, recall: float = 0.995
) -> DataFrame:
    """Return ``(a, b, similarity)``, ``a < b``, for similar ``(member, scope, text)`` rows per scope.

    Similarity is the Jaccard index of the texts' trigrams. A pair exactly at the threshold is
    found with probability ``recall``, and more similar pairs with higher probability. Pairs with
    identical trigram sets are always found.
    """
    df = checkpoint(df.select("member", "scope", "text")).filter(length("text") >= 3)
    distinct_texts = repartition_for_fanout(df.groupBy("scope", "text").count(), "text")
    texts = checkpoint(
        distinct_texts.withColumn("group", monotonically_increasing_id())
    )

    candidates = _generate_candidate_pairs(texts, threshold, recall)
    for side in ("a", "b"):
        side_texts = texts.select("group", struct("scope", "text")).toDF(
            side, f"side_{side}"
        )
        candidates = skew_join(candidates, side_texts, side, "inner")
    scored = (
        candidates.filter(col("side_a.scope") == col("side_b.scope"))
        .withColumns(
            {
                f"grams_{side}": extract_char_ngrams(f"side_{side}.text", 3)
                for side in ("a", "b")
            }
        )
        .select(
            "a",
            "b",
            evaluate_once({"similarity": jaccard_similarity("grams_a", "grams_b")}),
        )
    )
    exact_duplicates = texts.filter(col("count") > 1).select("group", "group", lit(1.0))
    pairs = checkpoint(
        scored.filter(col("similarity") >= threshold).union(exact_duplicates)
    )

    matched_groups = pairs.select(explode(array("a", "b")).alias("group")).distinct()
    members = skew_join(
        df, texts.join(matched_groups, "group"), ["text", "scope"], "inner"
    )
    return expand_group_pairs(pairs, checkpoint(members.select("group", "member")))


def expand_group_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand ``(a, b, similarity)`` group pairs into member pairs using ``(group, member)`` rows.

    A group paired with itself yields each pair of its members once.
    """
    left_members = members.toDF("a", "first")
    right_members = members.toDF("b", "second")
    expanded = tiled_join(
        skew_join(left_members, pairs, "a", "inner"), right_members, "b"
    )
    unique_pairs = expanded.filter(
        (col("a") != col("b")) | (col("first") < col("second"))
    )
    return unique_pairs.select(*_canonical_pair("first", "second"), "similarity")


def _canonical_pair(left: str, right: str) -> tuple[Column, Column]:
    return least(left, right).alias("a"), greatest(left, right).alias("b")


def _generate_candidate_pairs(
    texts: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return the distinct group pairs ``(a, b)`` that share an LSH bucket and pass the bitmap filter."""
    max_scope_size = texts.groupBy("scope").count().agg(F.max("count")).first()[0]
    sketch = build_trigram_sketch(
        "text", choose_lsh_bands(max_scope_size or 0, threshold, recall)
    )
    size = (length("text") - 2).alias("size")
    sketches = texts.withColumn("sketch", sketch).select(
        "group", "scope", size, "sketch.*"
    )
    sketches = checkpoint(sketches)

    def assign_buckets(df: DataFrame) -> DataFrame:
        banded = df.withColumn("band", explode("bands"))
        return banded.select(
            xxhash64("scope", "band").alias("bucket"), *_SUMMARY_COLUMNS
        )

    sample_counts = (
        assign_buckets(sketches.sample(_PROBE_FRACTION, seed=0))
        .groupBy("bucket")
        .count()
    )
    hot_buckets = checkpoint(
        sample_counts.filter(col("count") > HOT_BUCKET_SIZE * _PROBE_FRACTION)
    )
    n_bytes = hot_buckets.agg(estimate_total_bytes()).first()[0]
    hot_df, cold_df = split_by_keys(
        assign_buckets(sketches), broadcast_if_small(hot_buckets, n_bytes), "bucket"
    )

    same_bucket_pairs = cold_df.alias("x").join(
        cold_df.alias("y").hint("merge"), "bucket"
    )
    candidate_dfs = [same_bucket_pairs.filter("x.group < y.group")]
    if n_bytes:
        candidate_dfs.append(_join_hot_buckets(hot_df, texts, threshold))
    return union_by_name(
        df.filter(may_reach_threshold("x", "y", threshold)).select(
            *_canonical_pair("x.group", "y.group")
        )
        for df in candidate_dfs
    ).distinct()


def _join_hot_buckets(
    hot_df: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Self-join the texts in each hot bucket, aliased ``x`` and ``y``, on a shared rare trigram."""
    hot_df = checkpoint(hot_df).hint("merge")
    rare_trigrams = _select_rarest_trigrams(
        texts.join(hot_df, "group", "left_semi"), threshold
    )
    sub_bucket = xxhash64("bucket", "gram").alias("bucket")
    entries = checkpoint(
        hot_df.join(rare_trigrams, "group").select(
            sub_bucket, *_SUMMARY_COLUMNS, "is_early"
        )
    )
    pairs = tiled_join(
        entries.filter("is_early").alias("x"), entries.alias("y"), "bucket"
    )
    return pairs.filter("x.group != y.group")


def _select_rarest_trigrams(texts: DataFrame, threshold: float) -> DataFrame:
    """Return ``(group, gram, is_early)`` for each text's rarest trigrams, for prefix filtering.

    ``is_early`` marks the indexing prefix. Two qualifying texts always share a trigram that is in
    the indexing prefix of the shorter text (Xiao et al. 2008).
    """
    trigrams = repartition_for_fanout(texts, "group").select(
        "group", explode(extract_char_ngrams("text", 3)).alias("gram")
    )
    ranked = (
        skew_join(trigrams, trigrams.groupBy("gram").count(), "gram")
        .groupBy("group")
        .agg(sort_array(collect_list(struct("count", "gram")))["gram"].alias("grams"))
        .select(
            "group",
            F.size("grams").alias("n"),
            posexplode("grams").alias("rank", "gram"),
        )
    )

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return col("n") - col("rank") >= col("n") * min_overlap_ratio - 1e-9

    in_indexing_prefix = is_in_prefix(2 * threshold / (1 + threshold)).alias("is_early")
    return ranked.filter(is_in_prefix(threshold)).select(
        "group", "gram", in_indexing_prefix
    )
