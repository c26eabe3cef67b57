"""Exact edit-distance matching using equi-joins on deletion, segment and wildcard keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    floor,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    xxhash64,
)

from ledgersync.functions.columns import alias_columns
from ledgersync.operators.joins import skew_join
from ledgersync.session import checkpoint, repartition_for_fanout

# Terms up to this length are matched on deletion variants. Longer terms have too many variants,
# but their segments are long enough to be selective join keys.
_SHORT_TERM_LENGTH = 16


def _split_at(
    text: str, prefix_length: Column, n_skipped: Column | int
) -> tuple[Column, Column]:
    """Return the first ``prefix_length`` characters and the suffix after ``n_skipped`` more."""
    return left(text, prefix_length), substr(text, prefix_length + n_skipped + 1)


def _deletion_keys(words: DataFrame, n_deletions: int) -> DataFrame:
    """Return ``(word, key)`` for each variant with up to ``n_deletions`` characters deleted."""
    variants = words.withColumns({"variant": col("word"), "place": lit(0)})
    for _ in range(n_deletions):
        # Deleting left to right generates each combination once; the last position is a no-op.
        positions = explode(sequence("place", F.length("variant")))
        shortened = concat(*_split_at("variant", col("place"), 1))
        variants = variants.withColumn("place", positions).withColumn(
            "variant", shortened
        )
    return variants.select("word", xxhash64("variant").alias("key"))


def _segment_keys(words: DataFrame, n_segments: int, tolerance: int) -> DataFrame:
    """Return ``(word, key)`` per equal-sized segment, varying length and offset by ``tolerance``."""
    offsets = explode(sequence(lit(-tolerance), lit(tolerance)))
    start, end = (
        floor(col("length") * (col("piece") + side) / n_segments).cast("int")
        for side in (0, 1)
    )
    segment = substr("word", start + col("shift") + 1, end - start)
    return (
        words.withColumn("surplus", offsets)
        .withColumn("length", F.length("word") - col("surplus"))
        .withColumn("shift", offsets)
        .withColumn("piece", explode(sequence(lit(0), lit(n_segments - 1))))
        .select("word", xxhash64("length", "piece", segment).alias("key"))
    )


def edit_distance_join(
    terms: DataFrame, vocabulary: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(term, word, distance)`` for all pairs at most ``max_distance`` edits apart.

    Two such words become equal after at most ``max_distance`` deletions from each (symmetric
    delete). They also share a segment if one is split into more segments than there are edits
    (pigeonhole principle). Either property provides a join key.
    """

    def build_join_keys(words: DataFrame, tolerance: int) -> DataFrame:
        words = repartition_for_fanout(words.toDF("word"), "word")
        length = F.length("word")
        short_keys = _deletion_keys(
            words.filter(length <= _SHORT_TERM_LENGTH + tolerance), max_distance
        )
        long_keys = _segment_keys(
            words.filter(length > _SHORT_TERM_LENGTH - tolerance),
            max_distance + 1,
            tolerance,
        )
        return short_keys.union(long_keys)

    term_keys = build_join_keys(terms, 0).withColumnRenamed("word", "term")
    candidates = term_keys.join(
        build_join_keys(vocabulary, max_distance).hint("merge"), "key"
    )
    distance = levenshtein("term", "word", max_distance).alias("distance")
    return (
        candidates.select("term", "word", distance)
        .filter(col("distance") >= 0)
        .distinct()
    )


def build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` connecting ``(node, area, name)`` rows one edit apart within an area.

    Names matching the same single-wildcard pattern are all within one edit of each other, so each
    is linked to the smallest node for that pattern instead of generating all pairs.
    """
    candidates = repartition_for_fanout(
        _filter_shared_prefix_or_suffix(names), "area", "name"
    )
    prefix, suffix = _split_at("name", col("place"), col("replaced"))
    # Use two hashes, since a single one would collide across billions of patterns.
    fingerprint = {
        "one": xxhash64("area", prefix, suffix),
        "two": xxhash64(suffix, prefix, "area"),
    }
    patterns = checkpoint(
        candidates.withColumn("replaced", explode(lit([0, 1])))
        .withColumn(
            "place", explode(sequence(lit(0), F.length("name") - col("replaced")))
        )
        .select("node", *alias_columns(fingerprint))
    )
    join_keys = list(fingerprint)
    pattern_stats = patterns.groupBy(join_keys).agg(
        F.min("node").alias("b"), count("*").alias("n")
    )
    edges = skew_join(
        patterns, pattern_stats.filter(col("n") > 1).hint("merge"), join_keys, "inner"
    )
    return edges.select(col("node").alias("a"), "b")


def _filter_shared_prefix_or_suffix(names: DataFrame) -> DataFrame:
    """Keep names that share a prefix or suffix within their area, as one edit leaves a half intact."""
    blocking_keys = [
        xxhash64(
            "area",
            lit(side),
            slice_fn("name", ((F.length("name") - length_delta) / 2).cast("int")),
        )
        for side, slice_fn in enumerate((left, right))
        for length_delta in (0, 1)
    ]
    keyed = names.withColumn("half", explode(array_distinct(array(*blocking_keys))))
    shared_keys = keyed.groupBy("half").count().filter(col("count") > 1)
    return skew_join(keyed, shared_keys, "half", "left_semi").drop("half").distinct()
