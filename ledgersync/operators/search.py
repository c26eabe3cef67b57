"""Batch catalog search with n-gram candidate filtering.

Testing every term against every line would be quadratic. A line can only match if it contains
every n-gram of the term's words, so each term is joined to the lines on whichever of its n-grams
is rarest in the catalog, and only those candidates are tested. There are no false negatives, and
the cost scales with the number of candidates instead of the size of the cross join.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    col,
    count,
    explode,
    flatten,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgersync.functions.columns import evaluate_once, estimate_total_bytes
from ledgersync.functions.patterns import matches_pattern, plan_pattern
from ledgersync.functions.terms import normalize_query, term_or_empty, contains_in_order
from ledgersync.functions.text import fold_case, words
from ledgersync.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    prefilter_by_keys,
    skew_join,
    materialize_with_join_hint,
    union_by_name,
    tiled_join,
)
from ledgersync.session import as_table, checkpoint, repartition_for_fanout

# Long n-grams stay selective as the catalog grows; short ones are needed for short words.
NGRAM_WIDTHS = [0, 1, 2, 4, 6, 8, 12]
# N-grams narrower than this are only looked up if the term has no wider ones.
_SELECTIVE_WIDTH = 4
# Estimated row size of an n-gram: a 64-bit hash plus, at most, a count.
_NGRAM_BYTES = 24
# Up to this many n-grams are pushed down to Parquet as an IN filter, skipping the rest of the index.
_GRAMS_BY_NAME = 1000


class IndexedCatalog(NamedTuple):
    """The ``articles`` and their inverted n-gram index, ``postings``, as ``(gram, line_no)``."""

    articles: DataFrame
    postings: DataFrame


Catalog = DataFrame | IndexedCatalog


def index_catalog(articles: DataFrame) -> IndexedCatalog:
    """Build a reusable n-gram index of the catalog. A one-off search is faster without it.

    Each task indexes a bounded share of the lines into its own sorted file. Partitioning the
    postings by n-gram instead would cause skew, sending every line to the task of a common letter.
    """
    articles = as_table(articles)
    n_characters = articles.agg(zeroifnull(F.sum(length("line")))).first()[0]
    postings = _occurrences(
        articles, NGRAM_WIDTHS, n_characters * len(NGRAM_WIDTHS)
    ).distinct()
    return IndexedCatalog(articles, as_table(postings.sortWithinPartitions("gram")))


def find_matches(
    requests: DataFrame, articles: Catalog, regex: bool = False
) -> DataFrame:
    """Return each distinct normalized ``query`` in the requests with every article it matches.

    A term's words must occur in the raw line in order, ignoring case; a blank term matches every
    article. Words are literals or, with ``regex``, parts of a POSIX basic regular expression. A
    malformed pattern matches nothing. Requests with the same query share one set of matches.
    """
    queries = requests.select(normalize_query("term", regex).alias("query")).distinct()
    matches = (
        _find_regex_matches(queries, articles)
        if regex
        else _find_literal_matches(queries, articles)
    )
    return matches.select("query", *_get_catalog_articles(articles).columns)


def search_articles(
    requests: DataFrame, articles: DataFrame, regex: bool = False
) -> DataFrame:
    """Like ``find_matches``, but return the matches for each distinct raw ``term``."""
    terms = requests.select(term_or_empty("term").alias("term")).distinct()
    term_queries = terms.withColumn("query", normalize_query("term", regex))
    matches = find_matches(requests, articles, regex).join(term_queries, "query")
    return matches.select("term", *articles.columns)


def _words(text: Column | str) -> Column:
    """Tokenize text into distinct words, plus an empty word so blank terms match every line."""
    return array_append(array_distinct(words(text, "^ ;")), "")


def _ngram_offsets(word: Column, width: Column) -> Column:
    """Return the 1-based n-gram start positions in a word of at least ``width`` characters."""
    return sequence(lit(1), length(word) - width + 1)


def _hash_ngram(word: Column, start: Column, width: Column) -> Column:
    return xxhash64(word.substr(start, width)).alias("gram")


def _extract_query_ngrams(queries: DataFrame) -> DataFrame:
    """Return ``(query_id, width, gram)`` for the widest n-grams of each word in ``needles``.

    One row per query also carries the query's other columns in the ``search`` struct.
    """

    def max_width(word: Column) -> Column:
        return array_max(
            F.filter(lit(NGRAM_WIDTHS), lambda width: width <= length(word))
        )

    def build_ngrams(word: Column, width: Column) -> Column:
        starts = when(
            width >= col("least_width"), _ngram_offsets(word, width)
        ).otherwise(array())
        return transform(
            starts, lambda n: struct(width.alias("width"), _hash_ngram(word, n, width))
        )

    search = struct(*queries.drop("needles").columns).alias("search")
    all_ngrams = flatten(zip_with("words", "widths", build_ngrams))
    return (
        queries.select(search, _words("needles").alias("words"))
        .withColumn("query_id", monotonically_increasing_id())
        .withColumn("widths", transform("words", max_width))
        .withColumn("least_width", least(array_max("widths"), lit(_SELECTIVE_WIDTH)))
        .select("query_id", "search", posexplode(all_ngrams).alias("place", "wanted"))
        .withColumn("search", when(col("place") == 0, col("search")))
        .select("query_id", "wanted.*", "search")
    )


def _get_catalog_articles(catalog: Catalog) -> DataFrame:
    return catalog.articles if isinstance(catalog, IndexedCatalog) else catalog


def _occurrences(articles: DataFrame, widths: list[int], n_grams: int = 0) -> DataFrame:
    """Return ``(gram, line_no)`` for the given widths, with enough partitions for ``n_grams`` rows."""
    word, width = col("word"), col("width")
    return (
        repartition_for_fanout(
            articles.select("line_no", "line"), "line_no", n_rows=n_grams
        )
        .select("line_no", explode(_words(fold_case("line"))).alias("word"))
        .withColumn("width", explode(lit(widths)))
        .filter((width <= length(word)) & ((width > 0) | (word == "")))
        .withColumn("start", explode(_ngram_offsets(word, width)))
        .select(_hash_ngram(word, col("start"), width), "line_no")
    )


def _get_posting_lists(
    catalog: Catalog, query_ngrams: DataFrame, n_bytes: Mapping[int, int]
) -> DataFrame:
    """Return ``(gram, line_no)`` for each of the distinct ``query_ngrams`` and line containing it.

    ``n_bytes`` maps each width to the size of its query n-grams. Without an index, only those
    widths are extracted from the lines. Narrow n-grams make up most rows, but the queries use few
    distinct ones, so they are filtered map-side with a broadcast join.
    """

    def filter_to_query_ngrams(occurrences: DataFrame, widths: list[int]) -> DataFrame:
        keys = query_ngrams.filter(col("width").isin(widths)).select("gram")
        keys = broadcast_if_small(keys, sum(map(n_bytes.get, widths)))
        return skew_join(occurrences, keys, "gram", "left_semi")

    widths = sorted(n_bytes)
    if isinstance(catalog, IndexedCatalog):
        if sum(n_bytes.values()) > _GRAMS_BY_NAME * _NGRAM_BYTES:
            return filter_to_query_ngrams(catalog.postings, widths)
        ngram_rows = query_ngrams.select("gram").take(_GRAMS_BY_NAME)
        return catalog.postings.filter(
            col("gram").isin([row.gram for row in ngram_rows])
        )
    n_broadcastable = sum(
        total <= BROADCAST_BYTES for total in accumulate(map(n_bytes.get, widths))
    )
    batches = filter(None, (widths[:n_broadcastable], widths[n_broadcastable:]))
    return union_by_name(
        filter_to_query_ngrams(_occurrences(catalog, batch), batch) for batch in batches
    ).distinct()


def _near_hits(queries: DataFrame, catalog: Catalog) -> DataFrame:
    """Join each query to the candidate articles containing the rarest n-gram of its ``needles``.

    The result has the remaining columns of both sides, plus the case-folded line as ``text``.
    """
    query_ngrams = checkpoint(_extract_query_ngrams(queries))
    distinct_ngrams = checkpoint(
        query_ngrams.groupBy("width", "gram").agg(
            estimate_total_bytes().alias("n_bytes")
        )
    )
    sizes = distinct_ngrams.groupBy("width").agg(count("*"), F.sum("n_bytes"))
    width_stats = sizes.take(len(NGRAM_WIDTHS))
    ngram_bytes = {
        width: n_grams * _NGRAM_BYTES for width, n_grams, _ in width_stats
    } or {0: 0}
    search_bytes = sum(n_bytes for _, _, n_bytes in width_stats)
    postings = checkpoint(_get_posting_lists(catalog, distinct_ngrams, ngram_bytes))

    frequencies = broadcast_if_small(
        postings.groupBy("gram").count(), sum(ngram_bytes.values())
    )
    rarest = F.min(struct(zeroifnull("count").alias("n_lines"), "gram")).alias("rarest")
    keyed_queries = (
        skew_join(query_ngrams, frequencies, "gram")
        .groupBy("query_id")
        .agg(rarest, F.max("search").alias("search"))
        .select("rarest.*", "search.*")
        .filter(col("n_lines") > 0)
    )
    if search_bytes <= BROADCAST_BYTES:
        searches = broadcast_if_small(keyed_queries.drop("n_lines"), search_bytes)
        candidates = postings.join(searches, "gram")
    else:
        # The empty n-gram, used for queries with no required literal, is a hot key on both sides.
        keyed_queries = checkpoint(keyed_queries)
        key_counts = keyed_queries.groupBy("gram", "n_lines").count()
        filtered_postings = prefilter_by_keys(postings, keyed_queries, "gram")
        candidates = tiled_join(
            filtered_postings, keyed_queries.drop("n_lines"), "gram", key_counts
        )
    if isinstance(catalog, IndexedCatalog):
        # Avoid shuffling the whole catalog for a small batch of searches.
        candidates = materialize_with_join_hint(candidates)
    return candidates.join(
        _get_catalog_articles(catalog).withColumn("text", fold_case("line")), "line_no"
    )


def _find_literal_matches(queries: DataFrame, catalog: Catalog) -> DataFrame:
    candidates = _near_hits(queries.withColumn("needles", col("query")), catalog)
    return candidates.filter(contains_in_order(col("text"), col("query")))


def _find_regex_matches(queries: DataFrame, catalog: Catalog) -> DataFrame:
    """Generate candidates for each regex alternative, then test them against the full pattern."""
    searches = queries.withColumn("plan", plan_pattern(col("query"))).select(
        "query",
        "plan.java",
        explode(transform("plan.needles", fold_case)).alias("needles"),
    )
    # Sort so each pattern is compiled once per task. The generator in evaluate_once prevents the
    # filter from being pushed below the sort.
    candidates = (
        _near_hits(searches, catalog).drop("text").sortWithinPartitions("query")
    )
    is_match = matches_pattern(*map(col, ("line", "query", "java")))
    evaluated = candidates.select("*", evaluate_once({"is_hit": is_match}))
    return evaluated.filter("is_hit").dropDuplicates(["query", "line_no"])
