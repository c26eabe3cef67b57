"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number

from ledgersync.llm.batches import map_texts
from ledgersync.llm.frames import unique_column_name
from ledgersync.llm.gray_index import PAGE_SIZE, find_linking_edges
from ledgersync.operators.graphs import connected_components
from ledgersync.operators.joins import skew_join, materialize_with_join_hint
from ledgersync.session import as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a BIGINT fingerprint whose bits are set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z are lowercased. Repeated shingles count each time.
    A text under ``shingle_words`` words is a single shingle, and one with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        digests = (
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(digests), np.int64))

    return map_texts(text, "long", lambda: fingerprint_batch)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row, including duplicate rows.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, so all null and empty texts share a cluster. ``component_id`` is the smallest
    non-null id in the connected component. Texts are never truncated, and other columns are
    ignored. Empty input gives empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return cluster_fingerprints(
        as_table(docs.select("doc_id", fingerprint)), max_distance
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``(doc_id, fingerprint)``.

    Fingerprints are deduplicated first, so large groups of exact duplicates add no search cost.
    """
    distinct = as_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    )
    components = connected_components(
        find_linking_edges(distinct, max_distance, page_size)
    )
    connected = as_table(distinct.join(components, col("fingerprint") == col("node")))
    min_ids = connected.groupBy("component").agg(
        F.min("component_id").alias("smallest")
    )
    relabelled = skew_join(connected, min_ids, "component").select(
        "fingerprint", "smallest"
    )
    clusters = distinct.join(relabelled, "fingerprint", "left").select(
        "fingerprint", coalesce("smallest", "component_id").alias("component_id")
    )
    return skew_join(fingerprints, clusters, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by ``cluster_near_duplicates``.

    The input schema is preserved, and rows with a null id are dropped. If several rows share a
    retained id, only one is kept: the first by ``text`` in descending order.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = (
        clusters.filter(col("doc_id") == col("component_id"))
        .select("doc_id")
        .distinct()
    )
    duplicate_flags = docs.groupBy("doc_id").agg((count("*") > 1).alias("is_repeated"))
    retained_ids = as_table(canonical_ids.join(duplicate_flags, "doc_id"))

    def filter_by_ids(ids: DataFrame) -> DataFrame:
        key_col = unique_column_name(docs, "kept_id")
        join_keys = materialize_with_join_hint(ids.select(col("doc_id").alias(key_col)))
        return docs.join(join_keys, col("doc_id") == col(key_col), "left_semi")

    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(desc("text"))
    ranked = filter_by_ids(retained_ids.filter("is_repeated")).withColumn(
        rank_col, row_number().over(window)
    )
    deduplicated = ranked.filter(col(rank_col) == 1).drop(rank_col)
    return filter_by_ids(retained_ids.filter("NOT is_repeated")).union(deduplicated)
