"""Tests for SimHash fingerprints and the Gray-code index against brute-force references."""

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, shiftleft, xxhash64

from ledgersync.llm import queries
from ledgersync.llm.gray_index import (
    _find_candidate_page_pairs,
    _build_pages,
    find_close_pairs,
    gray_rank,
)
from ledgersync.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
    simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, make_df


def reference_simhash(text, width=3):
    words = split_words(ascii_lower(text))
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    is_set = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if is_set[bit])


def reference_cluster_labels(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64).tolist()


def generate_clustered_fingerprints(n, seed=0):
    """Generate random walks that flip up to five bits per step, plus one dense cluster."""
    rng = np.random.default_rng(seed)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < n:
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(6), replace=False)
        )
        random_fingerprint = int(rng.integers(2**64, dtype=np.uint64))
        fingerprints.append(
            random_fingerprint if rng.random() < 0.1 else fingerprints[-1] ^ flip_mask
        )
    dense_cluster = (
        rng.integers(2**64, size=n // 4, dtype=np.uint64) & 0x8421_0842_1084_2108
    )
    return fingerprints + dense_cluster.tolist()


@pytest.mark.parametrize("width", [1, 3, 5])
def test_simhash_matches_reference(width):
    texts = [*EDGE_CASE_TEXTS, prose(0), prose(1, 70_000 if width == 3 else 10)]
    result_df = make_documents(texts).withColumn("value", simhash("text", width))
    expected = to_signed_int64([reference_simhash(text, width) for text in texts])
    assert_rows(result_df, "doc_id value", enumerate(expected))


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes_df = spark.range(256).select(shiftleft("id", 56).alias("code"))
    sorted_codes = np.array(
        [row.code for row in codes_df.orderBy(gray_rank(col("code"))).collect()]
    )
    hamming_distances = np.bitwise_count(
        (sorted_codes[1:] ^ sorted_codes[:-1]).view(np.uint64)
    )
    assert sorted_codes[0] == 0 and set(hamming_distances) == {1}


def test_pruning_within_pages_has_no_false_negatives():
    fingerprints = np.array(generate_clustered_fingerprints(1500), np.uint64)
    left = np.sort(fingerprints[::2])
    right = np.sort(fingerprints[1::6])
    pairs = {
        pair
        for block in find_close_pairs(left, right, 3, False)
        for pair in zip(*block)
    }
    diff_bits = left[:, None] ^ right
    is_close = (np.bitwise_count(diff_bits) <= 3) & (
        np.bitwise_count(diff_bits >> 32) <= 1
    )
    assert pairs == set(zip(*np.nonzero(is_close))) and len(pairs) > 100


def test_internal_nodes_prune_most_page_pairs(spark):
    fingerprints_df = spark.range(64_000).select(xxhash64("id").alias("fingerprint"))
    pairs_df = _find_candidate_page_pairs(
        _build_pages(fingerprints_df, 64_000, 64).drop("keys"), 1000, max_distance=3
    )
    assert 2 * 1000 < pairs_df.count() < 0.05 * 1000 * 1000


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(3, 40), (3, 10_000), (4, 300), (0, 300)]
)
def test_clusters_match_reference(max_distance, page_size):
    fingerprints = generate_clustered_fingerprints(1200)
    fingerprints_df = make_df(
        "doc_id long, fingerprint long", enumerate(to_signed_int64(fingerprints))
    )
    clusters_df = cluster_fingerprints(fingerprints_df, max_distance, page_size)
    expected = reference_cluster_labels(fingerprints, max_distance)
    assert_rows(clusters_df, "doc_id component_id", enumerate(expected))


def test_deduplication_keeps_one_row_per_cluster(as_if_large):
    original = prose(0, 4000)
    rows = [
        (5, original),
        (3, original.upper()),
        (4, original + " more"),
        (8, None),
        (7, " "),
    ]
    rows += [(1, prose(1)), (1, prose(1)), (None, prose(2))]
    rows += [(doc_id, "a third of all rows") for doc_id in range(100, 400)]
    docs_df = with_conflicting_columns(
        make_df("doc_id long, text string", rows), "kept_id", "place", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df, "doc_id place", [(doc_id, "mine") for doc_id in (1, 3, 7, 100)]
    )


def test_empty_input_produces_no_clusters():
    assert cluster_near_duplicates(make_documents([])).isEmpty()


def test_near_copies_query_matches_reference(spark, samples):
    docs = sorted(queries.read(spark, f"{samples}/sf0.001", "documents").collect())
    fingerprints = [reference_simhash(row.text) for row in docs]
    expected = [
        (row.doc_id, f"{fingerprint:016x}", docs[min_index].doc_id)
        for row, fingerprint, min_index in zip(
            docs, fingerprints, reference_cluster_labels(fingerprints)
        )
    ]
    clusters_df = queries.near_copies(spark, f"{samples}/sf0.001")
    assert_rows(clusters_df, "doc_id fingerprint component_id", expected)
