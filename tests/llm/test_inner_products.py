"""Tests for pruned top-k inner product search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ledgersync.llm import inner_products, queries, queries_sql
from ledgersync.llm.inner_products import quantize, top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, make_df

RESULT_COLUMNS = "query_id rank vec_id score"


def make_vectors(rows):
    return make_df("vec_id long, vector array<long>", rows)


def reference_top_k(query_rows, item_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, item)), vec_id)
            for vec_id, item in item_rows
        ]
        candidates = sorted(pair for pair in scored if pair[1] != query_id)
        for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, (
                -neg_score if -(2**63) <= -neg_score < 2**63 else None
            )


@pytest.mark.parametrize("block_rows", [25, 10_000])
def test_matches_brute_force_with_ties_and_heavily_duplicated_vector(block_rows):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-3, 4, (900, 6)) * rng.integers(1, 4, (900, 1))
    matrix[::3], matrix[10] = [9, 9, 9, -9, 0, 9], 0
    items = list(enumerate(matrix.tolist()))
    result_df = top_inner_products(
        make_vectors(items[::10]), make_vectors(items), 5, block_rows
    )
    assert_rows(result_df, RESULT_COLUMNS, reference_top_k(items[::10], items, 5))


def test_bounds_prune_most_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    spectrum = 300 * 0.7 ** np.arange(24) * rng.lognormal(0, 0.4, (5000, 1))
    rotation = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    matrix = (rng.normal(size=(5000, 24)) * spectrum @ rotation).astype(int)
    norms = np.linalg.norm(matrix, axis=1)
    items = pa.table(
        {"vec_id": range(5000), "vector": matrix.tolist(), "length": norms}
    )
    product_counts = []
    original_products = inner_products._products

    def spy_products(left, i, right, j):
        product_counts.append(len(i))
        return original_products(left, i, right, j)

    monkeypatch.setattr(inner_products, "_products", spy_products)
    search = inner_products._BlockSearch(
        np.linalg.svd(matrix, full_matrices=False)[2].T, 6, k=5
    )
    hits = search.tile(items[:50].append_column("floor", [[-(2**63)] * 50]), items)
    rows = list(enumerate(matrix.tolist()))
    reference_hits = reference_top_k(rows[:50], rows, 5)
    expected = {(query, item, score, None) for query, _, item, score in reference_hits}
    assert set(zip(*hits.to_pydict().values())) == expected
    assert sum(product_counts) < 0.02 * 50 * 5000


def test_handles_null_duplicate_and_ragged_vectors():
    large_value = 2**30
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2, 7]),
        (3, [large_value, 3]),
        (4, []),
        (5, [-1]),
        (8, [2**40]),
    ]
    ignored_rows = [(6, None), (7, [1, None]), (None, [5, 5]), (2, [0]), valid_rows[0]]
    df = with_conflicting_columns(
        make_vectors(valid_rows + ignored_rows), "length", "block", "place", "score"
    )
    assert_rows(
        top_inner_products(df, df, 9),
        RESULT_COLUMNS,
        reference_top_k(valid_rows, valid_rows, 9),
    )


@pytest.mark.parametrize("k", [2, 9])
def test_large_norm_vectors_are_ranked_exactly(k):
    max_long = 2**63 - 1
    matrix = [
        [256, 0],
        [3, -250],
        [256 * 10**7, 0],
        [max_long, 1],
        [max_long, 2],
        [max_long, max_long],
        [max_long, -max_long],
    ]
    rows = list(enumerate([*matrix, [-max_long - 1, -max_long], [1, 0]]))
    result_df = top_inner_products(
        make_vectors(rows), make_vectors(rows), k, block_rows=4
    )
    assert_rows(result_df, RESULT_COLUMNS, reference_top_k(rows, rows, k))


def test_empty_queries_or_items_return_no_rows():
    non_empty_df = make_vectors([(1, [1, 2])])
    empty_df = make_vectors([])
    assert top_inner_products(non_empty_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, non_empty_df, 3).isEmpty()


def test_quantize_floors_values_and_maps_non_finite_to_null():
    rows = [
        ([0.5, -0.001, 0.0],),
        ([math.nan, math.inf, -math.inf, None, 1e30],),
        (None,),
    ]
    quantized_df = make_df("x array<float>", rows).select(quantize("x", 256).alias("x"))
    assert_rows(quantized_df, "x", [([128, -1, 0],), ([None] * 5,), (None,)])


def test_nearest_embeddings_query_matches_reference_sql(spark, samples):
    connection = duckdb.connect()
    connection.read_parquet(f"{samples}/sf0.01/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries_sql.NEAREST_EMBEDDINGS).fetchall()
    assert expected
    assert_rows(
        queries.nearest_embeddings(spark, f"{samples}/sf0.01"), RESULT_COLUMNS, expected
    )
