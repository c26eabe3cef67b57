"""Exact top-k maximum inner product search over integer vectors.

Items are scanned by descending norm, and a query terminates early once the product of the norms
falls below its k-th score. Until then, each pair gets a partial inner product over the leading
singular vectors, and the Cauchy-Schwarz inequality bounds the remainder (Li et al. 2017). Only pairs
that survive this pruning are scored exactly, in integer arithmetic. Queries and items are joined
block by block, and neither side is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from ledgersync.operators.joins import skew_join
from ledgersync.operators.ordered import with_row_number
from ledgersync.session import as_table

BLOCK_ROWS = 8192
# Partial inner products use the leading singular vectors that hold this fraction of the items' energy.
_HEAD_ENERGY = 0.8
# Each round grows the total item blocks covered by this factor and is pruned by earlier results.
_WAVE_GROWTH = 16
# Upper bounds are padded by this fraction of the product of the norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-9
_ITEM_BATCH_SIZE = 256
_PRODUCT_BATCH_SIZE = 2**20
_NO_LOWER_BOUND = -(2**63)
# An inner product cannot overflow 64 bits if the product of the norms is at most this value.
_MAX_SAFE_PRODUCT = 2.0**62
# Scores are clamped to 64 bits. Any overflow is stored in the ``excess`` column, in this many bytes.
_OVERFLOW_BYTES = 20
_HITS_SCHEMA = "query_id long, vec_id long, score long, excess binary"


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to floor(scale * x), or to null if it is null, not finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` items, or all if fewer.

    Both inputs have a BIGINT ``vec_id`` and an integer array ``vector``. A query never matches the
    item with its own id, and ties go to the smaller id. Short vectors are zero-padded. Duplicate ids
    are resolved by keeping the maximum vector. Rows with a null id, vector or component are dropped.
    A score outside the BIGINT range is ranked exactly but returned as null. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among duplicate vectors, only the k + 1 smallest ids can appear in any result.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    items = (
        _filter_valid_vectors(items)
        .withColumn("place", duplicate_rank)
        .filter(col("place") <= k + 1)
    )
    items, n_blocks, width = _assign_blocks(items.drop("place"), "block", block_rows)
    queries, _, _ = _assign_blocks(
        _filter_valid_vectors(queries), "query_block", block_rows
    )
    search = _BlockSearch(*_compute_singular_vectors(items, width), k)
    max_norms = items.groupBy("block").agg(F.max("length").alias("longest"))
    top_k = _select_top_k(items.sparkSession.createDataFrame([], _HITS_SCHEMA), k)
    start = 0
    while start < n_blocks:
        end = min(max(1, start * _WAVE_GROWTH), n_blocks)
        candidates = _select_candidate_blocks(
            queries, top_k.filter(col("rank") == k), max_norms, range(start, end)
        )
        tile_keys = ("query_block", "block")
        candidate_items = items.join(
            as_table(candidates.select(*tile_keys).distinct()), "block"
        )
        tiles = candidates.groupBy(*tile_keys).cogroup(
            candidate_items.groupBy(*tile_keys)
        )
        hits = tiles.applyInArrow(
            lambda query_block, item_block: search.tile(query_block, item_block),
            _HITS_SCHEMA,
        )
        top_k = as_table(_select_top_k(hits.unionByName(top_k.drop("rank")), k))
        start = end
    return top_k.withColumn("score", when(isnull("excess"), col("score"))).drop(
        "excess"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return valid ``(vec_id, vector, length)`` rows, deduplicated by id. ``length`` is the L2 norm."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(isnotnull("vec_id") & isnotnull(squared_norm))
    deduped = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduped.withColumn("length", sqrt(squared_norm))


def _assign_blocks(
    rows: DataFrame, name: str, block_rows: int
) -> tuple[DataFrame, int, int]:
    """Assign blocks by descending norm. Return the rows, block count and maximum vector dimension."""
    keyed = rows.withColumn("shortness", -col("length"))
    numbered = with_row_number(keyed, ["shortness", "vec_id"], "place")
    blocks = numbered.select(
        *rows.columns, floor((col("place") - 1) / block_rows).alias(name)
    )
    n_blocks, width = blocks.agg(F.max(name) + 1, F.max(size("vector"))).first()
    return blocks, n_blocks or 0, width or 1


def _select_candidate_blocks(
    queries: DataFrame, kth_hits: DataFrame, max_norms: DataFrame, blocks: range
) -> DataFrame:
    """Pair each query with the item blocks that may reach its ``floor``, the current k-th score."""
    thresholds = kth_hits.select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    query_block_pairs = queries.join(thresholds, "vec_id", "left").withColumns(
        {
            "floor": coalesce("floor", lit(_NO_LOWER_BOUND)),
            "block": explode(sequence(lit(blocks[0]).cast("long"), lit(blocks[-1]))),
        }
    )
    may_reach_threshold = col("length") * col("longest") * (
        1 + _BOUND_TOLERANCE
    ) >= col("floor")
    return skew_join(query_block_pairs, max_norms, "block").filter(may_reach_threshold)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    overflow = coalesce("excess", lit(_to_sortable_bytes(0)))
    score_window = Window.partitionBy("query_id").orderBy(
        desc("score"), overflow.desc(), "vec_id"
    )
    rank = row_number().over(score_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score", "excess").filter(
        col("rank") <= k
    )


def _to_sortable_bytes(overflow: int) -> bytes:
    """Encode a signed integer as bytes that preserve its sort order."""
    return (overflow + 256**_OVERFLOW_BYTES // 2).to_bytes(_OVERFLOW_BYTES, "big")


def _with_clamped_scores(hits: pa.Table, scores: np.ndarray) -> pa.Table:
    """Append a ``score`` column clamped to 64 bits and an ``excess`` column for any overflow."""
    limits = np.iinfo(np.int64)
    overflow = np.full(len(scores), None)
    clamped = np.clip(scores, limits.min, limits.max)
    for row in np.flatnonzero(scores != clamped):
        overflow[row] = _to_sortable_bytes(scores[row] - clamped[row])
    hits = hits.append_column("score", pa.array(clamped, pa.int64()))
    return hits.append_column("excess", pa.array(overflow, pa.binary()))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors, padded or truncated to ``width``. Truncated components would only multiply zeros."""
    vectors = pc.list_slice(vectors, 0, width)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _compute_gram_entries(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        vectors = _to_matrix(batch["vector"], width).astype(float)
        gram += vectors.T @ vectors
    rows, columns = np.nonzero(np.tril(gram))
    yield pa.record_batch(
        [rows, columns, gram[rows, columns]], ["row", "column", "value"]
    )


def _compute_singular_vectors(items: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, largest first, and how many cover ``_HEAD_ENERGY``."""
    gram_entries = items.select("vector").mapInArrow(
        partial(_compute_gram_entries, width=width),
        "row long, column long, value double",
    )
    rows, columns, values = (
        gram_entries.groupBy("row", "column").sum("value").toArrow().columns
    )
    gram = np.zeros((width, width))
    gram[rows.to_numpy(), columns.to_numpy()] = values.to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="L")
    n_head = 1 + int(
        np.searchsorted(eigenvalues[::-1].cumsum(), _HEAD_ENERGY * eigenvalues.sum())
    )
    return eigenvectors[:, ::-1].copy(), n_head


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search of one item block for one block of queries."""

    rotation: np.ndarray
    n_head: int
    k: int

    def tile(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending")])
        query_matrix, item_matrix = (
            _to_matrix(side["vector"], len(self.rotation)) for side in (queries, items)
        )
        query_norms = queries["length"].to_numpy()
        item_norms = items["length"].to_numpy()
        query_heads = self._heads(query_matrix, query_norms)
        item_heads = self._heads(item_matrix, item_norms)
        thresholds = queries["floor"].to_numpy()
        item_ids = items["vec_id"].to_numpy()
        # Rounding to float is monotonic, so rounded thresholds never reject a qualifying score.
        thresholds = np.where(thresholds == _NO_LOWER_BOUND, -np.inf, thresholds)
        top_k, start = np.empty((3, 0), np.int64), 0
        while start < len(items):
            active = np.flatnonzero(
                query_norms * item_norms[start] * (1 + _BOUND_TOLERANCE) >= thresholds
            )
            if not len(active):
                break
            # Use small batches at first, while the thresholds are still low.
            end = start + min(max(start, self.k + 1), _ITEM_BATCH_SIZE)
            i, j = np.nonzero(
                query_heads[active] @ item_heads[start:end].T
                >= thresholds[active, None]
            )
            i, j, start = active[i], j + start, end
            scores = _products(query_matrix, i, item_matrix, j)
            overflow_pairs = np.flatnonzero(
                query_norms[i] * item_norms[j] > _MAX_SAFE_PRODUCT
            )
            if len(overflow_pairs):
                scores = scores.astype(object)
                scores[overflow_pairs] = [
                    query_matrix[i[pair]].astype(object) @ item_matrix[j[pair]]
                    for pair in overflow_pairs
                ]
            is_not_self = queries["vec_id"].to_numpy()[i] != item_ids[j]
            is_hit = (scores.astype(float) >= thresholds[i]) & is_not_self
            top_k = self._merge(
                top_k, np.array([i, item_ids[j], scores])[:, is_hit], thresholds
            )
        query_indices, hit_ids = top_k[:2].astype(np.int64)
        hits = pa.table(
            [queries["vec_id"].take(query_indices), hit_ids],
            names=["query_id", "vec_id"],
        )
        return _with_clamped_scores(hits, top_k[2])

    def _heads(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Reduce vectors to (head, tail norm, tolerance), whose inner products bound the exact ones."""
        head, tail = np.hsplit(vectors @ self.rotation, [self.n_head])
        return np.column_stack(
            [head, np.linalg.norm(tail, axis=1), norms * _BOUND_TOLERANCE**0.5]
        )

    def _merge(
        self, top_k: np.ndarray, new_hits: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Keep each query's top k (query, item id, score) columns and raise its threshold in place."""
        hits = np.hstack([top_k, new_hits])
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        query_indices = hits[0].astype(np.int64)
        ranks = np.arange(1, hits.shape[1] + 1) - np.searchsorted(
            query_indices, query_indices
        )
        thresholds[query_indices[ranks == self.k]] = hits[2, ranks == self.k]
        return hits[:, ranks <= self.k]


def _products(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(i), np.int64)
    batch_size = max(1, _PRODUCT_BATCH_SIZE // left.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum("pd,pd->p", left[i[batch]], right[j[batch]])
    return scores
