"""Hamming distance search over 64-bit fingerprints, using a tree index in Gray code order.

Neighbours in Gray order share most of their leading bits. Each tree node stores the bits common to
all fingerprints in its subtree, as a ``mask`` and a ``pattern``. Masks only grow towards the leaves,
so the distance between two nodes never decreases, and once it exceeds the threshold the whole pair
of subtrees is pruned (the HA-index of Tang et al. 2015). Spark traverses the tree down to *pages* of
consecutive fingerprints, and each remaining pair of pages is searched within a single task.

Matching fingerprints have at most half of their differing bits in one of their two halves. The
index therefore has two trees, each with a different leading half, and both prune on that half at
half the maximum distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    expr,
    floor,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from ledgersync.operators.ordered import with_row_number
from ledgersync.session import checkpoint, repartition_for_fanout

PAGE_SIZE = 2**14
# Number of children per node above the page level. Within a page, the tree is binary.
_FAN_OUT = 16
_PAIR_BATCH_SIZE = 2**16

Level = tuple[np.ndarray, np.ndarray]


def find_linking_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values within the same cluster.

    The edges give the same connected components as all pairs within ``max_distance`` would. Each
    task emits a spanning forest of the pairs it finds rather than every pair.
    """
    n_fingerprints = fingerprints.count()
    pages = _build_pages(fingerprints, n_fingerprints, page_size)
    pairs = _find_candidate_page_pairs(
        pages.drop("keys"), -(-n_fingerprints // page_size), max_distance
    )
    for side in ("left", "right"):
        page_keys = pages.select("turned", "node", "keys").toDF(
            "turned", side, f"{side}_keys"
        )
        pairs = pairs.join(page_keys.hint("merge"), ["turned", side])
    search = partial(_link_pages, max_distance=max_distance)
    return repartition_for_fanout(pairs, "turned", "left", "right").mapInArrow(
        search, "a long, b long"
    )


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in the reflected Gray sequence, starting at the minimum BIGINT."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(2**63))


def _build_pages(
    fingerprints: DataFrame, n_fingerprints: int, page_size: int
) -> DataFrame:
    """Return ``(turned, node, mask, pattern, keys)``, where ``turned`` marks swapped key halves."""
    fingerprint = col("fingerprint")
    swapped = shiftleft(fingerprint, 32).bitwiseOR(shiftrightunsigned(fingerprint, 32))
    keys = fingerprints.select(
        posexplode(F.array(fingerprint, swapped)).alias("turned", "pattern")
    )
    ranked = keys.withColumn("rank", gray_rank(col("pattern")))
    leaf_index = col("place") - 1 - col("turned").cast("long") * n_fingerprints
    leaves = with_row_number(ranked, ["turned", "rank"], "place").withColumns(
        {"node": leaf_index, "mask": lit(-1).cast("long")}
    )
    sorted_keys = sort_array(collect_list(struct("rank", "pattern")))["pattern"]
    return checkpoint(_build_parent_nodes(leaves, page_size, sorted_keys.alias("keys")))


def _build_parent_nodes(
    nodes: DataFrame, fan_out: int, *extra_aggs: Column
) -> DataFrame:
    """Group every ``fan_out`` consecutive nodes into a parent that stores their common bits."""
    common_bits = bitwise_not(bit_or("pattern").bitwiseXOR(bit_and("pattern")))
    return nodes.groupBy("turned", floor(col("node") / fan_out).alias("node")).agg(
        bit_and("mask").bitwiseAND(common_bits).alias("mask"),
        bit_and("pattern").alias("pattern"),
        *extra_aggs,
    )


def _find_candidate_page_pairs(
    pages: DataFrame, n_pages: int, max_distance: int
) -> DataFrame:
    """Return ``(turned, left, right)`` for the node pairs not pruned at this level or above."""
    if n_pages <= 1:
        return pages.select(
            "turned", col("node").alias("left"), col("node").alias("right")
        )
    pairs = _find_candidate_page_pairs(
        _build_parent_nodes(pages, _FAN_OUT), -(-n_pages // _FAN_OUT), max_distance
    )
    children = pages.select("turned", floor(col("node") / _FAN_OUT), struct("*"))
    for side, child in (("left", "a"), ("right", "b")):
        pairs = pairs.join(children.toDF("turned", side, child), ["turned", side])
    diff_bits = expr("(a.pattern ^ b.pattern) & a.mask & b.mask")
    candidates = pairs.filter(
        (col("a.node") <= col("b.node"))
        & (bit_count(diff_bits) <= max_distance)
        & (bit_count(shiftrightunsigned(diff_bits, 32)) <= max_distance // 2)
    )
    return candidates.select(
        "turned", col("a.node").alias("left"), col("b.node").alias("right")
    )


def _link_pages(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        left, right = (
            pair[side].values.to_numpy().view(np.uint64)
            for side in ("left_keys", "right_keys")
        )
        is_same_page = pair["left"] == pair["right"]
        keys = left if is_same_page else np.concatenate([left, right])
        roots = np.arange(len(keys))
        for i, j in find_close_pairs(left, right, max_distance, is_same_page):
            roots = _union_pairs(roots, i, j + len(keys) - len(right))
        fingerprints = (
            keys << 32 | keys >> 32 if pair["turned"].as_py() else keys
        ).view(np.int64)
        non_roots = np.flatnonzero(roots != np.arange(len(keys)))
        yield pa.record_batch(
            [fingerprints[non_roots], fingerprints[roots[non_roots]]], ["a", "b"]
        )


def _build_levels(keys: np.ndarray, height: int) -> list[Level]:
    """Return the masks and patterns for each level of a binary tree, leaves first."""
    levels = [(~np.zeros_like(keys), keys)]
    for _ in range(height):
        masks, patterns = (
            np.pad(array, (0, len(array) % 2), "edge") for array in levels[-1]
        )
        levels.append(
            (
                masks[::2] & masks[1::2] & ~(patterns[::2] ^ patterns[1::2]),
                patterns[::2],
            )
        )
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, is_same_page: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within ``max_distance`` overall and half that in the high 32 bits."""
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_levels(left, height)
    right_levels = _build_levels(right, height)
    stack = [(height, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, i, j = stack.pop()
        left_masks, left_patterns = left_levels[level]
        right_masks, right_patterns = right_levels[level]
        is_valid = (i <= j if is_same_page else i < len(left_masks)) & (
            j < len(right_masks)
        )
        i, j = i[is_valid], j[is_valid]
        diff_bits = (
            (left_patterns[i] ^ right_patterns[j]) & left_masks[i] & right_masks[j]
        )
        is_close = np.bitwise_count(diff_bits) <= max_distance
        is_close &= np.bitwise_count(diff_bits >> 32) <= max_distance // 2
        i, j = i[is_close], j[is_close]
        if level == 0:
            yield i, j
            continue
        i = (2 * i[:, None] + [0, 0, 1, 1]).ravel()
        j = (2 * j[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(i), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((level - 1, i[batch], j[batch]))


def _union_pairs(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with vectorized union-find. Takes and returns each item's root."""
    while (is_disjoint := roots[i] != roots[j]).any():
        i = roots[i[is_disjoint]]
        j = roots[j[is_disjoint]]
        np.minimum.at(roots, np.maximum(i, j), np.minimum(i, j))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
