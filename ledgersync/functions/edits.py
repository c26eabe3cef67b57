"""Vectorized edit distances for batches of string pairs, for use on executors."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bitmasks need one bit per character. Strings wider than a machine word fall back to Python ints.
_WORD_WIDTHS = (32, 64)
_WORD_TYPES = (np.uint32, np.uint64, object)
# Maximum size of the bitmask table (strings x alphabet). Larger batches are split in half.
_MOST_MASKS = 2**22


def compute_edit_distances(
    left: pa.Array, right: pa.Array, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the Levenshtein distance, in code points, for each pair ``left[i]`` and ``right[j]``.

    Each string is preprocessed once for all its pairs, so pairs sharing a string should be adjacent.
    """
    distances = np.zeros(len(i), np.int64)
    if not len(i):
        return distances
    left, i = left[i.min() : i.max() + 1], i - i.min()
    right, j = right[j.min() : j.max() + 1], j - j.min()
    (left_chars, left_starts, left_lengths), (
        right_chars,
        right_starts,
        right_lengths,
    ) = map(_to_code_points, (left, right))
    is_used = np.bincount(left_chars, minlength=right_chars.max(initial=0) + 1) > 0
    char_ids = is_used.cumsum() * is_used
    alphabet_size = is_used.sum() + 1
    if len(left) * alphabet_size > _MOST_MASKS:
        halves = zip(np.array_split(i, 2), np.array_split(j, 2))
        return np.concatenate(
            [compute_edit_distances(left, right, *half) for half in halves]
        )

    string_ids = np.repeat(np.arange(len(left)), left_lengths)
    mask_idx = string_ids * alphabet_size + char_ids[left_chars]
    positions = np.arange(len(left_chars)) - left_starts[string_ids]
    width_buckets = np.searchsorted(_WORD_WIDTHS, left_lengths)
    right_char_ids = char_ids[right_chars]
    sort_keys = right_lengths.astype(np.min_scalar_type(right_lengths.max()))
    for bucket in np.unique(width_buckets):
        dtype = _WORD_TYPES[bucket]
        in_bucket = width_buckets[string_ids] == bucket
        masks = np.zeros(len(left) * alphabet_size, dtype)
        np.add.at(masks, mask_idx[in_bucket], 1 << positions[in_bucket].astype(dtype))
        full_masks = masks.reshape(len(left), -1).sum(axis=1, dtype=dtype)
        pair_idx = np.flatnonzero(width_buckets[i] == bucket)
        pair_idx = pair_idx[np.argsort(sort_keys[j[pair_idx]], kind="stable")]
        a, b = i[pair_idx], j[pair_idx]
        distances[pair_idx] = _compute_myers_distances(
            masks,
            a * alphabet_size,
            full_masks[a],
            right_char_ids,
            right_starts[b],
            right_lengths[b],
        )
    return distances


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of code points, plus the start offset and length of each string."""
    encoded = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return np.frombuffer(encoded, np.int32), lengths.cumsum() - lengths, lengths


def _compute_myers_distances(
    masks: np.ndarray,
    rows: np.ndarray,
    full_masks: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Run Myers' (1999) bit-vector algorithm on pairs sorted by their right string's ``lengths``.

    ``masks[row + char_id]`` marks a character's positions in a left string. Two bit vectors per pair
    hold the positive and negative vertical deltas in the current column of the DP matrix.
    """
    pos_deltas = full_masks.copy()
    neg_deltas = np.zeros_like(full_masks)
    finished_counts = np.searchsorted(
        lengths, np.arange(lengths.max(initial=0)), side="right"
    )
    for position, n_finished in enumerate(finished_counts):
        vp = pos_deltas[n_finished:]
        vn = neg_deltas[n_finished:]
        eq = masks.take(rows[n_finished:] + text[position:].take(starts[n_finished:]))
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        pos_deltas[n_finished:], neg_deltas[n_finished:] = (d0 & vp) << 1 | ~(
            d0 | hp
        ), hp & d0
    return (
        lengths
        + np.bitwise_count(pos_deltas & full_masks)
        - np.bitwise_count(neg_deltas & full_masks)
    )
