"""Fixed-size trigram sketches for finding similar texts without pairwise comparison."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count, col


def choose_lsh_bands(n_texts: int, threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of LSH bands and hashes per band that achieve ``recall`` at ``threshold``.

    Band size grows logarithmically with the input, which keeps random collisions roughly linear.
    """
    band_size = max(3, math.ceil(math.log(max(n_texts, 1), 20)))
    return (
        math.ceil(
            math.log(1 - recall) / math.log1p(-(min(threshold, 0.99) ** band_size))
        ),
        band_size,
    )


def build_trigram_sketch(text: Column | str, shape: tuple[int, int]) -> Column:
    """Build a struct of ``bands``, ``low`` and ``high`` for a text of at least three characters.

    ``bands`` holds MinHash band keys (Broder 1997); similar texts very likely share one. The other
    two are the halves of a bitmap with one bit set per trigram; see ``may_reach_threshold``.
    """
    multipliers = (
        np.random.default_rng(0).integers(2**31, size=shape, dtype=np.uint32) * 2 + 1
    )

    def compute_sketches(trigram_hashes: np.ndarray) -> np.ndarray:
        """Compute the band keys and bitmap halves for each column of trigram hashes."""
        hashes32 = trigram_hashes.astype(np.uint32)
        band_keys = np.zeros((len(multipliers), trigram_hashes.shape[1]), np.uint64)
        for band_multipliers in multipliers.T:
            band_keys += np.array(
                [(hashes32 * multiplier).min(axis=0) for multiplier in band_multipliers]
            )
            band_keys = pd.util.hash_array(band_keys.ravel()).reshape(band_keys.shape)
        half = trigram_hashes >> 63
        bit_idx = trigram_hashes >> 57 & 63
        return np.vstack(
            [
                band_keys,
                np.bitwise_or.reduce(np.array([half, 1 - half]) << bit_idx, axis=1),
            ]
        )

    @arrow_udf("bands array<bigint>, low bigint, high bigint")
    def sketch(batch: pa.Array) -> pa.Array:
        texts = batch.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, texts), int)
        sketches = np.empty((len(texts), len(multipliers) + 2), np.int64)
        for length in np.unique(lengths):
            length_mask = lengths == length
            encoded = "".join(texts[length_mask]).encode("utf-32-le")
            code_points = (
                np.frombuffer(encoded, np.uint32)
                .reshape(-1, length)
                .T.astype(np.uint64)
            )
            packed = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
            trigram_hashes = pd.util.hash_array(packed.ravel()).reshape(packed.shape)
            sketches[length_mask] = compute_sketches(trigram_hashes).view(np.int64).T
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(multipliers)
        bands = pa.ListArray.from_arrays(offsets, sketches[:, :-2].ravel())
        return pa.StructArray.from_arrays(
            [bands, *sketches.T[-2:]], ["bands", "low", "high"]
        )

    return sketch(text)


def may_reach_threshold(left_alias: str, right_alias: str, threshold: float) -> Column:
    """Prefilter pairs from two aliased tables: false only if their similarity is below ``threshold``.

    Each differing bit in ``low`` and ``high`` implies a trigram that only one of the texts contains
    (Sandes et al. 2020). ``size`` must be an upper bound on a text's trigram count.
    """
    hamming_distance = sum(
        bit_count(col(f"{left_alias}.{half}").bitwiseXOR(col(f"{right_alias}.{half}")))
        for half in ("low", "high")
    )
    n_trigrams = col(f"{left_alias}.size") + col(f"{right_alias}.size")
    return hamming_distance <= n_trigrams * ((1 - threshold) / (1 + threshold) + 1e-9)
