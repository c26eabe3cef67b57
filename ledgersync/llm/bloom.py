"""A log-frequency Bloom filter (Talbot and Osborne 2007) with independently built shards.

A key with count c has *level* 1 + floor(log2 c) and is inserted once for each level up to that.
A lookup probes increasing levels until the first miss, so it never underestimates the level and
rarely overestimates it.

The upper 32 bits of a 64-bit key select the shard; only the lower 32 bits are used within it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# These parameters give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 10
N_HASHES = 5
_MAX_LEVEL = 63


def mix_hash(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes all bits of a 64-bit key."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31


def get_shard_index(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorted keys are also sorted by shard."""
    return _scale_to_range(keys, n_shards)


def _scale_to_range(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly onto ``[0, sizes)``. ``sizes`` must fit in 32 bits."""
    return ((hashes >> 32) * sizes >> 32).view(np.int64)


def _hash_entries(keys: np.ndarray, level: int) -> np.ndarray:
    return mix_hash(keys << 32 | level)


def _get_bit_index(
    hashes: np.ndarray, hash_index: int, n_bits: np.ndarray | int
) -> np.ndarray:
    """Compute bit indices by double hashing: upper half + ``hash_index`` * lower half."""
    return _scale_to_range(hashes * (1 + (hash_index << 32)), n_bits)


def decode_count_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    midpoints = np.append(0, 1.5 * 2.0 ** np.arange(_MAX_LEVEL) - 0.5)
    return midpoints[levels]


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter shard sized for the given distinct keys and return its bytes."""
    levels = np.frexp(counts)[1]
    bits = np.zeros((int(levels.sum()) * BITS_PER_ENTRY // 64 + 1) * 64, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = _hash_entries(keys, level)
        for hash_index in range(N_HASHES):
            bits[_get_bit_index(hashes, hash_index, len(bits))] = True
    return np.packbits(bits, bitorder="little")


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Concatenated filter shards, where shard i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if the key is not found."""
        shards = get_shard_index(keys, len(self.offsets) - 1)
        starts = self.offsets[shards]
        n_bits = (8 * (self.offsets[shards + 1] - starts)).view(np.uint64)
        levels = np.zeros(len(keys), np.uint8)
        candidates = np.flatnonzero(n_bits)
        for level in range(1, _MAX_LEVEL + 1):
            hashes = _hash_entries(keys[candidates], level)
            for hash_index in range(N_HASHES):
                bit_indices = _get_bit_index(hashes, hash_index, n_bits[candidates])
                hits = np.flatnonzero(
                    self.data[starts[candidates] + (bit_indices >> 3)]
                    >> (bit_indices & 7)
                    & 1
                )
                candidates = candidates[hits]
                hashes = hashes[hits]
            if not len(candidates):
                break
            levels[candidates] = level
        return levels
