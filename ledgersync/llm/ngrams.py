"""Hash word n-grams to 64-bit keys and compute smoothed probabilities from their counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgersync.llm.batches import split_words
from ledgersync.llm.bloom import decode_count_levels, mix_hash

SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
# Sentinel key for an n-gram that would extend past the start of its text.
NULL_NGRAM_KEY = 0
# Words are never empty, so the hash of the empty string is free to use for the end token.
_END_TOKEN_HASH = xxhash.xxh64_intdigest(b"") | 1


def compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram keys and the number of tokens in each text.

    The matrix has one row per token, with the keys of the 1- to ``order``-grams ending at that
    token. Tokens are the ASCII-lowercased words followed by an end token, which also serves as the
    context for the first word. Unigram keys are odd and all other keys are even.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_keys = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64) | 1
    lengths = np.bincount(text_indices, minlength=len(texts)) + 1
    keys = np.full((lengths.sum(), order), _END_TOKEN_HASH, np.uint64)
    keys[np.arange(len(text_indices)) + text_indices, 0] = word_keys[
        words.indices.to_numpy()
    ]
    positions = np.arange(len(keys)) - np.repeat(lengths.cumsum() - lengths, lengths)
    for context_len in range(1, order):
        ngram_keys = (
            mix_hash(mix_hash(np.roll(keys[:, context_len - 1], 1)) + keys[:, 0]) << 1
        )
        keys[:, context_len] = np.where(
            positions + 1 >= context_len, ngram_keys, NULL_NGRAM_KEY
        )
    return keys, lengths


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation across all orders, down to add-one smoothed unigrams.

    The interpolation weight approaches ``trust`` for a frequent context, and is half of that for a
    context seen ``half_trusted_count`` times. The remaining weight goes to the next lower order.
    """

    n_tokens: int
    n_distinct: int
    trust: float = 0.3
    half_trusted_count: float = 2.0

    def scores(
        self, levels: np.ndarray, counts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Return a ``SCORES_SCHEMA`` struct for each text.

        ``levels`` are the filter levels of the keys from ``compute_ngram_keys``, and ``counts`` are
        the exact word counts.
        """
        total = self.n_tokens + self.n_distinct + 1
        starts = lengths.cumsum() - lengths
        ngram_levels = levels[:, 0]
        probabilities = np.minimum((decode_count_levels(ngram_levels) + 1) / total, 1)
        for context_len, raw_levels in enumerate(levels.T[1:], 1):
            context_levels = np.roll(ngram_levels, 1)
            if context_len > 1:
                context_levels[starts] = 0
            # An n-gram cannot be more frequent than its prefix or suffix. Capping it at their
            # levels corrects most false positives.
            ngram_levels = np.minimum(
                raw_levels, np.minimum(ngram_levels, context_levels)
            )
            context_counts = decode_count_levels(context_levels)
            weight = self.trust / (context_counts + self.half_trusted_count)
            probabilities += weight * (
                decode_count_levels(ngram_levels) - context_counts * probabilities
            )
        per_token = {
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10((counts + 1.0) / total),
            "score": np.log10(probabilities),
        }
        sums = [np.add.reduceat(values, starts) for values in per_token.values()]
        return pa.StructArray.from_arrays([lengths, *sums], ["n_tokens", *per_token])
