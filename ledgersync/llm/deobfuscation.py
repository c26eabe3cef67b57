"""Normalize leetspeak, spacing and repetition with a noisy-channel model.

Each character of a possibly obfuscated word has several candidates, each with a channel cost, which
together form a lattice. The Viterbi algorithm finds the path that minimizes the channel costs plus
the surprisal under a character language model. Costs are negative natural log probabilities.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from ledgersync.llm.batches import (
    classify_characters,
    limit_batch_size,
    map_texts,
    iter_text_chunks,
)

# Candidate letters for each leetspeak character, Cyrillic homoglyph or masking character.
LEET_SUBSTITUTIONS = {
    **dict(zip("0123456789", "o il z e a s bg t b g".split())),
    **{"!": "i", "$": "s", "(": "c", "+": "t", "@": "a", "|": "il", "€": "e"},
    **{
        "а": "a",
        "е": "e",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ѕ": "s",
        "і": "i",
    },
    "*": "aeiou",
}
# Characters that may be inserted between letters, including soft hyphens and zero-width characters.
SEPARATORS = " *-./_~\u00ad\u200b\u200c\u200d"

_SUBSTITUTION_COST = 2.0
# Costs of deleting a separator, and of deleting a space next to a multi-character fragment.
_SEPARATOR_COST, _BREAK_COST = 1.0, 5.0
# A word with a symbol above this cost may be a fragment, so it is decoded with its neighbors.
_FRAGMENT_COST = 7.0
# Costs of deleting a repeated letter. A single doubled letter is often correct, so it is expensive;
# multiple repeats share that cost, and runs of three or more are cheap.
_DOUBLING_COST, _STRETCHING_COST = 6.0, 0.5
# Costs of keeping a digit or punctuation mark as is, inside a word and at its edge.
_INNER_MARK_COST, _EDGE_MARK_COST = 5.0, 2.0

# The model predicts each symbol from the previous three. The symbols are the word boundary, a to z,
# and five buckets shared by all other letters.
_ORDER, _SYMBOL_BITS, _GAP = 4, 5, 0
_N_SYMBOLS = 2**_SYMBOL_BITS
_N_HISTORIES = _N_SYMBOLS ** (_ORDER - 1)
# Words are deduplicated within each chunk, and decoded words are kept in an LRU cache.
CHUNK_BYTES = 4 * 2**20
_WORD_CACHE_SIZE = 200_000
# Longer strings are split and decoded as consecutive lattices.
_MAX_LATTICE_LENGTH = 500

_LETTER = r"[^\W\d_]"
_LEET = f"[{re.escape(''.join(LEET_SUBSTITUTIONS).replace('*', ''))}]"
_CORE = re.compile(rf"(?:{_LETTER}|{_LEET})(?:.*(?:{_LETTER}|{_LEET}))?", re.DOTALL)
_AMBIGUOUS = re.compile(rf"({_LETTER})\1|{_LEET}|[{re.escape(SEPARATORS)}].")
_LONGER_PART = re.compile(r"\w\w")
_LONE_CHARACTER = r"^(.[^\pL\pN]*)?$"


def _encode_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % 5 if character.isalpha() else _GAP


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower()


def train_spelling_model(docs: DataFrame) -> Broadcast:
    """Train a character n-gram model and broadcast the cost of each symbol given each history.

    The model is 4 MB regardless of corpus size. An empty corpus gives a uniform distribution.
    """
    limit_batch_size()
    partial_counts = docs.select("text").mapInArrow(_count_ngrams, "gram long, n long")
    ngrams, totals = partial_counts.groupBy("gram").sum("n").toArrow().columns
    counts = np.zeros((_N_SYMBOLS,) * _ORDER)
    counts.flat[ngrams.to_numpy()] = totals.to_numpy()
    costs = -np.log(_smooth_witten_bell(counts)).astype(np.float32).ravel()
    return docs.sparkSession.sparkContext.broadcast(costs)


def _encode_ngrams(text: str) -> np.ndarray:
    """Bit-pack each symbol, including a trailing word boundary, with its within-word history."""
    ngrams = symbols = classify_characters(text + " ", _encode_symbol).astype(np.int32)
    in_word = symbols != _GAP
    for _ in range(_ORDER - 1):
        ngrams = np.roll(ngrams * in_word, 1) << _SYMBOL_BITS | symbols
    return ngrams


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_SYMBOLS**_ORDER, np.int64)
    for texts in iter_text_chunks(batch["text"] for batch in batches):
        ngrams = _encode_ngrams(_normalize_text(" ".join(texts.to_pylist())))
        counts += np.bincount(ngrams, minlength=len(counts))
    # Skip n-gram 0, which represents consecutive word boundaries and is not part of any word.
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch([observed, counts[observed]], ["gram", "n"])


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis, recursively interpolated with lower orders."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _N_SYMBOLS
    )
    n_continuations = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_continuations * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_continuations
    )


def deobfuscate(text: Column | str, spelling_model: Broadcast) -> Column:
    """Lowercase the text and restore each word's most likely plain spelling. Nulls become ''."""
    return map_texts(
        text,
        "string",
        lambda: Deobfuscator(spelling_model.value).restore_texts,
        CHUNK_BYTES,
    )


def build_lattice(word: str) -> list[list[tuple[str, float]]]:
    """Return the ``(candidate, cost)`` arcs for each character of ``word``."""
    arcs = [[(character, 0.0)] for character in word]
    content_positions = [
        pos for pos, character in enumerate(word) if character not in SEPARATORS
    ]
    candidates = [
        {word[pos], *LEET_SUBSTITUTIONS.get(word[pos], "")} for pos in content_positions
    ]
    is_repeat = [
        False,
        *(
            not previous.isdisjoint(current)
            for previous, current in pairwise(candidates)
        ),
        False,
    ]
    last_alnum_pos = max(
        (pos for pos in content_positions if word[pos].isalnum()), default=0
    )
    for pos, character in enumerate(word):
        if "a" <= character <= "z":
            continue
        if character == " ":
            is_break = _LONGER_PART.search(word, max(pos - 2, 0), pos + 3)
            arcs[pos].append(("", _BREAK_COST if is_break else _SEPARATOR_COST))
        elif not character.isalpha():
            arcs[pos] = [
                (
                    character,
                    _INNER_MARK_COST if pos < last_alnum_pos else _EDGE_MARK_COST,
                )
            ]
            arcs[pos] += [("", _SEPARATOR_COST)] * (character in SEPARATORS)
        arcs[pos] += [
            (letter, _SUBSTITUTION_COST)
            for letter in LEET_SUBSTITUTIONS.get(character, "")
        ]
    doubling_cost = _DOUBLING_COST / max(sum(is_repeat), 1)
    for i, pos in enumerate(content_positions):
        if is_repeat[i] and pos <= last_alnum_pos:
            is_elongated = is_repeat[i - 1] or is_repeat[i + 1]
            arcs[pos].append(("", _STRETCHING_COST if is_elongated else doubling_cost))
    return arcs


class Deobfuscator:
    """Restores obfuscated text using the costs from a character language model."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = memoryview(costs)
        self._is_surprising = np.append(False, costs[1:] > _FRAGMENT_COST)
        self._decode = lru_cache(_WORD_CACHE_SIZE)(self._decode_core)

    def restore_texts(self, texts: pa.Array) -> pa.Array:
        """Decode each distinct word or fragment group whose lattice has more than one path."""
        lines = pc.split_pattern(
            pa.array(map(_normalize_text, texts.to_pylist())), "\n"
        )
        groups = self._joined_fragments(pc.split_pattern(lines.values, " "))
        encoded = groups.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        decoded = pa.array(
            [
                self._decode(word) if _AMBIGUOUS.search(word) else word
                for word in distinct_words
            ]
        )
        restored = decoded.take(encoded.indices)
        for parts, separator in ((groups, " "), (lines, "\n")):
            restored = pc.binary_join(
                pa.ListArray.from_arrays(parts.offsets, restored), separator
            )
        return restored

    def _joined_fragments(self, lines: pa.ListArray) -> pa.ListArray:
        """Group consecutive single characters, and unlikely words with their neighbors, per line."""
        encoded = lines.values.dictionary_encode()
        is_unlikely_ngram = self._is_surprising[
            _encode_ngrams(" ".join(encoded.dictionary.to_pylist()))
        ]
        sizes = pc.utf8_length(encoded.dictionary).to_numpy() + 1
        is_fragment = np.logical_or.reduceat(is_unlikely_ngram, sizes.cumsum() - sizes)[
            encoded.indices
        ]
        is_single_char = np.array(
            pc.match_substring_regex(encoded.dictionary, _LONE_CHARACTER)
        )[encoded.indices]
        is_start = np.ones(len(encoded) + 1, bool)
        is_start[1:-1] = ~(
            is_fragment[:-1]
            | is_fragment[1:]
            | (is_single_char[:-1] & is_single_char[1:])
        )
        is_start[lines.offsets] = True
        starts = np.flatnonzero(is_start)
        groups = pc.binary_join(pa.ListArray.from_arrays(starts, lines.values), " ")
        return pa.ListArray.from_arrays(np.searchsorted(starts, lines.offsets), groups)

    def _decode_core(self, word: str) -> str:
        """Decode a word, leaving surrounding punctuation and plain numbers unchanged."""
        if len(word) > _MAX_LATTICE_LENGTH:
            starts = range(0, len(word), _MAX_LATTICE_LENGTH)
            return "".join(
                self._decode(word[start : start + _MAX_LATTICE_LENGTH])
                for start in starts
            )
        core = _CORE.search(word)
        if core and _AMBIGUOUS.search(core[0]) and any(map(str.isalpha, core[0])):
            return word[: core.start()] + self.viterbi(core[0]) + word[core.end() :]
        return word

    def viterbi(self, word: str) -> str:
        """Return the lowest-cost spelling. States map a history to its cost and linked-list path."""
        costs = self._costs
        states: dict[int, tuple[float, tuple]] = {_GAP: (0.0, ())}
        for arcs in build_lattice(word):
            next_states: dict[int, tuple[float, tuple]] = {}
            for candidate, channel_cost in arcs:
                symbol = _encode_symbol(candidate)
                for history, (cost, path) in states.items():
                    cost += channel_cost
                    if candidate and (ngram := history << _SYMBOL_BITS | symbol):
                        cost += costs[ngram]
                        history = ngram % _N_HISTORIES if symbol else _GAP
                    if history not in next_states or cost < next_states[history][0]:
                        next_states[history] = cost, (path, candidate)
            states = next_states

        def get_total_cost(history: int) -> float:
            return states[history][0] + (
                costs[history << _SYMBOL_BITS] if history else 0
            )

        path = states[min(states, key=get_total_cost)][1]
        characters = []
        while path:
            path, candidate = path
            characters.append(candidate)
        return "".join(reversed(characters))
