"""Language-agnostic surface statistics for text: counts and ratios."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from ledgersync.llm.batches import classify_characters, map_texts, split_words

WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_marks",
)

# Maps each ratio name to its (numerator, denominator) count fields.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}

_SPACE, _SYMBOL, _CAPITAL, _OTHER_LETTER, _DIGIT, _MARK = _CLASSES = range(6)


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the full text, all zero if it is null or empty.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words``
    counts words covered by a repeated word trigram. ``n_marks`` counts non-whitespace characters
    that are not letters, digits or ``SYMBOLS``.
    """
    return map_texts(
        text, ", ".join(f"{name} long" for name in COUNT_FIELDS), lambda: _count_batch
    )


def compute_text_ratios(counts: Column) -> dict[str, Column]:
    """Compute ``RATIOS`` from a struct of counts. A ratio is 0 if its denominator is 0."""
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def _count_batch(texts: pa.Array) -> pa.Array:
    counts = _count_characters(texts) | _count_words(texts) | _count_lines(texts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _OTHER_LETTER
    if character in WHITESPACE:
        return _SPACE
    if character in SYMBOLS:
        return _SYMBOL
    return _DIGIT if character.isdigit() else _MARK


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(texts).to_numpy()
    bin_ids = np.repeat(np.arange(len(texts)) * len(_CLASSES), lengths)
    bin_ids += classify_characters("".join(texts.to_pylist()), _classify_character)
    by_class = (
        np.bincount(bin_ids, minlength=len(texts) * len(_CLASSES))
        .reshape(len(texts), -1)
        .T
    )
    return {
        "word_chars": lengths - by_class[_SPACE],
        "n_symbols": by_class[_SYMBOL],
        "n_letters": by_class[_CAPITAL] + by_class[_OTHER_LETTER],
        "n_capitals": by_class[_CAPITAL],
        "n_digits": by_class[_DIGIT],
        "n_marks": by_class[_MARK],
    }


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_ids = split_words(texts)
    codes = words.indices.to_numpy()
    unigrams = _factorize_pairs(text_ids, codes)
    trigrams = _factorize_pairs(
        _factorize_pairs(unigrams[:-1], codes[1:])[:-1], codes[2:]
    )
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    repeated_starts = starts[np.bincount(trigrams[starts])[trigrams[starts]] > 1]
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": np.bincount(text_ids, minlength=len(texts)),
        "n_repeat_words": np.bincount(text_ids[is_repeated], minlength=len(texts)),
        "n_distinct_words": np.bincount(
            text_ids[_is_first_occurrence(unigrams)], minlength=len(texts)
        ),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_ids = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    codes = _factorize_pairs(
        text_ids, lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return {
        "n_lines": np.bincount(text_ids, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_ids[~_is_first_occurrence(codes)], minlength=len(texts)
        ),
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of 32-bit integers as dense codes, assigned in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
