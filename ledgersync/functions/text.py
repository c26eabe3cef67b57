"""Text normalization and comparison: blanks, case, accents and trigram similarity."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    translate,
    trim,
    try_divide,
    when,
)

LETTER_OR_DIGIT = r"\p{L}0-9"

# Latin, Greek and Cyrillic letters, with their extension blocks, all lie below U+2000.
_ALPHABETS = [chr(code) for code in range(0x80, 0x2000)]


def _build_translation_map(transform: Callable[[str], str]) -> tuple[str, str]:
    """Build ``translate`` arguments for lowercase letters that ``transform`` maps to one other letter."""
    lowercase_letters = (letter for letter in _ALPHABETS if letter.islower())
    pairs = [
        (old, new)
        for old in lowercase_letters
        if len(new := transform(old)) == 1 and new != old
    ]
    return "".join(old for old, _ in pairs), "".join(new for _, new in pairs)


_VARIANT_FORMS, _USUAL_FORMS = _build_translation_map(
    lambda letter: letter.upper().lower()
)
_ACCENTED, _UNACCENTED = _build_translation_map(
    lambda letter: unicodedata.normalize("NFD", letter)[0]
)


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only spaces. Tabs and line breaks are not blank."""
    return coalesce(trim(text) == "", lit(True))


def to_lower_case(text: Column | str) -> Column:
    """Lowercase each character independently of its position, preserving the string length.

    Plain ``lower`` expands a dotted capital I to two characters and special-cases a final sigma.
    """
    return lower(replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ")))


def fold_case(text: Column | str) -> Column:
    """Like ``to_lower_case``, but also unify letters that share an uppercase form, such as ς and σ."""
    return lower(translate(text, "İΣ" + _VARIANT_FORMS, "iσ" + _USUAL_FORMS))


def match_key(text: Column | str) -> Column:
    """Build a join key that ignores case, accents and trailing spaces.

    The key is a plain string, which joins and groups several times faster than a collated one.
    """
    trimmed = rtrim(text)
    unaccented = translate(fold_case(trimmed), _ACCENTED, _UNACCENTED)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(trimmed)).otherwise(
        regexp_replace(unaccented, r"\p{M}", "")
    )


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase text and remove everything but letters and ASCII digits. Accents are preserved."""
    return regexp_replace(to_lower_case(text), f"[^{LETTER_OR_DIGIT}]+", "")


def words(text: Column | str, char_class: str = LETTER_OR_DIGIT) -> Column:
    """Tokenize text into maximal runs of ``char_class`` (a regex class without brackets), in order."""
    return regexp_extract_all(text, lit(f"[{char_class}]+"), 0)


def extract_char_ngrams(text: Column | str, width: int) -> Column:
    """Extract the distinct character n-grams of length ``width``."""
    ngram_pattern = f"(?s)(?=(.{{{width}}}))."
    return array_distinct(regexp_extract_all(text, lit(ngram_pattern), 1))


def extract_trigrams(text: Column | str) -> Column:
    """Extract the distinct character trigrams of a text's lowercased letters and digits."""
    return extract_char_ngrams(normalize_alphanumeric(text), 3)


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute intersection size over union size for two sets. Return null if both are empty."""
    intersection_size = array_size(array_intersect(left, right))
    return try_divide(
        intersection_size, array_size(left) + array_size(right) - intersection_size
    )
