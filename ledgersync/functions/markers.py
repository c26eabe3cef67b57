"""Extract ledger numbers from an account's free-text notes.

A *ref* is the fixed-width substring after a marker, with spaces trimmed. It is not validated as
a number: a malformed entry yields a malformed ref, which the audit then reports.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rpad,
    substring,
    transform,
    trim,
    when,
)

from ledgersync.functions.text import LETTER_OR_DIGIT, match_key
from ledgersync.presets import LinkSpec


def _build_marker_pattern(spec: LinkSpec) -> str:
    return f"(?isu){re.escape(spec.marker)}"


def extract_first_ref(notes: Column | str, spec: LinkSpec) -> Column:
    """Extract the ref after the first marker (case-insensitive), or null if there is no marker."""
    matched_text = regexp_substr(
        notes, lit(f"{_build_marker_pattern(spec)}.{{0,{spec.width}}}")
    )
    return trim(substring(matched_text, len(spec.marker) + 1, spec.width))


def extract_all_refs(notes: Column | str, spec: LinkSpec) -> Column:
    """Extract the ref after each marker, in order of appearance. A ref may overlap the next marker."""
    raw_refs = regexp_extract_all(
        notes, lit(f"{_build_marker_pattern(spec)}(?=(.{{0,{spec.width}}}))"), 1
    )
    return transform(raw_refs, lambda ref: trim(ref))


def extract_normalized_number(notes: Column | str, spec: LinkSpec) -> Column:
    """Extract the first token after the first marker, zero-padding it if it is a short number."""
    n_digits = spec.width - 1
    token = regexp_extract(
        notes, rf"{_build_marker_pattern(spec)}[ \t\xa0\r\n]*([{LETTER_OR_DIGIT}]*)", 1
    )
    is_short_number = token.rlike(rf"\A[0-9]{{1,{n_digits}}}\z")
    return when(is_short_number, lpad(token, n_digits, "0")).when(token != "", token)


def rewrite_note_markers(notes: Column, refs: Mapping[LinkSpec, Column]) -> Column:
    """Prepend one marker per non-null ref to the notes and deactivate all existing markers.

    Existing markers are reworded so that their numbers stay readable but no longer create links.
    """
    marker_lines = []
    for spec, ref in refs.items():
        padded_ref = when(length(ref) < spec.width, concat(lit(" "), ref)).otherwise(
            ref
        )
        marker_lines.append(concat(lit(spec.marker), rpad(padded_ref, spec.width, " ")))
        notes = regexp_replace(
            notes, _build_marker_pattern(spec), f"Earlier {spec.role} ref:"
        )
    return when(
        coalesce(*marker_lines, notes).isNotNull(),
        concat_ws("\n", *marker_lines, notes),
    )


def has_conflicting_type(account_type: Column | str, spec: LinkSpec) -> Column:
    """Check whether the account type conflicts with the marker. A null type never conflicts."""
    return coalesce(
        match_key(account_type) != match_key(lit(spec.account_type)), lit(False)
    )
