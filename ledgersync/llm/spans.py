"""Column expressions for finding, ordering and replacing spans within a text.

A span is a struct with ``kind``, ``start`` and ``end``: 0-based code point offsets, end exclusive.
No expression here is quadratic in the number of spans or rescans the text for each span.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Number of context characters kept on each side of a match.
CONTEXT_CHARS = 48
_SCAN_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` and its nested lambdas reference it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    Each append copies the array, so long arrays are scanned in blocks.
    """

    def scan(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            F.array(initial),
            lambda acc, value: concat(
                acc, F.array(combine(element_at(acc, -1), value))
            ),
            lambda acc: F.slice(acc, 1, size(acc) - 1),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE))

    def reduce_block(block: Column) -> Column:
        return aggregate(block, lit(0), lambda acc, value: combine(acc, value))

    def scan_blocks(blocks: Column) -> Column:
        return flatten(
            zip_with(blocks, scan(transform(blocks, reduce_block), lit(0)), scan)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def find_regex_spans(text: Column, searches: Sequence[tuple[str, Column]]) -> Column:
    """Find the leftmost, non-overlapping matches of each pattern.

    ``searches`` pairs each pattern with a cheap prefilter that must hold for it to match. A span's
    ``kind`` is the index of its pattern. Spans also carry the matched ``value`` and the ``before``
    and ``after`` context, which stops at the adjacent match of the same pattern.
    """

    def extract_matches(pattern: str, prefilter: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = split(text, pattern).alias("gaps")
            return when(size(values) > 0, struct(values.alias("values"), gaps))

        return when(
            prefilter, let(regexp_extract_all(text, lit(pattern), 0), with_gaps)
        )

    def to_spans(matches: Column, kind: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]

        def build_span(previous_end: Column, i: Column) -> Column:
            start = previous_end + length(gaps[i])
            return struct(
                kind.alias("kind"),
                start.alias("start"),
                (start + length(values[i])).alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return when(
            matches.isNotNull(),
            transform(prefix_scan(strides, operator.add), build_span),
        )

    by_pattern = F.array(*(extract_matches(*search) for search in searches))
    return flatten(
        F.filter(transform(by_pattern, to_spans), lambda spans: spans.isNotNull())
    )


def with_max_previous_end(spans: Column) -> Column:
    """Add ``reach``, the maximum end of all preceding spans. Spans must be sorted by start."""

    def add_max_end(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        return zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField("reach", max_end),
        )

    return let(spans, add_max_end)


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each span with a marker. Spans must be sorted by start; overlapping ones share one."""

    def rebuild_text(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = encoded.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_span(span: Column) -> Column:
            prefix = slice_text(span["reach"], span["start"])
            return when(span["start"] >= span["reach"], concat(prefix, marker(span)))

        suffix = slice_text(array_max(spans["end"]), length(text))
        return concat(
            array_join(transform(with_max_previous_end(spans), render_span), ""), suffix
        )

    # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start.
    return when(size(spans) > 0, let(encode(text, "UTF-32"), rebuild_text)).otherwise(
        text
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
