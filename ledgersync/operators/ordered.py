"""Ordered operations on groups of any size: row numbering, lag/lead and as-of joins.

A window sorts each group in a single task, which works for all but the largest groups. Those are
detected by row count and range-partitioned on group and sort keys into *blocks* of similar size.
Each block is processed independently, and one summary row per block carries state across block
boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ledgersync.functions.columns import alias_columns, estimate_total_bytes
from ledgersync.operators.joins import broadcast_if_small, split_by_keys, union_by_name
from ledgersync.session import checkpoint

# Groups with more rows than this are never sorted or collected whole in a single task.
LONG_GROUP = 10_000

_BLOCK, _GROUP = "_block", "_group"

Scan = Callable[..., DataFrame]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per block and then combined across blocks."""

    value: Column
    of_others: Callable[[Column, WindowSpec], Column]
    of_block: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_total(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value``, including the current row."""
    return WindowMeasure(
        value,
        of_others=lambda values, window: F.sum(values).over(_preceding_rows(window)),
        of_block=lambda _: F.sum(value),
        combine=lambda local, carry: value + zeroifnull(local) + zeroifnull(carry),
    )


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return running_total(lit(1))


def previous_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` before the current row."""
    return WindowMeasure(
        value,
        of_others=lambda values, window: last(values, True).over(
            _preceding_rows(window)
        ),
        of_block=lambda order: max_by(value, when(value.isNotNull(), order)),
    )


def next_value(value: Column) -> WindowMeasure:
    """Return a measure for the next row's ``value``, which may be null only in a group's first row."""
    return WindowMeasure(
        value,
        of_others=lambda values, window: lead(values).over(window),
        of_block=lambda order: min_by(value, order),
    )


def find_large_groups(rows: DataFrame, by: str) -> tuple[DataFrame, int]:
    """Return the large groups' keys, broadcast if small, and their estimated bytes (0 if none)."""
    keys = checkpoint(rows.groupBy(by).count().filter(col("count") > LONG_GROUP))
    n_bytes = keys.agg(estimate_total_bytes()).first()[0]
    return broadcast_if_small(keys, n_bytes), n_bytes


def apply_by_group_size(
    rows: DataFrame, by: str, transform: Callable[[DataFrame, Scan], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to small and large groups separately, passing the right scan for each."""
    keys, n_bytes = find_large_groups(rows, by)
    if not n_bytes:
        return transform(rows, _scan_whole_groups)
    large_df, small_df = split_by_keys(rows, keys, by)
    return union_by_name(
        [transform(small_df, _scan_whole_groups), transform(large_df, scan_in_blocks)]
    )


def scan(
    rows: DataFrame, by: str, order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add a column per measure, computed over each group of ``by`` in ascending ``order``.

    Identical rows are deduplicated. The remaining rows of a group must not tie on ``order``, and
    ``by`` must not be null. The input is read more than once, so checkpoint it if it is expensive.
    """
    return apply_by_group_size(
        rows, by, lambda df, scan_fn: scan_fn(df, by, order, **measures)
    )


def _scan_whole_groups(
    rows: DataFrame, by: str, order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    window = Window.partitionBy(by).orderBy(*order)
    results = {
        name: measure.combine(measure.of_others(measure.value, window), lit(None))
        for name, measure in measures.items()
    }
    return rows.repartition(by).distinct().withColumns(results)


def scan_in_blocks(
    rows: DataFrame, by: str | None, order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Run ``scan`` on groups known to be large. If ``by`` is None, all rows form one group."""
    if by is None:
        single_group = rows.withColumn(_GROUP, lit(0))
        return scan_in_blocks(single_group, _GROUP, order, **measures).drop(_GROUP)
    partitioned = rows.distinct().repartitionByRange(by, *order)
    blocks = checkpoint(partitioned.withColumn(_BLOCK, spark_partition_id()))
    block_window = Window.partitionBy(by, _BLOCK).orderBy(*order)
    cross_block_window = Window.partitionBy(by).orderBy(_BLOCK)

    # A group that spans a block boundary is the first group of some block, so both broadcast
    # tables hold at most two rows per block, regardless of the number of rows and groups.
    boundary_keys = blocks.groupBy(_BLOCK).agg(F.min(by).alias(by)).select(by)
    summaries = {
        name: measure.of_block(struct(*order)) for name, measure in measures.items()
    }
    carry_exprs = {
        name: m.of_others(col(name), cross_block_window) for name, m in measures.items()
    }
    carry = (
        blocks.join(broadcast(boundary_keys), by, "left_semi")
        .groupBy(by, _BLOCK)
        .agg(*alias_columns(summaries))
        .select(by, _BLOCK, struct(*alias_columns(carry_exprs)).alias("_carry"))
    )
    results = {
        name: measure.combine(
            measure.of_others(measure.value, block_window), col("_carry")[name]
        )
        for name, measure in measures.items()
    }
    joined = blocks.join(broadcast(carry), [by, _BLOCK], "left")
    return joined.select(*rows.columns, *alias_columns(results))


def with_row_number(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number by ``order``, using one sort and no single-partition window."""
    id_columns = {_BLOCK: spark_partition_id(), name: monotonically_increasing_id()}
    blocks = checkpoint(rows.orderBy(*order).withColumns(id_columns))
    block_stats = blocks.groupBy(_BLOCK).agg(F.min(name), count("*")).collect()
    offsets = np.zeros(
        1 + max((row[_BLOCK] for row in block_stats), default=0), np.int64
    )
    start = 1
    for block, first_id, size in sorted(block_stats):
        offsets[block] = start - first_id
        start += size
    return blocks.withColumn(name, col(name) + lit(offsets)[col(_BLOCK)]).drop(_BLOCK)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: str,
    event_time: str,
    version_order: tuple[str, str],
    inclusive: bool,
) -> DataFrame:
    """Add a ``version`` struct with the latest row of ``versions`` before each event, or null.

    ``version_order`` names a time column and a BIGINT tie-breaker. ``inclusive`` also matches
    versions with the same time as the event. Null times sort first. Events and versions are
    unioned and scanned in order, which avoids joining each event to the full history of its key.
    """
    version_time, tie_breaker = version_order
    version_rows = versions.select(
        on,
        col(version_time).alias("_time"),
        lit(not inclusive).alias("_goes_second"),
        col(tie_breaker).alias("_tie"),
        struct(*(name for name in versions.columns if name != on)).alias("_version"),
    )
    event_rows = events.select(
        on,
        col(event_time).alias("_time"),
        lit(inclusive).alias("_goes_second"),
        xxhash64(*events.columns).alias("_tie"),
        struct(*(name for name in events.columns if name != on)).alias("_event"),
    )
    merged = scan(
        union_by_name([version_rows, event_rows]),
        on,
        ["_time", "_goes_second", "_tie"],
        version=previous_non_null(col("_version")),
    )
    return merged.filter(isnotnull("_event")).select(on, "_event.*", "version")
