"""Ordered list aggregation with one row per group, such as all accounts referencing a number.

Groups are counted first. Large groups are sorted and packed in parallel chunks, so the task that
writes the final row only has to combine the finished chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    floor,
    sort_array,
    struct,
)

from ledgersync.operators.joins import split_by_keys
from ledgersync.operators.ordered import LONG_GROUP, find_large_groups, with_row_number

ITEMS_PER_PIECE = LONG_GROUP


def collect_ordered(
    rows: DataFrame,
    by: str,
    order: Sequence[str],
    pack: Callable[[Column], Column],
    combine: Callable[[Column], Column] = flatten,
    at_least: int = 1,
) -> DataFrame:
    """Aggregate each group of ``at_least`` or more rows into one ``(by, n_items, packed)`` row.

    ``by`` must not be null. ``pack`` converts a sorted array of structs of the other columns into
    a value, and ``combine`` merges an array of those values into one.
    """
    item = struct(
        *order, *(name for name in rows.columns if name != by and name not in order)
    )
    packed = pack(sort_array(collect_list(item))).alias("packed")
    n_items = count("*").alias("n_items")

    def collect_small_groups(df: DataFrame) -> DataFrame:
        if at_least > 1:
            # Filter first to avoid building unused lists. The window and groupBy share one shuffle.
            with_size = df.withColumn("_size", count("*").over(Window.partitionBy(by)))
            df = with_size.filter(col("_size") >= at_least)
        return df.groupBy(by).agg(n_items, packed)

    large_group_keys, n_bytes = find_large_groups(rows, by)
    if not n_bytes:
        return collect_small_groups(rows)

    large_group_rows, small_group_rows = split_by_keys(rows, large_group_keys, by)
    numbered_rows = with_row_number(large_group_rows, [by, *order], "_number")
    chunk_id = floor(col("_number") / ITEMS_PER_PIECE).alias("piece")
    chunks = numbered_rows.groupBy(by, chunk_id).agg(n_items, packed)
    sorted_chunks = sort_array(collect_list(struct("piece", "packed")))["packed"]
    return collect_small_groups(small_group_rows).union(
        chunks.groupBy(by).agg(F.sum("n_items"), combine(sorted_chunks))
    )
