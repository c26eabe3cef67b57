"""Skew-tolerant joins and per-key row selection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from ledgersync.functions.columns import estimate_total_bytes
from ledgersync.session import checkpoint, repartition_for_fanout

# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = 32 * 2**20
# Approximate number of rows per side in one tile of a many-to-many join.
TILE = 256
# Tile size when a task processes the tile as packed arrays. Larger tiles need less row replication.
PACKED_TILE = 1024
_AXES = ("_x", "_y")
# Bloom filter size in 64-bit words: 4 MB, enough for several million keys.
_SIEVE_WORDS = 2**19
# Approximate row count at which a key is hot, and the number of hash buckets used to count keys.
_HOT_ROWS, _KEY_BUCKETS = 10_000, 4096


def as_list(keys: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def skew_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. A table that was just aggregated by the join key is not shuffled again, so the
    hot key would stay in one task. Wrapping its key in a no-op expression forces that shuffle.
    """
    keys = as_list(on)
    wrapped_keys = {key: least(key, key) for key in keys}
    return rows.join(table.withColumns(wrapped_keys), keys, how)


def has_hot_key(rows: DataFrame, key: str) -> bool:
    """Return whether any key, including null, may be frequent enough to need a ``skew_join``."""
    bucket_counts = rows.groupBy(pmod(xxhash64(key), _KEY_BUCKETS)).count()
    excess_rows = F.max("count") - F.sum("count") / _KEY_BUCKETS
    return bool(bucket_counts.agg(excess_rows > _HOT_ROWS).first()[0])


def null_salted_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], row_id: str
) -> DataFrame:
    """Run a left ``skew_join`` where the first join key is null in many rows.

    Null keys never match but all hash to the same partition, so they are salted with ``row_id``.
    """
    keys = as_list(on)
    salted = rows.withColumn("_salt", isnull(keys[0]).cast("long") * xxhash64(row_id))
    # Compute the zero at runtime; the optimizer would remove a constant from the join keys.
    zero_salted = table.withColumn("_salt", xxhash64(keys[0]) - xxhash64(keys[0]))
    return skew_join(salted, zero_salted, [*keys, "_salt"]).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, key_counts: DataFrame | None = None
) -> DataFrame:
    """Inner join two tables whose key may be skewed on both sides.

    AQE detects skew by input size and would leave a key's cross product in one task. Instead, the
    row pairs of a large key are split into a grid of tiles that are distributed across all tasks.
    Pass ``key_counts`` (key, left row count, right row count) to avoid recounting both sides.
    """
    if key_counts is None:
        grids = _compute_tile_grids(_count_rows_per_key(left, right, on), on, TILE)
    else:
        grids = materialize_with_join_hint(
            _compute_tile_grids(key_counts.toDF(on, *_AXES), on, TILE)
        )
    keys = [on, *_AXES]
    tiled_left = repartition_for_fanout(
        _replicate_to_tiles(left, grids, on, "_x", "_y"), *keys
    )
    return tiled_left.join(
        _replicate_to_tiles(right, grids, on, "_y", "_x").hint("merge"), keys
    ).drop(*_AXES)


def build_packed_tiles(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return one row per ``tiled_join`` tile, with its rows in the arrays ``left`` and ``right``.

    Use this when there are too many pairs to materialize as rows. Both tables are scanned more
    than once.
    """
    grids = materialize_with_join_hint(
        _compute_tile_grids(_count_rows_per_key(left, right, on), on, PACKED_TILE)
    )
    keys = [on, *_AXES]

    def assign_to_tiles(side: DataFrame, name: str, *axes: str) -> DataFrame:
        row = struct(*side.drop(on).columns).alias(name)
        return _replicate_to_tiles(side, grids, on, *axes).select(*keys, row)

    combined = union_by_name(
        [
            assign_to_tiles(left, "left", "_x", "_y"),
            assign_to_tiles(right, "right", "_y", "_x"),
        ]
    )
    tiles = repartition_for_fanout(
        combined, *keys, n_rows=union_by_name([left, right]).count()
    ).groupBy(keys)
    packed = tiles.agg(*(collect_list(name).alias(name) for name in ("left", "right")))
    return packed.filter((size("left") > 0) & (size("right") > 0)).select(
        "left", "right"
    )


def _count_rows_per_key(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    combined = union_by_name(
        [left.select(on, lit(1).alias("_x")), right.select(on, lit(1).alias("_y"))]
    )
    return combined.groupBy(on).agg(*(count(axis).alias(axis) for axis in _AXES))


def _compute_tile_grids(key_counts: DataFrame, on: str, tile_size: int) -> DataFrame:
    """Return the keys that need more than one tile, with the tile count along each axis."""
    grids = key_counts.withColumns(
        {axis: ceil(col(axis) / tile_size) for axis in _AXES}
    )
    return grids.filter(col("_x") * col("_y") > 1)


def _replicate_to_tiles(
    side: DataFrame, grids: DataFrame, on: str, hash_axis: str, replicate_axis: str
) -> DataFrame:
    """Hash each row to one index on ``hash_axis`` and replicate it along ``replicate_axis``."""
    with_grid = skew_join(side, grids, on).fillna(1, _AXES)
    bucketed = with_grid.withColumn(hash_axis, pmod(xxhash64(*side.columns), hash_axis))
    return bucketed.withColumn(
        replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
    )


def with_membership(
    rows: DataFrame, members: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's key exists in ``members``."""
    member_keys = (
        members.select(as_list(on)).distinct().withColumn(flag_column, lit(True))
    )
    return skew_join(rows, member_keys, on).withColumn(
        flag_column, isnotnull(flag_column)
    )


def broadcast_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is small enough, otherwise a sort-merge join.

    Use this for tables whose size Spark cannot estimate, such as the output of a join or explode.
    Never hints a broadcast if the session has broadcast joins disabled.
    """
    broadcast_disabled = (
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")[0] == "-"
    )
    return table.hint(
        "merge" if broadcast_disabled or n_bytes > BROADCAST_BYTES else "broadcast"
    )


def materialize_with_join_hint(table: DataFrame) -> DataFrame:
    """Checkpoint and measure a table so that joins can broadcast it if it is small."""
    table = checkpoint(table)
    return broadcast_if_small(table, table.agg(estimate_total_bytes()).first()[0])


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key is in the distinct ``keys`` and the rest."""
    matched, unmatched = (
        skew_join(rows, keys, on, how) for how in ("left_semi", "left_anti")
    )
    return matched.select(rows.columns), unmatched.select(rows.columns)


def sift(
    rows: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key_hash`` may be in ``lookup_hashes`` and the rest.

    Uses a Bloom filter, which has no false negatives, so the rest can bypass a join's shuffle. The
    filter has a fixed size: too many hashes only let more false positives through to that join.
    """

    def get_word_and_mask(hash_value: Column) -> tuple[Column, Column]:
        shifts = (
            shiftright(hash_value, n).bitwiseAND(63).cast("int") for n in (40, 46, 52)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
        )
        return pmod(hash_value, _SIEVE_WORDS).alias("_word"), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word, mask = get_word_and_mask(lookup_hashes[0])
    bloom_filter = checkpoint(
        lookup_hashes.groupBy(word).agg(bit_or(mask).alias("_bits"))
    )
    word, mask = get_word_and_mask(key_hash)
    probed = rows.select("*", word).join(broadcast(bloom_filter), "_word", "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Use a Bloom filter to drop most rows with no match in ``keys`` before a join's shuffle."""
    return sift(rows, xxhash64(on), keys.select(xxhash64(on)))[0]


def update_from(
    target: DataFrame,
    updates: DataFrame,
    on: str | Sequence[str],
    newer_by: Sequence[str] = (),
    hot_keys: bool = True,
) -> DataFrame:
    """Overwrite target columns with the values from ``updates``, including nulls, where keys match.

    ``updates`` must have at most one row per key. With ``newer_by``, a row is overwritten only if
    the update is greater in those columns. Other rows and columns are unchanged. With
    ``hot_keys=False``, updates that were just grouped by the key are not shuffled again.
    """
    keys = as_list(on)
    update_columns = [name for name in updates.columns if name not in keys]
    update = col("_update")
    should_update = update.isNotNull()
    if newer_by:
        should_update &= struct(
            *(update[name].alias(name) for name in newer_by)
        ) > struct(*newer_by)
    packed_updates = updates.select(*keys, struct(*update_columns).alias("_update"))
    joined = (
        skew_join(target, packed_updates, keys)
        if hot_keys
        else target.join(packed_updates, keys, "left")
    )
    new_values = {
        name: when(should_update, update[name]).otherwise(col(name))
        for name in update_columns
    }
    return joined.withColumns(new_values).select(target.columns)


def first_per_key(
    rows: DataFrame, by: str | Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Partial aggregation avoids skew on hot keys."""
    return _select_one_per_key(rows, as_list(by), min_by, order)


def last_per_key(
    rows: DataFrame, by: str | Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``; nulls sort first."""
    return _select_one_per_key(rows, as_list(by), max_by, order)


def _select_one_per_key(
    rows: DataFrame,
    keys: list[str],
    agg_func: Callable[..., Column],
    order: Sequence[Column | str],
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    selected = rows.groupBy(keys).agg(
        agg_func(payload, struct(*order)).alias("_chosen")
    )
    return selected.select(*keys, "_chosen.*")
