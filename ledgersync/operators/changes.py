"""Change detection for synced tables and incremental deduplication of feeds."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgersync.functions.columns import digest, count_true
from ledgersync.operators.joins import as_list, sift, union_by_name


class ChangeSet(NamedTuple):
    """Before and after images of a subset of a table's rows. ``key`` is unique and non-null."""

    key: Sequence[str]
    before: DataFrame
    after: DataFrame

    def differences(self, columns: Sequence[str]) -> DataFrame:
        """Return the changed keys, each with its new ``row``, which is null for deletes."""
        old = self.before.select(*self.key, struct(*columns).alias("old"))
        new = self.after.select(*self.key, struct(*columns).alias("row"))
        return (
            old.join(new, list(self.key), "full")
            .filter(~equal_null("old", "row"))
            .drop("old")
        )


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum of a table's rows."""
    hashes = xxhash64(to_json(struct("*"))).cast("decimal(20)")
    return str(rows.agg(F.sum(hashes)).first()[0])


def merge_from_source(
    stored: DataFrame,
    source: DataFrame,
    key: str,
    preserved_cols: Collection[str],
    link_cols: Collection[str] = (),
) -> DataFrame:
    """Upsert ``source`` into ``stored``. Matched rows keep their stored ``preserved_cols``.

    ``link_cols`` take the source value unless it is null, even if they are also preserved. Hashes
    are compared first to avoid shuffling rows that need no stored values.
    """
    combined = union_by_name([source.withColumn("_is_new", lit(True)), stored])
    columns = combined.drop("_is_new").columns
    compare_cols = [
        name for name in columns if name in preserved_cols or name in link_cols
    ]
    to_merge, passthrough = sift(
        combined, xxhash64(key), _find_mismatched_keys(combined, key, compare_cols)
    )
    old, new = (
        to_merge.filter(cond).select(key, struct(*columns).alias(name))
        for name, cond in (("_old", isnull("_is_new")), ("_new", isnotnull("_is_new")))
    )

    def merge_column(name: str) -> Column:
        if name in link_cols:
            return coalesce(col("_new")[name], col("_old")[name])
        return (
            coalesce("_old", "_new")
            if name in preserved_cols
            else coalesce("_new", "_old")
        )[name]

    merged = old.join(new, key, "full").select(
        *(merge_column(name).alias(name) for name in columns)
    )
    return merged.union(passthrough.filter("_is_new").select(columns))


def _find_mismatched_keys(
    combined: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return stored key hashes, except keys present once per side with equal ``compare_cols``."""
    row_hash = when(isnotnull(key), digest([*compare_cols, key]))
    n_rows, n_new = count("*"), count("_is_new")
    is_match = (n_rows == 2) & (n_new == 1) & bit_xor(row_hash).eqNullSafe(0)
    is_mismatched = ((n_rows > n_new) & ~is_match).alias("is_contested")
    keys = combined.groupBy(xxhash64(key).alias("hash")).agg(is_mismatched)
    return keys.filter("is_contested").select("hash")


def find_key_conflicts(
    stored: DataFrame, source: DataFrame, created: DataFrame, key: str
) -> DataFrame:
    """Return source rows that share a key with a ``created`` stored row but have different values."""
    key_hash = xxhash64(key)
    candidates, _ = sift(source, key_hash, created.select(key_hash))
    source_matches = candidates.join(created, key, "left_semi")
    stored_matches, _ = sift(stored, key_hash, candidates.select(key_hash))
    return find_changed_rows(stored_matches, source_matches, key).select(source.columns)


def find_changed_rows(
    before: DataFrame, after: DataFrame, key: str, keep_all: bool = False
) -> DataFrame:
    """Return the inserted and updated rows of ``after``, with ``change_type`` and ``n_changed``.

    Shared columns are compared with exact, null-safe equality. ``keep_all`` also returns unchanged
    (``none``) and deleted (``delete``) rows, and the columns that exist only in ``before``.
    """
    compare_cols = [
        name for name in after.columns if name in before.columns and name != key
    ]
    before_only_cols = [
        name for name in before.columns if keep_all and name not in after.columns
    ]
    old = col("_old")
    n_changed = count_true(~old[name].eqNullSafe(col(name)) for name in compare_cols)
    change_type = (
        when(old.isNull(), "insert")
        .when(isnull("_is_there"), "delete")
        .when(n_changed > 0, "update")
        .otherwise("none")
    )
    joined = after.withColumn("_is_there", lit(True)).join(
        before.select(key, *before_only_cols, struct(*compare_cols).alias("_old")),
        key,
        "full" if keep_all else "left",
    )
    if not keep_all:
        joined = joined.filter(old.isNull() | (n_changed > 0))
    return joined.select(
        key,
        change_type.alias("change_type"),
        n_changed.alias("n_changed"),
        *(name for name in after.columns if name != key),
        *before_only_cols,
    )


def deduplicate_against_history(
    rows: DataFrame,
    key: str | list[str],
    *history_tables: DataFrame | None,
    wide: bool = False,
) -> DataFrame:
    """Deduplicate ``rows`` by ``key`` and drop keys already present in ``history_tables``.

    A feed's first key column is mostly increasing. Filtering the history to that column's range in
    ``rows`` lets the Parquet reader skip nearly all of it, while still catching duplicates that
    arrive arbitrarily late. With ``wide``, keys are counted first so that only rows with duplicate
    keys are shuffled for deduplication.
    """
    keys = as_list(key)
    if wide:
        key_hash = xxhash64(*keys)
        duplicate_keys = rows.groupBy(keys).count().filter(col("count") > 1)
        duplicate_rows, unique_rows = sift(
            rows, key_hash, duplicate_keys.select(key_hash)
        )
        deduplicated = union_by_name([unique_rows, duplicate_rows.dropDuplicates(keys)])
    else:
        deduplicated = rows.dropDuplicates(keys)
    history = [table.select(keys) for table in history_tables if table is not None]
    if not history:
        return deduplicated
    leading_key = col(keys[0])
    min_key, max_key = rows.agg(F.min(leading_key), F.max(leading_key)).first()
    seen_keys = union_by_name(history).filter(leading_key.between(min_key, max_key))
    return deduplicated.join(seen_keys, keys, "left_anti").select(rows.columns)
