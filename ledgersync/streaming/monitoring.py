"""Metrics on the CRM change feed, used to choose a sync frequency.

Changes can arrive weeks late and more than once, and none may be dropped. Deduplication state is
therefore stored in tables, and each batch reads only the range that it overlaps.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.streaming import StreamingQuery

from ledgersync.functions.times import seconds_between
from ledgersync.operators.changes import ChangeSet, deduplicate_against_history
from ledgersync.operators.history import merge_sessions, changes_to_sessions
from ledgersync.operators.increments import filter_by_keys
from ledgersync.operators.joins import union_by_name
from ledgersync.session import checkpoint, run_concurrently
from ledgersync.sources.store import Transaction, Store
from ledgersync.streaming.batches import start_store_stream


def count_changes_per_day(
    changes: DataFrame,
    store: Store,
    late_threshold: timedelta = timedelta(hours=1),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_changes``: counts of changes, accounts and late arrivals per event date."""
    delay_seconds = seconds_between(col("ts"), col("received_ts"))
    change_metrics = changes.select(
        "seq",
        "id",
        col("ts").cast("date").alias("day"),
        lit(1).alias("n_changes"),
        (col("received_ts") > col("ts") + late_threshold).cast("int").alias("n_late"),
        floor(delay_seconds).cast("long").alias("max_delay_seconds"),
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        dedup_key = ["day", "id"]
        new_changes, new_account_days = run_concurrently(
            store.spark,
            lambda: checkpoint(
                deduplicate_against_history(batch_df, "seq", txn.get("counted_changes"))
            ),
            lambda: checkpoint(
                deduplicate_against_history(
                    batch_df.select(dedup_key), dedup_key, txn.get("account_days")
                )
            ),
        )
        partial_counts = [
            new_changes,
            new_account_days.withColumn("n_accounts", lit(1)),
        ]
        if "daily_changes" in txn:
            partial_counts.append(txn["daily_changes"])
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_changes", "n_accounts", "n_late")
        ]
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        daily_totals = (
            union_by_name(partial_counts).groupBy("day").agg(*sum_exprs, max_delay)
        )
        run_concurrently(
            store.spark,
            lambda: txn.replace(daily_changes=daily_totals),
            lambda: txn.append(
                counted_changes=new_changes.select("seq"), account_days=new_account_days
            ),
        )

    return start_store_stream(
        change_metrics, store, "daily_changes", process_batch, every
    )


def track_edit_bursts(
    changes: DataFrame,
    store: Store,
    gap: timedelta = timedelta(minutes=10),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``edit_bursts``: per-account sessions of changes at most ``gap`` apart.

    A late change may extend a stored session or merge two. Only changed sessions are written.
    """

    def upsert_sessions(new_sessions: DataFrame, txn: Transaction) -> None:
        if "edit_bursts" not in txn:
            txn.replace(edit_bursts=merge_sessions(new_sessions, gap))
            return
        account_ids = new_sessions.select("account_id")
        stored_sessions = checkpoint(
            filter_by_keys(txn["edit_bursts"], account_ids, "account_id")
        )
        merged_sessions = merge_sessions(
            union_by_name([stored_sessions, new_sessions]), gap
        )
        txn.amend(
            edit_bursts=ChangeSet(
                ["account_id", "first_ts"], stored_sessions, merged_sessions
            )
        )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_changes = checkpoint(
            deduplicate_against_history(batch_df, "seq", txn.get("burst_changes"))
        )
        run_concurrently(
            store.spark,
            lambda: upsert_sessions(changes_to_sessions(new_changes), txn),
            lambda: txn.append(burst_changes=new_changes.select("seq")),
        )

    return start_store_stream(
        changes.select("seq", "ts", "id"), store, "edit_bursts", process_batch, every
    )
