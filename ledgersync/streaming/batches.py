"""Exactly-once micro-batch writes to a versioned store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgersync.sources.store import Transaction, Store

# Each batch adds a directory to every table it appends to; compaction limits file listing on read.
_BATCHES_PER_COMPACTION = 500


def apply_empty_batch_on_restart(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> None:
    """Process an empty batch on restart to pick up ledger changes made while the stream was down."""
    with store.publish() as txn:
        if f"{name}_batch" in txn.notes:
            process_batch(
                store.spark.createDataFrame([], stream_df.schema).limit(0), txn
            )


def start_store_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream in which ``process_batch`` writes each micro-batch as a new store version.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the stream processes all
    available data and stops. The batch ID is committed atomically with the tables, so after a
    restart a batch is either reprocessed in full or skipped as already committed.
    """
    last_batch_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming disables AQE, but the queries within a batch rely on it to handle skewed keys.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        with store.publish() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                process_batch(batch_df, txn)
                txn.notes[last_batch_key] = batch_id
            else:
                # Stateful operators only commit their state once their output has been consumed.
                batch_df.write.format("noop").mode("append").save()
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            store.compact()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
