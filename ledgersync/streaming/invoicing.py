"""Streaming jobs for invoicing: line requests, postings and invoice entries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ledgersync.functions.billing import derive_billing_state
from ledgersync.jobs.intake import SyncFingerprint, load_baseline_invoices
from ledgersync.jobs.invoicing import write_filled_lines, write_postings
from ledgersync.operators.changes import ChangeSet, deduplicate_against_history
from ledgersync.operators.increments import filter_by_keys
from ledgersync.operators.invoice_lines import AUTOCOMPLETE_FIELDS
from ledgersync.operators.joins import last_per_key, skew_join, union_by_name
from ledgersync.operators.postings import (
    INVOICE_NUMBER_KEY,
    apply_latest_postings,
    find_requests_after_postings,
    stray_postings,
    winning_postings,
)
from ledgersync.operators.search import index_catalog
from ledgersync.presets import DEFAULT_LINE_CONFIG, LineRules
from ledgersync.session import checkpoint, run_concurrently
from ledgersync.sources.store import Transaction, Store, Snapshot
from ledgersync.sources.tables import Tables
from ledgersync.streaming.batches import (
    apply_empty_batch_on_restart,
    start_store_stream,
)

_UPDATES_BEFORE_FOLDING = 16


def start_line_fill_stream(
    requests: DataFrame,
    articles: DataFrame,
    store: Store,
    config: LineRules = DEFAULT_LINE_CONFIG,
    every: str | None = None,
) -> StreamingQuery:
    """Process each incoming line request once, writing to the same tables as the batch job.

    The catalog is indexed when the stream starts, and each batch looks up only its own terms.
    """
    catalog = index_catalog(articles)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        write_filled_lines(txn, batch_df, catalog, config)

    return start_store_stream(requests, store, "invoice_lines", process_batch, every)


def start_posting_stream(
    postings: DataFrame, source: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply postings as they arrive, writing to the same tables as the batch job.

    Each batch writes only the invoices it changes. The first batch, and the first one after the
    source invoices change, run a full refresh.
    """
    source.read("invoices")

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        inputs = source.reopened()
        fingerprint = SyncFingerprint(
            "postings", inputs.read("invoices"), ["invoices", "winning_postings"]
        )
        if not fingerprint.holds(txn):
            write_postings(txn, load_baseline_invoices(inputs, txn), batch_df)
        elif not batch_df.isEmpty():
            _upsert_postings(txn, batch_df)
        fingerprint.record(txn)

    apply_empty_batch_on_restart(postings, store, "postings", process_batch)
    return start_store_stream(postings, store, "postings", process_batch, every)


def _upsert_postings(txn: Transaction, batch_df: DataFrame) -> None:
    def read_affected_rows(table: str) -> DataFrame:
        return checkpoint(
            filter_by_keys(
                txn[table], batch_df.select(*INVOICE_NUMBER_KEY), *INVOICE_NUMBER_KEY
            )
        )

    invoices, stored_postings, new_postings = run_concurrently(
        txn.spark,
        lambda: read_affected_rows("invoices"),
        lambda: read_affected_rows("winning_postings"),
        lambda: deduplicate_against_history(
            batch_df, "posting_id", txn["stray_postings"]
        ),
    )
    latest_postings = winning_postings(union_by_name([stored_postings, batch_df]))
    run_concurrently(
        txn.spark,
        lambda: txn.amend(
            invoices=ChangeSet(
                ["guid"], invoices, apply_latest_postings(invoices, latest_postings)
            ),
            winning_postings=ChangeSet(
                INVOICE_NUMBER_KEY, stored_postings, latest_postings
            ),
        ),
        lambda: txn.append(stray_postings=stray_postings(invoices, new_postings)),
    )


def start_autocomplete_stream(
    entries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest entry and entry count per description; see ``read_autocomplete_index``.

    Spark's state store holds one row per description, and each batch writes only updated rows.
    """
    latest_entry = F.max(struct("entry_ts", "entry_id", *AUTOCOMPLETE_FIELDS)).alias(
        "latest"
    )
    valid_entries = entries.filter(isnotnull("description"))
    index_df = valid_entries.groupBy("description").agg(
        latest_entry, count("*").alias("n_entries")
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            autocomplete_updates=batch_df.select("description", "latest.*", "n_entries")
        )
        if len(txn.folders("autocomplete_updates")) > _UPDATES_BEFORE_FOLDING:
            txn.replace(autocomplete_updates=read_autocomplete_index(txn))

    return start_store_stream(
        index_df, store, "autocomplete", process_batch, every, output_mode="update"
    )


def read_autocomplete_index(version: Snapshot) -> DataFrame:
    """Return a snapshot's autocomplete lookup table, with one row per description."""
    index_df = last_per_key(
        version["autocomplete_updates"], "description", ["n_entries"]
    )
    return index_df.select(
        "description", "entry_id", "entry_ts", *AUTOCOMPLETE_FIELDS, "n_entries"
    )


def alert_on_late_requests(
    requests: DataFrame,
    postings: DataFrame,
    invoices: DataFrame,
    store: Store,
    window: timedelta = timedelta(days=7),
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``alerts`` each request made within ``window`` after a posting bills its invoice.

    Either side can arrive arbitrarily late, so both are stored in tables instead of stream-stream
    join state, which would never expire. A match is emitted by the batch in which its second side
    arrives, and each batch reads only the time range that it can match.
    """
    invoice_keys = invoices.select(
        col("guid").alias("invoice_guid"), *INVOICE_NUMBER_KEY
    )
    request_columns = ["request_id", "ts", "invoice_guid"]
    posting_columns = ["posting_id", "ts", *INVOICE_NUMBER_KEY]
    live_requests = requests.filter(~col("dry_run").eqNullSafe(True)).select(
        request_columns
    )
    billings = postings.filter(derive_billing_state() == "billed").select(
        posting_columns
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        def get_new_rows(columns: list[str], table: str) -> DataFrame:
            return deduplicate_against_history(
                batch_df.select(columns).dropna(), columns[0], txn.get(table)
            )

        new_requests, new_billings = run_concurrently(
            store.spark,
            lambda: checkpoint(
                skew_join(
                    get_new_rows(request_columns, "requests"),
                    invoice_keys,
                    "invoice_guid",
                    "inner",
                )
            ),
            lambda: checkpoint(get_new_rows(posting_columns, "billings")),
        )
        join_pairs = [(new_requests, new_billings)]
        if "alerts" in txn:
            time_filter = _time_range_filter(batch_df, window)
            join_pairs = [
                (
                    new_requests,
                    union_by_name([txn["billings"].filter(time_filter), new_billings]),
                ),
                (txn["requests"].filter(time_filter), new_billings),
            ]
        alerts = union_by_name(
            find_requests_after_postings(*pair, window) for pair in join_pairs
        )
        txn.append(alerts=alerts, requests=new_requests, billings=new_billings)

    return start_store_stream(
        union_by_name([live_requests, billings]), store, "alerts", process_batch, every
    )


def _time_range_filter(batch_df: DataFrame, margin: timedelta) -> Column:
    """Build a ``ts`` range predicate that Parquet can push down to skip the rest of the history."""
    bounds = batch_df.agg(
        F.min("ts").cast("string"), F.max("ts").cast("string")
    ).first()
    min_ts, max_ts = (lit(ts).cast("timestamp_ntz") for ts in bounds)
    return col("ts").between(min_ts - margin, max_ts + margin)
