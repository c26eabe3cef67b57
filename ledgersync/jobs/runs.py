"""Scheduled end-to-end pipelines composed of the individual jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ledgersync.functions.columns import count_or_zero
from ledgersync.jobs.accounts import write_snapshot
from ledgersync.jobs.intake import load_baseline_invoices, load_baseline_tables
from ledgersync.jobs.invoicing import run_posting, write_entries, write_postings
from ledgersync.jobs.sync import run_scheduled_sync, write_sync
from ledgersync.jobs.targets import CUSTOMER_TARGET
from ledgersync.operators.articles import parse_articles
from ledgersync.operators.billing import (
    with_letter_status,
    find_newly_billed,
    with_lines,
)
from ledgersync.operators.joins import skew_join
from ledgersync.operators.links import parse_notes
from ledgersync.presets import DEFAULT_LINE_CONFIG, LineRules
from ledgersync.session import checkpoint
from ledgersync.sources.store import Transaction, Store, Snapshot
from ledgersync.sources.tables import Tables

_BILLING_INPUTS = (
    "crm_accounts",
    "crm_account_changes",
    "ledger_customers",
    "line_requests",
    "article_lines",
    "invoices",
    "invoice_entries",
    "invoice_postings",
)


def run_sync_and_post(
    source: Tables, store: Store, on_duplicate: str = "first"
) -> Snapshot:
    """Run the periodic pipeline: sync customers, vendors and contacts, then post the invoices.

    Ledger rows added since the last run are ingested. Rerunning on the same sources is idempotent.
    """
    source.read("invoices", "invoice_postings")
    run_scheduled_sync(source, store, on_duplicate=on_duplicate)
    run_posting(source, store)
    return store.current()


def run_billing(
    source: Tables, store: Store, export: Store, config: LineRules = DEFAULT_LINE_CONFIG
) -> DataFrame:
    """Refresh the customers, add the requested lines, post invoices and export the new letters.

    Returns ``billed_invoices``: the sales invoices billed in this run, with their ``letter`` status.
    Ready letters go to the export's ``letters`` and the rest to ``held_letters``. Each stage is
    committed separately, and an interrupted run is resumed by the next call.
    """
    if export.root == store.root:
        raise ValueError("The export needs a location of its own")
    source.read(*_BILLING_INPUTS)
    stages = {
        "customers": lambda txn: _refresh_customers(source, txn),
        "entries": lambda txn: write_entries(
            txn, parse_articles(source["article_lines"]), source, config, complete=True
        ),
        "postings": lambda txn: _post_and_validate(source, txn),
        "letters": lambda txn: _export_letters(txn, export),
    }
    for name in store.current().notes.get("open_stages") or stages:
        with store.publish() as txn:
            stages[name](txn)
            txn.notes["open_stages"] = list(stages)[list(stages).index(name) + 1 :]
    return txn["billed_invoices"]


def _refresh_customers(source: Tables, txn: Transaction) -> None:
    write_snapshot(source, txn)
    accounts = checkpoint(parse_notes(txn["crm_accounts"], CUSTOMER_TARGET.link))
    baseline = load_baseline_tables(source, txn, CUSTOMER_TARGET)
    write_sync(txn, CUSTOMER_TARGET, accounts, source, baseline, "first")


def _get_sales_entries(sales: DataFrame, version: Snapshot) -> DataFrame:
    return skew_join(version["invoice_entries"], sales, "invoice_guid", "left_semi")


def _post_and_validate(source: Tables, txn: Transaction) -> None:
    baseline = load_baseline_invoices(source, txn)
    write_postings(txn, baseline, source["invoice_postings"])
    sales = checkpoint(find_newly_billed(baseline, txn["invoices"]))
    validated = with_letter_status(
        sales, _get_sales_entries(sales, txn), txn["ledger_customers"]
    )
    added_counts = (
        txn["appended_lines"].groupBy("invoice_guid").agg(count("*").alias("n_added"))
    )
    billed = validated.join(added_counts, "invoice_guid", "left")
    txn.replace(billed_invoices=billed.withColumn("n_added", count_or_zero("n_added")))
    txn.append(held_letters=txn["billed_invoices"].filter(col("letter") != "ready"))


def _export_letters(version: Snapshot, export: Store) -> None:
    """Export the ready letters, skipping those already exported.

    The stage must be idempotent because it is rerun if the job stops just after the export commits.
    """
    key_columns = ["invoice_guid", "posting_id"]
    ready = version["billed_invoices"].filter(col("letter") == "ready")
    letters = ready.select(
        *key_columns, "invoice_id", "customer_id", "address_block", "total"
    )
    with export.publish() as txn:
        if "letters" in txn:
            letters = letters.join(txn["letters"], key_columns, "left_anti")
        txn.append(letters=with_lines(letters, _get_sales_entries(letters, version)))
