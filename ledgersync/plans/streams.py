"""Queries that replay a feed through a streaming job and return the final state of its store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgersync.functions.billing import POSTING_FIELDS
from ledgersync.functions.text import is_blank
from ledgersync.jobs.targets import (
    CONTACT_TARGET,
    CUSTOMER_TARGET,
    VENDOR_TARGET,
    SyncTarget,
)
from ledgersync.operators.articles import parse_articles
from ledgersync.operators.contact_sync import (
    POSTAL_FIELDS,
    ContactTables,
    denormalize_contacts,
    build_contact_updates,
)
from ledgersync.operators.links import resolve_links
from ledgersync.operators.postings import with_billed_state
from ledgersync.sources.feeds import replay_feed
from ledgersync.sources.store import Store, Snapshot
from ledgersync.sources.tables import Tables
from ledgersync.streaming import invoicing, monitoring
from ledgersync.streaming.refresh import refresh_on_change, watch_links


def customer_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked customers after applying the CRM change stream."""
    return _get_refreshed_ledger(Tables(spark, data_dir), CUSTOMER_TARGET)


def vendor_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked vendors after applying the CRM change stream."""
    return _get_refreshed_ledger(Tables(spark, data_dir), VENDOR_TARGET)


def contact_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked Debitors and their addresses after applying the CRM change stream."""
    snapshot = _run_refresh_stream(Tables(spark, data_dir), CONTACT_TARGET)
    contact_tables = ContactTables(snapshot["contacts"], snapshot["addresses"])
    updates = build_contact_updates(
        snapshot[CONTACT_TARGET.accounts_table], contact_tables.contacts
    )
    shipping_fields = [f"ship_{field}" for field in POSTAL_FIELDS]
    shipping_columns = [
        when(~is_blank(name), col(name)).alias(name) for name in shipping_fields
    ]
    linked_contacts = denormalize_contacts(contact_tables).join(updates, "id")
    return linked_contacts.select(
        "id", "account_id", "company", *POSTAL_FIELDS, *shipping_columns
    )


def link_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unresolved link audit findings for both ledgers after all CRM changes."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "link-findings")
    watch_links(
        replay_feed(tables, "crm_account_changes"), tables, store
    ).awaitTermination()
    return store.current()["link_findings"]


def invoice_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines populated from the request stream, each exactly once."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "line-stream")
    requests = replay_feed(tables, "line_requests")
    articles = parse_articles(tables["article_lines"])
    invoicing.start_line_fill_stream(requests, articles, store).awaitTermination()
    return store.current()["invoice_lines"].drop("ts")


def invoice_posting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's posting fields and billing state after applying the posting stream."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "posting-stream")
    postings = replay_feed(tables, "invoice_postings")
    invoicing.start_posting_stream(postings, tables, store).awaitTermination()
    invoices = with_billed_state(store.current()["invoices"])
    return invoices.select("guid", "posting_id", *POSTING_FIELDS, "billed_state")


def autocomplete_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest action, account and price per description from the invoice line stream."""
    store = Store.scratch(spark, "autocomplete")
    entries = replay_feed(Tables(spark, data_dir), "invoice_entries")
    invoicing.start_autocomplete_stream(entries, store).awaitTermination()
    return invoicing.read_autocomplete_index(store.current())


def account_change_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, distinct accounts and late arrivals per day in the CRM change feed."""
    store = Store.scratch(spark, "change-rate")
    changes = replay_feed(Tables(spark, data_dir), "crm_account_changes")
    monitoring.count_changes_per_day(changes, store).awaitTermination()
    return store.current()["daily_changes"]


def account_edit_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's edits into bursts; only the last edit of a burst needs syncing."""
    store = Store.scratch(spark, "edit-bursts")
    changes = replay_feed(Tables(spark, data_dir), "crm_account_changes")
    monitoring.track_edit_bursts(changes, store).awaitTermination()
    return store.current()["edit_bursts"]


def requests_after_posting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for line requests made within a week after their invoice was billed."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "alerts")
    feeds = [
        replay_feed(tables, name) for name in ("line_requests", "invoice_postings")
    ]
    invoicing.alert_on_late_requests(
        *feeds, tables["invoices"], store
    ).awaitTermination()
    return store.current()["alerts"]


def _run_refresh_stream(tables: Tables, target: SyncTarget) -> Snapshot:
    store = Store.scratch(tables.spark, f"{target.name}-refresh")
    changes = replay_feed(tables, "crm_account_changes")
    refresh_on_change(changes, tables, store, target).awaitTermination()
    return store.current()


def _get_refreshed_ledger(tables: Tables, target: SyncTarget) -> DataFrame:
    snapshot = _run_refresh_stream(tables, target)
    table_name = target.numbered_table
    linked_parties = resolve_links(
        snapshot[target.accounts_table], snapshot[table_name], target.link
    )
    return linked_parties.select("guid", "account_id", *target.tables[table_name])
