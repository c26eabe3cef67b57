"""Queries for CRM account change history and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgersync.functions.addresses import get_address_parts
from ledgersync.functions.columns import alias_columns
from ledgersync.jobs import accounts as jobs
from ledgersync.jobs.targets import CUSTOMER_TARGET
from ledgersync.operators import duplicates, history
from ledgersync.operators.audit import diff_findings
from ledgersync.operators.links import parse_notes, resolve_links
from ledgersync.presets import CUSTOMER_LINK, CUSTOMERS, LEDGERS
from ledgersync.session import checkpoint
from ledgersync.sources.store import Store
from ledgersync.sources.tables import Tables

_ACCOUNT_SOURCE_TABLES = ("crm_accounts", "crm_account_changes")


def account_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the CRM snapshot and return each account with its change type."""
    store = Store.scratch(spark, "snapshot")
    return jobs.run_snapshot_merge(Tables(spark, data_dir), store).drop("ts")


def incremental_customer_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer updates caused by account changes since the last full sync."""
    store = Store.scratch(spark, "incremental-sync")
    updates = jobs.run_incremental_sync(Tables(spark, data_dir), store, CUSTOMER_TARGET)
    return updates.drop("n_changed")


def account_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of the names and billing addresses that syncs overwrite."""
    return jobs.run_address_history(
        Tables(spark, data_dir), Store.scratch(spark, "history")
    )


def link_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account changes that added, removed or redirected a ledger customer link."""
    accounts, changes = Tables(spark, data_dir).read(*_ACCOUNT_SOURCE_TABLES)
    return history.find_link_changes(accounts, changes, CUSTOMER_LINK)


def audit_findings_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customer link findings as new, resolved or open after applying the change feed."""
    tables = Tables(spark, data_dir)
    audit_columns = ["id", "name", "type", "description"]
    before = checkpoint(
        parse_notes(tables["crm_accounts"].select(audit_columns), CUSTOMER_LINK)
    )
    changes = tables["crm_account_changes"].select(
        *audit_columns, *history.VERSION_ORDER
    )
    after = checkpoint(
        history.get_current_accounts(before, parse_notes(changes, CUSTOMER_LINK))
    )
    return diff_findings(before, after, tables["ledger_customers"], CUSTOMERS)


def link_health_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, dangling and missing customer links at each month end."""
    tables = Tables(spark, data_dir).read(*_ACCOUNT_SOURCE_TABLES, "ledger_customers")
    return history.compute_monthly_link_health(*tables, CUSTOMER_LINK)


def invoice_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and billing address as of the time each sales invoice was opened."""
    tables = Tables(spark, data_dir).read(
        "invoices", "ledger_customers", *_ACCOUNT_SOURCE_TABLES
    )
    return history.get_addresses_at_opening(*tables, CUSTOMERS)


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share a postal code and have names within edit distance 1."""
    return duplicates.cluster_duplicate_accounts(
        Tables(spark, data_dir)["crm_accounts"]
    )


def near_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with nearly identical names and billing addresses."""
    return duplicates.find_similar_accounts(Tables(spark, data_dir)["crm_accounts"])


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate accounts and return each surviving record with its linked ledger row counts."""
    outputs = jobs.run_account_merge(
        Tables(spark, data_dir), Store.scratch(spark, "merge")
    )
    merged = parse_notes(
        outputs["merged_accounts"], *(ledger.link for ledger in LEDGERS)
    )
    redirects_by_survivor = outputs["account_redirects"].groupBy(
        col("survivor_id").alias("id")
    )
    survivors = redirects_by_survivor.agg(count("*").alias("n_merged")).join(
        merged, "id"
    )
    report = survivors.select(
        col("id").alias("account_id"),
        "n_merged",
        "name",
        "type",
        *alias_columns(get_address_parts("billing")),
        *(ledger.link.ref_column for ledger in LEDGERS),
    )
    for ledger in LEDGERS:
        links_by_account = resolve_links(
            merged, outputs[ledger.table], ledger.link
        ).groupBy("account_id")
        counts = links_by_account.agg(count("*").alias(f"n_{ledger.link.role}s_synced"))
        report = report.join(counts, "account_id", "left")
    return report.fillna(0)
