"""Queries about the links between the CRM, the ledger and the contact book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ledgersync.jobs.sync import run_audit
from ledgersync.jobs.targets import (
    ALL_TARGETS,
    CONTACT_TARGET,
    CUSTOMER_TARGET,
    VENDOR_TARGET,
)
from ledgersync.operators import contact_quality, link_quality
from ledgersync.operators.cross_reference import cluster_linked_records
from ledgersync.operators.links import compare_policies, extract_links_by_role
from ledgersync.presets import CUSTOMER_LINK, VENDOR_LINK
from ledgersync.sources.store import Store
from ledgersync.sources.tables import Tables


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer and vendor numbers referenced in account notes."""
    links = extract_links_by_role(
        Tables(spark, data_dir)["crm_accounts"], [CUSTOMER_LINK, VENDOR_LINK]
    )
    return links.filter(isnotnull("ref")).select(
        "role", "account_id", "account_name", "ref"
    )


def customer_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatched, duplicate, missing or dangling links from accounts to ledger customers."""
    return run_audit(
        Tables(spark, data_dir), Store.scratch(spark, "audit"), CUSTOMER_TARGET
    )


def vendor_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatched, duplicate, missing or dangling links from accounts to ledger vendors."""
    return run_audit(
        Tables(spark, data_dir), Store.scratch(spark, "audit"), VENDOR_TARGET
    )


def contact_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatched, duplicate, missing or dangling links from accounts to Debitor contacts."""
    return run_audit(
        Tables(spark, data_dir), Store.scratch(spark, "audit"), CONTACT_TARGET
    )


def resolve_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source account selected for each customer under each duplicate-link policy."""
    accounts, customers = Tables(spark, data_dir).read(
        "crm_accounts", "ledger_customers"
    )
    return compare_policies(
        accounts, customers.select("guid", "id"), CUSTOMER_LINK
    ).select(
        "policy",
        col("guid").alias("customer_guid"),
        col("id").alias("customer_id"),
        "account_id",
        "account_name",
        "n_claimants",
    )


def link_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by link status for each ledger."""
    tables = Tables(spark, data_dir)
    return link_quality.summarize_link_health(tables["crm_accounts"], tables.ledgers())


def unclaimed_ledger_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and vendors that no account links to, with their invoice activity."""
    tables = Tables(spark, data_dir)
    accounts, invoices = tables.read("crm_accounts", "invoices")
    return link_quality.find_unlinked_parties(accounts, tables.ledgers(), invoices)


def duplicate_ledger_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer, vendor and Debitor numbers, which make links ambiguous."""
    tables = Tables(spark, data_dir)
    targets = {
        t.numbered_table: (tables[t.numbered_table], t.link) for t in ALL_TARGETS
    }
    return link_quality.find_duplicate_numbers(tables["crm_accounts"], targets)


def conflicting_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose notes contain conflicting numbers; a sync silently uses the first."""
    tables = Tables(spark, data_dir)
    return link_quality.find_conflicting_markers(
        tables["crm_accounts"], tables.ledgers()
    )


def repair_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the most likely customer number for each dangling link."""
    accounts, customers = Tables(spark, data_dir).read(
        "crm_accounts", "ledger_customers"
    )
    return link_quality.propose_link_repairs(accounts, customers, CUSTOMER_LINK)


def unmarked_number_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger numbers in unlinked accounts' notes, which may indicate a misspelt marker."""
    tables = Tables(spark, data_dir)
    return link_quality.find_unmarked_mentions(tables["crm_accounts"], tables.ledgers())


def suspicious_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that pass the audit but have very low account-to-customer name similarity."""
    accounts, customers = Tables(spark, data_dir).read(
        "crm_accounts", "ledger_customers"
    )
    return link_quality.find_name_mismatches(accounts, customers, CUSTOMER_LINK)


def dual_role_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and vendors linked to the same CRM account, with invoice counts per role."""
    tables = Tables(spark, data_dir)
    accounts, invoices = tables.read("crm_accounts", "invoices")
    return link_quality.find_dual_role_parties(accounts, tables.ledgers(), invoices)


def linked_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster linked accounts, customers, vendors and contacts into connected components."""
    tables = Tables(spark, data_dir)
    accounts, contacts = tables.read("crm_accounts", "contacts")
    return cluster_linked_records(accounts, tables.ledgers(), contacts)


def ledger_contact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger customers with contacts, flagging missing rows and address mismatches."""
    tables = Tables(spark, data_dir).read("ledger_customers", "contacts", "addresses")
    return contact_quality.reconcile_with_ledger(*tables)


def contact_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling references and shared or unused rows in the contact book."""
    return contact_quality.find_contact_issues(
        *Tables(spark, data_dir).read("contacts", "addresses")
    )


def shipping_contact_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each shipping-contact chain to its last contact, or flag it as dangling or cyclic."""
    return contact_quality.resolve_shipping_chains(Tables(spark, data_dir)["contacts"])
