"""Queries that post invoices and report on invoices, their lines and their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersync.jobs.invoicing import run_letter_export, run_posting
from ledgersync.jobs.runs import run_billing
from ledgersync.operators import account_tree, billing, postings, sales
from ledgersync.sources.store import Store
from ledgersync.sources.tables import Tables


def invoice_posting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest posting order to each invoice and return the resulting invoices."""
    return run_posting(Tables(spark, data_dir), Store.scratch(spark, "posting")).drop(
        "posting_id"
    )


def billing_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run billing end to end and return the billed sales invoices with their letter status."""
    target_store, export_store = (
        Store.scratch(spark, label) for label in ("billing", "billing-letters")
    )
    return run_billing(Tables(spark, data_dir), target_store, export_store).select(
        *("invoice_guid", "posting_id", "customer_id", "address_block"),
        *("n_lines", "n_added", "n_unpriced", "total", "letter"),
    )


def invoice_posting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each invoice with its owner's name and the account names for its posting fields."""
    table_names = ("invoices", "ledger_customers", "ledger_vendors", "ledger_accounts")
    return postings.build_posting_report(*Tables(spark, data_dir).read(*table_names))


def party_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine customers and vendors into a single lookup table of invoice owners."""
    return postings.party_directory(*Tables(spark, data_dir).ledgers().values())


def invoice_billed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice as billed, open or partially posted."""
    invoices = postings.with_billed_state(Tables(spark, data_dir)["invoices"])
    return invoices.select("guid", "id", "owner_type", "billed_state")


def validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each posting order would be applied, along with any warnings."""
    tables = Tables(spark, data_dir).read(
        "invoice_postings", "invoices", "ledger_accounts"
    )
    return postings.validate_postings(*tables)


def invoice_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with invalid owners, payers, accounts or invoice numbers."""
    tables = Tables(spark, data_dir)
    invoices, accounts, entries = tables.read(
        "invoices", "ledger_accounts", "invoice_entries"
    )
    return postings.find_invoice_issues(invoices, tables.ledgers(), accounts, entries)


def invoice_letter_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the up-to-date address block, lines and total for each invoice letter."""
    return run_letter_export(Tables(spark, data_dir), Store.scratch(spark, "letters"))


def undeliverable_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open invoices that could not be mailed after a sync."""
    tables = Tables(spark, data_dir).read(
        "invoices", "ledger_customers", "crm_accounts"
    )
    return billing.find_undeliverable_invoices(*tables)


def billing_summary_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's invoices by state, with billed and unbilled totals."""
    tables = Tables(spark, data_dir).read(
        "ledger_customers", "invoices", "invoice_entries"
    )
    return billing.summarize_billing(*tables)


def unbilled_invoice_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age and value of sales invoices that remain unbilled after posting."""
    tables = Tables(spark, data_dir)
    posted = postings.post_invoices(*tables.read("invoices", "invoice_postings"))
    return billing.compute_unbilled_aging(posted, tables["invoice_entries"])


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each invoice number sequence."""
    return billing.find_invoice_number_gaps(Tables(spark, data_dir)["invoices"])


def top_articles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling articles per month on billed sales invoices."""
    return sales.rank_top_articles(
        *Tables(spark, data_dir).read("invoice_entries", "invoices")
    )


def distinct_buyers_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customers who bought each article."""
    return sales.count_buyers_by_article(
        *Tables(spark, data_dir).read("invoice_entries", "invoices")
    )


def article_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each article's invoiced prices."""
    return sales.compute_price_quantiles(Tables(spark, data_dir)["invoice_entries"])


def ledger_account_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colon-separated path that invoice lines use to reference each ledger account."""
    return account_tree.build_account_paths(
        Tables(spark, data_dir)["ledger_accounts"]
    ).drop("lineage")


def income_account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up invoice line amounts to their income account and all of its ancestors."""
    tables = Tables(spark, data_dir).read("invoice_entries", "ledger_accounts")
    return account_tree.roll_up_income(*tables)
