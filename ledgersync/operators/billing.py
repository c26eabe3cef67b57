"""Sales invoice reports: letters, totals, open items and numbering gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    length,
    nvl2,
    size,
    transform,
    when,
)

from ledgersync.functions.addresses import LETTER_ADDRESS_FIELDS
from ledgersync.functions.billing import (
    amount_or_zero,
    derive_billing_state,
    compute_entry_amount,
    is_digits,
)
from ledgersync.functions.columns import (
    count_or_zero,
    count_true,
    collect_true_labels,
    alias_columns,
)
from ledgersync.functions.text import is_blank
from ledgersync.operators.flat_sync import with_incoming_values
from ledgersync.operators.joins import skew_join, null_salted_join
from ledgersync.operators.lists import collect_ordered
from ledgersync.operators.ordered import previous_non_null, scan_in_blocks
from ledgersync.presets import CUSTOMERS

# Address lines required for a letter to be deliverable.
REQUIRED_ADDRESS_LINES = ("addr_name", "addr_addr1", "addr_addr2")


def filter_sales_invoices(invoices: DataFrame) -> DataFrame:
    """Return customer invoices with their ``billed_state``."""
    sales = invoices.filter(col("owner_type") == CUSTOMERS.owner_type)
    return sales.select(
        col("guid").alias("invoice_guid"),
        col("id").alias("invoice_id"),
        "owner_guid",
        "date_opened",
        derive_billing_state().alias("billed_state"),
    )


def with_totals(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each invoice's ``total``, ``n_lines`` and ``n_unpriced`` (lines with a null amount)."""
    counts = {"n_lines": count("*"), "n_unpriced": count_if(isnull("amount"))}
    totals = (
        entries.select("invoice_guid", compute_entry_amount().alias("amount"))
        .groupBy("invoice_guid")
        .agg(*alias_columns(counts), F.sum("amount").alias("total"))
    )
    zero_filled = {name: count_or_zero(name) for name in counts} | {
        "total": amount_or_zero("total")
    }
    return sales.join(totals, "invoice_guid", "left").withColumns(zero_filled)


def with_lines(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``lines``, an ordered array of each entry's description, quantity and price."""
    line_cols = ["description", "quantity", "price"]
    sort_cols = ["entry_ts", "entry_id"]
    invoice_entries = entries.filter(isnotnull("invoice_guid")).select(
        "invoice_guid", *sort_cols, *line_cols
    )
    lines_by_invoice = collect_ordered(
        invoice_entries,
        "invoice_guid",
        sort_cols,
        pack=lambda lines: transform(lines, lambda line: line.dropFields(*sort_cols)),
    )
    lines = coalesce("packed", array()).alias("lines")
    return sales.join(lines_by_invoice, "invoice_guid", "left").select(
        *sales.columns, lines
    )


def _build_recipients(customers: DataFrame) -> DataFrame:
    address_lines = array(*(f"addr_{line}" for line in LETTER_ADDRESS_FIELDS))
    return customers.select(
        col("guid").alias("owner_guid"),
        col("id").alias("customer_id"),
        array_join(F.filter(address_lines, lambda line: ~is_blank(line)), "\n").alias(
            "address_block"
        ),
        (count_true(map(is_blank, REQUIRED_ADDRESS_LINES)) == 0).alias(
            "is_deliverable"
        ),
    )


def build_invoice_letters(
    invoices: DataFrame, entries: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one row per sales invoice letter: address block, lines in entry order and total."""
    letters = skew_join(
        filter_sales_invoices(invoices),
        _build_recipients(customers),
        "owner_guid",
        "inner",
    )
    return with_lines(with_totals(letters, entries), entries).select(
        "invoice_guid",
        "invoice_id",
        "customer_id",
        "address_block",
        "lines",
        "n_unpriced",
        "total",
    )


def find_newly_billed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return sales invoices unbilled ``before`` posting and billed ``after``, with ``posting_id``."""
    is_billed = derive_billing_state() == "billed"
    sales = after.filter(is_billed & (col("owner_type") == CUSTOMERS.owner_type))
    newly_billed = sales.join(before.filter(~is_billed), "guid", "left_semi")
    return newly_billed.select(
        col("guid").alias("invoice_guid"),
        col("id").alias("invoice_id"),
        "owner_guid",
        "posting_id",
    )


def with_letter_status(
    sales: DataFrame, entries: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add recipient, totals and the ``letter`` status: ``ready`` or the first blocking reason."""
    status = (
        when(isnull("is_deliverable"), "no_customer")
        .when(~col("is_deliverable"), "no_address")
        .when(col("n_lines") == 0, "no_lines")
        .when(col("n_unpriced") > 0, "unpriced")
        .otherwise("ready")
    )
    with_recipients = null_salted_join(
        sales, _build_recipients(customers), "owner_guid", "invoice_guid"
    )
    return (
        with_totals(with_recipients, entries)
        .withColumn("letter", status)
        .drop("is_deliverable")
    )


def find_undeliverable_invoices(
    invoices: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find open invoices that would be undeliverable after a sync, and flag those it would cause."""

    def value_after_sync(name: str) -> Column:
        return nvl2("account_id", f"incoming.{name}", name)

    missing = collect_true_labels(
        {name: is_blank(value_after_sync(name)) for name in REQUIRED_ADDRESS_LINES}
    )
    missing_before = collect_true_labels(
        {name: is_blank(name) for name in REQUIRED_ADDRESS_LINES}
    )
    address_checks = with_incoming_values(accounts, customers, CUSTOMERS).select(
        col("guid").alias("customer_guid"),
        "account_id",
        array_join(missing, ",").alias("missing"),
        (size(missing_before) == 0).alias("caused_by_sync"),
    )
    open_invoices = filter_sales_invoices(invoices).filter(
        col("billed_state") == "open"
    )
    open_invoices = open_invoices.select(
        "invoice_guid", col("owner_guid").alias("customer_guid")
    )
    undeliverable = skew_join(
        open_invoices,
        address_checks.filter(col("missing") != ""),
        "customer_guid",
        "inner",
    )
    return undeliverable.select("invoice_guid", *address_checks.columns)


def summarize_billing(
    customers: DataFrame, invoices: DataFrame, entries: DataFrame
) -> DataFrame:
    """Aggregate invoice counts by state, and billed and unbilled amounts, per customer."""
    state = col("billed_state")
    states = ("billed", "partial", "open")
    amount_filters = {
        "billed_amount": state == "billed",
        "unbilled_amount": state != "billed",
    }
    customer_totals = (
        with_totals(filter_sales_invoices(invoices), entries)
        .groupBy(col("owner_guid").alias("guid"))
        .agg(
            *(count_if(state == name).alias(f"n_{name}") for name in states),
            *(
                F.sum(when(cond, col("total"))).alias(name)
                for name, cond in amount_filters.items()
            ),
        )
    )
    return customers.join(customer_totals, "guid", "left").select(
        "guid",
        "id",
        "name",
        *(count_or_zero(f"n_{name}") for name in states),
        *(amount_or_zero(name).alias(name) for name in amount_filters),
    )


def compute_unbilled_aging(invoices: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate unbilled sales by state and age in days, as of the latest invoice of any type."""
    opened_date = col("date_opened").cast("date")
    age = datediff(invoices.select(F.max(opened_date)).scalar(), opened_date)
    bucket = (
        when(isnull("age"), "undated")
        .when(col("age") <= 30, "0-30")
        .when(col("age") <= 60, "31-60")
        .when(col("age") <= 90, "61-90")
        .otherwise("91+")
    )
    unbilled = filter_sales_invoices(invoices).filter(col("billed_state") != "billed")
    return (
        with_totals(unbilled.withColumn("age", age), entries)
        .groupBy("billed_state", bucket.alias("bucket"))
        .agg(count("*").alias("n_invoices"), F.sum("total").alias("amount"))
    )


def find_invoice_number_gaps(invoices: DataFrame) -> DataFrame:
    """Find ranges of missing invoice numbers in each owner type's sequence."""
    is_valid = is_digits(col("id")) & (length("id") <= 18) & isnotnull("owner_type")
    numbers = invoices.filter(is_valid).select(
        "owner_type", col("id").try_cast("long").alias("id")
    )
    lagged = scan_in_blocks(
        numbers, "owner_type", ["id"], before=previous_non_null(col("id"))
    )
    return lagged.filter(col("id") - col("before") > 1).select(
        "owner_type",
        (col("before") + 1).alias("first_missing"),
        (col("id") - 1).alias("last_missing"),
        (col("id") - col("before") - 1).alias("n_missing"),
    )
