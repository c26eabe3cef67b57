"""Invoice posting: update, report on and validate the three posting fields."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from ledgersync.functions.billing import POSTING_FIELDS, derive_billing_state
from ledgersync.functions.columns import count_or_zero, count_true
from ledgersync.functions.times import seconds_between, time_bucket
from ledgersync.operators.joins import (
    last_per_key,
    skew_join,
    union_by_name,
    update_from,
    with_membership,
)
from ledgersync.operators.links import union_parties
from ledgersync.presets import CUSTOMERS, Ledger

INVOICE_NUMBER_KEY = ("id", "owner_type")
POSTING_ORDER = ("ts", "posting_id")


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``posting_id``."""
    return postings.dropDuplicates(["posting_id"])


def winning_postings(postings: DataFrame) -> DataFrame:
    """Return the latest posting for each invoice number."""
    projected = postings.select(*INVOICE_NUMBER_KEY, *POSTING_ORDER, *POSTING_FIELDS)
    return last_per_key(
        projected.dropna(subset=INVOICE_NUMBER_KEY), INVOICE_NUMBER_KEY, POSTING_ORDER
    )


def post_invoices(invoices: DataFrame, postings: DataFrame) -> DataFrame:
    """Update each invoice's posting fields from its latest posting; an all-null one reopens it."""
    return update_from(
        invoices, winning_postings(postings).drop(*POSTING_ORDER), INVOICE_NUMBER_KEY
    )


def apply_latest_postings(invoices: DataFrame, latest_postings: DataFrame) -> DataFrame:
    """Apply the output of ``winning_postings`` and add ``posting_id``, null if none matches."""
    with_posting_id = invoices.withColumn("posting_id", lit(None).cast("long"))
    return update_from(with_posting_id, latest_postings.drop("ts"), INVOICE_NUMBER_KEY)


def stray_postings(invoices: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the deduplicated postings that match no invoice."""
    invoice_keys = invoices.select(*INVOICE_NUMBER_KEY).distinct()
    unmatched = skew_join(postings, invoice_keys, INVOICE_NUMBER_KEY, "left_anti")
    return deduplicate_postings(unmatched).select(postings.columns)


def with_billed_state(invoices: DataFrame) -> DataFrame:
    """Add the ``billed_state`` column to the invoices."""
    return invoices.withColumn("billed_state", derive_billing_state())


def party_directory(customers: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return the distinct ``(guid, name)`` of all parties that can own an invoice."""
    return (
        customers.select("guid", "name")
        .union(vendors.select("guid", "name"))
        .distinct()
    )


def build_posting_report(
    invoices: DataFrame,
    customers: DataFrame,
    vendors: DataFrame,
    ledger_accounts: DataFrame,
) -> DataFrame:
    """Return every invoice with its owner's name and the account names for its posting fields.

    An owner whose customer and vendor names differ produces two rows.
    """
    field_aliases = {field: field.removeprefix("post_") for field in POSTING_FIELDS}
    owners = party_directory(customers, vendors).toDF("owner_guid", "name")
    passthrough_cols = ["owner_type", "billto_type", "billto_guid"]
    headers = invoices.select("guid", "owner_guid", *passthrough_cols, *POSTING_FIELDS)
    report = skew_join(headers, owners, "owner_guid")
    for field, name in field_aliases.items():
        report = skew_join(
            report, ledger_accounts.select("guid", "name").toDF(field, name), field
        )
    invoice_guid = col("guid").alias("invoice_guid")
    return report.select(
        invoice_guid, "name", *passthrough_cols, *field_aliases.values()
    )


def _count_unknown_accounts(df: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Add ``n_unknown_accounts``, the number of non-null posting fields with no ledger account."""
    for field in POSTING_FIELDS:
        guids = ledger_accounts.select(col("guid").alias(field))
        df = with_membership(df, guids, field, f"{field}_known")
    unknown_flags = (
        isnotnull(field) & ~col(f"{field}_known") for field in POSTING_FIELDS
    )
    return df.withColumn("n_unknown_accounts", count_true(unknown_flags))


def validate_postings(
    postings: DataFrame, invoices: DataFrame, ledger_accounts: DataFrame
) -> DataFrame:
    """Dry-run the postings, reporting whether each would apply and what it would overwrite."""
    invoice_counts = invoices.groupBy(*INVOICE_NUMBER_KEY).agg(
        count("*").alias("n_invoices"),
        count_if(derive_billing_state() == "billed").alias("n_billed"),
    )
    latest_ids = postings.groupBy(*INVOICE_NUMBER_KEY).agg(
        max_by("posting_id", struct(*POSTING_ORDER)).alias("winner")
    )
    key_stats = invoice_counts.join(latest_ids, list(INVOICE_NUMBER_KEY))
    outcome = (
        when(isnull("id") | isnull("owner_type"), "no_key")
        .when(isnull("winner"), "unknown_invoice")
        .when(col("winner") != col("posting_id"), "superseded")
        .otherwise("effective")
    )
    enriched = skew_join(deduplicate_postings(postings), key_stats, INVOICE_NUMBER_KEY)
    return _count_unknown_accounts(enriched, ledger_accounts).select(
        "posting_id",
        outcome.alias("outcome"),
        count_or_zero("n_invoices"),
        count_or_zero("n_billed"),
        "n_unknown_accounts",
    )


def find_invoice_issues(
    invoices: DataFrame,
    ledgers: Mapping[Ledger, DataFrame],
    ledger_accounts: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Return one row per invoice issue: invalid owner, payer, account or number, or missing lines.

    Each check uses a different join key, so each reads only the rows and columns it needs.
    """

    def find_orphans(
        parent: DataFrame, key: str, child: DataFrame, foreign_key: str
    ) -> DataFrame:
        return skew_join(
            child,
            parent.select(key).distinct().toDF(foreign_key),
            foreign_key,
            "left_anti",
        )

    parties = union_parties(ledgers)
    type_flags = [bool_or(col("owner_type") == ledger.owner_type) for ledger in ledgers]
    owner_types = array(
        *(when(flag, ledger.owner_type) for flag, ledger in zip(type_flags, ledgers))
    )
    owners = parties.groupBy("guid").agg(owner_types).toDF("owner_guid", "types")
    type_matches = array_contains("types", col("owner_type")).eqNullSafe(True)
    with_invalid_owner = skew_join(invoices, owners, "owner_guid").filter(~type_matches)

    with_payer = invoices.filter(isnotnull("billto_guid"))
    with_unknown_account = _count_unknown_accounts(invoices, ledger_accounts).filter(
        "n_unknown_accounts > 0"
    )
    duplicate_keys = invoices.groupBy(*INVOICE_NUMBER_KEY).count().filter("count > 1")
    is_sale = col("owner_type") == CUSTOMERS.owner_type
    billed_sales = invoices.filter(is_sale & (derive_billing_state() == "billed"))
    issues = [
        (
            when(isnull("types"), "unknown_owner").otherwise("wrong_owner_type"),
            with_invalid_owner,
        ),
        ("unknown_billto", find_orphans(parties, "guid", with_payer, "billto_guid")),
        ("unknown_account", with_unknown_account),
        (
            "repeated_number",
            skew_join(invoices, duplicate_keys, INVOICE_NUMBER_KEY, "left_semi"),
        ),
        (
            "billed_without_lines",
            find_orphans(entries, "invoice_guid", billed_sales, "guid"),
        ),
    ]
    columns = ("invoice_guid", "issue", "invoice_id", "owner_type")
    return union_by_name(
        df.select("guid", lit(issue), *INVOICE_NUMBER_KEY).toDF(*columns)
        for issue, df in issues
    )


def find_requests_after_postings(
    requests: DataFrame, postings: DataFrame, within: timedelta
) -> DataFrame:
    """Join each request to the postings for its invoice number made up to ``within`` earlier.

    The join key includes a time bucket. Each posting is replicated to its own bucket and the next,
    so requests for a busy invoice are not compared with its full posting history.
    """
    bucket = time_bucket(col("ts"), within)
    bucketed_postings = postings.withColumn("slot", explode(array(bucket, bucket + 1)))
    pairs = requests.withColumn("slot", bucket).join(
        bucketed_postings.withColumnRenamed("ts", "posted"),
        [*INVOICE_NUMBER_KEY, "slot"],
    )
    delay = seconds_between(col("posted"), col("ts"))
    return pairs.filter((delay > 0) & (col("ts") <= col("posted") + within)).select(
        "request_id",
        "posting_id",
        "invoice_guid",
        floor(delay).cast("long").alias("seconds_after"),
    )
