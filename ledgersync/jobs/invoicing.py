"""Jobs that load the catalog, fill in invoice lines, post invoices and export letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, xxhash64

from ledgersync.functions.billing import derive_billing_state
from ledgersync.jobs.intake import load_baseline_invoices, ingest_entries
from ledgersync.operators import invoice_lines
from ledgersync.operators.articles import ARTICLE_FIELDS
from ledgersync.operators.billing import build_invoice_letters
from ledgersync.operators.changes import deduplicate_against_history
from ledgersync.operators.flat_sync import sync_customers
from ledgersync.operators.joins import skew_join, sift, union_by_name
from ledgersync.operators.keys import allocate_keys
from ledgersync.operators.ordered import with_row_number
from ledgersync.operators.postings import (
    INVOICE_NUMBER_KEY,
    apply_latest_postings,
    stray_postings,
    winning_postings,
)
from ledgersync.operators.search import Catalog
from ledgersync.presets import DEFAULT_LINE_CONFIG, LineRules
from ledgersync.session import checkpoint, run_concurrently
from ledgersync.sources.schemas import SCHEMAS
from ledgersync.sources.store import Transaction, Store, Snapshot
from ledgersync.sources.tables import Tables


def run_catalog_load(catalog: DataFrame, store: Store) -> DataFrame:
    """Publish a catalog as the ``articles`` table, numbered in file order, and return it."""
    articles = with_row_number(catalog, ["line_no"], "position")
    with store.publish() as txn:
        txn.replace(articles=articles.select("position", *ARTICLE_FIELDS, "line"))
    return txn["articles"]


def run_request_validation(requests: DataFrame, store: Store) -> Snapshot:
    """Deduplicate and validate requests, publishing ``valid_requests`` and ``invalid_requests``."""
    validated = invoice_lines.validate_line_requests(
        invoice_lines.deduplicate_requests(requests)
    )
    with store.publish() as txn:
        txn.replace(
            valid_requests=validated.filter(isnull("error")),
            invalid_requests=validated.filter(isnotnull("error")),
        )
    return txn


def write_filled_lines(
    txn: Transaction, requests: DataFrame, articles: Catalog, config: LineRules
) -> None:
    """Append each new request to ``invoice_lines``, ``previews`` or ``rejected_requests``."""
    processed = [
        txn.get(name) for name in ("invoice_lines", "previews", "rejected_requests")
    ]
    new_requests = checkpoint(
        deduplicate_against_history(requests, "request_id", *processed, wide=True)
    )
    if "invoice_lines" in txn and new_requests.isEmpty():
        return
    resolved = checkpoint(
        invoice_lines.resolve_requests(new_requests, articles, config.regex)
    )
    txn.append(
        invoice_lines=invoice_lines.build_invoice_lines(resolved, config),
        previews=invoice_lines.preview_invoice_lines(resolved),
        rejected_requests=invoice_lines.rejected_requests(resolved),
    )


def run_line_fill(
    articles: DataFrame,
    requests: DataFrame,
    store: Store,
    config: LineRules = DEFAULT_LINE_CONFIG,
) -> Snapshot:
    """Resolve requests against a catalog. Each request is processed only once across runs."""
    with store.publish() as txn:
        write_filled_lines(txn, requests, articles, config)
    return txn


def get_fill_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every processed request with its ``status`` and, if filled, its invoice line."""
    outcomes = [
        snapshot["invoice_lines"].withColumn("status", lit("filled")),
        snapshot["previews"].withColumn("status", lit("dry_run")),
        snapshot["rejected_requests"],
    ]
    line_columns = ["description", "quantity", *invoice_lines.AUTOCOMPLETE_FIELDS]
    return union_by_name(outcomes).select("request_id", "status", *line_columns)


def write_entries(
    txn: Transaction,
    articles: DataFrame,
    source: Tables,
    config: LineRules,
    complete: bool,
) -> None:
    """Append invoice entries within an existing transaction; see ``run_entry_append``."""
    requests, _, _ = source.read("line_requests", "invoices", "invoice_entries")
    processed = txn.existing("appended_lines", "refused_lines", "rejected_requests")
    new_requests = deduplicate_against_history(requests, "request_id", *processed)
    resolved, invoices, _ = run_concurrently(
        txn.spark,
        lambda: checkpoint(
            invoice_lines.resolve_requests(new_requests, articles, config.regex)
        ),
        lambda: load_baseline_invoices(source, txn),
        lambda: ingest_entries(source, txn),
    )
    outcome = when(derive_billing_state() == "open", "appended").otherwise("posted")
    outcomes = invoices.select("guid", outcome).toDF("invoice_guid", "outcome")
    lines = skew_join(
        invoice_lines.build_catalog_lines(resolved, config), outcomes, "invoice_guid"
    )
    lines = checkpoint(lines.fillna({"outcome": "unknown_invoice"}))
    is_accepted = col("outcome") == "appended"
    entries = txn["invoice_entries"]
    existing_ids = entries.select("entry_id")
    keyed_lines = allocate_keys(
        lines.filter(is_accepted), existing_ids, ["request_id"], "entry_id"
    )
    if complete:
        appended = invoice_lines.apply_autocomplete(keyed_lines, entries)
    else:
        provenance = when(~col("autocomplete"), "catalog"), lit(None).cast("long")
        with_provenance = keyed_lines.withColumns(
            dict(zip(("source", "source_id"), provenance))
        )
        appended = invoice_lines.clear_autocomplete_fields(with_provenance)
    appended = checkpoint(appended.withColumnRenamed("ts", "entry_ts"))
    txn.append(
        invoice_entries=appended.select(SCHEMAS["invoice_entries"].names),
        appended_lines=appended,
        refused_lines=invoice_lines.clear_autocomplete_fields(
            lines.filter(~is_accepted)
        ),
        rejected_requests=invoice_lines.rejected_requests(resolved),
    )


def run_entry_append(
    articles: DataFrame,
    source: Tables,
    store: Store,
    config: LineRules = DEFAULT_LINE_CONFIG,
    complete: bool = False,
) -> Snapshot:
    """Append the filled lines to the store's copy of ``invoice_entries``, once per request.

    Lines flagged for autocomplete get action, account and price only if ``complete`` is set. Lines
    for unknown or posted invoices go to ``refused_lines``, and requests that produce no line go to
    ``rejected_requests``. ``appended_lines`` maps each request to the entry it created.
    """
    with store.publish() as txn:
        write_entries(txn, articles, source, config, complete)
    return txn


def write_postings(txn: Transaction, invoices: DataFrame, postings: DataFrame) -> None:
    """Apply new and previously received postings to the invoices.

    The latest posting per invoice number is kept in ``winning_postings``, so a late-arriving older
    posting cannot override it. Unmatched postings stay in ``stray_postings`` until their invoice
    appears. Invoices without a matching posting are copied without a shuffle.
    """
    all_postings = union_by_name([postings, *txn.existing("winning_postings")])
    txn.replace(winning_postings=winning_postings(all_postings))
    latest = txn["winning_postings"]
    prior_unmatched = txn.existing("stray_postings")
    key_hash = xxhash64(*INVOICE_NUMBER_KEY)
    candidates, unaffected = sift(
        invoices, key_hash, union_by_name([latest, *prior_unmatched]).select(key_hash)
    )
    # Write the candidate invoices first, so the check for unmatched postings scans only those.
    txn.replace(invoices=apply_latest_postings(candidates, latest))
    unmatched = stray_postings(
        txn["invoices"], union_by_name([postings, *prior_unmatched])
    )
    run_concurrently(
        txn.spark,
        lambda: txn.append(
            invoices=unaffected.withColumn("posting_id", lit(None).cast("long"))
        ),
        lambda: txn.replace(stray_postings=unmatched),
    )


def run_posting(source: Tables, store: Store, reload: bool = False) -> DataFrame:
    """Publish and return the posted invoices. ``reload`` discards earlier results and postings."""
    _, postings = source.read("invoices", "invoice_postings")
    with store.publish() as txn:
        if reload:
            txn.forget("invoices", "winning_postings", "stray_postings")
        write_postings(txn, load_baseline_invoices(source, txn), postings)
    return txn["invoices"]


def run_letter_export(source: Tables, store: Store) -> DataFrame:
    """Publish and return one record per sales letter, using the current CRM address."""
    invoices, entries = source.read("invoices", "invoice_entries")
    customers = sync_customers(*source.read("crm_accounts", "ledger_customers"))
    with store.publish() as txn:
        txn.replace(letters=build_invoice_letters(invoices, entries, customers))
    return txn["letters"]
