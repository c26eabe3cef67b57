"""Streaming refresh of sync targets and link findings from the CRM change feed.

Each batch is merged into a stored table of current accounts, and processing runs on that table:
an account with a duplicate link, or one that takes over a released link, may not be in the batch.
There is no watermark, because a late change is simply superseded by a newer stored version.

A batch that is small relative to the accounts table recomputes only the affected link numbers and
writes only the changed rows. The first batch, a large batch, and the first batch after a ledger
change run a full refresh. Incremental and full refreshes produce the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgersync.jobs.intake import SyncFingerprint, load_baseline_tables
from ledgersync.jobs.sync import require_same_marker, write_sync
from ledgersync.jobs.targets import SyncTarget
from ledgersync.operators.audit import list_account_findings
from ledgersync.operators.changes import ChangeSet
from ledgersync.operators.history import VERSION_ORDER, get_current_accounts
from ledgersync.operators.increments import find_affected_accounts, get_edited_accounts
from ledgersync.operators.joins import union_by_name
from ledgersync.operators.links import parse_notes
from ledgersync.presets import Ledger
from ledgersync.session import run_concurrently
from ledgersync.sources.store import Transaction, Store
from ledgersync.sources.tables import Tables
from ledgersync.streaming.batches import (
    apply_empty_batch_on_restart,
    start_store_stream,
)

# Above this ratio of changes to accounts, an incremental refresh costs more than a full one.
SMALL_BATCH_SHARE = 0.05


def refresh_on_change(
    changes: DataFrame,
    source: Tables,
    store: Store,
    target: SyncTarget,
    on_duplicate: str = "first",
    every: str | None = None,
) -> StreamingQuery:
    """Refresh a target's output, audit and accounts tables after each batch of changes."""
    initial_accounts, *_ = source.read("crm_accounts", *target.tables)
    initial_accounts = parse_notes(initial_accounts, target.link)
    name = f"{target.name}_refresh"
    accounts_table = target.accounts_table
    output_tables = [accounts_table, target.audit_table, *target.tables]

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        require_same_marker(txn, target)
        inputs = source.reopened()
        stored_accounts = txn.get(accounts_table, initial_accounts)
        parsed_changes = parse_notes(batch_df, target.link)
        fingerprint, n_changes, n_accounts = run_concurrently(
            store.spark,
            lambda: SyncFingerprint(
                name, inputs.read(*target.tables), output_tables, on_duplicate
            ),
            batch_df.count,
            stored_accounts.count,
        )
        if not fingerprint.holds(txn) or n_changes > n_accounts * SMALL_BATCH_SHARE:
            baseline = (
                txn
                if fingerprint.holds(txn)
                else load_baseline_tables(inputs, txn, target)
            )
            txn.replace(
                **{
                    accounts_table: get_current_accounts(
                        stored_accounts, parsed_changes
                    )
                }
            )
            write_sync(txn, target, txn[accounts_table], inputs, baseline, on_duplicate)
        elif n_changes:
            change_set = get_edited_accounts(stored_accounts, parsed_changes)
            txn.amend(**{accounts_table: change_set})
            increment = find_affected_accounts(
                txn[accounts_table], change_set, target.link
            )
            txn.amend(
                **target.revised_reports(increment, inputs[target.numbered_table]),
                **target.resync(increment, txn, on_duplicate),
            )
        fingerprint.record(txn)

    apply_empty_batch_on_restart(changes, store, name, process_batch)
    return start_store_stream(changes, store, name, process_batch, every)


def watch_links(
    changes: DataFrame, source: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Refresh ``link_findings`` for both ledgers after each batch of changes."""
    links = [ledger.link for ledger in source.ledgers()]
    audit_columns = ["id", "name", "type", "description"]
    initial_accounts = parse_notes(source["crm_accounts"].select(audit_columns), *links)
    name = "link_findings"
    accounts_table = "audited_accounts"

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        ledgers = source.reopened().ledgers()
        stored_accounts = txn.get(accounts_table, initial_accounts)
        parsed_changes = parse_notes(batch_df, *links)
        fingerprint, n_changes, n_accounts = run_concurrently(
            store.spark,
            lambda: SyncFingerprint(
                name, list(ledgers.values()), [accounts_table, name]
            ),
            batch_df.count,
            stored_accounts.count,
        )
        if not fingerprint.holds(txn) or n_changes > n_accounts * SMALL_BATCH_SHARE:
            txn.replace(
                audited_accounts=get_current_accounts(stored_accounts, parsed_changes)
            )
            txn.replace(
                link_findings=list_account_findings(txn[accounts_table], ledgers)
            )
        elif n_changes:
            change_set = get_edited_accounts(stored_accounts, parsed_changes)
            txn.amend(audited_accounts=change_set)
            txn.amend(
                link_findings=_build_findings_revision(
                    txn[accounts_table], change_set, ledgers
                )
            )
        fingerprint.record(txn)

    projected_changes = changes.select(*audit_columns, *VERSION_ORDER)
    apply_empty_batch_on_restart(projected_changes, store, name, process_batch)
    return start_store_stream(projected_changes, store, name, process_batch, every)


def _build_findings_revision(
    accounts: DataFrame, change_set: ChangeSet, ledgers: dict[Ledger, DataFrame]
) -> ChangeSet:
    old_findings, new_findings = [], []
    for ledger, parties in ledgers.items():
        increment = find_affected_accounts(accounts, change_set, ledger.link)
        affected_parties = {ledger: increment.holders(parties, ledger.link)}
        old_findings.append(list_account_findings(increment.before, affected_parties))
        new_findings.append(list_account_findings(increment.after, affected_parties))
    return ChangeSet(
        ["role", "check_no", "account_id"],
        union_by_name(old_findings),
        union_by_name(new_findings),
    )
