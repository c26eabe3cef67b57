"""CRM change feed jobs: snapshot merge, address history, incremental sync and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from ledgersync.jobs.intake import SyncFingerprint, load_baseline_tables
from ledgersync.jobs.sync import require_same_marker
from ledgersync.jobs.targets import LedgerTarget
from ledgersync.operators.changes import ChangeSet
from ledgersync.operators.flat_sync import find_pending_updates, sync_ledger
from ledgersync.operators.history import (
    VERSION_ORDER,
    build_address_history,
    get_current_accounts,
    merge_snapshot,
)
from ledgersync.operators.increments import find_affected_accounts, get_edited_accounts
from ledgersync.operators.joins import last_per_key, update_from
from ledgersync.operators.links import parse_notes
from ledgersync.operators.merging import merge_duplicates
from ledgersync.session import checkpoint
from ledgersync.sources.schemas import LONG, TIME
from ledgersync.sources.store import Transaction, Store, Snapshot
from ledgersync.sources.tables import Tables


def write_snapshot(source: Tables, txn: Transaction) -> None:
    """Merge the change feed, or any subset of it, into the stored ``crm_accounts``."""
    accounts_df, changes_df = source.read("crm_accounts", "crm_account_changes")
    stored_df = txn.get("crm_accounts", accounts_df).drop("change_type")
    txn.replace(crm_accounts=merge_snapshot(stored_df, changes_df))


def run_snapshot_merge(source: Tables, store: Store) -> DataFrame:
    """Publish and return the merged snapshot. ``change_type`` records how this run changed each row."""
    with store.publish() as txn:
        write_snapshot(source, txn)
    return txn["crm_accounts"]


def run_address_history(source: Tables, store: Store) -> DataFrame:
    """Publish and return the validity periods of names and billing addresses."""
    history_df = build_address_history(
        *source.read("crm_accounts", "crm_account_changes")
    )
    with store.publish() as txn:
        txn.replace(address_history=history_df)
    return txn["address_history"]


def run_incremental_sync(
    source: Tables, store: Store, target: LedgerTarget
) -> DataFrame:
    """Apply and return only the updates caused by edits since the last run.

    If the store is empty or its ledger has changed, a full sync without the new edits runs first.
    After that, only ledger numbers that an edited account references or used to reference are
    resynced, and only changed rows are written. This step writes nothing if there are no new edits.
    """
    ledger = target.ledger
    accounts_table = target.accounts_table
    changes_df = parse_notes(source["crm_account_changes"], target.link)
    fingerprint = SyncFingerprint(
        f"{target.name}_edits", [source[ledger.table]], [accounts_table, ledger.table]
    )
    with store.publish() as txn:
        require_same_marker(txn, target)
        if not fingerprint.holds(txn):
            _write_full_sync(source, txn, target)
            fingerprint.record(txn)
    with store.publish() as txn:
        new_changes_df = checkpoint(
            _filter_newer_changes(changes_df, txn[accounts_table])
        )
        if new_changes_df.isEmpty():
            return find_pending_updates(new_changes_df, txn[ledger.table], ledger)
        edited_accounts = get_edited_accounts(txn[accounts_table], new_changes_df)
        txn.amend(**{accounts_table: edited_accounts})
        affected_accounts = find_affected_accounts(
            txn[accounts_table], edited_accounts, target.link
        )
        affected_ledger_df = affected_accounts.holders(txn[ledger.table], target.link)
        txn.replace(
            last_updates=find_pending_updates(
                affected_accounts.after, affected_ledger_df, ledger
            )
        )
        new_values_df = txn["last_updates"].drop("account_id", "n_changed")
        updated_df = update_from(affected_ledger_df, new_values_df, "guid")
        txn.amend(**{ledger.table: ChangeSet(["guid"], affected_ledger_df, updated_df)})
        fingerprint.record(txn)
    return txn["last_updates"]


def _write_full_sync(source: Tables, txn: Transaction, target: LedgerTarget) -> None:
    if target.accounts_table not in txn:
        null_version_columns = {"ts": lit(None).cast(TIME), "seq": lit(None).cast(LONG)}
        snapshot_df = parse_notes(source["crm_accounts"], target.link).withColumns(
            null_version_columns
        )
        txn.replace(**{target.accounts_table: snapshot_df})
    baseline_tables = load_baseline_tables(source, txn, target)
    txn.replace(**target.sync(txn[target.accounts_table], baseline_tables, "first"))


def _filter_newer_changes(changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    version = struct(*VERSION_ORDER)
    stored_versions_df = stored_df.select("id", version.alias("known"))
    latest_df = last_per_key(changes_df, "id", VERSION_ORDER).join(
        stored_versions_df, "id", "left"
    )
    return latest_df.filter(isnull("known") | (version > col("known"))).drop("known")


def run_account_merge(source: Tables, store: Store) -> Snapshot:
    """Merge each group of duplicate accounts into one record and sync both ledgers from the result.

    Publishes both ledger tables, ``account_redirects`` (each duplicate's surviving record) and
    ``merged_accounts``, which other jobs accept as ``crm_accounts``. The CRM is not modified.
    """
    ledgers = source.ledgers()
    accounts_df = get_current_accounts(
        *source.read("crm_accounts", "crm_account_changes")
    )
    merged_df, redirects_df = merge_duplicates(checkpoint(accounts_df), ledgers)
    with store.publish() as txn:
        txn.replace(merged_accounts=merged_df, account_redirects=redirects_df)
        txn.replace(
            **{
                ledger.table: sync_ledger(txn["merged_accounts"], ledger_df, ledger)
                for ledger, ledger_df in ledgers.items()
            }
        )
    return txn
