"""Incremental ingestion from a ledger that changes between runs, preserving earlier results.

Each run starts from the source rows. Rows already in the store keep their stored values in the
job-owned columns, and rows missing from the source are retained. If the ledger issues a key that a
job has already assigned, the job's row is kept and the ledger's row is reported as a key conflict.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, xxhash64

from ledgersync.functions.billing import POSTING_FIELDS
from ledgersync.jobs.targets import ContactTarget, SyncTarget, TableSet
from ledgersync.operators.changes import (
    find_key_conflicts,
    fingerprint,
    merge_from_source,
)
from ledgersync.operators.joins import sift, null_salted_join, union_by_name
from ledgersync.session import as_table, checkpoint, run_concurrently
from ledgersync.sources.store import Transaction
from ledgersync.sources.tables import Tables

# Foreign key columns of a contact, mapped to the tables they reference.
_CONTACT_FOREIGN_KEYS = {"fk_address": "addresses", "fk_alternatecontact": "contacts"}


class SyncFingerprint:
    """Fingerprint of the settings, ledger tables and stored tables that results depend on.

    While it matches, results can be updated incrementally. Otherwise they are fully recomputed.
    """

    def __init__(
        self,
        name: str,
        ledger: Sequence[DataFrame],
        stored_tables: Sequence[str],
        *settings: str,
    ) -> None:
        fingerprint_tasks = [partial(fingerprint, table) for table in ledger]
        self._inputs = [
            *settings,
            *run_concurrently(ledger[0].sparkSession, *fingerprint_tasks),
        ]
        self._name, self._stored = name, stored_tables

    def holds(self, txn: Transaction) -> bool:
        """Return whether the current state matches the last fingerprint recorded under this name."""
        return txn.notes.get(self._name) == self._state(txn)

    def record(self, txn: Transaction) -> None:
        """Record that the current stored tables are in sync with the inputs."""
        txn.notes[self._name] = self._state(txn)

    def _state(self, txn: Transaction) -> list:
        return self._inputs + [
            txn.folders(table) for table in self._stored if table in txn
        ]


def load_baseline_tables(
    source: Tables, txn: Transaction, target: SyncTarget, reload: bool = False
) -> TableSet:
    """Load the target's tables as the baseline for a sync. ``reload`` ignores the stored tables."""
    tables = dict(zip(target.tables, source.read(*target.tables)))
    is_incremental = target.numbered_table in txn and not reload
    if isinstance(target, ContactTarget):
        return _load_baseline_contact_book(tables, txn, target, is_incremental)
    if not is_incremental:
        return tables
    return {
        name: checkpoint(
            merge_from_source(txn[name], tables[name], target.key, owned_columns)
        )
        for name, owned_columns in target.tables.items()
    }


def load_baseline_invoices(source: Tables, txn: Transaction) -> DataFrame:
    """Load the source invoices, preserving the posting fields of those already stored."""
    if "invoices" not in txn:
        return source["invoices"]
    owned_columns = (*POSTING_FIELDS, "posting_id")
    return checkpoint(
        merge_from_source(txn["invoices"], source["invoices"], "guid", owned_columns)
    )


def ingest_entries(source: Tables, txn: Transaction) -> None:
    """Append new source entries and write key conflicts to ``invoice_entries_clashes``."""
    entries = source["invoice_entries"]
    if "invoice_entries" not in txn:
        txn.replace(invoice_entries=entries)
        return
    stored_entries = txn["invoice_entries"]
    conflicts = find_key_conflicts(
        stored_entries, entries, txn["appended_lines"], "entry_id"
    )
    txn.replace(invoice_entries_clashes=conflicts)
    txn.append(invoice_entries=entries.join(stored_entries, "entry_id", "left_anti"))


def _load_baseline_contact_book(
    tables: TableSet, txn: Transaction, target: SyncTarget, is_incremental: bool
) -> TableSet:
    """Load the contact book and record id high-water marks; higher ids will be sync-created rows."""
    if is_incremental:
        tables = _merge_contact_book(tables, txn, target)
    else:
        txn.forget(
            *(f"created_{name}" for name in tables), *(f"{t}_clashes" for t in tables)
        )
    max_id_rows = run_concurrently(
        txn.spark, *(df.agg(F.max("id")).first for df in tables.values())
    )
    txn.notes["highest_ids"] = {name: row[0] for name, row in zip(tables, max_id_rows)}
    return tables


def _merge_contact_book(
    tables: TableSet, txn: Transaction, target: SyncTarget
) -> TableSet:
    """Merge the source contact book into the stored one and report key conflicts.

    Sync-created ids are higher than all earlier ids, so the conflict check skips older rows.
    """
    incoming = {}
    created_keys = {}
    min_created_ids = {}
    for name, df in tables.items():
        local_keys = as_table(_get_created_keys(txn, name))
        min_created_ids[name] = local_keys.agg(F.min("id")).first()[0]
        is_recent = col("id") >= min_created_ids[name]
        conflicts = find_key_conflicts(
            txn[name].filter(is_recent), df.filter(is_recent), local_keys, "id"
        )
        txn.replace(**{f"{name}_clashes": conflicts})
        incoming[name] = df.join(txn[f"{name}_clashes"], "id", "left_anti").select(
            df.columns
        )
        # A created row found unchanged in the source was applied to the ledger, which now owns it.
        unapplied_keys = local_keys.join(
            incoming[name].filter(is_recent), "id", "left_anti"
        )
        txn.replace(**{f"created_{name}": unapplied_keys})
        created_keys[name] = txn[f"created_{name}"]
    contacts = incoming["contacts"]
    has_recent_fk = reduce(
        or_, (col(fk) >= min_created_ids[t] for fk, t in _CONTACT_FOREIGN_KEYS.items())
    )
    cleaned = _drop_links_to_created(
        checkpoint(contacts.filter(has_recent_fk)), created_keys
    )
    incoming["contacts"] = contacts.filter(~has_recent_fk.eqNullSafe(True)).unionByName(
        cleaned
    )
    return {
        name: checkpoint(
            merge_from_source(
                txn[name], incoming[name], "id", owned_columns, _CONTACT_FOREIGN_KEYS
            )
        )
        for name, owned_columns in target.tables.items()
    }


def _get_created_keys(txn: Transaction, name: str) -> DataFrame:
    max_id = txn.notes.get("highest_ids", {}).get(name, 2**63 - 1)
    new_keys = txn[name].select("id").filter(lit(max_id is None) | (col("id") > max_id))
    return union_by_name([new_keys, *txn.existing(f"created_{name}")])


def _drop_links_to_created(
    contacts: DataFrame, created_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Null out foreign keys that reference sync-created rows.

    The ledger cannot be referring to those rows, and following such a key would overwrite them.
    """
    columns = contacts.columns
    for fk, table in _CONTACT_FOREIGN_KEYS.items():
        local_keys = created_keys[table].select(
            col("id").alias(fk), lit(True).alias("_is_ours")
        )
        cleaned_fk = when(isnull("_is_ours"), col(fk))
        candidates, unaffected = sift(
            contacts, xxhash64(fk), local_keys.select(xxhash64(fk))
        )
        flagged = null_salted_join(candidates, local_keys, fk, "id")
        contacts = unaffected.unionByName(
            checkpoint(flagged.withColumn(fk, cleaned_fk).select(columns))
        )
    return contacts
