"""Batch syncs from the CRM to the ledger and the contact book.

Repeated runs update the stored tables as if in place and ingest source rows added or changed since
the last run; see ``intake``. ``reload`` discards earlier results and starts from the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from ledgersync.functions.columns import digest
from ledgersync.jobs.intake import load_baseline_tables
from ledgersync.jobs.targets import ALL_TARGETS, SyncTarget, TableSet
from ledgersync.operators.audit import build_audit_report
from ledgersync.operators.changes import find_changed_rows
from ledgersync.operators.joins import union_by_name
from ledgersync.operators.links import parse_notes
from ledgersync.session import checkpoint, run_concurrently
from ledgersync.sources.store import Transaction, Store, Snapshot
from ledgersync.sources.tables import Tables


def require_same_marker(txn: Transaction, target: SyncTarget) -> None:
    """Record the link marker and width on first use, and raise if they change later.

    Stored accounts keep their parsed refs but not their notes, so they cannot be parsed again.
    """
    marker = f"{target.link.marker!r} and {target.link.width} characters"
    stored_marker = txn.notes.setdefault(f"{target.name}_marker", marker)
    if stored_marker != marker:
        raise ValueError(
            f"{txn.root} was linked by {stored_marker}; start a new target for {marker}"
        )


def write_sync(
    txn: Transaction,
    target: SyncTarget,
    accounts: DataFrame,
    source: Tables,
    baseline: TableSet,
    on_duplicate: str,
) -> None:
    """Audit links against the source and sync ``baseline``, using one snapshot of the accounts."""
    run_concurrently(
        txn.spark,
        lambda: txn.replace(**target.reports(accounts, source[target.numbered_table])),
        lambda: txn.replace(**target.sync(accounts, baseline, on_duplicate)),
    )


def run_audit(source: Tables, store: Store, target: SyncTarget) -> DataFrame:
    """Publish a target's link audit without syncing, and return it."""
    accounts, referenced_df = source.read("crm_accounts", target.numbered_table)
    parsed = parse_notes(
        accounts.select("id", "name", "type", "description"), target.link
    )
    report = build_audit_report(checkpoint(parsed), referenced_df, target.link)
    with store.publish() as txn:
        txn.replace(**{target.audit_table: report})
    return txn[target.audit_table]


def run_sync(
    source: Tables,
    store: Store,
    target: SyncTarget,
    on_duplicate: str = "first",
    reload: bool = False,
) -> Snapshot:
    """Audit and sync one target, and publish its tables and reports in a single transaction."""
    source.read("crm_accounts", *target.tables)
    with store.publish() as txn:
        accounts, baseline = run_concurrently(
            store.spark,
            lambda: checkpoint(parse_notes(source["crm_accounts"], target.link)),
            lambda: load_baseline_tables(source, txn, target, reload),
        )
        write_sync(txn, target, accounts, source, baseline, on_duplicate)
    return txn


def run_staging(
    source: Tables, store: Store, target: SyncTarget, on_duplicate: str = "first"
) -> Snapshot:
    """Publish only the rows that a sync changes, as ``TABLE_changes``, to be upserted by key."""
    baseline = {name: source[name] for name in target.tables}
    changes = target.changes(source["crm_accounts"], baseline, on_duplicate)
    with store.publish() as txn:
        txn.replace(**{f"{name}_changes": df for name, df in changes.items()})
    return txn


def run_scheduled_sync(
    source: Tables,
    store: Store,
    targets: Sequence[SyncTarget] = ALL_TARGETS,
    on_duplicate: str = "first",
    reload: bool = False,
) -> DataFrame:
    """Sync several targets from one CRM snapshot, and return the row counts per table.

    The accounts are stored first, then each target is committed separately. If the previous run was
    interrupted, it is resumed from the stored accounts instead of starting a new one. The counts
    of all runs are kept in the ``sync_runs`` table.
    """
    with store.publish() as txn:
        is_new_run = not txn.notes.get("open_targets")
        if is_new_run:
            txn.notes.update(
                open_targets=[target.name for target in targets], reload=reload
            )
            txn.notes["run_no"] = txn.notes.get("run_no", 0) + 1
        pending = [
            target for target in targets if target.name in txn.notes["open_targets"]
        ]
        source.read(*(name for target in pending for name in target.tables))
        if is_new_run:
            links = [target.link for target in targets]
            txn.replace(run_accounts=parse_notes(source["crm_accounts"], *links))
    for target in pending:
        with store.publish() as txn:
            baseline = load_baseline_tables(source, txn, target, txn.notes["reload"])
            write_sync(txn, target, txn["run_accounts"], source, baseline, on_duplicate)
            counts = union_by_name(
                _count_table_changes(n, baseline[n], txn[n], target.key)
                for n in target.tables
            )
            txn.append(sync_runs=counts.withColumn("run_no", lit(txn.notes["run_no"])))
            txn.notes["open_targets"].remove(target.name)
    return txn["sync_runs"].filter(col("run_no") == txn.notes["run_no"]).drop("run_no")


def _count_table_changes(
    name: str, before: DataFrame, after: DataFrame, key: str
) -> DataFrame:
    """Return one row with a table's before, updated, inserted and after row counts.

    All four come from a single join. Duplicate keys fan out in that join, so the before and after
    totals count each row only with its first match.
    """
    common_columns = [column for column in after.columns if column in before.columns]
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    digests = (
        df.select(key, digest(common_columns).alias("digest")).withColumn(
            number_column, row_number
        )
        for number_column, df in (("old_no", before), ("new_no", after))
    )
    change_type = col("change_type")
    old_no = zeroifnull("old_no")
    new_no = zeroifnull("new_no")
    return find_changed_rows(*digests, key, keep_all=True).agg(
        lit(name).alias("target"),
        count_if((old_no > 0) & (new_no <= 1)).alias("n_before"),
        count_if(change_type == "update").alias("n_updated"),
        count_if(change_type == "insert").alias("n_inserted"),
        count_if((new_no > 0) & (old_no <= 1)).alias("n_after"),
    )
