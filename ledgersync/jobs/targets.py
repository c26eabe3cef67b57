"""The customer, vendor and contact sync targets, shared by all batch and streaming jobs."""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgersync.functions.addresses import get_ledger_columns
from ledgersync.operators.audit import build_audit_report
from ledgersync.operators.changes import ChangeSet, find_changed_rows
from ledgersync.operators.contact_sync import (
    ADDRESS_FIELDS,
    ContactTables,
    match_contacts,
    sync_contacts,
)
from ledgersync.operators.flat_sync import find_pending_updates, sync_ledger
from ledgersync.operators.increments import AccountIncrement, resync_contacts
from ledgersync.operators.links import extract_links
from ledgersync.presets import CONTACT_LINK, CUSTOMERS, VENDORS, Ledger, LinkSpec

TableSet = Mapping[str, DataFrame]
Revisions = Mapping[str, ChangeSet]

UNMATCHED_LINKS = "unmatched_contact_links"


@dataclass(eq=False)
class SyncTarget(ABC):
    """A sync destination: its link spec, its tables and the columns the sync owns in each.

    The first table contains the numbers that links reference.
    """

    name: str
    link: LinkSpec
    key: str
    tables: Mapping[str, Sequence[str]]

    @property
    def audit_table(self) -> str:
        """Name of the link audit table."""
        return f"{self.name}_link_audit"

    @property
    def accounts_table(self) -> str:
        """Name of the table that stores the accounts used in the last sync."""
        return f"{self.name}_accounts"

    @property
    def numbered_table(self) -> str:
        """Name of the table that links reference."""
        return next(iter(self.tables))

    def linked_by(self, link: LinkSpec) -> Self:
        """Return a copy of this target for CRM notes that use another marker or longer numbers."""
        target = copy.copy(self)
        target.link = link
        return target

    @abstractmethod
    def sync(
        self, accounts: DataFrame, baseline: TableSet, on_duplicate: str
    ) -> TableSet:
        """Return the target's tables after a full sync."""

    @abstractmethod
    def resync(
        self, increment: AccountIncrement, stored: TableSet, on_duplicate: str
    ) -> Revisions:
        """Return the changes ``sync`` would make to tables that were in sync before the increment."""

    def changes(
        self, accounts: DataFrame, baseline: TableSet, on_duplicate: str
    ) -> TableSet:
        """Return changed rows per table: key, ``change_type``, ``n_changed`` and owned columns."""
        synced = self.sync(accounts, baseline, on_duplicate)
        return {
            name: find_changed_rows(
                baseline[name], synced[name].select(self.key, *owned_columns), self.key
            )
            for name, owned_columns in self.tables.items()
        }

    def reports(self, accounts: DataFrame, referenced_df: DataFrame) -> TableSet:
        """Build the reports published with a sync; by default, only the link audit."""
        return {
            self.audit_table: build_audit_report(accounts, referenced_df, self.link)
        }

    def revised_reports(
        self, increment: AccountIncrement, referenced_df: DataFrame
    ) -> Revisions:
        """Return the changes that an increment makes to the ``reports``."""
        affected = increment.holders(referenced_df, self.link)
        old_reports = self.reports(increment.before, affected)
        keys = {
            self.audit_table: ["check_no", "subject"],
            UNMATCHED_LINKS: ["account_id"],
        }
        return {
            name: ChangeSet(keys[name], old_reports[name], new_report)
            for name, new_report in self.reports(increment.after, affected).items()
        }


class LedgerTarget(SyncTarget):
    """A flat table of customers or vendors. Each row depends only on its own number."""

    def __init__(self, ledger: Ledger) -> None:
        tables = {ledger.table: get_ledger_columns(ledger)}
        super().__init__(ledger.link.role, ledger.link, "guid", tables)
        self.ledger = ledger

    def sync(
        self, accounts: DataFrame, baseline: TableSet, on_duplicate: str
    ) -> TableSet:
        name = self.ledger.table
        return {name: sync_ledger(accounts, baseline[name], self.ledger, on_duplicate)}

    def resync(
        self, increment: AccountIncrement, stored: TableSet, on_duplicate: str
    ) -> Revisions:
        affected = increment.holders(stored[self.ledger.table], self.link)
        synced = sync_ledger(increment.after, affected, self.ledger, on_duplicate)
        return {self.ledger.table: ChangeSet([self.key], affected, synced)}

    def changes(
        self, accounts: DataFrame, baseline: TableSet, on_duplicate: str
    ) -> TableSet:
        name = self.ledger.table
        updates = find_pending_updates(
            accounts, baseline[name], self.ledger, on_duplicate
        )
        change_type = lit("update").alias("change_type")
        return {
            name: updates.select(self.key, change_type, "n_changed", *self.tables[name])
        }


class ContactTarget(SyncTarget):
    """The contact book, where different numbers may share rows and missing rows are inserted."""

    def __init__(self) -> None:
        owned_columns = ("company", "fk_address", "fk_alternatecontact")
        tables = {"contacts": owned_columns, "addresses": ADDRESS_FIELDS}
        super().__init__("contact", CONTACT_LINK, "id", tables)

    def sync(
        self, accounts: DataFrame, baseline: TableSet, on_duplicate: str
    ) -> TableSet:
        contact_tables = sync_contacts(
            accounts, baseline["contacts"], baseline["addresses"], on_duplicate
        )
        return contact_tables._asdict()

    def resync(
        self, increment: AccountIncrement, stored: TableSet, on_duplicate: str
    ) -> Revisions:
        contact_tables = ContactTables(stored["contacts"], stored["addresses"])
        return dict(
            zip(
                contact_tables._fields,
                resync_contacts(increment, contact_tables, on_duplicate),
            )
        )

    def reports(self, accounts: DataFrame, referenced_df: DataFrame) -> TableSet:
        """Build the link audit and a report of links that match zero or multiple Debitor contacts."""
        matches = match_contacts(extract_links(accounts, self.link), referenced_df)
        unmatched = matches.filter(col("status") != "matched")
        return {**super().reports(accounts, referenced_df), UNMATCHED_LINKS: unmatched}


CUSTOMER_TARGET = LedgerTarget(CUSTOMERS)
VENDOR_TARGET = LedgerTarget(VENDORS)
CONTACT_TARGET = ContactTarget()
ALL_TARGETS = (CUSTOMER_TARGET, VENDOR_TARGET, CONTACT_TARGET)
