"""Incrementally update the results of an earlier sync after a few accounts were edited.

An edit affects its own account and every row that shares its old or new join key. Only those rows
are sorted, joined and rewritten. The rest are only scanned, and are not shuffled as long as the
edited ids and affected join keys are small enough to broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from ledgersync.operators.changes import ChangeSet
from ledgersync.operators.contact_sync import ContactTables, sync_contacts
from ledgersync.operators.history import get_current_accounts
from ledgersync.operators.joins import (
    materialize_with_join_hint,
    split_by_keys,
    union_by_name,
)
from ledgersync.operators.links import JOIN_KEY, with_number_key, with_ref
from ledgersync.presets import CONTACT_LINK, LinkSpec
from ledgersync.session import checkpoint


class AccountIncrement(NamedTuple):
    """All ``accounts`` after a batch of edits, and the affected ones ``before`` and ``after`` it.

    ``numbers`` holds the old and new join keys of the edited accounts.
    """

    accounts: DataFrame
    before: DataFrame
    after: DataFrame
    numbers: DataFrame

    def holders(self, target: DataFrame, spec: LinkSpec) -> DataFrame:
        """Return the target rows that match the old or new join key of an edited account."""
        matched, _ = split_by_keys(
            with_number_key(target, spec), self.numbers, JOIN_KEY
        )
        return checkpoint(matched.drop(JOIN_KEY))


def filter_by_keys(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Return the rows whose ``columns`` match a row of ``keys``, which is expected to be small."""
    return split_by_keys(
        df, materialize_with_join_hint(keys.toDF(*columns).distinct()), columns
    )[0]


def get_edited_accounts(accounts: DataFrame, changes: DataFrame) -> ChangeSet:
    """Return the before and after state of the accounts that appear in ``changes``."""
    before = checkpoint(filter_by_keys(accounts, changes.select("id"), "id"))
    return ChangeSet(["id"], before, checkpoint(get_current_accounts(before, changes)))


def find_affected_accounts(
    accounts: DataFrame, edited: ChangeSet, spec: LinkSpec
) -> AccountIncrement:
    """Find the edited accounts and all others that share one of their old or new join keys.

    ``accounts`` must already include the edits.
    """
    join_keys = materialize_with_join_hint(
        with_ref(union_by_name([edited.before, edited.after]), spec)
        .select(JOIN_KEY)
        .distinct()
    )
    matched_accounts, _ = split_by_keys(with_ref(accounts, spec), join_keys, JOIN_KEY)
    unedited_matches = checkpoint(
        matched_accounts.join(edited.after, "id", "left_anti").select(accounts.columns)
    )
    before = union_by_name([unedited_matches, edited.before])
    after = union_by_name([unedited_matches, edited.after])
    return AccountIncrement(accounts, before, after, join_keys)


def resync_contacts(
    increment: AccountIncrement, tables: ContactTables, on_duplicate: str
) -> list[ChangeSet]:
    """Return the contact and address change sets for an increment.

    ``tables`` must have been in sync before the edits. Debitors may share a shipping contact or an
    address, so write conflicts are resolved again across all Debitors that write to the same rows
    as an affected one, regardless of their own join keys.
    """
    contacts = tables.contacts
    target_ids = explode(array("id", "fk_alternatecontact"))
    linked_contacts = increment.holders(contacts, CONTACT_LINK)
    target_contacts = checkpoint(
        filter_by_keys(contacts, linked_contacts.select(target_ids), "id")
    )
    addresses = checkpoint(
        filter_by_keys(tables.addresses, target_contacts.select("fk_address"), "id")
    )
    same_address_contacts = filter_by_keys(
        contacts, addresses.select("id"), "fk_address"
    )
    affected = checkpoint(
        target_contacts.union(same_address_contacts).dropDuplicates(["id"])
    )

    source_contacts = affected.union(
        filter_by_keys(contacts, affected.select("id"), "fk_alternatecontact")
    )
    join_keys = materialize_with_join_hint(
        with_number_key(source_contacts, CONTACT_LINK).select(JOIN_KEY).distinct()
    )
    matched_accounts, _ = split_by_keys(
        with_ref(increment.accounts, CONTACT_LINK), join_keys, JOIN_KEY
    )
    matched_contacts, _ = split_by_keys(
        with_number_key(contacts, CONTACT_LINK), join_keys, JOIN_KEY
    )
    related_contacts = checkpoint(
        matched_contacts.join(affected, "id", "left_anti").select(contacts.columns)
    )
    synced = sync_contacts(
        matched_accounts,
        affected.union(related_contacts),
        addresses,
        on_duplicate,
        tables,
    )
    return [
        ChangeSet(
            ["id"], affected, synced.contacts.join(related_contacts, "id", "left_anti")
        ),
        ChangeSet(["id"], addresses, synced.addresses),
    ]
