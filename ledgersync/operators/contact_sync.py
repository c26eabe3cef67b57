"""Upsert CRM names and addresses into the normalised contact and address tables.

A contact references its address through ``fk_address`` and a second contact, which holds its
shipping address, through ``fk_alternatecontact``. Missing rows are inserted, existing keys are
never changed, and writes to dangling foreign keys are skipped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ledgersync.functions.addresses import build_contact_address
from ledgersync.functions.columns import count_or_zero, alias_columns
from ledgersync.functions.text import is_blank, match_key
from ledgersync.operators.joins import (
    first_per_key,
    skew_join,
    null_salted_join,
    union_by_name,
    update_from,
)
from ledgersync.operators.keys import allocate_keys
from ledgersync.operators.links import JOIN_KEY, select_account_per_key, with_number_key
from ledgersync.presets import CONTACT_LINK, DEBITOR
from ledgersync.session import checkpoint

POSTAL_FIELDS = ("street", "zip", "city", "countrycode")
ADDRESS_FIELDS = ("name", *POSTAL_FIELDS)


class ContactTables(NamedTuple):
    """The contacts table and the addresses table it references."""

    contacts: DataFrame
    addresses: DataFrame


def _group_debitors_by_number(contacts: DataFrame) -> DataFrame:
    """Count Debitors per customer number, including the Debitor's keys if there is only one."""
    keyed_contacts = with_number_key(contacts, CONTACT_LINK).filter(isnotnull(JOIN_KEY))
    is_unique = count("*") == 1
    return keyed_contacts.groupBy(JOIN_KEY).agg(
        count("*").alias("n_contacts"),
        when(is_unique, F.min("id")).alias("contact_id"),
        when(is_unique, F.min("fk_alternatecontact")).alias("fk_alternatecontact"),
    )


def match_contacts(
    links: DataFrame, contacts: DataFrame, contact_type: str = DEBITOR
) -> DataFrame:
    """Add ``status``, ``n_contacts`` and, where exactly one contact has the ref, ``contact_id``.

    The status is ``matched``, ``missing`` or ``ambiguous``. Only Debitors can be synced; for any
    other ``contact_type`` every link is ``unsupported``.
    """
    if contact_type != DEBITOR:
        return links.withColumns(
            {
                "status": lit("unsupported"),
                "n_contacts": lit(0).cast("long"),
                "contact_id": lit(None).cast("long"),
            }
        )
    status = (
        when(col("n_contacts") == 1, "matched")
        .when(col("n_contacts") > 1, "ambiguous")
        .otherwise("missing")
    )
    matches = skew_join(
        links.withColumn(JOIN_KEY, match_key("ref")),
        _group_debitors_by_number(contacts),
        JOIN_KEY,
    )
    return matches.select(
        *links.columns,
        status.alias("status"),
        count_or_zero("n_contacts"),
        "contact_id",
    )


def build_contact_updates(
    accounts: DataFrame, contacts: DataFrame, on_duplicate: str = "first"
) -> DataFrame:
    """``(id, fk_alternatecontact, account_id, billing, shipping)`` for each linked Debitor."""
    addresses = {
        kind: struct(*alias_columns(build_contact_address(kind)))
        for kind in ("billing", "shipping")
    }
    selected_accounts = select_account_per_key(
        accounts, CONTACT_LINK, addresses, on_duplicate
    )
    debitors = _group_debitors_by_number(contacts).withColumnRenamed("contact_id", "id")
    matched = selected_accounts.join(debitors.filter(isnotnull("id")), JOIN_KEY)
    return matched.select("id", "fk_alternatecontact", "account_id", *addresses)


def _needs_shipping_contact() -> Column:
    """Check whether an update has a shipping address but no shipping contact.

    A state on its own does not count as an address.
    """
    postal_text = concat_ws("", *(f"shipping.{field}" for field in POSTAL_FIELDS))
    return isnull("fk_alternatecontact") & ~is_blank(postal_text)


def allocate_shipping_contacts(contacts: DataFrame, updates: DataFrame) -> DataFrame:
    """The updates that need a new shipping contact, with its key as ``fk_alternatecontact``."""
    used_keys = contacts.select("id", "fk_alternatecontact")
    unlinked_updates = updates.filter(_needs_shipping_contact())
    return allocate_keys(unlinked_updates, used_keys, ["id"], "fk_alternatecontact")


def _add_shipping_contacts(
    contacts: DataFrame, updates: DataFrame, all_contacts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the contacts with missing shipping contacts added, and the updates linked to them."""
    linked_updates = allocate_shipping_contacts(all_contacts, updates)
    return (
        union_by_name(
            [contacts, linked_updates.select(col("fk_alternatecontact").alias("id"))]
        ),
        union_by_name([updates.filter(~_needs_shipping_contact()), linked_updates]),
    )


def ensure_shipping_contacts(
    contacts: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Insert empty shipping contacts where needed and set the foreign key in both DataFrames."""
    contacts, updates = _add_shipping_contacts(contacts, updates, contacts)
    return (
        update_from(contacts, updates.select("id", "fk_alternatecontact"), "id"),
        updates,
    )


def set_contact_company(
    contacts: DataFrame, updates: DataFrame, *extra_columns: str
) -> DataFrame:
    """Set ``company`` and any ``extra_columns`` from ``updates``, which has one row per ``id``."""
    return update_from(contacts, updates.select("id", "company", *extra_columns), "id")


def _upsert_addresses(
    addresses: DataFrame, writes: DataFrame, full_tables: ContactTables
) -> tuple[DataFrame, DataFrame]:
    """Return the upserted addresses and the writes with their ``fk_address`` populated."""
    used_keys = full_tables.addresses.select("id").union(
        full_tables.contacts.select("fk_address")
    )
    inserts = allocate_keys(
        writes.filter(isnull("fk_address")), used_keys, ["id"], "fk_address"
    )
    updates = writes.filter(isnotnull("fk_address"))
    address_columns = [col("fk_address").alias("id"), *ADDRESS_FIELDS]
    deduplicated = first_per_key(
        updates.select(*address_columns, "precedence"), "id", ["precedence"]
    )
    updated_addresses = update_from(
        addresses, deduplicated.drop("precedence"), "id", hot_keys=False
    )
    return union_by_name(
        [updated_addresses, inserts.select(address_columns)]
    ), union_by_name([updates, inserts])


def upsert_contact_address(
    contacts: DataFrame, addresses: DataFrame, updates: DataFrame
) -> ContactTables:
    """Update the address of each contact in ``updates``, or insert and link one if it has none.

    ``updates`` has one row per contact ``id``, with the address fields and a ``precedence``. When
    contacts share an address, the update with the lowest ``precedence`` value is applied.
    """
    writes = updates.join(contacts.select("id", "fk_address"), "id")
    addresses, writes = _upsert_addresses(
        addresses, writes, ContactTables(contacts, addresses)
    )
    return ContactTables(
        update_from(contacts, writes.select("id", "fk_address"), "id"), addresses
    )


def sync_contacts(
    accounts: DataFrame,
    contacts: DataFrame,
    addresses: DataFrame,
    on_duplicate: str = "first",
    full_tables: ContactTables | None = None,
) -> ContactTables:
    """Sync every linked Debitor and its shipping contact from the CRM accounts.

    Equivalent to running ``ensure_shipping_contacts``, ``upsert_contact_address`` and
    ``set_contact_company`` in sequence, but updates the contacts only once. When syncing a subset
    of rows, pass ``full_tables`` so that new keys do not collide with existing ones.
    """
    full_tables = full_tables or ContactTables(contacts, addresses)
    updates = checkpoint(build_contact_updates(accounts, contacts, on_duplicate))
    contacts, updates = _add_shipping_contacts(contacts, updates, full_tables.contacts)
    foreign_keys = ("fk_address", "fk_alternatecontact")
    shipping_contact_id = coalesce("fk_alternatecontact", "ships_to")
    contact_values = {
        "company": col("name"),
        "fk_alternatecontact": shipping_contact_id,
    }
    writes = _resolve_address_writes(updates).join(
        contacts.select("id", *foreign_keys), "id"
    )
    addresses, writes = _upsert_addresses(addresses, checkpoint(writes), full_tables)
    contacts = set_contact_company(
        contacts, writes.withColumns(contact_values), *foreign_keys
    )
    return ContactTables(contacts, addresses)


def _resolve_address_writes(updates: DataFrame) -> DataFrame:
    """Select one address per contact, preferring the lowest account id, then shipping over billing.

    A linked Debitor also gets ``ships_to``, the key of its shipping contact.
    """

    def build_write(
        kind: str, rank: int, id_column: str, shipping_contact_id: Column
    ) -> Column:
        precedence = struct("account_id", lit(rank).alias("rank"))
        fields = {"id": col(id_column), "precedence": precedence, "address": col(kind)}
        return struct(*alias_columns(fields), shipping_contact_id.alias("ships_to"))

    shipping = build_write("shipping", 0, "fk_alternatecontact", lit(None))
    billing = build_write("billing", 1, "id", col("fk_alternatecontact"))
    candidates = updates.select(inline(array(shipping, billing))).filter(
        isnotnull("id")
    )
    resolved = candidates.groupBy("id").agg(
        F.min(struct("precedence", "address")).alias("first"),
        F.max("ships_to").alias("ships_to"),
    )
    return resolved.select("id", "first.precedence", "first.address.*", "ships_to")


def denormalize_contacts(tables: ContactTables) -> DataFrame:
    """Join each contact to its address and to its shipping company and address (``ship_*``)."""
    addresses = tables.addresses.select(col("id").alias("fk_address"), *ADDRESS_FIELDS)
    contact_columns = ["id", "company", "fk_address", "fk_alternatecontact"]
    contact_details = null_salted_join(
        tables.contacts.select(contact_columns), addresses, "fk_address", "id"
    )
    shipping_columns = {
        f"ship_{name}": col(name) for name in ("company", *ADDRESS_FIELDS)
    }
    shipping_details = contact_details.select(
        col("id").alias("fk_alternatecontact"), *alias_columns(shipping_columns)
    )
    joined = null_salted_join(
        contact_details, shipping_details, "fk_alternatecontact", "id"
    )
    return joined.select(*contact_columns, *ADDRESS_FIELDS, *shipping_columns)


def anchor_address_changes(
    address_changes: DataFrame, contact_changes: DataFrame
) -> DataFrame:
    """Map each changed address to an ``anchor_id``, a key that existed before the sync.

    The anchor is the address itself for an ``update``, its contact for an ``insert``, and the
    parent of the new shipping contact for an ``insert_shipping``.
    """
    parents = contact_changes.select(
        col("fk_alternatecontact").alias("owner"), col("id").alias("parent")
    )
    owners = contact_changes.select(
        col("fk_address").alias("id"),
        col("id").alias("owner"),
        (col("change_type") == "insert").alias("owner_is_new"),
    )
    inserted = address_changes.filter(col("change_type") == "insert").join(owners, "id")
    changes_by_type = {
        "update": (address_changes.filter(col("change_type") == "update"), "id"),
        "insert": (inserted.filter(~col("owner_is_new")), "owner"),
        "insert_shipping": (
            inserted.filter("owner_is_new").join(parents, "owner"),
            "parent",
        ),
    }
    return union_by_name(
        df.select(
            lit(change_type).alias("change_type"),
            col(anchor_column).alias("anchor_id"),
            "id",
            *ADDRESS_FIELDS,
        )
        for change_type, (df, anchor_column) in changes_by_type.items()
    )
