"""Tests for contact sync, using a dataset in which each contact exercises one rule."""

from types import SimpleNamespace

import pytest

from ledgersync.operators import contact_sync
from ledgersync.operators.contact_sync import (
    ADDRESS_FIELDS,
    match_contacts,
    sync_contacts,
)
from ledgersync.operators.links import extract_links
from ledgersync.presets import CONTACT_LINK
from tests.support import account, assert_rows, index_by_key, make_df, table


def make_debitor(contact_id, number=None, **fields):
    number = number or str(contact_id)
    defaults = {"dtype": "Debitor", "customernumber": number, "company": "old"}
    return {"id": contact_id, **defaults, **fields}


CONTACTS = [
    make_debitor(1, fk_address=101),
    make_debitor(2),
    make_debitor(3),
    make_debitor(4, fk_address=104, fk_alternatecontact=40),
    {"id": 40, "fk_address": 140},
    make_debitor(5, fk_address=999, fk_alternatecontact=77),
    make_debitor(6, dtype="Creditor"),
    make_debitor(7),
    make_debitor(8, "7 "),
    make_debitor(9, fk_address=109),
    make_debitor(10, fk_address=109),
    make_debitor(11, fk_address=111, fk_alternatecontact=11),
]
ADDRESSES = [
    {"id": n, **dict.fromkeys(ADDRESS_FIELDS, "old")} for n in (101, 104, 109, 111, 140)
]
ACCOUNTS = [
    account("a", "1", billing_address_street="Weg 1", shipping_address_street="  "),
    account("b", "2", shipping_address_state="Bayern"),
    account("c", "3", billing_address_city="Ulm", shipping_address_city="Hof"),
    account("d", "4"),
    account("e", "5", shipping_address_city="Hof"),
    account("f", "6"),
    account("g", "7"),
    account("i", "9"),
    account("h", "10"),
    account("j", "11", billing_address_city="Ulm", shipping_address_city="Hof"),
]


def run_contact_sync(contacts, addresses, partitions=1):
    tables = {"crm_accounts": ACCOUNTS, "contacts": contacts, "addresses": addresses}
    result = sync_contacts(
        *(table(name, *rows).repartition(partitions) for name, rows in tables.items())
    )
    return SimpleNamespace(
        contacts=index_by_key(result[0], "id"), addresses=index_by_key(result[1], "id")
    )


@pytest.fixture(scope="module")
def book():
    return run_contact_sync(CONTACTS, ADDRESSES)


def test_company_and_address_are_overwritten(book):
    assert book.contacts[1].company == "Firm a"
    assert book.addresses[101] == (101, "Firm a", "Weg 1", None, None, None)


def test_blank_or_state_only_address_creates_no_shipping_contact(book):
    assert [book.contacts[n].fk_alternatecontact for n in (1, 2)] == [None, None]


def test_missing_rows_are_created_and_linked(book):
    shipping_contact = book.contacts[book.contacts[3].fk_alternatecontact]
    assert (shipping_contact.dtype, shipping_contact.company) == (None, "Firm c")
    assert book.addresses[book.contacts[3].fk_address].city == "Ulm"
    assert book.addresses[shipping_contact.fk_address].city == "Hof"


def test_new_ids_are_greater_than_dangling_foreign_keys(book):
    assert set(book.contacts) - {row["id"] for row in CONTACTS} == {78}
    assert set(book.addresses) - {row["id"] for row in ADDRESSES} == {1000, 1001, 1002}
    assert book.contacts[5][-3:] == ("Firm e", 999, 77)


def test_existing_shipping_address_is_cleared(book):
    assert book.addresses[140] == (140, "Firm d", None, None, None, None)


def test_creditors_and_ambiguous_matches_are_unchanged(book):
    assert {book.contacts[n][-3:] for n in (6, 7, 8)} == {("old", None, None)}


def test_shared_address_conflict_prefers_lowest_account_id_then_shipping(book):
    assert (book.addresses[109].name, book.contacts[9].company) == ("Firm h", "Firm i")
    assert book.addresses[111].city == "Hof"


def test_sync_is_idempotent(book):
    synced_tables = [
        [row.asDict() for row in rows_by_id.values()]
        for rows_by_id in (book.contacts, book.addresses)
    ]
    assert run_contact_sync(*synced_tables) == book


def test_keys_do_not_depend_on_order_or_partitioning(book, as_if_large):
    assert run_contact_sync(CONTACTS[::-1], ADDRESSES[::-1], partitions=5) == book


def test_sync_steps_can_run_independently():
    contacts_df = table("contacts", *CONTACTS[:3])
    addresses_df = table("addresses", ADDRESSES[0])
    updates_df = contact_sync.build_contact_updates(
        table("crm_accounts", *ACCOUNTS), contacts_df
    )
    with_shipping_df, _ = contact_sync.ensure_shipping_contacts(contacts_df, updates_df)
    assert_rows(
        with_shipping_df,
        "id fk_alternatecontact",
        [(1, None), (2, None), (3, 4), (4, None)],
    )

    companies_df = make_df("id long, company string", [(2, "")])
    renamed_df = contact_sync.set_contact_company(contacts_df, companies_df)
    assert_rows(renamed_df, "id company", [(1, "old"), (2, ""), (3, "old")])

    billing_df = updates_df.filter("id != 2").selectExpr(
        "id", "billing.*", "id AS precedence"
    )
    result = contact_sync.upsert_contact_address(contacts_df, addresses_df, billing_df)
    assert_rows(result.contacts, "id fk_address", [(1, 101), (2, None), (3, 102)])
    assert_rows(
        result.addresses, "id street city", [(101, "Weg 1", None), (102, None, "Ulm")]
    )


def test_only_debitors_can_be_matched():
    links_df = extract_links(table("crm_accounts", *ACCOUNTS[4:7]), CONTACT_LINK)
    contacts_df = table("contacts", *CONTACTS)
    expected = [
        ("e", "matched", 1, 5),
        ("f", "missing", 0, None),
        ("g", "ambiguous", 2, None),
    ]
    matches_df = match_contacts(links_df, contacts_df)
    assert_rows(matches_df, "account_id status n_contacts contact_id", expected)
    assert_rows(
        match_contacts(links_df, contacts_df, "Creditor"),
        "status",
        [("unsupported",)] * 3,
    )
