"""Tests for link resolution, link auditing and flat ledger sync on a small CRM dataset."""

import pytest
from pyspark.sql.functions import lit

from ledgersync.functions.addresses import get_ledger_columns
from ledgersync.operators.audit import audit_duplicate_links, build_audit_report
from ledgersync.operators.changes import find_changed_rows
from ledgersync.operators.flat_sync import (
    find_pending_updates,
    sync_customers,
    sync_vendors,
)
from ledgersync.operators.links import extract_links, resolve_links
from ledgersync.operators.lists import ITEMS_PER_PIECE
from ledgersync.presets import CUSTOMER_LINK, CUSTOMERS
from tests.support import account, assert_rows, to_multiset, index_by_key, table

OLD_ADDRESS = dict.fromkeys(get_ledger_columns(CUSTOMERS), "old")


@pytest.fixture
def accounts():
    return table(
        "crm_accounts",
        account("a01", "000001", type="Customer", billing_address_city="Ulm"),
        account("a02", "000002", type="Partner"),
        account(
            "a03",
            "000003",
            shipping_address_postal_code="1",
            shipping_address_city="Hof",
        ),
        account("a04", description="note\nKUNDENNUMMER: 000003\nmore"),
        account("a07", "äb0006", type="customer "),
        account("a08", "999999", name=None),
        account("a09", " 000001"),
        account("a11", description="Kundennummer:"),
        account(
            "a12",
            description="Lieferantennummer: 000001",
            billing_address_street="Weg 1",
        ),
        account("a13", description=""),
        account("a14"),
    )


@pytest.fixture
def customers():
    numbers = ["000001", "000002", "000003", "AB0006 ", "000099", None, "000001"]
    rows = (
        {"guid": f"g{n}", "id": number, **OLD_ADDRESS}
        for n, number in enumerate(numbers, 1)
    )
    return table("ledger_customers", *rows)


def test_audit_reports_message_for_each_finding_type(accounts, customers):
    unlinked_prefix = "CRM account has no reference to a ledger customer: "
    dangling_prefix = "CRM account has invalid reference to ledger customer: "
    duplicate_prefix = "2 CRM accounts refer to the same ledger customer 000003: "
    mismatch_prefix = "Reference and account type of CRM account do not match: "
    expected = [
        (1, "a02", "warning", mismatch_prefix + "Firm a02 (a02)"),
        (2, "000003", "error", duplicate_prefix + "Firm a03, Firm a04 (a03, a04)"),
        (3, "a12", "info", unlinked_prefix + "Firm a12 (a12)"),
        (3, "a13", "info", unlinked_prefix + "Firm a13 (a13)"),
        (4, "a08", "error", None),
        (4, "a09", "error", dangling_prefix + "Firm a09 (a09) -> 00000"),
        (4, "a11", "error", dangling_prefix + "Firm a11 (a11) -> "),
    ]
    report_df = build_audit_report(accounts, customers, CUSTOMER_LINK)
    assert_rows(report_df, "check_no subject message_type message", expected)


def test_duplicate_audit_lists_all_accounts_in_order_for_skewed_key(as_if_large):
    ids = [f"a{n:05d}" for n in range(2 * ITEMS_PER_PIECE + 1)]
    accounts_df = table(
        "crm_accounts", *(account(n, "folgt", name=n) for n in reversed(ids))
    )
    report_df = audit_duplicate_links(
        extract_links(accounts_df, CUSTOMER_LINK), CUSTOMER_LINK
    )
    joined_ids = ", ".join(ids)
    prefix = f"{len(ids)} CRM accounts refer to the same ledger customer folgt"
    message = f"{prefix}: {joined_ids} ({joined_ids})"
    assert_rows(report_df, "message", [(message,)])


@pytest.mark.parametrize(
    ("policy", "winners"), [("first", [("a03",)]), ("last", [("a04",)]), ("skip", [])]
)
def test_policy_resolves_duplicate_links(accounts, customers, policy, winners):
    linked_df = resolve_links(accounts, customers, CUSTOMER_LINK, policy)
    assert_rows(linked_df.filter("guid = 'g3'"), "account_id", winners)


def test_unknown_policy_raises_value_error(accounts, customers):
    with pytest.raises(ValueError, match="newest"):
        sync_customers(accounts, customers, "newest")


def test_linked_customers_are_overwritten_even_with_nulls(
    accounts, customers, at_any_size
):
    synced_df = sync_customers(accounts, customers.withColumn("terms", lit(30)))
    assert synced_df.columns == [*customers.columns, "terms"]
    expected = [
        ("g1", "Firm a01", None, None, 30),
        ("g2", "Firm a02", None, None, 30),
        ("g3", "Firm a03", None, "1 Hof", 30),
        ("g4", "Firm a07", None, None, 30),
        ("g5", "old", "old", "old", 30),
        ("g6", "old", "old", "old", 30),
        ("g7", "Firm a01", None, None, 30),
    ]
    assert_rows(synced_df, "guid addr_name addr_addr2 shipaddr_addr2 terms", expected)


def test_vendor_sync_uses_vendor_marker(accounts):
    vendors_df = table(
        "ledger_vendors", {"guid": "v1", "id": "000001", "name": "Own name"}
    )
    vendor = index_by_key(sync_vendors(accounts, vendors_df), "guid")["v1"]
    assert (vendor.name, vendor.addr_name, vendor.addr_addr1) == (
        "Own name",
        "Firm a12",
        "Weg 1",
    )


def test_pending_updates_match_sync_diff_and_are_empty_after_sync(accounts, customers):
    synced_df = sync_customers(accounts, customers)
    changed_df = find_changed_rows(customers, synced_df, "guid")
    columns = ["guid", "n_changed", *OLD_ADDRESS]
    assert to_multiset(
        find_pending_updates(accounts, customers, CUSTOMERS), *columns
    ) == to_multiset(changed_df, *columns)
    assert find_pending_updates(accounts, synced_df, CUSTOMERS).isEmpty()
