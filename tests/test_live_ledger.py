"""Tests for repeated runs against a ledger that receives inserts and updates between runs."""

from decimal import Decimal

import pytest

from ledgersync.jobs import accounts, invoicing, runs, sync
from ledgersync.jobs.targets import CONTACT_TARGET, CUSTOMER_TARGET
from ledgersync.presets import DEFAULT_LINE_CONFIG
from ledgersync.sources.store import Store
from ledgersync.sources.tables import SchemaError, Tables
from tests.small_books import SAMPLE_TABLES, make_entry, make_posting, make_request
from tests.support import (
    account,
    assert_rows,
    to_multiset,
    catalog,
    make_account_change,
    stopped_at,
    write_tables,
)


@pytest.fixture
def books(tmp_path_factory):
    """Return a factory that writes the sample tables as a source, with overrides or extra rows."""

    def write_source(overrides=None, **extra_rows):
        tables = (
            SAMPLE_TABLES
            | {name: SAMPLE_TABLES[name] + rows for name, rows in extra_rows.items()}
            | (overrides or {})
        )
        return write_tables(tmp_path_factory.mktemp("source"), **tables)

    return write_source


def make_sales_invoice(guid, number, owner="g1"):
    return {"guid": guid, "id": number, "owner_type": 2, "owner_guid": owner}


def test_rows_inserted_between_runs_are_synced_and_posted(books, store):
    early_postings = [
        make_posting(2, 9, "newer"),
        make_posting(3, 0, "waited", number="3"),
    ]
    first_run = runs.run_sync_and_post(books(invoice_postings=early_postings), store)
    assert_rows(first_run["stray_postings"], "posting_id", [(3,)])

    linked_accounts = [
        account("n", "9"),
        account("w", description="Lieferantennummer: 9"),
    ]
    customers = [
        {"guid": "g1", "id": "1", "name": "Renamed"},
        {"guid": "g9", "id": "9"},
    ]
    updated_source = books(
        {
            "crm_accounts": linked_accounts,
            "ledger_customers": customers,
            "invoice_postings": [make_posting(4, 1, "older")],
        },
        ledger_vendors=[{"guid": "v9", "id": "9"}],
        contacts=[{"id": 9, "dtype": "Debitor", "customernumber": "9"}],
        invoices=[make_sales_invoice("new", "3"), make_sales_invoice("reused", "1")],
    )
    second_run = runs.run_sync_and_post(updated_source, store)
    expected = [
        ("g1", "Renamed", "Firm a"),
        ("g2", None, "Firm c"),
        ("g9", None, "Firm n"),
    ]
    assert_rows(second_run["ledger_customers"], "guid name addr_name", expected)
    assert_rows(
        second_run["ledger_vendors"],
        "guid addr_name",
        [("v1", "Firm v"), ("v9", "Firm w")],
    )
    expected = [(1, "Firm a", 1, 2), (2, "Firm a", 2, None), (9, "Firm n", 3, None)]
    assert_rows(
        second_run["contacts"], "id company fk_address fk_alternatecontact", expected
    )
    for target in ("customer", "vendor", "contact"):
        assert_rows(second_run[f"{target}_link_audit"], "message_type", [("info",)])
    expected = [
        ("open", "newer"),
        ("billed", "bank"),
        ("new", "waited"),
        ("reused", "newer"),
    ]
    assert_rows(second_run["invoices"], "guid post_acc", expected)
    assert (
        second_run["stray_postings"].isEmpty()
        and second_run["contacts_clashes"].isEmpty()
    )

    third_run = runs.run_sync_and_post(updated_source, store)
    for name in (
        "ledger_customers",
        "ledger_vendors",
        "contacts",
        "addresses",
        "invoices",
    ):
        assert to_multiset(third_run[name]) == to_multiset(second_run[name])


def test_source_id_colliding_with_allocated_id_is_reported_without_overwriting(
    books, store
):
    sync.run_sync(books(), store, CONTACT_TARGET)
    synced_address = {"id": 1, "name": "Firm a"}
    conflicting_address = {"id": 2, "city": "Kiel"}
    new_contacts = [
        {"id": 2, "dtype": "Creditor"},
        {"id": 3, "dtype": "Debitor", "customernumber": "2", "fk_address": 2},
    ]
    updated_source = books(
        contacts=new_contacts, addresses=[synced_address, conflicting_address]
    )
    for _ in range(2):
        written = sync.run_sync(updated_source, store, CONTACT_TARGET)
        assert_rows(written["contacts_clashes"], "id dtype", [(2, "Creditor")])
        assert_rows(written["addresses_clashes"], "id city", [(2, "Kiel")])
        expected = [(1, "Debitor", 1), (2, None, 2), (3, "Debitor", 3)]
        assert_rows(written["contacts"], "id dtype fk_address", expected)
        expected = [(1, "Firm a", None), (2, "Firm a", "Hof"), (3, "Firm c", None)]
        assert_rows(written["addresses"], "id name city", expected)


def test_incremental_sync_picks_up_new_customer(books, store):
    linked_accounts = [account("n", "9")]
    accounts.run_incremental_sync(
        books(crm_accounts=linked_accounts), store, CUSTOMER_TARGET
    )
    updated_source = books(
        crm_accounts=linked_accounts, ledger_customers=[{"guid": "g9", "id": "9"}]
    )
    accounts.run_incremental_sync(updated_source, store, CUSTOMER_TARGET)
    expected = [("g1", "Firm a"), ("g2", "Renamed"), ("g9", "Firm n")]
    assert_rows(store.current()["ledger_customers"], "guid addr_name", expected)


def test_reload_discards_earlier_postings(books, store):
    invoicing.run_posting(books(), store)
    reloaded = invoicing.run_posting(
        books({"invoice_postings": []}), store, reload=True
    )
    assert_rows(reloaded, "guid post_acc", [("open", None), ("billed", "bank")])


def test_new_ledger_entries_are_ingested(books, store):
    articles = catalog("A1;Tea;3,50")
    invoicing.run_entry_append(articles, books(), store)
    updated_source = books(
        invoice_entries=[make_entry(51, 1), make_entry(60, 1)],
        line_requests=[make_request(4)],
    )
    written = invoicing.run_entry_append(articles, updated_source, store)
    expected = [(50, None), (51, "3,50"), (60, None), (61, "3,50")]
    assert_rows(written["invoice_entries"], "entry_id price", expected)
    assert_rows(written["invoice_entries_clashes"], "entry_id price", [(51, None)])


def test_autocomplete_lines_are_stored_with_latest_prior_price(books, store):
    history = [
        make_entry(50, 10, action="Material", price="3,00"),
        make_entry(51, 15, price=" "),
    ]
    history += [make_entry(52, 30, price="3,20")]
    autocomplete_requests = [
        make_request(n, minute, autocomplete=True)
        for n, minute in enumerate((10, 20, 30, 31))
    ]
    manual_requests = [
        make_request(8, 30),
        make_request(9, 30),
        make_request(7, 19, invoice_guid="billed"),
    ]
    source = books(
        {
            "invoice_entries": history,
            "line_requests": autocomplete_requests + manual_requests,
        }
    )
    defaults = (DEFAULT_LINE_CONFIG.action, DEFAULT_LINE_CONFIG.income_account, "3,50")
    expected = [
        (0, *defaults, "catalog", None),
        (1, "Material", "Food", "3,00", "entry", 50),
        (2, "Material", "Food", "3,00", "entry", 50),
        (3, *defaults, "request", 9),
        (8, *defaults, "catalog", None),
        (9, *defaults, "catalog", None),
    ]
    for price in ("3,50", "9,99"):
        articles = catalog(f"A1;Tea;{price}")
        written = invoicing.run_entry_append(articles, source, store, complete=True)
        lineage_df = written["appended_lines"].select(
            "entry_id", "request_id", "source", "source_id"
        )
        stored_df = written["invoice_entries"].join(lineage_df, "entry_id")
        assert_rows(
            stored_df,
            "request_id action income_account price source source_id",
            expected,
        )
        assert written["invoice_entries"].count() == len(history) + len(expected)


@pytest.fixture
def month_end(books):
    """Return a source with five sales invoices to bill, one for each letter status."""
    new_address = {
        f"billing_address_{part}": "x" for part in ("street", "postal_code", "city")
    }
    sales_invoices = [
        make_sales_invoice("ownerless", "3", None),
        make_sales_invoice("homeless", "4", "g2"),
    ]
    sales_invoices += [
        make_sales_invoice("empty", "5"),
        make_sales_invoice("vague", "6"),
    ]
    entries = [
        make_entry(50, 0, quantity=2, price="1,25"),
        make_entry(51, 0, invoice_guid="vague"),
    ]
    return books(
        {"invoice_entries": entries},
        crm_account_changes=[make_account_change(2, 0, "a", "1", **new_address)],
        invoices=sales_invoices,
        invoice_postings=[
            make_posting(int(number), 0, "bank", number) for number in "23456"
        ],
    )


def test_billing_run_interrupted_twice_applies_each_step_exactly_once(
    spark, month_end, store, tmp_path, monkeypatch
):
    export_store = Store(spark, f"{tmp_path}/export")
    export_letters = runs._export_letters
    with stopped_at("held_letters"):
        runs.run_billing(month_end, store, export_store)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            runs, "_export_letters", lambda *args: export_letters(*args) or 1 / 0
        )
        runs.run_billing(month_end, store, export_store)
    expected = [
        ("open", "1", 2, 1, 0, Decimal("6.00"), "ready"),
        ("ownerless", None, 0, 0, 0, 0, "no_customer"),
        ("homeless", "2", 0, 0, 0, 0, "no_address"),
        ("empty", "1", 0, 0, 0, 0, "no_lines"),
        ("vague", "1", 1, 0, 1, 0, "unpriced"),
    ]
    columns = "invoice_guid customer_id n_lines n_added n_unpriced total letter"
    assert_rows(runs.run_billing(month_end, store, export_store), columns, expected)
    assert runs.run_billing(month_end, store, export_store).isEmpty()

    lines = [("A1 - Tea", 2, "1,25"), ("A1 - Tea", 1, "3,50")]
    letter = ("open", "Firm a\nx\nx x", lines, 6)
    assert_rows(
        export_store.current()["letters"],
        "invoice_guid address_block lines total",
        [letter],
    )
    assert_rows(store.current()["held_letters"], columns, expected[1:])
    assert_rows(store.current()["invoice_entries"], "entry_id", [(50,), (51,), (52,)])
    assert_rows(
        store.current()["rejected_requests"], "request_id status", [(2, "no_match")]
    )


def test_billing_run_validates_all_inputs_before_writing(spark, month_end, store):
    source_dir = month_end.source_of("invoices").rpartition("/")[0]
    invalid_source = Tables(
        spark, source_dir, invoice_postings=f"{source_dir}/invoices.parquet"
    )
    with pytest.raises(SchemaError, match="posting_id"):
        runs.run_billing(invalid_source, store, Store.scratch(spark, "export"))
    assert not store.current() and not store.unused_folders()
