"""Tests for batch job failure recovery, idempotency and incremental input."""

import pytest

from ledgersync.jobs import accounts, invoicing, sync
from ledgersync.jobs.targets import CONTACT_TARGET, CUSTOMER_TARGET
from ledgersync.presets import DEFAULT_LINE_CONFIG, LineRules
from ledgersync.sources.tables import SchemaError, Tables
from tests.small_books import SAMPLE_TABLES, make_request
from tests.support import (
    account,
    assert_rows,
    catalog,
    make_account_change,
    stopped_at,
    write_tables,
)


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", **SAMPLE_TABLES)


@pytest.fixture
def source_with(tmp_path_factory):
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("source"), **SAMPLE_TABLES | tables
    )


def test_contacts_and_addresses_are_published_atomically(source, store):
    with stopped_at("addresses"):
        sync.run_sync(source, store, CONTACT_TARGET)
    assert list(store.current()) == []
    written = sync.run_sync(source, store, CONTACT_TARGET)
    assert_rows(
        written["contacts"],
        "id fk_address fk_alternatecontact",
        [(1, 1, 2), (2, 2, None)],
    )
    assert_rows(written["addresses"], "id city", [(1, None), (2, "Hof")])
    assert_rows(
        written["unmatched_contact_links"], "account_id status", [("c", "missing")]
    )


def test_sync_builds_on_previous_output_unless_reload_is_set(
    source, source_with, store
):
    sync.run_sync(source, store, CUSTOMER_TARGET)
    updated_source = source_with(crm_accounts=[account("z", "2")])
    for reload, expected_name in ((False, "Firm a"), (True, None)):
        written = sync.run_sync(updated_source, store, CUSTOMER_TARGET, reload=reload)
        assert_rows(
            written["ledger_customers"],
            "id addr_name",
            [("1", expected_name), ("2", "Firm z")],
        )


def test_interrupted_run_resumes_from_original_account_snapshot(
    source, source_with, store
):
    with stopped_at("ledger_vendors"):
        sync.run_scheduled_sync(source, store)
    committed_folders = store.current().folders("ledger_customers")

    counts = sync.run_scheduled_sync(source_with(crm_accounts=[]), store)
    expected = [("ledger_customers", 2, 2, 0, 2), ("ledger_vendors", 1, 1, 0, 1)]
    expected += [("contacts", 1, 1, 1, 2), ("addresses", 0, 0, 2, 2)]
    assert_rows(counts, "target n_before n_updated n_inserted n_after", expected)
    assert store.current().folders("ledger_customers") == committed_folders
    assert_rows(
        sync.run_scheduled_sync(source, store), "n_updated n_inserted", [(0, 0)] * 4
    )


def test_all_schemas_are_validated_before_any_write(spark, source, store, tmp_path):
    source_dir = tmp_path / "source"
    invalid_source = Tables(
        spark, str(source_dir), addresses=str(source_dir / "contacts.parquet")
    )
    with pytest.raises(SchemaError, match="street"):
        sync.run_scheduled_sync(invalid_source, store)
    assert not (tmp_path / "store").exists()


def test_late_arriving_changes_do_not_overwrite_newer_versions(source_with, store):
    newer = [
        make_account_change(2, 9, "a", name="newer"),
        make_account_change(3, 9, "n"),
    ]
    older = [
        make_account_change(9, 1, "a", name="older"),
        make_account_change(8, 1, "b", name=None),
    ]
    for batch in (newer, older):
        merged = accounts.run_snapshot_merge(
            source_with(crm_account_changes=batch), store
        )
    expected = [
        ("a", "newer", 2, "none"),
        ("b", None, 8, "update"),
        ("n", "Firm n", 3, "none"),
    ]
    assert_rows(merged.filter("seq IS NOT NULL"), "id name seq change_type", expected)


def test_incremental_sync_reassigns_number_to_unchanged_account_and_is_idempotent(
    source_with, store
):
    source = source_with(
        crm_account_changes=[
            make_account_change(1, 0, "a"),
            make_account_change(2, 0, "c"),
        ]
    )
    updates = accounts.run_incremental_sync(source, store, CUSTOMER_TARGET)
    assert_rows(updates, "guid account_id", [("g1", "b")])
    written = store.current()
    unused_folders = store.unused_folders()
    assert_rows(
        written["ledger_customers"], "id addr_name", [("1", "Firm b"), ("2", "Firm c")]
    )
    assert accounts.run_incremental_sync(source, store, CUSTOMER_TARGET).isEmpty()
    assert (store.current().tables, store.unused_folders()) == (
        written.tables,
        unused_folders,
    )


def test_entry_append_does_not_duplicate_requests(source, source_with, store):
    articles = catalog("A1;Tea;3,50")
    with stopped_at("appended_lines"):
        invoicing.run_entry_append(articles, source, store)
    invoicing.run_entry_append(articles, source, store)
    new_requests = [
        make_request(0),
        make_request(7, invoice_guid="billed"),
        make_request(8, invoice_guid=None),
    ]
    updated_source = source_with(
        line_requests=SAMPLE_TABLES["line_requests"] + new_requests
    )
    written = invoicing.run_entry_append(
        articles, updated_source, store, LineRules(income_account="Drinks")
    )
    expected = [(50, "Food"), (51, DEFAULT_LINE_CONFIG.income_account), (52, "Drinks")]
    assert_rows(written["invoice_entries"], "entry_id income_account", expected)
    expected_rejections = [(7, "posted"), (8, "unknown_invoice")]
    assert_rows(written["refused_lines"], "request_id outcome", expected_rejections)
