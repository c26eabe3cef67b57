"""Tests for streaming jobs across restarts, with late-arriving and duplicate rows."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from ledgersync.jobs.accounts import run_incremental_sync
from ledgersync.jobs.targets import ALL_TARGETS, CONTACT_TARGET, CUSTOMER_TARGET
from ledgersync.operators import search
from ledgersync.sources.feeds import read_feed, replay_feed
from ledgersync.sources.store import Store
from ledgersync.sources.tables import Tables
from ledgersync.streaming import batches, invoicing, monitoring, refresh
from tests.awkward_books import EdgeCaseDataGenerator
from tests.small_books import SAMPLE_TABLES, make_entry, make_posting, make_request
from tests.support import (
    account,
    make_arrow_table,
    assert_rows,
    timestamp_at,
    to_multiset,
    catalog,
    make_account_change,
    rows_written,
    stopped_at,
    table,
    write_tables,
)


class FileFeed:
    """A file-based streaming source that writes one Parquet file per `deliver` call."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = read_feed(spark, str(folder), table)

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(make_arrow_table(self.table, rows), self.folder / ".incoming")
        (self.folder / ".incoming").rename(self.folder / f"{file_index}.parquet")
        return self.stream


@pytest.fixture
def feed_of(spark, tmp_path):
    return lambda table: FileFeed(spark, tmp_path / table, table)


@pytest.fixture
def changes(feed_of):
    return feed_of("crm_account_changes")


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", **SAMPLE_TABLES)


def test_replay_feed_emits_all_rows_in_multiple_batches(source, store, monkeypatch):
    monkeypatch.setattr(batches, "_BATCHES_PER_COMPACTION", 2)
    stream = replay_feed(source, "line_requests", batches=4)
    query = batches.start_store_stream(
        stream, store, "copy", lambda df, txn: txn.append(copy=df)
    )
    query.awaitTermination()
    assert to_multiset(store.current()["copy"]) == to_multiset(source["line_requests"])
    assert store.current().notes == {"copy_batch": 3}
    assert len(store.current().folders("copy")) == 1


def test_replay_feed_reads_multi_file_archive_in_place(spark, changes, store):
    for seq in range(5):
        changes.deliver(make_account_change(seq, seq, "a"))
    archive = Tables(spark, "/nowhere", crm_account_changes=str(changes.folder))
    stream = replay_feed(archive, "crm_account_changes").select(
        "seq", "_metadata.file_name"
    )
    query = batches.start_store_stream(
        stream, store, "copy", lambda df, txn: txn.append(copy=df)
    )
    query.awaitTermination()
    expected = [(seq, f"{seq}.parquet") for seq in range(5)]
    assert_rows(store.current()["copy"], "seq file_name", expected)
    assert store.current().notes == {"copy_batch": 2}


def test_refresh_resumes_after_failure_and_ignores_stale_change(changes, source, store):
    def run_refresh(stream):
        refresh.refresh_on_change(
            stream, source, store, CUSTOMER_TARGET
        ).awaitTermination()

    run_refresh(changes.deliver(make_account_change(5, 9, "c", "2", name="newer")))
    with stopped_at("ledger_customers"):
        late_change = make_account_change(6, 1, "c", "2", name="late")
        run_refresh(
            changes.deliver(
                late_change,
                make_account_change(7, 9, "a"),
                make_account_change(8, 9, "d", "2"),
            )
        )
    assert_rows(
        store.current()["ledger_customers"], "addr_name", [("Firm a",), ("newer",)]
    )
    run_refresh(changes.stream)
    assert_rows(
        store.current()["ledger_customers"], "addr_name", [("Firm b",), ("newer",)]
    )
    assert_rows(
        store.current()["customer_link_audit"], "check_no subject", [(2, "2"), (3, "v")]
    )


def test_created_contacts_and_addresses_keep_their_ids(changes, source, store):
    for seq, city in enumerate(["Ulm", "Kiel"]):
        stream = changes.deliver(
            make_account_change(seq, seq, "a", "1", shipping_address_city=city)
        )
        refresh.refresh_on_change(
            stream, source, store, CONTACT_TARGET
        ).awaitTermination()
        assert_rows(store.current()["contacts"], "id fk_address", [(1, 1), (2, 2)])
        assert_rows(store.current()["addresses"], "id city", [(1, None), (2, city)])


# Streams that keep output tables in sync with account changes.
REFRESH_STREAMS = {
    t.name: partial(refresh.refresh_on_change, target=t) for t in ALL_TARGETS
}
REFRESH_STREAMS["findings"] = refresh.watch_links


@pytest.mark.parametrize("kind", REFRESH_STREAMS)
def test_incremental_refresh_matches_full_refresh(
    spark, changes, tmp_path, kind, monkeypatch
):
    generator = EdgeCaseDataGenerator(1)
    table_names = [
        "crm_accounts",
        *(name for target in ALL_TARGETS for name in target.tables),
    ]
    tables = {name: getattr(generator, name)() for name in table_names}
    source = write_tables(tmp_path / "source", **tables)
    change_rows = generator.crm_account_changes()
    stores = {
        threshold: Store(spark, f"{tmp_path}/store{threshold}") for threshold in (0, 1)
    }
    for batch in (change_rows[:60], change_rows[50:100], change_rows[100:104]):
        stream = changes.deliver(*batch)
        for threshold, store in stores.items():
            monkeypatch.setattr(refresh, "SMALL_BATCH_SHARE", threshold)
            REFRESH_STREAMS[kind](stream, source, store).awaitTermination()
    full_snapshot, incremental_snapshot = (store.current() for store in stores.values())
    assert set(incremental_snapshot) == set(full_snapshot)
    for name in full_snapshot:
        assert incremental_snapshot.is_amended(name) and not full_snapshot.is_amended(
            name
        )
        assert to_multiset(incremental_snapshot[name]) == to_multiset(
            full_snapshot[name]
        )


@pytest.fixture
def hundred_firms(tmp_path):
    customer_numbers = [str(n) for n in range(100)]
    return write_tables(
        tmp_path / "source",
        crm_accounts=[account(f"a{n}", n) for n in customer_numbers],
        ledger_customers=[{"guid": f"g{n}", "id": n} for n in customer_numbers],
        ledger_vendors=[],
        contacts=[
            {"id": int(n), "dtype": "Debitor", "customernumber": n}
            for n in customer_numbers
        ],
        addresses=[],
        invoices=[
            {"guid": f"i{n}", "id": n, "owner_type": 2} for n in customer_numbers
        ],
    )


# Expected rows written per table when an account is assigned another account's number.
EXPECTED_WRITES_PER_EDIT = {
    "customer": {
        "customer_accounts": 1,
        "ledger_customers": 1,
        "customer_link_audit": 1,
    },
    "contact": {
        "contact_accounts": 1,
        "contacts": 1,
        "addresses": 1,
        "contact_link_audit": 1,
    },
    "findings": {"audited_accounts": 1, "link_findings": 2},
}


@pytest.mark.parametrize("kind", EXPECTED_WRITES_PER_EDIT)
def test_single_change_writes_only_affected_rows(changes, hundred_firms, store, kind):
    def run_refresh(change):
        REFRESH_STREAMS[kind](
            changes.deliver(change), hundred_firms, store
        ).awaitTermination()

    run_refresh(make_account_change(1, 0, "a0", "0"))
    with rows_written(store) as write_counts:
        run_refresh(make_account_change(2, 0, "a1", "2"))
    assert write_counts == EXPECTED_WRITES_PER_EDIT[kind]
    row_counts = {
        name: store.current()[name].count()
        for name in write_counts
        if "link" not in name
    }
    assert set(row_counts.values()) == {100}


def test_incremental_sync_writes_one_customer_for_single_change(hundred_firms, store):
    def run_sync(change):
        source = hundred_firms.reopened(
            crm_account_changes=table("crm_account_changes", change)
        )
        run_incremental_sync(source, store, CUSTOMER_TARGET)

    run_sync(make_account_change(1, 0, "a0", "0"))
    with rows_written(store) as write_counts:
        run_sync(make_account_change(2, 0, "a1", "2"))
    assert write_counts == {
        "customer_accounts": 1,
        "ledger_customers": 1,
        "last_updates": 1,
    }


def test_single_posting_writes_one_invoice(feed_of, hundred_firms, store):
    posting_feed = feed_of("invoice_postings")
    for number in (1, 2):
        stream = posting_feed.deliver(make_posting(number, 0, "bank", str(number)))
        with rows_written(store) as write_counts:
            invoicing.start_posting_stream(
                stream, hundred_firms, store
            ).awaitTermination()
    assert write_counts == {"invoices": 1, "winning_postings": 1}
    assert to_multiset(store.current()["invoices"], "post_acc") == {
        ("bank",): 2,
        (None,): 98,
    }


def test_single_change_writes_one_burst(changes, store):
    for batch in (
        [make_account_change(n, 60 * n, "a") for n in range(50)],
        [make_account_change(50, 1, "a")],
    ):
        with rows_written(store) as write_counts:
            monitoring.track_edit_bursts(
                changes.deliver(*batch), store
            ).awaitTermination()
    assert write_counts == {"edit_bursts": 1, "burst_changes": 1}
    assert to_multiset(store.current()["edit_bursts"], "n_changes") == {
        (2,): 1,
        (1,): 49,
    }


def test_restarted_streams_pick_up_new_ledger_rows_without_new_events(
    feed_of, tmp_path, store
):
    change_stream = feed_of("crm_account_changes").deliver(
        make_account_change(1, 0, "n", "9")
    )
    posting_stream = feed_of("invoice_postings").deliver(
        make_posting(1, 0, "bank", number="9")
    )
    updated_tables = {
        "ledger_customers": [
            *SAMPLE_TABLES["ledger_customers"],
            {"guid": "g9", "id": "9"},
        ],
        "invoices": [
            *SAMPLE_TABLES["invoices"],
            {"guid": "i9", "id": "9", "owner_type": 2},
        ],
    }
    for unmatched_count, tables in (
        (1, SAMPLE_TABLES),
        (0, SAMPLE_TABLES | updated_tables),
    ):
        source = write_tables(tmp_path / "source", **tables)
        refresh.refresh_on_change(
            change_stream, source, store, CUSTOMER_TARGET
        ).awaitTermination()
        invoicing.start_posting_stream(posting_stream, source, store).awaitTermination()
        snapshot = store.current()
        assert (
            snapshot["customer_link_audit"].filter("check_no = 4").count()
            == unmatched_count
        )
        assert snapshot["stray_postings"].count() == unmatched_count
    assert_rows(
        snapshot["ledger_customers"].filter("id = '9'"), "addr_name", [("Firm n",)]
    )
    assert_rows(snapshot["invoices"].filter("id = '9'"), "post_acc", [("bank",)])


def test_catalog_ngrams_are_computed_once_per_stream(source, store, monkeypatch):
    calls, original_fn = [], search._occurrences
    monkeypatch.setattr(
        search, "_occurrences", lambda *args: calls.append(args) or original_fn(*args)
    )
    request_stream = replay_feed(source, "line_requests", batches=2)
    invoicing.start_line_fill_stream(
        request_stream, catalog("A1;Tea;3,50"), store
    ).awaitTermination()
    assert (len(calls), store.current().notes) == (1, {"invoice_lines_batch": 1})


def test_findings_are_added_and_cleared_across_batches(changes, source, store):
    query = refresh.watch_links(changes.stream, source, store, every="100 milliseconds")
    try:
        for seq, (number, duplicate_ids) in enumerate([("2", "ac"), ("3", "")]):
            changes.deliver(make_account_change(seq, seq, "a", number))
            query.processAllAvailable()
            duplicates_df = store.current()["link_findings"].filter("check_no = 2")
            assert_rows(duplicates_df, "account_id", zip(duplicate_ids))
    finally:
        query.stop()


def test_redelivered_requests_are_deduplicated(feed_of, store):
    request_feed = feed_of("line_requests")
    articles = catalog("A1;Tea;3,50")
    for batch in (
        SAMPLE_TABLES["line_requests"],
        [make_request(1)],
        [make_request(0), *SAMPLE_TABLES["line_requests"]],
    ):
        stream = request_feed.deliver(*batch)
        invoicing.start_line_fill_stream(stream, articles, store).awaitTermination()
    assert_rows(store.current()["invoice_lines"], "request_id", [(0,), (1,)])
    assert_rows(
        store.current()["rejected_requests"], "request_id status", [(2, "no_match")]
    )
    assert_rows(store.current()["previews"], "request_id", [(3,)])


def test_late_posting_does_not_overwrite_newer_posting(feed_of, source, store):
    posting_feed = feed_of("invoice_postings")
    unmatched_posting = make_posting(3, 0, "bank", number="404")
    for posting in (make_posting(1, 9, None), make_posting(2, 1, "late")):
        stream = posting_feed.deliver(posting, unmatched_posting)
        invoicing.start_posting_stream(stream, source, store).awaitTermination()
    expected = [("open", 1, None), ("billed", None, "bank")]
    assert_rows(store.current()["invoices"], "guid posting_id post_acc", expected)
    assert_rows(store.current()["stray_postings"], "posting_id", [(3,)])


def test_batch_committed_before_failure_is_not_reapplied(feed_of, store, monkeypatch):
    entry_feed = feed_of("invoice_entries")
    stream = entry_feed.deliver(make_entry(1, 9, price="newer"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="NoneType"):
        patch.setattr(batches, "_BATCHES_PER_COMPACTION", 1)
        patch.setattr(Store, "compact", None)
        invoicing.start_autocomplete_stream(stream, store).awaitTermination()
    committed_tables = store.current().tables
    invoicing.start_autocomplete_stream(stream, store).awaitTermination()
    assert store.current().tables == committed_tables

    monkeypatch.setattr(invoicing, "_UPDATES_BEFORE_FOLDING", 1)
    entry_feed.deliver(make_entry(2, 1, price="backdated"))
    invoicing.start_autocomplete_stream(stream, store).awaitTermination()
    assert_rows(
        invoicing.read_autocomplete_index(store.current()),
        "price n_entries",
        [("newer", 2)],
    )


def test_daily_metrics_count_each_change_and_account_once(changes, store):
    late_change = make_account_change(
        3, 5, "a", received_ts=timestamp_at(days=20, minutes=5)
    )
    for batch in (
        [make_account_change(1, 0, "a"), make_account_change(2, 1, "b")],
        [make_account_change(1, 0, "a"), late_change, late_change],
    ):
        monitoring.count_changes_per_day(
            changes.deliver(*batch), store
        ).awaitTermination()
    assert_rows(
        store.current()["daily_changes"],
        "*",
        [(timestamp_at().date(), 3, 2, 1, 20 * 86_400)],
    )


def test_late_change_merges_two_bursts(changes, store):
    first_batch = [
        make_account_change(1, 0, "a"),
        make_account_change(2, 20, "a"),
        make_account_change(3, 31, "a"),
        make_account_change(4, 0, "b"),
    ]
    for batch in (first_batch, [make_account_change(5, 10, "a"), first_batch[0]]):
        monitoring.track_edit_bursts(changes.deliver(*batch), store).awaitTermination()
    expected = [
        ("a", timestamp_at(), 3, 2),
        ("a", timestamp_at(minutes=31), 1, 3),
        ("b", timestamp_at(), 1, 4),
    ]
    assert_rows(
        store.current()["edit_bursts"],
        "account_id first_ts n_changes last_seq",
        expected,
    )


def test_alert_is_emitted_once_regardless_of_arrival_order(feed_of, source, store):
    request_feed = feed_of("line_requests")
    posting_feed = feed_of("invoice_postings")
    week_minutes = 7 * 24 * 60
    input_batches = [
        ([make_request(1, week_minutes)], []),
        ([], [make_posting(1, 0, "bank"), make_posting(2, 0, None)]),
        (
            [
                make_request(1, week_minutes),
                make_request(2, week_minutes),
                make_request(3, week_minutes + 1),
            ],
            [],
        ),
    ]
    for new_requests, new_postings in input_batches:
        streams = request_feed.deliver(*new_requests), posting_feed.deliver(
            *new_postings
        )
        invoicing.alert_on_late_requests(
            *streams, source["invoices"], store
        ).awaitTermination()
    assert_rows(store.current()["alerts"], "request_id posting_id", [(1, 1), (2, 1)])
