"""Tests that scheduled runs shuffle only changed rows and store tables compactly."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from ledgersync.jobs import intake, invoicing, sync
from ledgersync.jobs.targets import CONTACT_TARGET
from ledgersync.operators import joins
from ledgersync.operators.changes import merge_from_source
from ledgersync.operators.flat_sync import sync_customers
from tests.support import (
    account,
    assert_rows,
    timestamp_at,
    make_df,
    make_posting_fields,
    table,
    write_tables,
)


@pytest.fixture
def shuffle_joins(spark, monkeypatch):
    """Record both inputs of every join in the test, excluding Bloom filter lookups."""
    join_inputs = []
    original_join = type(spark.range(0)).join

    def recording_join(left, right, on=None, how=None):
        if on != "_word":
            join_inputs.extend([left, right])
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(spark.range(0)), "join", recording_join)
    return join_inputs


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts its row reads."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    return df.rdd.map(lambda row: read_count.add(1) or row).toDF(df.schema), read_count


def test_merge_joins_only_rows_modified_in_store(spark, shuffle_joins):
    source = spark.range(1000).withColumn("city", lit("Ulm"))
    stored = source.withColumn("city", when(col("id") < 5, "Kiel").otherwise("Ulm"))
    merged = merge_from_source(stored, source, "id", ["city"])
    assert_rows(
        merged.groupBy("city").count(), "city count", [("Kiel", 5), ("Ulm", 995)]
    )
    assert max(df.count() for df in shuffle_joins) == 5


@pytest.mark.parametrize("n_words", [1, 2**19])
def test_merge_handles_duplicate_and_null_keys_at_any_bloom_filter_size(
    n_words, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", n_words)
    stored_only = [(n, "x", "y") for n in range(10, 200)]
    stored = [
        (None, "a", "b"),
        (1, "a", "b"),
        (1, "a", "b"),
        (2, "a", None),
        (3, "a", "b"),
        *stored_only,
    ]
    source = [
        (None, "a", "b"),
        (1, "a", "b"),
        (2, None, "a"),
        (3, "a", "b"),
        (4, "c", "d"),
    ]
    tables = (
        make_df("id long, street string, city string", rows).withColumn(
            "name", lit(name)
        )
        for name, rows in (("old", stored), ("new", source))
    )
    expected = [(*row, "old") for row in (stored[0], *stored_only)]
    expected += [(*row, "new") for row in (*stored[:5], source[-1])]
    assert_rows(
        merge_from_source(*tables, "id", ["street", "city"]),
        "id street city name",
        expected,
    )


def test_only_referenced_invoices_are_joined_to_postings(store, shuffle_joins):
    invoice_keys = [{"id": str(n), "owner_type": 2} for n in range(1000)]
    invoices = table(
        "invoices", *({"guid": f"i{key['id']}", **key} for key in invoice_keys)
    )
    posting = {
        "posting_id": 1,
        "ts": timestamp_at(),
        **invoice_keys[7],
        **make_posting_fields("bank"),
    }
    with store.publish() as draft:
        invoicing.write_postings(draft, invoices, table("invoice_postings", posting))
    expected = [
        (f"i{n}", *((1, "bank") if n == 7 else (None, None))) for n in range(1000)
    ]
    assert_rows(draft["invoices"], "guid posting_id post_acc", expected)
    assert max(df.count() for df in shuffle_joins) == 1


def test_accounts_and_customers_are_shuffled_once_without_key_skew(as_if_large, capsys):
    customers = table("ledger_customers", {"guid": "g", "id": "1"})
    sync_customers(table("crm_accounts", account("a", "1")), customers).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_change_counts_use_only_keys_and_row_hashes(shuffle_joins):
    schema = "id long, street string, city string"
    before = make_df(schema, [(1, "a", None), (2, "ab", "c"), (3, "a", None)])
    after = make_df(
        schema, [(1, None, "a"), (2, "a", "bc"), (3, "a", None), (4, None, None)]
    )
    counts = sync._count_table_changes("addresses", before, after, "id")
    assert_rows(counts, "n_before n_updated n_inserted n_after", [(3, 2, 1, 4)])
    assert not any("street" in df.schema.simpleString() for df in shuffle_joins)


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        ([], [], (0, 0, 0, 0)),
        (
            [(1, "a"), (2, "a"), (3, None)],
            [(2, "b"), (3, None), (4, None)],
            (3, 1, 1, 3),
        ),
        ([(None, "a")] * 2, [(None, "a")] * 3, (2, 0, 3, 3)),
        (
            [(1, "a"), (1, "b"), (2, "a"), (2, "a")],
            [(1, "a")] * 3 + [(3, "a")] * 2,
            (4, 3, 2, 5),
        ),
    ],
)
def test_changes_are_counted_in_one_pass_with_null_and_duplicate_keys(
    old, new, expected
):
    before, old_reads = with_read_counter(make_df("id long, city string", old))
    after, new_reads = with_read_counter(make_df("id long, city string", new))
    counts = sync._count_table_changes("addresses", before, after, "id")
    assert_rows(counts, "n_before n_updated n_inserted n_after", [expected])
    assert (old_reads.value, new_reads.value) == (len(old), len(new))


def test_write_postings_scans_invoices_and_postings_only_twice(store):
    numbers_by_guid = {"a": "1", "b": "1", "c": "2", "d": None}
    invoice_rows = [
        {"guid": guid, "id": number, "owner_type": 2}
        for guid, number in numbers_by_guid.items()
    ]
    posting_rows = [
        {"posting_id": n, "ts": timestamp_at(minutes=n), "id": number, "owner_type": 2}
        for n, number in [(1, "1"), (2, "1"), (2, "1"), (3, None), (4, "9"), (4, "9")]
    ]
    invoices, invoice_reads = with_read_counter(table("invoices", *invoice_rows))
    postings, posting_reads = with_read_counter(
        table("invoice_postings", *posting_rows)
    )
    with store.publish() as draft:
        invoicing.write_postings(draft, invoices, postings)
    expected = [("a", 2), ("b", 2), ("c", None), ("d", None)]
    assert_rows(draft["invoices"], "guid posting_id", expected)
    assert_rows(draft["winning_postings"], "id posting_id", [("1", 2), ("9", 4)])
    assert_rows(draft["stray_postings"], "posting_id", [(3,), (4,)])
    assert (invoice_reads.value, posting_reads.value) == (
        2 * len(invoice_rows),
        2 * len(posting_rows),
    )


@pytest.mark.parametrize("n_created", [0, 1])
def test_id_conflict_check_skips_existing_contacts(
    store, tmp_path, monkeypatch, n_created
):
    existing_rows = [
        {"id": 1, "dtype": "Debitor", "customernumber": "1"},
        {"id": 2, "fk_address": 5},
    ]
    accounts = [account("a", "1", shipping_address_city="Hof")] * n_created
    initial_source = write_tables(
        tmp_path / "1", crm_accounts=accounts, contacts=existing_rows, addresses=[]
    )
    sync.run_sync(initial_source, store, CONTACT_TARGET)
    new_rows = [{"id": 3, "dtype": "Creditor"}, {"id": None, "fk_alternatecontact": 3}]
    new_rows += [{"id": 4, "fk_address": 6}] * 2
    updated_source = write_tables(
        tmp_path / "2", contacts=existing_rows + new_rows, addresses=[]
    )
    checked_ids = set()

    def recording_sift(df, *keys):
        checked_ids.update(row.id for row in df.collect())
        return joins.sift(df, *keys)

    monkeypatch.setattr(intake, "sift", recording_sift)
    with store.publish() as draft:
        contacts = intake.load_baseline_tables(updated_source, draft, CONTACT_TARGET)[
            "contacts"
        ]
    if n_created:
        expected = [(1, 6, 3), (3, 7, None), (None, None, None), *[(4, None, None)] * 2]
    else:
        expected = [
            (1, None, None),
            (3, None, None),
            (None, None, 3),
            *[(4, 6, None)] * 2,
        ]
    assert_rows(
        contacts, "id fk_address fk_alternatecontact", [(2, 5, None), *expected]
    )
    assert_rows(draft["contacts_clashes"], "id", [(3,)] * n_created)
    assert not checked_ids & {1, 2}


def test_stored_guids_compress_to_near_binary_size(spark, store):
    with store.publish() as draft:
        draft.replace(
            parties=spark.range(50_000).select(md5(F.hex("id")).alias("guid"))
        )
    files = list(Path(store.root).glob("tables/*/*.parquet"))
    assert sum(pq.read_metadata(file).num_rows for file in files) == 50_000
    assert sum(file.stat().st_size for file in files) < 22 * 50_000
