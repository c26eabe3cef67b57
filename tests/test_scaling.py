"""Tests for query plan properties that only matter at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    format_string,
    lit,
    md5,
    nullif,
    repeat,
    size,
    spark_partition_id,
    when,
)

from ledgersync.operators import graphs, joins
from ledgersync.operators.audit import audit_duplicate_links
from ledgersync.operators.billing import build_invoice_letters
from ledgersync.operators.flat_sync import sync_customers
from ledgersync.operators.invoice_lines import list_candidates, with_hit_numbers
from ledgersync.operators.ordered import position, scan
from ledgersync.plans import invoices, links
from ledgersync.presets import CUSTOMER_LINK
from ledgersync.session import as_table, checkpoint
from tests.support import account, table

N_ROWS = 90_000


@pytest.fixture
def hot_rows(spark, configure, as_if_large):
    """Return a DataFrame with a third of its rows on one key; lower AQE size limits to 20 KB."""
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).cast("string")
    return (
        spark.range(N_ROWS, numPartitions=16)
        .select(md5(F.hex("id")), key)
        .toDF("row", "key")
    )


def max_partition_fraction(df):
    partition_sizes = checkpoint(df).groupBy(spark_partition_id()).count()
    return partition_sizes.select(F.max("count") / F.sum("count")).first()[0]


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_splits_hot_key_unlike_plain_join(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    assert max_partition_fraction(hot_rows.join(counts_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(joins.skew_join(hot_rows, counts_df, "key")) < 0.1


def test_null_keys_are_spread_across_partitions_without_aqe(hot_rows, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = hot_rows.withColumn("key", nullif("key", lit("0")))
    joined_df = joins.null_salted_join(df, df.groupBy("key").count(), "key", "row")
    assert max_partition_fraction(joined_df) < 0.1
    assert joined_df.select(count("*"), count("count")).first() == (
        N_ROWS,
        N_ROWS * 2 / 3,
    )


def test_skewed_customer_number_is_synced_in_parallel(hot_rows):
    customers = joins.union_by_name(
        [table("ledger_customers"), hot_rows.toDF("guid", "id")]
    )
    accounts = table("crm_accounts", account("a", "0"))
    assert max_partition_fraction(sync_customers(accounts, customers)) < 0.1


def test_large_group_is_numbered_in_parallel(hot_rows):
    assert (
        max_partition_fraction(scan(hot_rows, "key", ["row"], number=position())) < 0.15
    )
    assert (
        max_partition_fraction(with_hit_numbers(hot_rows.toDF("line_no", "query")))
        < 0.1
    )


def test_large_candidate_list_is_built_in_parallel(hot_rows):
    matches = hot_rows.toDF("line_no", "query").withColumn("line", lit(""))
    assert (
        max_partition_fraction(
            list_candidates(table("line_requests", {"term": "0"}), matches)
        )
        < 0.2
    )


def test_chains_that_terminate_early_do_not_cause_skew(
    spark, as_if_large, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    max_fractions = []

    def as_table_spy(df):
        max_fractions.append(max_partition_fraction(df))
        return as_table(df)

    monkeypatch.setattr(graphs, "as_table", as_table_spy)
    next_node = when(col("id") % 2 == 0, col("id") + 1)
    graphs.resolve_chains(
        spark.range(N_ROWS).select("id", next_node).toDF("node", "next")
    )
    assert max_fractions and max(max_fractions) < 0.2


def test_millions_of_duplicate_links_or_lines_aggregate_into_one_untruncated_row(spark):
    n_items = 2_000_001
    links = spark.range(n_items).select(format_string("%07d", "id"), lit("N"), lit("?"))
    report = audit_duplicate_links(
        links.toDF("account_id", "account_name", "ref"), CUSTOMER_LINK
    )
    ids = ", ".join(f"{n:07d}" for n in range(n_items))
    [finding] = report.collect()
    assert finding.message.endswith(f"?: {', '.join('N' * n_items)} ({ids})")

    line_columns = {"invoice_guid": lit("i"), "quantity": lit(1), "price": lit("0,01")}
    entries = spark.range(n_items).toDF("entry_id").withColumns(line_columns)
    letters = build_invoice_letters(
        table("invoices", {"guid": "i", "owner_type": 2, "owner_guid": "g"}),
        joins.union_by_name([table("invoice_entries"), entries]),
        table("ledger_customers", {"guid": "g"}),
    )
    assert letters.select(size("lines"), col("total") * 100).collect() == [
        (n_items, n_items)
    ]


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(1500, 1500), (30_000, 1), (1, 30_000)]
)
def test_tiled_join_parallelizes_a_single_join_key(spark, n_left, n_right):
    same_key = floor(col("id") / 10**6)
    left, right = (spark.range(n).select(same_key, "id") for n in (n_left, n_right))
    pairs = joins.tiled_join(left.toDF("key", "a"), right.toDF("key", "b"), "key")
    assert pairs.count() == n_left * n_right
    assert max_partition_fraction(pairs) < 0.3


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHash"), (10**3, "SortMerge")]
)
def test_only_tables_below_size_threshold_are_broadcast(
    spark, limit, strategy, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    wide_df = spark.range(1).withColumn("notes", repeat(lit("x"), 10_000))
    assert strategy in get_explain_output(
        spark.range(9).join(joins.materialize_with_join_hint(wide_df), "id"), capsys
    )


def test_column_pruning_and_predicate_pushdown(spark, samples, capsys):
    sample_dir = str(samples / "sf0.001")
    assert "billing_address" not in get_explain_output(
        links.extract_links(spark, sample_dir), capsys
    )
    assert "EqualTo(owner_type,2)" in get_explain_output(
        invoices.top_articles_by_month(spark, sample_dir), capsys
    )
