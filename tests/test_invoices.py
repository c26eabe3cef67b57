"""Tests for invoice posting and reporting."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal

from ledgersync.operators import postings
from ledgersync.operators.account_tree import roll_up_income
from ledgersync.operators.billing import find_invoice_number_gaps
from ledgersync.operators.sales import compute_price_quantiles
from tests.support import (
    assert_rows,
    timestamp_at,
    index_by_key,
    make_df,
    make_posting_fields,
    table,
)


def test_latest_posting_posts_or_reopens_all_matching_invoices():
    keys_by_guid = {
        "a": ("1", 2),
        "b": ("1", 2),
        "c": ("1", 4),
        "d": ("2", 2),
        "e": ("3", None),
    }
    invoices = [
        {"guid": guid, "id": number, "owner_type": owner_type, "post_acc": "old"}
        for guid, (number, owner_type) in keys_by_guid.items()
    ]
    posting_rows = [
        {
            "posting_id": 9,
            "ts": timestamp_at(days=1),
            "id": "1",
            "owner_type": 2,
            **make_posting_fields("late"),
        },
        {
            "posting_id": 2,
            "ts": timestamp_at(days=2),
            "id": "1",
            "owner_type": 2,
            **make_posting_fields("new"),
        },
        {
            "posting_id": 1,
            "ts": timestamp_at(days=2),
            "id": "1",
            "owner_type": 2,
            **make_posting_fields("tied"),
        },
        {"posting_id": 3, "ts": timestamp_at(), "id": "2", "owner_type": 2},
        {
            "posting_id": 4,
            "ts": timestamp_at(),
            "id": "3",
            **make_posting_fields("keyless"),
        },
    ]
    postings_df = table("invoice_postings", *posting_rows)
    posted = postings.post_invoices(table("invoices", *invoices), postings_df)
    expected = [("a", "new", "billed"), ("b", "new", "billed"), ("c", "old", "partial")]
    expected += [("d", None, "open"), ("e", "old", "partial")]
    assert_rows(
        postings.with_billed_state(posted), "guid post_acc billed_state", expected
    )


def test_posting_report_keeps_all_invoices_with_one_row_per_distinct_owner_name():
    report = postings.build_posting_report(
        table(
            "invoices", *({"guid": g, "owner_guid": g, "post_lot": g} for g in "xyz")
        ),
        table(
            "ledger_customers", {"guid": "x", "name": "X"}, {"guid": "y", "name": "Y"}
        ),
        table("ledger_vendors", {"guid": "x", "name": "X"}, {"guid": "y", "name": "y"}),
        table("ledger_accounts", {"guid": "x", "name": "Bank"}),
    )
    expected = [
        ("x", "X", "Bank"),
        ("y", "Y", None),
        ("y", "y", None),
        ("z", None, None),
    ]
    assert_rows(report, "invoice_guid name lot", expected)


def test_request_after_posting_window_excludes_start_and_includes_end():
    delays = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(7),
        timedelta(7, microseconds=1),
    ]
    requests = make_df(
        "request_id long, ts timestamp_ntz, invoice_guid string, id string, owner_type int",
        [(n, timestamp_at() + delay, "g", "1", 2) for n, delay in enumerate(delays)],
    )
    postings_df = table(
        "invoice_postings",
        {"posting_id": 1, "ts": timestamp_at(), "id": "1", "owner_type": 2},
    )
    alerts = postings.find_requests_after_postings(
        requests, postings_df, timedelta(days=7)
    )
    assert_rows(alerts, "request_id seconds_after", [(1, 0), (2, 604_800)])


def test_invoice_number_gaps_yield_one_row_each_regardless_of_length(at_any_size):
    numbers = ["1", "001", "2", "5", "9" * 18, "9" * 19, "3x"]
    invoices = make_df(
        "id string, owner_type int", [*((n, 2) for n in numbers), ("3", 4)]
    )
    expected = [(2, 3, 4), (2, 6, 10**18 - 2)]
    assert_rows(
        find_invoice_number_gaps(invoices),
        "owner_type first_missing last_missing",
        expected,
    )


def test_income_rolls_up_from_smallest_guid_with_matching_path():
    accounts = [
        ("top", "Income", None),
        ("a", "Food", "top"),
        ("b", "Food", "top"),
        ("x", "X", "x"),
    ]
    entries = [("Income:Food", 2, "1,50"), ("Income:Food", 1, "?")]
    entries += [("Income", -1, "1"), ("X", 1, "1")]
    rollup = roll_up_income(
        make_df("income_account string, quantity long, price string", entries),
        make_df("guid string, name string, parent_guid string", accounts),
    )
    expected = [("top", 1, -1, 3, 2), ("a", 2, 3, 2, 3), ("b", 0, 0, 0, 0)]
    assert_rows(
        rollup, "guid own_entries own_amount total_entries total_amount", expected
    )


def test_price_quantiles_are_observed_prices_within_one_percent_rank_error():
    rng = random.Random(4)
    prices = {
        f"sold {n} times": sorted(
            Decimal(rng.randrange(-(10**9), 10**11)) / 100 for _ in range(n)
        )
        for n in (1, 2, 3, 10, 101, 20_000)
    }
    entries = [
        (description, str(price))
        for description, sorted_prices in prices.items()
        for price in sorted_prices
    ]
    entries += [(None, "1"), ("never priced", "auf Anfrage"), ("sold 1 times", None)]
    shuffled = make_df(
        "description string, price string", rng.sample(entries, len(entries))
    )
    estimates = index_by_key(compute_price_quantiles(shuffled), "description")
    assert estimates.keys() == prices.keys()
    for description, sorted_prices in prices.items():
        row, n = estimates[description], len(sorted_prices)
        assert row.n_priced == n and row.p10 <= row.p50 <= row.p90
        for quantile, price in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = range(
                bisect_left(sorted_prices, price) + 1,
                bisect_right(sorted_prices, price) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)
