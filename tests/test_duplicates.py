"""Test duplicate detection and merging against all-pairs comparison. Misspelt names are synthetic."""

import random
from itertools import combinations

import pytest

from ledgersync.jobs.accounts import run_account_merge
from ledgersync.operators import joins, similarity
from ledgersync.operators.duplicates import (
    cluster_duplicate_accounts,
    find_similar_articles,
)
from ledgersync.operators.links import extract_links
from ledgersync.plans.accounts import merge_duplicate_accounts
from ledgersync.presets import CUSTOMER_LINK
from ledgersync.sources.schemas import SCHEMAS
from ledgersync.sources.tables import validate_schema
from tests.support import (
    account,
    assert_rows,
    to_multiset,
    catalog,
    make_account_change,
    reference_connected_components,
    edit_distance,
    make_df,
    plain,
    table,
    write_tables,
)


def reference_trigram_jaccard(left, right):
    a, b = ({text[n : n + 3] for n in range(len(text) - 2)} for text in (left, right))
    return len(a & b) / max(len(a | b), 1)


def test_similar_pairs_have_exact_scores_and_high_recall(at_any_size, monkeypatch):
    monkeypatch.setattr(joins, "TILE", 7)
    rng = random.Random(1)

    def random_text(length):
        return "".join(rng.choices("abcdefghiäö😀", k=length))

    prefixes = [random_text(rng.randint(3, 40)) for _ in range(60)]
    hot_prefixes = [random_text(30)] * 4 * similarity.HOT_BUCKET_SIZE
    texts = [
        prefix + random_text(rng.randint(0, 7))
        for prefix in prefixes * 3 + hot_prefixes
    ]
    texts += ["", "ab", "ab", "abab", "baba", *["copied"] * 30]
    rows = [(n, rng.choice("xxxy"), text) for n, text in enumerate(texts)]
    expected = {
        plain((a, b, score))
        for (a, scope, left), (b, other_scope, right) in combinations(rows, 2)
        if scope == other_scope
        and (score := reference_trigram_jaccard(left, right)) >= 0.7
    }
    members = make_df("member long, scope string, text string", rows)
    actual = to_multiset(similarity.find_similar_pairs(members, 0.7))
    missed = expected - set(actual)
    assert set(actual) <= expected and set(actual.values()) == {1}
    assert len(missed) <= 0.01 * len(expected) and all(
        score < 1 for _, _, score in missed
    )


def test_similar_articles_require_different_id_and_same_price():
    lines = ["A;Hazel nuts;3"] * 2 + [
        "B;HAZEL-NUTS;3",
        "C;Hazel nuts;3,0",
        "D;;3",
        "E;;3",
    ]
    pairs = find_similar_articles(catalog(*lines))
    assert_rows(pairs, "line_no_a line_no_b similarity", [(1, 3, 1.0), (2, 3, 1.0)])


def test_accounts_cluster_transitively_within_edit_distance_one(at_any_size):
    rng = random.Random(2)
    companies = {
        f"a{n:03d}": (
            rng.choice("112"),
            "".join(rng.choices("aäb1", k=rng.randint(1, 9))),
        )
        for n in range(300)
    }
    duplicate_pairs = [
        (a, b)
        for a, b in combinations(companies, 2)
        if companies[a][0] == companies[b][0]
        and edit_distance(companies[a][1], companies[b][1]) <= 1
    ]
    unmatchable = {
        "x1": ("", "ab"),
        "x2": ("", "ab"),
        "x3": ("1", "?"),
        "x4": ("1", "!"),
    }
    accounts = [
        account(
            account_id,
            name="-".join(name.upper()),
            billing_address_postal_code=f" {postal_code}",
        )
        for account_id, (postal_code, name) in (companies | unmatchable).items()
    ]
    groups = [
        group
        for group in reference_connected_components(companies, duplicate_pairs)
        if len(group) > 1
    ]
    expected = [
        (member, min(group), len(group)) for group in groups for member in group
    ]
    clusters = cluster_duplicate_accounts(table("crm_accounts", *accounts))
    assert_rows(clusters, "account_id cluster_id cluster_size", expected)


@pytest.fixture
def firm_entered_three_times(tmp_path):
    partial_address = {"billing_address_postal_code": "10115"}
    full_address = {
        **partial_address,
        "billing_address_street": "Weg 1",
        "billing_address_city": "Ulm",
    }
    return write_tables(
        tmp_path / "source",
        crm_accounts=[
            account("a", "folgt", name="Meier KG", **partial_address),
            account("b", "1", name="Maier KG", type="Customer", **full_address),
            account("d", "2", name="Schulze", **partial_address),
        ],
        crm_account_changes=[
            make_account_change(1, 0, "c", "folgt", name="Mayer KG", **partial_address)
        ]
        * 2,
        ledger_customers=[{"guid": "g1", "id": "1"}, {"guid": "g2", "id": "2"}],
        ledger_vendors=[],
    )


def test_merge_consolidates_cluster_into_survivor_and_syncs_ledger(
    firm_entered_three_times, store
):
    written = run_account_merge(firm_entered_three_times, store)
    assert_rows(
        written["account_redirects"], "account_id survivor_id", zip("abc", "aaa")
    )
    merged = validate_schema(
        written["merged_accounts"], SCHEMAS["crm_accounts"], "merged"
    )
    assert_rows(
        merged, "id name type", [("a", "Mayer KG", "Customer"), ("d", "Schulze", None)]
    )
    assert_rows(
        extract_links(merged, CUSTOMER_LINK), "account_id ref", [("a", "1"), ("d", "2")]
    )
    survivor, singleton = sorted(merged.collect())
    assert survivor.description == "Kundennummer: 1     \nEarlier customer ref: folgt"
    assert (
        singleton == firm_entered_three_times["crm_accounts"].filter("id = 'd'").first()
    )
    expected = [("g1", "Mayer KG", "10115 Ulm"), ("g2", "Schulze", None)]
    assert_rows(written["ledger_customers"], "guid addr_name addr_addr2", expected)


def test_merge_report_has_one_row_per_cluster(
    spark, firm_entered_three_times, tmp_path
):
    report = merge_duplicate_accounts(spark, str(tmp_path / "source"))
    columns = "account_id n_merged street customer_ref vendor_ref"
    assert_rows(report, columns, [("a", 3, "Weg 1", "1", None)])
    assert_rows(report, "n_customers_synced n_vendors_synced", [(1, 0)])
