"""Tests for comparing all accounts and customers in a city without materializing the pairs."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgersync.functions import edits
from ledgersync.learning import link_suggestions
from ledgersync.operators import joins
from ledgersync.session import checkpoint
from tests.support import account, assert_rows, edit_distance, table


def run_link_suggestions(crm_rows, ledger_rows):
    """Suggest links for ``(name, street, city)`` rows; rows with the same index are linked."""
    accounts = [
        account(
            f"a{n}",
            n,
            name=name,
            billing_address_street=street,
            billing_address_city=city,
        )
        for n, (name, street, city) in enumerate(crm_rows)
    ]
    customers = [
        {"guid": f"g{n}", "id": str(n), "name": name, "addr_name": name}
        | {"addr_addr1": street, "addr_addr2": city}
        for n, (name, street, city) in enumerate(ledger_rows)
    ]
    tables = table("crm_accounts", *accounts), table("ledger_customers", *customers)
    return link_suggestions.suggest_links(*tables)


def test_candidate_pairs_within_a_city_are_not_materialized(monkeypatch):
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(checkpointed_df := checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(link_suggestions, "checkpoint", checkpoint_spy)
    # Company names and addresses are synthetic.
    crm_rows = [(f"Ladn{n} KG", f"Marktplaz {n}", "Neustadt") for n in range(300)]
    ledger_rows = [(f"Laden{n} KG", f"Marktplatz {n}", "Neustadt") for n in range(300)]
    assert run_link_suggestions(crm_rows, ledger_rows).count() == 300
    assert max(df.count() for df in checkpoints) <= 300


def test_scores_match_brute_force_pairwise_comparison(monkeypatch):
    monkeypatch.setattr(joins, "PACKED_TILE", 8)
    rng = random.Random(0)

    def random_word(n_letters):
        return "".join(rng.choices("bcd", k=n_letters))

    # Names are synthetic strings of random letters.
    ledger_rows = [
        (f"{random_word(3)} {n}", random_word(rng.randint(0, 3)), random_word(1))
        for n in range(60)
    ]
    crm_rows = [
        (name + "x", street, rng.choice([city, "", "b"]))
        for name, street, city in ledger_rows
    ]
    fields = [
        [(name.split()[0], name.replace(" ", ""), *address) for name, *address in side]
        for side in (crm_rows, ledger_rows)
    ]
    candidates = []
    pair_counts = Counter()
    match_counts = Counter()
    for (a, account_fields), (g, customer_fields) in product(*map(enumerate, fields)):
        field_scores = [
            1 - edit_distance(x, y) / max(len(x), len(y)) if x or y else 0
            for x, y in zip(account_fields, customer_fields)
        ]
        if 1 in field_scores:
            pattern = tuple(int(score * 4) for score in field_scores)
            candidates.append((a, g, pattern, sum(field_scores) / 4))
            pair_counts[pattern] += a % 10 > 2
            match_counts[pattern] += a % 10 > 2 and a == g
    best = {}
    for a, g, pattern, similarity in candidates:
        scored = (
            (match_counts[pattern] + 2 * similarity) / (pair_counts[pattern] + 2),
            f"g{g}",
        )
        best[a] = max(best.get(a, scored), scored)
    expected = [
        (f"a{a}", *(scored if scored[0] >= 0.1 else [None] * 2))
        for a, scored in best.items()
    ]
    assert_rows(
        run_link_suggestions(crm_rows, ledger_rows),
        "account_id score suggested_guid",
        expected,
    )


@pytest.mark.parametrize("most_masks", [2**22, 40])
def test_edit_distances_are_exact_across_string_lengths(most_masks, monkeypatch):
    monkeypatch.setattr(edits, "_MOST_MASKS", most_masks)
    rng = random.Random(1)
    lengths = [0, 1, 2, 7, 31, 32, 33, 63, 64, 65, 260]
    left, right = (
        ["".join(rng.choices(alphabet, k=n)) for n in lengths]
        for alphabet in ("aä見𝔘", "aäb見")
    )
    i, j = np.indices((len(left), len(right))).reshape(2, -1)
    actual = edits.compute_edit_distances(pa.array(left), pa.array(right), i, j)
    assert list(actual) == [edit_distance(*pair) for pair in product(left, right)]
