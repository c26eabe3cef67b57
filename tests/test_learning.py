"""Tests for the suggestion models, evaluated on held-out data."""

import pytest
from pyspark.sql.functions import avg, col, concat, expr, lit, mode, translate

from ledgersync import session
from ledgersync.learning import text_labels
from ledgersync.learning.link_suggestions import suggest_links
from ledgersync.learning.picks import predict_article_selections
from ledgersync.learning.slips import score_line_anomalies
from ledgersync.operators import joins
from ledgersync.plans import suggestions
from tests.support import (
    account,
    assert_rows,
    timestamp_at,
    to_multiset,
    catalog,
    make_posting_fields,
    table,
)

EARLIER = timestamp_at(days=10)
LATER = timestamp_at(days=300)


def share(df, condition):
    return df.select(avg(expr(condition).cast("int"))).first()[0]


@pytest.fixture
def labelled(spark, samples):
    return lambda query: query(spark, str(samples / "sf0.1")).filter(
        "label IS NOT NULL"
    )


def test_link_suggestions_recover_most_held_out_links(labelled):
    held_out = labelled(suggestions.suggest_customer_links).filter("held_out")
    assert share(held_out, "suggested_guid <=> label") >= 0.9


def test_account_type_model_beats_majority_class_baseline(labelled):
    held_out = labelled(suggestions.predict_account_type).filter("held_out")
    baseline_error = share(held_out, "label != 'customer'")
    assert share(held_out, "label != predicted_type") <= 0.4 * baseline_error


def test_income_account_model_beats_majority_class_on_seen_and_unseen_descriptions(
    labelled,
):
    predicted = labelled(suggestions.predict_income_account)
    predicted = predicted.withColumn(
        "commonest", predicted.select(mode("label")).scalar()
    ).checkpoint()
    for subset in (predicted.filter("seen"), predicted.filter("NOT seen")):
        assert share(subset, "label != predicted_account") <= 0.3 * share(
            subset, "label != commonest"
        )


def test_article_selection_model_beats_first_match_baseline(labelled):
    predicted = labelled(suggestions.predict_article_pick).checkpoint()
    assert share(predicted, "predicted_pick BETWEEN 1 AND n_matches") == 1
    assert (
        share(predicted, "label = predicted_pick")
        >= share(predicted, "label = 1") + 0.15
    )


def test_link_suggestions_use_names_and_addresses_but_not_customer_numbers():
    street = {"billing_address_street": "Hofstraße 1"}
    accounts = [
        account("a0", "2", name="Müller GmbH", **street),
        account("b5", "1", name=None),
    ]
    customers = [
        {"guid": "g1", "id": "1", "name": "MUELLER GmbH", "addr_addr1": "Hofstr. 1"},
        {"guid": "g2", "id": "2", "name": "Schulze AG"},
        {"guid": "g3"},
    ]
    ledger = table("ledger_customers", *customers)
    suggested = suggest_links(table("crm_accounts", *accounts), ledger)
    expected = [("a0", "g2", True, "g1"), ("b5", "g1", False, None)]
    assert_rows(suggested, "account_id label held_out suggested_guid", expected)


@pytest.mark.parametrize("n_neighbours", [1, 40])
def test_link_suggestions_distinguish_similar_names_at_same_address(n_neighbours):
    names = [
        "Meier Bau GmbH & Co",
        *(f"Meier Handel{n} KG" for n in range(n_neighbours)),
    ]
    customers = [
        {"guid": f"g{n}", "name": name, "addr_addr1": "Hofweg 1"}
        for n, name in enumerate(names)
    ]
    account_names = {
        "a": "Meier Bau GmbH",
        "b": "Meier BauGmbh&C",
        "c": "Meier Handl0 KG",
    }
    accounts = [
        account(n, name=account_names[n], billing_address_street="Hofweg 1")
        for n in account_names
    ]
    ledger = table("ledger_customers", *customers)
    suggested = suggest_links(table("crm_accounts", *accounts), ledger)
    assert_rows(
        suggested, "account_id suggested_guid", [("a", "g0"), ("b", "g0"), ("c", "g1")]
    )


def test_link_is_found_when_only_blocking_key_is_high_frequency_city():
    # The company names and addresses are synthetic.
    companies = [
        ("Schneider Holzbau", "Lindenweg 12"),
        ("Bergmann Elektro", "Ahornallee 7"),
    ]
    companies += [(f"Laden{n} Elektro", f"Markt {n}") for n in range(300)]
    customers = [
        {
            "guid": f"g{n}",
            "name": name,
            "addr_addr1": street,
            "addr_addr2": "12345 Neustadt",
        }
        for n, (name, street) in enumerate(companies)
    ]
    customers.append(
        {"guid": "namesake", "name": "Pergman Reisen", "addr_addr1": "Kai 9"}
    )
    city_fields = {
        "billing_address_postal_code": "12345",
        "billing_address_city": "Neustadt",
    }
    accounts = [
        account(
            "a",
            name="Shcneidre Holzbua",
            billing_address_street="Lindenweg 21",
            **city_fields,
        ),
        account(
            "b",
            name="Pergman Elektro",
            billing_address_street="Ahornalee 7",
            **city_fields,
        ),
    ]
    ledger = table("ledger_customers", *customers)
    suggested = suggest_links(table("crm_accounts", *accounts), ledger)
    assert_rows(suggested, "account_id suggested_guid", [("a", "g0"), ("b", "g1")])


def test_long_names_are_compared_without_truncation():
    name = "Meier " + "und Söhne " * 100
    customers = [
        {"guid": "g1", "name": name + "x" * 60},
        {"guid": "g2", "name": "Meier AG"},
    ]
    accounts = table("crm_accounts", account("a", name=name))
    suggested = suggest_links(accounts, table("ledger_customers", *customers)).first()
    assert suggested.suggested_guid == "g1" and suggested.score > 0.45


def make_typed_accounts():
    rows = [account(f"c{n}f", type=" Customer", description="orders") for n in range(9)]
    rows += [
        account(f"p{n}f", type="Partner", description="delivers") for n in range(6)
    ]
    rows += [
        account(f"h{n}0", type="Investor", description="delivers") for n in range(20)
    ]
    return table("crm_accounts", *rows, account("x9", type=" ", name=None))


def test_held_out_labels_are_excluded_from_training():
    predicted = text_labels.predict_account_types(make_typed_accounts())
    expected = {"customer": "customer", "partner": "partner"}
    expected |= {"investor": "partner", None: "customer"}
    assert set(to_multiset(predicted, "label", "predicted_type")) == set(
        expected.items()
    )
    assert share(predicted, "confidence BETWEEN 0 AND 1") == 1


@pytest.mark.parametrize(("n_labels", "n_words"), [(1200, 1200), (30, 25_000)])
def test_classifier_learns_rare_labels_and_rare_predictive_words(
    at_any_size, n_labels, n_words
):
    def make_entry(n, entry_ts, prefix):
        word = "".join(chr(ord("a") + int(digit)) for digit in str(n))
        fields = {
            "description": f"{prefix} x{word}",
            "income_account": f"Sales {n % n_labels}",
        }
        return {
            "entry_id": n + n_words * (entry_ts == LATER),
            "entry_ts": entry_ts,
            **fields,
        }

    entries = [
        make_entry(n, EARLIER, ("box of", "fresh")[n % 7 > 3]) for n in range(n_words)
    ]
    entries += [make_entry(n, LATER, "fresh box") for n in range(n_words)]
    predicted = text_labels.predict_income_accounts(table("invoice_entries", *entries))
    assert share(predicted, "NOT seen AND label = predicted_account") == 1


def test_task_size_stays_bounded_with_large_vocabulary_and_corpus(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 4000)
    unique_word = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    columns = {"text": concat(lit("firm x"), unique_word), "label": col("id") % 2}
    texts = spark.range(20_000).withColumns(columns)
    predicted = text_labels.classify_texts(texts, texts, "id")
    predicted.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [word" in plan
    # Each text yields four scoring rows: two for the shared word, one for its unique word, one fallback.
    assert ", 20), REPARTITION_BY_NUM" in plan
    assert share(predicted, "label = predicted") == 1


def test_predictions_are_null_without_training_data():
    predicted = text_labels.predict_account_types(
        make_typed_accounts().filter("id LIKE 'x%'")
    )
    assert_rows(predicted, "predicted_type confidence", [(None, None)])


def test_future_entries_do_not_leak_into_income_account_predictions():
    entry_values = [(EARLIER, None, "Fees")] * 2 + [(EARLIER, "Tea", None)]
    entry_values += [(LATER, "Tea", "Food")] * 2
    entries = [
        {
            "entry_id": n,
            "entry_ts": entry_ts,
            "description": description,
            "income_account": income_account,
        }
        for n, (entry_ts, description, income_account) in enumerate(
            [*entry_values, (LATER, "", None)]
        )
    ]
    predicted = text_labels.predict_income_accounts(table("invoice_entries", *entries))
    expected = [("Food", False, "Fees"), ("Food", False, "Fees"), (None, True, "Fees")]
    assert_rows(predicted, "label seen predicted_account", expected)


def test_future_selections_do_not_leak_into_article_predictions():
    selections = [
        (EARLIER, "tea", 2),
        (EARLIER, "tea", 9),
        (LATER, "TEA ", 3),
        (LATER, "tea", 3),
    ]
    selections += [(LATER, None, 9), (LATER, "mint", 1)]
    requests = [
        {"request_id": n, "ts": ts, "term": term, "pick": pick}
        for n, (ts, term, pick) in enumerate(selections)
    ]
    sale = {"entry_id": 1, "entry_ts": EARLIER, "description": "D - Jam"}
    articles = catalog("A;Black tea", "B;Green tea", "C;Mint tea", "D;Jam")
    entries = table("invoice_entries", sale)
    predicted = predict_article_selections(
        table("line_requests", *requests), articles, entries
    )
    assert_rows(
        predicted,
        "n_matches label predicted_pick",
        [(3, 3, 2), (3, 3, 2), (4, None, 4)],
    )


def test_flags_only_injected_anomalies_and_skips_billed_invoices():
    baseline = {
        "description": "Tea",
        "price": "3,50",
        "quantity": 2,
        "income_account": "Food",
    }
    cases = [
        ({"price": "350"}, "price"),
        ({"price": "-3,50"}, "price"),
        ({"price": "drei"}, "price"),
        ({"quantity": 2000}, "quantity"),
        ({"quantity": -2}, "quantity"),
        ({"description": "Deposit", "quantity": -2}, ""),
        ({"quantity": None, "income_account": "Tools"}, "quantity,account"),
        ({"price": "3,15", "quantity": 5}, ""),
        ({"description": None}, ""),
        ({"description": "Sold once", "price": "900"}, ""),
    ]
    lines = [
        {**baseline, **overrides, "invoice_guid": "open"} for overrides, _ in cases
    ]
    lines += [{**baseline, "invoice_guid": "billed"}] * 300
    entries = table(
        "invoice_entries", *({"entry_id": n, **line} for n, line in enumerate(lines))
    )
    invoices = table(
        "invoices", {"guid": "open"}, {"guid": "billed", **make_posting_fields("bank")}
    )
    expected = [(n, flagged_fields) for n, (_, flagged_fields) in enumerate(cases)]
    assert_rows(score_line_anomalies(entries, invoices), "entry_id suspects", expected)


def test_anomaly_rate_is_low_on_sample_data(spark, samples):
    scored = suggestions.unusual_invoice_lines(spark, str(samples / "sf0.01"))
    assert (
        share(scored, "score BETWEEN 0 AND 1 AND (suspects != '') = (score >= 0.5)")
        == 1
    )
    assert 0.01 < share(scored, "score >= 0.5") < 0.2
