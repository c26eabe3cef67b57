"""Tests for building invoice lines from line requests."""

import pytest

from ledgersync.operators import invoice_lines
from ledgersync.presets import LineRules
from ledgersync.session import checkpoint
from tests.support import assert_rows, timestamp_at, catalog, make_df, table

ARTICLES = [
    "A1;Hazel nuts;3,50;bag;500 g",
    "A2;Brazil NUTS;4,20;bag",
    "A3;Öl (1+1);9,90",
    "A4;Sample",
]
REQUEST_CASES = [
    ({"term": "hazel  nuts", "pick": 9, "quantity": "007"}, "filled", "A1"),
    ({"term": "nuts hazel"}, "no_match", None),
    ({"term": "preis"}, "no_match", None),
    ({"term": "nuts"}, "not_selected", None),
    ({"term": "nuts", "pick": 3}, "not_selected", None),
    ({"term": "nuts", "pick": 0}, "not_selected", None),
    ({"term": "nuts 4,20", "autocomplete": True}, "filled", "A2"),
    ({"term": "öl (1+1)", "dry_run": True, "quantity": "02"}, "dry_run", "A3"),
    ({"pick": 4, "autocomplete": True}, "filled", "A4"),
    ({"term": "nothing", "quantity": "1.5"}, "bad_quantity", None),
]


@pytest.fixture(scope="module")
def resolved():
    rows = (
        {"request_id": n, "ts": timestamp_at(days=2), **case[0]}
        for n, case in enumerate(REQUEST_CASES)
    )
    requests = table("line_requests", *rows)
    return checkpoint(invoice_lines.resolve_requests(requests, catalog(*ARTICLES)))


def test_quantity_must_be_ascii_digits_or_null():
    valid = {None: 1, "0": 0, "007": 7, "0" * 30 + "7": 7, str(2**63 - 1): 2**63 - 1}
    expected = [(raw, parsed, None) for raw, parsed in valid.items()]
    expected += [
        (raw, None, "not_digits") for raw in ("", "-1", "+1", "1.5", " 3", "3\n", "٣")
    ]
    expected += [(str(2**63), None, "too_large")]
    validated = invoice_lines.validate_line_requests(
        make_df("quantity string", expected)
    )
    assert_rows(validated, "typed quantity error", expected)


def test_each_request_resolves_to_article_or_failure_status(resolved):
    expected = [
        (n, status, article) for n, (_, status, article) in enumerate(REQUEST_CASES)
    ]
    assert_rows(resolved, "request_id status article_id", expected)


def test_resolve_requests_supports_regex_terms():
    terms = ["^a[23] bag$", "nuts;[34]", "[nuts"]
    requests = [
        {"request_id": n, "term": term, "pick": 1} for n, term in enumerate(terms)
    ]
    resolved = invoice_lines.resolve_requests(
        table("line_requests", *requests), catalog(*ARTICLES), regex=True
    )
    assert_rows(resolved, "n_matches article_id", [(1, "A2"), (2, "A1"), (0, None)])


def test_lines_use_configured_action_and_account_unless_autocompleted(resolved):
    expected = [
        ("A1 - Hazel nuts", "Material", "Sales", 7, "3,50"),
        ("A2 - Brazil NUTS", None, None, 1, None),
        ("A4 - Sample", None, None, 1, None),
    ]
    lines = invoice_lines.build_invoice_lines(resolved, LineRules("Material", "Sales"))
    assert_rows(lines, "description action income_account quantity price", expected)


def test_dry_run_preview_shows_raw_quantity(resolved):
    previews = invoice_lines.preview_invoice_lines(resolved)
    assert_rows(previews, "message", [("would fill in: A3, Öl (1+1), 02, 9,90",)])


def test_autocomplete_uses_latest_strictly_earlier_entry_including_nulls(resolved):
    entries = [(9, 0, "4,00"), (1, 1, "4,10"), (2, 1, None), (3, 2, "4,30")]
    history = [
        {
            "entry_id": n,
            "entry_ts": timestamp_at(days=day),
            "description": "A2 - Brazil NUTS",
            "price": price,
        }
        for n, day, price in entries
    ]
    lines = invoice_lines.autocomplete_invoice_lines(
        resolved, table("invoice_entries", *history)
    )
    expected = [("A2 - Brazil NUTS", 2, None), ("A4 - Sample", None, None)]
    assert_rows(lines, "description source_entry_id price", expected)
