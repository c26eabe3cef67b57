"""Check that searches shuffle only the rows they need. Long texts are random, synthetic payloads."""

import random
from pathlib import Path

import pytest

from ledgersync.jobs.invoicing import get_fill_outcomes, run_line_fill
from ledgersync.operators import invoice_lines, joins, search
from ledgersync.session import checkpoint
from tests.support import assert_rows, to_multiset, catalog, make_df, table

PAYLOAD_BYTES = 4000


def make_incompressible_text(seed):
    """Return random text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(PAYLOAD_BYTES // 2).hex()


def make_requests(*searches):
    """Build one line request per ``(term, pick)`` pair, with IDs starting at 0."""
    rows = (
        {"request_id": n, "term": s[0], "pick": s[1]} for n, s in enumerate(searches)
    )
    return table("line_requests", *rows)


@pytest.fixture
def texts_shuffled(spark, configure):
    """Return a function that measures the test's shuffle output in units of ``PAYLOAD_BYTES``."""
    configure("spark.sql.autoBroadcastJoinThreshold", "0")
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    return (
        lambda: sum(
            file.stat().st_size for file in list_shuffle_files() - existing_files
        )
        / PAYLOAD_BYTES
    )


@pytest.mark.parametrize("long_list", [0, 100])
def test_list_candidates_shuffles_only_listed_lines_once(
    long_list, texts_shuffled, monkeypatch
):
    monkeypatch.setattr(invoice_lines, "_LONG_LIST", long_list)
    match_rows = [
        (query, n, make_incompressible_text(f"{query}{n}"))
        for query in ("nuts", "tea")
        for n in range(100)
    ]
    matches = make_df("query string, line_no long, line string", match_rows)
    candidates = invoice_lines.list_candidates(
        make_requests(("nuts", None), ("tea", 2)), matches
    )
    assert to_multiset(checkpoint(candidates), "term", "position") == {
        ("nuts", n): 1 for n in range(1, 101)
    }
    assert texts_shuffled() < 120


@pytest.mark.parametrize("long_list", [0, 2, 100])
def test_list_candidates_preserves_blank_terms_spelling_variants_and_duplicate_lines(
    long_list, monkeypatch
):
    monkeypatch.setattr(invoice_lines, "_LONG_LIST", long_list)
    line_nos_by_query = {
        "": [9, 2, 5, 5],
        "nuts": [5, 2, 5],
        "oil": [9],
        "tea": [2, 9],
        None: [2, 5],
    }
    match_rows = [
        (query, n, None)
        for query, line_nos in line_nos_by_query.items()
        for n in line_nos
    ]
    matches = make_df("query string, line_no long, line string", match_rows)
    pending = [(None, None), ("", 5), ("nuts", 0), (" NUTS", 4)]
    resolved = [("", 4), ("Nuts", 1), ("oil", 7), ("tea", 2), ("salt", None)]
    expected = [("", position, n, 4, 2) for position, n in enumerate([2, 5, 5, 9], 1)]
    for term in ("nuts", " NUTS"):
        expected += [
            (term, position, n, 3, 1) for position, n in enumerate([2, 5, 5], 1)
        ]
    candidates = invoice_lines.list_candidates(
        make_requests(*pending, *resolved), matches
    )
    assert_rows(candidates, "term position line_no n_matches n_waiting", expected)


def test_list_candidates_handles_empty_input():
    matches = make_df("query string, line_no long, line string", [])
    assert invoice_lines.list_candidates(make_requests(), matches).isEmpty()


def test_queries_above_broadcast_threshold_join_only_on_their_rarest_ngram(monkeypatch):
    articles = catalog(*(f"A{n:03d};Green tea" for n in range(40)))
    terms = [None, "a007 green", "a007 tea", "a007", "green a008", "green salt"]
    requests = make_requests(*((term, None) for term in terms))
    join_args = []
    monkeypatch.setattr(search, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "TILE", 2)
    monkeypatch.setattr(
        search,
        "tiled_join",
        lambda *args: join_args.extend(args) or joins.tiled_join(*args),
    )
    expected = [("", n) for n in range(1, 41)] + [(term, 8) for term in terms[1:4]]
    assert_rows(search.find_matches(requests, articles), "query line_no", expected)
    assert [side.count() for side in join_args[:2]] == [40 + 2, 5]


def test_line_fill_shuffles_each_request_only_once(store, texts_shuffled):
    rows = [
        {
            "request_id": n,
            "invoice_guid": make_incompressible_text(n),
            "term": "tea",
            "pick": n % 3,
        }
        for n in range(99)
    ]
    requests = table("line_requests", *rows, rows[1], *[{"term": "salt"}] * 2)
    written = run_line_fill(catalog("A1;Green tea", "A2;Black tea"), requests, store)
    assert texts_shuffled() < 150
    outcomes = [
        ("not_selected", None),
        ("filled", "A1 - Green tea"),
        ("filled", "A2 - Black tea"),
    ]
    expected = [(None, "no_match", None), *((n, *outcomes[n % 3]) for n in range(99))]
    assert_rows(get_fill_outcomes(written), "request_id status description", expected)


def make_article_matches(rows):
    """Build a matches DataFrame from ``(query, line_no, description)`` tuples."""
    schema = "query string, line_no long, description string, article_id string, price string"
    return make_df(schema, rows)


def test_select_articles_shuffles_only_selectable_articles(texts_shuffled):
    matches = make_article_matches(
        [("tea", n, make_incompressible_text(n)) for n in range(1, 101)]
    )
    selected = invoice_lines.select_articles(
        make_requests(("tea", 1), ("tea", 70)), matches
    )
    assert_rows(
        selected,
        "position description",
        [(1, make_incompressible_text(1)), (70, make_incompressible_text(70))],
    )
    assert texts_shuffled() < 20


@pytest.mark.parametrize("n_words", [1, 2**19])
def test_select_articles_handles_edge_case_picks_and_duplicates_at_any_bloom_filter_size(
    n_words, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", n_words)
    match_rows = [
        ("", 9, "c"),
        ("", 5, None),
        ("", 5, None),
        ("", 2, "a"),
        ("oil", 9, "other"),
    ]
    cases = {
        (None, None): (4, None, None, None, "not_selected"),
        (" ", -1): (4, None, None, None, "not_selected"),
        ("", 1): (4, 1, 2, "a", "selected"),
        ("", 3): (4, 3, 5, None, "selected"),
        ("", 4): (4, 4, 9, "c", "selected"),
        (None, 4): (4, 4, 9, "c", "selected"),
        (None, 2**31 - 1): (4, None, None, None, "not_selected"),
        ("oil", 0): (1, 1, 9, "other", "selected"),
        ("OIL", 7): (1, 1, 9, "other", "selected"),
        ("salt", None): (0, None, None, None, "no_match"),
        ("salt", 2): (0, None, None, None, "no_match"),
    }
    duplicated_requests = joins.union_by_name([make_requests(*cases)] * 2)
    selected = invoice_lines.select_articles(
        duplicated_requests, make_article_matches(match_rows)
    )
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())] * 2
    assert_rows(
        selected, "request_id n_matches position line_no description status", expected
    )


def test_select_articles_handles_empty_input():
    assert invoice_lines.select_articles(
        make_requests(), make_article_matches([])
    ).isEmpty()
