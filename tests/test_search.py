"""Check catalog search against brute-force matching of terms and lines, using synthetic data."""

import random
import re

import pytest

from ledgersync.operators import search
from ledgersync.operators.search import search_articles
from ledgersync.operators.spelling import edit_distance_join
from tests.support import assert_rows, to_multiset, catalog, edit_distance, make_df


def generate_random_texts(rng, n_texts, max_length, alphabet):
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(n_texts)
    ]


def make_search_term(rng, line):
    offsets = sorted(rng.choices(range(len(line) + 1), k=4))
    return f"{line[offsets[0] : offsets[1]]} {line[offsets[2] : offsets[3]]}".swapcase()


def brute_force_search(regexes, lines):
    return [
        (term, line_no)
        for term, regex in regexes.items()
        for line_no, line in enumerate(lines, 1)
        if line.strip(" ") and re.search(regex, line, re.I | re.S)
    ]


def run_search(terms, lines, regex=False):
    return search_articles(make_df("term string", zip(terms)), catalog(*lines), regex)


@pytest.mark.parametrize("broadcast_bytes", [search.BROADCAST_BYTES, 5000])
def test_literal_search_finds_all_matches(at_any_size, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(search, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    alphabet = "aaabbÖöo😀.*\\\t; "
    lines = [*generate_random_texts(rng, 200, 60, alphabet), "ab" * 4000 + " o😀o😀"]
    terms = {"", "  ", "bab  O😀O😀", *generate_random_texts(rng, 150, 6, alphabet)}
    terms |= {make_search_term(rng, line) for line in lines[:150]}
    regexes = {
        term: ".*".join(map(re.escape, re.findall("[^ ]+", term))) for term in terms
    }
    assert_rows(
        run_search([None, *terms], lines),
        "term line_no",
        brute_force_search(regexes, lines),
    )


def test_no_terms_or_empty_catalog_returns_no_matches():
    assert run_search([], ["A1;Nuts"]).isEmpty()
    assert run_search(["nuts", ""], []).isEmpty()


def test_regex_search_finds_all_matches():
    # Map basic regular expression (BRE) fragments to their Python equivalents.
    fragments = {
        "ab": "ab",
        "Ö": "ö",
        "b*": "b*",
        ".": ".",
        " ": ".*",
        "[^a]": "[^a]",
        "[]a]": "[]a]",
    }
    fragments |= {
        "+": r"\+",
        "(": r"\(",
        "|": r"\|",
        r"\.": r"\.",
        r"a\{2\}": "aa",
        r"a\?": "a?",
    }
    fragments |= {
        r"\(ab\)*": "(?:ab)*",
        r"\(ö\|ba\)": "(?:ö|ba)",
        "[[:alpha:]]": "[abö]",
    }
    rng = random.Random(2)
    lines = generate_random_texts(rng, 120, 25, "aaabbbö+(|.]; ")
    sequences = [rng.choices(list(fragments), k=rng.randint(1, 5)) for _ in range(300)]
    regexes = {
        "".join(sequence): "".join(map(fragments.get, sequence))
        for sequence in sequences
    }
    assert_rows(
        run_search(regexes, lines, regex=True),
        "term line_no",
        brute_force_search(regexes, lines),
    )


def test_anchors_apply_only_at_pattern_ends_and_malformed_patterns_match_nothing():
    lines = ["A1;Öl (1+1);9,90", "A2;5*80 [10er] a^b $5;Öl", "A3;back\\slash {2} ss"]
    expected = {
        "^a1": [1],
        "öl$": [2],
        "a^b $5": [2],
        "*80": [2],
        "5*80": [2],
        "(1+1)": [1],
    }
    expected |= {
        "[\\]": [3],
        "{2}": [3],
        r"\(s\)\1": [3],
        r"^a1\|ss$": [1, 3],
        "": [1, 2, 3],
    }
    malformed = ["[10", "a\\", r"\(a", r"a\)", "[z-a]", "[[:nope:]]", r"a\1"]
    malformed += [r"a\{2", r"a\{3,1\}", r"a\{\}"]
    malformed += [r"\(a\{32767\}\)\{32767\}", r"\(" * 2000 + r"\)" * 2000]
    actual = to_multiset(
        run_search([*expected, *malformed], lines, regex=True), "term", "line_no"
    )
    assert set(actual) == {
        (term, n) for term, line_nos in expected.items() for n in line_nos
    }


def test_many_wildcards_do_not_cause_catastrophic_backtracking():
    terms = ["a* b* " * 6 + "z y", "a " * 30 + "z y", "a* " * 12 + "y z"]
    assert_rows(
        run_search(terms, ["ab " * 3000 + "y z"], regex=True), "term", [(terms[2],)]
    )


def test_regex_groups_mixed_with_plain_terms_do_not_overflow_or_hang_on_long_lines():
    lines = ["a;" * 10_000 + " y z", "a " * 10_000, "A3;Hazel nuts"]
    expected = {
        r"^\([^;]\|;\)*$": [1, 2, 3],
        r"\(a\) a a a a z y": [],
        r"\(a\) a a a a y z": [1],
    }
    expected |= {r"\(a*;*\)*z y": [], r"a;*a a;*a a;*a a;*a z y": [], "hazel nuts": [3]}
    expected |= {
        r"^\(\(.\)\2\?\)*$": [1, 2, 3],
        r"\<\(y\|nut\)\>": [1],
        "a " * 4000: [1, 2],
    }
    expected |= {
        r"\(a;\)\{2000\}": [1],
        r"\(.\) \1 \1 z y": [],
        r"\<a;*a a;*a a;*a z y": [],
    }
    actual = run_search(expected, lines, regex=True)
    assert_rows(
        actual, "term line_no", [(term, n) for term in expected for n in expected[term]]
    )


def test_alternation_is_evaluated_only_on_lines_containing_an_alternative(monkeypatch):
    lines = [f"A{n};item{n:04d} stock;1,00" for n in range(2000)]
    templates = [
        r"item{0:04d}\|qqzx{0}",
        r"\(item{0:04d}\)",
        r"\(wwzy\|item\){0:04d}\( stock\)\+",
    ]
    terms = [templates[n % 3].format(n) for n in range(200)]
    candidate_dfs = []
    find_candidates = search._near_hits
    monkeypatch.setattr(
        search,
        "_near_hits",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    assert_rows(
        run_search(terms, lines, regex=True), "term line_no", zip(terms, range(1, 201))
    )
    assert candidate_dfs[0].count() == 200


@pytest.mark.parametrize("n_terms", [3, 300])
def test_indexed_search_returns_same_matches_without_recomputing_ngrams(
    n_terms, monkeypatch
):
    monkeypatch.setattr(search, "_GRAMS_BY_NAME", 100)
    rng = random.Random(4)
    lines = generate_random_texts(rng, 300, 40, "abcÖö; ")
    requests = make_df(
        "term string",
        [(None,), *((make_search_term(rng, x),) for x in lines[:n_terms])],
    )
    expected = to_multiset(search.find_matches(requests, catalog(*lines)))
    indexed_catalog = search.index_catalog(catalog(*lines))
    monkeypatch.delattr(search, "_occurrences")
    assert to_multiset(search.find_matches(requests, indexed_catalog)) == expected


def test_indexing_large_catalog_keeps_rows_per_task_bounded(monkeypatch):
    monkeypatch.setattr("ledgersync.session.ROWS_PER_TASK", 20_000)
    postings = search.index_catalog(
        catalog(*(f"A{n};Green tea" for n in range(4000)))
    ).postings
    rows_per_task = postings.groupBy("_metadata.file_name").count()
    assert max(row["count"] for row in rows_per_task.collect()) <= 20_000
    assert postings.count() == postings.distinct().count()


def test_edit_distance_join_finds_all_matches_across_word_lengths(at_any_size):
    rng = random.Random(3)

    def add_typos(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "ä", "b"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    words = sorted(set(generate_random_texts(rng, 120, 24, "aäb")))
    terms = {add_typos(word) for word in words * 2}
    distances = [
        (term, word, edit_distance(term, word)) for term in terms for word in words
    ]
    actual = edit_distance_join(
        make_df("term string", zip(terms)), make_df("word string", zip(words)), 2
    )
    assert_rows(
        actual, "term word distance", [pair for pair in distances if pair[2] <= 2]
    )
