"""Tests for domain posteriors and for sampling rates fitted to source and domain targets."""

import re

import numpy as np
import pytest

from ledgersync.llm import queries
from ledgersync.llm.domains import (
    UNKNOWN_DOMAIN,
    predict_domain_posteriors,
    train_domain_classifier,
)
from ledgersync.llm.mixing import (
    CorpusProfile,
    MixtureTargets,
    fit_mixture,
    compute_temperature_targets,
    resample,
)
from tests.llm.corpora import get_executed_plan, prose, with_conflicting_columns
from tests.support import assert_rows, to_multiset, index_by_key, make_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
MEMBERSHIP_SCHEMA = (
    "doc_id long, source string, n_tokens long, posteriors array<double>"
)


def foreign(seed, n_words=120):
    return prose(seed, n_words, syllables="ai eau elle oi ou que tre vi é")


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus profile with soft domain memberships and a skewed source distribution."""
    rng = np.random.default_rng(0)
    sources = rng.choice(["web", "books", "news", None], 3000, p=[0.6, 0.2, 0.1, 0.1])
    token_counts = rng.integers(0, 500, 3000)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 3000)
    rows = zip(range(3000), sources, token_counts.tolist(), posteriors.tolist())
    return CorpusProfile(make_df(MEMBERSHIP_SCHEMA, rows), ["x", "y", "z"])


def count_sampled_tokens(rows, weight_col):
    """Return token totals per source and domain, weighting each row by ``weight_col``."""
    tokens = dict.fromkeys(["web", "books", "news", None, "x", "y", "z"], 0.0)
    for row in rows:
        for group, share in [(row.source, 1), *zip("xyz", row.posteriors)]:
            tokens[group] += row[weight_col] * row.n_tokens * share
    return tokens


def test_posteriors_are_confident_for_single_domain_text_and_split_for_mixed_text():
    rows = [
        (i, (prose, foreign)[i % 2](i), ("en", "fr")[i % 2], "web") for i in range(60)
    ]
    mixed_text = "An ed en er ha. Ai oi ou vi é."
    docs = make_df(
        DOCS_SCHEMA, [*rows, (60, None, None, None), (61, mixed_text, None, "web")]
    )
    classifier = train_domain_classifier(
        docs, docs.where("doc_id < 40").withColumnRenamed("lang", "domain")
    )
    posteriors_df = predict_domain_posteriors(
        with_conflicting_columns(docs, "word", "bucket"), classifier
    )
    assert not re.search("Python|Arrow", get_executed_plan(posteriors_df))
    rows_by_id = index_by_key(posteriors_df, "doc_id")
    assert all(
        rows_by_id[i].posteriors[i % 2] > 0.99 and rows_by_id[i].n_tokens == 120
        for i in range(60)
    )
    assert (rows_by_id[60].n_tokens, rows_by_id[60].posteriors) == (0, [0.5, 0.5])
    assert 0.1 < rows_by_id[61].posteriors[0] < 0.9


def test_expected_and_sampled_tokens_meet_source_and_domain_targets(corpus):
    targets = MixtureTargets(
        {"web": 2, "books": 1, "news": 1}, {"x": 1, "y": 1, "z": 2}
    )
    rows = fit_mixture(corpus, targets, total_tokens=400_000).rates.collect()
    expected = dict(web=2e5, books=1e5, news=1e5, x=1e5, y=1e5, z=2e5) | {None: 0}
    assert count_sampled_tokens(rows, "rate") == pytest.approx(expected, abs=1000)
    assert count_sampled_tokens(rows, "n_copies") == pytest.approx(expected, abs=12_000)
    assert min(row.rate for row in rows) == 0 and max(row.rate for row in rows) <= 4
    assert all(abs(row.n_copies - row.rate) < 1 for row in rows)


def test_infeasible_target_is_approximated_within_max_rate():
    membership_df = make_df(
        MEMBERSHIP_SCHEMA, [(1, "web", 900, [1.0]), (2, "books", 100, [1.0])]
    )
    targets = MixtureTargets({"web": 1, "books": 1, "absent": 5}, {"x": 1})
    mixture = fit_mixture(CorpusProfile(membership_df, ["x"]), targets, max_rate=2)
    assert mixture.tokens["source", "books"] == pytest.approx((500, 200))
    # web = 642.1 minimizes (web - 500)**2 / 900 + (web + 200 - 1000)**2 / 1000.
    assert mixture.tokens["source", "web"] == pytest.approx((500, 642.1), abs=2)


def test_temperature_targets_weight_each_source_separately():
    token_counts = {"web": 900, "books": 400, "news": 90, None: 10}
    membership_df = make_df(
        MEMBERSHIP_SCHEMA,
        [(i, *item, [1.0]) for i, item in enumerate(token_counts.items())],
    )
    weights = dict(
        compute_temperature_targets(
            CorpusProfile(membership_df, ["x"])
        ).sources.collect()
    )
    assert weights == pytest.approx(
        {"web": 30, "books": 20, "news": 90**0.5, None: 10**0.5}
    )


def test_unlisted_sources_share_one_weight():
    token_counts = {"web": 900, "news": 270, None: 30}
    membership_df = make_df(
        MEMBERSHIP_SCHEMA,
        [(i, *item, [1.0]) for i, item in enumerate(token_counts.items())],
    )
    mixture = fit_mixture(
        CorpusProfile(membership_df, ["x"]),
        MixtureTargets({"web": 1, None: 1}, {"x": 1}),
    )
    rates = dict(mixture.rates.select("source", "rate").collect())
    assert rates == pytest.approx({"web": 2 / 3, "news": 2, None: 2})


def test_high_cardinality_sources_each_meet_their_target(at_any_size):
    token_counts = {f"site{i}": 100 + i for i in range(1200)} | {None: 150}
    membership_df = make_df(
        MEMBERSHIP_SCHEMA,
        [(i, *item, [1.0]) for i, item in enumerate(token_counts.items())],
    )
    corpus = CorpusProfile(membership_df, ["x"])
    rows = fit_mixture(corpus, compute_temperature_targets(corpus)).rates.collect()
    scale = sum(token_counts.values()) / sum(
        count**0.5 for count in token_counts.values()
    )
    expected = {source: scale * count**0.5 for source, count in token_counts.items()}
    assert {row.source: row.rate * row.n_tokens for row in rows} == pytest.approx(
        expected
    )
    assert {row.source: row.source_target for row in rows} == pytest.approx(expected)


def test_rejects_targets_that_match_no_documents(corpus):
    with pytest.raises(ValueError, match="source weights"):
        fit_mixture(corpus, MixtureTargets({"absent": 1}, {"x": 1}))


def test_resample_emits_n_copies_of_edge_case_rows(as_if_large):
    rows = [(i, prose(i), None, "web") for i in range(30)]
    rows += [
        (30, None, None, None),
        (None, "a b", None, None),
        (31, prose(0, 20_000), None, "big"),
    ]
    docs = with_conflicting_columns(
        make_df(DOCS_SCHEMA, rows + rows[:2]), "drawn", "rate", "n_copies", "domain"
    )
    mixture = queries.build_balanced_mixture(docs)
    assert ("domain", UNKNOWN_DOMAIN) in mixture.tokens
    rates = index_by_key(mixture.rates, "doc_id")
    resampled_df = resample(docs, mixture)
    assert (rates[0].n_tokens, rates[None].n_copies) == (
        240,
        4,
    ) and resampled_df.columns == docs.columns
    expected = [
        (row[0], "mine")
        for row in rows + rows[:2]
        for _ in range(rates[row[0]].n_copies)
    ]
    assert_rows(resampled_df, "doc_id drawn", expected)


def test_resampling_empty_corpus_returns_no_rows():
    docs = make_df(DOCS_SCHEMA, [])
    assert not to_multiset(resample(docs, queries.build_balanced_mixture(docs)))


def test_mixing_rates_query_upsamples_rare_languages_and_meets_source_targets(
    spark, samples
):
    docs = queries.read(spark, f"{samples}/sf0.01", "documents").select(
        "doc_id", "lang"
    )
    rates = (
        queries.mixing_rates(spark, f"{samples}/sf0.01").join(docs, "doc_id").toPandas()
    )
    assert len(rates) == docs.count() and (rates.domain == rates.lang).mean() > 0.98
    rates["drawn"] = rates.rate * rates.n_tokens
    by_source = rates.groupby("source")
    by_language = rates.groupby("lang")
    assert np.allclose(by_source.drawn.sum(), by_source.source_target.max(), rtol=0.01)
    sqrt_tokens = by_language.n_tokens.sum() ** 0.5
    assert np.allclose(
        by_language.drawn.sum() / rates.drawn.sum(),
        sqrt_tokens / sqrt_tokens.sum(),
        rtol=0.01,
    )
