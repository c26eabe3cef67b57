"""Tests for the log-frequency Bloom filter and the n-gram language model built on it."""

import math
from collections import Counter

import numpy as np
import pytest

from ledgersync.llm import language_model, queries
from ledgersync.llm.bloom import LogFrequencyFilter, build_shard, decode_count_levels
from ledgersync.llm.language_model import train_language_model, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, to_multiset, index_by_key

END_TOKEN = ""


def reference_tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def reference_ngrams(text, order):
    """Yield the n-grams ending at each token, shortest first."""
    padded = [END_TOKEN, *reference_tokenize(text)]
    for end in range(2, len(padded) + 1):
        yield [tuple(padded[end - n : end]) for n in range(1, min(order, end) + 1)]


def reference_scores(train_texts, texts, order):
    """Yield expected scores using quantized counts from an exact lookup (no false positives)."""
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in reference_ngrams(text, order)
        for ngram in ngrams
    )
    total = sum(n + 1 for ngram, n in counts.items() if len(ngram) == 1) + 1

    def get_quantized_count(ngram):
        return counts[ngram] and 1.5 * 2 ** (counts[ngram].bit_length() - 1) - 0.5

    for text in texts:
        n_known = base_score = score = 0
        for unigram, *higher_order_ngrams in reference_ngrams(text, order):
            probability = (get_quantized_count(unigram) + 1) / total
            for ngram in higher_order_ngrams:
                if context_count := get_quantized_count(ngram[:-1]):
                    weight = 0.3 * context_count / (context_count + 2)
                    probability = (
                        weight * get_quantized_count(ngram) / context_count
                        + (1 - weight) * probability
                    )
            n_known += counts[unigram] > 0
            base_score += math.log10((counts[unigram] + 1) / total)
            score += math.log10(probability)
        yield len(reference_tokenize(text)), n_known, base_score, score


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    stored_keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(2, len(stored_keys))
    shard = build_shard(stored_keys, counts)
    bloom = LogFrequencyFilter(shard, np.array([0, len(shard)]))
    level_errors = bloom.levels(stored_keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015
    assert (bloom.levels(absent_keys) > 0).mean() < 0.015
    assert decode_count_levels(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(order):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose(0), prose(0)]
    texts = [*train_texts, prose(99), "never seen words", prose(98, 30_000)]
    model = train_language_model(
        make_documents(train_texts), order, shard_text_bytes=5000
    )
    assert model.n_shards > 4
    scores_by_id = index_by_key(score_documents(make_documents(texts), model), "doc_id")
    expected = list(reference_scores(train_texts, texts, order))
    for doc_id, (n_tokens, n_known, base_score, score) in enumerate(expected):
        row = scores_by_id[doc_id]
        assert (row.n_tokens, row.n_known) == (n_tokens, n_known)
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(score, rel=0.02, abs=1)


def test_sharded_lookup_matches_broadcast_scores(monkeypatch):
    for limit_name in ("_KEYS_AT_ONCE", "_BLOCK_BYTES", "SHARD_TEXT_BYTES"):
        monkeypatch.setattr(language_model, limit_name, 2000)
    docs = make_documents([*EDGE_CASE_TEXTS, *map(prose, range(30)), "the " * 3000])
    docs = with_conflicting_columns(
        docs.union(docs), "scores", "digest", "shard", "Score"
    )
    model = train_language_model(
        docs.filter("doc_id % 2 = 0"), order=3, shard_text_bytes=3000
    )
    sharded_df = score_documents(docs, model, max_broadcast_bytes=0)
    assert to_multiset(sharded_df) == to_multiset(score_documents(docs, model))
    assert_rows(sharded_df, "scores digest shard", [("mine",) * 3] * docs.count())


def test_filter_grows_with_corpus_and_model_prefers_training_word_order():
    texts = list(map(prose, range(100)))
    small_model, large_model = (
        train_language_model(make_documents(texts[:n])) for n in (20, 100)
    )
    assert large_model.filter_bytes > 3 * small_model.filter_bytes
    docs = make_documents([texts[0], " ".join(reversed(texts[0].split()))])
    original_row, reversed_row = sorted(score_documents(docs, large_model).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score + 50 > reversed_row.score


def test_training_preserves_shuffle_cleanup_config(spark):
    train_language_model(make_documents(["a b"]))
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1000])
def test_model_trained_on_empty_corpus_scores_zero(max_broadcast_bytes):
    model = train_language_model(make_documents([]))
    scored_df = score_documents(
        make_documents([None, "a b"]), model, max_broadcast_bytes
    )
    assert_rows(
        scored_df,
        "n_tokens n_known base_score score",
        [(1, 0, 0.0, 0.0), (3, 0, 0.0, 0.0)],
    )
    assert score_documents(make_documents([]), model, max_broadcast_bytes).isEmpty()


def test_scores_query_excludes_held_out_rows_from_training(spark, samples):
    docs_by_id = index_by_key(
        queries.read(spark, f"{samples}/sf0.001", "documents"), "doc_id"
    )
    rows = queries.language_model_scores(spark, f"{samples}/sf0.001").collect()
    train_texts = [docs_by_id[row.doc_id].text for row in rows if not row.held_out]
    assert 0.8 * len(docs_by_id) < len(train_texts) < len(rows) == len(docs_by_id)
    assert {row.train_tokens for row in rows} == {
        sum(len(reference_tokenize(text)) for text in train_texts)
    }
    expected = reference_scores(
        train_texts, [docs_by_id[row.doc_id].text for row in rows], 1
    )
    assert [row.base_score for row in rows] == pytest.approx(
        [scores[2] for scores in expected]
    )
