"""Tests for text statistics, decision-list quality rules and the pairwise ranker."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from ledgersync.llm import queries
from ledgersync.llm.frames import sample_labels, join_texts
from ledgersync.llm.logistic import fit_logistic, sigmoid
from ledgersync.llm.quality_ranker import (
    SCORE_THRESHOLD,
    find_best_reject_fraction,
    classify_by_quantile,
    train_ranker,
    compute_strengths,
    build_preference_pairs,
)
from ledgersync.llm.quality_rules import (
    Rule,
    Threshold,
    fit_sequential_covering,
    filter_low_quality,
    apply_quality_rules,
    learn_rules,
)
from ledgersync.llm.text_statistics import RATIOS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    make_empty_labels,
    get_executed_plan,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, to_multiset, index_by_key, make_df

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_metrics_match_reference_on_edge_cases_and_long_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 300_000),
        *map(junk, range(6)),
        "x y",
        "z x y",
        "z",
    ]
    expected = [reference_quality_metrics(*row) for row in enumerate(texts)]
    assert_rows(
        apply_quality_rules(make_documents(texts), []), METRIC_COLUMNS, expected
    )


def test_base_rules_at_boundary_values():
    def make_distinct_words(n):
        return " ".join(f"w{i}" for i in range(n))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        "x " * 25 + make_distinct_words(25),
        "x " * 26 + make_distinct_words(25),
        None,
    ]
    expected = [(0, False), (1, True), (2, True), (3, False), (4, False)]
    assert_rows(apply_quality_rules(make_documents(texts), []), "doc_id kept", expected)


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6000, len(RATIOS))), columns=list(RATIOS))
    true_labels = examples.eval(
        "digit_share > 0.85 or (capital_share > 0.6 and letter_share <= 0.3)"
    )
    rules = fit_sequential_covering(
        examples.assign(junk=true_labels ^ (rng.random(6000) < 0.03))[:3000]
    )
    top_rule_features = {
        frozenset(threshold.ratio for threshold in rule.thresholds)
        for rule in rules[:2]
    }
    assert top_rule_features == {
        frozenset(["digit_share"]),
        frozenset(["capital_share", "letter_share"]),
    }
    is_rejected = np.any([rule.covers(examples) for rule in rules], axis=0)
    assert (is_rejected == true_labels)[3000:].mean() > 0.99


def test_reports_first_matching_rule_and_preserves_other_columns():
    rules = [
        Rule(
            (
                Threshold("capital_share", True, 0.5),
                Threshold("digit_share", False, 0.1),
            )
        ),
        Rule((Threshold("letter_share", False, 0.9),)),
    ]
    docs_df = with_conflicting_columns(
        make_documents([prose(0), junk(1), junk(2)]), "KEPT", "counts", "label"
    )
    result_df = apply_quality_rules(docs_df.union(docs_df), rules)
    expected = [
        (0, True, None, "mine"),
        (1, False, "letter_share <= 0.9", "mine"),
        (2, False, "capital_share > 0.5 and digit_share <= 0.1", "mine"),
    ]
    assert_rows(result_df, "doc_id kept rule counts", expected * 2)
    assert "CASE WHEN" in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)
    assert (
        filter_low_quality(docs_df, rules).collect()
        == docs_df.where("doc_id = 0").collect()
    )


def test_only_base_rules_apply_without_labels_or_documents():
    assert learn_rules(make_documents([prose(0), None]), make_empty_labels()) == []
    assert apply_quality_rules(
        make_documents([]), learn_rules(make_documents([]), make_empty_labels())
    ).isEmpty()


def test_sampling_respects_limit_and_ignores_null_unmatched_and_duplicate_rows():
    docs_df = make_df(
        "doc_id long, text string",
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")],
    )
    label_rows = [(1, 1), (1, 0), (2, 1), (3, None), (9, 1), (None, 1)]
    labels_df = make_df("doc_id long, quality int", label_rows)
    sample_df = join_texts(
        sample_labels(docs_df, labels_df, "quality", 10),
        with_conflicting_columns(docs_df, "label"),
    )
    assert_rows(sample_df, "doc_id label text", [(1, 0, "b"), (2, 1, None)])
    assert sample_labels(docs_df, labels_df, "quality", 1).count() == 1


def test_learned_rules_generalize_to_held_out_labels(spark, samples):
    docs_df, labels_df = (
        queries.read(spark, f"{samples}/sf0.01", t) for t in ("documents", "labels")
    )
    result_df = apply_quality_rules(
        docs_df, learn_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_rows = (
        result_df.join(labels_df, "doc_id")
        .where("doc_id % 2 = 1 AND NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept == bool(row.quality) for row in held_out_rows]) > 0.98


def test_quality_verdicts_query_returns_metrics_for_every_document(spark, samples):
    docs = queries.read(spark, f"{samples}/sf0.001", "documents").collect()
    verdicts_df = queries.quality_verdicts(spark, f"{samples}/sf0.001")
    assert_rows(
        verdicts_df,
        METRIC_COLUMNS,
        [reference_quality_metrics(row.doc_id, row.text) for row in docs],
    )


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).normal(size=(500, 3))
    weights = fit_logistic(features, sigmoid(features @ [2, -1, 0]), importance=1000)
    assert weights == pytest.approx([2, -1, 0], abs=0.01)


def test_ranker_scores_unseen_prose_above_unseen_junk():
    docs_df = with_conflicting_columns(
        make_documents([*map(prose, range(30)), *map(junk, range(30))]), "strength"
    )
    pairs = [(i, 30 + (i + k) % 15) for i in range(15) for k in range(3)]
    ranker = train_ranker(
        docs_df, make_df("winner long, loser long", [*pairs, (None, 1), (1, 99)])
    )
    strengths_by_id = index_by_key(compute_strengths(docs_df, ranker), "doc_id")
    min_prose_strength = min(strengths_by_id[i].strength for i in range(15, 30))
    assert min_prose_strength > max(strengths_by_id[i].strength for i in range(45, 60))


@pytest.mark.parametrize(
    ("share", "n_rejected"), [(0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 10)]
)
def test_quantile_cutoff_rejects_given_fraction_and_keeps_ties(share, n_rejected):
    strengths = [-9.0, -3.0, 0.5, 0.5, 0.5, 1.0, 2.0, 3.0, 4.0, 40.0]
    classified_df = classify_by_quantile(
        make_df("doc_id long, strength double", enumerate(strengths)), share
    )
    rows = sorted(classified_df.collect())
    assert [row.predicted for row in rows] == [0] * n_rejected + [1] * (10 - n_rejected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= SCORE_THRESHOLD)
        for row in rows
    )
    assert [row.score for row in rows] == sorted(row.score for row in rows)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, prose(0, 50_000)]], ids=["empty", "odd"]
)
def test_all_rows_pass_without_preference_pairs(texts):
    docs_df = make_documents(texts).union(make_documents(texts))
    ranker = train_ranker(docs_df, build_preference_pairs(docs_df, make_empty_labels()))
    strengths_df = compute_strengths(docs_df, ranker)
    scored_df = classify_by_quantile(
        strengths_df, find_best_reject_fraction(strengths_df, make_empty_labels())
    )
    assert_rows(
        scored_df,
        "doc_id strength predicted",
        [(i, 0.0, 1) for i in range(len(texts))] * 2,
    )


def test_ranker_is_accurate_on_held_out_set_without_label_leakage(
    spark, samples, tmp_path
):
    labels_df = queries.read(spark, f"{samples}/sf0.01", "labels")
    scores_df = queries.quality_scores(spark, f"{samples}/sf0.01")
    held_out_rows = scores_df.where("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.97

    flipped_quality = when(col("held_out"), 1 - col("quality")).otherwise(
        col("quality")
    )
    corrupted_labels_df = labels_df.join(scores_df, "doc_id").select(
        "doc_id", flipped_quality.alias("quality")
    )
    corrupted_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        samples / "sf0.01" / "documents.parquet"
    )
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        scores_df
    )
