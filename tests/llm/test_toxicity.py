"""Tests for text deobfuscation and toxicity scoring. The test texts are synthetic."""

import itertools
import random

import numpy as np
import pytest

from ledgersync.llm import queries
from ledgersync.llm.deobfuscation import (
    Deobfuscator,
    _encode_symbol,
    build_lattice,
    deobfuscate,
)
from ledgersync.llm.toxicity import train_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    make_empty_labels,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

INSULTS = ["idiot", "loser", "moron", "stupid", "trash", "worthless"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "L0S3R!": "loser!",
    "$tup!d": "stupid",
    "m o r o n": "moron",
    "t.r.a.s.h,": "trash,",
    "stuuuuupid": "stupid",
    "w0rthle55": "worthless",
    "worthlessss": "worthless",
    "l 0 s 3 r": "loser",
    "m*ron": "moron",
    "id iot": "idiot",
    "m m o r r r o n": "moron",
    "s5$7tupid": "stupid",
    "1 d 1 0 7": "idiot",
    "l0000ser": "loser",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "tr\N{CYRILLIC SMALL LETTER A}sh": "trash",
}


def make_text_with_words(seed, *extra_words):
    rng = random.Random(seed)
    words = prose(seed).split()
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    toxic_texts = [
        make_text_with_words(seed, *random.Random(seed).sample(INSULTS, 3))
        for seed in range(60)
    ]
    labels_df = make_df(
        "doc_id long, toxic int", [(i, int(i < 60)) for i in range(300)]
    )
    return train_toxicity_model(
        make_documents([*toxic_texts, *map(prose, range(60, 299)), None]), labels_df
    )


def test_deobfuscates_words_and_preserves_plain_text(model):
    plain_texts = [prose(0).lower(), "in 2024, $15 or 3.5 (on an ed)", "worthless", ""]
    result_df = make_documents([*OBFUSCATION_CASES, *plain_texts]).withColumn(
        "text", deobfuscate("text", model.spelling)
    )
    assert_rows(
        result_df, "doc_id text", enumerate([*OBFUSCATION_CASES.values(), *plain_texts])
    )


@pytest.mark.parametrize(
    "written", ["1d10t", "a*n", "0n n n", "th3-r3!", "annn", "$$1a"]
)
def test_viterbi_finds_minimum_cost_path(model, written):
    ngram_costs = model.spelling.value.reshape(32, 32, 32, 32)

    def compute_surprisal(text):
        words = "".join(c if c.isalpha() else " " for c in text).split()
        padded_words = ([0, 0, 0, *map(_encode_symbol, word), 0] for word in words)
        return sum(
            ngram_costs[tuple(p[i : i + 4])]
            for p in padded_words
            for i in range(len(p) - 3)
        )

    min_costs = {}
    for path in itertools.product(*build_lattice(written)):
        text, channel_cost = "".join(arc[0] for arc in path), sum(
            arc[1] for arc in path
        )
        min_costs[text] = min(
            min_costs.get(text, np.inf), channel_cost + compute_surprisal(text)
        )
    decoded = Deobfuscator(model.spelling.value).viterbi(written)
    assert min_costs[decoded] == pytest.approx(min(min_costs.values()))


def test_detects_obfuscated_insults_not_seen_in_training(model):
    obfuscated_texts = [
        make_text_with_words(1000 + i, word, word, word, word)
        for i, word in enumerate(OBFUSCATION_CASES)
    ]
    obfuscated_texts.append(prose(2001, 50_000) + " ".join(OBFUSCATION_CASES))
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(3)),
        prose(2000, 50_000),
        "x" * 20_000,
        "a " * 5000,
    ]
    docs_df = with_conflicting_columns(
        make_documents(obfuscated_texts + clean_texts), "score", "term", "toxic"
    )
    scored_df = score_toxicity(docs_df.union(docs_df), model)
    expected = [
        (i, int(i < len(obfuscated_texts)), "mine")
        for i in range(len(obfuscated_texts + clean_texts))
    ]
    assert_rows(scored_df, "doc_id predicted toxic", expected * 2)
    assert "Exchange" not in get_executed_plan(scored_df)


def test_lexicon_assigns_high_weights_to_insults(model):
    high_weight_prefixes = {
        term.rstrip("-")[:4] for term, weight in model.lexicon.items() if weight > 1
    }
    assert high_weight_prefixes == {word[:4] for word in INSULTS}


def test_lexicon_scales_to_large_toxic_vocabulary():
    letter_combinations = itertools.product(
        "bcdfghklmnprstvw", "aeiou", "bcdfgklmnprstvz"
    )
    words = list(map("".join, letter_combinations))
    texts = words * 3 + ["good day"] * 6000
    labels = [(i, int(text != "good day")) for i, text in enumerate(texts)]
    trained_model = train_toxicity_model(
        make_documents(texts), make_df("doc_id long, toxic int", labels)
    )
    scored_df = score_toxicity(make_documents([*words, "good day"]), trained_model)
    assert_rows(scored_df, "doc_id predicted", enumerate([1] * 1200 + [0]))


def test_untrained_model_predicts_non_toxic():
    untrained_model = train_toxicity_model(make_documents([]), make_empty_labels())
    assert score_toxicity(make_documents([]), untrained_model).isEmpty()
    scored_df = score_toxicity(make_documents([None, "1d10t"]), untrained_model)
    assert_rows(scored_df, "score predicted", [(0.1, 0)] * 2)


def test_query_has_high_precision_and_recall_on_held_out_set(spark, samples):
    labels_df = queries.read(spark, f"{samples}/sf0.1", "labels")
    scores_df = queries.toxicity_scores(spark, f"{samples}/sf0.1")
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives > 0.9 * held_out_pdf.toxic.sum()
        and true_positives > 0.9 * held_out_pdf.predicted.sum()
    )
