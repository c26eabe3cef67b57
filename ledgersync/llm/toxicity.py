"""Toxicity scoring for deobfuscated text.

The classifier is a sparse logistic regression on word and stem densities. Its weights are
non-negative, so the model can be read as a lexicon and benign words cannot offset toxic ones. A
long text scores at least as high as its most toxic passage would in a text of typical length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, desc, explode, log, when

from ledgersync.llm.batches import map_texts, split_words
from ledgersync.llm.deobfuscation import train_spelling_model, deobfuscate
from ledgersync.llm.frames import MAX_EXAMPLES, sample_labels, join_texts
from ledgersync.llm.logistic import sigmoid
from ledgersync.session import as_table

# Maximum number of candidate features: the sampled terms most associated with toxic texts.
MAX_TERMS = 20_000
_STEM_LENGTHS = (4, 5, 6, 7)
# Length normalization: a term has full weight in a short text and half weight at this word count.
_HALF_WEIGHT_WORDS = 200
# Passage length in words, and the minimum weight of a term in the highest-scoring passage.
_PASSAGE_WORDS, _PASSAGE_WEIGHT = 200, 0.2
# A candidate term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 3
_L1_PENALTY, _L2_PENALTY = 0.1, 0.05
# The limit on new terms entering the active set grows by this much per sweep.
_ACTIVE_SET_GROWTH = 4
# The fit has converged once no gradient component of the penalised likelihood exceeds this.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. Each ``lexicon`` term is a word, or a stem followed by a hyphen."""

    spelling: Broadcast
    lexicon: dict[str, float]
    bias: float


def _occurrences(
    restored: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Tokenize texts into alphabetic words, collapsing consecutive duplicates.

    Return the words, the text index of each word and the length weight of each text.
    """
    words, text_ids = split_words(pc.replace_substring_regex(restored, r"[^\pL ]", " "))
    lengths = np.bincount(text_ids, minlength=len(restored))
    is_new = (np.diff(words.indices, prepend=-1) != 0) | (
        np.diff(text_ids, prepend=-1) != 0
    )
    return (
        words.filter(is_new),
        text_ids[is_new],
        _HALF_WEIGHT_WORDS / (_HALF_WEIGHT_WORDS + lengths),
    )


def _extract_terms(word: str) -> Iterator[str]:
    yield word
    yield from (word[:length] + "-" for length in _STEM_LENGTHS if length <= len(word))


def _term_densities(restored: pa.Array) -> pa.Array:
    words, text_ids, weights = _occurrences(restored)
    terms = [list(_extract_terms(word)) for word in words.dictionary.to_pylist()]
    by_text = np.split(
        words.indices.to_numpy(), np.searchsorted(text_ids, range(1, len(restored)))
    )
    rows = []
    for codes, weight in zip(by_text, weights.tolist()):
        counts = Counter(chain.from_iterable(map(terms.__getitem__, codes.tolist())))
        rows.append([(term, n * weight) for term, n in counts.items()])
    return pa.array(rows, pa.map_(pa.string(), pa.float32()))


def _compute_lexicon_scores(
    lexicon: dict[str, float], restored: pa.Array
) -> np.ndarray:
    """Return each text's weighted sum of term densities, or its top passage score if higher."""
    prefix_len = min(_STEM_LENGTHS)
    prefixes = {term.rstrip("-")[:prefix_len] for term in lexicon}
    words, text_ids, weights = _occurrences(restored)
    vocab_scores = [
        (
            sum(lexicon.get(term, 0.0) for term in _extract_terms(word))
            if word[:prefix_len] in prefixes
            else 0
        )
        for word in words.dictionary.to_numpy(zero_copy_only=False)
    ]
    word_scores = np.array(vocab_scores, float)[words.indices.to_numpy()]
    hits = np.flatnonzero(word_scores)
    positions = hits + text_ids[hits] * _PASSAGE_WORDS
    passages = zip(
        np.searchsorted(positions, positions - _PASSAGE_WORDS, "right"), count(1)
    )
    max_scores = np.zeros(len(weights))
    np.maximum.at(
        max_scores,
        text_ids[hits],
        [word_scores[hits[start:end]].sum() for start, end in passages],
    )
    return np.maximum(
        weights * np.bincount(text_ids, word_scores, len(weights)),
        _PASSAGE_WEIGHT * max_scores,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train the spelling model on all texts and the lexicon on up to ``max_examples`` labelled ones.

    ``labels.toxic`` is 1 or 0. Without toxic examples the lexicon is empty and all scores are low.
    """
    spelling = train_spelling_model(docs)
    sample = join_texts(sample_labels(docs, labels, "toxic", max_examples), docs)
    terms = map_texts(
        deobfuscate("text", spelling), "map<string, float>", lambda: _term_densities
    )
    features = sample.select("doc_id", col("label") == 1, terms)
    features = as_table(features.toDF("doc_id", "toxic", "terms"))
    examples = features.select("doc_id", "toxic").toArrow().sort_by("doc_id")
    is_toxic = examples["toxic"].to_numpy()
    occurrences = features.select(
        "doc_id", "toxic", explode("terms").alias("term", "density")
    )
    candidates = _select_candidate_terms(
        occurrences, int(is_toxic.sum()), int((~is_toxic).sum()), max_terms
    )
    nonzeros = occurrences.join(broadcast(candidates), "term").toArrow()
    nonzeros = nonzeros.sort_by([("term", "ascending"), ("doc_id", "ascending")])
    columns = nonzeros["term"].combine_chunks().dictionary_encode()
    rows = pc.index_in(nonzeros["doc_id"], examples["doc_id"]).to_numpy()
    densities = nonzeros["density"].to_numpy()
    weights, bias = _fit_sparse_logistic(
        rows, columns.indices.to_numpy(), densities, is_toxic
    )
    term_weights = zip(columns.dictionary.to_pylist(), weights.tolist())
    return ToxicityModel(
        spelling, {term: weight for term, weight in term_weights if weight}, bias
    )


def _select_candidate_terms(
    occurrences: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> DataFrame:
    toxic_freq = count_if("toxic")
    clean_freq = count_if(~col("toxic"))
    lift = (toxic_freq / (n_toxic + 1)) / ((clean_freq + 0.5) / (n_clean + 1))
    score = when((toxic_freq > 1) & (lift >= _MIN_LIFT), toxic_freq * log(lift))
    scored_terms = occurrences.groupBy("term").agg(score.alias("merit")).dropna()
    return scored_terms.orderBy(desc("merit"), "term").limit(max_terms).select("term")


def _fit_sparse_logistic(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression by coordinate descent.

    The input is a sparse COO matrix sorted by column. Each sweep updates the active set (terms with
    a nonzero weight) and a growing number of inactive terms with the largest gradients, until no
    weight can improve. Newton steps are clipped to change any text's log-odds by at most 1. Within
    that range the curvature is stable enough that every step improves the fit, so it converges.
    """
    n_terms = columns.max(initial=-1) + 1
    offsets = np.searchsorted(columns, np.arange(n_terms + 1))
    weights = np.zeros(n_terms)
    scores = np.zeros(len(labels))
    # One pseudo-observation with no terms keeps the bias finite for any set of labels.
    bias, prior_rate = -2.0, 0.1
    max_steps = 1 / np.maximum(np.maximum.reduceat(values, offsets[:-1]), 1).astype(
        float
    )
    for max_new_terms in count(_ACTIVE_SET_GROWTH, _ACTIVE_SET_GROWTH):
        log_odds = np.append(scores, 0) + bias
        gradient, curvature = _gradient_and_curvature(
            np.append(labels, prior_rate), log_odds, 1.0
        )
        bias += np.clip(gradient / curvature, -1, 1)
        residuals = labels - sigmoid(scores + bias)
        likelihood_grads = np.bincount(columns, residuals[rows] * values, n_terms)
        grads = likelihood_grads - _L1_PENALTY - _L2_PENALTY * weights
        candidates = np.flatnonzero((weights == 0) & (grads > 0))
        if (
            np.abs(np.r_[gradient, grads[weights > 0], grads[candidates]]).max()
            <= _TOLERANCE
        ):
            break
        new_terms = candidates[
            np.argsort(-grads[candidates], kind="stable")[:max_new_terms]
        ]
        for term in (*np.flatnonzero(weights), *new_terms):
            term_rows, x = (
                array[offsets[term] : offsets[term + 1]] for array in (rows, values)
            )
            gradient, curvature = _gradient_and_curvature(
                labels[term_rows], scores[term_rows] + bias, x
            )
            step = (gradient - _L1_PENALTY - _L2_PENALTY * weights[term]) / (
                curvature + _L2_PENALTY
            )
            step = min(max(step, -max_steps[term], -weights[term]), max_steps[term])
            weights[term] += step
            scores[term_rows] += step * x
    return weights, float(bias)


def _gradient_and_curvature(
    labels: np.ndarray, log_odds: np.ndarray, x: np.ndarray | float
) -> tuple[float, float]:
    """Return the log-likelihood's first and negated second derivative in the weight of ``x``."""
    predicted = sigmoid(log_odds)
    return ((labels - predicted) * x).sum(), (predicted * (1 - predicted) * x * x).sum()


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted`` (1 or 0).

    Null and empty texts score the same as texts with no lexicon terms. The threshold is inclusive.
    Rows are scored independently, so duplicates are preserved and no shuffle is needed.
    """
    lexicon, bias = model.lexicon, model.bias

    def score_batch(restored: pa.Array) -> pa.Array:
        return pa.array(sigmoid(_compute_lexicon_scores(lexicon, restored) + bias))

    score = map_texts(
        deobfuscate("text", model.spelling), "double", lambda: score_batch
    )
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
