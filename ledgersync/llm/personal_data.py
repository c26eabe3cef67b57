"""PII detection and masking using weak supervision, with no labelled examples.

Regexes generate candidate spans, and the labelling functions in ``labelers`` vote on each. Spark
counts every combination of votes and pattern features across the corpus. From that small table,
expectation-maximisation (EM) estimates each labeler's accuracy (Dawid and Skene 1979), and the
resulting soft labels train a logistic span classifier (Ratner et al. 2016). Text is processed only
with built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ledgersync.llm.labelers import (
    CHECK_VOTE_INDEX,
    PII_KINDS,
    LABELERS,
    apply_labelers,
)
from ledgersync.llm.logistic import fit_logistic, sigmoid
from ledgersync.llm.spans import (
    let,
    find_regex_spans,
    replace_spans,
    with_max_previous_end,
)

CERTAIN_KINDS = tuple(kind.name for kind in PII_KINDS if kind.certain)

# Classifier features in addition to the votes, as (candidate field, regex) pairs.
_FEATURE_PATTERNS = (
    ("value", r"\p{Lu}"),
    ("value", r"\p{Ll}"),
    ("value", r"[\x20.-]"),
    ("value", r"\A.{16}"),
    ("before", r"(?:\A|\n|[.!?]\x20)\z"),
    ("before", r"""["'(<]\z"""),
)
# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Clip accuracies so that no labeler is fully trusted or has its votes inverted.
_ACCURACY_RANGE = (0.55, 0.95)
_EM_STEPS = 200
# Slightly negative, so that a candidate with tied votes is not flagged.
_PRIOR_LOG_ODDS = -0.25


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler ``accuracies`` and feature ``weights``, with one row per PII kind."""

    accuracies: np.ndarray
    weights: np.ndarray


def _extract_candidates(text: Column) -> Column:
    """Return candidate spans with ``features``: votes, pattern features and an intercept term."""
    prefilters = list(dict.fromkeys(kind.needs for kind in PII_KINDS))

    def find_spans(hits: Column) -> Column:
        return find_regex_spans(
            text,
            [(kind.pattern, hits[prefilters.index(kind.needs)]) for kind in PII_KINDS],
        )

    def featurize(span: Column) -> Column:
        pattern_flags = [
            span[field].rlike(pattern).cast("int")
            for field, pattern in _FEATURE_PATTERNS
        ]
        features = concat(apply_labelers(span), array(*pattern_flags, lit(1))).alias(
            "features"
        )
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")), features
        )

    return transform(let(array(*map(text.rlike, prefilters)), find_spans), featurize)


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train a span classifier on the candidates found in the full text of every document.

    Kinds with no candidates fall back to majority vote. Only counts of distinct feature vectors are
    collected to the driver, so their number is bounded by the labelers and feature patterns.
    """
    candidates = docs.select(inline(_extract_candidates(col("text"))))
    feature_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    n_features = len(LABELERS) + len(_FEATURE_PATTERNS) + 1
    fitted = []
    for kind_index in range(len(PII_KINDS)):
        kind_rows = [row for row in feature_counts if row.kind == kind_index]
        features = np.array([row.features for row in kind_rows], float).reshape(
            -1, n_features
        )
        fitted.append(
            _fit_kind(features, np.array([row["count"] for row in kind_rows], float))
        )
    return SpanClassifier(*map(np.array, zip(*fitted)))


def _fit_kind(
    features: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    accuracies, soft_labels = estimate_accuracies(features[:, : len(LABELERS)], counts)
    prior = np.concatenate(
        [_log_odds(accuracies), np.zeros(len(_FEATURE_PATTERNS)), [_PRIOR_LOG_ODDS]]
    )
    return accuracies, fit_logistic(features, soft_labels, counts, prior=prior)


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use EM to estimate each labeler's accuracy and the PII probability of each row of votes."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    n_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    for _ in range(_EM_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(accuracies) + _PRIOR_LOG_ODDS)
        n_correct = counts * pii_probs @ (votes > 0) + counts * (1 - pii_probs) @ (
            votes < 0
        )
        accuracies = ((n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / n_votes).clip(
            *_ACCURACY_RANGE
        )
    return accuracies, pii_probs


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def detect_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return an array of ``(kind, start, end)`` PII spans, sorted by start and then kind.

    Matches of ``CERTAIN_KINDS`` that pass validation are always included and may overlap. Spans of
    other kinds are included if the classifier accepts them and no other accepted span contains
    them. Null or empty text gives an empty array.
    """
    weights = array(*map(lit, classifier.weights))
    kind_names = lit([kind.name for kind in PII_KINDS])
    is_certain = lit([kind.certain for kind in PII_KINDS])

    def is_pii(span: Column) -> Column:
        terms = zip_with(
            span["features"], weights[span["kind"]], lambda x, weight: x * weight
        )
        log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        passes_validation = span["features"][CHECK_VOTE_INDEX] >= 0
        return when(is_certain[span["kind"]], passes_validation).otherwise(log_odds > 0)

    def sort_spans(spans: Column, *keys: str) -> Column:
        def sort_key(span: Column) -> Column:
            fields = {name: span[name] for name in ("start", "kind", "end")}
            fields["longest_first"] = -span["end"]
            return struct(*(fields[key].alias(key) for key in keys))

        return sort_array(transform(spans, sort_key))

    def is_certain_or_unnested(span: Column) -> Column:
        return is_certain[span["kind"]] | (span["end"] > span["reach"])

    def with_kind_name(span: Column) -> Column:
        offsets = (span[name].alias(name) for name in ("start", "end"))
        return struct(kind_names[span["kind"]].alias("kind"), *offsets)

    accepted = F.filter(_extract_candidates(text), is_pii)
    outermost_first = with_max_previous_end(
        sort_spans(accepted, "start", "longest_first", "kind", "end")
    )
    pii_spans = F.filter(outermost_first, is_certain_or_unnested)
    return transform(sort_spans(pii_spans, "start", "kind", "end"), with_kind_name)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or replace a ``spans`` column by applying ``detect_pii_spans`` to each full text.

    Rows are processed independently, so there is no shuffle and duplicates are preserved. Empty
    input gives empty output.
    """
    # Wrap in a generator so that downstream filters reuse the spans instead of recomputing them.
    return docs.withColumn(
        "spans", explode(array(detect_pii_spans(col("text"), classifier)))
    )


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Null text stays null."""

    def mask(spans: Column) -> Column:
        return replace_spans(
            col("text"), spans, lambda s: format_string("[%S]", s["kind"])
        )

    masked = let(detect_pii_spans(col("text"), classifier), mask)
    return docs.withColumn("text", explode(array(masked)))
