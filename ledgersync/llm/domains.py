"""Naive Bayes classifier that predicts per-domain probabilities for each document."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    regexp_extract_all,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ledgersync.llm.frames import MAX_EXAMPLES, sample_labels, join_texts
from ledgersync.session import checkpoint

# Fallback domain for a classifier trained without any labels.
UNKNOWN_DOMAIN = "unknown"
# Number of feature hashing buckets, which bounds the model size regardless of corpus size.
_N_BUCKETS = 2**16


@dataclass(frozen=True)
class DomainClassifier:
    """``weights`` has a row per word ``bucket`` with a ``log_likelihoods`` entry per domain."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def _words() -> Column:
    return regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)


def _hash_word_bucket() -> Column:
    return when(isnotnull("word"), pmod(xxhash64("word"), _N_BUCKETS)).alias("bucket")


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train on at most ``max_examples`` documents labelled in ``labels(doc_id, domain)``."""
    sample = checkpoint(sample_labels(docs, labels, "domain", max_examples))
    n_examples = dict(sorted(sample.groupBy("label").count().collect())) or {
        UNKNOWN_DOMAIN: 1
    }
    domains = list(n_examples)
    words = join_texts(sample, docs).select("label", explode(_words()).alias("word"))
    smoothed_counts = array(
        *(count_if(col("label") == domain) + 0.5 for domain in domains)
    )
    counts = checkpoint(
        words.groupBy(_hash_word_bucket()).agg(smoothed_counts.alias("counts"))
    )
    count_cols = [col("counts")[i] for i in range(len(domains))]
    totals = counts.agg(*map(F.sum, count_cols)).first()
    log_likelihoods = array(
        *(log(count / lit(total)) for count, total in zip(count_cols, totals))
    )
    return DomainClassifier(
        domains,
        log_priors=[
            math.log(n / sum(n_examples.values())) for n in n_examples.values()
        ],
        weights=counts.select("bucket", log_likelihoods.alias("log_likelihoods")),
    )


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return ``(doc_id, source, n_tokens, posteriors)``, with one probability per domain.

    Tokens are words. They are far from independent, so the summed log-likelihood is divided by the
    square root of the word count. A text with no known words gets the priors. Rows with the same id
    and source, including nulls, are aggregated into one document. Only the partial sums are
    shuffled, not the words.
    """
    words = docs.select("doc_id", "source", explode_outer(_words()).alias("word"))
    weighted = words.select("*", _hash_word_bucket()).join(
        broadcast(classifier.weights), "bucket", "left"
    )
    length_norm = sqrt(greatest(F.count("word"), lit(1)))
    log_scores = [
        zeroifnull(F.sum(col("log_likelihoods")[i])) / length_norm + log_prior
        for i, log_prior in enumerate(classifier.log_priors)
    ]
    doc_scores = weighted.groupBy("doc_id", "source").agg(
        F.count("word").alias("n_tokens"), array(*log_scores).alias("evidence")
    )
    exp_scores = transform("evidence", lambda x: exp(x - array_max("evidence")))
    posteriors = aggregate(
        exp_scores,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(exp_scores, lambda x: x / total),
    )
    return doc_scores.select(
        "doc_id", "source", "n_tokens", posteriors.alias("posteriors")
    )
