"""Queries that run each corpus operator with standard parameters on a directory of full tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_zip,
    col,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from ledgersync.functions.columns import alias_columns
from ledgersync.llm import bpe, mixing, quality_ranker
from ledgersync.llm.domains import train_domain_classifier
from ledgersync.llm.frames import is_in_fold
from ledgersync.llm.inner_products import quantize, top_inner_products
from ledgersync.llm.language_model import train_language_model, score_documents
from ledgersync.llm.main_text import extract_main_text, fit_block_weights
from ledgersync.llm.personal_data import (
    CERTAIN_KINDS,
    find_personal_data,
    train_span_classifier,
)
from ledgersync.llm.quality_rules import apply_quality_rules, learn_rules
from ledgersync.llm.simhash import cluster_near_duplicates
from ledgersync.llm.spans import format_spans
from ledgersync.llm.toxicity import train_toxicity_model, score_toxicity

VOCABULARY_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, filter result and first matching learned rule, if any."""
    docs = read(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_rules(docs, read(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read(spark, data_dir, "documents")
    held_out = is_in_fold(2, n_folds=7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, training on the labels of four of five folds."""
    docs = read(spark, data_dir, "documents")
    held_out = is_in_fold(0, n_folds=5)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    ranker = quality_ranker.train_ranker(
        docs, quality_ranker.build_preference_pairs(docs, labels)
    )
    strengths = quality_ranker.compute_strengths(docs, ranker)
    reject_share = quality_ranker.find_best_reject_fraction(strengths, labels)
    scored = quality_ranker.classify_by_quantile(strengths, reject_share)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded text.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocabulary_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary = bpe.load_vocabulary(vocabulary_dir / VOCABULARY_FILE)
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": sha2(bpe.decode("token_ids", vocabulary), 256),
    }
    return docs.withColumn("token_ids", bpe.encode("text", vocabulary)).withColumns(
        digests
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and round-tripped text."""
    encoded = with_tokens(read(spark, data_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def build_balanced_mixture(docs: DataFrame) -> mixing.Mixture:
    """Fit sampling rates that allocate tokens by the square root of each group's size.

    The total token count is preserved. The groups are the sources and the languages, which are
    predicted by a classifier trained on the ``lang`` tags.
    """
    classifier = train_domain_classifier(
        docs, docs.select("doc_id", col("lang").alias("domain"))
    )
    corpus = mixing.profile_corpus(docs, classifier)
    return mixing.fit_mixture(corpus, mixing.compute_temperature_targets(corpus))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate, copies, domain posteriors and group token targets."""
    mixture = build_balanced_mixture(read(spark, data_dir, "documents"))
    memberships = arrays_zip(
        col("posteriors").alias("share"),
        lit(list(mixture.domains)).alias("domain"),
        lit([target for target, _ in mixture.domains.values()]).alias("target"),
    )
    top_domain = array_max(memberships)["domain"]
    enriched = mixture.rates.withColumns(
        {"posteriors": memberships, "domain": top_domain}
    )
    return enriched.select(*enriched.drop("source_target").columns, "source_target")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in ``CERTAIN_KINDS``."""
    docs = read(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    summary = {
        f"n_{kind}": size(filter_spans(kind)).cast("long") for kind in CERTAIN_KINDS
    }
    summary["base_sha256"] = sha2(format_spans(filter_spans(*CERTAIN_KINDS)), 256)
    summary["spans"] = format_spans(col("spans"))
    return find_personal_data(docs, train_span_classifier(docs)).select(
        "doc_id", *alias_columns(summary)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1, training on the labels of four of five folds."""
    docs = read(spark, data_dir, "documents")
    held_out = is_in_fold(0, n_folds=5)
    model = train_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_weights(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by quantised inner product for every 50th embedding."""
    vector = quantize("embedding", scale=256).alias("vector")
    items = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(items.filter(col("vec_id") % 50 == 0), items, k=5)
