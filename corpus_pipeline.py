"""Corpus preprocessing pipeline: filter, deduplicate, mask PII, resample and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the columns of ``docs``. ``sf_dir`` contains the ``documents`` and ``labels`` tables.

Every stage reads untruncated texts, passes extra columns through regardless of their names, and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgersync.llm.mixing import resample
from ledgersync.llm.personal_data import train_span_classifier, mask_personal_data
from ledgersync.llm.quality_rules import filter_low_quality, learn_rules
from ledgersync.llm.queries import build_balanced_mixture, read, with_tokens
from ledgersync.llm.simhash import drop_near_duplicates
from ledgersync.session import as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by the decision list learned from the labels.

    Null and empty texts are dropped. Duplicate rows share one outcome, and other nulls are ignored.
    """
    return filter_low_quality(docs, learn_rules(docs, read(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates: the document with the smallest id.

    Null and empty texts form a single group. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and has a null length.
    """
    masked_df = mask_personal_data(docs, train_span_classifier(docs))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages and upsample small ones. Copies keep their original id.

    A null source is its own group, a null language is inferred, and an empty text has zero weight.
    """
    return resample(docs, build_balanced_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and add digests of the ids and of the decoded text.

    All rows are kept. A null or empty text has no ids. New columns overwrite any of the same name.
    """
    return with_tokens(docs).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("personal_data", mask),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs
