"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

# Default maximum number of labelled documents used to train a classifier.
MAX_EXAMPLES = 10_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of queries built and run in this context as soon as they finish.

    Spark otherwise keeps them until garbage collection. Intended for results that are persisted anyway.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, label)`` for at most ``max_examples`` of ``docs``, sampled by id hash.

    Null ids and labels are ignored. If an id has several labels, the smallest is used.
    """
    deduped_labels = (
        labels.groupBy("doc_id").agg(F.min(label_col).alias("label")).dropna()
    )
    matched_labels = deduped_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a sample small enough to broadcast, keeping the maximum text per id."""
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(sample.columns).agg(F.max("text").alias("text"))
