"""Text classification for predicting account types and income accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    nullif,
    sha1,
    struct,
    trim,
    when,
)

from ledgersync.functions.text import to_lower_case, words
from ledgersync.functions.times import start_of_day
from ledgersync.learning.splits import TRAINING_CUTOFF, is_held_out
from ledgersync.operators.joins import (
    skew_join,
    materialize_with_join_hint,
    union_by_name,
)
from ledgersync.session import (
    as_table,
    checkpoint,
    run_concurrently,
    repartition_for_fanout,
)

# Smoothing pseudo-counts per word: a constant plus a fraction of its count, distributed by prior.
# This limits the weight of a single text and keeps an unseen common word from ruling out a label.
_IMAGINED_TEXTS, _IMAGINED_SHARE = 1.0, 0.2
# Minimum bookings of a description to the same account needed to override the classifier.
_MIN_OCCURRENCES = 2
# A word is common if it accounts for at least 1/N of all occurrences, so at most N words qualify.
_MAX_COMMON_WORDS = 10_000


def _words() -> Column:
    """Return the distinct words of ``text``, plus an empty-string sentinel used to count labels."""
    return array_append(array_distinct(words(to_lower_case("text"), r"\p{L}")), "")


def _compute_word_evidence(examples: DataFrame) -> DataFrame:
    """Return ``(word, label, prior, evidence, is_common)`` for each observed word-label pair.

    ``evidence`` is the word's contribution to the label's log-odds, relative to labels that never
    occur with the word.
    """
    occurrences = examples.select("label", explode(_words()).alias("word"))
    counts = as_table(occurrences.groupBy("word", "label").count())
    word_counts, label_counts = (
        counts.filter(condition) for condition in ("word != ''", "word = ''")
    )
    prior = col("count") / label_counts.select(F.sum("count")).scalar()
    priors = label_counts.select("label", prior.alias("prior"))
    pseudo_count = (_IMAGINED_TEXTS + _IMAGINED_SHARE * F.sum("count")).alias(
        "imagined"
    )
    totals = word_counts.groupBy("word").agg(
        pseudo_count, F.sum("count").alias("total")
    )
    smoothed = skew_join(
        skew_join(word_counts, totals, "word"),
        materialize_with_join_hint(priors),
        "label",
    )
    n_words = word_counts.select(F.sum("count")).scalar()
    is_common = (col("total") * _MAX_COMMON_WORDS >= n_words).alias("is_common")
    evidence = log1p(col("count") / (col("imagined") * col("prior"))).alias("evidence")
    # Among labels with no evidence only the most frequent can win, so add it for every text.
    fallback = priors.orderBy(desc("prior"), "label").limit(1)
    return smoothed.select("word", "label", "prior", evidence, is_common).union(
        fallback.select(lit(""), "label", "prior", lit(0.0), lit(True))
    )


def _join_word_evidence(examples: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """Return ``(key, label, prior, evidence)`` for the words in ``texts``, partitioned by ``key``.

    Rare words make the model too large to broadcast, while common words would skew a shuffle by
    word, each sending most texts to a single task. Common words are therefore joined and summed
    within each text's partition, and only rare words are shuffled.
    """
    model, tokenized = run_concurrently(
        texts.sparkSession,
        lambda: as_table(_compute_word_evidence(examples)),
        lambda: as_table(texts.select(key, _words().alias("words"))),
    )
    common_words = model.filter("is_common")
    rare_words = model.filter("NOT is_common")
    common_lookup, fanouts = run_concurrently(
        texts.sparkSession,
        lambda: materialize_with_join_hint(common_words),
        lambda: materialize_with_join_hint(
            common_words.groupBy("word").agg(count("*").alias("n_labels"))
        ),
    )
    word = explode("words").alias("word")
    occurrences = tokenized.select(key, word).join(fanouts, "word", "left")
    estimated_rows = (
        occurrences.agg(F.sum(coalesce("n_labels", lit(1)))).first()[0] or 0
    )
    common_matches = (
        repartition_for_fanout(tokenized, key, n_rows=estimated_rows)
        .select(key, word)
        .join(common_lookup, "word")
    )
    common_sums = common_matches.groupBy(key, "label", "prior").agg(
        F.sum("evidence").alias("evidence")
    )
    rare_matches = occurrences.filter(isnull("n_labels")).join(rare_words, "word")
    return repartition_for_fanout(
        union_by_name([common_sums, rare_matches.select(common_sums.columns)]),
        key,
        n_rows=estimated_rows,
    )


def classify_texts(examples: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """Train on ``(text, label)`` examples and add ``predicted`` and ``confidence`` to ``texts``.

    The naive Bayes model is stored as a table of word-label pairs and joined to the texts by word.
    ``key`` must be unique in ``texts``. Both columns are null if ``examples`` is empty.
    """
    evidence = _join_word_evidence(examples, texts, key)
    score = (log("prior") + F.sum("evidence")).alias("score")
    scored = evidence.groupBy(key, "label", "prior").agg(score)
    max_score = F.max("score").over(Window.partitionBy(key))
    unscored_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("top"))
    normalizer = F.sum(exp(col("score") - col("top"))) + unscored_mass
    predictions = (
        scored.withColumn("top", max_score)
        .groupBy(key)
        .agg(
            max_by("label", struct(F.round("score", 9), "label")).alias("predicted"),
            (1 / normalizer).alias("confidence"),
        )
    )
    return texts.join(predictions, key, "left")


def predict_account_types(accounts: DataFrame) -> DataFrame:
    """Predict each account's type using only its name and description."""
    dataset = accounts.select(
        col("id").alias("account_id"),
        nullif(lower(trim("type")), lit("")).alias("label"),
        is_held_out("id").alias("held_out"),
        concat_ws("\n", "name", "description").alias("text"),
    )
    examples = dataset.filter(isnotnull("label") & ~col("held_out"))
    predictions = classify_texts(examples, dataset, "account_id").drop("text")
    return predictions.withColumnRenamed("predicted", "predicted_type")


def predict_income_accounts(
    entries: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the income account of each entry on or after the cutoff using only its description.

    A description booked repeatedly to the same account gets its most frequent account; all others
    use the text classifier. Entries are deduplicated by description first, so frequently sold items
    count only once.
    """
    is_training = col("entry_ts") < start_of_day(training_cutoff)
    dataset = entries.withColumns(
        {"text": coalesce("description", lit("")), "label": col("income_account")}
    )
    label_counts = (
        dataset.filter(is_training & isnotnull("label"))
        .groupBy("text", "label")
        .count()
    )
    most_frequent = F.max(struct("count", "label")).alias("usual")
    top_labels = checkpoint(label_counts.groupBy("text").agg(most_frequent))
    test_entries = dataset.filter(~is_training)
    texts = test_entries.select("text").distinct().withColumn("digest", sha1("text"))
    classified = classify_texts(
        top_labels.select("text", "usual.label"), texts, "digest"
    )
    has_min_support = col("usual.count") >= _MIN_OCCURRENCES
    predictions = classified.join(top_labels, "text", "left").select(
        "text",
        isnotnull("usual").alias("seen"),
        when(has_min_support, col("usual.label"))
        .otherwise(col("predicted"))
        .alias("predicted"),
    )
    return skew_join(test_entries, predictions, "text").select(
        "entry_id", "label", "seen", col("predicted").alias("predicted_account")
    )
