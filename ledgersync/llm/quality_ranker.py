"""Document quality ranking from pairwise preferences, with a quantile cutoff.

In the Bradley-Terry model, document A is preferred to document B with probability
sigmoid(strength_A - strength_B). Strength is linear in the text features, so fitting reduces to
logistic regression on the pairwise feature differences.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    when,
    xxhash64,
)

from ledgersync.functions.columns import alias_columns
from ledgersync.llm.frames import MAX_EXAMPLES, sample_labels, join_texts
from ledgersync.llm.logistic import fit_logistic
from ledgersync.llm.text_statistics import (
    RATIOS,
    compute_text_counts,
    compute_text_ratios,
)
from ledgersync.session import as_table

# Score of a document exactly at the cutoff.
SCORE_THRESHOLD = 0.3
MAX_PAIRS = 50_000
# Ratios are clipped to this many standard deviations from their median.
_MAX_Z_SCORE = 3.0
# Ratios of short texts are noisy, so they are shrunk. A text with this many words gets half weight.
_SHRINKAGE_WORDS = 20
# Histogram bins per unit of strength. Quantiles are exact at this resolution.
_GRID_RESOLUTION = 64


@dataclass(frozen=True)
class Ranker:
    """Per-ratio median, standard deviation, and weights for deviations above and below the median."""

    centres: np.ndarray
    spreads: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Return the Bradley-Terry strength, which is 0 for median ratios and null or empty text."""
        counts = compute_text_counts(text)
        total = lit(0.0)
        for i, ratio in enumerate(compute_text_ratios(counts).values()):
            z_score = (ratio - float(self.centres[i])) / float(self.spreads[i])
            weight = when(z_score > 0, float(self.above[i])).otherwise(
                float(self.below[i])
            )
            total += weight * least(F.abs(z_score), lit(_MAX_Z_SCORE))
        return total * _shrinkage_factor(counts)


def _shrinkage_factor(counts: Column) -> Column:
    return counts["n_words"] / (counts["n_words"] + _SHRINKAGE_WORDS)


def build_preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_rounds: int = 4,
) -> DataFrame:
    """Build ``(winner, loser)`` id pairs from at most ``max_examples`` labelled documents.

    Each document is paired at least ``n_rounds`` times with a random document of the opposite
    ``labels.quality``. The document labelled 1 is the winner.
    """
    sample = sample_labels(docs, labels, "quality", max_examples).toArrow().to_pandas()
    ids_by_label = [
        sample.doc_id[sample.label == label].to_numpy(np.int64) for label in (1, 0)
    ]
    n_pairs = max(map(len, ids_by_label)) if all(map(len, ids_by_label)) else 0
    rng = np.random.default_rng(0)
    pair_columns = [
        np.concatenate(
            [np.resize(rng.permutation(ids), n_pairs) for _ in range(n_rounds)]
        )
        for ids in ids_by_label
    ]
    return docs.sparkSession.createDataFrame(
        pa.table(pair_columns, names=["winner", "loser"])
    )


def train_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Train a ranker on at most ``max_pairs`` ``(winner, loser)`` id pairs, sampled by hash.

    Pairs with a null or unknown id are ignored. With no pairs, all documents get equal strength.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs)
    doc_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id")).distinct()
    counts = compute_text_counts("text")
    feature_cols = alias_columns(
        {"trust": _shrinkage_factor(counts), **compute_text_ratios(counts)}
    )
    examples = (
        join_texts(doc_ids, docs).select("doc_id", *feature_cols).toArrow().to_pandas()
    )
    if examples.empty:
        zeros = np.zeros(len(RATIOS))
        return Ranker(zeros, zeros + 1, zeros, zeros)
    return _fit(examples.set_index("doc_id").sort_index(), pairs.toArrow().to_pandas())


def _fit(examples: pd.DataFrame, pairs: pd.DataFrame) -> Ranker:
    ratios = examples[list(RATIOS)].to_numpy()
    medians = np.median(ratios, axis=0)
    stddevs = np.maximum(ratios.std(axis=0), 0.01)
    z_scores = (ratios - medians) / stddevs
    features = (
        np.hstack([z_scores, -z_scores]).clip(0, _MAX_Z_SCORE)
        * examples[["trust"]].to_numpy()
    )
    winners, losers = (
        examples.index.get_indexer(pairs[column]) for column in ("winner", "loser")
    )
    is_valid = (winners >= 0) & (losers >= 0)
    weights = fit_logistic(
        features[winners[is_valid]] - features[losers[is_valid]], targets=1.0
    )
    return Ranker(medians, stddevs, *np.split(weights, 2))


def compute_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Materialize ``(doc_id, strength)`` for each row, computed from its full, untruncated text.

    Duplicate rows and null ids are preserved, and other columns are ignored. Empty input gives
    empty output.
    """
    return as_table(docs.select("doc_id", ranker.strength("text").alias("strength")))


def find_best_reject_fraction(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the corpus quantile whose cutoff minimises errors against ``labels.quality``.

    Ties go to the cutoff nearest the midpoint of the tied range. Returns 0 without junk labels.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    conditions = {"n_junk": col("quality") == 0, "n_good": col("quality") == 1}
    cumulative = _cumulative_counts_by_cutoff(
        strengths.join(doc_labels, "doc_id", "left"), **conditions
    )
    if not cumulative.n_junk.any():
        return 0.0
    net_errors = cumulative.n_good - cumulative.n_junk
    best = cumulative[net_errors == net_errors.min()]
    midpoint = (best.cut.min() + best.cut.max()) / 2
    return float(best.share[(best.cut - midpoint).abs().idxmin()])


def classify_by_quantile(strengths: DataFrame, reject_share: float) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 0 for the bottom ``reject_share``, else 1.

    The score increases with strength and equals ``SCORE_THRESHOLD`` at the cutoff. Ties at the
    cutoff all pass, so the rejected fraction never exceeds ``reject_share``.
    """
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    cumulative = _cumulative_counts_by_cutoff(strengths)
    cutoff = float(cumulative.cut[cumulative.share <= reject_share].max())
    log_odds = (
        col("strength") - cutoff + math.log(SCORE_THRESHOLD / (1 - SCORE_THRESHOLD))
    )
    score = 1 / (1 + exp(-log_odds))
    return strengths.withColumns(
        {"score": score, "predicted": (score >= SCORE_THRESHOLD).cast("int")}
    )


def _cumulative_counts_by_cutoff(
    strengths: DataFrame, **conditions: Column
) -> pd.DataFrame:
    """Return cutoffs around each non-empty bin, with the ``share`` and counts of rows below them.

    The ranker's weights bound the strength, and therefore the number of bins collected.
    """
    counts = {
        name: count_if(cond) for name, cond in {"n": lit(True), **conditions}.items()
    }
    by_bin = strengths.groupBy(floor(col("strength") * _GRID_RESOLUTION).alias("step"))
    histogram = by_bin.agg(*alias_columns(counts)).toArrow().sort_by("step").to_pandas()
    centres = (histogram.step.to_numpy() + 0.5) / _GRID_RESOLUTION
    padded = np.concatenate(
        [[centres.min(initial=0) - 2], centres, [centres.max(initial=0) + 2]]
    )
    cumulative = pd.DataFrame(
        {name: np.append(0, histogram[name].cumsum()) for name in counts}
    )
    return cumulative.assign(
        cut=(padded[:-1] + padded[1:]) / 2,
        share=cumulative.n / max(cumulative.n.max(), 1),
    )
