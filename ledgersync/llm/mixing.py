"""Fit sampling rates so that sources and domains reach their target shares of a corpus's tokens.

A document has full membership in its source and fractional membership in each domain, given by its
posteriors. Both kinds of *group* have a target, and a group's expected token count is the sum of
rate * tokens * membership. Projected gradient descent minimizes the squared errors, each
normalized by the size of its group.

A document's gradient is its memberships times one scalar per group. Its rate can therefore be
recomputed from the short history of those scalars, so each step is a single aggregation with no
per-document state. There can be as many sources as documents, so per-source state is kept in a
DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgersync.functions.columns import alias_columns, estimate_total_bytes
from ledgersync.llm.domains import DomainClassifier, predict_domain_posteriors
from ledgersync.llm.frames import unique_column_name
from ledgersync.operators.joins import broadcast_if_small, materialize_with_join_hint
from ledgersync.session import as_table

MAX_RATE = 4.0
# A document's memberships sum to 2, so this step size never increases the loss.
_SAFE_STEP_SIZE = 0.5
_MAX_STEP_SIZE = 1000.0


@dataclass(frozen=True)
class MixtureTargets:
    """Relative target weights for sources and domains. Unlisted domains get zero weight.

    ``sources`` is either a DataFrame with one ``(source, weight)`` row per source, or a mapping.
    Sources missing from a DataFrame get zero weight. Sources missing from a mapping, along with the
    null source, share the weight of its ``None`` key in proportion to their token counts.
    """

    sources: DataFrame | Mapping[str | None, float]
    domains: Mapping[str, float]


@dataclass(frozen=True)
class CorpusProfile:
    """Input for mixing: the materialized ``predict_domain_posteriors`` output and domain names."""

    members: DataFrame
    domains: Sequence[str]


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and the token counts they are expected to produce.

    ``rates`` has the corpus's members with ``rate``, ``n_copies`` and ``source_target`` added.
    ``sources`` has per-source token counts as ``(source, target, expected)``, and ``domains`` maps
    each domain to its ``(target, expected)`` pair.
    """

    rates: DataFrame
    sources: DataFrame
    domains: dict[str, tuple[float, float]]

    @cached_property
    def tokens(self) -> dict[tuple[str, str | None], tuple[float, float]]:
        """Target and expected tokens keyed by ``("source" or "domain", name)``.

        Intended for inspection. Collects one row per source to the driver.
        """
        domains = {("domain", name): pair for name, pair in self.domains.items()}
        return domains | {
            ("source", row.source): row[1:] for row in self.sources.collect()
        }


def profile_corpus(docs: DataFrame, classifier: DomainClassifier) -> CorpusProfile:
    """Classify each full text once and materialize the result. ``docs`` also needs a ``source``."""
    return CorpusProfile(
        as_table(predict_domain_posteriors(docs, classifier)), classifier.domains
    )


def compute_temperature_targets(
    corpus: CorpusProfile, exponent: float = 0.5
) -> MixtureTargets:
    """Return weights proportional to tokens ** ``exponent``, which upsamples small groups.

    Every source gets its own weight, including the null source.
    """
    tokens = col("n_tokens")
    weight = when(F.sum(tokens) > 0, F.sum(tokens) ** exponent).otherwise(0.0)
    domain_sizes = corpus.members.agg(
        _sum_by_domain(corpus, "posteriors", tokens)
    ).first()[0]
    return MixtureTargets(
        sources=corpus.members.groupBy("source").agg(weight.alias("weight")),
        domains={
            name: n**exponent if n else 0.0
            for name, n in zip(corpus.domains, domain_sizes)
        },
    )


def fit_mixture(
    corpus: CorpusProfile,
    targets: MixtureTargets,
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    tolerance: float = 1e-3,
    max_steps: int = 40,
    seed: int = 0,
) -> Mixture:
    """Fit rates between 0 and ``max_rate`` to yield ``total_tokens`` (default: the corpus size).

    Gradient descent stops once every group's error, or every group's change, is within
    ``tolerance`` relative to its size. Infeasible targets are approximated in the least-squares
    sense, and the weight of a group with no tokens is redistributed to the others. ``n_copies`` is
    the rate, stochastically rounded using a hash of the document ID. Empty texts also get rates but
    contribute no tokens, and identical texts from the same source get the same rate.
    """
    groups = _GroupStats(corpus, targets, total_tokens, max_rate)
    state, step_size = groups.first_point, 1.0
    for _ in range(max_steps):
        if state.worst_miss <= tolerance:
            break
        candidate = groups.step(state, step_size)
        if step_size > _SAFE_STEP_SIZE and candidate.loss > state.loss:
            step_size = max(step_size / 4, _SAFE_STEP_SIZE)
            continue
        state = candidate
        if state.largest_change <= tolerance * _SAFE_STEP_SIZE:
            break
        # Barzilai-Borwein (1988) step size.
        step_size = min(max(step_size * state.secant, _SAFE_STEP_SIZE), _MAX_STEP_SIZE)

    uniform_draw = pmod(xxhash64(lit(seed), "doc_id"), 2**40) / 2**40
    joined = _join_by_source(corpus.members, state.joinable_sources)
    rates = joined.withColumn(
        "rate", groups.rate(state.domain_moves, col("moves"))
    ).select(
        *corpus.members.columns,
        "rate",
        floor(col("rate") + uniform_draw).cast("int").alias("n_copies"),
        col("target").alias("source_target"),
    )
    return Mixture(
        rates,
        state.sources.select("source", "target", "expected"),
        dict(zip(corpus.domains, zip(groups.domain_targets, state.domain_tokens))),
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs`` ``n_copies`` times, keeping its original columns and ID.

    Duplicate rows are each repeated that many times, the join on ID and source is null-safe, and
    empty input produces empty output. Texts are shuffled only if the rates are too large to
    broadcast.
    """
    temp_col = unique_column_name(docs, "drawn")
    sampled = mixture.rates.filter(col("n_copies") > 0)
    sampled = materialize_with_join_hint(
        sampled.select(struct("doc_id", "source", "n_copies").alias(temp_col))
    )
    join_condition = [
        col(key).eqNullSafe(col(temp_col)[key]) for key in ("doc_id", "source")
    ]
    copy_index = explode(sequence(lit(1), col(temp_col)["n_copies"]))
    return (
        docs.join(sampled, join_condition)
        .withColumn(temp_col, copy_index)
        .drop(temp_col)
    )


def _sum_by_domain(
    corpus: CorpusProfile, array_col: str, multiplier: Column | float = 1.0
) -> Column:
    """Build an aggregate that sums each domain's element of ``array_col`` times ``multiplier``."""
    sums = (F.sum(col(array_col)[i] * multiplier) for i in range(len(corpus.domains)))
    return array(*map(zeroifnull, sums)).alias("by_domain")


def _join_by_source(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Null-safe join on ``source`` with a lookup table that has one row per source."""
    renamed = lookup_df.withColumnRenamed("source", "_source")
    return df.join(renamed, col("source").eqNullSafe(col("_source")), how).drop(
        "_source"
    )


def _with_weights(
    sizes: DataFrame, weights: DataFrame | Mapping[str | None, float]
) -> DataFrame:
    """Add a ``weight`` column to the per-source sizes. Sources with no tokens get zero weight."""
    fallback_weight = 0.0
    if isinstance(weights, Mapping):
        rows = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        fallback_weight = weights.get(None, 0.0)
        weights = sizes.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
    joined = _join_by_source(sizes, weights.select("source", "weight"), "left")
    size = col("size")
    if fallback_weight:
        fallback_weight /= (
            joined.filter(isnull("weight")).agg(F.sum(size)).first()[0] or 1
        )
    weight = when(size > 0, coalesce("weight", size * fallback_weight)).otherwise(0.0)
    return joined.withColumn("weight", weight)


@dataclass(frozen=True)
class _DescentState:
    """Gradient descent state after a number of steps, including the change from the last step.

    ``sources`` has each source's ``size``, ``target``, update history (``moves``), ``expected``
    tokens and relative error (``miss``). ``secant`` is the best size for the next step, as a
    multiple of the previous step size.
    """

    sources: DataFrame
    n_bytes: int
    domain_moves: list[list[float]]
    domain_tokens: list[float]
    domain_misses: list[float]
    loss: float
    worst_miss: float
    largest_change: float
    secant: float

    @property
    def joinable_sources(self) -> DataFrame:
        return broadcast_if_small(self.sources, self.n_bytes)


class _GroupStats:
    """Sizes and targets of all groups, held in lists for domains and in a DataFrame for sources."""

    def __init__(
        self,
        corpus: CorpusProfile,
        targets: MixtureTargets,
        total_tokens: float | None,
        max_rate: float,
    ) -> None:
        self._corpus = corpus
        self._max_rate = float(max_rate)
        sizes = self._drawn(corpus.members, lit(1.0)).withColumnRenamed(
            "expected", "size"
        )
        sources = as_table(_with_weights(sizes, targets.sources))
        totals = map(zeroifnull, (F.sum("size"), F.sum("weight"), F.min("weight")))
        summary = sources.agg(*totals, _sum_by_domain(corpus, "by_domain")).first()
        n_tokens, total_source_weight, min_source_weight, self._domain_sizes = summary
        weights = [
            targets.domains.get(name, 0.0) if size else 0.0
            for name, size in zip(corpus.domains, self._domain_sizes)
        ]
        weight_stats = {
            "domain": (min(weights), sum(weights)),
            "source": (min_source_weight, total_source_weight),
        }
        for group_type, (min_weight, total_weight) in weight_stats.items():
            if min_weight < 0 or (n_tokens and not total_weight):
                raise ValueError(
                    f"{group_type} weights are negative, or name nothing that has text"
                )

        token_budget = n_tokens if total_tokens is None else total_tokens
        self._start = float(min(token_budget / n_tokens if n_tokens else 1.0, max_rate))
        self.domain_targets = [
            token_budget * weight / (sum(weights) or 1) for weight in weights
        ]
        initial_columns = {
            "target": token_budget * col("weight") / (total_source_weight or 1),
            "moves": array().cast("array<double>"),
            "slope": lit(0.0),
            "expected": self._start * col("size"),
            "by_domain": transform("by_domain", lambda tokens: self._start * tokens),
        }
        self.first_point = self._point(
            sources.withColumns(initial_columns), [], [0.0] * len(weights)
        )

    def step(self, state: _DescentState, step_size: float) -> _DescentState:
        """Take one descent step and return the new state. The gradient is the relative errors."""
        domain_updates = [
            *state.domain_moves,
            [step_size * error for error in state.domain_misses],
        ]
        source_updates = array_append("moves", step_size * col("miss"))
        members = _join_by_source(self._corpus.members, state.joinable_sources)
        expected_tokens = self._drawn(
            members, self.rate(domain_updates, source_updates)
        )
        updated_sources = state.joinable_sources.select(
            "source",
            "size",
            "target",
            source_updates.alias("moves"),
            col("miss").alias("slope"),
        )
        sources = as_table(_join_by_source(expected_tokens, updated_sources))
        return self._point(sources, domain_updates, state.domain_misses)

    def rate(self, domain_updates: list[list[float]], source_updates: Column) -> Column:
        """Compute a document's rate by replaying the updates, clipping to the range after each."""

        def combine_updates(domain_update: Column, source_update: Column) -> Column:
            domain_ids = range(len(self._corpus.domains))
            return sum(
                (col("posteriors")[i] * domain_update[i] for i in domain_ids),
                source_update,
            )

        def apply_update(rate: Column, update: Column) -> Column:
            return least(greatest(rate - update, lit(0.0)), lit(self._max_rate))

        updates = zip_with(
            lit(domain_updates).cast("array<array<double>>"),
            source_updates,
            combine_updates,
        )
        return aggregate(updates, lit(self._start), apply_update)

    def _drawn(self, members: DataFrame, rate: Column) -> DataFrame:
        """Sum the expected tokens per source in a single pass over all documents.

        Tasks pre-aggregate before the shuffle, so a very large source does not cause skew.
        """
        by_domain = _sum_by_domain(self._corpus, "posteriors", col("drawn"))
        doc_tokens = members.withColumn("drawn", rate * col("n_tokens"))
        return doc_tokens.groupBy("source").agg(
            F.sum("drawn").alias("expected"), by_domain
        )

    def _point(
        self,
        sources: DataFrame,
        domain_updates: list[list[float]],
        prev_errors: list[float],
    ) -> _DescentState:
        """Aggregate metrics over all groups into a descent state.

        The errors before the last step are in ``slope`` for sources and ``prev_errors`` for domains.
        """
        size = col("size")
        error = col("miss")
        prev_error = col("slope")
        excess = col("expected") - col("target")
        change = prev_error - error
        sources = sources.withColumn("miss", zeroifnull(try_divide(excess, size)))
        metrics = {
            "n_bytes": estimate_total_bytes(),
            "loss": F.sum(error * error * size),
            "worst_miss": F.max(F.abs(error)),
            "largest_change": F.max(F.abs(change)),
            "descent": F.sum(prev_error * change * size),
            "curvature": F.sum(change * change * size),
        }
        metrics = {name: zeroifnull(metric) for name, metric in metrics.items()}
        summary = sources.agg(
            *alias_columns(metrics), _sum_by_domain(self._corpus, "by_domain")
        ).first()

        def weighted_dot(left: Sequence[float], right: Sequence[float]) -> float:
            return math.fsum(
                a * b * n for a, b, n in zip(left, right, self._domain_sizes)
            )

        domain_stats = zip(summary.by_domain, self.domain_targets, self._domain_sizes)
        errors = [
            (expected - target) / (n or 1) for expected, target, n in domain_stats
        ]
        changes = [before - after for before, after in zip(prev_errors, errors)]
        curvature = summary.curvature + weighted_dot(changes, changes)
        return _DescentState(
            sources,
            summary.n_bytes,
            domain_updates,
            summary.by_domain,
            errors,
            loss=summary.loss + weighted_dot(errors, errors),
            worst_miss=max(summary.worst_miss, *map(abs, errors)),
            largest_change=max(summary.largest_change, *map(abs, changes)),
            secant=(summary.descent + weighted_dot(prev_errors, changes))
            / (curvature or 1),
        )
