"""Probabilistic record linkage of CRM accounts to ledger customers, using only name and address.

Candidate pairs come from *blocking keys*: the name and address fields that an account shares with a
customer. Each pair gets an agreement pattern over four fields, and existing links are used to
estimate how often each pattern is a true match (Fellegi and Sunter 1969).

A block, such as a town, yields the cross product of its accounts and customers. All pairs are
compared, but only within the task that processes their tile: once to count patterns and once to
select the best match. Pairs are never shuffled or persisted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgersync.functions.addresses import get_address_parts
from ledgersync.functions.edits import compute_edit_distances
from ledgersync.functions.text import LETTER_OR_DIGIT, match_key
from ledgersync.learning.splits import is_held_out
from ledgersync.operators.joins import (
    last_per_key,
    skew_join,
    build_packed_tiles,
    null_salted_join,
)
from ledgersync.operators.links import JOIN_KEY, with_number_key, with_ref
from ledgersync.presets import CUSTOMER_LINK
from ledgersync.session import checkpoint, run_concurrently, repartition_for_fanout

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Interchangeable spellings in German names and streets: ß or ss, ü or ue, Straße or Str.
_SHARP_S = ("ß", "ss")
_OPTIONAL_LETTERS = r"e(?<=[aou]e)|asse(?<=strasse)\b"

# Compared fields: first word of the company name, full name, street, and postal code with city.
_MATCH_FIELDS = ("brand", "name", "street", "place")
_AGREEMENT_LEVELS = 5
_N_PATTERNS = _AGREEMENT_LEVELS ** len(_MATCH_FIELDS)
# Smoothing pseudo-count: below this many observations, similarity outweighs a pattern's match rate.
_PRIOR_WEIGHT = 2
# Maximum number of pairs a task holds in memory at a time.
_PAIR_BATCH_SIZE = 2**15


class _CandidatePairs(NamedTuple):
    """Candidate pairs, as indices ``i`` into ``accounts`` and ``j`` into ``firms``, with agreement."""

    accounts: pa.StructArray
    firms: pa.StructArray
    i: np.ndarray
    j: np.ndarray
    pattern: np.ndarray
    similarity: np.ndarray


def suggest_links(
    accounts: DataFrame, customers: DataFrame, min_score: float = 0.1
) -> DataFrame:
    """Return each account with its linked customer as ``label``, a ``suggested_guid`` and a ``score``.

    The score estimates the probability that the suggestion is correct. Labels of ``held_out``
    accounts are excluded from training so that they can be used for evaluation.
    """
    street, postal_code, city, _, _ = get_address_parts("billing").values()
    crm_records = accounts.select(
        "id", "name", street, concat_ws(" ", postal_code, city)
    )
    name_variant = explode(array_distinct(array("name", "addr_name")))
    ledger_records = customers.select("guid", name_variant, "addr_addr1", "addr_addr2")
    labels, account_profiles, customer_profiles = run_concurrently(
        accounts.sparkSession,
        lambda: checkpoint(_build_labels(accounts, customers)),
        lambda: checkpoint(_build_profiles(crm_records, "account_id")),
        lambda: checkpoint(_build_profiles(ledger_records, "guid")),
    )
    training = labels.filter(isnotnull("label") & ~col("held_out")).drop("held_out")
    tiles = checkpoint(
        _build_candidate_tiles(
            account_profiles.join(training, "account_id", "left"), customer_profiles
        )
    )
    best_per_tile = _select_best_matches(
        tiles, *_count_pattern_outcomes(tiles), min_score
    )
    best_matches = last_per_key(
        best_per_tile, "account_id", ["score", "suggested_guid"]
    )
    return labels.join(best_matches, "account_id", "left")


def _build_labels(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    customers_by_key = with_number_key(customers, CUSTOMER_LINK).groupBy(JOIN_KEY)
    labels_by_key = customers_by_key.agg(
        when(count("*") == 1, F.min("guid")).alias("label")
    )
    labelled = null_salted_join(
        with_ref(accounts, CUSTOMER_LINK), labels_by_key, JOIN_KEY, "id"
    )
    return labelled.select("id", "label", is_held_out("id")).toDF(
        "account_id", "label", "held_out"
    )


def _build_profiles(records: DataFrame, key: str) -> DataFrame:
    """Normalize rows of key, name, street and place into ``(key, profile)``."""
    text_columns = _MATCH_FIELDS[1:]
    normalized = {
        column: replace(match_key(column), *map(lit, _SHARP_S))
        for column in text_columns
    }
    noise_regex = f"[^{LETTER_OR_DIGIT}]+|{_OPTIONAL_LETTERS}"
    profile = struct(
        *(
            regexp_replace(field, noise_regex, "").alias(field)
            for field in _MATCH_FIELDS
        )
    )
    return (
        repartition_for_fanout(records.toDF(key, *text_columns).fillna(""), key)
        .withColumns(normalized)
        .withColumn("brand", regexp_extract("name", f"[{LETTER_OR_DIGIT}]+", 0))
        .select(key, profile.alias("profile"))
    )


def _build_blocking_keys() -> Column:
    """Return an array with one hash per non-empty ``profile`` field."""
    values = {field: col("profile")[field] for field in _MATCH_FIELDS}
    blocking_keys = [
        when(value != "", xxhash64(lit(field), value))
        for field, value in values.items()
    ]
    return array_compact(array(*blocking_keys))


def _explode_blocking_keys(rows: DataFrame) -> DataFrame:
    """Explode ``clues`` to one row per blocking key (``clue``), with smaller keys in ``earlier``."""
    with_sorted_keys = rows.withColumn("clues", sort_array("clues"))
    exploded = with_sorted_keys.select(
        "*", posexplode("clues").alias("n_earlier", "clue")
    )
    return exploded.withColumn("earlier", F.slice("clues", 1, "n_earlier")).drop(
        "clues", "n_earlier"
    )


def _build_candidate_tiles(
    account_profiles: DataFrame, customer_profiles: DataFrame
) -> DataFrame:
    """Build tiles that pair each account with every customer that shares a blocking key.

    Frequent keys are kept: a good match on a rare key does not rule out a better one on a frequent
    key. Only an account that exactly matches a customer on every field is blocked on that customer
    alone.
    """
    distinct_profiles = checkpoint(
        customer_profiles.groupBy("profile").agg(F.min("guid").alias("guid"))
    )
    is_complete = least(*(f"profile.{field}" for field in _MATCH_FIELDS)) != ""
    with_exact_match = skew_join(
        account_profiles, distinct_profiles.filter(is_complete), "profile"
    )
    guid_key = array(xxhash64("guid"))
    account_keys = when(isnull("guid"), _build_blocking_keys()).otherwise(guid_key)
    customer_keys = array_union(flatten(collect_list(_build_blocking_keys())), guid_key)
    keys_by_guid = (
        repartition_for_fanout(distinct_profiles, "guid")
        .groupBy("guid")
        .agg(customer_keys.alias("clues"))
    )
    sides = run_concurrently(
        account_profiles.sparkSession,
        lambda: checkpoint(
            with_exact_match.withColumn("clues", account_keys).drop("guid")
        ),
        lambda: checkpoint(customer_profiles.join(keys_by_guid, "guid")),
    )
    return build_packed_tiles(*map(_explode_blocking_keys, sides), "clue")


def _count_pattern_outcomes(tiles: DataFrame) -> np.ndarray:
    """Count candidate pairs and true matches per agreement pattern, over the labelled accounts."""

    def count_patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts, match_counts = np.zeros((2, _N_PATTERNS), np.int64)
        for accounts, customers, i, j, pattern, _ in _compare_candidates(
            batches, only_labelled=True
        ):
            is_match = _are_equal(
                accounts.field("label"), customers.field("guid"), i, j
            )
            pair_counts += np.bincount(pattern, minlength=_N_PATTERNS)
            match_counts += np.bincount(pattern[is_match], minlength=_N_PATTERNS)
        yield pa.record_batch(
            {
                "pattern": np.arange(_N_PATTERNS),
                "seen": pair_counts,
                "right": match_counts,
            }
        )

    partial_counts = tiles.mapInArrow(
        count_patterns, "pattern long, seen long, right long"
    )
    totals = np.zeros((2, _N_PATTERNS), np.int64)
    for pattern, *counts in (
        partial_counts.groupBy("pattern").sum("seen", "right").take(_N_PATTERNS)
    ):
        totals[:, pattern] = counts
    return totals


def _select_best_matches(
    tiles: DataFrame, seen: np.ndarray, right: np.ndarray, min_score: float
) -> DataFrame:
    """Return each account's top customer per tile that reaches ``min_score``.

    ``seen`` and ``right`` are the pair and true-match counts per pattern. Ties are broken by the
    highest guid.
    """

    def select_best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for accounts, customers, i, j, pattern, similarity in _compare_candidates(
            batches
        ):
            score = (right[pattern] + _PRIOR_WEIGHT * similarity) / (
                seen[pattern] + _PRIOR_WEIGHT
            )
            meets_threshold = score >= min_score
            guids = customers.field("guid")
            i = i[meets_threshold]
            j = j[meets_threshold]
            score = score[meets_threshold]
            order = np.lexsort((pc.rank(guids).to_numpy()[j], score, i))
            best = order[np.diff(i[order], append=-1) != 0]
            columns = [
                accounts.field("account_id").take(i[best]),
                guids.take(j[best]),
                score[best],
            ]
            yield pa.record_batch(columns, ["account_id", "suggested_guid", "score"])

    return tiles.mapInArrow(
        select_best, "account_id string, suggested_guid string, score double"
    )


def _compare_candidates(
    batches: Iterable[pa.RecordBatch], only_labelled: bool = False
) -> Iterator[_CandidatePairs]:
    """Compare the candidate pairs in batches of tiles.

    A pair that shares several blocking keys is deduplicated by keeping it under the smallest key.
    """
    for accounts, customers, i, j in _iter_pair_batches(batches):
        mask = ~_has_overlap(
            accounts.field("earlier"), customers.field("earlier"), i, j
        )
        if only_labelled:
            mask &= accounts.field("label").is_valid().to_numpy(zero_copy_only=False)[i]
        i, j = i[mask], j[mask]
        left, right = accounts.field("profile"), customers.field("profile")
        similarities = [
            _compute_edit_similarity(left.field(field), right.field(field), i, j)
            for field in _MATCH_FIELDS
        ]
        levels = [
            (similarity * (_AGREEMENT_LEVELS - 1)).astype(np.int64)
            for similarity in similarities
        ]
        pattern = sum(
            level * _AGREEMENT_LEVELS**position for position, level in enumerate(levels)
        )
        yield _CandidatePairs(
            accounts, customers, i, j, pattern, sum(similarities) / len(similarities)
        )


def _iter_pair_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield each tile's cross product in chunks, as account and customer slices with pair indices."""
    for batch in batches:
        accounts, customers = (side.flatten() for side in batch.columns)
        n_accounts, n_customers = (
            side.value_lengths().to_numpy() for side in batch.columns
        )
        pair_ends = n_customers.repeat(n_accounts).cumsum()
        customer_ends = n_customers.cumsum().repeat(n_accounts)
        for start in range(0, pair_ends.max(initial=0), _PAIR_BATCH_SIZE):
            pair_indices = np.arange(
                start, min(start + _PAIR_BATCH_SIZE, pair_ends[-1])
            )
            i = np.searchsorted(pair_ends, pair_indices, side="right")
            j = customer_ends[i] - (pair_ends[i] - pair_indices)
            yield accounts[i[0] : i[-1] + 1], customers[j.min() : j.max() + 1], i - i[
                0
            ], j - j.min()


def _has_overlap(
    left: pa.ListArray, right: pa.ListArray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return whether the two lists of each pair share an element. Intended for short lists."""

    def split_by_position(
        lists: pa.ListArray, rows: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        values = lists.flatten().to_numpy()
        lengths = lists.value_lengths().to_numpy()
        offsets = lengths.cumsum() - lengths
        positions = range(lengths.max())
        return [
            (values.take(offsets + n, mode="clip")[rows], (lengths > n)[rows])
            for n in positions
        ]

    overlaps = np.zeros(len(i), bool)
    for (a, has_a), (b, has_b) in product(
        split_by_position(left, i), split_by_position(right, j)
    ):
        overlaps |= (a == b) & has_a & has_b
    return overlaps


def _are_equal(
    left: pa.Array, right: pa.Array, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    codes = (
        pa.concat_arrays([left, right]).dictionary_encode("encode").indices.to_numpy()
    )
    return codes[i] == codes[len(left) :][j]


def _compute_edit_similarity(
    left: pa.Array, right: pa.Array, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return ``1 - edit distance / longer length`` for each pair. Empty strings score 0."""
    distances = np.zeros(len(i))
    differs = ~_are_equal(left, right, i, j)
    distances[differs] = compute_edit_distances(left, right, i[differs], j[differs])
    max_lengths = np.maximum(
        pc.utf8_length(left).to_numpy()[i], pc.utf8_length(right).to_numpy()[j]
    )
    return 1 - np.divide(
        distances, max_lengths, out=np.ones(len(i)), where=max_lengths > 0
    )
