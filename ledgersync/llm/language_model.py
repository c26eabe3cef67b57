"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, so the number of filter shards grows with the
corpus. The model is broadcast if its measured size is within the limit. Otherwise, lookup keys are
shuffled to the shards, which produces the same scores.

Words are keyed by 63-bit hashes because their counts must be exact. Higher-order n-gram keys are
truncated for the shuffle to the 32 bits that their shard's filter uses, which increases its false
positive rate by a tenth.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sha1,
    xxhash64,
    zeroifnull,
)

from ledgersync.llm.batches import limit_batch_size, map_texts, iter_text_chunks
from ledgersync.llm.bloom import LogFrequencyFilter, build_shard, get_shard_index
from ledgersync.llm.frames import short_lived_shuffles, unique_column_name
from ledgersync.llm.ngrams import (
    NULL_NGRAM_KEY,
    SCORES_SCHEMA,
    Smoothing,
    compute_ngram_keys,
)
from ledgersync.llm.packing import pack, pack_counts, unpack, unpack_counts
from ledgersync.operators.joins import skew_join
from ledgersync.session import checkpoint

MAX_BROADCAST_BYTES = 192 * 2**20
# Target shard size, in text bytes times n-gram order: about 1-2 million distinct n-grams.
SHARD_TEXT_BYTES = 16 * 2**20
# Target size, in the same unit, of a block of texts whose lookups are batched together.
_BLOCK_BYTES = 8 * 2**20
# Number of keys a task buffers before merging their counts.
_KEYS_AT_ONCE = 1_000_000
# Dtypes used to serialize word keys and higher-order n-gram keys for the shuffle.
_KEY_TYPES = {"word": np.uint64, "gram": np.uint32}

# KeyCounts is (keys, counts). Answers is a lookup result: (filter levels, exact counts).
KeyCounts = Answers = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram language model.

    ``shards`` has one row per shard with its ``filter``, its ``words`` and their exact ``counts``.
    """

    shards: DataFrame
    n_shards: int
    order: int
    filter_bytes: int
    smoothing: Smoothing

    @property
    def count_type(self) -> np.dtype:
        return np.min_scalar_type(self.smoothing.n_tokens)

    @property
    def n_bytes(self) -> int:
        """Memory footprint of the full model on a worker, in bytes."""
        bytes_per_word = 8 + self.count_type.itemsize
        return (
            self.filter_bytes
            + 8 * self.n_shards
            + bytes_per_word * self.smoothing.n_distinct
        )


def train_language_model(
    docs: DataFrame, order: int = 2, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> LanguageModel:
    """Count all n-grams up to ``order`` in a single shuffle. Duplicate rows are each counted."""
    if order < 1:
        raise ValueError("order must be at least 1")
    limit_batch_size()
    n_shards = 1 + order * _sum_text_bytes(docs) // shard_text_bytes
    partial_counts = docs.select("text").mapInArrow(
        lambda batches: _count_ngrams(batches, order, n_shards),
        "shard int, words binary, word_counts binary, grams binary, gram_counts binary",
    )
    # Shards are few and equally sized, so partition them round-robin rather than by hash.
    n_tasks = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    by_shard = partial_counts.repartitionById(n_tasks, "shard").groupBy("shard")
    shard_schema = (
        "shard int, filter binary, words binary, counts binary, n_tokens long"
    )
    with short_lived_shuffles(docs.sparkSession):
        shards = checkpoint(by_shard.applyInArrow(_build_shard_filter, shard_schema))
    totals = map(F.sum, (length("filter"), length("words"), "n_tokens"))
    filter_bytes, word_bytes, n_tokens = shards.agg(*map(zeroifnull, totals)).first()
    smoothing = Smoothing(n_tokens, n_distinct=word_bytes // 8)
    return LanguageModel(shards, n_shards, order, filter_bytes, smoothing)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, the log10 probability of each full text, along with baseline statistics.

    ``n_tokens`` includes the end token, so it is 1 for a null or empty text. ``n_known`` counts the
    tokens seen in training, and ``base_score`` is the score under an exact unigram model with
    add-one smoothing. Duplicate rows are preserved and get identical scores. A model trained on no
    texts scores every text as 0.
    """
    scores_col = unique_column_name(docs, "scores")
    if model.n_bytes <= max_broadcast_bytes:
        scored = docs.withColumn(scores_col, _score_with_broadcast(model))
    else:
        scored = _score_with_shuffle(docs, model, scores_col)
    fields = scored.schema[scores_col].dataType.names
    return scored.withColumns({field: col(scores_col)[field] for field in fields}).drop(
        scores_col
    )


def _sum_text_bytes(docs: DataFrame) -> int:
    return docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]


def _merge_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_order = np.argsort(keys)
    run_starts = _find_run_starts(keys[sort_order])
    return keys[sort_order[run_starts]], np.add.reduceat(
        counts[sort_order], run_starts, dtype=np.int64
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def _pack_by_shard(
    n_shards: int, keys: np.ndarray, counts: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack sorted keys into one row of ``words`` and ``grams`` per shard, with counts if given."""
    shard_ids = get_shard_index(keys, n_shards).astype(np.int32)
    is_word = keys & 1 == 1
    columns = {"shard": shard_ids[_find_run_starts(shard_ids)]}
    for kind, mask in (("word", is_word), ("gram", ~is_word)):
        row_offsets = np.searchsorted(
            shard_ids[mask], np.append(columns["shard"], n_shards)
        )
        columns[f"{kind}s"] = pack(keys[mask].astype(_KEY_TYPES[kind]), row_offsets)
        if counts is not None:
            columns[f"{kind}_counts"] = pack_counts(counts[mask], row_offsets)
    return pa.record_batch(columns)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts packed by shard. Even frequent n-grams appear at most once per row."""
    buffered: list[KeyCounts] = []
    for texts in iter_text_chunks(batch["text"] for batch in batches):
        keys, _ = compute_ngram_keys(texts, order)
        buffered.append(np.unique(keys[keys != NULL_NGRAM_KEY], return_counts=True))
        if sum(len(keys) for keys, _ in buffered) >= _KEYS_AT_ONCE:
            yield _pack_by_shard(n_shards, *_merge_counts(buffered))
            buffered = []
    if buffered:
        yield _pack_by_shard(n_shards, *_merge_counts(buffered))


def _build_shard_filter(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial counts batch by batch, then build its filter."""
    totals = {
        kind: (np.empty(0, dtype), np.empty(0, int))
        for kind, dtype in _KEY_TYPES.items()
    }
    for batch in batches:
        for kind, dtype in _KEY_TYPES.items():
            batch_counts = unpack(batch[f"{kind}s"], dtype), unpack_counts(
                batch[f"{kind}_counts"]
            )
            totals[kind] = _merge_counts([totals[kind], batch_counts])
    words, word_counts = totals["word"]
    row = {
        "shard": key[0],
        "filter": build_shard(*map(np.concatenate, zip(*totals.values()))).tobytes(),
        "words": words.tobytes(),
        "counts": word_counts.tobytes(),
        "n_tokens": int(word_counts.sum()),
    }
    yield pa.RecordBatch.from_pylist([row])


def _lookup_keys(
    keys: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
) -> Answers:
    """Return each key's filter level, and its exact count if it is in the sorted ``words``."""
    exact_counts = np.zeros(len(keys), np.int64)
    if len(words):
        unigram_idx = np.flatnonzero(keys & 1)
        vocab_idx = np.searchsorted(words, keys[unigram_idx]) % len(words)
        exact_counts[unigram_idx] = counts[vocab_idx] * (
            words[vocab_idx] == keys[unigram_idx]
        )
    return LogFrequencyFilter(data, offsets).levels(keys), exact_counts


def _score(
    texts: pa.Array,
    order: int,
    smoothing: Smoothing,
    lookup_fn: Callable[[np.ndarray], Answers],
) -> pa.Array:
    """Score a batch of texts. ``lookup_fn`` receives their distinct keys in ascending order."""
    keys, lengths = compute_ngram_keys(texts, order)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    levels, counts = lookup_fn(distinct_keys)
    levels[distinct_keys == NULL_NGRAM_KEY] = 0
    return smoothing.scores(levels[inverse], counts[inverse[:, 0]], lengths)


def _score_with_broadcast(model: LanguageModel) -> Column:
    broadcast_model = model.shards.sparkSession.sparkContext.broadcast(
        _collect_model(model)
    )
    order, smoothing = model.order, model.smoothing

    def score_batch(texts: pa.Array) -> pa.Array:
        return _score(
            texts,
            order,
            smoothing,
            lambda keys: _lookup_keys(keys, *broadcast_model.value),
        )

    return map_texts("text", SCORES_SCHEMA, lambda: score_batch)


def _collect_model(model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Collect the model into the arrays that ``_lookup_keys`` takes, one partition at a time.

    The caller must check the model's size first.
    """
    sizes = np.zeros((model.n_shards + 1, 2), np.int64)
    shard_sizes = model.shards.select("shard", length("filter"), length("words"))
    for shard, *lengths in shard_sizes.collect():
        sizes[shard + 1] = lengths
    offsets = sizes[:, 0].cumsum()
    word_offsets = sizes[:, 1].cumsum() // 8
    data = np.empty(offsets[-1], np.uint8)
    words, counts = (
        np.empty(word_offsets[-1], dtype) for dtype in (np.uint64, model.count_type)
    )
    for row in model.shards.toLocalIterator(prefetchPartitions=True):
        word_slice = slice(*word_offsets[row.shard : row.shard + 2])
        data[offsets[row.shard] : offsets[row.shard + 1]] = np.frombuffer(
            row.filter, np.uint8
        )
        words[word_slice] = np.frombuffer(row.words, np.uint64)
        counts[word_slice] = np.frombuffer(row.counts, np.int64)
    return data, offsets, words, counts


def _score_with_shuffle(docs: DataFrame, model: LanguageModel, name: str) -> DataFrame:
    """Score texts by hashing them into blocks and shuffling each block's distinct keys to shards.

    A frequent word therefore costs only one lookup per block. If the input is much larger than the
    training corpus, shards are replicated so that each replica serves about as many keys as it
    stores.
    """
    order = model.order
    n_shards = model.n_shards
    smoothing = model.smoothing
    workload_bytes = order * _sum_text_bytes(docs)
    n_blocks = 1 + workload_bytes // _BLOCK_BYTES
    n_replicas = max(1, round(workload_bytes / (n_shards * SHARD_TEXT_BYTES)))
    text = coalesce("text", lit(""))
    block_id = pmod(xxhash64("doc_id", "text"), n_blocks)
    blocks = (
        docs.select(block_id, sha1(text), text)
        .toDF("block", "digest", "text")
        .groupBy("block")
    )

    def build_probes(texts: pa.Table) -> pa.Table:
        keys, _ = compute_ngram_keys(texts["text"].combine_chunks(), order)
        keys = np.sort(keys, axis=None)
        probes = _pack_by_shard(n_shards, keys[_find_run_starts(keys)])
        return pa.table(probes).append_column(
            "sender", pa.repeat(texts["block"][0], len(probes))
        )

    def score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
        lookup_fn = partial(_unpack_lookup_results, answers.sort_by("shard"))
        scores = _score(texts["text"].combine_chunks(), order, smoothing, lookup_fn)
        return pa.table([texts["digest"], scores], names=["digest", "scores"])

    probes = blocks.applyInArrow(
        build_probes, "shard int, words binary, grams binary, sender long"
    )
    salted_probes = probes.withColumn("copy", (col("sender") % n_replicas).cast("int"))
    replicas = model.shards.withColumn(
        "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    lookup_schema = "shard int, sender long, word_levels binary, word_counts binary, gram_levels binary"
    lookup_results = cogrouped.applyInArrow(_lookup_in_shard, lookup_schema)
    output_schema = f"digest string, scores struct<{SCORES_SCHEMA}>"
    scores = blocks.cogroup(lookup_results.groupBy("sender")).applyInArrow(
        score_block, output_schema
    )
    join_key = unique_column_name(docs, "digest")
    scores_by_digest = scores.toDF(join_key, name).dropDuplicates([join_key])
    return skew_join(
        docs.withColumn(join_key, sha1(text)), scores_by_digest, join_key
    ).drop(join_key)


def _lookup_in_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """For each probe row, return the filter levels of its keys and exact counts of its words."""
    shard_dtypes = {"filter": np.uint8, "words": np.uint64, "counts": np.int64}
    data, words, counts = (
        unpack(shard[name], dtype) for name, dtype in shard_dtypes.items()
    )
    offsets = np.array([0, len(data)])
    results = {name: probes[name] for name in ("shard", "sender")}
    for kind, dtype in _KEY_TYPES.items():
        keys = unpack(probes[f"{kind}s"], dtype)
        row_offsets = (
            np.append(0, pc.binary_length(probes[f"{kind}s"])).cumsum() // keys.itemsize
        )
        levels, exact_counts = _lookup_keys(
            keys.astype(np.uint64), data, offsets, words, counts
        )
        results[f"{kind}_levels"] = pack(levels, row_offsets)
        if kind == "word":
            results["word_counts"] = pack_counts(exact_counts, row_offsets)
    return pa.table(results)


def _unpack_lookup_results(answers: pa.Table, keys: np.ndarray) -> Answers:
    """Align ``_lookup_in_shard`` output, sorted by shard, with the sorted lookup ``keys``."""
    levels = np.empty(len(keys), np.uint8)
    counts = np.zeros(len(keys), np.int64)
    is_word = keys & 1 == 1
    levels[is_word] = unpack(answers["word_levels"], np.uint8)
    levels[~is_word] = unpack(answers["gram_levels"], np.uint8)
    counts[is_word] = unpack_counts(answers["word_counts"])
    return levels, counts
