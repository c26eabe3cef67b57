"""Helpers for running NumPy and Arrow code over a text column in bounded-size chunks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Target chunk size, kept small because intermediate arrays are tens of times larger than the text.
CHUNK_BYTES = 2**20
# Per-row overhead counted towards the chunk size, even for an empty text.
_ROW_BYTES = 64
# Arrow batch size limit. Each batch is copied several times off-heap when transferred to Python.
_BATCH_BYTES = 4 * 2**20


def limit_batch_size() -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    conf = SparkSession.active().conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, _BATCH_BYTES)


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield ordered chunks of whole texts, flushing at ``chunk_bytes``. Nulls become ''."""
    buffer, remaining_bytes = [], chunk_bytes
    for batch in batches:
        texts = batch.fill_null("")
        while len(texts):
            sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
            n_rows = int(np.searchsorted(sizes.cumsum(), remaining_bytes)) + 1
            buffer.append(texts[:n_rows])
            texts = texts[n_rows:]
            remaining_bytes = remaining_bytes - sizes[:n_rows].sum()
            if remaining_bytes <= 0:
                chunk = pa.concat_arrays(buffer)
                buffer = []
                remaining_bytes = chunk_bytes
                yield chunk
    if buffer:
        yield pa.concat_arrays(buffer)


def map_texts(
    text: Column | str,
    return_type: str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array | pa.ChunkedArray]],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each text to one value. ``mapper_factory`` builds the chunk mapper once per task."""

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in map(mapper_factory(), iter_text_chunks(batches, chunk_bytes)):
            yield from (
                values.chunks if isinstance(values, pa.ChunkedArray) else [values]
            )
        # Python workers are reused, so free this task's memory before other stages run.
        gc.collect()
        pa.default_memory_pool().release_unused()

    limit_batch_size()
    return map_batches(text)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the words and each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return words.filter(is_word).dictionary_encode(), text_indices


def classify_characters(text: str, classify: Callable[[str], int]) -> np.ndarray:
    """Return each character's class (0-255), calling ``classify`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    classes[code_points] = 1
    distinct_code_points = np.flatnonzero(classes)
    classes[distinct_code_points] = [
        classify(chr(code_point)) for code_point in distinct_code_points
    ]
    return classes[code_points]
