"""Encode and decode text with a byte-level BPE vocabulary in the ``tokenizer.json`` format."""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    from_json,
    get,
    lit,
    make_valid_utf8,
    transform,
    unhex,
)
from tokenizers import Tokenizer

from ledgersync.llm.batches import map_texts
from ledgersync.llm.bpe_trie import TrieEncoder

# Chunk size for encoding. All words in a chunk share one trie.
_BYTES_PER_TRIE = 16 * 2**20
# Gathering lists uses several times their size in memory, so build only this many at a time.
_LIST_BATCH_SIZE = 256
# The two standard pre-tokenizer patterns: the first drops whitespace and the second keeps it.
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside Latin, Greek, Cyrillic and common punctuation, letter categories and the ordering of
# combining marks differ between Unicode versions.
_VERSION_DEPENDENT_PATTERN = "[^\x00-\u052f\u1e00-\u2064€]"
# Lookup table of bytes that cannot start a whitespace character in UTF-8.
_IS_VISIBLE_LEAD_BYTE = ~np.isin(
    range(256), [*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, the rest from U+0100 up."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


_BYTE_ALPHABET = _build_byte_alphabet()
_TO_LATIN_1 = {ord(character): byte for byte, character in enumerate(_BYTE_ALPHABET)}


@dataclass(frozen=True)
class Vocabulary:
    """BPE ``tokens`` by ID, the ``TrieEncoder`` tables, and the file's remaining ``settings``."""

    tokens: list[str | None]
    byte_tokens: list[int]
    merges: np.ndarray
    settings: dict


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a local ``tokenizer.json`` file, ignoring truncation, padding and post-processing."""
    settings = json.loads(Path(path).read_text("utf-8"))
    model = settings.pop("model")
    added_tokens = settings["added_tokens"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [
        model["type"] != "BPE",
        settings["decoder"] and settings["decoder"]["type"] != "ByteLevel",
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
        *(
            token[flag] or " " in token["content"]
            for token in added_tokens
            for flag in flags
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    ids = model["vocab"] | {token["content"]: token["id"] for token in added_tokens}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    suffixes = ("", model["end_of_word_suffix"] or "")
    id_to_token = {token_id: token for token, token_id in ids.items()}
    return Vocabulary(
        tokens=[id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
        byte_tokens=[
            ids[character + suffix]
            for suffix in suffixes
            for character in _BYTE_ALPHABET
        ],
        merges=np.array(merges, np.int32),
        settings=settings,
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text as token IDs without truncation. Null or empty text gives an empty array.

    Special tokens in the text map to their own IDs, and none are added. Rows are encoded
    independently, without a shuffle.
    """
    byte_tokens = vocabulary.byte_tokens
    merges = vocabulary.merges
    splitter = _PreTokenizer(vocabulary.settings)

    def create_encoder() -> Callable[[pa.Array], pa.ChunkedArray]:
        return partial(
            _encode_texts, splitter, TrieEncoder(byte_tokens, merges.tolist())
        )

    return map_texts(text, "array<int>", create_encoder, _BYTES_PER_TRIE)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text, including special tokens. Null and unknown IDs are skipped.

    A vocabulary with a byte-level decoder returns the original text. Without a decoder, the raw
    token strings are joined with spaces.
    """
    tokens, has_decoder = vocabulary.tokens, bool(vocabulary.settings["decoder"])
    if has_decoder:
        tokens = [token and _token_to_bytes(token).hex() for token in tokens]
    token_lookup = from_json(lit(json.dumps(tokens)), "array<string>")
    token_strings = transform(ids, lambda token_id: get(token_lookup, token_id))
    if has_decoder:
        return make_valid_utf8(unhex(array_join(token_strings, "")).cast("string"))
    return array_join(token_strings, " ")


def _token_to_bytes(token: str) -> bytes:
    if all(ord(character) in _TO_LATIN_1 for character in token):
        return token.translate(_TO_LATIN_1).encode("latin-1")
    return token.encode()


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The format lowercases per character, so bypass Python's word-final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            whitespace = regex.compile(r"\s+")
            return lambda text: whitespace.sub(" ", text)
    raise ValueError(f"unsupported normalizer: {step}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _BARE_WORD_PATTERN
        ):
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


class _PreTokenizer:
    """Splits text into normalized UTF-8 words. ``special_ids`` maps special tokens to their IDs."""

    def __init__(self, settings: dict) -> None:
        special_tokens = {
            token["content"]: array("i", [token["id"]])
            for token in settings["added_tokens"]
        }
        self.special_ids = {
            _SPECIAL_TOKEN_MARKER + text.encode(): ids
            for text, ids in special_tokens.items()
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._specials = re.compile(f"({special_pattern})")
        self._unusual = re.compile(f"{_VERSION_DEPENDENT_PATTERN}|{special_pattern}")
        self._normalizers = list(
            map(
                _build_normalizer,
                _get_stage_steps(settings["normalizer"], "normalizers"),
            )
        )
        pre_tokenizers = _get_stage_steps(settings["pre_tokenizer"], "pretokenizers")
        self._words = regex.compile(_get_word_pattern(pre_tokenizers))
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._format = Tokenizer.from_str(json.dumps(settings | {"model": empty_model}))

    def split(self, text: str) -> Iterator[bytes]:
        if self._unusual.search(text):
            return self._split_unusual(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return map(str.encode, self._words.findall(text))

    def _split_unusual(self, text: str) -> Iterator[bytes]:
        """Split with ``tokenizers``: several times slower, but uses the reference Unicode tables."""
        for i, part in enumerate(self._specials.split(text)):
            if i % 2:
                yield _SPECIAL_TOKEN_MARKER + part.encode()
                continue
            normalized = (
                self._format.normalizer.normalize_str(part)
                if self._normalizers
                else part
            )
            for word, _ in self._format.pre_tokenizer.pre_tokenize_str(normalized):
                yield _token_to_bytes(word)


def _split_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that precedes a visible character.

    Returns the segments and the index of each text's first segment. Neither words nor normalizers
    cross a segment boundary, so identical segments produce identical tokens.
    """
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    content = np.frombuffer(data, np.uint8)
    split_points = []
    for start, end in pairwise(text_offsets):
        text_bytes = content[start:end]
        spaces = np.flatnonzero(
            (text_bytes[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[text_bytes[1:]]
        )
        split_points.append(np.append(0, spaces).astype(np.int32) + start)
    starts = np.cumsum([0, *map(len, split_points)])
    segment_offsets = pa.py_buffer(np.concatenate([*split_points, text_offsets[-1:]]))
    return (
        pa.StringArray.from_buffers(
            starts[-1], segment_offsets, data
        ).dictionary_encode(),
        starts,
    )


def _encode_texts(
    splitter: _PreTokenizer, trie: TrieEncoder, texts: pa.Array
) -> pa.ChunkedArray:
    """Split each distinct segment and encode each distinct word once, then gather IDs per text."""
    segments, text_starts = _split_segments(texts)
    all_words: list[bytes] = []
    segment_starts = array("q", [0])
    for segment in segments.dictionary.to_numpy(zero_copy_only=False):
        all_words += splitter.split(segment)
        segment_starts.append(len(all_words))
    words = pa.array(all_words, pa.binary()).dictionary_encode()
    del all_words

    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    tokens = array("i")
    word_starts = array("q", [0])
    word_indices = array("q")
    for word_index, word_tokens in trie.encode(distinct_words):
        tokens += splitter.special_ids.get(distinct_words[word_index], word_tokens)
        word_starts.append(len(tokens))
        word_indices.append(word_index)
    ids_by_word = pa.ListArray.from_arrays(np.array(word_starts), np.array(tokens))
    ids_by_segment = _concat_lists(
        ids_by_word.take(np.argsort(word_indices)), words.indices, segment_starts
    )
    return _concat_lists(ids_by_segment.combine_chunks(), segments.indices, text_starts)


def _concat_lists(
    lists: pa.Array, indices: pa.Array, starts: Sequence[int]
) -> pa.ChunkedArray:
    """Gather ``lists`` by ``indices`` and concatenate each group delimited by ``starts``."""
    chunks = []
    for batch_start in range(0, len(starts) - 1, _LIST_BATCH_SIZE):
        bounds = np.array(starts[batch_start : batch_start + _LIST_BATCH_SIZE + 1])
        gathered = lists.take(indices[bounds[0] : bounds[-1]])
        chunks.append(
            pa.ListArray.from_arrays(
                gathered.offsets.take(bounds - bounds[0]), gathered.values
            )
        )
    return pa.chunked_array(chunks)
