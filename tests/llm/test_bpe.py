"""Tests for trie-based BPE encoding against pairwise merging and the tokenizers library."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgersync.llm import bpe, queries
from ledgersync.llm.bpe_trie import TrieEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, index_by_key, make_df

BYTE_TOKENS = list(range(512))


@pytest.fixture(scope="module")
def vocabularies():
    return Path(os.environ["TOKENIZER_DIR"])


def reference_bpe_merge(word, merges):
    tokens = [*word[:-1], word[-1] + 256]
    for left, right, merged_id in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged_id]
            i += 1
    return tokens


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.sets(st.text("ab", min_size=1, max_size=14), max_size=30))
def test_trie_encoder_matches_pairwise_merging(seed, words):
    rng = random.Random(seed)
    inner_tokens = [97, 98]
    final_tokens = [353, 354]
    merges = {}
    for merged_id in range(512, 540):
        pair = rng.choice(inner_tokens), rng.choice(inner_tokens + final_tokens)
        if merges.setdefault(pair, merged_id) == merged_id:
            (inner_tokens if pair[1] in inner_tokens else final_tokens).append(
                merged_id
            )
    ranked_merges = [(*pair, merged_id) for pair, merged_id in merges.items()]
    word_bytes = list(map(str.encode, words))
    encoded = TrieEncoder(BYTE_TOKENS, ranked_merges).encode(word_bytes)
    expected = {word: reference_bpe_merge(word, ranked_merges) for word in word_bytes}
    assert {word_bytes[index]: list(tokens) for index, tokens in encoded} == expected


def test_shared_prefix_is_traversed_once():
    visited_symbols = []

    class CountingEncoder(TrieEncoder):
        def _advance(self, last_tokens, symbol):
            visited_symbols.append(symbol)
            super()._advance(last_tokens, symbol)

    list(
        CountingEncoder(BYTE_TOKENS, []).encode(
            [b"x" * 100 + bytes([last_byte]) for last_byte in range(50)]
        )
    )
    assert len(visited_symbols) == 100 + 50


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="merge 0"):
        TrieEncoder(BYTE_TOKENS, [(512, 97, 513), (97, 97, 512)])


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(vocabularies, file, monkeypatch):
    monkeypatch.setattr(bpe, "_BYTES_PER_TRIE", 100_000)
    characters = map(chr, [*range(0x3100), *range(0x1F600, 0x1F650)])
    char_cases = [f"a{c}b !{c}! {c}{c}" for c in characters]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(char_cases[i : i + 8]) for i in range(0, len(char_cases), 8)),
        "It's 12 o'clock, WE'LL see.<|endoftext|>x <|ENDOFTEXT|> <|startoftext|><|endoftext",
        "Cafe\N{COMBINING ACUTE ACCENT}   ΟΔΟΣ \n\n\t ﬁn </w> ",
        "ends in white space\n\n ",
        "a" * 50_001,
        "!" * 999,
        prose(0, 220_000),
        prose(1),
    ]
    vocabulary = bpe.load_vocabulary(vocabularies / file)
    encoded_df = (
        make_documents(texts)
        .coalesce(2)
        .withColumn("ids", bpe.encode("text", vocabulary))
    )
    rows = index_by_key(
        encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)), "doc_id"
    )
    tokenizer = Tokenizer.from_file(str(vocabularies / file))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id].ids == ids, text[:100]
        assert rows[doc_id].decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert tokenizer.decoder is None or rows[doc_id].decoded == (text or "")


def test_decode_skips_unknown_and_null_ids(vocabularies):
    vocabulary = bpe.load_vocabulary(vocabularies / "byte_bpe_50k.json")
    ids_df = make_df("ids array<int>", [([64, -1, None, 10**6, 65],), ([],), (None,)])
    decoded_df = ids_df.select(bpe.decode("ids", vocabulary).alias("text"))
    assert_rows(decoded_df, "text", [("ab",), ("",), (None,)])


def test_digests_handle_duplicate_rows_conflicting_columns_and_empty_input():
    docs = with_conflicting_columns(
        make_documents([None]), "token_ids", "n_tokens", "ids"
    )
    empty_digest = hashlib.sha256().hexdigest()
    encoded_df = queries.with_tokens(docs.union(docs))
    expected = [(0, empty_digest, empty_digest, "mine")] * 2
    assert_rows(encoded_df, "n_tokens ids_sha256 decoded_sha256 ids", expected)
    assert queries.with_tokens(make_documents([])).isEmpty()


def test_token_digests_query_matches_reference_for_every_document(
    spark, samples, vocabularies
):
    tokenizer = Tokenizer.from_file(str(vocabularies / queries.VOCABULARY_FILE))
    expected = []
    for row in queries.read(spark, f"{samples}/sf0.001", "documents").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs)
        expected.append((row.doc_id, len(ids), *digests))
    digests_df = queries.token_digests(spark, f"{samples}/sf0.001")
    assert_rows(digests_df, "doc_id n_tokens ids_sha256 decoded_sha256", expected)
