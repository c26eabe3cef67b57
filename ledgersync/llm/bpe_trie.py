"""Batch byte-pair encoding of words using a trie.

Dropping the last token of an encoding leaves the encoding of a shorter prefix (Berglund and van
der Merwe 2023), so the only state needed is the last token of each prefix. A depth-first traversal
keeps those tokens on a stack and computes each once, regardless of how many words share the prefix.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

_NO_TOKEN = -1
# Added to the last byte of a word, since a vocabulary may use different tokens for final bytes.
_FINAL_BYTE_OFFSET = 256
_PAIR_CACHE_SIZE = 2**17


class TrieEncoder:
    """BPE encoder that reuses work across words with a common prefix.

    ``byte_tokens`` holds the token IDs of all non-final bytes, followed by all word-final bytes.
    ``merges`` holds ``(left, right, merged)`` token IDs in rank order. Each merge must create a new
    token from earlier ones, which is true of any trained vocabulary.
    """

    def __init__(
        self, byte_tokens: Sequence[int], merges: Iterable[Sequence[int]]
    ) -> None:
        self._byte_tokens = byte_tokens
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        self._origins: dict[int, tuple[int, int]] = {}
        self._widths = dict.fromkeys(byte_tokens, 1)
        for rank, (left, right, merged) in enumerate(merges):
            if (
                merged in self._widths
                or left not in self._widths
                or right not in self._widths
            ):
                raise ValueError(
                    f"merge {rank} does not make a new token out of earlier ones"
                )
            self._merges[left, right] = rank, merged
            self._origins[merged] = rank, right
            self._widths[merged] = self._widths[left] + self._widths[right]
        self._joined = lru_cache(_PAIR_CACHE_SIZE)(self._find_joined)

    def encode(self, words: Sequence[bytes]) -> Iterator[tuple[int, array]]:
        """Yield ``(index, tokens)`` for each distinct, non-empty word in trie traversal order."""
        last_tokens = [_NO_TOKEN]
        stack = [(0, *edge) for edge in _build_trie(words).items()]
        while stack:
            depth, symbol, child = stack.pop()
            del last_tokens[depth + 1 :]
            self._advance(last_tokens, symbol)
            if isinstance(child, dict):
                stack += [(depth + 1, *edge) for edge in child.items()]
                continue
            if symbol < _FINAL_BYTE_OFFSET:
                for byte in words[child][depth + 1 : -1]:
                    self._advance(last_tokens, byte)
                self._advance(last_tokens, words[child][-1] + _FINAL_BYTE_OFFSET)
            yield child, self._read_back(last_tokens)

    def _advance(self, last_tokens: list[int], symbol: int) -> None:
        """Extend the prefix by one byte and push the last token of its encoding."""
        token = self._byte_tokens[symbol]
        left = last_tokens[-1]
        while (merged := self._joined(left, token)) != _NO_TOKEN:
            token = merged
            left = last_tokens[-self._widths[merged]]
        last_tokens.append(token)

    def _find_joined(self, left: int, token: int) -> int:
        """Return what ``token`` next merges into after a prefix ending in ``left``, if anything.

        As merges are applied to that prefix, it ends in successively longer suffixes of ``left``.
        ``token`` merges with the earliest one that is not consumed by another merge first.
        """
        merged, rank_limit = _NO_TOKEN, len(self._merges)
        while True:
            merge = self._merges.get((left, token))
            if merge and merge[0] < rank_limit:
                merged = merge[1]
            if left not in self._origins:
                return merged
            rank_limit, left = self._origins[left]

    def _read_back(self, last_tokens: list[int]) -> array:
        tokens, end = array("i"), len(last_tokens) - 1
        while end:
            tokens.append(last_tokens[end])
            end -= self._widths[last_tokens[end]]
        tokens.reverse()
        return tokens


def _build_trie(words: Sequence[bytes]) -> dict:
    """Build a trie of nested dicts keyed by symbol. A word's index replaces its unshared suffix."""
    root: dict = {}
    for index, word in enumerate(words):
        node = root
        for depth, symbol in enumerate((*word[:-1], word[-1] + _FINAL_BYTE_OFFSET), 1):
            child = node.setdefault(symbol, index)
            if isinstance(child, int):
                if child == index:
                    break
                other_word = words[child]
                child = node[symbol] = {
                    other_word[depth]
                    + _FINAL_BYTE_OFFSET * (depth + 1 == len(other_word)): child
                }
            node = child
    return root
