"""Tokenization and n-gram hashing for the language models.

ASCII letters are lowercased, text is split into words followed by an end marker, and the initial contexts are padded
with start markers. Both markers contain uppercase letters, so they cannot collide with a word. Each n-gram is
identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.arrays import pair_hashes, word_hashes
from starwright.llm.documents import WORD_PATTERN

START, END = "<S>", "</S>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class TokenBlock(NamedTuple):
    """Concatenated token hashes for a batch of documents, with per-document token counts."""

    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TokenBlock:
        hashed = [word_hashes([*text.lower().split(), END.encode()]) for text in texts]
        return cls(np.concatenate(hashed), np.array([len(tokens) for tokens in hashed]))

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
        ngrams = self.tokens
        yield ngrams
        for context_length in range(1, order):
            padding = gram_hashes([[START.encode()] * context_length])[0]
            ngrams = pair_hashes(self.previous(ngrams, padding), self.tokens)
            yield ngrams

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self._starts()] = fill_value
        return shifted

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts())

    def _starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def gram_hashes(ngrams: Sequence[Sequence[bytes]]) -> np.ndarray:
    """Hash n-grams consistently with :meth:`TokenBlock.grams`. All n-grams must have the same length."""
    return reduce(pair_hashes, map(word_hashes, zip(*ngrams)))


def padded_tokens(text: Column, order: int) -> Column:
    """Tokenize like :class:`TokenBlock`, returning a string array left-padded with ``order - 1`` start markers."""
    words = F.regexp_extract_all(
        F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(WORD_PATTERN), 0
    )
    return F.concat(F.array_repeat(F.lit(START), order - 1), words, F.array(F.lit(END)))
