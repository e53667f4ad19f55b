"""Represent a batch of texts as a single sequence of words or bytes for vectorized processing."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starwright.llm.arrays import pair_hashes, word_hashes

# Large enough to amortize per-call overhead, and small enough for the arrays to fit in the CPU cache.
BYTES_PER_BATCH = 1 << 16

_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class UnitBatch(NamedTuple):
    """The concatenated units (words or bytes) of a batch of texts."""

    content: bytes
    # The start offset of each unit in the content, followed by the end offset of the last unit.
    offsets: np.ndarray
    # A 64-bit value per unit (word hash or byte value). Equal units have equal values.
    numbers: np.ndarray
    # The index of each text's first unit, followed by the total unit count.
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> UnitBatch:
        content = b"".join(texts)
        byte_values = np.frombuffer(content, np.uint8).astype(np.uint64)
        return cls(
            content,
            np.arange(len(content) + 1),
            byte_values,
            np.cumsum([0, *map(len, texts)]),
        )

    @classmethod
    def of_words(cls, texts: Sequence[bytes]) -> UnitBatch:
        """Build a batch of words, normalizing whitespace so that each word is followed by exactly one space."""
        byte_values = np.frombuffer(
            b" ".join([*texts, b""]).translate(_TO_SPACES), np.uint8
        )
        in_word = byte_values != ord(" ")
        follows_word = np.roll(in_word, 1)
        starts, ends = np.flatnonzero(in_word != follows_word).reshape(-1, 2).T
        content = byte_values[in_word | follows_word].tobytes()
        offsets = np.append(0, np.cumsum(ends - starts + 1))
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return cls(
            content, offsets, _hash_words(content, offsets[:-1], ends - starts), bounds
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the content of each ``[start, end)`` range of units."""
        return _slices(self.content, self.offsets[starts], self.offsets[ends])


def _hash_words(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word's first and last eight bytes and its length. Only words over 16 bytes are hashed individually."""
    uint64_view = np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))
    masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    head = uint64_view[starts] & masks
    tail = uint64_view[starts + np.maximum(lengths - 8, 0)] & masks
    hashes = pair_hashes(pair_hashes(head, tail), lengths.astype(np.uint64))
    long_idx = np.flatnonzero(lengths > 16)
    hashes[long_idx] = word_hashes(
        _slices(content, starts[long_idx], starts[long_idx] + lengths[long_idx])
    )
    return hashes


def _slices(content: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
