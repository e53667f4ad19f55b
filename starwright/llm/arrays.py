"""Word and n-gram hashing, and compact serialization of integer arrays for shuffles."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard
from xxhash import xxh3_64_intdigest

# The two multipliers of the SplitMix64 finaliser.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
# Packed array header: bytes per value and number of values.
_HEADER = "<BQ"


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each ordered pair of 64-bit values."""
    hashes = first * _FIRST_MULTIPLIER
    hashes ^= hashes >> 29
    hashes += second
    hashes *= _SECOND_MULTIPLIER
    return hashes


def reduce_windows(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window in about log2(window_size) passes. The subwindows being combined may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into equal-width shards, so sorted hashes are also sorted by shard ID."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def shard_slices(
    sorted_hashes: np.ndarray, num_shards: int
) -> Iterator[tuple[int, slice]]:
    """Yield the ID of each non-empty shard and its slice of ``sorted_hashes``."""
    shard_ids = assign_shards(sorted_hashes, num_shards)
    starts = np.flatnonzero(run_start_mask(shard_ids)).tolist()
    for start, end in zip(starts, [*starts[1:], len(shard_ids)]):
        yield int(shard_ids[start]), slice(start, end)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers, splitting values into byte planes to improve compression."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for values in arrays:
        width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
        planes = (
            np.ascontiguousarray(values, "<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :width]
            .T
        )
        chunks.append(compressor.compress(struct.pack(_HEADER, width, len(values))))
        for plane in planes:
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack_arrays` into uint64 arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    arrays = []
    offset = 0
    while offset < len(data):
        width, length = struct.unpack_from(_HEADER, data, offset)
        offset += struct.calcsize(_HEADER)
        values = np.zeros((length, 8), np.uint8)
        values[:, :width] = (
            np.frombuffer(data, np.uint8, width * length, offset)
            .reshape(width, length)
            .T
        )
        arrays.append(values.view("<u8").ravel())
        offset += width * length
    return arrays
