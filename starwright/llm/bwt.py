"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

Every string ends in a terminator that sorts before all bytes and before the terminators of later strings, so no
common prefix crosses a string boundary. In a BWT, terminators are encoded as 0 and a byte ``b`` as ``b + 1``.

The merge follows Holt and McMillan (2014): each shard's suffixes are already sorted, so only the *interleave* of the
shards needs computing. Suffixes are grouped into blocks by their first symbol and refined iteratively. The pass that
splits two adjacent suffixes determines their longest common prefix (LCP; Egidi and Manzini 2017). This implementation
doubles the depth on each pass instead of adding one symbol, and skips fully sorted blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starwright.llm.arrays import run_start_mask

SYMBOL = np.dtype("<u2")
_RANK_BITS = 31


class MergedTransform(NamedTuple):
    """Parallel arrays with one entry per row of the merged BWT, in suffix order."""

    # The merged BWT: the symbol preceding each suffix.
    transform: np.ndarray
    # The index of the suffix's string across all shards, and the suffix's offset within that string.
    string: np.ndarray
    offset: np.ndarray
    # The LCP length with the previous row, capped at the merge depth.
    common_prefix: np.ndarray


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one shard. Suffixes are sorted once, by prefix doubling, and merges reuse that order."""
    ends = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(SYMBOL) + 1
    symbols[ends] = 0
    rank, depth = _pack_leading_symbols(symbols, ends)
    tied = rows = np.arange(len(symbols))
    while len(tied):
        keys = rank[tied] << _RANK_BITS | rank.take(tied + depth, mode="clip")
        order = np.argsort(keys)
        tied = tied[order]
        is_start = run_start_mask(keys[order])
        rank[tied] = np.maximum.accumulate(rows * is_start)
        unresolved = _non_singleton_rows(is_start)
        tied = tied[unresolved]
        rows = rows[unresolved]
        depth = 2 * depth
    last_column = np.empty_like(symbols)
    last_column[rank] = np.roll(symbols, 1)
    return last_column


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedTransform:
    """Merge per-shard BWTs so that suffixes are sorted by their first ``depth`` symbols."""
    last_column = np.concatenate(transforms)
    string_ids, suffix_lengths, lengths, first_column = _walk_lf_mapping(transforms)
    starts = np.cumsum(lengths + 1) - lengths - 1
    offsets = lengths[string_ids] - suffix_lengths
    # Identify suffixes by position in the concatenated strings, so lookahead is a simple addition.
    positions = starts[string_ids] + offsets
    suffixes, lcp = _sort_suffixes(positions, first_column, depth)
    row_by_position = np.empty_like(positions)
    row_by_position[positions] = np.arange(len(positions))
    rows = row_by_position[suffixes]
    return MergedTransform(last_column[rows], string_ids[rows], offsets[rows], lcp)


def _pack_leading_symbols(
    symbols: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, int]:
    """Bit-pack as many leading symbols of each suffix as fit in a rank. Return the ranks and the symbol count."""
    codes = symbols.astype(np.int64) + len(ends)
    codes[ends] = np.arange(len(ends))
    bits_per_symbol = (len(ends) + 256).bit_length()
    depth = _RANK_BITS // bits_per_symbol
    packed = codes.copy()
    for shift in range(1, depth):
        packed <<= bits_per_symbol
        packed[:-shift] |= codes[shift:]
    return packed, depth


def _walk_lf_mapping(transforms: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Traverse the last-to-first (LF) mapping from all terminators at once.

    Return each row's string ID and suffix length, each string's length, and each row's first symbol.
    """
    num_rows = sum(map(len, transforms))
    lf_mapping = np.empty(num_rows, np.int64)
    first_column = np.empty(num_rows, SYMBOL)
    base = 0
    for last_column in transforms:
        order = np.argsort(last_column, kind="stable")
        first_symbols = first_column[base : base + len(order)] = last_column[order]
        lf_mapping[base + order] = np.where(
            first_symbols > 0, np.arange(base, base + len(order)), -1
        )
        base += len(order)
    rows = np.flatnonzero(first_column == 0)
    active_ids = np.arange(len(rows))
    lengths = np.zeros(len(rows), np.int64)
    string_ids = np.empty(num_rows, np.int64)
    suffix_lengths = np.empty(num_rows, np.int64)
    steps = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows], lengths[active_ids] = (
            active_ids,
            steps,
            steps,
        )
        rows = lf_mapping[rows]
        is_active = rows >= 0
        rows = rows[is_active]
        active_ids = active_ids[is_active]
        steps = steps + 1
    return string_ids, suffix_lengths, lengths, first_column


def _sort_suffixes(
    positions: np.ndarray, first_column: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array and LCP array for all shards, comparing up to ``max_depth`` symbols."""
    order = np.argsort(first_column, kind="stable")
    suffixes = positions[order]
    first_symbols = first_column[order]
    is_start = run_start_mask(first_symbols) | (first_symbols == 0)
    lcp = np.where(is_start, 0, max_depth)
    rows = np.arange(len(positions))
    tied = suffixes
    rank = np.empty(len(positions), np.int32)
    depth, rank_history = 1, []
    while True:
        blocks = rank[tied] = np.maximum.accumulate(rows * is_start)
        unresolved = _non_singleton_rows(is_start)
        rows = rows[unresolved]
        tied = tied[unresolved]
        blocks = blocks[unresolved]
        was_start = is_start[unresolved]
        if depth >= max_depth or not len(rows):
            return suffixes, lcp
        step = min(depth, max_depth - depth)
        keys = blocks << _RANK_BITS | rank[tied + step]
        # Each block contains one sorted run per shard, so this stable sort only has to merge runs.
        order = np.argsort(keys, kind="stable")
        suffixes[rows] = tied = tied[order]
        is_start = run_start_mask(keys[order])
        splits = np.flatnonzero(is_start & ~was_start)
        lcp[rows[splits]] = _extend_common_prefixes(
            tied[splits - 1], tied[splits], depth, rank_history
        )
        rank_history.append((depth, rank.copy()))
        depth += step


def _extend_common_prefixes(
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
    rank_history: list[tuple[int, np.ndarray]],
) -> np.ndarray:
    """Use ranks from earlier passes to compute the LCP of suffix pairs whose LCP is in ``[depth, 2 * depth)``."""
    lcp = np.full(len(left), depth)
    for prefix_length, rank in reversed(rank_history):
        lcp += prefix_length * (rank[left + lcp] == rank[right + lcp])
    return lcp


def _non_singleton_rows(is_start: np.ndarray) -> np.ndarray:
    """Return the indices of rows in blocks with more than one row."""
    return np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
