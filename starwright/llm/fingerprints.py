"""Weighted SimHash fingerprints (Charikar 2002), searched with permuted block tables (Manku et al. 2007).

The normalised Hamming distance between two fingerprints estimates the angle between the texts' weighted term vectors.
For search, fingerprints are split into ``radius + 2`` blocks. Any two within the radius match on at least two whole
blocks, so there is one table per choice of two prefix blocks, and only entries with equal prefixes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import reduce_windows, pair_hashes, word_hashes
from starwright.llm.documents import unique_column_name
from starwright.llm.tasks import Rows, map_rows, map_values, enable_skew_split, stage
from starwright.llm.tiles import build_pair_tiles
from starwright.sources.snapshot import Scratch

FINGERPRINT_BITS = 128
_HEX_DIGITS = FINGERPRINT_BITS // 4
_PREFIX_BLOCKS = 2
_TERMS_PER_BATCH = 4096


def fingerprint(text: Column, term_words: int = 2) -> Column:
    """Return the SimHash of ``text`` as 32 hex digits, using distinct shingles of ``term_words`` words as terms.

    A term's weight is the bit length of its frequency, so repeated terms cannot dominate. ASCII case and whitespace are
    normalised. A text shorter than a shingle is one term. Tied bits are 0, and null or empty text gives all zeros.
    """
    if term_words < 1:
        raise ValueError("A term needs at least one word.")
    return map_values(
        partial(_compute_simhash, term_words), "digits string", text.cast("binary")
    )["digits"]


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""

    def parse_word(digits: Column, start: int) -> Column:
        return F.conv(F.substring(digits, start, 8), 16, 10).cast("long")

    return sum(
        F.bit_count(parse_word(left, pos).bitwiseXOR(parse_word(right, pos)))
        for pos in range(1, _HEX_DIGITS, 8)
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_near_pairs(
    df: DataFrame,
    radius: int = 3,
    *,
    tile_size: int = 1000,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``radius`` bits once: ``one``, ``other``, ``distance``.

    Rows that share a fingerprint are not expanded into pairs; join on the fingerprint to find them. Nulls are ignored.
    """
    tiles = _build_table_tiles(_count_by_fingerprint(df, scratch), radius, tile_size)
    return map_rows(
        tiles, partial(_list_pairs, radius), "one string, other string, distance int"
    )


def count_neighbours(
    df: DataFrame,
    radius: int = 3,
    *,
    tile_size: int = 1000,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add or replace ``n_near``, the number of other rows with a ``fingerprint`` within ``radius`` bits.

    A null fingerprint gets a null count. Pairs are aggregated within each tile, so a large cluster of near-duplicates
    produces rows per member rather than per pair.
    """
    fingerprint_counts = _count_by_fingerprint(df, scratch)
    tiles = _build_table_tiles(fingerprint_counts, radius, tile_size)
    near_counts = map_rows(
        tiles, partial(_count_pairs, radius), "fingerprint string, n_near long"
    )
    exact_counts = fingerprint_counts.select("fingerprint", F.col("copies") - 1)
    join_key = unique_column_name(df, "counted")
    counts = (
        near_counts.union(exact_counts)
        .groupBy(F.col("fingerprint").alias(join_key))
        .agg(F.sum("n_near").alias("n_near"))
    )
    return (
        df.drop("n_near")
        .join(
            enable_skew_split(counts), F.col("fingerprint") == F.col(join_key), "left"
        )
        .drop(join_key)
    )


def _compute_simhash(term_words: int, text: bytes | None) -> tuple[str]:
    words = word_hashes((text or b"").lower().split())
    terms, frequencies = np.unique(
        reduce_windows(words, min(term_words, len(words)), pair_hashes),
        return_counts=True,
    )
    hashes = (
        np.column_stack([terms, pair_hashes(terms, terms >> 32)])
        .astype("<u8", copy=False)
        .view(np.uint8)
    )
    weights = np.frexp(frequencies)[1].astype(np.float32)
    bit_weights = np.zeros(FINGERPRINT_BITS)
    for start in range(0, len(terms), _TERMS_PER_BATCH):
        batch = slice(start, start + _TERMS_PER_BATCH)
        bit_weights += weights[batch] @ np.unpackbits(hashes[batch]).reshape(
            -1, FINGERPRINT_BITS
        ).astype(np.float32)
    return (np.packbits(2 * bit_weights > weights.sum(dtype=float)).tobytes().hex(),)


def _count_by_fingerprint(df: DataFrame, scratch: Scratch | None) -> DataFrame:
    return stage(
        df.groupBy("fingerprint").agg(F.count("*").alias("copies")).dropna(), scratch
    )


def _prefix_ranges(radius: int) -> list[tuple[tuple[int, int], ...]]:
    """Return the ranges of hex digits that form each table's prefix."""
    n_blocks = radius + _PREFIX_BLOCKS
    if not _PREFIX_BLOCKS <= n_blocks <= _HEX_DIGITS:
        raise ValueError(
            f"The radius must lie between 0 and {_HEX_DIGITS - _PREFIX_BLOCKS}."
        )
    return list(
        combinations(
            pairwise(_HEX_DIGITS * i // n_blocks for i in range(n_blocks + 1)),
            _PREFIX_BLOCKS,
        )
    )


def _build_table_tiles(
    fingerprint_counts: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    prefix_hashes = [
        F.xxhash64(
            *(
                F.substring("fingerprint", start + 1, end - start)
                for start, end in prefix
            )
        )
        for prefix in _prefix_ranges(radius)
    ]
    member = F.struct("fingerprint", "copies").alias("member")
    entries = fingerprint_counts.select(
        member, F.posexplode(F.array(*prefix_hashes)).alias("table", "front")
    )
    tiles = build_pair_tiles(entries, ["table", "front"], "member", tile_size)
    side_fields = [
        (side, field)
        for side in ("left", "right")
        for field in ("fingerprint", "copies")
    ]
    return tiles.select(
        "table",
        *(F.col(side)[field].alias(f"{side}_{field}") for side, field in side_fields),
    )


def _to_uint64_words(fingerprints: list[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint64).reshape(
        -1, FINGERPRINT_BITS // 64
    )


def _prefix_masks(radius: int) -> np.ndarray:
    def to_hex_mask(prefix: tuple[tuple[int, int], ...]) -> str:
        return "".join(
            "f" if any(start <= pos < end for start, end in prefix) else "0"
            for pos in range(_HEX_DIGITS)
        )

    return _to_uint64_words([to_hex_mask(prefix) for prefix in _prefix_ranges(radius)])


def _find_tile_matches(
    masks: np.ndarray, table: int, left: list[str], right: list[str] | None, radius: int
) -> tuple:
    """Return the indices and distances of a tile's near pairs, skipping pairs that share an earlier table's prefix."""
    differences = _to_uint64_words(left)[:, None] ^ _to_uint64_words(
        left if right is None else right
    )
    distances = np.bitwise_count(differences).sum(axis=2, dtype=np.uint8)
    left_idx, right_idx = np.nonzero(
        np.triu(distances <= radius, 1) if right is None else distances <= radius
    )
    for mask_idx, mask in enumerate(masks[: table + 1]):
        keep = (differences[left_idx, right_idx] & mask).any(axis=1) == (
            mask_idx < table
        )
        left_idx = left_idx[keep]
        right_idx = right_idx[keep]
    return left_idx, right_idx, distances[left_idx, right_idx]


def _list_pairs(radius: int, tiles: Rows) -> Iterator[tuple]:
    masks = _prefix_masks(radius)
    for table, left, _, right, _ in tiles:
        for left_idx, right_idx, distance in zip(
            *_find_tile_matches(masks, table, left, right, radius)
        ):
            yield *sorted(
                [left[left_idx], (left if right is None else right)[right_idx]]
            ), int(distance)


def _count_pairs(radius: int, tiles: Rows) -> Iterator[tuple]:
    masks = _prefix_masks(radius)
    for table, left, left_copies, right, right_copies in tiles:
        left_idx, right_idx, _ = _find_tile_matches(masks, table, left, right, radius)
        if right is None:
            members, copies = left, np.asarray(left_copies)
        else:
            members, copies, right_idx = (
                left + right,
                np.append(left_copies, right_copies),
                right_idx + len(left),
            )
        near_counts = np.bincount(
            np.append(left_idx, right_idx),
            copies[np.append(right_idx, left_idx)],
            len(members),
        )
        yield from (
            (members[i], int(near_counts[i])) for i in np.flatnonzero(near_counts)
        )
