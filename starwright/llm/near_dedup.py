"""Cluster near-duplicates by SimHash, using a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions.
Candidate pairs share at least that many (position, byte) postings, and each is verified by computing its exact
distance.

A single-byte posting list holds 1/256 of the corpus, so a global index would generate a quadratic number of pairs. The
index is therefore partitioned by a prefix filter: a near-duplicate pair matches in at least ``6 - d`` of its first six
bytes, so each combination of that many positions forms a partition key, and the remaining positions are indexed within
the partition. Identical fingerprints are indexed once, and large partitions are tiled across tasks. No matches are
missed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starwright.llm.documents import document_key, text_bytes, unique_column_name
from starwright.llm.tasks import Rows, map_rows, map_values, enable_skew_split, stage
from starwright.llm.tiles import build_pair_tiles
from starwright.operators.components import connected_components
from starwright.operators.groups import top_per_group
from starwright.sources.snapshot import Scratch

SHINGLE_SEED = 42
_FINGERPRINT_BYTES = 8
_PREFIX_BYTES = 6
_SHINGLES_PER_BATCH = 1 << 15


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each connected component is
    labelled with its smallest document id. Null and empty texts have fingerprint zero, which is matched like any other.
    Duplicate rows are preserved. Null ids are ignored when labelling, so ``component_id`` is null only if every id in
    the component is null.
    """
    members, _ = _assign_components(documents, shingle_words, max_distance, scratch)
    fingerprint = F.lower(
        F.lpad(F.hex("fingerprint"), 2 * _FINGERPRINT_BYTES, "0")
    ).alias("fingerprint")
    return members.select("doc_id", fingerprint, "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Null ids sort last, and ties on id are broken by text digest. If both match, one row is kept arbitrarily.
    """
    _, representatives = _assign_components(
        documents, shingle_words, max_distance, scratch
    )
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "place")
    deduplicated = top_per_group(
        documents.withColumn(key_col, document_key()), [key_col], [key_col], 1, rank_col
    )
    return deduplicated.join(
        representatives.select(F.col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col, rank_col)


def shingle_fingerprint(shingle_words: int) -> Column:
    """Compute a document's SimHash as a signed long: the bits set in more than half of its XXH64 shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle is counted. Text shorter than ``shingle_words`` is
    treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_values(
        partial(_compute_simhash, shingle_words), "bits long", text_bytes()
    )["bits"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1000
) -> DataFrame:
    """Return edges (``one``, ``other``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _PREFIX_BYTES:
        raise ValueError(f"The distance must lie between 0 and {_PREFIX_BYTES - 1}.")
    position_sets = combinations(range(_PREFIX_BYTES), _PREFIX_BYTES - max_distance)
    masks = F.lit(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in position_sets
        ]
    ).cast("array<long>")
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    keyed = entries.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
    tiles = build_pair_tiles(keyed, ["mask", "shared"], "fingerprint", tile_size).drop(
        "shared"
    )
    return map_rows(
        tiles, partial(_find_tile_edges, max_distance), "one long, other long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, scratch: Scratch | None
) -> tuple[DataFrame, DataFrame]:
    """Return each document's component assignment and the key of each component's representative document."""
    fingerprint = shingle_fingerprint(shingle_words).alias("fingerprint")
    fingerprinted = stage(
        documents.select("doc_id", document_key().alias("key"), fingerprint), scratch
    )
    with Scratch() as temp_scope:
        first_document = F.min(
            F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
        ).alias("first")
        unique_fingerprints = stage(
            fingerprinted.groupBy("fingerprint").agg(first_document), temp_scope
        )
        parents = connected_components(
            find_spanning_edges(unique_fingerprints, max_distance), temp_scope
        )
        with_roots = unique_fingerprints.join(
            parents, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint", "first", F.coalesce("parent", "fingerprint").alias("root")
        )
        representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
        labelled = with_roots.join(enable_skew_split(representatives), "root").select(
            "fingerprint",
            F.col("leader.doc_id").alias("component_id"),
            F.when(F.col("first.key") == F.col("leader.key"), F.col("first.key")).alias(
                "key"
            ),
        )
        components = stage(labelled, scratch)
    members = fingerprinted.drop("key").join(components.drop("key"), "fingerprint")
    return members, components.select("key").dropna()


def _compute_simhash(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = words[start : start + _SHINGLES_PER_BATCH + width - 1]
        shingles = map(b" ".join, zip(*(batch[shift:] for shift in range(width))))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 8 * _FINGERPRINT_BYTES)
            .sum(axis=0, dtype=np.uint16)
        )
    return (
        int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
        ),
    )


def _find_tile_edges(max_distance: int, tiles: Rows) -> Iterator[tuple[int, int]]:
    for mask, left, right in tiles:
        candidates = _count_filter(
            mask, left.tolist(), None if right is None else right.tolist(), max_distance
        )
        yield from _spanning_forest(
            pair for pair in candidates if _hamming_distance(*pair) <= max_distance
        )


def _count_filter(
    mask: int, left: list[int], right: list[int] | None, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield a tile's candidate pairs that differ in at most ``max_distance`` byte positions outside ``mask``."""
    positions = [
        position
        for position in range(_FINGERPRINT_BYTES)
        if not mask >> 8 * position & 0xFF
    ]
    min_matches = len(positions) - max_distance
    index: dict[tuple[int, int], list[int]] = defaultdict(list)

    def get_posting_lists(fingerprint: int) -> list[list[int]]:
        return [
            index[position, fingerprint >> 8 * position & 0xFF]
            for position in positions
        ]

    def find_candidate_pairs(fingerprint: int) -> Iterator[tuple[int, int]]:
        match_counts = Counter(chain.from_iterable(get_posting_lists(fingerprint)))
        return (
            (fingerprint, candidate)
            for candidate, count in match_counts.items()
            if count >= min_matches
        )

    for fingerprint in left:
        if right is None:
            yield from find_candidate_pairs(fingerprint)
        for posting_list in get_posting_lists(fingerprint):
            posting_list.append(fingerprint)
    for fingerprint in right or ():
        yield from find_candidate_pairs(fingerprint)


def _hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 8 * _FINGERPRINT_BYTES)).bit_count()


def _spanning_forest(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Yield only edges that merge two components (union-find), so a dense tile emits fewer edges than nodes."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for src, dst in edges:
        if (src_root := find_root(src)) != (dst_root := find_root(dst)):
            parents[src_root] = dst_root
            yield src, dst
