"""Test near-duplicate clustering and weighted fingerprints against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starwright.llm import fingerprints
from starwright.llm.near_dedup import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_spanning_edges,
)
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_words,
    make_document_rows,
    generate_text,
)


def simhash(text: str | None) -> int:
    words = lowercase_words(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_radius(
    values: Iterable[int], radius: int
) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(sorted(set(values)), 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    ]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        components.update(
            dict.fromkeys(merged := components[left] | components[right], merged)
        )
    return components


def clustered_bits(n_bits: int) -> list[int]:
    """Generate distinct values clustered around three centres, many differing only in a few nearby bits."""
    rng = random.Random(2)
    bit_ranges = [range(n_bits), range(n_bits - 12, n_bits), range(0, n_bits, 7)]
    centres = [rng.getrandbits(n_bits) for _ in bit_ranges]
    flips = (
        (centre, rng.sample(bit_range, rng.randint(0, 5)))
        for centre, bit_range in list(zip(centres, bit_ranges)) * 90
    )
    return sorted(
        {
            centre ^ sum(1 << bit for bit in flipped_bits)
            for centre, flipped_bits in flips
        }
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build a chain of near duplicates whose edits accumulate as IDs decrease, plus unrelated and very long texts."""
    rng = random.Random(3)
    words = generate_text(rng, 900).split()
    variants = []
    for edit in range(30):
        words[rng.randrange(len(words))] = f"edit{edit}"
        variants.insert(0, " ".join(words))
    return (
        make_document_rows(
            [
                *variants,
                variants[0].upper(),
                "two words",
                generate_text(rng, 34_000),
                generate_text(rng, 50),
            ]
        )
        + EDGE_CASE_ROWS
    )


def test_clusters_match_connected_components_of_near_duplicate_pairs(spark, rows):
    hashes = [simhash(row[1]) for row in rows]
    clusters = connected_components(hashes, find_pairs_within_radius(hashes, 2))
    assert any(
        (left ^ right).bit_count() > 2
        for cluster in clusters.values()
        for left, right in combinations(cluster, 2)
    )

    def get_min_doc_id(cluster: frozenset[int]) -> int | None:
        return min(
            (
                row[0]
                for row, fingerprint in zip(rows, hashes)
                if fingerprint in cluster and row[0] is not None
            ),
            default=None,
        )

    df = documents(spark, rows)
    expected = [
        (row[0], f"{fingerprint:016x}", get_min_doc_id(clusters[fingerprint]))
        for row, fingerprint in zip(rows, hashes)
    ]
    assert collect_sorted(cluster_near_duplicates(df)) == sort_rows(expected)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_sorted(deduped_df, "doc_id", "key") == sort_rows(
        (get_min_doc_id(cluster), "mine") for cluster in set(clusters.values())
    )


@pytest.mark.parametrize(("distance", "tile_size"), [(2, 1000), (2, 7), (4, 20)])
def test_count_filter_preserves_connectivity_across_tile_sizes(
    spark, distance, tile_size
):
    values = clustered_bits(64)
    signed_df = create_df(
        spark,
        "fingerprint bigint",
        *((value - (value >> 63 << 64),) for value in values),
    )
    edges = [
        (left % 2**64, right % 2**64)
        for left, right in collect_sorted(
            find_spanning_edges(signed_df, distance, tile_size)
        )
    ]
    assert connected_components(values, edges) == connected_components(
        values, find_pairs_within_radius(values, distance)
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 1000), (5, 9)])
def test_block_tables_find_each_pair_within_radius_exactly_once(
    spark, radius, tile_size
):
    values = clustered_bits(128)
    values += values[::3]
    df = create_df(
        spark,
        "fingerprint string, n_near string",
        *((f"{value:032x}", "") for value in values),
        (None, ""),
    )
    expected_pairs = [
        (f"{left:032x}", f"{right:032x}", (left ^ right).bit_count())
        for left, right in find_pairs_within_radius(values, radius)
    ]
    assert (
        expected_pairs
        and collect_sorted(
            fingerprints.find_near_pairs(df, radius, tile_size=tile_size)
        )
        == expected_pairs
    )
    expected_counts = [
        (
            f"{left:032x}",
            sum((left ^ right).bit_count() <= radius for right in values) - 1,
        )
        for left in values
    ]
    counts_df = fingerprints.count_neighbours(df, radius, tile_size=tile_size)
    assert collect_sorted(counts_df) == sort_rows([*expected_counts, (None, None)])


def test_similarity_increases_with_text_overlap(spark):
    rng = random.Random(4)
    base_words, other_words = (
        [f"w{rng.randrange(10**6)}" for _ in range(6000)] for _ in range(2)
    )
    variants = [
        (overlap, " ".join(base_words[:overlap] + other_words[overlap:]).upper())
        for overlap in (0, 3000, 5950, 6000)
    ]
    base_fingerprint = fingerprints.fingerprint(F.lit("\n".join(base_words)))
    similarity = fingerprints.hamming_similarity(
        base_fingerprint, fingerprints.fingerprint(F.col("text"))
    )
    df = create_df(spark, "kept int, text string", *variants)
    unrelated, half_overlap, near_duplicate, identical = (
        row[1] for row in collect_sorted(df, "kept", similarity)
    )
    assert (
        0.35 < unrelated < half_overlap < 0.8 and 0.9 < near_duplicate <= identical == 1
    )


def test_texts_without_words_have_zero_fingerprint(spark):
    fingerprints_df = documents(spark, EDGE_CASE_ROWS).select(
        "text", fingerprints.fingerprint(F.col("text"))
    )
    for text, hex_digest in collect_sorted(fingerprints_df):
        assert len(hex_digest) == 32 and (hex_digest == "0" * 32) != bool(
            lowercase_words(text)
        )


def test_empty_input_returns_no_rows(spark):
    df = documents(spark, [])
    assert (
        collect_sorted(cluster_near_duplicates(df))
        == collect_sorted(fingerprints.count_neighbours(df))
        == []
    )
