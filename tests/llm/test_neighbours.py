"""Test approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest

from starwright.llm import queries
from starwright.llm.cross_polytope import CrossPolytopeTables
from starwright.llm.neighbours import SearchSettings, nearest_neighbours
from tests.building import create_df
from tests.comparing import collect_sorted

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, score string"


def brute_force_neighbours(
    vectors: dict[int, np.ndarray], every: int, count: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(
        (vec_id, vector) for vec_id, vector in vectors.items() if vec_id % every == 0
    ):
        scores = {
            vec_id: query @ other / np.sqrt((query @ query) * (other @ other))
            for vec_id, other in vectors.items()
        }
        nearest_ids = sorted(
            scores.keys() - {query_id},
            key=lambda vec_id: (-round(scores[vec_id], 12), vec_id),
        )[:count]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbours


def test_rotation_preserves_angles_and_probes_visit_nearest_buckets_first():
    vectors = np.random.default_rng(1).normal(size=(20, 8))
    tables = CrossPolytopeTables(width=8, hashes=2, tables=1)
    rotated_a, rotated_b = (
        tables.rotate(vectors, 0, hash_index) for hash_index in (0, 1)
    )
    assert rotated_a @ rotated_a.T == pytest.approx(vectors @ vectors.T, abs=1e-4)
    probes = tables.probes(vectors, 0, 30)
    assert probes[:, 0].tolist() == tables.buckets(vectors, 0).tolist()
    for vec_a, vec_b, buckets in zip(rotated_a, rotated_b, probes):
        bucket_scores = np.array(
            [a + b for a, b in product([*vec_a, *-vec_a], [*vec_b, *-vec_b])]
        )
        assert bucket_scores[buckets] == pytest.approx(
            np.sort(bucket_scores)[::-1][:30]
        )


def test_exhaustive_probing_is_exact_with_duplicates_ties_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    vectors = dict(enumerate(rng.normal(size=(150, 6))))
    vectors |= {vec_id: vectors[0] * (1 + vec_id % 2) for vec_id in range(150, 230)}
    vectors |= {
        vec_id: vectors[1] + rng.normal(size=6) / 100 for vec_id in range(230, 300)
    }
    vectors[300] = np.array([1.0, 2, 0, 0, 0, 0])
    rows = [
        (vec_id, vector.tolist()) for vec_id, vector in vectors.items() if vec_id != 300
    ] + [(300, [1e300, 2e300])]
    rows += [
        (310, None),
        (320, [0.0] * 6),
        (330, [None, 1.0]),
        (340, [np.nan, 1.0]),
        (350, [np.inf]),
        (360, []),
    ]
    rows += [(None, vectors[10].tolist()), *rows[:20]]
    df = create_df(spark, VECTORS_SCHEMA, *((*row, "mine") for row in rows))

    settings = SearchSettings(tables=2, probes=256, cell_numbers=8 * 10)
    actual = collect_sorted(
        nearest_neighbours(df.where("vec_id % 10 = 0"), df, 4, settings)
    )
    expected = brute_force_neighbours(vectors, every=10, count=4)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        *[(0, [1.0, 0.0], ""), (1, [-1.0, 0.0], ""), (2, [0.0, 2.0], "")][:size],
    )
    assert len(collect_sorted(nearest_neighbours(df, df, 5))) == size * (size - 1)


def test_query_recall_is_at_least_93_percent(spark, large_folder):
    embeddings_pdf = pd.read_parquet(f"{large_folder}/embeddings.parquet")
    expected = brute_force_neighbours(
        {
            row.vec_id: row.embedding.astype(float)
            for row in embeddings_pdf.itertuples()
        },
        every=50,
        count=5,
    )
    actual = {
        (row[0], row[2]): row[3]
        for row in collect_sorted(queries.embedding_neighbours(spark, large_folder))
    }
    hits = [
        (actual[query_id, vec_id], score)
        for query_id, _, vec_id, score in expected
        if (query_id, vec_id) in actual
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.93 * len(expected)
    assert all(
        score == pytest.approx(exact_score, abs=1e-14) for score, exact_score in hits
    )
