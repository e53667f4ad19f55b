"""Approximate nearest neighbour search by cosine similarity, using cross-polytope LSH and exact reranking.

Every vector is hashed into every table, and each table's buckets are partitioned into *cells* of bounded size. A query
is routed once to each cell containing a bucket it probes, and each cell returns only its top candidates. Duplicate
query vectors are searched once, and duplicate candidates are indexed only as many times as they can appear in a result.
Cells that are still oversized are split on both the index side and the query side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import run_start_mask
from starwright.llm.cross_polytope import CrossPolytopeTables
from starwright.llm.tasks import (
    Rows,
    chunks,
    hash_bucket,
    map_cogroups,
    map_rows,
    enable_skew_split,
    stage,
)
from starwright.operators.groups import top_per_group
from starwright.sources.snapshot import Scratch

_VALUES_PER_BATCH = 1 << 17
# Odd multiplier that spreads adjacent buckets across cells.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SearchSettings:
    """LSH search settings: the number of hash ``tables`` and ``probes`` per table.

    If unset, ``probes`` is tuned to the smallest value that reaches the target ``recall`` on a sample of at most
    ``tuning_queries`` queries. ``cell_numbers`` (vector count times width) controls task size and does not affect
    results.
    """

    tables: int = 8
    probes: int | None = None
    recall: float = 0.98
    tuning_queries: int = 100
    cell_numbers: int = 1 << 21
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Candidates with the query's id are excluded, and ties are broken by
    the smaller id. Rows are ignored if the id is null or the vector is null, zero, or contains a null or non-finite
    value. Shorter vectors are zero-padded. Duplicate ids count once, with their highest score.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    # Fetch one extra neighbour, since one result may be the query itself.
    fetch_k = k + 1
    keyed_queries = stage(
        _select_valid_vectors(queries).withColumn(
            "query", F.unhex(F.md5(F.to_json("vector")))
        ),
        scratch,
    )
    with Scratch() as temp_scope:
        capped_candidates = top_per_group(
            _select_valid_vectors(candidates), ["vector"], ["vec_id"], fetch_k, "copy"
        )
        vectors = stage(capped_candidates.drop("copy"), temp_scope)
        unique_queries = stage(
            keyed_queries.select("query", "vector").distinct(), temp_scope
        )
        matches = _search_index(unique_queries, vectors, fetch_k, settings, temp_scope)
        nearest = stage(
            _top_k_per_query(matches, "query", fetch_k).drop("rank"), scratch
        )
    pairs = keyed_queries.select("query", F.col("vec_id").alias("query_id")).join(
        nearest, "query"
    )
    non_self_pairs = pairs.filter(F.col("query_id") != F.col("vec_id"))
    return _top_k_per_query(non_self_pairs, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select distinct rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors are not upcast until scoring, which halves their shuffle size without affecting scores.
    """
    vector_type = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    ).distinct()


def _vector_field(df: DataFrame) -> str:
    return f"vector {dict(df.dtypes)['vector']}"


def _top_k_per_query(scored: DataFrame, query_col: str, k: int) -> DataFrame:
    deduplicated = scored.groupBy(query_col, "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_per_group(
        deduplicated, [query_col], [F.desc("score"), "vec_id"], k, "rank"
    )


def _search_index(
    queries: DataFrame,
    vectors: DataFrame,
    kept: int,
    settings: SearchSettings,
    scratch: Scratch,
) -> DataFrame:
    (num_vectors, vector_dim), (_, query_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (vectors, queries)
    )
    tables = CrossPolytopeTables.sized_for(
        num_vectors,
        max(vector_dim or 0, query_dim or 0),
        settings.tables,
        settings.seed,
    )
    probes = settings.probes or _tune_probe_count(
        queries, vectors, kept, tables, settings
    )
    rows_per_cell = max(1, settings.cell_numbers // tables.width)
    num_cells = max(1, ceil(num_vectors / rows_per_cell))
    schema = (
        f"vec_id long, {_vector_field(vectors)}, cell array<long>, bucket array<long>"
    )
    hashed = stage(
        map_rows(vectors, partial(_hash_vectors, tables, num_cells), schema), scratch
    )
    index = hashed.select(F.inline(F.arrays_zip("cell", "bucket")), "vec_id", "vector")
    schema = f"cell long, buckets array<long>, query binary, {_vector_field(queries)}"
    probe_requests = stage(
        map_rows(queries, partial(_plan_probes, tables, num_cells, probes), schema),
        scratch,
    )
    schema = "query binary, vec_id array<long>, score array<double>"
    tiles = _assign_tiles(index, probe_requests, 2 * rows_per_cell, scratch)
    matches = map_cogroups(*tiles, "tile", partial(_rerank, tables.width, kept), schema)
    return matches.select("query", F.inline(F.arrays_zip("vec_id", "score")))


def _assign_tiles(
    index: DataFrame, visits: DataFrame, tile_rows: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Add a salted ``tile`` key to both sides, pairing every index split with every query split in the same cell."""
    num_splits = F.ceil(F.count("*") / tile_rows)
    split_counts = [
        df.groupBy("cell").agg(num_splits.alias(name))
        for df, name in ((index, "across"), (visits, "down"))
    ]
    grid = enable_skew_split(
        stage(split_counts[0].join(split_counts[1], "cell"), scratch)
    )

    def add_tile_key(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        replica_ids = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        salted = (
            df.join(grid, "cell")
            .withColumn(salt_col, hash_bucket(F.col(salt_col), id_col))
            .withColumn(replica_col, replica_ids)
        )
        return salted.select(
            F.concat_ws("/", "cell", "across", "down").alias("tile"),
            *df.drop("cell").columns,
        )

    return add_tile_key(index, "vec_id", "across", "down"), add_tile_key(
        visits, "query", "down", "across"
    )


def _tune_probe_count(
    queries: DataFrame,
    vectors: DataFrame,
    kept: int,
    tables: CrossPolytopeTables,
    settings: SearchSettings,
) -> int:
    """Estimate the probe count needed for the target recall from one brute-force scan for a sample of queries."""
    sample = [
        row.vector for row in queries.orderBy("query").take(settings.tuning_queries)
    ]
    unit_vectors = _unit_vectors(sample, tables.width)
    schema = f"number int, score double, vec_id long, {_vector_field(vectors)}"
    scored = map_rows(
        vectors, partial(_find_exact_neighbours, unit_vectors, kept), schema
    )
    ground_truth = top_per_group(
        scored, ["number"], [F.desc("score"), "vec_id"], kept, "rank"
    ).collect()
    # Exclude self-matches: the first probe always finds them, so they say nothing about recall.
    non_self_matches = [row for row in ground_truth if row.vector != sample[row.number]]
    neighbours = _unit_vectors([row.vector for row in non_self_matches], tables.width)
    return tables.probes_to_find(
        unit_vectors[[row.number for row in non_self_matches]],
        neighbours,
        settings.recall,
    )


def _to_scaled_matrix(vectors: Sequence[Sequence[float]], width: int) -> np.ndarray:
    """Zero-pad each row and scale it by a power of two, avoiding overflow while keeping cosines bit-identical."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _unit_vectors(vectors: Sequence[Sequence[float]], width: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, width)
    return matrix / _norms(matrix)[:, None]


def _find_exact_neighbours(
    sample: np.ndarray, kept: int, vectors: Rows
) -> Iterator[tuple]:
    width = sample.shape[1]
    for chunk in chunks(vectors, _VALUES_PER_BATCH, lambda _: width):
        scores = sample @ _unit_vectors([vector for _, vector in chunk], width).T
        for query_idx, top_indices in enumerate(np.argsort(-scores, axis=1)[:, :kept]):
            yield from (
                (query_idx, scores[query_idx, vector_idx], *chunk[vector_idx])
                for vector_idx in top_indices
            )


def _assign_cells(
    buckets: np.ndarray, table: int | np.ndarray, cells: int
) -> np.ndarray:
    return (
        table * cells
        + (buckets.astype(np.uint64) * _HASH_MULTIPLIER >> 32).astype(np.int64) % cells
    )


def _hash_vectors(
    tables: CrossPolytopeTables, cells: int, vectors: Rows
) -> Iterator[tuple]:
    for chunk in chunks(vectors, _VALUES_PER_BATCH, lambda _: tables.width):
        unit_vectors = _unit_vectors([vector for _, vector in chunk], tables.width)
        buckets = np.column_stack(
            [tables.buckets(unit_vectors, table) for table in range(tables.tables)]
        )
        for (vec_id, vector), *assignments in zip(
            chunk, _assign_cells(buckets, np.arange(tables.tables), cells), buckets
        ):
            yield vec_id, np.array(vector), *assignments


def _plan_probes(
    tables: CrossPolytopeTables, cells: int, probes: int, queries: Rows
) -> Iterator[tuple]:
    for chunk in chunks(queries, _VALUES_PER_BATCH, lambda _: tables.width + probes):
        unit_vectors = _unit_vectors([vector for _, vector in chunk], tables.width)
        for table in range(tables.tables):
            for (query, vector), buckets in zip(
                chunk, tables.probes(unit_vectors, table, probes)
            ):
                cell_ids = _assign_cells(buckets, table, cells)
                order = np.argsort(cell_ids)
                starts = np.flatnonzero(run_start_mask(cell_ids[order]))
                for cell, probed_buckets in zip(
                    cell_ids[order][starts].tolist(),
                    np.split(buckets[order], starts[1:]),
                ):
                    yield cell, probed_buckets.copy(), query, np.array(vector)


def _rerank(width: int, kept: int, entries: Rows, visits: Rows) -> Iterator[tuple]:
    entries, visits = sorted(entries, key=lambda entry: entry[0]), list(visits)
    if not entries or not visits:
        return
    buckets, ids, vectors = zip(*entries)
    buckets = np.array(buckets)
    ids = np.array(ids)
    matrix = _to_scaled_matrix(vectors, width)
    query_matrix = _to_scaled_matrix([vector for _, _, vector in visits], width)
    norms = _norms(matrix)
    for (probed_buckets, query, _), vector, norm in zip(
        visits, query_matrix, _norms(query_matrix)
    ):
        starts = np.searchsorted(buckets, probed_buckets)
        ends = np.searchsorted(buckets, probed_buckets, "right")
        sizes = ends - starts
        candidate_indices = np.arange(sizes.sum()) + np.repeat(
            ends - np.cumsum(sizes), sizes
        )
        # Unlike a matrix product, this sums every pair in the same order, so identical vectors get identical scores.
        scores = (matrix[candidate_indices] * vector).sum(axis=1) / (
            norms[candidate_indices] * norm
        )
        order = np.lexsort((ids[candidate_indices], -scores))
        top_indices = order[
            np.sort(np.unique(ids[candidate_indices][order], return_index=True)[1])[
                :kept
            ]
        ]
        yield query, ids[candidate_indices][top_indices], scores[top_indices]
