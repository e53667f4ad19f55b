"""Pack pieces into sequences with best-fit decreasing, and report a lower bound on the sequence count.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. Dual feasible functions
(Fekete and Schepers 2001) give a lower bound on its sequence count. A partition that meets its bound is optimal and is
left unchanged. Partitions with an optimality gap are merged in small groups and repacked until the count stops
improving.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.documents import unique_column_name
from starwright.llm.tasks import Rows, hash_bucket, map_groups, stage
from starwright.sources.snapshot import Scratch

# A piece is a (length, item id) pair; a bin holds the pieces of one sequence.
Piece = tuple[int, int]
Bin = list[Piece]

_ROUNDING_STEPS = 20
_PARTITIONS_PER_EXCHANGE = 4
_PARTITION_SCHEMA = (
    "partition long, sequences long, lower_bound long, "
    "sequence_id array<long>, length array<long>, item array<long>, offset array<long>"
)


class PackingResult(NamedTuple):
    """Pieces with their sequence assignments, plus the ``sequences`` count and ``lower_bound`` per ``partition``."""

    placed: DataFrame
    certificates: DataFrame


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    partition_pieces: int = 25_000,
    max_exchanges: int = 4,
    scratch: Scratch | None = None,
) -> PackingResult:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Existing columns with those two names are overwritten, and all others are preserved. Duplicate rows are packed
    separately. A piece of length ``capacity`` gets its own sequence and belongs to no partition. Raises ``ValueError``
    if any length is null, below 1 or above ``capacity``.
    """
    item_col = unique_column_name(pieces, "item")
    length = F.col("length")
    with_ids = stage(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, F.monotonically_increasing_id()
        ),
        scratch,
    )
    is_valid = F.coalesce(length.between(1, capacity), F.lit(False))
    num_short, num_invalid = with_ids.agg(
        F.count_if(length < capacity), F.count_if(~is_valid)
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length between 1 and {capacity}."
        )
    partition = hash_bucket(max(1, ceil(num_short / partition_pieces)), item_col)
    short_pieces = with_ids.filter(length < capacity).select(
        partition.alias("group"), partition.alias("own"), length, item_col
    )
    partitions = stage(
        map_groups(
            short_pieces, "group", partial(_pack_partition, capacity), _PARTITION_SCHEMA
        ),
        scratch,
    )
    partitions = _repack_partitions(partitions, capacity, max_exchanges, scratch)
    assignments = partitions.select(
        F.inline(F.arrays_zip(F.col("item").alias(item_col), "sequence_id", "offset"))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could wrongly broadcast the assignments.
    placed = with_ids.join(assignments.hint("merge"), item_col, "left").withColumns(
        {
            "sequence_id": F.coalesce("sequence_id", item_col),
            "offset": F.coalesce("offset", F.lit(0)),
        }
    )
    return PackingResult(
        placed.drop(item_col),
        partitions.select("partition", "sequences", "lower_bound"),
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Build one training row per sequence: concatenated ``ids``, plus the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    metadata_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", ids.alias("ids"), *metadata_columns)
    )


def best_fit_decreasing(pieces: Iterable[Piece], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the fullest bin with enough free space."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    # Bit r is set if some bin has exactly r free slots, so the best fit is the lowest set bit >= the piece length.
    free_space_mask = 0
    for piece in sorted(pieces, reverse=True):
        if fit_mask := free_space_mask >> piece[0]:
            free_space = piece[0] + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(piece)
        bins_by_free_space[free_space - piece[0]].append(target_bin)
        free_space_mask |= 1 << free_space - piece[0]
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins needed by any packing.

    A dual feasible function transforms sizes so that any set that fit in a bin still fits, so the sum of the
    transformed sizes gives a bound. The functions used here map sizes below a threshold to zero, map sizes that leave
    less free space than the threshold to a full bin, and round the rest down to fixed fractions of a bin.
    """
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    large_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    size_mappings = [sizes]
    for steps in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        size_mappings.append(
            np.where(remainder == 0, sizes * steps, quotient * capacity)
        )
    bounds = []
    for mapped_sizes in size_mappings:
        cumulative = np.cumsum(counts * mapped_sizes)
        medium_totals = cumulative[capacity - thresholds] - cumulative[thresholds - 1]
        bounds.append((large_counts - (-medium_totals // mapped_sizes[capacity])).max())
    return int(max(bounds))


def _repack_partitions(
    partitions: DataFrame, capacity: int, max_exchanges: int, scratch: Scratch | None
) -> DataFrame:
    has_gap = F.col("sequences") > F.col("lower_bound")
    prev_num_sequences = None
    for iteration in range(max_exchanges):
        num_with_gap, num_sequences = partitions.agg(
            F.count_if(has_gap), F.sum("sequences")
        ).first()
        if num_with_gap < 2 or num_sequences == prev_num_sequences:
            break
        group = hash_bucket(
            ceil(num_with_gap / _PARTITIONS_PER_EXCHANGE), "partition", F.lit(iteration)
        ).alias("group")
        to_repack = partitions.filter(has_gap).select(
            group, "partition", "sequence_id", "length", "item"
        )
        repacked = map_groups(
            to_repack, "group", partial(_exchange_pieces, capacity), _PARTITION_SCHEMA
        )
        partitions = stage(partitions.filter(~has_gap).union(repacked), scratch)
        prev_num_sequences = num_sequences
    return partitions


def _pack_partition(capacity: int, pieces: Rows) -> Iterator[tuple]:
    partition_ids, lengths, item_ids = zip(*pieces)
    yield _build_partition_row(
        partition_ids[0],
        best_fit_decreasing(zip(lengths, item_ids), capacity),
        capacity,
    )


def _exchange_pieces(capacity: int, partitions: Rows) -> Iterator[tuple]:
    """Try repacking all bins or only underfilled ones, then redistribute the smallest packing round-robin."""
    partition_ids, bins = [], []
    for partition_id, *columns in sorted(partitions, key=itemgetter(0)):
        partition_ids.append(partition_id)
        rows = zip(*(column.tolist() for column in columns))
        bins += [
            [row[1:] for row in sequence_rows]
            for _, sequence_rows in groupby(rows, itemgetter(0))
        ]
    full_bins, underfilled_bins = [], []
    for pieces in bins:
        (
            full_bins
            if sum(length for length, _ in pieces) == capacity
            else underfilled_bins
        ).append(pieces)
    repacked = (
        best_fit_decreasing(chain.from_iterable(pool), capacity)
        for pool in (underfilled_bins, bins)
    )
    best_packing = min(bins, full_bins + next(repacked), next(repacked), key=len)
    for idx, partition_id in enumerate(partition_ids):
        if assigned_bins := best_packing[idx :: len(partition_ids)]:
            yield _build_partition_row(partition_id, assigned_bins, capacity)


def _build_partition_row(partition_id: int, bins: list[Bin], capacity: int) -> tuple:
    """Build a partition's output row. Each sequence uses its first piece's id, so ids are unique without a counter."""
    assignments = [
        (pieces[0][1], length, item_id, offset)
        for pieces in bins
        for (length, item_id), offset in zip(
            pieces, accumulate((length for length, _ in pieces), initial=0)
        )
    ]
    columns = [np.array(column) for column in zip(*assignments)]
    return partition_id, len(bins), lower_bound(columns[1], capacity), *columns
