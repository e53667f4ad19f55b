"""Group identical text windows into small buckets without shuffling every window.

A window's *anchor* is the smallest hash among the shorter n-grams it contains (a minimizer: Roberts et al. 2004,
Schleimer et al. 2003). Identical windows have the same anchor, and adjacent windows usually do too, so a text splits
into a few *segments* of consecutive windows with one anchor each. A segment whose anchor is unique cannot contain a
repeat. The remaining segments are deduplicated, fetched with their occurrence counts, and bucketed by anchor for a
*solver* that finds the exact repeats. Segments are identified by 128-bit digests.

A skewed anchor (one with too many distinct segments, e.g. at the edge of a very common passage) is not sent to a
single task. Its segments are split again using longer n-grams, and finally whole windows, which rules out such skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starwright.llm.arrays import reduce_windows, pair_hashes, run_start_mask
from starwright.llm.tasks import (
    Rows,
    chunks,
    hash_bucket,
    map_groups,
    map_rows,
    estimate_num_buckets,
    enable_skew_split,
    stage,
)
from starwright.llm.units import BYTES_PER_BATCH, UnitBatch
from starwright.sources.snapshot import Scratch

_WINDOWS_PER_BATCH = 2 * BYTES_PER_BATCH


class TextUnit(NamedTuple):
    """The unit of a window (word or byte), with functions to split a text, rejoin it, and read a batch of texts."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    read: Callable[[Sequence[bytes]], UnitBatch]


WORDS = TextUnit(bytes.split, b" ".join, UnitBatch.of_words)
BYTES = TextUnit(bytes, bytes, UnitBatch.of_bytes)


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for finding windows of ``length`` units that occur at least twice.

    ``solver`` receives one bucket's (anchor, digest, copies, text) rows. For each segment with a repeated window, it
    yields the digest and the start and end, in units, of the span those windows cover. There is only one span, since
    all windows of a segment overlap. ``bucket_bytes`` is the target bucket size, and ``crowd`` is the number of
    distinct segments that may share an anchor before they are split again. Neither setting affects the result.
    """

    unit: TextUnit
    length: int
    solver: Callable[[Rows], Rows]
    bucket_bytes: int
    crowd: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("A window needs a length of at least 1.")


class RepeatSearchResult(NamedTuple):
    """The output of :func:`find_repeats`."""

    # key, first, digest: the start location of each segment with a repeated anchor.
    places: DataFrame
    # digest, text: those segments, deduplicated.
    stretches: DataFrame
    # digest, start, end: the span of a segment covered by repeated windows.
    spans: DataFrame


def find_repeats(
    texts: DataFrame, search: RepeatSearch, scratch: Scratch
) -> RepeatSearchResult:
    """Find repeats in ``texts`` (binary ``key``, binary ``text``). Rows with the same key must have the same text."""
    max_reach = max(1, search.length * 3 // 4)
    reaches = sorted({max_reach, isqrt(max_reach), 1}, reverse=True)
    return _search_recursively(
        texts.select("key", "text", F.lit(1).cast("long").alias("copies")),
        search,
        reaches,
        scratch,
    )


def merge_spans(starts: Iterable[int], ends: Iterable[int]) -> list[list[int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[list[int]] = []
    for start, end in sorted(zip(map(int, starts), map(int, ends))):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _search_recursively(
    texts: DataFrame, search: RepeatSearch, reaches: Sequence[int], scratch: Scratch
) -> RepeatSearchResult:
    """Search with ``reaches[0]`` n-grams per window, then recurse on skewed segments with the remaining values."""
    locations = _find_repeated_locations(texts, search, reaches[0], scratch)
    segments = stage(_fetch_distinct_segments(texts, locations, search), scratch)
    skewed = segments.filter("crowded")
    if len(reaches) == 1 or skewed.isEmpty():
        return RepeatSearchResult(
            locations, segments, stage(_solve_buckets(segments, search), scratch)
        )
    with Scratch() as nested_scope:
        nested = _search_recursively(
            skewed.select(F.col("digest").alias("key"), "text", "copies"),
            search,
            reaches[1:],
            nested_scope,
        )
        by_segment = nested.places.join(nested.spans, "digest").groupBy(
            F.col("key").alias("digest")
        )
        offset = F.col("first")
        skewed_spans = by_segment.agg(
            F.min(offset + F.col("start")).alias("start"),
            F.max(offset + F.col("end")).alias("end"),
        )
        spans = _solve_buckets(segments.filter(~F.col("crowded")), search).unionByName(
            skewed_spans
        )
        return RepeatSearchResult(locations, segments, stage(spans, scratch))


def _find_repeated_locations(
    texts: DataFrame, search: RepeatSearch, reach: int, scratch: Scratch
) -> DataFrame:
    field_types = {
        "first": "int",
        "size": "int",
        "anchor": "long",
        "echo": "int",
        "digest": "binary",
    }
    schema = "key binary, copies long, " + ", ".join(
        f"{name} array<{dtype}>" for name, dtype in field_types.items()
    )
    with Scratch() as temp_scope:
        segmented = stage(
            map_rows(
                texts,
                partial(_segment_texts, search.unit, search.length, reach),
                schema,
            ),
            temp_scope,
        )
        anchors = segmented.select("copies", F.inline(F.arrays_zip("anchor", "echo")))
        anchor_counts = anchors.groupBy("anchor").agg(
            F.sum(F.col("copies") + F.col("echo")).alias("sightings")
        )
        repeated_anchors = enable_skew_split(
            anchor_counts.filter(F.col("sightings") > 1).select("anchor")
        )
        locations = segmented.select(
            "key", "copies", F.inline(F.arrays_zip("first", "size", "anchor", "digest"))
        )
        return stage(locations.join(repeated_anchors, "anchor", "left_semi"), scratch)


def _segment_texts(
    unit: TextUnit, length: int, reach: int, texts: Rows
) -> Iterator[tuple]:
    eligible_rows = (row for row in texts if len(row[1]) >= length)
    for chunk in chunks(eligible_rows, BYTES_PER_BATCH, lambda row: len(row[1])):
        keys, contents, copies = zip(*chunk)
        units = unit.read(contents)
        for offset in range(0, len(units.numbers) - length + 1, _WINDOWS_PER_BATCH):
            text_idx, *columns = _extract_segments(units, offset, length, reach)
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(text_idx)).tolist(), len(text_idx)]
            ):
                yield keys[text_idx[start]], copies[text_idx[start]], *(
                    column[start:end].copy() for column in columns
                )


def _extract_segments(units: UnitBatch, offset: int, length: int, reach: int) -> tuple:
    """Extract the batch of segments starting at ``offset``, dropping any that cross a text boundary.

    Return each segment's text index, start within that text, size, anchor, anchor-repeat flag and digest.
    """
    unit_hashes = units.numbers[offset : offset + _WINDOWS_PER_BATCH + length - 1]
    # Start a new segment at the beginning of each text, and at the first window that crosses a text's end.
    breaks = np.concatenate([units.bounds, units.bounds - length + 1]) - offset
    starts, *columns = _find_segment_bounds(unit_hashes, breaks, length, reach)
    starts += offset
    text_idx = np.searchsorted(units.bounds, starts, side="right") - 1
    in_bounds = starts + length <= units.bounds[text_idx + 1]
    text_idx, starts, sizes, anchors, anchor_repeats = (
        column[in_bounds] for column in (text_idx, starts, *columns)
    )
    digests = list(map(xxh3_128_digest, units.between(starts, starts + sizes)))
    starts, sizes, anchor_repeats = (
        column.astype(np.int32)
        for column in (starts - units.bounds[text_idx], sizes, anchor_repeats)
    )
    return text_idx, starts, sizes, anchors, anchor_repeats, digests


def _find_segment_bounds(
    unit_hashes: np.ndarray, breaks: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, size and anchor, and whether the anchor repeats within the segment."""
    ngram_hashes = reduce_windows(unit_hashes, length - reach + 1, pair_hashes).view(
        np.int64
    )
    anchors = reduce_windows(ngram_hashes, reach, np.minimum)
    is_start = run_start_mask(anchors)
    is_start[breaks[(breaks >= 0) & (breaks < len(is_start))]] = True
    anchor_repeats = (ngram_hashes[reach - 1 :] == anchors) & ~is_start
    if anchor_repeats.any():
        # Periodic text keeps the same anchor indefinitely, so split it at fixed intervals.
        run_bounds = np.append(np.flatnonzero(is_start), len(is_start))
        for run in np.flatnonzero(np.diff(run_bounds) > reach):
            is_start[run_bounds[run] : run_bounds[run + 1] : reach] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(anchors)) + (length - 1)
    return (
        starts,
        sizes,
        anchors[starts],
        np.logical_or.reduceat(anchor_repeats, starts),
    )


def _fetch_distinct_segments(
    texts: DataFrame, locations: DataFrame, search: RepeatSearch
) -> DataFrame:
    """Read the text of each distinct segment from its first occurrence."""
    segments = locations.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "first", "size")).alias("home"),
    )
    skewed_anchors = (
        segments.groupBy("anchor").count().filter(F.col("count") > search.crowd)
    )
    is_skewed = F.col("count").isNotNull().cast("int").alias("crowded")
    segment_list = F.collect_list(
        F.struct("anchor", "digest", "copies", is_skewed, "home.first", "home.size")
    )
    requests = (
        segments.join(enable_skew_split(skewed_anchors), "anchor", "left")
        .groupBy("home.key")
        .agg(segment_list.alias("wanted"))
    )
    fields = [
        f"wanted.{name}"
        for name in ("anchor", "digest", "copies", "crowded", "first", "size")
    ]
    fetched = map_rows(
        texts.select("key", "text")
        .join(enable_skew_split(requests), "key")
        .select("text", *fields),
        partial(_read_segments, search.unit),
        "anchor long, digest binary, copies long, crowded boolean, text binary",
    )
    return fetched.distinct()


def _read_segments(unit: TextUnit, orders: Rows) -> Iterator[tuple]:
    for text, *segment_fields in orders:
        units = unit.split(text)
        for anchor, digest, copies, is_skewed, start, size in zip(*segment_fields):
            yield int(anchor), digest, int(copies), bool(is_skewed), unit.join(
                units[start : start + size]
            )


def _solve_buckets(segments: DataFrame, search: RepeatSearch) -> DataFrame:
    bucket = hash_bucket(
        estimate_num_buckets(segments, F.length("text"), search.bucket_bytes), "anchor"
    ).alias("bucket")
    bucketed = segments.select(bucket, "anchor", "digest", "copies", "text")
    return map_groups(
        bucketed, "bucket", search.solver, "digest binary, start int, end int"
    )
