"""Remove repeated byte strings using suffix arrays in Burrows-Wheeler form.

A single suffix array over the whole corpus would need a shuffle on every pass. However, suffixes with a long common
prefix share an anchor (minimizer), so the array can be partitioned into independent buckets (see ``stretches``), and
text with only unique anchors can be skipped. Each bucket is transformed shard by shard, and the transforms are merged
by interleave refinement. Consecutive rows with a long enough common prefix form the repeated intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.bwt import merge, transform
from starwright.llm.documents import (
    join_by_document_key,
    document_key,
    text_bytes,
    unique_column_name,
)
from starwright.llm.stretches import BYTES, RepeatSearch, find_repeats, merge_spans
from starwright.llm.tasks import Rows, chunks, map_rows, map_values, stage
from starwright.sources.snapshot import Scratch

_SHARDS_PER_BUCKET = 4


def remove_repeated_bytes(
    documents: DataFrame, length: int = 400, *, scratch: Scratch | None = None
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also occurs at another position in any document.

    All occurrences are removed, including overlapping ones. Repeats are detected on the original input and never
    cross document boundaries. Every row is returned with its columns plus ``kept`` (binary, since a removal may split
    a character), ``n_bytes``, ``n_removed`` and ``spans``, the ``start`` and ``end`` of each maximal removed span.
    Existing columns with those names are replaced.

    A null text is treated as empty. A text shorter than ``length`` is unchanged. Duplicate rows count as repeats of
    each other. Null ids are treated like any other id.
    """
    temp_col = unique_column_name(documents, "found")
    joined = join_by_document_key(
        documents, locate_repeated_bytes(documents, length, scratch=scratch), temp_col
    )
    starts, ends = (
        F.coalesce(F.col(temp_col)[name], F.array().cast("array<int>"))
        for name in ("starts", "ends")
    )
    cleaned = joined.withColumns(
        {
            "kept": map_values(
                _remove_spans, "kept binary", text_bytes(), starts, ends
            )["kept"],
            "n_bytes": F.length(text_bytes()).cast("long"),
            "spans": F.arrays_zip(starts.alias("start"), ends.alias("end")),
        }
    )
    return cleaned.withColumn("n_removed", F.col("n_bytes") - F.length("kept")).drop(
        temp_col
    )


def locate_repeated_bytes(
    documents: DataFrame,
    length: int = 400,
    *,
    bucket_bytes: int = 1 << 18,
    crowd: int = 500,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of repeated spans, as byte offsets, for each document ``key`` with a repeat.

    ``bucket_bytes`` and the skew threshold ``crowd`` control the work per task and do not affect the result.
    """
    texts = documents.select(document_key().alias("key"), text_bytes().alias("text"))
    solver = partial(
        _find_repeated_intervals, length, bucket_bytes // _SHARDS_PER_BUCKET
    )
    with Scratch() as temp_scope:
        repeats = find_repeats(
            texts, RepeatSearch(BYTES, length, solver, bucket_bytes, crowd), temp_scope
        )
        span = F.struct(
            *((F.col("first") + F.col(name)).alias(name) for name in ("start", "end"))
        )
        doc_spans = (
            repeats.places.join(repeats.spans, "digest")
            .groupBy("key")
            .agg(F.collect_set(span).alias("spans"))
        )
        schema = "key binary, starts array<int>, ends array<int>"
        return stage(
            map_rows(
                doc_spans.select("key", "spans.start", "spans.end"),
                _merge_document_spans,
                schema,
            ),
            scratch,
        )


def _find_repeated_intervals(
    length: int, shard_bytes: int, stretches: Rows
) -> Iterator[tuple]:
    _, digests, copies, texts = zip(*stretches)
    merged = merge(
        [transform(shard) for shard in chunks(texts, shard_bytes, len)], length
    )
    interval_ids = np.cumsum(merged.common_prefix < length)
    occurrences = np.bincount(interval_ids, np.array(copies, float)[merged.string])
    last_window_starts = np.array([len(text) - length for text in texts])
    repeated = np.flatnonzero(
        (occurrences[interval_ids] > 1)
        & (merged.offset <= last_window_starts[merged.string])
    )
    min_offsets = last_window_starts.copy()
    max_offsets = np.full(len(texts), -1)
    np.minimum.at(min_offsets, merged.string[repeated], merged.offset[repeated])
    np.maximum.at(max_offsets, merged.string[repeated], merged.offset[repeated])
    for digest, min_offset, max_offset in zip(
        digests, min_offsets.tolist(), max_offsets.tolist()
    ):
        if max_offset >= 0:
            yield digest, min_offset, max_offset + length


def _merge_document_spans(covered: Rows) -> Iterator[tuple]:
    for key, starts, ends in covered:
        yield key, *map(list, zip(*merge_spans(starts, ends)))


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes]:
    return (
        b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ),
    )
