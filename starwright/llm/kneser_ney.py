"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998), trained and applied using joins.

A token's log probability is a telescoping sum: the unknown-word log probability, plus a backoff weight for each of its
contexts in the model, plus a gain for each known n-gram ending at the token. A document's log probability therefore
reduces to a sum of count times weight over the n-grams it shares with the model. Scoring joins counts to weights shard
by shard, with no join back to the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby
from math import ceil, log10
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import (
    pack_arrays,
    run_start_mask,
    assign_shards,
    shard_slices,
    unpack,
)
from starwright.llm.documents import document_key, text_bytes
from starwright.llm.ngrams import START, TokenBlock, gram_hashes, padded_tokens
from starwright.llm.tasks import (
    Rows,
    chunks,
    map_cogroups,
    map_groups,
    map_rows,
    estimate_num_buckets,
    enable_skew_split,
    stage,
)
from starwright.sources.snapshot import Scratch

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are summed in fixed point with this resolution, so results do not depend on summation order.
_WEIGHT_UNIT = 1e-9
_FILTER_BITS_PER_GRAM = 32
_MAX_FILTER_BITS = 1 << 28
_BYTES_PER_BATCH = 1 << 17
_BLOCK_POSTINGS = 1_750_000
_DOCUMENT_OVERHEAD = 50
_GRAMS_PER_BATCH = 20_000


@dataclass(frozen=True)
class KneserNeyModel:
    """Model terms in log10: a ``weight`` for each space-joined ``gram``, plus per-token and per-document constants."""

    order: int
    weights: DataFrame
    per_token: float
    per_document: float


class _FilteredGrams(NamedTuple):
    """N-gram ``hashes`` that passed the Bloom filter, with each document's key, token count and number of hits."""

    lane: int
    keys: tuple[bytes, ...]
    lengths: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


def train(
    documents: DataFrame, order: int = 3, scratch: Scratch | None = None
) -> KneserNeyModel:
    """Train on ``text``. Unknown words share one extra vocabulary entry, which has probability 1 for an empty corpus."""
    if order < 1:
        raise ValueError("The order must be at least 1.")
    with Scratch() as temp_scope:
        counts = _adjusted_counts(documents, order, temp_scope)
        histogram = (
            counts.groupBy("n", F.least("count", F.lit(5)).alias("times"))
            .agg(F.count("*"))
            .collect()
        )
        counts_of_counts = [
            {count: freq for n, count, freq in histogram if n == k}
            for k in range(1, order + 1)
        ]
        discounts = F.lit(
            [
                value
                for order_counts in counts_of_counts
                for value in estimate_discounts(order_counts)
            ]
        )
        discounted = stage(_apply_discounts(counts, discounts), temp_scope)
        uniform_prob = 1 / (sum(counts_of_counts[0].values()) + 1)
        terms = stage(_log_terms(discounted, order, uniform_prob), scratch)
    is_constant = (F.col("gram") == "") | F.col("gram").endswith(START)
    constants = dict(terms.filter(is_constant).collect())
    per_token = constants.pop("", 0.0) + log10(uniform_prob)
    return KneserNeyModel(
        order, terms.filter(~is_constant), per_token, sum(sorted(constants.values()))
    )


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1, 2, 3 and 4."""
    if not all(counts_of_counts.get(k) for k in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    ratio = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
    discounts = tuple(
        k - (k + 1) * ratio * counts_of_counts[k + 1] / counts_of_counts[k]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def log_probabilities(
    documents: DataFrame,
    model: KneserNeyModel,
    *,
    shard_grams: int = 250_000,
    lane_bytes: int = 512 << 20,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return ``n_tokens`` and the log10 ``score`` for each distinct document ``key``.

    The model is hash-partitioned into shards of ``shard_grams`` n-grams, and each shard is replicated once per
    ``lane_bytes`` of text, so task size stays bounded despite skewed word frequencies. A Bloom filter of at most 32 MB
    drops n-grams missing from the model before the shuffle. None of this affects the result.
    """
    spark = documents.sparkSession
    model_size = model.weights.count()
    shards = max(1, ceil(model_size / shard_grams))
    lanes = estimate_num_buckets(documents, F.length(text_bytes()), lane_bytes)
    filter_bytes = ceil(
        min(max(1, model_size) * _FILTER_BITS_PER_GRAM, _MAX_FILTER_BITS) / shards / 8
    )
    with Scratch() as temp_scope:
        schema = "shard long, hashes array<long>, weights array<long>"
        hashed = map_rows(
            model.weights, partial(_hash_grams, shards), schema
        ).withColumn("group", F.col("shard"))
        build_shard = partial(_build_shard, filter_bytes)
        tables = stage(
            map_groups(
                hashed, "group", build_shard, "shard long, grams binary, filter binary"
            ),
            temp_scope,
        )
        filters = np.zeros((shards, filter_bytes), np.uint8)
        for shard, bits in tables.select("shard", "filter").collect():
            filters[shard] = np.frombuffer(bits, np.uint8)
        texts = documents.select(
            (F.spark_partition_id() % lanes).alias("lane"), document_key(), text_bytes()
        )
        count_grams = partial(
            _count_known_grams, model.order, spark.sparkContext.broadcast(filters)
        )
        counts = map_rows(
            texts, count_grams, "cell long, keys array<binary>, postings binary"
        )
        salted_key = F.explode(
            F.sequence("shard", F.lit(shards * lanes - 1), F.lit(shards))
        ).alias("cell")
        schema = "key array<binary>, n_tokens array<long>, units array<long>"
        joined = map_cogroups(
            counts, tables.select(salted_key, "grams"), "cell", _join_shard, schema
        )
        # Each input row yields one result per shard, so count / shards is the number of copies of the document.
        units = F.sum("units") / (F.count("*") / shards)
        score = (
            units * _WEIGHT_UNIT
            + F.col("n_tokens") * model.per_token
            + model.per_document
        )
        by_document = joined.select(F.inline(F.arrays_zip(*joined.columns))).groupBy(
            "key", "n_tokens"
        )
        return stage(by_document.agg(score.alias("score")), scratch)


def _adjusted_counts(documents: DataFrame, order: int, scratch: Scratch) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding words) for lower orders."""
    texts = documents.select(
        padded_tokens(text_bytes().cast("string"), order).alias("tokens")
    )
    positions = F.sequence(F.lit(1), F.size("tokens") - (order - 1))
    grams = F.transform(
        positions, lambda pos: F.array_join(F.slice("tokens", pos, order), " ")
    )
    counts = {
        order: stage(
            texts.select(F.explode(grams).alias("gram")).groupBy("gram").count(),
            scratch,
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = (
            counts[n + 1]
            .groupBy(F.substring_index("gram", " ", -n).alias("gram"))
            .count()
        )
    return stage(
        reduce(
            DataFrame.union, (df.withColumn("n", F.lit(n)) for n, df in counts.items())
        ),
        scratch,
    )


def _apply_discounts(counts: DataFrame, discounts: Column) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and the ``backoff`` weight of its context."""
    discount = discounts[
        (3 * (F.col("n") - 1) + F.least("count", F.lit(3)) - 1).cast("int")
    ]
    grams = counts.withColumns(
        {"discount": discount, "context": F.expr("substring_index(gram, ' ', n - 1)")}
    )
    context_totals = grams.groupBy("context").agg(
        F.sum("count").alias("total"), F.sum("discount").alias("freed")
    )
    discounted_prob = (F.col("count") - F.col("discount")) / F.col("total")
    backoff = F.col("freed") / F.col("total")
    joined = grams.join(enable_skew_split(context_totals), "context")
    return joined.select(
        "n", "gram", "context", discounted_prob.alias("own"), backoff.alias("backoff")
    )


def _log_terms(discounted: DataFrame, order: int, uniform_prob: float) -> DataFrame:
    terms = [
        discounted.groupBy(F.col("context").alias("gram")).agg(
            F.log10(F.max("backoff")).alias("weight")
        )
    ]
    current_order = discounted.filter(F.col("n") == 1).withColumn(
        "shorter", F.lit(uniform_prob)
    )
    for n in range(1, order + 1):
        backoff_prob = F.col("backoff") * F.col("shorter")
        terms.append(
            current_order.select("gram", F.log10(1 + F.col("own") / backoff_prob))
        )
        suffix_probs = current_order.select(
            F.col("gram").alias("suffix"),
            (F.col("own") + backoff_prob).alias("shorter"),
        )
        next_order = discounted.filter(F.col("n") == n + 1).withColumn(
            "suffix", F.substring_index("gram", " ", -n)
        )
        current_order = next_order.join(suffix_probs, "suffix")
    return (
        reduce(DataFrame.union, terms)
        .groupBy("gram")
        .agg(F.sum("weight").alias("weight"))
    )


def _hash_grams(shards: int, weights: Rows) -> Iterator[tuple]:
    for batch in chunks(weights, _GRAMS_PER_BATCH, lambda _: 1):
        tokenised = sorted(
            ((gram.encode().split(), weight) for gram, weight in batch),
            key=lambda row: len(row[0]),
        )
        grams, values = zip(*tokenised)
        hashes = np.concatenate(
            [gram_hashes(list(group)) for _, group in groupby(grams, len)]
        )
        sort_idx = np.argsort(hashes)
        hashes = hashes[sort_idx]
        units = np.rint(np.array(values)[sort_idx] / _WEIGHT_UNIT).astype(np.int64)
        for shard, shard_slice in shard_slices(hashes, shards):
            yield shard, hashes[shard_slice].astype(np.int64), units[shard_slice].copy()


def _build_shard(filter_bytes: int, parts: Rows) -> Iterator[tuple]:
    shards, hashes, units = zip(*parts)
    hashes = np.concatenate(hashes).view(np.uint64)
    units = np.concatenate(units)
    sort_idx = np.argsort(hashes)
    bits = np.zeros(8 * filter_bytes, bool)
    for probe in _bloom_positions(hashes, filter_bytes):
        bits[probe] = True
    grams = pack_arrays(hashes[sort_idx], np.abs(units[sort_idx]), units[sort_idx] < 0)
    yield shards[0], grams, np.packbits(bits, bitorder="little").tobytes()


def _bloom_positions(hashes: np.ndarray, filter_bytes: int) -> list[np.ndarray]:
    return [
        ((hashes >> shift) % np.uint64(8 * filter_bytes)).astype(np.int64)
        for shift in (0, 24)
    ]


def _bloom_might_contain(hashes: np.ndarray, filters: np.ndarray) -> np.ndarray:
    shard = assign_shards(hashes, len(filters))
    first, second = (
        filters[shard, probe >> 3] >> (probe & 7)
        for probe in _bloom_positions(hashes, filters.shape[1])
    )
    return (first & second & 1).astype(bool)


def _count_known_grams(order: int, filters: Broadcast, texts: Rows) -> Iterator[tuple]:
    """Filter n-grams in small batches, then merge the hits into blocks that store each distinct n-gram only once."""
    batches = chunks(
        texts, _BYTES_PER_BATCH, lambda row: len(row[2]) + _DOCUMENT_OVERHEAD
    )
    filtered_batches = (
        _filter_known_grams(order, filters.value, batch) for batch in batches
    )
    for block in chunks(
        filtered_batches,
        _BLOCK_POSTINGS,
        lambda batch: (batch.counts + _DOCUMENT_OVERHEAD).sum(),
    ):
        yield from _build_posting_lists(block, len(filters.value))


def _filter_known_grams(
    order: int, filters: np.ndarray, texts: list[tuple]
) -> _FilteredGrams:
    lanes, keys, contents = zip(*texts)
    block = TokenBlock.of(contents)
    grams = np.column_stack(list(block.grams(order)))
    hit_mask = _bloom_might_contain(grams, filters)
    return _FilteredGrams(
        lanes[0], keys, block.lengths, block.sums(hit_mask.sum(axis=1)), grams[hit_mask]
    )


def _build_posting_lists(block: list[_FilteredGrams], shards: int) -> Iterator[tuple]:
    """For each shard, yield the block's n-gram hashes and their posting lists, both delta-encoded."""
    lanes, keys, *columns = zip(*block)
    keys = list(chain.from_iterable(keys))
    lengths, counts, hashes = map(np.concatenate, columns)
    doc_idx = np.repeat(np.arange(len(keys), dtype=np.int32), counts)[
        np.argsort(hashes, kind="stable")
    ]
    hashes.sort()
    starts = np.flatnonzero(run_start_mask(hashes))
    unique_hashes = hashes[starts]
    bounds = np.append(starts, len(hashes))
    gaps = np.diff(doc_idx, prepend=np.int32(0))
    gaps[starts] = doc_idx[starts]
    slices_by_shard = dict(shard_slices(unique_hashes, shards))
    for shard in range(shards):
        span = slices_by_shard.get(shard, slice(0, 0))
        deltas = np.diff(unique_hashes[span], prepend=np.uint64(0))
        offsets = bounds[span.start : span.stop + 1]
        yield lanes[0] * shards + shard, keys, pack_arrays(
            lengths, deltas, np.diff(offsets), gaps[offsets[0] : offsets[-1]]
        )


def _join_shard(counts: Rows, table: Rows) -> Iterator[tuple]:
    (grams,) = next(iter(table), (pack_arrays(*np.zeros((3, 1))),))
    model_hashes, magnitudes, is_negative = unpack(grams)
    units = np.where(is_negative, -1.0, 1.0) * magnitudes
    for keys, postings in counts:
        lengths, deltas, occurrences, gaps = (
            values.view(np.int64) for values in unpack(postings)
        )
        hashes = np.cumsum(deltas).view(np.uint64)
        model_idx = np.minimum(
            np.searchsorted(model_hashes, hashes), len(model_hashes) - 1
        )
        weights = np.where(model_hashes[model_idx] == hashes, units[model_idx], 0)
        prefix_sums = np.cumsum(gaps)
        starts = np.cumsum(occurrences) - occurrences
        doc_idx = prefix_sums - np.repeat(
            prefix_sums[starts] - gaps[starts], occurrences
        )
        yield keys, lengths, np.bincount(
            doc_idx, np.repeat(weights, occurrences), len(keys)
        ).astype(np.int64)
