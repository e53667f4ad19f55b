"""Score a corpus with an n-gram model trained on it, smoothed by deleted interpolation (Jelinek and Mercer 1980).

    p_n(word | context) = weight * count(context, word) / count(context) + (1 - weight) * p_(n-1)(word | context suffix)

The base case is a uniform distribution over the vocabulary plus one unknown word. The weight depends on the order and
on the context's frequency bucket (the bit length of its count). Weights are fitted by expectation-maximisation (EM) on
a "deleted" fold of the training documents, using counts from the remaining "kept" folds. Scoring uses all folds.

Counts cover the whole corpus and stay distributed. Texts are hashed once into blocks. For each order, a block requests
the count of each distinct n-gram from the shard that owns it. The shard aggregates the counts and responds in request
order, so a frequent n-gram costs only one entry per block and responses need no n-gram keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import pack_arrays, pair_hashes, shard_slices, unpack
from starwright.llm.documents import text_bytes
from starwright.llm.ngrams import TokenBlock
from starwright.llm.tasks import (
    Rows,
    hash_bucket,
    map_cogroups,
    map_groups,
    map_rows,
    stage,
)
from starwright.sources.snapshot import Scratch

# Document roles. _KEPT and _DELETED together make up the training set.
_KEPT, _DELETED, _ONLY_SCORED = range(3)
_BUCKETS = 64
_DOCUMENT_OVERHEAD = 100


@dataclass(frozen=True)
class InterpolationSettings:
    """Settings for deleted interpolation. One in ``folds`` training documents is held out to fit the weights.

    EM stops when the mean log10 probability improves by less than ``tolerance``, or after ``max_iterations``.
    ``block_bytes`` and ``shard_tokens`` control task size and do not affect the result.
    """

    order: int = 3
    folds: int = 16
    tolerance: float = 1e-3
    max_iterations: int = 25
    block_bytes: int = 6 << 20
    shard_tokens: int = 1_500_000

    def __post_init__(self) -> None:
        if self.order < 1 or self.folds < 2:
            raise ValueError(
                "The order must be at least 1, and there must be at least two folds."
            )


@dataclass(frozen=True)
class ScoredCorpus:
    """Document ``scores`` and the fitted ``weights``, indexed by order (unigrams first) and frequency bucket."""

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _CorpusTotals:
    """Size statistics for a corpus subset. ``answer`` is the index of its counts array in a shard response."""

    documents: int
    tokens: int
    vocabulary: int
    answer: int


def score_corpus(
    documents: DataFrame,
    is_training: Column,
    settings: InterpolationSettings = InterpolationSettings(),
    scratch: Scratch | None = None,
) -> ScoredCorpus:
    """Train on the documents where ``is_training`` is true, then score every document.

    Each row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the
    log10 probability ``score``, and a baseline ``base_score`` from a unigram model with add-one smoothing.

    Null text is treated as empty and has only an end token. Duplicate rows are each counted and scored, and ids may be
    null. With no training text, every token has probability 1. A bucket not observed during fitting takes the weight
    of the nearest observed bucket, or 0.5 if there is none.
    """
    is_deleted = hash_bucket(settings.folds, "doc_id", "text") == 0
    role = (
        F.when(is_training & is_deleted, _DELETED)
        .when(is_training, _KEPT)
        .otherwise(_ONLY_SCORED)
    )
    texts = documents.select(
        role.alias("role"), F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    schema = "role int, n_tokens long, doc_ids array<long>, hashed binary"
    hashed = map_rows(texts, partial(_hash_blocks, settings.block_bytes), schema)
    blocks = stage(hashed.withColumn("block", F.monotonically_increasing_id()), scratch)
    role_sizes = np.zeros((3, 2), np.int64)
    for role_id, *size in (
        blocks.groupBy("role")
        .agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
        .collect()
    ):
        role_sizes[role_id] = size
    shards = max(1, ceil(role_sizes[:, 1].sum() / settings.shard_tokens))
    counts_by_order = [
        stage(_lookup_ngram_counts(blocks, n, shards), scratch)
        for n in range(1, settings.order + 1)
    ]
    vocab_size, kept_vocab_size = (
        counts_by_order[0].agg(F.sum("types"), F.sum("kept_types")).first()
    )
    training_totals = _CorpusTotals(
        *(role_sizes[_KEPT] + role_sizes[_DELETED]).tolist(), vocab_size or 0, answer=0
    )
    kept_totals = _CorpusTotals(
        *role_sizes[_KEPT].tolist(), kept_vocab_size or 0, answer=1
    )
    responses = reduce(DataFrame.union, counts_by_order)
    with Scratch() as temp_scope:
        events = stage(
            _count_held_out_events(blocks, responses, settings.order, kept_totals),
            temp_scope,
        )
        weights = _learn_weights(events, settings, kept_totals)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scores = _cogroup_with_counts(
        blocks, responses, partial(_score_block, weights, training_totals), schema
    )
    train_tokens = F.lit(training_totals.tokens).cast("long").alias("train_tokens")
    return ScoredCorpus(
        scores.select(*scores.columns[:4], train_tokens, "base_score", "score"), weights
    )


def _hash_blocks(block_bytes: int, texts: Rows) -> Iterator[tuple]:
    buffers: dict[int, list[tuple]] = defaultdict(list)
    buffered_bytes: dict[int, int] = defaultdict(int)

    def flush(role: int) -> tuple:
        doc_ids, contents = zip(*buffers.pop(role))
        del buffered_bytes[role]
        block = TokenBlock.of(contents)
        vocabulary, token_ids = np.unique(block.tokens, return_inverse=True)
        return (
            role,
            len(token_ids),
            list(doc_ids),
            pack_arrays(_delta_encode(vocabulary), token_ids, block.lengths),
        )

    for role, doc_id, text in texts:
        buffers[role].append((doc_id, text))
        buffered_bytes[role] += len(text) + _DOCUMENT_OVERHEAD
        if buffered_bytes[role] >= block_bytes:
            yield flush(role)
    yield from map(flush, list(buffers))


def _decode_block(encoded: bytes) -> TokenBlock:
    deltas, token_ids, lengths = unpack(encoded)
    return TokenBlock(
        np.cumsum(deltas)[token_ids.view(np.int64)], lengths.view(np.int64)
    )


def _delta_encode(sorted_hashes: np.ndarray) -> np.ndarray:
    return np.diff(sorted_hashes, prepend=np.uint64(0))


def _lookup_ngram_counts(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    schema = "shard long, block long, role int, grams binary"
    requests = map_rows(
        blocks.select("block", "role", "hashed"),
        partial(_emit_count_requests, n, shards),
        schema,
    )
    schema = (
        "block long, role int, shard long, counts binary, types long, kept_types long"
    )
    responses = map_groups(
        requests.withColumn("group", F.col("shard")), "group", _sum_counts, schema
    )
    return responses.withColumn("n", F.lit(n))


def _emit_count_requests(n: int, shards: int, blocks: Rows) -> Iterator[tuple]:
    for block_id, role, encoded in blocks:
        *_, grams = _decode_block(encoded).grams(n)
        unique_grams, counts = np.unique(grams, return_counts=True)
        for shard, shard_slice in shard_slices(unique_grams, shards):
            yield shard, block_id, role, pack_arrays(
                _delta_encode(unique_grams[shard_slice]), counts[shard_slice]
            )


def _sum_counts(questions: Rows) -> Iterator[tuple]:
    """Yield the training counts for each request. Requests from the deleted fold also get counts excluding that fold.

    Only the first response reports the shard's number of distinct n-grams, with and without the deleted fold.
    """
    shards, block_ids, roles, packed = zip(*questions)
    deltas, counts = zip(*map(unpack, packed))
    lengths = [len(part) for part in deltas]
    _, gram_ids = np.unique(
        np.concatenate([np.cumsum(part) for part in deltas]), return_inverse=True
    )
    role = np.repeat(np.array(roles, np.int8), lengths)
    count = np.concatenate(counts)
    train_counts, kept_counts = (
        np.bincount(gram_ids, count * mask)
        for mask in (role != _ONLY_SCORED, role == _KEPT)
    )
    distinct_counts = int(np.count_nonzero(train_counts)), int(
        np.count_nonzero(kept_counts)
    )
    for block_id, block_role, requested_ids in zip(
        block_ids, roles, np.split(gram_ids, np.cumsum(lengths)[:-1])
    ):
        tables = (
            (train_counts, kept_counts) if block_role == _DELETED else (train_counts,)
        )
        yield block_id, block_role, shards[0], pack_arrays(
            *(table[requested_ids] for table in tables)
        ), *distinct_counts
        distinct_counts = 0, 0


def _cogroup_with_counts(
    blocks: DataFrame, answers: DataFrame, func, schema: str
) -> DataFrame:
    sides = blocks.select("block", "role", "doc_ids", "hashed"), answers.select(
        "block", "n", "shard", "counts"
    )
    return map_cogroups(*sides, "block", func, schema)


def _token_counts(
    block: TokenBlock, answers: Rows, order: int, totals: _CorpusTotals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the count of the n-gram ending at each token and the count of its context."""
    responses = sorted(answers)
    context_counts = np.full(len(block.tokens), totals.tokens)
    for n, grams in enumerate(block.grams(order), 1):
        gram_counts = np.concatenate(
            [
                unpack(counts)[totals.answer]
                for gram_n, _, counts in responses
                if gram_n == n
            ]
        )
        counts = gram_counts.view(np.int64)[np.unique(grams, return_inverse=True)[1]]
        yield counts, context_counts
        context_counts = block.previous(counts, totals.documents)


def _count_held_out_events(
    blocks: DataFrame, answers: DataFrame, order: int, kept: _CorpusTotals
) -> DataFrame:
    """Count the deleted fold's ``tokens`` per combination of counts. These are the sufficient statistics for EM."""
    count_cols = [f"{kind}_{n}" for n in range(order) for kind in ("count", "context")]
    schema = ", ".join(f"{name} array<long>" for name in [*count_cols, "tokens"])
    deleted_fold = (df.filter(F.col("role") == _DELETED) for df in (blocks, answers))
    block_events = _cogroup_with_counts(
        *deleted_fold, partial(_count_block_events, order, kept), schema
    )
    events = block_events.select(F.inline(F.arrays_zip(*block_events.columns)))
    return events.groupBy(*count_cols).agg(F.sum("tokens").alias("tokens"))


def _count_block_events(
    order: int, kept: _CorpusTotals, blocks: Rows, answers: Rows
) -> Iterator[tuple]:
    for _, _, encoded in blocks:
        columns = [
            column
            for pair in _token_counts(_decode_block(encoded), answers, order, kept)
            for column in pair
        ]
        event_hashes = reduce(
            pair_hashes, (column.view(np.uint64) for column in columns)
        )
        _, first_idx, event_counts = np.unique(
            event_hashes, return_index=True, return_counts=True
        )
        yield *(column[first_idx] for column in columns), event_counts


def _learn_weights(
    events: DataFrame, settings: InterpolationSettings, kept: _CorpusTotals
) -> np.ndarray:
    weights = _maximisation_step(np.zeros((2, settings.order, _BUCKETS)))
    prev_log_likelihood = -np.inf
    for _ in range(settings.max_iterations):
        expected_counts, log_likelihood = _expectation_step(events, weights, kept)
        weights = _maximisation_step(expected_counts)
        if log_likelihood - prev_log_likelihood < settings.tolerance:
            break
        prev_log_likelihood = log_likelihood
    return weights


def _expectation_step(
    events: DataFrame, weights: np.ndarray, kept: _CorpusTotals
) -> tuple[np.ndarray, float]:
    """Return the expected token counts (emitted, reached) per order and bucket, and the mean log10 probability."""
    order = len(weights)
    df = events.withColumn("mixed_0", F.lit(1 / (kept.vocabulary + 1)))
    for n in range(order):
        context_count = F.col(f"context_{n}")
        bucket = (
            F.when(context_count > 0, F.floor(F.log2(context_count + 0.5)) + 1)
            .otherwise(0)
            .cast("int")
        )
        weight = F.expr(
            f"array({', '.join(f'{value!r}D' for value in weights[n].tolist())})"
        )[bucket]
        df = df.withColumns({f"bucket_{n}": bucket, f"weight_{n}": weight})
        weighted_mle = (
            F.col(f"weight_{n}")
            * F.col(f"count_{n}")
            / F.greatest(context_count, F.lit(1))
        )
        interpolated = weighted_mle + (1 - F.col(f"weight_{n}")) * F.col(f"mixed_{n}")
        df = df.withColumns({f"own_{n}": weighted_mle, f"mixed_{n + 1}": interpolated})
    probability = F.col(f"mixed_{order}")
    posterior_scale = F.col("tokens") / probability
    aggs = []
    for n in reversed(range(order)):
        aggs = [
            F.sum(posterior_scale * F.col(f"own_{n}")),
            F.sum(posterior_scale * F.col(f"mixed_{n + 1}")),
            *aggs,
        ]
        posterior_scale *= 1 - F.col(f"weight_{n}")
    by_buckets = df.groupBy(*(f"bucket_{n}" for n in range(order)))
    expected_counts = np.zeros((2, order, _BUCKETS))
    log_prob_sum = 0.0
    n_tokens = 0
    for row in sorted(
        by_buckets.agg(
            *aggs, F.sum(F.col("tokens") * F.log10(probability)), F.sum("tokens")
        ).collect()
    ):
        expected_counts[:, range(order), row[:order]] += np.reshape(
            row[order:-2], (order, 2)
        ).T
        log_prob_sum = log_prob_sum + row[-2]
        n_tokens = n_tokens + row[-1]
    return expected_counts, log_prob_sum / max(1, n_tokens)


def _maximisation_step(expected_counts: np.ndarray) -> np.ndarray:
    """Re-estimate the weights, with a pseudocount of 0.5 per outcome to avoid 0 and 1. Unseen contexts get weight 0."""
    emitted, reached = expected_counts
    weights = (emitted + 0.5) / (reached + 1)
    for order_weights, bucket_counts in zip(weights, reached):
        if len(observed := np.flatnonzero(bucket_counts[1:]) + 1):
            order_weights[:] = order_weights[
                observed[np.abs(np.arange(_BUCKETS)[:, None] - observed).argmin(axis=1)]
            ]
    weights[:, 0] = 0
    return weights


def _score_block(
    weights: np.ndarray, training: _CorpusTotals, blocks: Rows, answers: Rows
) -> Iterator[tuple]:
    for role, doc_ids, encoded in blocks:
        block = _decode_block(encoded)
        probability = 1 / (training.vocabulary + 1)
        for n, (counts, context_counts) in enumerate(
            _token_counts(block, answers, len(weights), training)
        ):
            if n == 0:
                n_known = block.sums(np.minimum(counts, 1))
                base_scores = block.sums(
                    np.log10((counts + 1) / (training.tokens + training.vocabulary + 1))
                )
            weight = weights[n][np.frexp(context_counts)[1]]
            probability = (
                weight * counts / np.maximum(context_counts, 1)
                + (1 - weight) * probability
            )
        columns = block.lengths, n_known, base_scores, block.sums(np.log10(probability))
        for doc_id, *scores in zip(doc_ids, *(column.tolist() for column in columns)):
            yield doc_id, role == _ONLY_SCORED, *scores
