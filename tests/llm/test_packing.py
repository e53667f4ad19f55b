"""Tests for tokenizer parity, bin-packing bounds and round-tripping documents through packed sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwright.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
)
from starwright.llm.queries import TOKENIZER
from starwright.llm.tokenizing import (
    TOKEN_DTYPE,
    CachingEncoder,
    tokenize_into_pieces,
    tokenizer_path,
)
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)

FRAGMENTS = [
    *"   .,_!½\n\n\t\xa0\x1c\x85\u3000",
    "the",
    "'s",
    "'",
    "é",
    "🚪",
    "12",
    "<|endoftext|>",
]


def min_bin_count(
    lengths: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    choices = [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    rng = random.Random(8)
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(3000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert (
            np.frombuffer(encoder.encode(text), TOKEN_DTYPE).tolist() == expected
        ), repr(text)


def test_caching_encoder_matches_tokenizer_on_concatenated_vocabulary_tokens():
    rng = random.Random(13)
    tokenizer_json = Path(tokenizer_path(TOKENIZER)).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    parts = [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ] + list(map(chr, range(1400)))
    rng.shuffle(parts)
    for text in (
        "".join(parts[start : start + 5]) for start in range(0, len(parts), 5)
    ):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert (
            np.frombuffer(encoder.encode(text), TOKEN_DTYPE).tolist() == expected
        ), repr(text)


@settings(max_examples=150, deadline=None, database=None)
@given(data=st.data(), capacity=st.integers(1, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=7))
    bins = best_fit_decreasing(
        ((length, item) for item, length in enumerate(lengths)), capacity
    )
    assert sorted(item for pieces in bins for _, item in pieces) == list(
        range(len(lengths))
    )
    assert all(sum(length for length, _ in pieces) <= capacity for pieces in bins)
    assert ceil(sum(lengths) / capacity) <= lower_bound(lengths, capacity)
    assert (
        lower_bound(lengths, capacity) <= min_bin_count(lengths, capacity) <= len(bins)
    )


def test_lower_bound_exceeds_volume_bound_and_best_fit_picks_tightest_bin():
    assert (
        lower_bound([34] * 10, 100) == 5 and lower_bound([70] * 4 + [40] * 4, 100) == 6
    )
    assert best_fit_decreasing([(7, 0), (5, 1), (4, 2), (1, 3)], 10) == [
        [(7, 0)],
        [(5, 1), (4, 2), (1, 3)],
    ]


def test_exchanges_between_partitions_with_optimality_gap_reduce_sequence_count(spark):
    rng = random.Random(9)
    pieces_df = create_df(
        spark,
        "length bigint, item string",
        *((rng.randint(150, 520), "mine") for _ in range(3000)),
    )
    baseline, exchanged = (
        pack_pieces(pieces_df, 1024, partition_pieces=100, max_exchanges=count)
        for count in (0, 3)
    )
    n_sequences = validate_and_count_sequences(exchanged.placed, 1024)
    assert n_sequences < validate_and_count_sequences(baseline.placed, 1024)
    assert collect_sorted(exchanged.placed, "length", "item") == collect_sorted(
        pieces_df
    )
    certificates = collect_sorted(exchanged.certificates, "sequences", "lower_bound")
    assert sum(used for used, _ in certificates) == n_sequences and all(
        used >= bound for used, bound in certificates
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(10)
    path = tokenizer_path(TOKENIZER)
    capacity = 64
    boundary_texts = [" a" * size for size in (62, 63, 64, 127)]
    rows = (
        make_document_rows(
            [
                *(generate_text(rng, rng.randint(1, 90)) for _ in range(60)),
                *boundary_texts,
                generate_text(rng, 9000),
            ]
        )
        + EDGE_CASE_ROWS
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), path, capacity, end_id=2), capacity
    ).placed
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    ]

    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            expected.append(
                (
                    doc_id,
                    piece,
                    max(0, end - capacity),
                    ids[max(0, end - capacity) : end],
                )
            )
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        validate_and_count_sequences(packed_df, capacity)
        <= 1.01 * sum(len(row[3]) for row in expected) / capacity
    )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert (
        collect_sorted(
            pack_pieces(
                tokenize_into_pieces(
                    documents(spark, []), tokenizer_path(TOKENIZER), 8, 2
                ),
                8,
            ).placed
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, "length bigint", (None,), (0,), (9,), (8,)), 8)
