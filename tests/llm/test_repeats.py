"""Test substring and suffix-array deduplication against brute-force sliding-window counts."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Sequence
from itertools import chain, groupby

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import bwt, queries
from starwright.llm.documents import join_by_document_key
from starwright.llm.sql import WORDS_OUTSIDE_REPEATED_PASSAGES
from starwright.llm.substring_dedup import (
    locate_repeated_passages,
    remove_repeated_passages,
)
from starwright.llm.suffix_dedup import locate_repeated_bytes, remove_repeated_bytes
from starwright.llm.units import UnitBatch
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    words_of,
)


def find_repeated_runs(
    texts: Sequence[Sequence], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal (start, end) spans covered by windows that occur more than once in the corpus."""
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    runs = []
    for text, text_windows in zip(texts, windows):
        covered = [False] * len(text)
        for start in (
            start for start, window in enumerate(text_windows) if counts[window] > 1
        ):
            covered[start : start + length] = [True] * length
        spans = (
            list(positions)
            for is_covered, positions in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        )
        runs.append([(positions[0], positions[-1] + 1) for positions in spans])
    return runs


def remove_runs(text: Sequence, runs: list[tuple[int, int]]) -> list:
    removed = {position for start, end in runs for position in range(start, end)}
    return [unit for position, unit in enumerate(text) if position not in removed]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build exact and near duplicates, a shared passage, periodic text and a long text with internal repeats."""
    rng = random.Random(1)
    passage = generate_text(rng, 120)
    original = generate_text(rng, 300)
    long_doc_words = generate_text(rng, 135_000).split()
    texts = [
        original,
        original,
        original.replace(" ", "\n ", 7),
        original[:700] + " edit " + original[720:],
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 90))} {passage} {generate_text(rng, 90)}"
        for _ in range(25)
    ]
    texts += [" ".join(passage.split()[:size]) for size in (34, 35)] + [
        passage[:399],
        passage[:400],
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "a b c " * 12,
        "d e f " * 13,
        generate_text(rng, 500),
    ]
    texts += [
        " ".join(
            long_doc_words
            + long_doc_words[65_500:65_620]
            + long_doc_words[13_000:13_250]
            + long_doc_words[120_000:132_000]
        )
    ]
    return make_document_rows(texts) + EDGE_CASE_ROWS


@pytest.mark.parametrize("window", [35, 2])
def test_removes_words_in_repeated_windows(spark, rows, window):
    texts = [tuple(words_of(row[1])) for row in rows]
    deduped_texts = [
        remove_runs(words, runs)
        for words, runs in zip(texts, find_repeated_runs(texts, window))
    ]
    expected = [
        (
            row[0],
            None if row[1] is None else " ".join(remaining),
            len(words),
            len(words) - len(remaining),
            "mine",
            "mine",
        )
        for row, words, remaining in zip(rows, texts, deduped_texts)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, keep_layout=False
    )
    assert collect_sorted(
        deduped_df, "doc_id", "text", "n_words", "n_removed", "key", "found"
    ) == sort_rows(expected)


def test_preserves_whitespace_outside_repeated_passages(spark):
    texts = [" a\tb x y\nz\n\nc ", "x  y z", "p\n q"]
    deduped_df = remove_repeated_passages(
        documents(spark, make_document_rows(texts)), 3
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (0, " a\tb c "),
        (1, ""),
        (2, "p\n q"),
    ]


@pytest.mark.parametrize("length", [400, 21])
def test_removes_bytes_in_repeated_substrings(spark, rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    expected = [
        (
            row[0],
            bytes(remove_runs(text, runs)),
            len(text),
            sum(end - start for start, end in runs),
            runs,
            "mine",
        )
        for row, text, runs in zip(rows, texts, find_repeated_runs(texts, length))
    ]
    deduped_df = remove_repeated_bytes(documents(spark, rows), length)
    assert collect_sorted(
        deduped_df, "doc_id", "kept", "n_bytes", "n_removed", "spans", "found"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("locate", "split", "length"),
    [
        (
            lambda df: locate_repeated_passages(df, 35, shard_bytes=2000, crowd=2),
            words_of,
            35,
        ),
        (
            lambda df: locate_repeated_bytes(df, 400, bucket_bytes=9000, crowd=2),
            str.encode,
            400,
        ),
    ],
    ids=["words", "bytes"],
)
def test_small_shards_and_splitting_skewed_anchors_preserve_results(
    spark, rows, locate, split, length
):
    rows = rows[:38]
    df = documents(spark, rows)
    actual = collect_sorted(
        join_by_document_key(df, locate(df), "runs"),
        "doc_id",
        "runs.starts",
        "runs.ends",
    )
    runs = [list(zip(starts or [], ends or [])) for _, starts, ends in actual]
    assert runs == find_repeated_runs([tuple(split(row[1])) for row in rows], length)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert collect_sorted(remove(documents(spark, []))) == []


def test_substring_query_matches_reference_sql(spark, small_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_folder}/documents.parquet").create_view(
        "documents"
    )
    expected = sort_rows(connection.sql(WORDS_OUTSIDE_REPEATED_PASSAGES).fetchall())
    assert (
        any(row[2] for row in expected)
        and collect_sorted(queries.substring_dedup(spark, small_folder)) == expected
    )


def test_windows_do_not_cross_document_boundaries(spark):
    texts = ["a b", "c d", "", "a b c d", "e f g", "h", "e f g"]
    df = documents(spark, make_document_rows(texts)).coalesce(1)
    assert collect_sorted(
        remove_repeated_passages(df, 3).filter("n_removed > 0"), "doc_id"
    ) == [(4,), (6,)]
    no_spaces_df = documents(
        spark, make_document_rows(text.replace(" ", "") * 2 for text in texts[:4])
    ).coalesce(1)
    assert collect_sorted(
        remove_repeated_bytes(no_spaces_df, 4).filter("n_removed > 0"), "doc_id"
    ) == [(3,)]


word_parts = st.sampled_from(
    [b" ", b"\t\n", b"\v\f\r", b"\x00", b"\x1c", b"a", b"b", b"a" * 8, "\xa0".encode()]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(word_parts, max_size=25).map(b"".join), min_size=1, max_size=5
    )
)
def test_unit_batch_preserves_words_and_assigns_one_id_per_distinct_word(texts):
    batch = UnitBatch.of_words(texts)
    words = [text.split() for text in texts]
    assert batch.between(batch.bounds[:-1], batch.bounds[1:]) == [
        b" ".join([*text_words, b""]) for text_words in words
    ]
    word_id_pairs = set(
        zip(chain.from_iterable(words), batch.numbers.tolist(), strict=True)
    )
    assert (
        len(word_id_pairs)
        == len(dict(word_id_pairs))
        == len(set(batch.numbers.tolist()))
    )


strings = st.lists(st.sampled_from(b"\x00\x01\xff"), max_size=40).map(bytes)


@settings(max_examples=150, deadline=None, database=None)
@given(
    shards=st.lists(st.lists(strings, min_size=1, max_size=4), min_size=1, max_size=4),
    depth=st.integers(1, 45),
)
def test_merged_bwt_matches_naive_suffix_sort(shards, depth):
    texts = [text for shard in shards for text in shard]
    suffixes = sorted(
        (text[offset:], index, offset)
        for index, text in enumerate(texts)
        for offset in range(len(text) + 1)
    )
    lcp_lengths = [
        0,
        *(
            len(os.path.commonprefix([left[0], right[0]]))
            for left, right in zip(suffixes, suffixes[1:])
        ),
    ]
    transforms = [bwt.transform(shard) for shard in shards]

    merged = bwt.merge(transforms, depth=64)
    assert list(zip(merged.string, merged.offset)) == [
        suffix[1:] for suffix in suffixes
    ]
    assert merged.transform.tolist() == bwt.transform(texts).tolist()
    assert bwt.merge(transforms, depth).common_prefix.tolist() == [
        min(length, depth) for length in lcp_lengths
    ]
