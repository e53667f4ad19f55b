"""Remove repeated passages using sharded Aho-Corasick automata.

1. **Confirm.** Candidate segments are grouped into buckets, where their windows are compared word for word.
   The span covered by a segment's repeated windows is a confirmed *phrase*.
2. **Compile.** Documents are hash-partitioned into shards of bounded size. Each shard receives the deduplicated
   phrases that can occur in it and compiles them into automata of bounded size.
3. **Scan.** Each document is scanned in full by its shard's automata, which report every occurrence.

An automaton indexes only the first few words of each phrase, which eliminates most of its states. Each prefix match
is verified against the full phrases with that prefix, so there are no false negatives or false positives.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.documents import (
    WORD_PATTERN,
    join_by_document_key,
    document_key,
    text_bytes,
    unique_column_name,
)
from starwright.llm.stretches import WORDS, RepeatSearch, find_repeats, merge_spans
from starwright.llm.tasks import (
    Rows,
    chunks,
    hash_bucket,
    map_cogroups,
    map_values,
    estimate_num_buckets,
    enable_skew_split,
    stage,
)
from starwright.llm.units import BYTES_PER_BATCH, UnitBatch
from starwright.sources.snapshot import Scratch

_WORD_RE = re.compile(WORD_PATTERN.encode())
_LETTER_BITS = 4
_PREFIX_WORDS = 12
_PHRASES_PER_AUTOMATON = 100_000


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    *,
    keep_layout: bool = True,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at another position in any document.

    All occurrences are removed, including the first, and repeats are detected on the original input. Every row is
    returned with its other columns, the remaining ``text``, ``n_words`` and ``n_removed``; existing columns with
    those names are replaced. With ``keep_layout``, the remaining words keep their trailing whitespace; otherwise
    they are joined with single spaces.

    A null text has no words and stays null. No words are removed from a text shorter than the window. Duplicate
    rows count as repeats of each other. Null ids are treated like any other id.
    """
    temp_col = unique_column_name(documents, "found")
    joined = join_by_document_key(
        documents,
        locate_repeated_passages(documents, window, scratch=scratch),
        temp_col,
    )
    inputs = text_bytes(), F.col(temp_col)["starts"], F.col(temp_col)["ends"]
    cleaned = map_values(
        partial(_remove_spans, keep_layout),
        "text binary, n_words long, n_removed long",
        *inputs,
    )
    count_cols = {name: F.col(temp_col)[name] for name in ("n_words", "n_removed")}
    text = F.when(F.col("text").isNotNull(), F.col(temp_col)["text"].cast("string"))
    return (
        joined.withColumn(temp_col, cleaned)
        .withColumns({"text": text, **count_cols})
        .drop(temp_col)
    )


def locate_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    *,
    shard_bytes: int = 4 << 20,
    crowd: int = 1000,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of repeated spans, as word offsets, for each document ``key`` with a repeat.

    ``shard_bytes`` and the skew threshold ``crowd`` control the work per task and do not affect the result.
    """
    texts = documents.select(document_key().alias("key"), text_bytes().alias("text"))
    shard = hash_bucket(
        estimate_num_buckets(texts, F.length("text"), shard_bytes), "key"
    ).alias("shard")
    search = RepeatSearch(
        WORDS, window, partial(_confirm_passages, window), shard_bytes, crowd
    )
    with Scratch() as temp_scope:
        repeats = find_repeats(texts, search, temp_scope)
        phrases = repeats.stretches.join(repeats.spans, "digest")
        shard_digests = enable_skew_split(
            repeats.places.select(shard, "digest").distinct()
        )
        shard_phrases = phrases.join(shard_digests, "digest").select(
            "shard", "text", "start", "end"
        )
        schema = "key binary, starts array<int>, ends array<int>"
        spans = map_cogroups(
            texts.select(shard, "*"),
            shard_phrases,
            "shard",
            partial(_scan_shard, window),
            schema,
        )
        return stage(spans, scratch)


def _confirm_passages(window: int, stretches: Rows) -> Iterator[tuple]:
    for _, group in groupby(sorted(stretches), itemgetter(0)):
        candidates = [segment[1:] for segment in group]
        if all(copies > 1 for _, copies, _ in candidates):
            yield from (
                (digest, 0, text.count(b" ") + 1) for digest, _, text in candidates
            )
            continue
        segment_windows = [
            (digest, copies, _windows(text, window))
            for digest, copies, text in candidates
        ]
        occurrences: Counter[bytes] = Counter()
        for _, copies, windows in segment_windows:
            occurrences.update(windows * min(copies, 2))
        for digest, _, windows in segment_windows:
            if repeat_starts := [
                start for start, words in enumerate(windows) if occurrences[words] > 1
            ]:
                yield digest, repeat_starts[0], repeat_starts[-1] + window


def _windows(segment: bytes, window: int) -> list[bytes]:
    starts = [0, *accumulate(len(word) + 1 for word in segment.split())]
    return [segment[start : end - 1] for start, end in zip(starts, starts[window:])]


def _scan_shard(window: int, texts: Rows, confirmed: Rows) -> Iterator[tuple]:
    documents = dict(texts)
    prefix_len = min(window, _PREFIX_WORDS)
    spans_by_key: dict[bytes, list[list[int]]] = defaultdict(list)
    for phrase_batch in chunks(
        _extract_phrases(confirmed, prefix_len), _PHRASES_PER_AUTOMATON, lambda _: 1
    ):
        automaton = _build_automaton(phrase_batch)
        phrases = {phrase for _, _, phrase in phrase_batch}
        for chunk in chunks(
            documents.items(), BYTES_PER_BATCH, lambda document: len(document[1])
        ):
            keys, contents = zip(*chunk)
            for key, spans in zip(
                keys,
                _find_matching_spans(
                    automaton, phrases, prefix_len, UnitBatch.of_words(contents)
                ),
            ):
                spans_by_key[key] += spans
    for key, spans in spans_by_key.items():
        if spans:
            yield key, *map(list, zip(*merge_spans(*zip(*spans))))


def _extract_phrases(
    confirmed: Rows, prefix_len: int
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the encoded ``prefix_len``-word prefix, word count and full text of each segment's confirmed span."""
    for chunk in chunks(confirmed, BYTES_PER_BATCH, lambda row: len(row[0])):
        segments, *span_bounds = zip(*chunk)
        words = UnitBatch.of_words(segments)
        encoded, (starts, ends) = (
            _encode_as_letters(words),
            np.array(span_bounds) + words.bounds[:-1],
        )
        prefixes = (encoded[start : start + prefix_len] for start in starts.tolist())
        yield from zip(prefixes, (ends - starts).tolist(), words.between(starts, ends))


def _encode_as_letters(words: UnitBatch) -> str:
    """Encode each word as one letter. The automaton scans transitions linearly, so the alphabet must be small."""
    return (
        ((words.numbers >> 64 - _LETTER_BITS).astype(np.uint8) + ord("a"))
        .tobytes()
        .decode()
    )


def _build_automaton(phrases: list[tuple[str, int, bytes]]) -> ahocorasick.Automaton:
    """Build an automaton that maps each prefix to the lengths, in words, of the phrases that start with it."""
    automaton = ahocorasick.Automaton()
    for prefix, length, _ in phrases:
        if length not in (lengths := automaton.get(prefix, ())):
            automaton.add_word(prefix, (*lengths, length))
    automaton.make_automaton()
    return automaton


def _find_matching_spans(
    automaton: ahocorasick.Automaton,
    phrases: set[bytes],
    prefix_len: int,
    words: UnitBatch,
) -> Iterator[list[list[int]]]:
    """Yield the spans covered by phrases in each text, verifying prefix matches against the full phrase."""
    encoded = _encode_as_letters(words)
    content = words.content
    for text_start, text_end in pairwise(words.bounds.tolist()):
        spans: list[list[int]] = []
        offsets = memoryview(words.offsets[text_start : text_end + 1])
        covered_end = -1
        for last_idx, lengths in automaton.iter(encoded[text_start:text_end]):
            start = last_idx + 1 - prefix_len
            for length in lengths:
                end = start + length
                if (
                    covered_end < end < len(offsets)
                    and content[offsets[start] : offsets[end]] in phrases
                ):
                    if start > covered_end:
                        spans.append([start, end])
                    spans[-1][1] = covered_end = end
        yield spans


def _remove_spans(
    keep_layout: bool, text: bytes, starts: np.ndarray | None, ends: np.ndarray | None
) -> tuple:
    words = text.split()
    if starts is None:
        return text if keep_layout else b" ".join(words), len(words), 0
    gaps = list(zip([0, *ends.tolist()], [*starts.tolist(), len(words)]))
    if keep_layout:
        offsets = [*(word.start() for word in _WORD_RE.finditer(text)), len(text)]
        cleaned_text = text[: offsets[0]] + b"".join(
            text[offsets[start] : offsets[end]] for start, end in gaps
        )
    else:
        cleaned_text = b" ".join(
            chain.from_iterable(words[start:end] for start, end in gaps)
        )
    return cleaned_text, len(words), int((ends - starts).sum())
