"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import filterfalse
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm.documents import text_bytes
from starwright.llm.tasks import Rows, map_rows

TOKEN_DTYPE = np.dtype("<u4")
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
_SPACE_AFTER_SPACE = re.compile(r" (?<=\s )")
# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The two libraries may use different Unicode versions, so they can disagree beyond Latin, Greek and Cyrillic.
_HIGH_CODE_POINT = re.compile("[^\x00-\u052f]")
_MAX_RANKED_TEXT_LENGTH = 10_000
_MAX_CACHED_WORDS = 600_000
_WORDS_PER_BATCH = 500


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Return rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32 token ids).

    Each document is encoded without adding special tokens, then terminated with ``end_id``; a null or empty text
    yields only that id. Only documents longer than ``capacity`` are split: the first piece holds the remainder, and
    the others are full. Duplicate rows and null ids are tokenized like any other row. The tokenizer file is read
    once, on the driver.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    shared = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    texts = documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(
        texts, partial(_tokenize_documents, shared, capacity, end_id), schema
    )


class CachingEncoder:
    """A tokenizer that caches token ids per word when its definition guarantees identical output.

    A plain byte-level tokenizer never merges across a space that follows a word, so a text's ids are the concatenated
    ids of its words. Most words are cache hits, which makes this several times faster than encoding whole texts.
    Cache misses with only low code points use ``tiktoken``, which applies the same merges in a quarter of the time.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_words = _splits_at_spaces(config)
        self._by_rank = _ranked_merges(config["model"]) if self._by_words else None
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", ())
        ]
        self._remembered: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, text: str) -> bytes:
        if not self._by_words:
            return self._ids(text).tobytes()
        first, words, last, uncached = self._divide(text.split(" "))
        # Splitting on every space is much faster, but incorrect if a space follows other whitespace.
        # Cached words never end in whitespace, so they need no check.
        if _SPACE_AFTER_SPACE.search(" ".join([first, *uncached, ""])):
            first, words, last, uncached = self._divide(_SPACE_AFTER_WORD.split(text))
        for start in range(0, len(uncached), _WORDS_PER_BATCH):
            self._learn(uncached[start : start + _WORDS_PER_BATCH])
        ids = b"".join(
            [
                self._ids(first),
                *map(self._remembered.__getitem__, words),
                self._ids(last),
            ]
        )
        # Frequent words tend to be cached first, so evict the newest entries.
        while len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.popitem()
        return ids

    def _divide(self, parts: list[str]) -> tuple[str, list[str], str, list[str]]:
        """Return the first part, inner parts, last part with its leading space, and distinct uncached inner parts."""
        inner = parts[1:-1]
        last = f" {parts[-1]}" if len(parts) > 1 else ""
        return (
            parts[0],
            inner,
            last,
            list(set(filterfalse(self._remembered.__contains__, inner))),
        )

    def _learn(self, words: list[str]) -> None:
        """Encode the words as one text and cache each word's ids, using token byte lengths to find word boundaries."""
        ids = self._ids(" ".join(["", *words]))
        word_ends = (
            np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)) + 1
        ).cumsum()
        ends = (
            self._token_bytes[ids].cumsum().searchsorted(word_ends, "right")
            * TOKEN_DTYPE.itemsize
        ).tolist()
        encoded = ids.tobytes()
        self._remembered.update(
            zip(words, [encoded[start:end] for start, end in zip([0, *ends], ends)])
        )

    def _ids(self, text: str) -> np.ndarray:
        is_tiktoken_safe = len(
            text
        ) <= _MAX_RANKED_TEXT_LENGTH and not _HIGH_CODE_POINT.search(text)
        if (
            self._by_rank
            and is_tiktoken_safe
            and not any(map(text.__contains__, self._added_tokens))
        ):
            return np.array(self._by_rank.encode_ordinary(text), TOKEN_DTYPE)
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    added_tokens_are_plain = all(
        re.fullmatch("[!-~]+", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in definition.get("added_tokens", ())
    )
    alters_text = definition.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    has_affixes = any(
        definition["model"].get(key)
        for key in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    return bool(
        is_plain_byte_level
        and added_tokens_are_plain
        and not alters_text
        and not has_affixes
    )


def _ranked_merges(model: dict) -> tiktoken.Encoding | None:
    """Build a ``tiktoken`` encoding, or return None unless the ids are the 256 bytes followed by the merges in order."""
    vocabulary = model["vocab"]
    merges = model.get("merges", ())
    merged = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
    ]
    if not merged or [vocabulary.get(token) for token in merged] != list(
        range(256, 256 + len(merged))
    ):
        return None
    # Printable bytes map to themselves; the others map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_bytes = dict(zip(printable, printable)) | dict(
        enumerate(sorted(set(range(256)) - set(printable)), 256)
    )
    ranks = {
        token.translate(to_bytes).encode("latin-1"): vocabulary[token]
        for token in [*map(chr, to_bytes), *merged]
    }
    return tiktoken.Encoding(
        "merges", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


def _tokenize_documents(
    shared: Broadcast, capacity: int, end_id: int, texts: Rows
) -> Iterator[tuple]:
    # Python workers reuse a broadcast value across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    end_token = np.array([end_id], TOKEN_DTYPE).tobytes()
    for doc_id, text in texts:
        ids = encoder.encode(text.decode(errors="replace")) + end_token
        num_tokens = len(ids) // TOKEN_DTYPE.itemsize
        ends = range(num_tokens % capacity or capacity, num_tokens + 1, capacity)
        for piece, (start, stop) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, stop - start, ids[
                start * TOKEN_DTYPE.itemsize : stop * TOKEN_DTYPE.itemsize
            ]
