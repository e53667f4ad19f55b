"""Helpers for building small synthetic corpora, plus edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "key found row size count shard fingerprint n_words n_removed score keep place copies item verdict".split()

EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\r\n\x0b\x0c", "en", None),
    (None, "one", None, "a"),
    (None, "Ünï\xa0çode\x1c 🚪 ÄB <S> </s> \x00", "de", "b"),
    (9004, "twice the very same row", "en", "b"),
    (9004, "twice the very same row", "en", "b"),
    (9004, "another text under that id", "en", "b"),
    (-(2**62), "la " * 300, "fr", "a"),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba ke li mo nu pa re si to vu"
) -> str:
    """Generate random words of one to three syllables, sampling earlier syllables more often."""
    parts = syllables.split()
    weights = [1 / rank for rank in range(1, len(parts) + 1)]
    return " ".join(
        "".join(rng.choices(parts, weights, k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_document_rows(
    texts: Iterable[str | None], lang: str = "en", source: str = "a", first: int = 0
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with up to three partitions and extra columns to test name collisions."""
    df = create_df(
        spark, "doc_id bigint, text string, lang string, source string", *rows
    ).coalesce(3)
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns({"n_chars": F.length("text").cast("long"), **extra_columns})
