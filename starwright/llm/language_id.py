"""Word-based language identification with backoff to character n-grams (Jauhiainen et al. 2016).

If a word is in any language's vocabulary, its cost in each language is the negative log10 of its relative frequency
there. An out-of-vocabulary word is scored by its character n-grams, using the longest length with a known n-gram. Each
document is assigned the language with the lowest total word cost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.documents import text_bytes, unique_column_name
from starwright.llm.sampling import draw_sample, document_metadata, sampled_texts
from starwright.llm.tasks import Rows, chunks, map_rows, map_values, stage
from starwright.operators.groups import top_per_group
from starwright.sources.snapshot import Scratch

UNDETERMINED = "und"
# Feature level for whole words. Every other level is a character n-gram length.
_WORD_LEVEL = 0
_WORD_RE = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# A feature unseen in a language costs this much more than the rarest feature of the same level in any language.
_PENALTY = 0.5
_MAX_CACHED_COSTS = 1_500_000
_WORDS_PER_BATCH = 10_000
_TRAINING_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageModels:
    """A feature-by-language ``costs`` matrix, with ``rows`` mapping each level's features to their row indices."""

    languages: tuple[str, ...]
    rows: tuple[dict[str, int], ...]
    costs: np.ndarray

    def word_costs(self, word: str) -> np.ndarray:
        """Return the cost of a lowercase word in each language, or zeros if it has no known characters."""
        if (row := self.rows[_WORD_LEVEL].get(word)) is not None:
            return self.costs[row]
        for length in range(len(self.rows) - 1, _WORD_LEVEL, -1):
            if known_rows := [
                row
                for row in map(self.rows[length].get, _char_ngrams(word, length))
                if row is not None
            ]:
                return np.add.reduce(self.costs.take(known_rows, axis=0)) / np.float32(
                    len(known_rows)
                )
        return np.zeros(len(self.languages), np.float32)


def train(
    documents: DataFrame,
    *,
    longest_gram: int = 5,
    training_bytes: int = 8 << 20,
    max_costs: int = 4_000_000,
) -> LanguageModels:
    """Train on ``text`` and ``lang``. Rows where either is null are ignored, and duplicate rows count once.

    The sample is capped at roughly ``training_bytes``, split evenly across languages. Each language keeps its most
    frequent features per level, limited so that features times languages stays within ``max_costs``. This bounds the
    data collected to the driver and later broadcast.
    """
    labelled = documents.where(F.col("lang").isNotNull())
    with Scratch() as temp_scope:
        sample = stage(
            draw_sample(stage(document_metadata(labelled), temp_scope), training_bytes),
            temp_scope,
        )
        top_k = (
            max_costs
            // (longest_gram + 1)
            // max(1, sample.select("lang").distinct().count()) ** 2
        )
        texts = sampled_texts(labelled, sample).select("lang", "text")
        schema = "lang string, level int, feature string, count long"
        partial_counts = map_rows(texts, partial(_count_features, longest_gram), schema)
        counts = partial_counts.groupBy("lang", "level", "feature").agg(
            F.sum("count").alias("count")
        )
        top_features = top_per_group(
            counts,
            ["lang", "level"],
            [F.desc("count"), "feature"],
            max(1, top_k),
            "rank",
        )
        return _models(top_features.drop("rank").toArrow().to_pandas(), longest_gram)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, using only ``text``.

    The score is the language's per-word likelihood, normalised across languages. Ties go to the first language in code
    point order. The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    """
    pred_col = unique_column_name(documents, "verdict")
    scored = documents.withColumn(
        pred_col,
        _prediction_column(documents.sparkSession.sparkContext.broadcast(vars(models))),
    )
    return scored.withColumns(
        {name: F.col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def _prediction_column(models: Broadcast) -> Column:
    return map_values(
        partial(_predict_language, _WordCostCache(models)),
        "lang_pred string, score double",
        text_bytes(),
    )


class _WordCostCache(dict):
    """Per-task cache of word costs, stored as bytes. All entries are evicted when it exceeds the size limit."""

    def __init__(self, fields: Broadcast) -> None:
        super().__init__()
        self._fields, self._models = fields, None

    @property
    def models(self) -> LanguageModels:
        self._models = self._models or LanguageModels(**self._fields.value)
        return self._models

    def __missing__(self, word: str) -> bytes:
        costs = self.models.word_costs(word)
        if len(self) * len(costs) > _MAX_CACHED_COSTS:
            self.clear()
        self[word] = packed = costs.tobytes()
        return packed


def _predict_language(remembered: _WordCostCache, text: bytes) -> tuple[str, float]:
    languages = remembered.models.languages
    words = _extract_words(text)
    if not words or not languages:
        return UNDETERMINED, 0.0
    total_costs = np.zeros(len(languages))
    for start in range(0, len(words), _WORDS_PER_BATCH):
        packed = b"".join(
            map(remembered.__getitem__, words[start : start + _WORDS_PER_BATCH])
        )
        total_costs += (
            np.frombuffer(packed, np.float32)
            .reshape(-1, len(languages))
            .sum(axis=0, dtype=float)
        )
    best_idx = total_costs.argmin()
    return languages[best_idx], float(
        1 / np.sum(10 ** ((total_costs[best_idx] - total_costs) / len(words)))
    )


def _extract_words(text: bytes) -> list[str]:
    return _WORD_RE.findall(text.decode(errors="replace").lower())


def _char_ngrams(word: str, length: int) -> list[str]:
    """Return the word's character n-grams. Word boundaries are padded with a space, except for unigrams."""
    padded = f" {word} " if length > 1 else word
    return [padded[start : start + length] for start in range(len(padded) - length + 1)]


def _count_features(longest_gram: int, texts: Rows) -> Iterator[tuple]:
    for batch in chunks(texts, _TRAINING_BYTES_PER_BATCH, lambda row: len(row[1])):
        word_counts = Counter(
            (lang, word) for lang, text in batch for word in _extract_words(text)
        )
        yield from (
            (lang, _WORD_LEVEL, word, count)
            for (lang, word), count in word_counts.items()
        )
        for length in range(1, longest_gram + 1):
            gram_counts: Counter[tuple[str, str]] = Counter()
            for (lang, word), count in word_counts.items():
                for gram in _char_ngrams(word, length):
                    gram_counts[lang, gram] += count
            yield from (
                (lang, length, gram, count)
                for (lang, gram), count in gram_counts.items()
            )


def _models(counts: pd.DataFrame, longest_gram: int) -> LanguageModels:
    lang_idx, languages = pd.factorize(counts["lang"], sort=True)
    observed_costs = -np.log10(
        counts["count"] / counts.groupby(["lang", "level"])["count"].transform("sum")
    )
    feature_rows: tuple[dict[str, int], ...] = tuple(
        {} for _ in range(longest_gram + 1)
    )
    feature_idx = counts.groupby(["level", "feature"], sort=False).ngroup().to_numpy()
    for level, feature, row in zip(
        counts["level"], counts["feature"], feature_idx.tolist()
    ):
        feature_rows[level][feature] = row
    costs = np.empty((sum(map(len, feature_rows)), len(languages)), np.float32)
    costs[feature_idx] = (
        observed_costs.groupby(counts["level"]).transform("max") + _PENALTY
    ).to_numpy()[:, None]
    costs[feature_idx, lang_idx] = observed_costs
    return LanguageModels(tuple(languages), feature_rows, costs)
