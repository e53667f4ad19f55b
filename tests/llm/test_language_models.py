"""Test both n-gram models against reference implementations and both classifiers on held-out text."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from math import log10

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starwright.llm import kneser_ney, language_id, queries
from starwright.llm.deleted_interpolation import InterpolationSettings, score_corpus
from starwright.llm.documents import join_by_document_key
from starwright.llm.quality import classify_quality, drop_rejected, trusted_ids
from starwright.llm.sampling import draw_sample, document_metadata
from starwright.llm.sql import UNIGRAM_SCORES
from starwright.llm.tasks import hash_bucket
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_words,
    make_document_rows,
    generate_text,
)

SYLLABLES = {
    "en": "th er in an on re ed ly",
    "de": "sch ein ung ge er ü keit ß",
    "ru": "ст ов ни ра ко ен ть",
}


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the n-gram ending at each token, using 0 as the start token and 1 as the end token."""
    tokens = [0] * (order - 1) + lowercase_words(text) + [1]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.counts = {
            order: Counter(
                ngram for text in texts for ngram in extract_ngrams(text, order)
            )
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounted = {}
        self.totals = Counter()
        self.freed = Counter()
        for counts in self.counts.values():
            discounts = kneser_ney.estimate_discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.discounted[ngram] = count - discounts[min(count, 3) - 1]
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += count - self.discounted[ngram]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.counts[1]) + 1)
        )
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        return (
            self.discounted.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]


class ReferenceInterpolation:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.counts = Counter(
            ngram[n:]
            for text in texts
            for ngram in extract_ngrams(text, order)
            for n in range(order)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.uniform = 1 / (sum(len(ngram) == 1 for ngram in self.counts) + 1)

    def score(self, text: str | None, weights) -> float:
        total = 0.0
        for ngram in extract_ngrams(text, len(weights)):
            probability = self.uniform
            for n, bucket_weights in enumerate(weights, 1):
                if context_count := self.contexts[ngram[-n:-1]]:
                    weight = bucket_weights[context_count.bit_length()]
                    probability = (
                        weight * self.counts[ngram[-n:]] / context_count
                        + (1 - weight) * probability
                    )
            total += log10(probability)
        return total


def assert_close(actual: list[tuple], expected: list[tuple], tolerance: float) -> None:
    """Assert that rows match, allowing a relative tolerance on the score in the last column."""
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=tolerance
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        f"Once upon a time {generate_text(rng, rng.randint(0, 80))} the end"
        for _ in range(120)
    ]
    return make_document_rows([*texts, generate_text(rng, 8000)]) + EDGE_CASE_ROWS


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(
        {1: 100, 2: 50, 3: 20, 4: 10}
    ) == pytest.approx((0.5, 1.4, 2.0))
    assert kneser_ney.estimate_discounts({1: 3}) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [3, 1])
def test_kneser_ney_scores_match_reference(spark, rows, order):
    reference = ReferenceKneserNey([row[1] for row in rows[1::2]], order)
    for context in [(0, 0), ("upon", "a"), ("never", "seen")]:
        words = [*reference.counts[1], ("unknown",)]
        assert sum(
            reference.probability((*context, *word)[-order:]) for word in words
        ) == pytest.approx(1)

    df = documents(spark, rows)
    model = kneser_ney.train(documents(spark, rows[1::2]), order)
    scores_df = kneser_ney.log_probabilities(
        df, model, shard_grams=300, lane_bytes=30_000
    )
    expected = [
        (
            doc_id,
            text,
            len(ngrams := extract_ngrams(text, order)),
            sum(log10(reference.probability(ngram)) for ngram in ngrams),
        )
        for doc_id, text, *_ in rows
    ]
    actual = collect_sorted(
        join_by_document_key(df, scores_df, "scored"),
        "doc_id",
        "text",
        "scored.n_tokens",
        "scored.score",
    )
    assert_close(actual, sort_rows(expected), tolerance=1e-6)


def test_quality_classifier_keeps_unlabelled_prose_and_rejects_junk(spark):
    rng = random.Random(6)
    rows = make_document_rows(
        generate_text(rng, 120, SYLLABLES["en"]) for _ in range(200)
    )
    rows += make_document_rows(
        (generate_text(rng, 120, "sch ein") for _ in range(200)), "de", first=200
    )
    # Deliberately corrupted texts, plus one that would pass as English but fails the lower "de" perplexity threshold.
    junk_rows = make_document_rows(
        (
            generate_text(rng, 120, SYLLABLES["en"]).replace(" ", "$$ ")
            for _ in range(150)
        ),
        first=1000,
    )
    junk_rows += [
        (2000, generate_text(rng, 120, SYLLABLES["en"]), "de", "a"),
        *EDGE_CASE_ROWS[:3],
    ]
    null_lang_rows = [(None, generate_text(rng, 120, SYLLABLES["en"]), None, None)] * 2
    labels_df = create_df(
        spark,
        "doc_id bigint, quality int, toxic int",
        *((row[0], 1, 0) for row in rows[::2]),
        (1000, 1, 1),
    )

    df = documents(spark, rows + junk_rows + null_lang_rows)
    classified_df = classify_quality(df, trusted_ids(labels_df))
    thresholds = dict(collect_sorted(classified_df, "lang", "max_perplexity"))
    assert thresholds["de"] < thresholds["en"] and classified_df.count() == df.count()
    filtered_df = drop_rejected(df, classified_df)
    assert filtered_df.columns == df.columns
    assert collect_sorted(filtered_df, "doc_id") == sort_rows(
        (row[0],) for row in rows + null_lang_rows
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_keeps_all_non_blank_documents_without_trusted_text(spark, rows):
    classified_df = classify_quality(
        documents(spark, rows), create_df(spark, "doc_id bigint", (None,))
    )
    expected = [(row[0], None, bool(lowercase_words(row[1]))) for row in rows]
    assert collect_sorted(
        classified_df, "doc_id", "max_perplexity", "keep"
    ) == sort_rows(expected)


def test_sampling_respects_per_language_budget(spark):
    rows = (
        make_document_rows(["x" * 200] * 900)
        + make_document_rows(["y" * 200] * 3, "de", first=900)
        + make_document_rows([""] * 5, "fr")
    )
    sample_df = draw_sample(
        document_metadata(documents(spark, rows * 2)), max_bytes=4000
    )
    assert collect_sorted(sample_df.groupBy("lang").count()) == [("de", 3), ("en", 10)]


def test_interpolated_scores_match_reference_and_weights_fit_held_out_fold(spark, rows):
    df = documents(spark, rows)
    is_training = F.col("doc_id") % 5 != 0
    settings = InterpolationSettings(
        folds=4, tolerance=1e-4, block_bytes=5000, shard_tokens=3000
    )
    result = score_corpus(df, is_training, settings)
    training_rows = collect_sorted(
        df.where(is_training),
        "text",
        hash_bucket(settings.folds, "doc_id", "text") == 0,
    )
    reference = ReferenceInterpolation([text for text, _ in training_rows], 3)
    expected = [
        (
            row[0],
            len(extract_ngrams(row[1], 1)),
            reference.score(row[1], result.weights),
        )
        for row in rows
    ]
    assert_close(
        collect_sorted(result.scores, "doc_id", "n_tokens", "score"),
        sort_rows(expected),
        tolerance=1e-9,
    )

    model_without_fold = ReferenceInterpolation(
        [text for text, held_out in training_rows if not held_out], 3
    )
    log_likelihoods = [
        sum(
            model_without_fold.score(text, result.weights**power)
            for text, held_out in training_rows
            if held_out
        )
        for power in (1, 0.5, 2)
    ]
    assert log_likelihoods[0] > max(log_likelihoods[1:])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_probability_is_one_without_training_data(spark, rows):
    scores_df = score_corpus(documents(spark, rows), F.lit(False)).scores
    assert collect_sorted(scores_df.drop("doc_id", "n_tokens")) == [
        (True, 0, 0, 0, 0)
    ] * len(rows)


def test_scoring_query_matches_unigram_sql_and_beats_baseline_on_held_out_text(
    spark, small_folder
):
    documents_pdf = pd.read_parquet(f"{small_folder}/documents.parquet")
    connection = duckdb.connect()
    documents_pdf["held_out"] = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in documents_pdf["doc_id"]
    ]
    connection.register("documents", documents_pdf)
    actual = collect_sorted(queries.language_model_scores(spark, small_folder))
    assert_close(
        [row[:-1] for row in actual],
        sort_rows(connection.sql(UNIGRAM_SCORES).fetchall()),
        tolerance=1e-12,
    )
    assert (
        sum(score - baseline for _, held_out, *_, baseline, score in actual if held_out)
        > 0
    )


def test_unknown_words_back_off_to_shorter_ngrams(spark):
    rng = random.Random(7)
    rows = [
        row
        for lang in SYLLABLES
        for row in make_document_rows(
            (generate_text(rng, 60, SYLLABLES[lang]) for _ in range(9)), lang
        )
    ]
    models = language_id.train(
        documents(spark, [*rows, (1, "unlabelled", None, "a"), (2, None, "xx", "a")])
    )
    assert models.languages == ("de", "en", "ru")
    expected = {
        "SCHEIN, ungge!": "de",
        "therinanonreedly": "en",
        "стовнирако " * 30_000: "ru",
        "ü": "de",
        "ьт": "ru",
    }
    expected |= {"漢字": "de", "12 + 3 🚪": "und", "": "und", None: "und"}
    actual = collect_sorted(
        language_id.identify_languages(
            documents(spark, make_document_rows(expected)), models
        ),
        "text",
        "lang_pred",
        "score",
    )
    assert {text: lang for text, lang, _ in actual} == expected
    scores = {text: score for text, _, score in actual}
    assert (
        scores[None] == 0
        and scores["漢字"] == pytest.approx(1 / 3)
        and 0.5 < scores["SCHEIN, ungge!"] <= 1
    )


def test_language_is_undetermined_without_training_data(spark):
    models = language_id.train(documents(spark, []))
    assert set(
        collect_sorted(
            language_id.identify_languages(documents(spark, EDGE_CASE_ROWS), models),
            "lang_pred",
            "verdict",
        )
    ) == {("und", "mine")}
    assert (
        collect_sorted(language_id.identify_languages(documents(spark, []), models))
        == []
    )


def test_language_query_accuracy_on_held_out_documents(spark, medium_folder):
    ground_truth_df = spark.read.parquet(f"{medium_folder}/documents.parquet")
    held_out_df = (
        queries.predicted_languages(spark, medium_folder)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
