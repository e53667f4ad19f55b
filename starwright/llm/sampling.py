"""Size-bounded sampling of classifier training data. Only keys and sizes are shuffled, never the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.documents import document_key, text_bytes, uniform

MAX_LANGUAGES = 10_000
# Minimum size counted per document, so that the byte budget also limits the number of documents.
MIN_BYTES = 100
_SPARE_DOCUMENTS = 50


def document_metadata(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, ``doc_id``, ``lang`` and size in ``bytes``."""
    return documents.select(
        document_key().alias("key"),
        "doc_id",
        "lang",
        F.length(text_bytes()).alias("bytes"),
    )


def draw_sample(candidates: DataFrame, max_bytes: int) -> DataFrame:
    """Return the ``key`` and ``lang`` of a sample of :func:`document_metadata` rows, stratified by language.

    ``max_bytes`` is split equally across languages. Whole documents are selected in hash order until a language
    reaches its budget, so it exceeds the budget by less than one document. Null is treated as a separate language.
    Empty texts are excluded, and duplicate rows count once.
    """
    size = F.greatest("bytes", F.lit(MIN_BYTES)).alias("size")
    doc_sizes = (
        candidates.filter(F.col("bytes") > 0)
        .select("key", "lang", size, uniform("key").alias("draw"))
        .distinct()
    )
    lang_totals = (
        doc_sizes.groupBy("lang")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_totals) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it does not hold languages."
        )
    lang_budget = max_bytes / max(1, len(lang_totals))
    # Downsample to about twice the budget first, so the window below does not process an entire language.
    rates = [
        (lang, 2 * lang_budget / total + _SPARE_DOCUMENTS / count)
        for lang, total, count in lang_totals
    ]
    rates_df = F.broadcast(
        candidates.sparkSession.createDataFrame(rates, "thinned string, rate double")
    )
    sampled = doc_sizes.join(
        rates_df, F.col("lang").eqNullSafe(F.col("thinned"))
    ).filter(F.col("draw") < F.col("rate"))
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw", "key")
    ) - F.col("size")
    return (
        sampled.withColumn("before", preceding_bytes)
        .filter(F.col("before") < lang_budget)
        .select("key", "lang")
    )


def sampled_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the deduplicated ``key``, ``lang`` and binary ``text`` of the documents chosen by :func:`draw_sample`."""
    texts = documents.select(document_key().alias("key"), text_bytes().alias("text"))
    return texts.join(F.broadcast(sample), "key").distinct()
