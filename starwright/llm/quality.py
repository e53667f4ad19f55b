"""Filter low-quality documents by perplexity under a language model trained on trusted text.

Some languages are easier to predict than others, so each has its own threshold. Thresholds are derived from quantiles
over all of a language's held-out trusted documents, so they do not depend on how much of the corpus is low quality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm import kneser_ney
from starwright.llm.documents import document_key, unique_column_name
from starwright.llm.sampling import draw_sample, document_metadata, sampled_texts
from starwright.llm.tasks import hash_bucket, stage
from starwright.sources.snapshot import Scratch

_HISTOGRAM_DIGITS = 3


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and perplexity thresholds.

    An n-gram model of the given ``order`` is trained on at most half of the trusted documents, capped at about
    ``training_bytes``. Each language's log perplexity threshold is its median plus ``margin`` times the distance from
    the median to its ``quantile``. Languages with fewer than ``least_documents`` held-out trusted documents fall back
    to the global threshold.
    """

    order: int = 3
    training_bytes: int = 8 << 20
    quantile: float = 0.95
    margin: float = 3.0
    least_documents: int = 30


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids labelled as high quality and never as low quality or toxic."""
    is_trusted = (F.min("quality") == 1) & (F.coalesce(F.max("toxic"), F.lit(0)) == 0)
    return (
        labels.groupBy("doc_id")
        .agg(is_trusted.alias("good"))
        .filter("good")
        .select("doc_id")
    )


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    settings: QualitySettings = QualitySettings(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Score each document by perplexity and flag whether to keep it.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity``, ``keep`` and ``key``.

    ``trusted`` lists the ``doc_id`` of known high-quality documents. Text that is null or has no words is rejected.
    A null language is treated as a separate language, and null ids are never trusted. Duplicate rows get the same
    prediction, and the threshold is inclusive. If there are too few trusted documents to compute any threshold, it is
    null and no text is rejected for its perplexity.
    """
    with Scratch() as temp_scope:
        trusted_flags = (
            trusted.select("doc_id", F.lit(True).alias("trusted"))
            .distinct()
            .hint("rebalance")
        )
        metadata = stage(
            document_metadata(documents).join(trusted_flags, "doc_id", "left"),
            temp_scope,
        )
        training_candidates = metadata.filter(
            F.col("trusted") & (hash_bucket(2, "key") == 0)
        )
        sample = stage(
            draw_sample(training_candidates, settings.training_bytes), temp_scope
        )
        model = kneser_ney.train(
            sampled_texts(documents, sample), settings.order, temp_scope
        )
        scores = kneser_ney.log_probabilities(documents, model, scratch=temp_scope)
        log_perplexity = (-F.col("score") / F.col("n_tokens")).alias("surprise")
        scored = stage(
            metadata.join(scores, "key")
            .select("*", log_perplexity)
            .drop("bytes", "score"),
            scratch,
        )
        held_out = scored.filter(F.col("trusted") & (F.col("n_tokens") > 1)).join(
            F.broadcast(sample), "key", "left_anti"
        )
        thresholds, global_threshold = _compute_perplexity_thresholds(
            held_out, settings, scratch
        )
    threshold = F.coalesce("limit", F.lit(global_threshold).cast("double"))
    return scored.join(
        thresholds, F.col("lang").eqNullSafe(F.col("language")), "left"
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        F.pow(10.0, "surprise").alias("perplexity"),
        F.pow(10.0, threshold).alias("max_perplexity"),
        (
            (F.col("n_tokens") > 1)
            & F.coalesce(F.col("surprise") <= threshold, F.lit(True))
        ).alias("keep"),
        "key",
    )


def drop_rejected(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Drop the documents rejected by :func:`classify_quality`, preserving all columns."""
    rejected_col = unique_column_name(documents, "rejected")
    rejected = predictions.filter(~F.col("keep")).select(
        F.struct("key", "lang").alias(rejected_col)
    )
    join_condition = (document_key() == F.col(rejected_col)["key"]) & F.col(
        "lang"
    ).eqNullSafe(F.col(rejected_col)["lang"])
    return documents.join(rejected, join_condition, "left_anti")


def _compute_perplexity_thresholds(
    held_out: DataFrame, settings: QualitySettings, scratch: Scratch | None
) -> tuple[DataFrame, float | None]:
    """Return the ``limit`` per ``language`` and the global threshold. Quantiles use a histogram to bound memory."""
    histogram = held_out.groupBy(
        "lang", F.round("surprise", _HISTOGRAM_DIGITS).alias("surprise")
    ).count()

    def quantile(probability: float) -> Column:
        return F.percentile("surprise", probability, F.col("count"))

    upper_fence = (
        quantile(0.5)
        + settings.margin * (quantile(settings.quantile) - quantile(0.5))
        + 10**-_HISTOGRAM_DIGITS
    )
    threshold = F.when(F.sum("count") >= settings.least_documents, upper_fence).alias(
        "limit"
    )
    thresholds = stage(
        histogram.rollup("lang").agg(
            threshold, (F.grouping("lang") == 1).alias("overall")
        ),
        scratch,
    )
    global_threshold = thresholds.filter("overall").agg(F.max("limit")).first()[0]
    return (
        thresholds.filter(~F.col("overall")).select(
            F.col("lang").alias("language"), "limit"
        ),
        global_threshold,
    )
