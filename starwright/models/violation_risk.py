"""Predict the probability that an inspection finds a violation.

The log-odds sum the effects of complaint presence, polluter and inspector. Each effect is one regularised
Newton step on the logistic loss, so estimates for parties with few proceedings shrink towards the mean.
"""

from __future__ import annotations

from datetime import datetime
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import timestamp_literal
from starwright.models.effects import SCORE, AdditiveModel, fit_effects
from starwright.session import checkpoint
from starwright.sources.snapshot import Scratch

L2_PENALTY = 1.0


def label_outcomes(proceedings: DataFrame, violation_links: DataFrame) -> DataFrame:
    """Return the dated proceedings, labelled with whether they ``cited`` any violation."""
    cited_df = (
        violation_links.dropna()
        .select("proceeding_id")
        .distinct()
        .withColumn("cited", F.lit(True))
    )
    return (
        proceedings.filter(F.col("held_at").isNotNull())
        .join(cited_df, "proceeding_id", "left")
        .fillna({"cited": False})
    )


def fit_risk(train_df: DataFrame, scope: Scratch | None = None) -> AdditiveModel:
    """Fit a log-odds model on the output of :func:`label_outcomes`."""

    def newton_step(score: Column) -> Column:
        risk = _sigmoid(score)
        return F.sum(F.col("cited").cast("int") - risk) / (
            F.sum(risk * (1 - risk)) + L2_PENALTY
        )

    num_positive, num_negative = train_df.agg(
        F.count_if("cited"), F.count_if(~F.col("cited"))
    ).first()
    features = [
        F.col("report_id").isNull(),
        F.col("polluter_id"),
        F.col("inspector_id"),
    ]
    return fit_effects(
        train_df,
        log((num_positive + 1) / (num_negative + 1)),
        features,
        newton_step,
        scope,
    )


def predict_risk(
    proceedings: DataFrame,
    violation_links: DataFrame,
    cutoff: datetime,
    scope: Scratch | None = None,
) -> DataFrame:
    """Train on proceedings held before ``cutoff`` and predict the ``risk`` of those held at or after it."""
    labelled_df = checkpoint(label_outcomes(proceedings, violation_links))
    is_train = F.col("held_at") < timestamp_literal(cutoff)
    scored_df = fit_risk(labelled_df.filter(is_train), scope).score(
        labelled_df.filter(~is_train)
    )
    return scored_df.select(
        "proceeding_id", "cited", _sigmoid(F.col(SCORE)).alias("risk")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
