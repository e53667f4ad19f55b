"""Additive models over categorical features, fitted one feature at a time.

A model is a base score plus one effects table per feature. Each table is fitted by a single grouped
aggregation over the residuals of the previous stages, as in boosting. The tables stay distributed, so
high-cardinality features such as customer ID are supported. Null is treated as a separate level, and
levels not seen in training have zero effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.sources.snapshot import Scratch, materialize

SCORE = "score"


@dataclass(frozen=True)
class AdditiveModel:
    """A ``base`` score plus pairs of a feature and its lookup table of ``level`` and ``effect``."""

    base: float
    effects: tuple[tuple[Column, DataFrame], ...] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction as the :data:`SCORE` column."""
        df = df.withColumn(SCORE, F.lit(float(self.base)))
        for feature, effects_df in self.effects:
            df = (
                df.join(effects_df, feature.eqNullSafe(F.col("level")), "left")
                .withColumn(SCORE, F.col(SCORE) + F.coalesce("effect", F.lit(0.0)))
                .drop("level", "effect")
            )
        return df


def fit_effects(
    train_df: DataFrame,
    base: float,
    features: Sequence[Column],
    effect_fn: Callable[[Column], Column],
    scope: Scratch | None = None,
) -> AdditiveModel:
    """Fit the features in order. ``effect_fn`` maps the current score to an aggregate giving each level's effect."""
    model = AdditiveModel(base)
    for feature in features:
        effects_df = (
            model.score(train_df)
            .groupBy(feature.alias("level"))
            .agg(effect_fn(F.col(SCORE)).alias("effect"))
        )
        # Materializing gives Spark size statistics, so it broadcasts small tables and shuffles only for large ones.
        materialized_df = materialize(effects_df.filter(F.col("effect") != 0), scope)
        model = AdditiveModel(base, (*model.effects, (feature, materialized_df)))
    return model
