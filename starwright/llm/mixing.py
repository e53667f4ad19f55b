"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame operations.

Each source is allocated a word budget, which is first filled with as many full epochs as fit. For the remainder, each
document is assigned an exponential random key divided by its quality weight, and documents are selected in key order
until their cumulative size is closest to the remaining budget. This is weighted sampling without replacement
(Efraimidis and Spirakis 2006). The sort and running total are range-partitioned by (source, key), so no source has to
fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.documents import WORD_PATTERN, uniform
from starwright.llm.tasks import stage
from starwright.operators.ordering import add_row_numbers, add_running_total
from starwright.sources.snapshot import Scratch

RESULT_COLUMNS = ("size", "source_size", "target", "copies", "taken")
_SYMBOL_RUN_PATTERN = r"[!-&(-+/:-@\[-`{-~]+"
_SAMPLE_ORDER = ("key", "row")


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def prose_quality() -> Column:
    """Return a quality weight in (0, 1]: 1 for plain prose, 0.5 at one run of symbols per 100 bytes."""
    symbol_density = F.try_divide(
        F.regexp_count("text", F.lit(_SYMBOL_RUN_PATTERN)), F.octet_length("text")
    )
    return 1 / (1 + 100 * F.coalesce(symbol_density, F.lit(0.0)))


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    ranked = add_row_numbers(
        documents.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        "rank",
        after=-1,
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[(F.col("rank") % len(pattern)).cast("int")].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
    carry: Sequence[str] | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is ``budget_share`` of the total word count, allocated in proportion to ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. ``quality`` defaults to :func:`prose_quality`. Each output row has the ``carry`` columns (all by default),
    its ``size`` in words, its source's ``source_size`` and ``target``, its number of ``copies`` and the words
    ``taken``; these overwrite input columns with the same names. Each source is within half a document of its target,
    and results are deterministic.

    A null source is treated as a separate source, and null text has size 0. Sources without a positive weight are not
    sampled. Documents without a positive quality are sampled last. Duplicate rows count as separate documents and are
    sampled consecutively.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and at least one epoch must be allowed."
        )
    passthrough_columns = [
        name
        for name in carry or documents.columns
        if name.lower() not in RESULT_COLUMNS
    ]
    weight = prose_quality() if quality is None else quality
    sample_key = F.when(
        (weight > 0) & ~F.isnan(weight),
        -F.log(uniform(F.lit(seed), "doc_id", "text")) / weight,
    )
    keyed = documents.select(
        F.struct(
            *(F.col(_quote_identifier(name)) for name in passthrough_columns)
        ).alias("document"),
        "source",
        word_count().alias("size"),
        F.coalesce(sample_key, F.lit(float("inf"))).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    staged = stage(keyed, scratch)
    with Scratch() as temp_scope:
        targets = stage(
            _compute_source_targets(
                staged, weights, budget_share, max_epochs, temp_scope
            ),
            temp_scope,
        )
        plan = stage(
            _join_on_source(
                targets, _find_sample_cutoffs(staged, targets, temp_scope), "left"
            ),
            scratch,
        )
    is_sampled = F.coalesce(
        F.struct(*_SAMPLE_ORDER) <= F.col("last_drawn"), F.lit(False)
    )
    mixed = _join_on_source(staged, plan).withColumn(
        "copies", F.col("epochs") + is_sampled.cast("long")
    )
    return mixed.withColumn("taken", F.col("copies") * F.col("size")).select(
        "document.*", *RESULT_COLUMNS
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, returning only the passthrough columns."""
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return mixed.withColumn("copies", repeats).drop(*RESULT_COLUMNS)


def _compute_source_targets(
    df: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute each source's size and target, split into full ``epochs`` and remaining words (``rest``)."""
    sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.dropna(subset="weight")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weight = F.col("weight")
    size = F.col("source_size")
    sources = stage(
        _join_on_source(sizes, source_weights, "left").withColumn(
            "weight", F.greatest(weight, F.lit(0.0))
        ),
        scratch,
    )
    max_words = size * max_epochs
    target = F.least(
        weight * _words_per_weight(sources, max_words, budget_share),
        max_words.cast("double"),
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.select(
        "source",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * size).alias("rest"),
    )


def _words_per_weight(
    sources: DataFrame, max_words: Column, budget_share: float
) -> float:
    """Compute words per unit of weight by water-filling, redistributing excess budget to uncapped sources."""
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= max_words
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _find_sample_cutoffs(
    df: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find each source's cutoff: the last document whose midpoint falls within the remaining budget."""
    candidates = df.select("source", *_SAMPLE_ORDER, "size")
    cumulative = add_running_total(
        candidates, ["source", *_SAMPLE_ORDER], "size", "before", "overall"
    )
    source_offsets = add_running_total(
        targets, ["source"], "source_size", "start", "overall"
    )
    budgets = stage(
        source_offsets.filter(F.col("rest") > 0).select("source", "start", "rest"),
        scratch,
    )
    sampled = _join_on_source(cumulative, budgets).filter(
        F.col("before") - F.col("start") + F.col("size") / 2 < F.col("rest")
    )
    return sampled.groupBy("source").agg(
        F.max(F.struct(*_SAMPLE_ORDER)).alias("last_drawn")
    )


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    renamed = per_source.withColumnRenamed("source", "same_source")
    return df.join(renamed, F.col("source").eqNullSafe(F.col("same_source")), how).drop(
        "same_source"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
