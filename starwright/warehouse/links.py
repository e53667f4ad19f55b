"""Map between source ids and the dimension keys stored in a fact table.

These joins use no hints. Dimensions grow with the data, so Spark broadcasts one only when its measured
size is small; otherwise it is shuffled, and skewed keys are split by Spark or by a ``JoinPartitioner``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.spreading import DEFAULT_PARTITIONER, JoinPartitioner
from starwright.schema import DimensionReference, TableSpec
from starwright.warehouse.table import Table


def with_dimension_keys(
    fact: Table,
    df: DataFrame,
    only: Collection[TableSpec] | None = None,
    spread: JoinPartitioner = DEFAULT_PARTITIONER,
) -> DataFrame:
    """Replace the source ids in ``df`` with dimension keys, optionally limited to the dimensions in ``only``."""
    for reference in fact.spec.links:
        if only is not None and reference.dimension not in only:
            continue
        join_keys = list(reference.source_columns)
        if _stores_surrogate(reference):
            df = spread.look_up(
                df,
                _build_dimension_lookup(fact, reference),
                join_keys,
                "inner" if reference.drop_unknown else "left",
            ).drop(*join_keys)
            continue
        if reference.drop_unknown:
            df = df.join(
                _build_dimension_lookup(fact, reference), join_keys, "left_semi"
            )
        if reference.column:
            df = df.withColumnRenamed(join_keys[0], reference.column)
    return df


def with_source_ids(
    fact: Table, df: DataFrame | None = None, attributes: Sequence[str] = ()
) -> DataFrame:
    """Replace dimension keys with source ids in ``df``, which defaults to the whole fact table.

    ``attributes`` lists extra columns to include from dimensions joined by surrogate key.
    """
    partitioner = DEFAULT_PARTITIONER
    if df is None:
        df = fact.read()
        partitioner = JoinPartitioner(df)
    for reference in fact.spec.links:
        if _stores_surrogate(reference):
            df = partitioner.look_up(
                df,
                _build_dimension_lookup(fact, reference, attributes),
                [reference.column],
            ).drop(reference.column)
        elif reference.column:
            df = df.withColumnRenamed(reference.column, reference.source_columns[0])
    leading_columns = [
        *(name for reference in fact.spec.links for name in reference.source_columns),
        *attributes,
    ]
    return df.select(
        *leading_columns, *(name for name in df.columns if name not in leading_columns)
    )


def _stores_surrogate(reference: DimensionReference) -> bool:
    return bool(reference.column and reference.dimension.surrogate_key)


def _build_dimension_lookup(
    fact: Table, reference: DimensionReference, attributes: Sequence[str] = ()
) -> DataFrame:
    """Select the business key aliased to its source column names, plus the surrogate key if the fact stores it."""
    dimension = reference.dimension
    aliases = dict(zip(dimension.key, reference.source_columns, strict=True))
    aliases.update((name, name) for name in attributes if name in dimension.columns)
    if _stores_surrogate(reference):
        aliases[dimension.surrogate_key] = reference.column
    return (
        fact.neighbour(dimension)
        .read()
        .select(*(F.col(name).alias(alias) for name, alias in aliases.items()))
    )
