"""Helpers for the document schema that all operators expect: an integer ``doc_id`` and a string ``text``.

Both columns may contain nulls and duplicates. Null text is treated as empty. Words are delimited by the six ASCII
whitespace characters, matching ``bytes.split``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Return a 16-byte hash of id and text. Including the id keeps duplicate texts from becoming a hot key."""
    id_bytes = F.concat_ws("", F.col("doc_id").cast("string"), F.lit(" ")).cast(
        "binary"
    )
    return F.unhex(F.md5(F.concat(id_bytes, text_bytes())))


def uniform(*cols: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), derived deterministically from ``cols``."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_document_key(
    documents: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``results`` on the document ``key``, adding the match as the struct ``output_col`` (null if none)."""
    result_structs = results.select(F.struct("*").alias(output_col))
    return documents.join(
        result_structs, document_key() == F.col(output_col)["key"], "left"
    )
