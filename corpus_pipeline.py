"""Build packed training sequences from raw documents: filter, deduplicate documents and substrings, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages but the last
preserve the document schema. If ``scratch`` is provided, that scope manages the stage's intermediate tables.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import queries
from starwright.llm.documents import read_table
from starwright.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from starwright.llm.near_dedup import drop_near_duplicates
from starwright.llm.packing import assemble_sequences, pack_pieces
from starwright.llm.quality import classify_quality, drop_rejected, trusted_ids
from starwright.llm.substring_dedup import remove_repeated_passages
from starwright.llm.tasks import stage
from starwright.session import build_session
from starwright.sources.snapshot import Scratch


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop documents with no words or a much lower likelihood than trusted documents in the same language."""
    trusted = trusted_ids(read_table(spark, sf_dir, "labels"))
    return drop_rejected(docs, classify_quality(docs, trusted, scratch=scratch))


def drop_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Documents with no words form one group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE, scratch=scratch
    )


def cut_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Remove repeated passages and update ``n_chars`` where the text changed. Drop documents that lose every word."""
    deduped_df = remove_repeated_passages(
        _wrap_rows(docs, "doc_id", "text"), queries.PASSAGE_WORDS, scratch=scratch
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    retained_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.select(updated_row.alias("row")).select("row.*")


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Resample sources to their target weights. Each document appears once per time it is sampled, if at all."""
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    wrapped_df = _wrap_rows(docs, "doc_id", "text", "source")
    mixed_df = mix_sources(
        wrapped_df,
        weights,
        max_epochs=queries.MAX_EPOCHS,
        carry=["row"],
        scratch=scratch,
    )
    return repeat_documents(mixed_df).select("row.*")


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Tokenize every row, including upsampled duplicates, and pack its token chunks into training sequences."""
    return pack_pieces(
        queries.token_pieces(docs), queries.SEQUENCE_TOKENS, scratch=scratch
    ).placed


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_copies),
    ("substring_dedup", cut_passages),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage. All snapshots except the last are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scope = Scratch()
    for _, stage_fn in STAGES:
        output_scope = Scratch()
        with previous_scope, Scratch() as scratch_scope:
            docs = stage(stage_fn(spark, docs, sf_dir, scratch_scope), output_scope)
        previous_scope = output_scope
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write a folder's documents as training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args(argv)
    assemble_sequences(
        run_pipeline(spark or build_session(), arguments.tables)
    ).write.parquet(arguments.output)


def _wrap_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct of all columns, so operator output cannot overwrite the originals."""
    return docs.select(*input_cols, F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
