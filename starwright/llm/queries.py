"""Query entry points that take a SparkSession and a data directory and run an operator on its tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import language_id
from starwright.llm.deleted_interpolation import score_corpus
from starwright.llm.documents import read_table, text_bytes
from starwright.llm.mixing import cyclic_weights, mix_sources
from starwright.llm.near_dedup import cluster_near_duplicates
from starwright.llm.neighbours import nearest_neighbours
from starwright.llm.packing import pack_pieces
from starwright.llm.quality import classify_quality, trusted_ids
from starwright.llm.substring_dedup import remove_repeated_passages
from starwright.llm.suffix_dedup import remove_repeated_bytes
from starwright.llm.tokenizing import tokenize_into_pieces, tokenizer_path

PASSAGE_WORDS = 35
REPEAT_BYTES = 400
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
NEIGHBOURS = 5
QUERY_STRIDE = 50


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS, keep_layout=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(text_bytes(), 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated byte spans and return each document's byte and span counts and a digest of what remains."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    weights = cyclic_weights(documents, SOURCE_WEIGHTS)
    mixed = mix_sources(
        documents, weights, max_epochs=MAX_EPOCHS, carry=["doc_id", "source"]
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings, NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS).placed


def token_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces with the default tokenizer and add a checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(
        documents, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag under a model trained on trusted documents."""
    trusted = trusted_ids(read_table(spark, data_dir, "labels"))
    return classify_quality(read_table(spark, data_dir, "documents"), trusted).drop(
        "key"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_corpus(
        read_table(spark, data_dir, "documents"), ~_is_held_out(7)
    ).scores


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        documents, language_id.train(documents.filter(~_is_held_out(4)))
    )
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag one of ``num_folds`` folds as held out, by the CRC32 of the id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)
