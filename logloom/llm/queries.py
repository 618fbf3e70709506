"""The training-data jobs over a folder of tables, each with a fixed set of result columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.divergence import audit_sources
from logloom.llm.embeddings import near_duplicate_vectors
from logloom.llm.language import fit_language, identify_language
from logloom.llm.language_model import score_documents
from logloom.llm.mixing import mix_sources
from logloom.llm.neighbours import nearest_neighbours
from logloom.llm.packing import pack_documents
from logloom.llm.pages import extract_text
from logloom.llm.pieces import encode_documents
from logloom.llm.sharding import shuffle_into_shards
from logloom.llm.simhash import near_duplicates
from logloom.llm.toxicity import fit_toxicity, score_toxicity
from logloom.sources.tables import read_table


def byte_pair_file() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """Which of so many folds a document belongs to, by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    groups = near_duplicates(read_table(spark, tables, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = pack_documents(read_table(spark, tables, "documents"), byte_pair_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def uniform_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and place of every document after a uniform shuffle into 16 shards."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)


def vector_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors with the same label and nearly the same direction."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of being toxic for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables, "documents")
    model = fit_toxicity(docs, read_table(spark, tables, "labels"), fold(5) != 0)
    scored = score_toxicity(docs.select("doc_id", "text"), model, score_column="score")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables, "documents")
    model = fit_language(docs, fold(3) != 1)
    scored = identify_language(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Word-piece ids of every document, and whether decoding them gives the text back."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def document_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    scored = score_documents(read_table(spark, tables, "documents"), fold(5) != 1)
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a mix of the sources takes, repeats included."""
    spans = mix_sources(read_table(spark, tables, "documents"))
    taken = F.sum(F.when(F.col("shard").isNotNull(), F.col("length")).otherwise(0)).alias("taken")
    return spans.groupBy("doc_id", "size", "source_size", "target").agg(taken)


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each source apart."""
    return audit_sources(read_table(spark, tables, "documents"))
