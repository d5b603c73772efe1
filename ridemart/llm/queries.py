"""The operators applied to whole tables: each function takes a session and a folder of <table>.parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm import decontamination, language_model, nearest_neighbours, quality, repeated_passages, source_mixing, toxicity
from ridemart.llm import near_duplicates as duplicates
from ridemart.llm import repeated_bytes as repeats
from ridemart.llm import sentence_pieces as pieces
from ridemart.llm import token_counts as tokens


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document under the byte-level BPE vocabulary in the folder TOKENIZER_DIR names."""
    return tokens.count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie inside benchmark text, and in which items."""
    return decontamination.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_neighbours.nearest(table(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mixture in which no source repeats more than four times."""
    return source_mixing.mix_sources(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of every document that other documents hold too, word for word or nearly so."""
    return repeated_passages.near_duplicate_passages(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    found = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a suffix tree and under single-word counts."""
    return language_model.language_model_scores(table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece IDs, and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = pieces.decode_ids(pieces.encode_texts(table(spark, folder, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
