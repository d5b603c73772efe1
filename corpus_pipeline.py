"""From raw documents to a training mixture, stage by stage.

Each stage is a function of (spark, docs, folder) that works on all documents the stage before kept. `run` writes
every stage's result as Parquet and reads it again as the input of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.decontamination import WINDOW, benchmark_overlap
from ridemart.llm.labelled_sample import training_texts
from ridemart.llm.near_duplicates import near_duplicate_classes
from ridemart.llm.repeated_bytes import remove_repeats
from ridemart.llm.source_mixing import mix_sources
from ridemart.llm.storage import Workspace, broadcast_if_fits
from ridemart.llm.toxicity import fit_lexicon, score_toxicity

LABELLED_TEXTS = 4000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon, learned from the folder's labels, doesn't find toxic."""
    known = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    lexicon = fit_lexicon(training_texts(known, labels, "toxic", LABELLED_TEXTS))
    return score_toxicity(docs, lexicon).filter("not is_toxic").select(docs.columns)


def free_name(docs: DataFrame) -> str:
    """A name for a row key that no column of the documents has."""
    taken, name = {column.lower() for column in docs.columns}, "row_key"
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """The documents with a key made of ID and text: never null, and different for different texts under one ID."""
    return docs.withColumn(name, F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest ID.

    Classes are made of rows, not IDs, so of repeated rows one stays, and different texts under one ID, or under none,
    are documents of their own. Rows with the same ID and text are one document even if the text has no words.
    """
    work = Workspace(spark, "distinct-documents")
    key = free_name(docs)
    rows = work.save(docs.withColumn(key, F.monotonically_increasing_id()))
    classes = near_duplicate_classes(rows, id_col=key).select(F.col("doc_id").alias("row"), "class_id")
    placed = work.save(rows.select(F.col(key).alias("row"), "doc_id", F.md5("text").alias("digest")).join(classes, "row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "digest")).alias("first")
    firsts = placed.groupBy("class_id").agg(first).select("first.*")
    kept = firsts.groupBy("doc_id", "digest", F.when(F.col("doc_id").isNull(), F.col("row"))).agg(F.min("row").alias("row"))
    others = work.save(placed.select("row").join(kept.select("row"), "row", "left_anti").withColumnRenamed("row", key))
    return rows.join(broadcast_if_fits(others, 16), key, "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the 200-byte strings that occur more than once; n_chars follows the text."""
    key = free_name(docs)
    left = remove_repeats(with_row_key(docs, key), id_col=key, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark text."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    key = free_name(docs)
    keyed = with_row_key(docs, key)
    leaked = benchmark_overlap(keyed, benchmark, id_col=key).filter(F.exists("spans", lambda span: span["end"] - span["start"] >= WINDOW))
    return keyed.join(leaked.select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their place in the training mixture and how often they go into it."""
    return mix_sources(docs, carried=docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_bytes", cut_repeats),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the mixture."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, folder))
    return docs
