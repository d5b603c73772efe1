"""Labelled texts for fitting small classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_BYTES = 64_000


def is_training(doc_id, folds: int, held_out: int = 0):
    """Whether a document's labels may be learned from: its fold, by the CRC-32 of its ID as text, isn't held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds != held_out


def training_texts(documents: DataFrame, labels: DataFrame, label_col: str, rows: int, folds: int = 5) -> pd.DataFrame:
    """(text, label) of at most `rows` labelled training documents, picked by a hash of their IDs.

    Rows without a 0/1 label, null texts and texts of more than 64,000 bytes aren't used for fitting; equal
    texts count once. The picked IDs are few, so the documents are read without a shuffle.
    """
    label = F.col(label_col).cast("int")
    picked = (
        labels.filter(is_training(F.col("doc_id"), folds) & label.isin(0, 1)).select("doc_id", label.alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    )
    found = documents.select("doc_id", "text").filter(F.octet_length("text") <= LONGEST_BYTES).join(F.broadcast(picked), "doc_id")
    return found.orderBy("doc_id").select("text", "label").toPandas().drop_duplicates("text")
