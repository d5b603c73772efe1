"""Intermediate tables on the storage that all executors share.

Every step that cuts lineage is written as Parquet below the session's checkpoint folder, so a lost executor
costs a re-read and not a recomputation. Only folders made here are ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; one below the warehouse if the session names none."""
    context = spark.sparkContext._jsc.sc()
    if context.getCheckpointDir().isEmpty():
        named = spark.conf.get("spark.checkpoint.dir", None)
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(named or f"{warehouse}/_checkpoints")
    return context.getCheckpointDir().get().rstrip("/")


class Workspace:
    """Tables written during one run of an operator, each in a new folder.

    Whole texts are long, so the session's batches for Python hold a thousand rows from here on, unless it sets a number.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        self.saved: list[str] = []
        if spark.conf.get(ARROW_ROWS) == "10000":
            spark.conf.set(ARROW_ROWS, "1000")

    def save(self, frame: DataFrame) -> DataFrame:
        """Write the frame and return it as read back, with its lineage cut."""
        path = f"{self.folder}/{len(self.saved)}"
        frame.write.parquet(path)
        self.saved.append(path)
        table = self.spark.read.schema(frame.schema).parquet(path)
        table.saved_at = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that this workspace wrote and nothing reads any more."""
        path = table.saved_at
        if path in self.saved:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def broadcast_if_fits(frame: DataFrame, row_bytes: int | Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a saved frame for broadcast if its rows take at most `limit` bytes together, else leave it to a shuffle.

    `row_bytes` is the width of a row: a number, or a column for rows whose arrays differ in length.
    """
    width = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    size = frame.agg(F.sum(width.cast("bigint"))).first()[0] or 0
    return F.broadcast(frame) if size <= limit else frame
