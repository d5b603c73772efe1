"""Stored tables that are updated part by part and switch to their new rows in one step.

A part is what an update replaces as a whole: a day, or a range of IDs. An update writes the parts that it changes to
new folders and then adds one small file which lists the folder that now holds each part, for all tables of the update
at once. Readers follow the latest such file. An update that stops before that file leaves every table as it was, and
the next one starts over; a read that began earlier keeps its files. Replaced folders stay until the storage's own
retention rules remove them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class PartedTables:
    """Tables below `root`, split by the values of their column `part`."""

    def __init__(self, spark: SparkSession, root: str, part: str):
        self.spark, self.root, self.part = spark, root.rstrip("/"), part
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        """Names of what lies in a folder; none if there is no such folder."""
        path = self.path(folder)
        return sorted(entry.getPath().getName() for entry in self.files.listStatus(path)) if self.files.exists(path) else []

    def state(self) -> dict:
        """The latest commit: its `number`, the folder of each part by table, and the `notes` kept with it."""
        committed = [name for name in self.names(f"{self.root}/commits") if name.endswith(".json")]
        if not committed:
            return {"number": 0, "tables": {}, "notes": {}}
        return json.loads(self.spark.read.text(f"{self.root}/commits/{committed[-1]}", wholetext=True).first()[0])

    def read(self, name: str, schema: StructType, parts: Iterable | None = None) -> DataFrame:
        """The current rows of a table, or of the given parts only; no rows if nothing is stored."""
        held = self.state()["tables"].get(name, {})
        chosen = held if parts is None else {f"{self.part}={part}" for part in parts} & held.keys()
        return self.read_folders(name, schema, [f"write={held[part]}/{part}" for part in sorted(chosen)])

    def read_folders(self, name: str, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        stored = StructType([*schema.fields, StructField("write", StringType())])
        found = self.spark.read.schema(stored).option("basePath", base).parquet(*(f"{base}/{folder}" for folder in folders))
        return found.select(*schema.names)

    def update(self) -> Update:
        return Update(self)


class Update:
    """New parts of some tables, which nobody reads before `commit`."""

    def __init__(self, tables: PartedTables):
        self.tables, self.before = tables, tables.state()
        self.write_id = uuid.uuid4().hex
        self.written: dict[str, list[str]] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store the parts that the rows belong to, each written by several tasks if it is large; return them as stored."""
        folder = f"{self.tables.root}/{name}/write={self.write_id}"
        rows.hint("rebalance", F.col(self.tables.part)).write.partitionBy(self.tables.part).parquet(folder)
        self.written[name] = [part for part in self.tables.names(folder) if part.startswith(f"{self.tables.part}=")]
        return self.tables.read_folders(name, rows.schema, [f"write={self.write_id}/{part}" for part in self.written[name]])

    def commit(self, **notes: object) -> None:
        """Switch all tables to the parts written; fails if another update has committed since this one began."""
        tables = {name: dict(parts) for name, parts in self.before["tables"].items()}
        for name, parts in self.written.items():
            tables.setdefault(name, {}).update(dict.fromkeys(parts, self.write_id))
        number = self.before["number"] + 1
        text = json.dumps({"number": number, "tables": tables, "notes": {**self.before["notes"], **notes}})
        draft = self.tables.path(f"{self.tables.root}/drafts/{self.write_id}")
        target = self.tables.path(f"{self.tables.root}/commits/{number:012d}.json")
        stream = self.tables.files.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        self.tables.files.mkdirs(target.getParent())
        if self.tables.files.exists(target) or not self.tables.files.rename(draft, target):
            raise RuntimeError(f"another update of {self.tables.root} was committed meanwhile")
