"""Reading raw tables and storing derived ones.

Raw tables are read with their declared schemas (never inferred); stored
columns beyond the declared ones are ignored. Derived tables are replaced
whole on every refresh: a rerun never appends. Each refresh writes a new
version to a folder of its own and then points the table's name at it, so a
job that still reads an earlier version keeps its files. Versions that nothing
reads any more are left to the storage's own retention rules.

Stored layouts stand in for the secondary indexes of a row store:

* :class:`KeyLayout` arranges a table for lookups on a key: rows are sorted by
  the key, and across files too if further columns follow it, so a filter on
  the key reads few files however often one value occurs. Parquet min/max
  statistics and bloom filters let further lookup keys skip row groups.
* :class:`TimeLayout` arranges a table for time-range reads: rows are
  range-partitioned and sorted by time (then by the next keys), so each file
  covers a narrow time span and a range filter skips the others. Optionally
  the table is also partitioned into folders by a column (a date), which turns
  the range filter into folder pruning once one value fills a file.
* :class:`ClusteredLayout` arranges a table for lookups on any one of several
  keys, none of which comes first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ridemart.schemas import RAW_SCHEMAS


def read_raw_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read raw catalog table ``namespace.name``, keeping and typing the declared columns."""
    schema = RAW_SCHEMAS[name]
    df = spark.table(f"{namespace}.{name}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_tables(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_raw_files(spark, folder, n) for n in names}


@dataclass(frozen=True)
class KeyLayout:
    """Arrange a stored table for lookups on ``key``.

    Files are sorted by ``key``. With ``then_by``, rows are also spread over the
    files in the order of ``key`` and those columns, so that a frequent key
    fills several files. ``extra_keys`` get Parquet bloom filters so that
    equality lookups on them skip row groups.
    """

    key: str
    extra_keys: tuple[str, ...] = ()
    then_by: tuple[str, ...] = ()

    def prepare(self, df: DataFrame) -> DataFrame:
        order = [self.key, *self.then_by]
        if self.then_by:
            df = df.repartitionByRange(*order)
        return df.sortWithinPartitions(*order)

    def configure(self, writer: DataFrameWriter) -> DataFrameWriter:
        for c in (self.key, *self.extra_keys):
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
        return writer


@dataclass(frozen=True)
class TimeLayout:
    """Arrange a stored table for reads by a time range, then by ``then_by``.

    Rows are range-partitioned on ``time_col`` and sorted by it and
    ``then_by`` inside each file. ``partition_by`` also splits the table into
    one folder per value of that column. ``lookup_keys`` get bloom filters as well.
    """

    time_col: str
    then_by: tuple[str, ...] = ()
    partition_by: str | None = None
    files: int | None = None
    lookup_keys: tuple[str, ...] = ()

    def prepare(self, df: DataFrame) -> DataFrame:
        order = [self.time_col, *self.then_by]
        if self.files:
            df = df.repartitionByRange(self.files, *order)
        else:
            df = df.repartitionByRange(*order)
        return df.sortWithinPartitions(*order)

    def configure(self, writer: DataFrameWriter) -> DataFrameWriter:
        for c in (*self.then_by, *self.lookup_keys):
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        return writer


@dataclass(frozen=True)
class ClusteredLayout:
    """Arrange a stored table for lookups on any one of several numeric ``keys``.

    Each key's range is cut into ``2 ** bits`` equal slices, and rows are sorted by the interleaved bits of their
    slices. A file then covers a part of every key's range instead of one key's only, and a lookup skips the others.
    """

    keys: tuple[str, ...]
    bits: int = 4

    def prepare(self, df: DataFrame) -> DataFrame:
        ends = df.agg(*(end(key).alias(f"{end.__name__}_{key}") for key in self.keys for end in (F.min, F.max))).first()
        place = F.lit(0)
        for i, key in enumerate(self.keys):
            low, high = ends[f"min_{key}"] or 0, ends[f"max_{key}"] or 0
            piece = F.coalesce(F.floor((F.col(key) - low) * (1 << self.bits) / (high - low + 1)), F.lit(0)).cast("int")
            for bit in range(self.bits):
                place = place + F.shiftleft(F.shiftright(piece, bit).bitwiseAND(1), bit * len(self.keys) + i)
        order = ["place", *self.keys]
        return df.withColumn("place", place).repartitionByRange(*order).sortWithinPartitions(*order).drop("place")

    def configure(self, writer: DataFrameWriter) -> DataFrameWriter:
        for c in self.keys:
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
        return writer


Layout = KeyLayout | TimeLayout | ClusteredLayout


@dataclass(frozen=True)
class TableStore:
    """Where derived tables are stored: ``<root>/<namespace>.db/<name>/<version>``.

    ``root`` defaults to the session's warehouse folder
    (``spark.sql.warehouse.dir``), which on a cluster is shared storage. In
    the session catalog ``namespace.name`` is a view of the latest version.
    """

    spark: SparkSession
    root: str | None = None
    created: set = field(default_factory=set, compare=False)

    def base(self) -> str:
        root = self.root or self.spark.conf.get("spark.sql.warehouse.dir")
        return root.rstrip("/")

    def location(self, namespace: str, name: str) -> str:
        return f"{self.base()}/{namespace}.db/{name}"

    def ensure_namespace(self, namespace: str) -> None:
        if namespace not in self.created:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.base()}/{namespace}.db'"
            )
            self.created.add(namespace)

    def refresh(
        self,
        df: DataFrame,
        namespace: str,
        name: str,
        layout: Layout | None = None,
        partition_by: str | None = None,
        built_from: str = "",
    ) -> DataFrame:
        """Replace ``namespace.name`` with ``df``, arranged by ``layout``; return the version just stored.

        ``partition_by`` splits the stored table into one folder per value.
        ``built_from`` says what the rows were made from, see :meth:`built_from`.
        """
        self.ensure_namespace(namespace)
        if layout is not None:
            df = layout.prepare(df)
        number = uuid.uuid4().hex
        writer = df.write.format("parquet").option("path", f"{self.location(namespace, name)}/{number}")
        if layout is not None:
            writer = layout.configure(writer)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        version = f"`{namespace}`.`{name}_version_{number}`"
        writer.saveAsTable(version)
        replace_view(self.spark, f"`{namespace}`.`{name}`", f"SELECT * FROM {version}", built_from)
        return self.spark.table(version)

    def built_from(self, namespace: str, name: str) -> str | None:
        """What the latest version was made from; None if nothing is stored in this catalog."""
        if not self.spark.catalog.tableExists(f"`{namespace}`.`{name}`"):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{name}`").collect()
        return {r.key: r.value for r in rows}.get("built_from")

    def read(self, namespace: str, name: str) -> DataFrame:
        return self.spark.table(f"`{namespace}`.`{name}`")


def replace_view(spark: SparkSession, name: str, query: str, built_from: str = "") -> None:
    """Create the catalog view ``name`` or point it at another query."""
    text = built_from.replace("\\", "\\\\").replace("'", "\\'")
    statement = f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('built_from' = '{text}') AS {query}"
    try:
        spark.sql(statement)
    except AnalysisException:  # another run has created it in between; now it can be replaced
        spark.sql(statement)


def refresh_table(
    df: DataFrame, namespace: str, name: str, layout: Layout | None = None, root: str | None = None
) -> DataFrame:
    """Create ``namespace`` if missing and replace table ``name`` with ``df``."""
    return TableStore(df.sparkSession, root).refresh(df, namespace, name, layout)


def files_version(spark: SparkSession, pattern: str) -> str:
    """A short text that changes when a file below the matching paths is added, replaced or removed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count("path").alias("n"), F.sum(mark).alias("marks")).first()
    return f"{found.n} files, {found.marks or 0}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder inside the warehouse is used, which
    is shared storage on a cluster as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


class Staging:
    """Intermediate tables in a new folder on shared storage, removed when the work is done."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/staging-{uuid.uuid4().hex}"

    def __enter__(self) -> Staging:
        return self

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back, which cuts its lineage."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def __exit__(self, *failure: object) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
