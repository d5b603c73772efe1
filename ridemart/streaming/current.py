"""One current row per trip, kept while re-sent and corrected trip rows arrive.

A trip may arrive open and again closed, or be corrected later. The stored table holds the latest version of each trip,
taken whole. It is split by ranges of trip IDs, so a part never outgrows its range, and a batch of new trips and late
corrections rewrites the few recent ranges it touches. Taking the greatest version gives the same table for any order
and any split of the arriving rows, and applying a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from ridemart.config import RunConfig
from ridemart.plans import silver
from ridemart.sources.parts import PartedTables
from ridemart.streaming.rentals import StreamSettings, read_raw_rentals_stream, with_trigger

#: What decides between versions of a trip, the most important first; NULL is lowest.
VERSION = ["loaded_at", "end_ts", "start_ts", "bike_id", "user_id", "start_station_id", "end_station_id"]
COLUMNS = ["rental_id", "bike_id", "user_id", "start_station_id", "end_station_id", "start_ts", "end_ts", "loaded_at"]
SCHEMA = StructType([StructField(name, TimestampType() if name.endswith(("_ts", "_at")) else LongType()) for name in [*COLUMNS, "id_range"]])


class CurrentTrips:
    """The current trips stored below ``root``; ``ids_per_part`` is fixed by the first batch."""

    def __init__(self, spark: SparkSession, root: str, config: RunConfig | None = None, ids_per_part: int = 5_000_000):
        self.tables = PartedTables(spark, root, "id_range")
        self.config = (config or RunConfig()).resolved()
        self.ids_per_part = ids_per_part

    def latest(self, versions: DataFrame) -> DataFrame:
        """The greatest version of each trip; tasks reduce their rows before the shuffle, so a trip sent often costs no more."""
        greatest = versions.groupBy("id_range", "rental_id").agg(F.max(F.struct(*VERSION)).alias("version"))
        return greatest.select("rental_id", "version.*", "id_range").select(SCHEMA.names)

    def apply(self, raw_rentals: DataFrame) -> None:
        """Merge raw trip rows; rows without an ID can't be told apart and are left out."""
        update = self.tables.update()
        ids_per_part = update.before["notes"].get("ids_per_part", self.ids_per_part)
        id_range = F.floor(F.col("rental_id") / ids_per_part)
        arrived = self.latest(silver.parsed_rentals(raw_rentals, self.config).withColumn("id_range", id_range))
        touched = raw_rentals.where("rental_id is not null").select(id_range.alias("id_range")).distinct().collect()
        stored = self.tables.read("trips", SCHEMA, [row.id_range for row in touched])
        update.write("trips", self.latest(stored.unionByName(arrived)))
        update.commit(ids_per_part=ids_per_part)

    def read(self) -> DataFrame:
        """The current trips; none before the first batch."""
        return self.tables.read("trips", SCHEMA).select(COLUMNS)


def start_current_stream(
    spark: SparkSession, source: str, trips: CurrentTrips, checkpoint: str, settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Keep ``trips`` current from arriving raw trip files; a file is merged once, and again only after a failure."""
    rows = read_raw_rentals_stream(spark, source, settings)
    writer = rows.writeStream.foreachBatch(lambda batch, _: trips.apply(batch)).option("checkpointLocation", checkpoint)
    return with_trigger(writer, settings).start()
