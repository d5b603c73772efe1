"""Exact, re-aggregable daily activity kept current batch by batch.

Gold cannot be updated by adding a batch's gold rows to the stored ones: the
distinct-rider count of a group is not additive. The ledger therefore stores
*rider contributions*, one row per (gold keys, ``user_id``, batch tag) with
the number of trips and their summed whole seconds, and rebuilds the gold
rows of the days a batch touches from all contributions of those days.

Layout and cost. Ledger, gold and history are split by ``activity_date``. A
batch rewrites only the days its trips start on, so its cost follows the batch
and the number of days it touches (late trips touch old days), not the size of
the stored tables.

Idempotence. Rows are tagged with the batch they came from. Applying a batch
first leaves out the rows that carry its tags, so a rerun replaces, never adds.
All tables switch to their new days in one step (:mod:`ridemart.sources.parts`):
after a stop at any point they hold either all of a batch or none of it.

History. Optionally each touched day also keeps one row per (gold keys, tag)
giving the group's measures as of the end of that tag, which makes the state
after every batch readable later (:meth:`ActivityLedger.gold_as_of`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemart.operators.joins import broadcast_if_small
from ridemart.plans.gold import activity_from_contributions
from ridemart.schemas import GOLD_COLUMNS, GOLD_KEYS
from ridemart.sources.parts import PartedTables
from ridemart.sources.tables import Staging

PARTITION = "activity_date"
KEY_TYPES = "activity_date date, city_name string, station_name string, bike_type string, sub_name string"
MEASURE_TYPES = "total_rentals bigint, average_duration_minutes double, unique_users bigint"


@dataclass
class ActivityLedger:
    """Contributions, gold and (optionally) gold history under ``root``.

    ``tag`` names the batch column (a batch ID of a stream, or a load date).
    """

    spark: SparkSession
    root: str
    tag: str = "batch_id"
    keep_history: bool = False
    keys: Sequence[str] = tuple(GOLD_KEYS)

    def __post_init__(self) -> None:
        self.tables = PartedTables(self.spark, self.root, PARTITION)

    def schema(self, columns: str) -> StructType:
        """The columns after the gold keys; the tag is a date or a batch number."""
        kind = "date" if self.tag.endswith("date") else "bigint"
        return StructType.fromDDL(f"{KEY_TYPES}, {columns.format(tag=f'{self.tag} {kind}')}")

    # -- writing ------------------------------------------------------------------------

    def contributions(self, joined: DataFrame, tag: Column) -> DataFrame:
        """Rider contributions of joined trip rows (see :func:`ridemart.plans.gold.joined_trips`)."""
        return (
            joined.withColumn(self.tag, tag)
            .groupBy(*self.keys, "user_id", self.tag)
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("seconds").alias("seconds"))
        )

    def apply(self, joined: DataFrame, tag: Column, **notes: object) -> None:
        """Merge the joined trip rows of one or more batches; ``tag`` gives each row's batch.

        ``notes`` are kept with the commit, see :attr:`notes`.
        """
        update = self.tables.update()
        with Staging(self.spark) as staging:
            new = staging.save(self.contributions(joined, tag), "new")
            days = [row[0] for row in new.select(PARTITION).distinct().collect()]
            kept = self.read_ledger(days).join(broadcast_if_small(new.select(self.tag).distinct()), self.tag, "left_anti")
            merged = update.write("contributions", kept.unionByName(new))
        per_rider = merged.groupBy(*self.keys, "user_id").agg(F.sum("trips").alias("trips"), F.sum("seconds").alias("seconds"))
        update.write("gold", activity_from_contributions(per_rider, self.keys))
        if self.keep_history:
            update.write("history", self._history(merged))
        update.commit(**notes)

    @property
    def notes(self) -> dict:
        """What the batches applied so far have noted; later notes replace earlier ones of the same name."""
        return self.tables.state()["notes"]

    def _history(self, merged: DataFrame) -> DataFrame:
        """Per (gold keys, tag): the group's measures counting every tag up to that one."""
        group = list(self.keys)
        first_seen = F.min(self.tag).over(Window.partitionBy(*group, "user_id"))
        per_tag = (
            merged.withColumn("first_seen", first_seen)
            .groupBy(*group, self.tag)
            .agg(
                F.sum("trips").alias("trips"),
                F.sum("seconds").alias("seconds"),
                F.count(F.when(F.col("first_seen") == F.col(self.tag), F.col("user_id"))).alias("new_riders"),
            )
        )
        running = Window.partitionBy(*group).orderBy(self.tag).rowsBetween(Window.unboundedPreceding, 0)
        return per_tag.select(
            *group,
            self.tag,
            F.sum("trips").over(running).alias("total_rentals"),
            (F.sum("seconds").over(running) / (F.sum("trips").over(running) * F.lit(60.0))).alias(
                "average_duration_minutes"
            ),
            F.sum("new_riders").over(running).alias("unique_users"),
        )

    # -- reading ------------------------------------------------------------------------

    def read_ledger(self, days: Sequence | None = None) -> DataFrame:
        return self.tables.read("contributions", self.schema("user_id bigint, {tag}, trips bigint, seconds bigint"), days)

    def gold(self) -> DataFrame:
        """The current gold rows; none before the first batch."""
        return self.tables.read("gold", self.schema(MEASURE_TYPES)).select(*GOLD_COLUMNS)

    def gold_as_of(self, tag_value) -> DataFrame:
        """Gold as it stood once every batch up to ``tag_value`` was applied (needs history)."""
        latest = (
            self.tables.read("history", self.schema(f"{{tag}}, {MEASURE_TYPES}"))
            .where(F.col(self.tag) <= F.lit(tag_value))
            .groupBy(*self.keys)
            .agg(
                F.max_by(
                    F.struct("total_rentals", "average_duration_minutes", "unique_users"), F.col(self.tag)
                ).alias("m")
            )
        )
        return latest.select(*self.keys, "m.*").select(*GOLD_COLUMNS)
