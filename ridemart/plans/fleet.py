"""Reports on single bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bike_utilization(silver_rentals: DataFrame, bikes: DataFrame) -> DataFrame:
    """Minutes in use per bike, status and day; a bike never in use gives one row without a day.

    Trips are split at midnight. Within a bike's day they are taken by start time, and each adds only what lies after
    the latest end so far, so overlapping and repeated trips count once. One shuffle by bike and day serves both steps,
    and a day bounds what a task holds of one bike.
    """
    day = F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("usage_date")
    days = silver_rentals.where("bike_id is not null").select("bike_id", "start_ts", "end_ts", day)
    midnight, next_midnight = F.col("usage_date").cast("timestamp"), F.date_add("usage_date", 1).cast("timestamp")
    parts = days.select(
        "bike_id", "usage_date",
        F.unix_seconds(F.greatest("start_ts", midnight)).alias("start"), F.unix_seconds(F.least("end_ts", next_midnight)).alias("end"),
    )
    earlier = Window.partitionBy("bike_id", "usage_date").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    free_from = F.greatest("start", F.max("end").over(earlier))
    used = (
        parts.withColumn("seconds", F.greatest(F.col("end") - free_from, F.lit(0)))
        .groupBy("bike_id", "usage_date").agg((F.sum("seconds") / 60).alias("minutes_in_use")).where("minutes_in_use > 0")
    )
    listed = bikes.select("bike_id", "status").distinct()
    return listed.join(used, "bike_id", "left").select("bike_id", "status", "usage_date", F.coalesce("minutes_in_use", F.lit(0.0)).alias("minutes_in_use"))
