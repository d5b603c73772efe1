"""Station flows: where bikes leave from and where they pile up.

Gold counts trips by their start station only. Rebalancing needs both ends:
for every station and day, how many trips left it and how many ended there.
Each silver trip becomes two events (a departure on its start day at its
start station, an arrival on its end day at its end station), and one
aggregation counts them, so the plan has a single shuffle and no join.
Partial aggregation runs before the shuffle, so a hub station sends one row
per task and day, however many trips it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import conversions as conv


def station_flow_balance(silver_rentals: DataFrame) -> DataFrame:
    """Per (activity_date, station_id): ``departures``, ``arrivals`` and ``net_flow`` (arrivals minus departures).

    A trip with no end station counts as a departure only; a NULL station
    forms no row.
    """
    events = silver_rentals.select(
        F.explode(
            F.array(
                F.struct(
                    conv.activity_day(F.col("start_ts")).alias("activity_date"),
                    F.col("start_station_id").alias("station_id"),
                    F.lit(1).alias("departure"),
                    F.lit(0).alias("arrival"),
                ),
                F.struct(
                    conv.activity_day(F.col("end_ts")).alias("activity_date"),
                    F.col("end_station_id").alias("station_id"),
                    F.lit(0).alias("departure"),
                    F.lit(1).alias("arrival"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    return (
        events.where(F.col("station_id").isNotNull())
        .groupBy("activity_date", "station_id")
        .agg(F.sum("departure").cast("bigint").alias("departures"), F.sum("arrival").cast("bigint").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )
