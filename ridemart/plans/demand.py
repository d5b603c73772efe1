"""Demand reports: when and where trips start, which stations they link, and who keeps riding.

All read silver trips once. Busy stations and pairs are combined in the map
tasks, so their groups arrive at a reducer as a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import conversions as conv


def hourly_station_demand(silver_rentals: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Trips per start station and hour of day that start on ``from_date``..``to_date`` (both included)."""
    day = conv.activity_day(F.col("start_ts"))
    return (
        silver_rentals.where(F.col("start_station_id").isNotNull() & day.between(F.lit(from_date), F.lit(to_date)))
        .groupBy("start_station_id", F.hour("start_ts").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total_rentals"))
    )


def station_pair_trips(silver_rentals: DataFrame) -> DataFrame:
    """Trips, exact median duration and distinct riders per start and end station, by direction.

    The median is taken from counts per duration, which stay few however many
    trips a pair has.
    """
    ends = ["start_station_id", "end_station_id"]
    return silver_rentals.na.drop(subset=ends).groupBy(*ends).agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.median("duration_minutes").alias("median_duration_minutes"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def bike_relocations(silver_rentals: DataFrame) -> DataFrame:
    """Bikes that start a trip at another station than the one where their last trip ended.

    A trip without the station in question gives no row, nor do trips of one
    bike that overlap. Exact repeats of a trip count once. The window holds
    the trips of one bike.
    """
    order = Window.partitionBy("bike_id").orderBy("start_ts", "end_ts", "rental_id", "start_station_id", "end_station_id")
    following = silver_rentals.where("bike_id is not null").distinct().select(
        "bike_id", F.col("end_station_id").alias("from_station_id"), F.lead("start_station_id").over(order).alias("to_station_id"),
        F.col("end_ts").alias("left_at"), F.lead("start_ts").over(order).alias("found_at"),
    )
    return following.where("left_at <= found_at and from_station_id != to_station_id")


def rider_activity_cohorts(silver_users: DataFrame, silver_rentals: DataFrame) -> DataFrame:
    """Per month of first registration and later month with trips: the cohort's riders and the share that rode."""
    riders = silver_users.groupBy("user_id").agg(F.trunc(F.min("registration_date"), "month").alias("cohort_month"))
    cohorts = riders.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_riders"))
    rides = silver_rentals.select("user_id", F.trunc(conv.activity_day(F.col("start_ts")), "month").alias("activity_month")).distinct()
    later = F.col("activity_month") > F.col("cohort_month")
    active = rides.join(riders, "user_id").where(later).groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active"))
    # Both sides hold one row per calendar month.
    grid = cohorts.join(F.broadcast(rides.select("activity_month").distinct()), later)
    riding = F.coalesce("active", F.lit(0).cast("bigint"))
    return grid.join(active, ["cohort_month", "activity_month"], "left").select(
        "cohort_month", "activity_month", "cohort_riders", riding.alias("active_riders"), (riding / F.col("cohort_riders")).alias("active_share")
    )


def station_demand_forecast(silver_rentals: DataFrame, cutoff: dt.date, days: int = 28, steadiness: float = 60.0) -> DataFrame:
    """Trips expected to start at each station on each of ``days`` dates from ``cutoff`` on.

    A station's mean of the last 365 days is scaled by its own weekday pattern and by the service's season, read from
    the same dates a year earlier. Both are drawn towards no effect by ``steadiness`` expected trips, so that a station
    with few trips gets its mean. Everything is fitted with sums per station and weekday; later trips play no part.
    """
    day, first = conv.activity_day(F.col("start_ts")), cutoff - dt.timedelta(days=365)
    past = silver_rentals.where(F.col("start_station_id").isNotNull() & (day >= F.lit(first)) & (day < F.lit(cutoff)))
    season = (day < F.lit(first + dt.timedelta(days=days))).cast("int").alias("same_season")
    counts = past.groupBy("start_station_id", F.weekday(day).alias("weekday"), season).agg(F.count(F.lit(1)).alias("trips"))
    stations = counts.groupBy("start_station_id").agg(F.sum("trips").alias("trips"), *(
        F.coalesce(F.sum(F.when(F.col("weekday") == i, F.col("trips"))), F.lit(0)).alias(f"day{i}") for i in range(7)
    ))
    service = counts.agg(F.sum(F.col("trips") * F.col("same_season")).alias("seasonal"), F.sum("trips").alias("all_trips"))
    usual = F.col("all_trips") * days / 365
    seasonal = service.select(((F.col("seasonal") + steadiness) / (usual + steadiness)).alias("season"))
    dates = [cutoff + dt.timedelta(days=i) for i in range(days)]
    known = [sum((first + dt.timedelta(days=i)).weekday() == weekday for i in range(365)) for weekday in range(7)]
    forecast = [F.struct(F.lit(date).alias("date"), F.col(f"day{date.weekday()}").alias("on_weekday"), F.lit(known[date.weekday()] / 365).alias("share")) for date in dates]
    each_day = stations.select("start_station_id", "trips", seasonal.scalar().alias("season"), F.inline(F.array(*forecast)))
    pattern = (F.col("on_weekday") + steadiness) / (F.col("trips") * F.col("share") + steadiness)
    return each_day.select("start_station_id", F.col("date").alias("forecast_date"), (F.col("trips") / 365 * pattern * F.col("season")).alias("predicted_rentals"))
