"""The five dimension joins on the way from trips to daily activity.

All are single-column inner equi-joins: a NULL or unmatched key drops the
left row and a key repeated on the right multiplies it. Keys compare exactly
(no trimming, no case folding).

Only dimensions whose size in bytes has been checked against a bound are
broadcast (:func:`broadcast_if_small`); anything larger goes through a
shuffle join, which adaptive execution may still turn into a broadcast from
runtime sizes, and whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions.conversions import lower_key

# Largest table (in bytes) that is broadcast on our own initiative.
BROADCAST_MAX_BYTES = 64 << 20
# Tasks of a shuffle join for every task that reads trips; a reading task gets up to 128 MB of files.
TASKS_PER_SPLIT = 16


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows take at most ``max_bytes``.

    One small job sums the rows' sizes; a larger side is left to the planner,
    so the broadcast never grows with the data unchecked.
    """
    width = F.lit(16 + 8 * len(df.columns))
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
    size = df.agg(F.sum(width.cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def shuffle_tasks(trips: DataFrame) -> int:
    """How many tasks a join or grouping of all ``trips`` is spread over, so that each holds a bounded part of them.

    The session's number of shuffle partitions is fixed; this one follows the size of the trip files.
    """
    return TASKS_PER_SPLIT * max(1, trips.rdd.getNumPartitions())


def with_user(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the rider's plan ID to each trip (join on ``user_id``)."""
    return rentals.join(users.select("user_id", "subscription_id"), "user_id", "inner")


def with_plan(df: DataFrame, subscriptions: DataFrame, broadcast: bool = True) -> DataFrame:
    """Attach the plan name; the plan key compares case-sensitively."""
    plans = subscriptions.select("subscription_id", "sub_name")
    if broadcast:
        plans = broadcast_if_small(plans)
    return df.join(plans, "subscription_id", "inner")


def with_bike(df: DataFrame, bikes: DataFrame) -> DataFrame:
    """Attach the bike type (join on ``bike_id``)."""
    return df.join(bikes.select("bike_id", "bike_type"), "bike_id", "inner")


def with_start_station(df: DataFrame, stations: DataFrame, broadcast: bool = True) -> DataFrame:
    """Attach the start station's name and city; the end station plays no part."""
    st = stations.select(F.col("station_id").alias("start_station_id"), "station_name", "city_id")
    if broadcast:
        st = broadcast_if_small(st)
    return df.join(st, "start_station_id", "inner")


def with_city(df: DataFrame, cities: DataFrame, broadcast: bool = True, columns: Sequence[str] = ("city_name",)) -> DataFrame:
    """Attach the city name, or other ``columns`` of the city (join on ``city_id``)."""
    c = cities.select("city_id", *columns)
    if broadcast:
        c = broadcast_if_small(c)
    return df.join(c, "city_id", "inner")


def rider_plans(users: DataFrame, subscriptions: DataFrame, normalize_user_plan_key: bool = False) -> DataFrame:
    """One row per (user row, matching plan row): ``user_id``, ``sub_name``.

    With ``normalize_user_plan_key`` the riders' plan IDs are lower-cased
    (without trimming) before they meet the plans, which are lower-case.
    """
    u = users.select("user_id", "subscription_id")
    if normalize_user_plan_key:
        u = u.withColumn("subscription_id", lower_key(F.col("subscription_id")))
    return with_plan(u, subscriptions).select("user_id", "sub_name")


def station_cities(stations: DataFrame, cities: DataFrame, columns: Sequence[str] = ("city_name",)) -> DataFrame:
    """One row per (station row, matching city row): ``station_id``, ``station_name``, then the city's ``columns``."""
    located = with_city(stations.select("station_id", "station_name", "city_id"), cities, columns=columns)
    return located.select("station_id", "station_name", *columns)
