"""The daily activity table and the aggregates around it.

Plan shape. The two fixed-size dimensions are folded first: stations with
their cities, and riders with their plans (the plan list is tiny and is
broadcast into the riders). Trips then meet the riders by shuffle, while their
rows hold little more than IDs and times, and after that the station dimension
and the bikes by a size-checked broadcast, so the hub station's trips are never
concentrated in one task by that join. Last they are brought together by group.
Both shuffles have a number of tasks that follows the size of the trip files, so
the memory of a task doesn't grow with them.

Measures are computed in two steps that keep them exact and re-aggregable:

1. *Rider contributions*: one row per (group keys, ``user_id``) with the
   number of trips and their summed whole seconds.
2. Groups: trips and seconds are summed and riders counted, which gives the
   exact distinct count without a second distinct pass.

Coarser grains (a city per day) regroup the contributions by (coarser keys,
``user_id``) first, so distinct riders are never summed across groups.
The mean is whole seconds summed and divided once, the most exact form of
the mean of ``duration_minutes`` (which is seconds / 60).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import conversions as conv
from ridemart.operators import joins
from ridemart.schemas import GOLD_COLUMNS, GOLD_KEYS


def trip_seconds(df: DataFrame) -> DataFrame:
    """Add ``seconds``, the whole elapsed seconds of each trip."""
    return df.withColumn("seconds", conv.elapsed_seconds(F.col("start_ts"), F.col("end_ts")))


def joined_trips(
    silver: dict[str, DataFrame], normalize_user_plan_key: bool = False, carry: Sequence[str] = (), carry_city: Sequence[str] = (),
    together: Sequence[str] = GOLD_KEYS,
) -> DataFrame:
    """Every trip joined to its rider, plan, bike, start station and city.

    One row per matching combination (inner joins, duplicates multiply):
    ``activity_date``, ``city_name``, ``station_name``, ``bike_type``,
    ``sub_name``, ``user_id``, ``duration_minutes``, ``seconds``, then the
    trip columns named in ``carry`` and the city columns named in ``carry_city``.
    Rows that agree in the columns named in ``together`` are in one task, so that
    they can be grouped by these columns, and others, without a further shuffle.
    """
    trips = silver["bike_rentals"].select(
        "user_id", "bike_id", "start_station_id", "start_ts", "end_ts", "duration_minutes", *carry
    )
    riders = joins.rider_plans(silver["user_accounts"], silver["subscriptions"], normalize_user_plan_key)
    all_stations = joins.station_cities(silver["bike_stations"], silver["cities"], ["city_name", *carry_city]).withColumnRenamed(
        "station_id", "start_station_id"
    )
    all_bikes = silver["bikes"].select("bike_id", "bike_type")
    stations, bikes, tasks = joins.broadcast_if_small(all_stations), joins.broadcast_if_small(all_bikes), joins.shuffle_tasks(trips)
    joined = trips
    if stations is all_stations:
        joined = joined.join(stations, "start_station_id", "inner")
    if bikes is all_bikes:
        joined = joined.repartition(tasks, "bike_id").join(bikes, "bike_id", "inner")
    joined = joined.repartition(tasks, "user_id").join(riders, "user_id", "inner")
    if stations is not all_stations:
        joined = joined.join(stations, "start_station_id", "inner")
    if bikes is not all_bikes:
        joined = joined.join(bikes, "bike_id", "inner")
    return (
        joined.transform(trip_seconds)
        .withColumn("activity_date", conv.activity_day(F.col("start_ts")))
        .select(*GOLD_KEYS, "user_id", "duration_minutes", "seconds", *carry, *carry_city)
        .repartition(tasks, *together)
    )


def rider_contributions(joined: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """One row per (``keys``, ``user_id``): ``trips`` and summed ``seconds``."""
    return joined.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("seconds").alias("seconds")
    )


def activity_from_contributions(contrib: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Groups over ``keys`` from rider contributions at ``keys`` or finer.

    When the contributions are finer than ``keys``, they are first regrouped
    per rider so that a rider is counted once per group.
    """
    per_rider = contrib
    if set(contrib.columns) - set(keys) - {"user_id", "trips", "seconds"}:
        per_rider = contrib.groupBy(*keys, "user_id").agg(
            F.sum("trips").alias("trips"), F.sum("seconds").alias("seconds")
        )
    return per_rider.groupBy(*keys).agg(
        F.sum("trips").alias("total_rentals"),
        (F.sum("seconds") / (F.sum("trips") * F.lit(60.0))).alias("average_duration_minutes"),
        F.count(F.lit(1)).alias("unique_users"),
    )


def activity(joined: DataFrame, keys: Sequence[str] = GOLD_KEYS, measures: Sequence[str] | None = None) -> DataFrame:
    """Trips, mean minutes and distinct riders per group of ``keys``.

    ``measures`` picks among ``total_rentals``, ``average_duration_minutes``
    and ``unique_users`` (all three by default).
    """
    out = activity_from_contributions(rider_contributions(joined, keys), keys)
    chosen = list(measures) if measures else ["total_rentals", "average_duration_minutes", "unique_users"]
    return out.select(*keys, *chosen)


def gold_daily_activity(silver: dict[str, DataFrame], normalize_user_plan_key: bool = False) -> DataFrame:
    """Trips per day, city, start station, bike type and plan, with the three measures.

    Groups use names, not IDs: two stations sharing a name in one city merge,
    and NULL names form their own group. A trip counts on its start day.
    """
    return activity(joined_trips(silver, normalize_user_plan_key)).select(*GOLD_COLUMNS)


def city_daily_activity(silver: dict[str, DataFrame]) -> DataFrame:
    """Per day and city, computed from trips (distinct riders are not summable)."""
    keys = ["activity_date", "city_name"]
    return activity(joined_trips(silver, together=keys), keys)


def daily_rentals(silver_rentals: DataFrame) -> DataFrame:
    """Valid trips started per calendar day; days without trips give no row."""
    return (
        silver_rentals.select(conv.activity_day(F.col("start_ts")).alias("activity_date"))
        .groupBy("activity_date")
        .agg(F.count(F.lit(1)).alias("total_rentals"))
    )


def approx_activity(joined: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Gold groups with exact trips and an approximate distinct-rider count.

    One aggregation stage with an HLL sketch per group (Apache DataSketches,
    ``hll_sketch_agg``) instead of the exact two-step count. The sketch counts
    small groups in list mode, which is exact in practice, and switches to
    HyperLogLog once a group grows: at ``lg_config_k`` 14 its relative
    standard error is under 1%, far inside a 5% bound. (Spark's
    ``approx_count_distinct`` has no small-set mode: two riders of a
    two-rider group can share a register and count as one.) The estimate is
    clipped to [1, total_rentals]. The estimate is read from a union, which unlike
    a single sketch doesn't depend on the order in which riders were added.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    agg = joined.groupBy(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias("estimate"),
    )
    return agg.select(
        *GOLD_KEYS,
        "total_rentals",
        F.least(F.greatest(F.col("estimate"), F.lit(1)), F.col("total_rentals")).alias("unique_users_approx"),
    )


def rider_summaries(joined: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Trips and a sketch of the riders per gold row and ``region``; sketches can be merged, distinct counts can't."""
    return joined.groupBy(*GOLD_KEYS, "region").agg(
        F.count(F.lit(1)).alias("total_rentals"), F.hll_sketch_agg("user_id", lg_config_k).alias("riders")
    )


def riders_at_any_grain(summaries: DataFrame) -> DataFrame:
    """Trips and approximate distinct riders per month and region, per month, per region and over everything.

    Reads the stored summaries only. The error stays under 5% (its standard error is under 1%).
    """
    months = summaries.withColumn("activity_month", F.trunc("activity_date", "month"))
    merged = months.cube("activity_month", "region").agg(
        F.grouping_id().alias("rolled_up"), F.sum("total_rentals").alias("total_rentals"), F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("riders")
    )
    grain = F.element_at(F.array(*map(F.lit, ("month_region", "month", "region", "all"))), F.col("rolled_up").cast("int") + 1)
    return merged.select(
        grain.alias("grain"), "activity_month", "region", "total_rentals",
        F.least(F.greatest("riders", F.lit(1)), "total_rentals").alias("unique_users_approx"),
    )
