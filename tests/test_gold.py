"""Gold aggregates: the approximate rider count against the exact one."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridemart import jobs
from ridemart.operators import joins
from ridemart.plans import gold as gold_plans

CFG = jobs._config()


def test_approximate_riders_stay_within_five_percent(spark, small_dir):
    joined = gold_plans.joined_trips(jobs._silver(spark, small_dir, CFG))
    exact = gold_plans.activity(joined)
    approx = gold_plans.approx_activity(joined)
    keys = ["activity_date", "city_name", "station_name", "bike_type", "sub_name"]
    both = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full_outer")
    rows = both.select(approx["total_rentals"].alias("a"), exact["total_rentals"].alias("e"),
                       "unique_users_approx", "unique_users").collect()
    assert all(r["a"] == r["e"] for r in rows)
    assert all(abs(r["unique_users_approx"] - r["unique_users"]) <= 0.05 * r["unique_users"] for r in rows)
    # A large group: many riders behind one key.
    many = spark.range(0, 300_000).select(F.lit(1).alias("g"), F.col("id").alias("user_id"))
    est = many.agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14))).first()[0]
    assert abs(est - 300_000) <= 0.05 * 300_000


def test_tasks_of_the_rider_join_follow_the_trip_files(spark, small_dir, scratch_dir):
    """Four times the trip files are spread over four times the tasks, whatever the session's shuffle partitions."""
    silver = jobs._silver(spark, small_dir, CFG)
    once, fourfold = (f"{scratch_dir}/{name}" for name in ("once", "fourfold"))
    silver["bike_rentals"].coalesce(1).write.parquet(once)
    for _ in range(4):
        silver["bike_rentals"].coalesce(1).write.mode("append").parquet(fourfold)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, str(4 << 20))  # a file with its opening cost fills a split
    try:
        joined = [gold_plans.joined_trips({**silver, "bike_rentals": spark.read.parquet(path)}) for path in (once, fourfold)]
        tasks = [rows.rdd.getNumPartitions() for rows in joined]
        assert tasks[1] == 4 * tasks[0]
        assert joined[1].count() == 4 * joined[0].count()
    finally:
        spark.conf.set(size, before)


def test_tasks_of_the_grouping_follow_the_trip_files(spark, small_dir, scratch_dir):
    """Groups are counted in as many tasks as trips are joined in, not in the session's number of shuffle partitions."""
    silver = jobs._silver(spark, small_dir, CFG)
    stored = f"{scratch_dir}/trips"
    silver["bike_rentals"].repartition(4).write.parquet(stored)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, str(4 << 20))  # a file with its opening cost fills a split
    try:
        copied = {**silver, "bike_rentals": spark.read.parquet(stored)}
        for grouped in (gold_plans.gold_daily_activity(copied), gold_plans.city_daily_activity(copied)):
            assert grouped.rdd.getNumPartitions() == 4 * joins.TASKS_PER_SPLIT
    finally:
        spark.conf.set(size, before)
