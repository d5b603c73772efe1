"""Streamed and incremental gold end where a batch build over the same rows ends.

Arrival files are cut from the small trip table by load time and appended to
a landing folder in load order, so late trips arrive after earlier batches
of their start day have been merged.
"""

from __future__ import annotations

import datetime as dt
import os

from compare import spark_rows
from pyspark.sql import functions as F

from ridemart import jobs
from ridemart.plans import gold as gold_plans
from ridemart.plans import silver
from ridemart.streaming import rentals as streams
from ridemart.streaming.incremental import IncrementalGold, load_dates
from ridemart.streaming.ledger import ActivityLedger

CFG = jobs._config()
ARRIVALS = streams.StreamSettings(max_files_per_trigger=1, file_glob="*.parquet")


def _cuts(raw, parts):
    """Load-time boundaries splitting ``raw`` into ``parts`` arrival files."""
    qs = raw.select(F.unix_seconds("loaded_at").alias("s")).approxQuantile("s", [i / parts for i in range(1, parts)], 0)
    return [dt.datetime.fromtimestamp(q, dt.UTC).replace(tzinfo=None) for q in qs]


def _land(raw, landing, lo, hi):
    rows = raw
    if lo is not None:
        rows = rows.where(F.col("loaded_at") >= F.lit(lo))
    if hi is not None:
        rows = rows.where(F.col("loaded_at") < F.lit(hi))
    rows.coalesce(1).write.mode("append").parquet(landing)


def _batch_gold(spark, folder, raw_rentals):
    dims = {n: silver.SILVER_BUILDS[n](jobs._raw(spark, folder, n), CFG) for n in streams.DIMENSIONS}
    return gold_plans.gold_daily_activity({**dims, "bike_rentals": silver.silver_bike_rentals(raw_rentals, CFG)})


def test_silver_stream_appends_each_row_once_across_restarts(spark, small_dir, scratch_dir):
    raw = jobs._raw(spark, small_dir, "bike_rentals")
    landing, target, ck = (os.path.join(scratch_dir, d) for d in ("landing", "silver", "ck"))
    bounds = [None, *_cuts(raw, 4), None]
    for lo, hi in zip(bounds[:2], bounds[1:3]):
        _land(raw, landing, lo, hi)
    streams.start_silver_stream(spark, landing, target, ck, CFG, ARRIVALS).awaitTermination()
    first = spark_rows(streams.read_silver_stream_output(spark, target))
    expected_first = spark_rows(silver.silver_bike_rentals(raw.where(F.col("loaded_at") < F.lit(bounds[2])), CFG))
    assert first == expected_first
    for lo, hi in zip(bounds[2:-1], bounds[3:]):
        _land(raw, landing, lo, hi)
    streams.start_silver_stream(spark, landing, target, ck, CFG, ARRIVALS).awaitTermination()
    # A restart with nothing new changes nothing.
    streams.start_silver_stream(spark, landing, target, ck, CFG, ARRIVALS).awaitTermination()
    assert spark_rows(streams.read_silver_stream_output(spark, target)) == spark_rows(silver.silver_bike_rentals(raw, CFG))


def test_gold_stream_counts_late_trips_and_riders_exactly(spark, small_dir, scratch_dir):
    raw = jobs._raw(spark, small_dir, "bike_rentals")
    landing, ck = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ck")
    ledger = ActivityLedger(spark, os.path.join(scratch_dir, "gold"))
    dims = {n: silver.SILVER_BUILDS[n](jobs._raw(spark, small_dir, n), CFG) for n in streams.DIMENSIONS}
    bounds = [None, *_cuts(raw, 3), None]
    _land(raw, landing, None, bounds[1])
    streams.start_gold_stream(spark, landing, dims, ledger, ck, CFG, ARRIVALS).awaitTermination()
    early = raw.where(F.col("loaded_at") < F.lit(bounds[1]))
    assert spark_rows(ledger.gold()) == spark_rows(_batch_gold(spark, small_dir, early))
    for lo, hi in zip(bounds[1:-1], bounds[2:]):
        _land(raw, landing, lo, hi)
    streams.start_gold_stream(spark, landing, dims, ledger, ck, CFG, ARRIVALS).awaitTermination()
    assert spark_rows(ledger.gold()) == spark_rows(_batch_gold(spark, small_dir, raw))


def test_incremental_refresh_resumes_and_keeps_every_batch_state(spark, small_dir, scratch_dir):
    raw = jobs._raw(spark, small_dir, "bike_rentals")
    dims = {n: silver.SILVER_BUILDS[n](jobs._raw(spark, small_dir, n), CFG) for n in streams.DIMENSIONS}
    dates = load_dates(raw)
    mid = dates[len(dates) // 2]
    job = IncrementalGold(spark, os.path.join(scratch_dir, "inc"), dims, CFG)
    up_to_mid = raw.where(F.to_date("loaded_at") <= F.lit(mid))
    job.refresh(raw, through=mid)
    assert job.last_committed() == mid
    assert spark_rows(job.gold()) == spark_rows(_batch_gold(spark, small_dir, up_to_mid))
    # A second job on the same folder resumes after the last committed date, in several runs.
    again = IncrementalGold(spark, os.path.join(scratch_dir, "inc"), dims, CFG)
    final = spark_rows(again.refresh(raw, dates_per_run=len(dates) // 4))
    assert final == spark_rows(_batch_gold(spark, small_dir, raw))
    # The state after any batch stays readable.
    some_day = dates[len(dates) // 3]
    as_of_day = raw.where(F.to_date("loaded_at") <= F.lit(some_day))
    assert spark_rows(again.gold_after(some_day)) == spark_rows(_batch_gold(spark, small_dir, as_of_day))
    assert spark_rows(again.gold_after(mid)) == spark_rows(_batch_gold(spark, small_dir, up_to_mid))
    # Rerunning committed batches leaves the same table.
    again.apply(raw, dates[-3:])
    assert spark_rows(again.gold()) == final

