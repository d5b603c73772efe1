"""Tables kept current while trips arrive: stops at any point, empty batches, corrections in any order, and new files."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from test_jobs import DAY, LYON, OTHER, ROWS, at, rows, write

from ridemart import jobs
from ridemart.schemas import RAW_SCHEMAS
from ridemart.sources.parts import PartedTables, Update
from ridemart.streaming.current import CurrentTrips
from ridemart.streaming.incremental import IncrementalGold

TRIPS = RAW_SCHEMAS["bike_rentals"]


def add(spark, place, *trips):
    spark.createDataFrame(trips, TRIPS).coalesce(1).write.mode("append").parquet(f"{place}/bike_rentals.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("service")))


@pytest.mark.parametrize("stop", ["first write", "last write", "commit"])
def test_a_stopped_batch_leaves_no_trace_and_is_repeated(spark, folder, scratch_dir, monkeypatch, stop):
    raw = jobs._raw(spark, folder, "bike_rentals")
    job = IncrementalGold(spark, f"{scratch_dir}/gold", jobs._dimensions(spark, folder, jobs._config()), jobs._config())
    job.refresh(raw.where("loaded_at < '2024-03-05 12:00:00'"))
    write_part, commit = Update.write, Update.commit

    def write_and_stop(update, name, frame):
        stored = write_part(update, name, frame)
        if name == {"first write": "contributions", "last write": "history"}.get(stop):
            raise InterruptedError
        return stored

    def stop_before_commit(update, **notes):
        raise InterruptedError

    monkeypatch.setattr(Update, "write", write_and_stop)
    if stop == "commit":
        monkeypatch.setattr(Update, "commit", stop_before_commit)
    with pytest.raises(InterruptedError):
        job.refresh(raw)
    assert rows(job.gold()) == [LYON] and job.last_committed() == DAY
    monkeypatch.setattr(Update, "write", write_part)
    monkeypatch.setattr(Update, "commit", commit)
    assert rows(job.refresh(raw)) == sorted([LYON, OTHER], key=repr)
    assert rows(job.gold_after(DAY)) == sorted([LYON, OTHER], key=repr)


def test_of_two_updates_at_once_the_second_fails(spark, scratch_dir):
    tables = PartedTables(spark, f"{scratch_dir}/t", "day")
    first, second = tables.update(), tables.update()
    days = spark.range(3).select("id", (F.col("id") % 2).alias("day"))
    first.write("rows", days)
    second.write("rows", days.where("day = 1"))
    assert tables.read("rows", days.schema).count() == 0
    first.commit(seen=1)
    with pytest.raises(RuntimeError, match="committed meanwhile"):
        second.commit()
    assert rows(tables.read("rows", days.schema)) == [(0, 0), (1, 1), (2, 0)]
    third = tables.update()
    third.write("rows", days.where("day = 1").withColumn("id", F.col("id") + 10))
    third.commit()
    assert rows(tables.read("rows", days.schema)) == [(0, 0), (11, 1), (2, 0)]
    assert rows(tables.read("rows", days.schema, [1, 7])) == [(11, 1)] and tables.state()["notes"] == {"seen": 1}


def test_streams_and_refreshes_start_with_nothing(spark, scratch_dir):
    place = write(spark, f"{scratch_dir}/raw", bike_rentals=[])
    assert jobs.gold_incremental_refresh(spark, place).count() == 0
    assert jobs.streaming_gold_daily_activity(spark, place).count() == 0
    assert jobs.current_trips(spark, place).count() == 0
    add(spark, place, ROWS["bike_rentals"][5])  # too short, so this batch yields no gold row
    assert jobs.streaming_gold_daily_activity(spark, place).count() == 0
    add(spark, place, *ROWS["bike_rentals"][:2])
    assert len(rows(jobs.streaming_gold_daily_activity(spark, place))) == len(rows(jobs.gold_incremental_refresh(spark, place))) == 2


VERSIONS = [
    (1, 10, 1, 100, None, "2024-03-05 08:00:00", None, at(8)), (1, 10, 1, 100, 101, "2024-03-05 08:00:00", "05/03/2024 08:10:00", at(9)),
    (2, 10, 1, 100, 101, "2024-03-05", "2024-03-05 01:00", at(9)), (2, 11, None, 100, 101, "2024-03-05", "2024-03-05 01:00", at(9)),
    (3, 10, 1, 100, 101, "2024-03-05 09:00:00", "2024-03-05 08:00:00", at(9)), (None, 1, 1, 1, 1, "n/a", "n/a", at(9)),
    (905, 10, 1, 100, 101, None, "unknown", at(9)), (905, 10, 1, 100, 101, None, "unknown", at(9)),
]
CURRENT = [
    (1, 10, 1, 100, 101, "2024-03-05 08:00:00", "2024-03-05 08:10:00", "2024-03-05 09:00:00"),
    (2, 11, None, 100, 101, "2024-03-05 00:00:00", "2024-03-05 01:00:00", "2024-03-05 09:00:00"),
    (3, 10, 1, 100, 101, "2024-03-05 09:00:00", "2024-03-05 08:00:00", "2024-03-05 09:00:00"),
    (905, 10, 1, 100, 101, None, None, "2024-03-05 09:00:00"),
]


def as_text(trips):
    return rows(trips.withColumns({c: F.col(c).cast("string") for c in ("start_ts", "end_ts", "loaded_at")}))


@pytest.mark.parametrize("seed", range(3))
def test_current_trips_follow_from_any_order_and_split(spark, scratch_dir, seed):
    shuffled = random.Random(seed).sample(VERSIONS, len(VERSIONS))
    trips = CurrentTrips(spark, f"{scratch_dir}/trips", jobs._config(), ids_per_part=100)
    for batch in (shuffled[:3], shuffled[3:], shuffled[:3]):
        trips.apply(spark.createDataFrame(batch, TRIPS))
    assert as_text(trips.read()) == sorted(CURRENT, key=repr)


def test_only_touched_ranges_are_rewritten(spark, scratch_dir):
    trips = CurrentTrips(spark, f"{scratch_dir}/trips", jobs._config(), ids_per_part=100)
    trips.apply(spark.createDataFrame(VERSIONS, TRIPS))
    before = trips.tables.state()["tables"]["trips"]
    other_size = CurrentTrips(spark, f"{scratch_dir}/trips", jobs._config(), ids_per_part=7)  # the first size stays
    other_size.apply(spark.createDataFrame([(906, 10, 1, 100, 101, None, None, at(10))], TRIPS))
    after = trips.tables.state()["tables"]["trips"]
    assert {part for part in after if after[part] != before.get(part)} == {"id_range=9"} and len(after) == 2


def test_current_trips_take_each_file_once(spark, scratch_dir):
    place = write(spark, f"{scratch_dir}/raw", bike_rentals=VERSIONS[:1])
    assert as_text(jobs.current_trips(spark, place))[0][6] is None
    add(spark, place, *VERSIONS[1:])
    assert as_text(jobs.current_trips(spark, place)) == as_text(jobs.current_trips(spark, place)) == sorted(CURRENT, key=repr)


def test_reads_of_stored_gold_follow_new_trips(spark, scratch_dir):
    place = write(spark, f"{scratch_dir}/raw")
    stored = jobs.governed_read(spark, place)
    assert rows(stored) == [LYON]
    assert jobs.gold_date_city_slice(spark, place).inputFiles() == jobs.row_policy_filter(spark, place).inputFiles() == stored.inputFiles()
    add(spark, place, (30, 10, 1, 100, 101, "2024-03-05 10:00:00", "2024-03-05 10:10:00", at(11)))
    more = [(*LYON[:5], LYON[5] + 2, *LYON[6:])]  # the rider is listed twice
    assert rows(jobs.governed_read(spark, place)) == rows(jobs.gold_date_city_slice(spark, place)) == rows(jobs.row_policy_filter(spark, place)) == more


def test_stored_gold_follows_the_time_zone(spark, folder):
    assert rows(jobs.gold_date_city_slice(spark, folder)) == [LYON]
    jobs.gold_daily_activity(spark, folder)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert jobs._source(spark, folder, jobs._config()) != jobs.TableStore(spark).built_from("analytics", "gold_daily_activity")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_every_raw_trip_is_counted_or_rejected(spark, folder):
    reasons = [(row.rental_id, row.reason) for row in jobs.rejected_trips(spark, folder).collect()]
    expected = [
        (None, "missing_id"), (3, "subscriptions"), (4, "bikes"), (5, "user_accounts"), (6, "too_short"), (8, "bike_stations"), (9, "missing_time"),
    ]
    assert sorted(reasons, key=repr) == sorted(expected, key=repr)
    # Made-up times: one malformed, one end before its start, and a trip whose station has no city.
    odd = [
        (1, 10, 1, 100, 101, "31/02/2024 10:00:00", None, at(9)), (2, 10, 1, 100, 101, "2024-03-05 10:00", "2024-03-05 09:00", at(9)),
        (3, 10, 1, 103, 101, "2024-03-05 08:00:00", "2024-03-05 08:10:00", at(9)),
    ]
    place = write(spark, f"{folder}/odd", bike_rentals=odd, bike_stations=[(103, "Far", "", None, None, 77)])
    assert rows(jobs.rejected_trips(spark, place).select("rental_id", "reason")) == [(1, "malformed_time"), (2, "reversed"), (3, "cities")]


def test_time_in_use_counts_once_and_ends_at_midnight(spark, scratch_dir):
    trips = [
        (1, 10, 1, 100, 101, "2024-03-05 08:00", "2024-03-05 09:00", at(9)), (2, 10, 1, 100, 101, "2024-03-05 08:30", "2024-03-05 09:15", at(9)),
        (2, 10, 1, 100, 101, "2024-03-05 08:30", "2024-03-05 09:15", at(9)), (3, 10, 1, 100, 101, "2024-03-05 23:50", "2024-03-07 00:05", at(9)),
        (4, 99, 1, 100, 101, "2024-03-05 08:00", "2024-03-05 09:00", at(9)), (5, None, 1, 100, 101, "2024-03-05 08:00", "2024-03-05 09:00", at(9)),
    ]
    bikes = [(10, "cargo", "m", None, "active"), (10, "cargo", "n", None, "active"), (10, "cargo", "m", None, None), (11, "cargo", "m", None, "retired")]
    used = jobs.bike_utilization(spark, write(spark, f"{scratch_dir}/raw", bike_rentals=trips, bikes=bikes))
    days = [(DAY, 85.0), (DAY + dt.timedelta(days=1), 1440.0), (DAY + dt.timedelta(days=2), 5.0)]
    assert rows(used) == sorted([(11, "retired", None, 0.0), *((10, status, *day) for status in ("active", None) for day in days)], key=repr)


def test_the_forecast_is_close_and_ignores_later_trips(spark, small_dir):
    cutoff, days = dt.date(2024, 6, 1), 28
    rentals = jobs.silver.silver_bike_rentals(jobs._raw(spark, small_dir, "bike_rentals"), jobs._config())
    forecast = {(r[0], r[1]): r[2] for r in jobs.station_demand_forecast(spark, small_dir, cutoff, days).collect()}
    earlier = jobs.demand.station_demand_forecast(rentals.where(F.col("start_ts") < F.lit(cutoff)), cutoff, days)
    assert forecast == {(r[0], r[1]): r[2] for r in earlier.collect()}
    starts = [(r[0], r[1]) for r in rentals.select("start_station_id", F.to_date("start_ts")).collect() if r[0] is not None]
    yearly = {station: 0 for station, day in starts if 0 < (cutoff - day).days <= 365}
    for station, day in starts:
        if 0 < (cutoff - day).days <= 365:
            yearly[station] += 1
    assert set(forecast) == {(station, cutoff + dt.timedelta(days=i)) for station in yearly for i in range(days)}
    actual = {key: 0 for key in forecast}
    for key in starts:
        if key in actual:
            actual[key] += 1
    missed = sum((actual[key] - forecast[key]) ** 2 for key in actual)
    assert missed <= 1.05 * sum((actual[key] - yearly[key[0]] / 365) ** 2 for key in actual)
    assert min(forecast.values()) >= 0
