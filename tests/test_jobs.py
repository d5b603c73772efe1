"""Jobs over a small made-up service, with the rows that each must return written out by hand."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from compare import spark_rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridemart import jobs
from ridemart.functions.conversions import lower_key
from ridemart.plans import gold as gold_plans
from ridemart.plans import refresh, silver
from ridemart.plans.views import view_name
from ridemart.schemas import RAW_SCHEMAS
from ridemart.sources.tables import TableStore
from ridemart.streaming.incremental import IncrementalGold
from ridemart.streaming.ledger import ActivityLedger

DAY = dt.date(2024, 3, 5)
GOLD = ("analytics", "gold_daily_activity")
LYON = (DAY, "Lyon", "Hub", "electric", "Basic", 2, 10.0, 1)
OTHER = (DAY, "LYON", "Quai", "cargo", "Island", 1, 30.0, 1)


def at(hour, day=5):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.UTC)


ROWS = {
    "user_accounts": [
        (1, "a@example.org", "1990-01-01", "2024-01-01", "plan_a"), (1, "a@example.org", "1990-01-01", "2024-01-01", "plan_a"),
        (2, "", "1991-02-03 00:00:00", "2024-02-01 10:00:00", "plan_b"), (3, "c@example.org", None, "2025-06-01", "plan_a"),
        (4, None, None, "2024-01-01", "plan_a"), (5, "e@example.org", None, None, "plan_a"), (6, "f@example.org", None, "2025-01-01 23:00:00", "PLAN_A"),
    ],
    "subscriptions": [
        ("Plan_A", "Basic", "9,99 €", "EUR", "France", "2023-01-01", None), ("PLAN_B", "Island", "7.125", "GBP", "United Kingdom", "2023-01-01", None),
        ("plan_c", "Unused", "0.00", None, "Belgique", None, None),
    ],
    "bikes": [(10, "electric", "m", "2023-01-01", "active"), (11, "cargo", "m", None, "active"), (None, "cargo", "m", None, None)],
    "bike_stations": [
        (100, "Hub", "45,7578", "4.8351°E", "20", 1), (101, "Hub", "-45.7", "n/a", None, 1), (102, "Quai", "", None, "7", 2),
    ],
    "cities": [(1, "Lyon", "South", "France"), (2, "LYON", "South", "France"), (None, "None", None, None)],
    "bike_rentals": [
        (1, 10, 1, 100, 101, "2024-03-05 08:00:00", "2024-03-05 08:10:00", at(9)),
        (2, 11, 2, 102, 100, "05/03/2024 09:00:00", "5/3/2024 9:30:00", at(23)),
        (3, 10, 6, 100, 101, "2024-03-05 08:00:00", "2024-03-05 08:02:00", at(9)),
        (4, 99, 2, 100, 101, "2024-03-06", "2024-03-06 01:00:00", at(9, 6)),
        (5, 10, 9, 100, 101, "2024-03-06 08:00:00", "2024-03-06 08:10:00", at(9, 6)),
        (6, 10, 1, 100, 101, "2024-03-05 08:00:00", "2024-03-05 08:01:59", at(9)),
        (8, 10, 2, 999, 101, "2024-03-05 08:00:00", "2024-03-05 08:10:00", at(9)),
        (None, 10, 1, 100, 101, "31/02/2024 25:61:00", "n/a", at(9)), (9, 10, 1, 100, 101, "2024-03-05 08:00:00", None, at(9)),
    ],
    "grant_log": [
        (n, action, role, "analytics", table, privilege) for n, (action, role, table, privilege) in enumerate([
            *(("GRANT", role, None, "USAGE") for role in ("manager_lyon", "marketing_user", "no_policy", "a-b", "a_b", "left")),
            *(("GRANT", role, "gold_daily_activity", "SELECT") for role in ("manager_lyon", "marketing_user", "no_policy", "a-b", "a_b", "left")),
            ("GRANT", "marketing_user", "silver_cities", "SELECT"), ("GRANT", "marketing_user", "gold_daily_activity", "DELETE"),
            ("REVOKE", "left", "gold_daily_activity", "SELECT"),
        ])
    ],
    "row_policies": [
        (n, "CREATE", f"p{n}", *GOLD, "SELECT", role, column, value)
        for n, (role, column, value) in enumerate([("manager_lyon", "city_name", "Lyon"), ("marketing_user", None, None), ("a-b", "bike_type", "cargo")])
    ],
    "catalog_tables": [(*GOLD, True), ("analytics", "silver_cities", False)],
    "access_requests": [
        (n, at(9), role, "analytics", table, privilege)
        for n, (role, table, privilege) in enumerate([("manager_lyon", None, "USAGE"), ("other", None, "CREATE"), *((role, GOLD[1], "SELECT") for role in ("manager_lyon", "left", None))])
    ],
}


def write(spark, place, **changed):
    for name, rows in (ROWS | changed).items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).repartition(2).write.parquet(f"{place}/{name}.parquet")
    return place


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("service")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


TRIPS = [1, 2, 3, 4, 5, 8]
EXPECTED = {
    "join_rentals_users": [(1, 1, "plan_a"), (1, 1, "plan_a"), (2, 2, "plan_b"), (3, 6, "PLAN_A"), (4, 2, "plan_b"), (8, 2, "plan_b")],
    "join_rentals_bikes": [(1, 10, "electric"), (2, 11, "cargo"), (3, 10, "electric"), (5, 10, "electric"), (8, 10, "electric")],
    "join_rentals_stations": [(1, 100, "Hub", 1), (2, 102, "Quai", 2), (3, 100, "Hub", 1), (4, 100, "Hub", 1), (5, 100, "Hub", 1)],
    "out_of_scope_by_plan": [("plan_b", "Island", "United Kingdom", 1), ("plan_c", "Unused", "Belgique", 0)],
    "plan_key_case_mismatches": [(6, "PLAN_A")],
    "layer_row_counts": [("user_accounts", 7, 4), ("subscriptions", 3, 3), ("bikes", 3, 2), ("bike_stations", 3, 3), ("cities", 3, 2), ("bike_rentals", 9, 6)],
    "join_loss_report": [(0, "bike_rentals", 6), (1, "user_accounts", 6), (2, "subscriptions", 5), (3, "bikes", 4), (4, "bike_stations", 3), (5, "cities", 3)],
    "duplicate_dimension_keys": [("user_accounts", "1", 2, True)],
    "station_name_collisions": [("Lyon", "Hub", 2)],
    "gold_consistency_check": [("rentals_sum", 0), ("users_range", 0), ("min_duration", 0), ("lyon_subset", 0)],
    "hourly_station_demand": [(100, 0, 1), (100, 8, 3), (102, 9, 1), (999, 8, 1)],
    "station_pair_trips": [(100, 101, 4, 10.0, 4), (102, 100, 1, 30.0, 1), (999, 101, 1, 10.0, 1)],
    "rider_activity_cohorts": [(dt.date(2024, 1, 1), dt.date(2024, 3, 1), 1, 1, 1.0), (dt.date(2024, 2, 1), dt.date(2024, 3, 1), 1, 1, 1.0)],
    "silver_user_accounts": [
        *[(1, dt.date(1990, 1, 1), dt.date(2024, 1, 1), "plan_a")] * 2, (2, dt.date(1991, 2, 3), dt.date(2024, 2, 1), "plan_b"), (6, None, dt.date(2025, 1, 1), "PLAN_A"),
    ],
    "silver_bikes": [(10, "electric", "m", dt.date(2023, 1, 1), "active"), (11, "cargo", "m", None, "active")],
    "project_columns": [(row[0], *row[2:]) for row in ROWS["user_accounts"]],
    "filter_required_fields": [row for row in ROWS["user_accounts"] if row[0] != 4],
    "join_users_subscriptions": [*[(1, "plan_a", "Basic")] * 2, (2, "plan_b", "Island")],
    "join_stations_cities": [(100, 1, "Lyon"), (101, 1, "Lyon"), (102, 2, "LYON")],
    "out_of_scope_users": [(2, dt.date(1991, 2, 3), dt.date(2024, 2, 1), "plan_b")],
    "out_of_scope_share": [(1, 4, 25.0)],
    "audit_schema_privileges": [(0, "manager_lyon", "analytics", "USAGE", True), (1, "other", "analytics", "CREATE", False)],
    "audit_table_privileges": [(2, "manager_lyon", *GOLD, "SELECT", True), (3, "left", *GOLD, "SELECT", False), (4, None, *GOLD, "SELECT", False)],
    "access_request_decisions": [(0, True), (1, False), (2, True), (3, False), (4, False)],
    "agg_total_rentals": [LYON[:6], OTHER[:6]],
    "agg_average_duration": [(*LYON[:5], 10.0), (*OTHER[:5], 30.0)],
    "agg_unique_users": [(*LYON[:5], 1), (*OTHER[:5], 1)],
    "daily_rentals": [(DAY, 4), (DAY + dt.timedelta(days=1), 2)],
    "city_daily_activity": [(DAY, "Lyon", 2, 10.0, 1), (DAY, "LYON", 1, 30.0, 1)],
    "gold_plan_key_normalized": [(*LYON[:5], 3, 1320 / 180, 2), OTHER],
    "station_flow_balance": [
        (DAY, 100, 2, 1, -1), (DAY, 101, 0, 3, 3), (DAY, 102, 1, 0, -1), (DAY, 999, 1, 0, -1),
        (DAY + dt.timedelta(days=1), 100, 2, 0, -2), (DAY + dt.timedelta(days=1), 101, 0, 2, 2),
    ],
    "riders_at_any_grain": [
        ("month_region", dt.date(2024, 3, 1), "South", 3, 2), ("month", dt.date(2024, 3, 1), None, 3, 2), ("region", None, "South", 3, 2), ("all", None, None, 3, 2),
    ],
    "full_refresh": [LYON, OTHER],
    "gold_daily_activity": [LYON, OTHER],
    "gold_date_city_slice": [LYON],
    "governed_read": [LYON],
    "row_policy_filter": [LYON],
    "publish_role_views": [("manager_lyon", *LYON), ("marketing_user", *LYON), ("marketing_user", *OTHER), ("a-b", *OTHER)],
    "role_view_row_counts": [("manager_lyon", True, 1), ("marketing_user", True, 2), ("no_policy", True, 0), ("a-b", True, 1), ("a_b", True, 0), ("left", False, None)],
    "approx_unique_users": [(*LYON[:5], 2, 1), (*OTHER[:5], 1, 1)],
    "silver_bike_stations_signed": [(100, "Hub", 45.7578, 4.8351, 20, 1), (101, "Hub", -45.7, None, None, 1), (102, "Quai", None, None, 7, 2)],
    "silver_bike_stations": [(100, "Hub", 45.7578, 4.8351, 20, 1), (101, "Hub", 45.7, None, None, 1), (102, "Quai", None, None, 7, 2)],
    "silver_subscriptions": [
        ("plan_a", "Basic", 9.99, "EUR", "France", dt.date(2023, 1, 1), None), ("plan_b", "Island", 7.13, "GBP", "United Kingdom", dt.date(2023, 1, 1), None),
        ("plan_c", "Unused", 0.0, "FREE", "Belgique", None, None),
    ],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rows(spark, folder, name):
    got = [tuple(float(v) if type(v).__name__ == "Decimal" else v for v in row) for row in rows(getattr(jobs, name)(spark, folder))]
    assert sorted(got, key=repr) == sorted(EXPECTED[name], key=repr)


def test_reads_by_date_time_and_rider(spark, folder):
    def ids(df):
        return sorted(r[0] for r in df.collect())

    assert ids(jobs.filter_future_dates(spark, folder, on_error="null")) == [1, 1, 2, 4, 6]
    assert ids(jobs.rentals_key_lookup(spark, folder)) == [1, 2, 4, 8]
    assert ids(jobs.rentals_in_time_range(spark, folder, dt.datetime(2024, 3, 5, 8), dt.datetime(2024, 3, 6))) == [1, 2, 3, 8]
    assert ids(jobs.layout_key_lookup(spark, folder)) == ids(jobs.silver_bike_rentals(spark, folder)) == TRIPS
    assert jobs.scan_raw_table(spark, folder).count() == len(ROWS["bike_rentals"])
    minutes = {r.rental_id: r.duration_minutes for r in jobs.silver_bike_rentals(spark, folder).collect()}
    assert minutes == {1: 10.0, 2: 30.0, 3: 2.0, 4: 60.0, 5: 10.0, 8: 10.0}


def test_a_moved_bike_is_found_once(spark, folder):
    (moved,) = jobs.bike_relocations(spark, folder).withColumns({c: F.col(c).cast("string") for c in ("left_at", "found_at")}).collect()
    assert tuple(moved) == (10, 101, 100, "2024-03-05 08:10:00", "2024-03-06 08:00:00")


def test_governed_reads_return_the_named_table(spark, folder):
    assert len(rows(jobs.governed_read(spark, folder, "marketing_user"))) == 2
    assert rows(jobs.governed_read(spark, folder, "no_policy")) == []
    assert rows(jobs.governed_read(spark, folder, "marketing_user", "analytics.silver_cities")) == [(1, "Lyon", "South", "France"), (2, "LYON", "South", "France")]
    for role, table in (("left", ".".join(GOLD)), ("manager_lyon", "analytics.silver_cities")):
        with pytest.raises(PermissionError):
            jobs.governed_read(spark, folder, role, table)


def test_privileges_are_listed_in_order(spark, folder):
    listed = [tuple(r) for r in jobs.list_table_privileges(spark, folder).collect()]
    assert listed == [("marketing_user", *GOLD, "DELETE"), ("marketing_user", *GOLD, "SELECT"), ("marketing_user", "analytics", "silver_cities", "SELECT")]


def test_a_role_without_access_loses_its_view(spark, folder, scratch_dir):
    jobs.publish_role_views(spark, folder)
    view = f"analytics.{view_name(GOLD[1], 'a-b')}"
    assert spark.table(view).count() == 1 and spark.table(f"analytics.{view_name(GOLD[1], 'a_b')}").count() == 0
    revoked = [*ROWS["grant_log"], (99, "REVOKE", "a-b", *GOLD, "SELECT")]
    jobs.publish_role_views(spark, write(spark, f"{scratch_dir}/revoked", grant_log=revoked))
    assert not spark.catalog.tableExists(view)


def test_a_malformed_start_fails_a_strict_build_without_an_end(spark, scratch_dir):
    # A deliberately malformed time.
    open_trip = [(1, 10, 1, 100, 101, "31/02/2024 10:00:00", None, at(9))]
    place = write(spark, f"{scratch_dir}/raw", bike_rentals=open_trip)
    report = {r.column_name: (r.checked, r.malformed) for r in jobs.validate_raw_values(spark, place).collect() if r.table_name == "bike_rentals"}
    assert report == {"start_t": (1, 1), "end_t": (0, 0)}
    with pytest.raises(PySparkException, match="malformed value in start_t"):
        jobs.silver_bike_rentals(spark, place)
    assert jobs.silver_bike_rentals(spark, place, on_error="null").count() == 0


def test_keys_are_lowered_letter_by_letter(spark):
    keys = spark.createDataFrame([("ΑΣ",), ("İX",), (" SUB_É",)], "k string")
    assert [r[0] for r in keys.select(lower_key(F.col("k"))).collect()] == ["ασ", "ix", " sub_é"]


def test_an_earlier_version_stays_readable(spark, folder):
    first = jobs.silver_cities(spark, folder)
    jobs.silver_cities(spark, folder)
    jobs.full_refresh(spark, folder)
    assert first.count() == 2 and spark.table("analytics.silver_cities").count() == 2


def test_lookups_read_few_files(spark, scratch_dir):
    trips = spark.range(4000).selectExpr(
        "id rental_id", "id % 50 bike_id", "id % 70 user_id", "if(id % 2 = 0, 7, id % 40) start_station_id", "1L end_station_id",
        "timestamp_seconds(1700000000 + hash(id) % 100000) start_ts", "current_timestamp() end_ts", "5D duration_minutes",
    )
    store = TableStore(spark, scratch_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    by_time = store.refresh(trips, "layouts", "by_time", refresh.silver_layouts(jobs._config())["bike_rentals"])
    by_station = store.refresh(trips, "layouts", "by_station", refresh.TRIPS_BY_STATION)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    by_keys = store.refresh(trips, "layouts", "by_keys", refresh.TRIPS_BY_KEYS)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.adaptive.enabled")

    def files(df):
        return df.select(F.input_file_name()).distinct().count()

    assert files(by_time) >= 6 and files(by_station) >= 6
    assert files(by_time.where("start_ts between timestamp_seconds(1700000000) and timestamp_seconds(1700009999)")) <= 2
    assert files(by_station.where("start_station_id = 33")) <= 2
    assert 2 <= files(by_station.where("start_station_id = 7")) < files(by_station)

    def may_match(key, value):
        """Files whose range of the key holds the value; Spark opens the others for their statistics only."""
        ranges = by_keys.groupBy(F.input_file_name()).agg(F.min(key).alias("low"), F.max(key).alias("high"))
        return ranges.where((F.col("low") <= value) & (F.col("high") >= value)).count()

    looked_up = [may_match(key, value) for key, value in (("rental_id", 3500), ("user_id", 5), ("bike_id", 45), ("start_station_id", 33))]
    assert by_keys.count() == 4000 and max(looked_up) <= 0.6 * files(by_keys), looked_up


def test_approximate_riders_do_not_depend_on_the_order(spark):
    trips = spark.range(20000).select(*(F.lit("x").alias(k) for k in gold_plans.GOLD_KEYS), F.col("id").alias("user_id"))
    found = {gold_plans.approx_activity(trips.repartition(1, order).sortWithinPartitions(order)).first().unique_users_approx for order in (F.col("user_id"), F.hash("user_id"), F.xxhash64("user_id"))}
    assert len(found) == 1


def test_incremental_gold_reads_a_date_that_was_still_loading(spark, folder, scratch_dir, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")  # another zone than the session's
    time.tzset()
    try:
        cfg, raw = jobs._config(), jobs._raw(spark, folder, "bike_rentals")
        dimensions = jobs._dimensions(spark, folder, cfg)
        job = IncrementalGold(spark, f"{scratch_dir}/gold", dimensions, cfg)
        assert rows(job.refresh(raw.where("loaded_at < '2024-03-05 12:00:00'"))) == [LYON]
        assert rows(job.refresh(raw)) == sorted([LYON, OTHER], key=repr)
        in_range = jobs.rentals_in_time_range(spark, folder, dt.datetime(2024, 3, 6), dt.datetime(2024, 3, 7))
        assert sorted(r.rental_id for r in in_range.collect()) == [4, 5]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_streams_read_part_files_and_resume(spark, scratch_dir):
    place = write(spark, f"{scratch_dir}/raw")
    assert sorted(r.rental_id for r in jobs.streaming_silver_rentals(spark, place).collect()) == TRIPS
    assert rows(jobs.streaming_gold_daily_activity(spark, place)) == sorted([LYON, OTHER], key=repr)
    more = [(20, 11, 2, 102, 100, "2024-03-05 10:00:00", "2024-03-05 10:30:00", at(10, 7))]
    spark.createDataFrame(more, RAW_SCHEMAS["bike_rentals"]).write.mode("append").parquet(f"{place}/bike_rentals.parquet")
    assert sorted(r.rental_id for r in jobs.streaming_silver_rentals(spark, place).collect()) == [*TRIPS, 20]
    assert rows(jobs.streaming_gold_daily_activity(spark, place)) == sorted([LYON, (*OTHER[:5], 2, 30.0, 1)], key=repr)
    # Other settings have a state of their own: before this date only one rider was registered.
    assert rows(jobs.streaming_gold_daily_activity(spark, place, dt.date(2024, 1, 15))) == [LYON]


def test_large_days_are_written_by_several_tasks(spark, folder, scratch_dir):
    joined = spark.range(200_000).selectExpr(
        "date'2024-03-05' activity_date", "concat('city', id % 1000) city_name", "concat('station', id) station_name", "'cargo' bike_type", "'Basic' sub_name",
        "id user_id", "5D duration_minutes", "300L seconds",
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        ledger = ActivityLedger(spark, f"{scratch_dir}/ledger")
        ledger.apply(joined, F.lit(1).cast("bigint"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert ledger.gold().select(F.input_file_name()).distinct().count() > 1
    assert ledger.gold().count() == 200_000


def test_streamed_and_batch_silver_agree(spark, folder):
    batch = silver.silver_bike_rentals(jobs._raw(spark, folder, "bike_rentals"), jobs._config())
    assert spark_rows(jobs.streaming_silver_rentals(spark, folder)) == spark_rows(batch)
