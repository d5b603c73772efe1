"""Ready-to-run jobs over a folder of raw Parquet tables.

Each job takes a session and a folder holding ``<table>.parquet`` for the raw
bike-share tables and the access-control records (``grant_log``,
``row_policies``, ``catalog_tables``, ``access_requests``), and returns a
DataFrame. Jobs that store tables write them under the session's warehouse
folder (``spark.sql.warehouse.dir``), replacing earlier versions.

The keyword defaults are the parameters of the example run documented in the
README: the snapshot's reference date ``AS_OF`` (the day after the last trip
start of the bundled snapshot), France as the served country, and so on.
Pass other values for other runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.config import RunConfig
from ridemart.operators import cleaning, governance, joins
from ridemart.plans import gold as gold_plans
from ridemart.plans import demand, fleet, quality, reads, refresh, silver, stations, views
from ridemart.schemas import GOLD_TABLE, RAW_TABLES, SILVER_COLUMNS, silver_table_name
from ridemart.sources.tables import TableStore, files_version, read_raw_files
from ridemart.streaming import rentals as streams
from ridemart.streaming.current import CurrentTrips, start_current_stream
from ridemart.streaming.incremental import IncrementalGold
from ridemart.streaming.ledger import ActivityLedger

# Reference date of the example snapshot: "today" for its date filters.
AS_OF = dt.date(2025, 1, 1)
SERVED_SCOPES = ("France",)
ANALYTICS = "analytics"
GOLD_SCHEMA_TABLE = (ANALYTICS, GOLD_TABLE)


def _config(as_of: dt.date = AS_OF, on_error: str = "raise", **kw) -> RunConfig:
    return RunConfig(as_of=as_of, on_error=on_error, analytics_namespace=ANALYTICS, **kw)


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw_files(spark, folder, name)


def _settings(folder: str, cfg: RunConfig) -> str:
    """The raw folder and the settings that change a table's rows."""
    return f"{folder.rstrip('/')} as of {cfg.as_of}, on error {cfg.on_error}"


def _source(spark: SparkSession, folder: str, cfg: RunConfig) -> str:
    """What a stored table was made from: the settings, the session's time zone, and the raw files as they are now.

    Read it before the tables: a file that arrives in between then makes the next read build them again.
    """
    files = files_version(spark, f"{folder.rstrip('/')}/{{{','.join(RAW_TABLES)}}}.parquet")
    return f"{_settings(folder, cfg)}, in {spark.conf.get('spark.sql.session.timeZone')}, from {files}"


def _stored(spark: SparkSession, folder: str, name: str, as_of: dt.date, on_error: str = "raise") -> DataFrame:
    """A stored silver or gold table; it is built first unless it was last stored from the raw files as they are now."""
    store = TableStore(spark)
    if store.built_from(ANALYTICS, name) == _source(spark, folder, _config(as_of, on_error)):
        return store.read(ANALYTICS, name)
    if name == GOLD_TABLE:
        return gold_daily_activity(spark, folder, as_of, on_error)
    return _store_silver(spark, folder, name.removeprefix("silver_"), as_of, on_error)


def _silver(spark: SparkSession, folder: str, cfg: RunConfig) -> dict[str, DataFrame]:
    return silver.build_silver({n: _raw(spark, folder, n) for n in RAW_TABLES}, cfg)


def _access(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _raw(spark, folder, "grant_log"), _raw(spark, folder, "catalog_tables"), _raw(spark, folder, "row_policies")


# -- sources and sinks ---------------------------------------------------------------


def scan_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip table read with its declared schema."""
    return _raw(spark, folder, "bike_rentals")


def table_full_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """Store silver cities twice over; the stored table holds one copy."""
    store = TableStore(spark)
    rows = silver.silver_cities(_raw(spark, folder, "cities"), _config(as_of, on_error))
    store.refresh(rows, ANALYTICS, "silver_cities")
    return store.refresh(rows, ANALYTICS, "silver_cities", built_from=_source(spark, folder, _config(as_of, on_error)))


def layout_key_lookup(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """Store silver trips by rental ID, and once more clustered on all lookup keys."""
    cfg, store = _config(as_of, on_error), TableStore(spark)
    built_from = _source(spark, folder, cfg)
    rows = silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), cfg)
    by_id = store.refresh(rows, ANALYTICS, "silver_bike_rentals_by_id", refresh.TRIPS_BY_ID, built_from=built_from)
    store.refresh(by_id, ANALYTICS, "silver_bike_rentals_by_keys", refresh.TRIPS_BY_KEYS, built_from=built_from)
    return by_id


def layout_time_range(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """Store gold sorted by date then city."""
    cfg = _config(as_of, on_error)
    gold = gold_plans.gold_daily_activity(_silver(spark, folder, cfg))
    return TableStore(spark).refresh(gold, ANALYTICS, GOLD_TABLE, refresh.gold_layout(cfg), built_from=_source(spark, folder, cfg))


def full_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """The whole job: six stored silver tables, then stored gold built from them."""
    raw = {n: _raw(spark, folder, n) for n in RAW_TABLES}
    cfg = _config(as_of, on_error)
    return refresh.refresh_all(spark, raw, cfg, built_from=_source(spark, folder, cfg))


# -- projections and filters -----------------------------------------------------------


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Published user columns in order; email dropped."""
    return cleaning.project(_raw(spark, folder, "user_accounts"), SILVER_COLUMNS["user_accounts"])


def filter_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """User rows with an ID and an email."""
    return cleaning.require_not_null(_raw(spark, folder, "user_accounts"), ["user_id", "email"])


def filter_future_dates(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """User rows registered on or before ``as_of``."""
    return cleaning.drop_future(_raw(spark, folder, "user_accounts"), "registration_date", as_of, on_error)


def filter_valid_trips(
    spark: SparkSession, folder: str, min_minutes: float = 2.0, on_error: str = "raise"
) -> DataFrame:
    """Trips with an ID lasting at least ``min_minutes`` that do not end before they start."""
    parsed = silver.parsed_rentals(_raw(spark, folder, "bike_rentals"), _config(on_error=on_error))
    return cleaning.keep_valid_trips(parsed, min_minutes).select("rental_id", "start_ts", "end_ts", "duration_minutes")


# -- column cleaning ------------------------------------------------------------------


def cast_dates(spark: SparkSession, folder: str, on_error: str = "raise") -> DataFrame:
    """Bike commissioning dates typed as dates, every raw row."""
    bikes = _raw(spark, folder, "bikes")
    return cleaning.cast_dates(bikes, ["commissioning_date"], on_error).select("bike_id", "commissioning_date")


def cast_capacity(spark: SparkSession, folder: str, on_error: str = "raise") -> DataFrame:
    """Station capacities typed as integers, every raw row."""
    st = _raw(spark, folder, "bike_stations")
    return cleaning.cast_integers(st, ["capacity"], on_error).select("station_id", "capacity")


def normalize_key_case(spark: SparkSession, folder: str) -> DataFrame:
    """Plan IDs lower-cased, untrimmed."""
    plans = _raw(spark, folder, "subscriptions")
    return cleaning.lowercase_keys(plans, ["subscription_id"]).select("subscription_id", "sub_name")


def clean_birthdate(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """Birthdates with implausible values NULLed, every raw user row."""
    users = _raw(spark, folder, "user_accounts")
    return cleaning.clean_birthdate(users, "birthdate", "registration_date", as_of, on_error).select(
        "user_id", "birthdate"
    )


def clean_price(spark: SparkSession, folder: str, on_error: str = "raise") -> DataFrame:
    """Plan prices as money, for plans with an ID."""
    plans = cleaning.require_not_null(_raw(spark, folder, "subscriptions"), ["subscription_id"])
    guard = F.col("subscription_id").isNotNull()
    return cleaning.clean_price(plans, "price", on_error, guard=guard).select("subscription_id", "price")


def normalize_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Plan currencies as EUR, GBP, FREE or UNKNOWN."""
    plans = _raw(spark, folder, "subscriptions")
    return cleaning.normalize_currency(plans, "currency", "price").select("subscription_id", "currency")


def clean_coordinates(spark: SparkSession, folder: str, on_error: str = "raise") -> DataFrame:
    """Station coordinates as numbers (sign dropped), every raw row."""
    st = _raw(spark, folder, "bike_stations")
    return cleaning.clean_coordinates(st, ["latitude", "longitude"], on_error).select(
        "station_id", "latitude", "longitude"
    )


def parse_mixed_timestamps(spark: SparkSession, folder: str, on_error: str = "raise") -> DataFrame:
    """Trip start and end times parsed, for trips with an ID."""
    return silver.parsed_rentals(_raw(spark, folder, "bike_rentals"), _config(on_error=on_error)).select(
        "rental_id", "start_ts", "end_ts"
    )


def trip_duration_minutes(spark: SparkSession, folder: str, on_error: str = "raise") -> DataFrame:
    """Trip length in minutes before any trip filter."""
    return silver.parsed_rentals(_raw(spark, folder, "bike_rentals"), _config(on_error=on_error)).select(
        "rental_id", "duration_minutes"
    )


def activity_day(spark: SparkSession, folder: str) -> DataFrame:
    """Start day of each silver trip."""
    rentals = silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), _config())
    return cleaning.with_day(rentals).select("rental_id", "activity_date")


# -- silver tables --------------------------------------------------------------------


def _store_silver(spark: SparkSession, folder: str, name: str, as_of: dt.date, on_error: str) -> DataFrame:
    cfg = _config(as_of, on_error)
    rows = silver.SILVER_BUILDS[name](_raw(spark, folder, name), cfg)
    return refresh.store_silver(TableStore(spark), name, rows, cfg, _source(spark, folder, cfg))


def silver_user_accounts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return _store_silver(spark, folder, "user_accounts", as_of, on_error)


def silver_subscriptions(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return _store_silver(spark, folder, "subscriptions", as_of, on_error)


def silver_bikes(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return _store_silver(spark, folder, "bikes", as_of, on_error)


def silver_bike_stations(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return _store_silver(spark, folder, "bike_stations", as_of, on_error)


def silver_cities(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return _store_silver(spark, folder, "cities", as_of, on_error)


def silver_bike_rentals(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return _store_silver(spark, folder, "bike_rentals", as_of, on_error)


def silver_bike_stations_signed(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Silver stations keeping a leading minus on coordinates."""
    return silver.silver_bike_stations(_raw(spark, folder, "bike_stations"), _config(as_of, keep_sign=True))


# -- joins ----------------------------------------------------------------------------


def join_rentals_users(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    s = _silver(spark, folder, _config(as_of, on_error))
    return joins.with_user(s["bike_rentals"], s["user_accounts"]).select("rental_id", "user_id", "subscription_id")


def join_users_subscriptions(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    s = _silver(spark, folder, _config(as_of, on_error))
    users = s["user_accounts"].select("user_id", "subscription_id")
    return joins.with_plan(users, s["subscriptions"]).select("user_id", "subscription_id", "sub_name")


def join_rentals_bikes(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    s = _silver(spark, folder, _config(as_of, on_error))
    return joins.with_bike(s["bike_rentals"], s["bikes"]).select("rental_id", "bike_id", "bike_type")


def join_rentals_stations(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    s = _silver(spark, folder, _config(as_of, on_error))
    return joins.with_start_station(s["bike_rentals"], s["bike_stations"]).select(
        "rental_id", "start_station_id", "station_name", "city_id"
    )


def join_stations_cities(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    s = _silver(spark, folder, _config(as_of, on_error))
    st = s["bike_stations"].select("station_id", "city_id")
    return joins.with_city(st, s["cities"]).select("station_id", "city_id", "city_name")


# -- gold and aggregates --------------------------------------------------------------


def gold_daily_activity(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """Flagship: daily activity per city, start station, bike type and plan, stored by date and city."""
    cfg = _config(as_of, on_error)
    gold = gold_plans.gold_daily_activity(_silver(spark, folder, cfg))
    return TableStore(spark).refresh(gold, ANALYTICS, GOLD_TABLE, refresh.gold_layout(cfg), built_from=_source(spark, folder, cfg))


def _joined(spark: SparkSession, folder: str, as_of: dt.date, on_error: str = "raise") -> DataFrame:
    return gold_plans.joined_trips(_silver(spark, folder, _config(as_of, on_error)))


def agg_total_rentals(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return gold_plans.activity(_joined(spark, folder, as_of, on_error), measures=["total_rentals"])


def agg_average_duration(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return gold_plans.activity(_joined(spark, folder, as_of, on_error), measures=["average_duration_minutes"])


def agg_unique_users(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return gold_plans.activity(_joined(spark, folder, as_of, on_error), measures=["unique_users"])


def daily_rentals(spark: SparkSession, folder: str, on_error: str = "raise") -> DataFrame:
    return gold_plans.daily_rentals(
        silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), _config(on_error=on_error))
    )


def city_daily_activity(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return gold_plans.city_daily_activity(_silver(spark, folder, _config(as_of, on_error)))


def gold_plan_key_normalized(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return gold_plans.gold_daily_activity(_silver(spark, folder, _config(as_of, on_error)), normalize_user_plan_key=True)


def approx_unique_users(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return gold_plans.approx_activity(_joined(spark, folder, as_of, on_error))


def riders_at_any_grain(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """Distinct riders per month and region, from summaries that are stored once per state of the raw files."""
    cfg, store, name = _config(as_of, on_error), TableStore(spark), f"{GOLD_TABLE}_riders"
    built_from = _source(spark, folder, cfg)
    if store.built_from(ANALYTICS, name) != built_from:
        joined = gold_plans.joined_trips(_silver(spark, folder, cfg), carry_city=["region"])
        store.refresh(gold_plans.rider_summaries(joined), ANALYTICS, name, refresh.gold_layout(cfg), built_from=built_from)
    return gold_plans.riders_at_any_grain(store.read(ANALYTICS, name))


def station_flow_balance(spark: SparkSession, folder: str, on_error: str = "raise") -> DataFrame:
    """Departures, arrivals and net flow per station and day, from silver trips."""
    rentals = silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), _config(on_error=on_error))
    return stations.station_flow_balance(rentals)


def hourly_station_demand(
    spark: SparkSession, folder: str, from_date: dt.date = dt.date(2023, 1, 1), to_date: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Trips per start station and hour of day, for fleet placement."""
    rentals = silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), _config())
    return demand.hourly_station_demand(rentals, from_date, to_date)


def station_pair_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, median duration and riders per pair of start and end station."""
    return demand.station_pair_trips(silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), _config()))


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes moved between stations without a trip."""
    return demand.bike_relocations(silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), _config()))


def rider_activity_cohorts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The share of each registration month's riders who ride in each later month."""
    cfg = _config(as_of)
    users = silver.silver_user_accounts(_raw(spark, folder, "user_accounts"), cfg)
    return demand.rider_activity_cohorts(users, silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), cfg))


def bike_utilization(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """Minutes in use per bike, status and day."""
    cfg = _config(as_of, on_error)
    rentals = silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), cfg)
    return fleet.bike_utilization(rentals, silver.silver_bikes(_raw(spark, folder, "bikes"), cfg))


def station_demand_forecast(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 12, 1), days: int = 28, on_error: str = "raise"
) -> DataFrame:
    """Trips expected at each station on each of the coming days."""
    rentals = silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), _config(on_error=on_error))
    return demand.station_demand_forecast(rentals, cutoff, days)


# -- reads ----------------------------------------------------------------------------


def gold_date_city_slice(
    spark: SparkSession,
    folder: str,
    from_date: dt.date = dt.date(2024, 3, 1),
    to_date: dt.date = dt.date(2024, 3, 31),
    city: str = "Lyon",
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """The dashboard read: one city over a date range, from stored gold."""
    return reads.gold_date_city_slice(_stored(spark, folder, GOLD_TABLE, as_of), from_date, to_date, city)


def rentals_in_time_range(
    spark: SparkSession,
    folder: str,
    from_ts: dt.datetime = dt.datetime(2024, 6, 1),
    to_ts: dt.datetime = dt.datetime(2024, 6, 8),
) -> DataFrame:
    """Silver trips starting in ``[from_ts, to_ts)``."""
    rentals = silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), _config())
    return reads.rentals_in_time_range(rentals, from_ts, to_ts)


def rentals_key_lookup(spark: SparkSession, folder: str, user_ids: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Silver trips of the given riders; the filter reaches the raw scan, so only their trips are parsed."""
    rentals = silver.silver_bike_rentals(_raw(spark, folder, "bike_rentals"), _config())
    return reads.rentals_key_lookup(rentals, user_ids)


# -- governance -----------------------------------------------------------------------


def effective_grants(spark: SparkSession, folder: str) -> DataFrame:
    log, tables, _ = _access(spark, folder)
    return governance.effective_grants(log, tables)


def effective_row_policies(spark: SparkSession, folder: str) -> DataFrame:
    return governance.effective_row_policies(_raw(spark, folder, "row_policies"))


def _gold(spark: SparkSession, folder: str, as_of: dt.date, on_error: str = "raise") -> DataFrame:
    return _stored(spark, folder, GOLD_TABLE, as_of, on_error)


def _named(spark: SparkSession, folder: str, schema: str, name: str, as_of: dt.date) -> DataFrame:
    """The raw or derived table ``schema.name``."""
    if schema == ANALYTICS and name in (GOLD_TABLE, *map(silver_table_name, RAW_TABLES)):
        return _stored(spark, folder, name, as_of)
    if schema == "raw" and name in RAW_TABLES:
        return _raw(spark, folder, name)
    raise ValueError(f"no such table: {schema}.{name}")


def governed_read(
    spark: SparkSession,
    folder: str,
    role: str = "manager_lyon",
    table: str = f"{ANALYTICS}.{GOLD_TABLE}",
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """``table`` as ``role`` may read it; raises :class:`PermissionError` when refused."""
    schema, name = table.split(".", 1)
    log, tables, policies = _access(spark, folder)
    grants = governance.effective_grants(log, tables)
    if not governance.can_read(grants, role, schema, name):
        raise PermissionError(f"role {role!r} may not read {table}")
    return governance.apply_row_policies(_named(spark, folder, schema, name, as_of), schema, name, role, policies, tables)


def row_policy_filter(spark: SparkSession, folder: str, role: str = "manager_lyon", as_of: dt.date = AS_OF) -> DataFrame:
    _, tables, policies = _access(spark, folder)
    return governance.apply_row_policies(_gold(spark, folder, as_of), *GOLD_SCHEMA_TABLE, role, policies, tables)


def publish_role_views(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    log, tables, policies = _access(spark, folder)
    return views.publish_role_views(
        TableStore(spark), _gold(spark, folder, as_of), *GOLD_SCHEMA_TABLE, log, tables, policies
    )


def role_view_row_counts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    log, tables, policies = _access(spark, folder)
    return governance.role_row_counts(_gold(spark, folder, as_of), *GOLD_SCHEMA_TABLE, log, tables, policies)


def audit_schema_privileges(spark: SparkSession, folder: str) -> DataFrame:
    log, tables, _ = _access(spark, folder)
    return governance.audit_schemas(_raw(spark, folder, "access_requests"), governance.effective_grants(log, tables))


def audit_table_privileges(spark: SparkSession, folder: str) -> DataFrame:
    log, tables, _ = _access(spark, folder)
    return governance.audit_tables(_raw(spark, folder, "access_requests"), governance.effective_grants(log, tables))


def access_request_decisions(spark: SparkSession, folder: str) -> DataFrame:
    log, tables, _ = _access(spark, folder)
    return governance.decide_requests(_raw(spark, folder, "access_requests"), governance.effective_grants(log, tables))


def list_table_privileges(spark: SparkSession, folder: str, role: str = "marketing_user") -> DataFrame:
    log, tables, _ = _access(spark, folder)
    return governance.list_privileges(governance.effective_grants(log, tables), role)


# -- quality reports ------------------------------------------------------------------


def _users_plans(spark: SparkSession, folder: str, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    cfg = _config(as_of)
    return (
        silver.silver_user_accounts(_raw(spark, folder, "user_accounts"), cfg),
        silver.silver_subscriptions(_raw(spark, folder, "subscriptions"), cfg),
    )


def out_of_scope_users(
    spark: SparkSession, folder: str, served_scopes: Sequence[str] = SERVED_SCOPES, as_of: dt.date = AS_OF
) -> DataFrame:
    return quality.out_of_scope_users(*_users_plans(spark, folder, as_of), served_scopes)


def out_of_scope_share(
    spark: SparkSession, folder: str, served_scopes: Sequence[str] = SERVED_SCOPES, as_of: dt.date = AS_OF
) -> DataFrame:
    return quality.out_of_scope_share(*_users_plans(spark, folder, as_of), served_scopes)


def out_of_scope_by_plan(
    spark: SparkSession, folder: str, served_scopes: Sequence[str] = SERVED_SCOPES, as_of: dt.date = AS_OF
) -> DataFrame:
    return quality.out_of_scope_by_plan(*_users_plans(spark, folder, as_of), served_scopes)


def plan_key_case_mismatches(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return quality.plan_key_case_mismatches(*_users_plans(spark, folder, as_of))


def validate_raw_values(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return quality.validate_raw_values({n: _raw(spark, folder, n) for n in RAW_TABLES}, as_of)


def layer_row_counts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    raw = {n: _raw(spark, folder, n) for n in RAW_TABLES}
    return quality.layer_row_counts(raw, silver.build_silver(raw, _config(as_of, on_error)))


def rejected_trips(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Store every raw trip row that never reaches gold with what drops it, so that it can be mended and loaded again.

    Malformed values reject their row here instead of failing the job.
    """
    cfg = _config(as_of, "null")
    built_from = _source(spark, folder, cfg)
    dimensions = {n: silver.SILVER_BUILDS[n](_raw(spark, folder, n), cfg) for n in streams.DIMENSIONS}
    rejected = quality.rejected_trips(_raw(spark, folder, "bike_rentals"), dimensions, cfg.min_trip_minutes)
    return TableStore(spark).refresh(rejected, ANALYTICS, "rejected_trips", built_from=built_from)


def join_loss_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return quality.join_loss_report(_silver(spark, folder, _config(as_of, on_error)))


def duplicate_dimension_keys(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    return quality.duplicate_dimension_keys(_silver(spark, folder, _config(as_of, on_error)))


def station_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    cfg = _config()
    st = silver.silver_bike_stations(_raw(spark, folder, "bike_stations"), cfg)
    return quality.station_name_collisions(st, silver.silver_cities(_raw(spark, folder, "cities"), cfg))


def gold_consistency_check(
    spark: SparkSession,
    folder: str,
    subset_role: str = "manager_lyon",
    superset_role: str = "marketing_user",
    as_of: dt.date = AS_OF, on_error: str = "raise",
) -> DataFrame:
    log, tables, policies = _access(spark, folder)
    gold = _gold(spark, folder, as_of, on_error)
    seen = [governance.read_as(gold, role, *GOLD_SCHEMA_TABLE, log, tables, policies) for role in (subset_role, superset_role)]
    return quality.gold_consistency_check(gold, _joined(spark, folder, as_of, on_error), *seen)

# -- streaming and incremental refresh ------------------------------------------------


def _state(spark: SparkSession, folder: str, name: str, cfg: RunConfig) -> str:
    """Folder of a continuous job's output and progress, one for each source and its settings."""
    key = hashlib.sha1(_settings(folder, cfg).encode()).hexdigest()[:12]
    return f"{TableStore(spark).location(ANALYTICS, name)}/{key}"


def _arriving(folder: str) -> str:
    """The raw trips as a stream source; a pattern, since a stream takes a single file by a pattern only."""
    return f"{folder.rstrip('/')}/{{bike_rentals}}.parquet"


def _dimensions(spark: SparkSession, folder: str, cfg: RunConfig) -> dict[str, DataFrame]:
    return {n: silver.SILVER_BUILDS[n](_raw(spark, folder, n), cfg) for n in streams.DIMENSIONS}


def streaming_silver_rentals(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """Silver trips appended by a stream over the arriving raw trip files; returns what it committed.

    The stream's table and its progress are kept side by side, so calling again
    resumes: files already committed are not read again.
    """
    cfg = _config(as_of, on_error)
    state = _state(spark, folder, "silver_bike_rentals_stream", cfg)
    streams.start_silver_stream(spark, _arriving(folder), f"{state}/rows", f"{state}/progress", cfg).awaitTermination()
    return streams.read_silver_stream_output(spark, f"{state}/rows")


def streaming_gold_daily_activity(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise") -> DataFrame:
    """Gold kept current by a stream over the arriving raw trip files, late trips included."""
    cfg = _config(as_of, on_error)
    state = _state(spark, folder, "gold_daily_activity_stream", cfg)
    ledger = ActivityLedger(spark, state)
    dimensions = _dimensions(spark, folder, cfg)
    streams.start_gold_stream(spark, _arriving(folder), dimensions, ledger, f"{state}/progress", cfg).awaitTermination()
    return ledger.gold()


def gold_incremental_refresh(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, on_error: str = "raise", dates_per_run: int | None = None
) -> DataFrame:
    """Stored gold brought up to date from daily load batches; resumes with the last committed date.

    Every pending load date is its own batch (with its own stored history
    version); by default one run applies them all in a single pass.
    """
    cfg = _config(as_of, on_error)
    root = _state(spark, folder, "gold_daily_activity_incremental", cfg)
    job = IncrementalGold(spark, root, _dimensions(spark, folder, cfg), cfg)
    return job.refresh(_raw(spark, folder, "bike_rentals"), dates_per_run=dates_per_run)


def current_trips(spark: SparkSession, folder: str, on_error: str = "raise") -> DataFrame:
    """The stored table of current trips, brought up to date with the trip files that have arrived since the last run."""
    cfg = _config(on_error=on_error)
    state = _state(spark, folder, "current_trips", cfg)
    trips = CurrentTrips(spark, f"{state}/table", cfg)
    start_current_stream(spark, _arriving(folder), trips, f"{state}/progress").awaitTermination()
    return trips.read()
