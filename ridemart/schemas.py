"""Declared schemas of the raw inputs and the published column lists.

Raw tables are always read with these schemas, never inferred ones; stored
columns beyond them are ignored.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "user_accounts": _struct(
        ("user_id", LongType()),
        ("email", StringType()),
        ("birthdate", StringType()),
        ("registration_date", StringType()),
        ("subscription_id", StringType()),
    ),
    "subscriptions": _struct(
        ("subscription_id", StringType()),
        ("sub_name", StringType()),
        ("price", StringType()),
        ("currency", StringType()),
        ("country_scope", StringType()),
        ("start_date", StringType()),
        ("end_date", StringType()),
    ),
    "bikes": _struct(
        ("bike_id", LongType()),
        ("bike_type", StringType()),
        ("model_name", StringType()),
        ("commissioning_date", StringType()),
        ("status", StringType()),
    ),
    "bike_stations": _struct(
        ("station_id", LongType()),
        ("station_name", StringType()),
        ("latitude", StringType()),
        ("longitude", StringType()),
        ("capacity", StringType()),
        ("city_id", LongType()),
    ),
    "cities": _struct(
        ("city_id", LongType()),
        ("city_name", StringType()),
        ("region", StringType()),
        ("country", StringType()),
    ),
    "bike_rentals": _struct(
        ("rental_id", LongType()),
        ("bike_id", LongType()),
        ("user_id", LongType()),
        ("start_station_id", LongType()),
        ("end_station_id", LongType()),
        ("start_t", StringType()),
        ("end_t", StringType()),
        ("loaded_at", TimestampType()),
    ),
    "grant_log": _struct(
        ("seq", LongType()),
        ("action", StringType()),
        ("grantee", StringType()),
        ("table_schema", StringType()),
        ("table_name", StringType()),
        ("privilege_type", StringType()),
    ),
    "row_policies": _struct(
        ("seq", LongType()),
        ("action", StringType()),
        ("policy_name", StringType()),
        ("table_schema", StringType()),
        ("table_name", StringType()),
        ("command", StringType()),
        ("grantee", StringType()),
        ("predicate_column", StringType()),
        ("predicate_value", StringType()),
    ),
    "catalog_tables": _struct(
        ("table_schema", StringType()),
        ("table_name", StringType()),
        ("row_security", BooleanType()),
    ),
    "access_requests": _struct(
        ("request_id", LongType()),
        ("requested_at", TimestampType()),
        ("grantee", StringType()),
        ("table_schema", StringType()),
        ("table_name", StringType()),
        ("privilege_type", StringType()),
    ),
}

RAW_TABLES = ("user_accounts", "subscriptions", "bikes", "bike_stations", "cities", "bike_rentals")

SILVER_COLUMNS: dict[str, list[str]] = {
    "user_accounts": ["user_id", "birthdate", "registration_date", "subscription_id"],
    "subscriptions": [
        "subscription_id",
        "sub_name",
        "price",
        "currency",
        "country_scope",
        "start_date",
        "end_date",
    ],
    "bikes": ["bike_id", "bike_type", "model_name", "commissioning_date", "status"],
    "bike_stations": ["station_id", "station_name", "latitude", "longitude", "capacity", "city_id"],
    "cities": ["city_id", "city_name", "region", "country"],
    "bike_rentals": [
        "rental_id",
        "bike_id",
        "user_id",
        "start_station_id",
        "end_station_id",
        "start_ts",
        "end_ts",
        "duration_minutes",
    ],
}

# The ID that a silver row must carry, per raw table.
REQUIRED_KEYS: dict[str, str] = {
    "user_accounts": "user_id",
    "subscriptions": "subscription_id",
    "bikes": "bike_id",
    "bike_stations": "station_id",
    "cities": "city_id",
    "bike_rentals": "rental_id",
}

GOLD_KEYS = ["activity_date", "city_name", "station_name", "bike_type", "sub_name"]
GOLD_MEASURES = ["total_rentals", "average_duration_minutes", "unique_users"]
GOLD_COLUMNS = GOLD_KEYS + GOLD_MEASURES


def silver_table_name(raw_name: str) -> str:
    return f"silver_{raw_name}"


GOLD_TABLE = "gold_daily_activity"
