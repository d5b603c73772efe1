"""Silver builds: one typed, filtered table per raw table.

Each build only filters and converts rows: nothing is de-duplicated, so
repeated raw rows stay repeated. Every conversion that could fail is fed only
with rows that the build keeps (see :func:`ridemart.functions.conversions.guarded`),
so a malformed value on a row without its required ID never fails the job,
whatever order Catalyst evaluates the filters in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.config import RunConfig
from ridemart.functions import conversions as conv
from ridemart.operators import cleaning
from ridemart.schemas import REQUIRED_KEYS, SILVER_COLUMNS


def _cfg(config: RunConfig | None) -> RunConfig:
    return (config or RunConfig()).resolved()


def silver_user_accounts(raw: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Registered riders with an ID and an email; birthdate cleaned, email withheld.

    Kept: ``user_id`` and ``email`` present (an empty email passes) and a
    registration date on or before ``as_of``. The birthdate is NULLed when
    over 100 years before ``as_of``, after ``as_of`` or after registration.
    """
    cfg = _cfg(config)
    required = cleaning.all_present(["user_id", "email"])
    registered = conv.finish(
        conv.date_text(conv.guarded(required, F.col("registration_date"))), cfg.on_error, "registration_date"
    )
    kept = required & (conv.date_text(F.col("registration_date")).value <= F.lit(cfg.as_of))
    birth = conv.finish(conv.date_text(conv.guarded(kept, F.col("birthdate"))), cfg.on_error, "birthdate")
    return (
        raw.where(required)
        .withColumn("registration_date", registered)
        .where(F.col("registration_date") <= F.lit(cfg.as_of))
        .withColumn("birthdate", conv.cleaned_birthdate(birth, F.col("registration_date"), cfg.as_of))
        .transform(cleaning.project, SILVER_COLUMNS["user_accounts"])
    )


def silver_subscriptions(raw: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Plans with a lower-case ID, numeric price, standard currency and typed dates.

    The currency rule reads the raw price text, so it runs before the price is
    converted.
    """
    cfg = _cfg(config)
    has_id = F.col(REQUIRED_KEYS["subscriptions"]).isNotNull()
    return (
        raw.where(has_id)
        .transform(cleaning.lowercase_keys, ["subscription_id"])
        .transform(cleaning.normalize_currency, "currency", "price")
        .transform(cleaning.clean_price, "price", cfg.on_error, guard=has_id)
        .transform(cleaning.cast_dates, ["start_date", "end_date"], cfg.on_error, has_id)
        .transform(cleaning.project, SILVER_COLUMNS["subscriptions"])
    )


def silver_bikes(raw: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Bikes with an ID and a typed commissioning date, whatever their status."""
    cfg = _cfg(config)
    has_id = F.col(REQUIRED_KEYS["bikes"]).isNotNull()
    return (
        raw.where(has_id)
        .transform(cleaning.cast_dates, ["commissioning_date"], cfg.on_error, has_id)
        .transform(cleaning.project, SILVER_COLUMNS["bikes"])
    )


def silver_bike_stations(raw: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Stations with an ID, numeric coordinates and an integer capacity.

    With ``keep_sign`` a leading minus on a coordinate is kept; by default
    every minus is removed like any other character.
    """
    cfg = _cfg(config)
    has_id = F.col(REQUIRED_KEYS["bike_stations"]).isNotNull()
    return (
        raw.where(has_id)
        .transform(cleaning.clean_coordinates, ["latitude", "longitude"], cfg.on_error, cfg.keep_sign, has_id)
        .transform(cleaning.cast_integers, ["capacity"], cfg.on_error, has_id)
        .transform(cleaning.project, SILVER_COLUMNS["bike_stations"])
    )


def silver_cities(raw: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Cities with an ID, values unchanged."""
    return raw.transform(cleaning.require_not_null, [REQUIRED_KEYS["cities"]]).transform(
        cleaning.project, SILVER_COLUMNS["cities"]
    )


def parsed_rentals(raw: DataFrame, config: RunConfig | None = None) -> DataFrame:
    """Trips with an ID, times parsed and duration derived, before the trip filter."""
    cfg = _cfg(config)
    has_id = F.col(REQUIRED_KEYS["bike_rentals"]).isNotNull()
    return (
        raw.where(has_id)
        .transform(cleaning.parse_timestamps, {"start_ts": "start_t", "end_ts": "end_t"}, cfg.on_error, has_id)
        .transform(cleaning.with_duration)
    )


def silver_bike_rentals(
    raw: DataFrame, config: RunConfig | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Trips with parsed times and a duration; undated, short and reversed trips removed.

    Open trips (no end time) drop; repeated rows and repeated rental IDs stay.
    ``carry`` names further input columns to keep after the published ones.
    """
    cfg = _cfg(config)
    return (
        parsed_rentals(raw, cfg)
        .transform(cleaning.keep_valid_trips, cfg.min_trip_minutes)
        .transform(cleaning.project, [*SILVER_COLUMNS["bike_rentals"], *carry])
    )


SILVER_BUILDS = {
    "user_accounts": silver_user_accounts,
    "subscriptions": silver_subscriptions,
    "bikes": silver_bikes,
    "bike_stations": silver_bike_stations,
    "cities": silver_cities,
    "bike_rentals": silver_bike_rentals,
}


def build_silver(raw: dict[str, DataFrame], config: RunConfig | None = None) -> dict[str, DataFrame]:
    """All six silver tables, keyed by raw table name."""
    cfg = _cfg(config)
    return {name: build(raw[name], cfg) for name, build in SILVER_BUILDS.items()}
