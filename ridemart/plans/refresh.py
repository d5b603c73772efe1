"""The whole job: raw tables to stored silver tables to stored gold.

One entry point, :func:`refresh_all`, takes the run settings (``as_of``,
namespaces, error mode) and rebuilds every derived table in a fixed order.
Each table is replaced whole, so a rerun over the same inputs leaves the same
tables. Grants and row policies live in their own tables and are never
touched by a refresh.

Gold is built from the *stored* silver tables: that cuts the lineage (a lost
executor recomputes from Parquet, not from raw text) and keeps a run on the
tables that it wrote itself, whatever other runs replace meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemart.config import RunConfig
from ridemart.plans import gold as gold_plans
from ridemart.plans import quality
from ridemart.plans.silver import build_silver
from ridemart.schemas import GOLD_TABLE, RAW_TABLES, silver_table_name
from ridemart.sources.tables import ClusteredLayout, KeyLayout, Layout, Staging, TableStore, TimeLayout, read_raw_table


def silver_layouts(config: RunConfig) -> dict[str, Layout]:
    """How each silver table is stored, for its lookups and joins."""
    return {
        "user_accounts": KeyLayout("user_id"),
        "subscriptions": KeyLayout("subscription_id"),
        "bikes": KeyLayout("bike_id"),
        "bike_stations": KeyLayout("station_id", ("city_id",)),
        "cities": KeyLayout("city_id"),
        "bike_rentals": TimeLayout("start_ts", lookup_keys=("rental_id", "user_id", "bike_id")),
    }


#: Trips in the order of their ID, for lookups of single trips.
TRIPS_BY_ID = KeyLayout("rental_id", ("user_id", "bike_id", "start_station_id"), then_by=("start_ts",))
#: Trips for lookups on any one of their keys, each of which skips part of the files.
TRIPS_BY_KEYS = ClusteredLayout(("start_station_id", "bike_id", "user_id", "rental_id"))
#: Trips in the order of their start station, then ``rental_id``; bloom filters on the other lookup keys.
TRIPS_BY_STATION = KeyLayout("start_station_id", ("rental_id", "user_id", "bike_id"), then_by=("rental_id",))


def store_silver(store: TableStore, name: str, df: DataFrame, config: RunConfig, built_from: str = "") -> DataFrame:
    """Store one silver table; trips twice, for reads by time and for lookups by station.

    Sorting across files reads its input twice, so trips are parsed into a staged table first.
    """
    space, table = config.analytics_namespace, silver_table_name(name)
    if name != "bike_rentals":
        return store.refresh(df, space, table, silver_layouts(config)[name], built_from=built_from)
    with Staging(store.spark) as staging:
        parsed = staging.save(df, table)
        store.refresh(parsed, space, f"{table}_by_station", TRIPS_BY_STATION, built_from=built_from)
        return store.refresh(parsed, space, table, silver_layouts(config)[name], built_from=built_from)


def gold_layout(config: RunConfig) -> TimeLayout:
    """Gold sorted by ``activity_date`` then ``city_name``, for dashboard slices."""
    return TimeLayout("activity_date", ("city_name",), partition_by=config.gold_partition_by)


def refresh_all(
    spark: SparkSession,
    raw: dict[str, DataFrame] | None = None,
    config: RunConfig | None = None,
    store: TableStore | None = None,
    built_from: str = "",
) -> DataFrame:
    """Rebuild the six silver tables and gold; return the stored gold table.

    ``raw`` maps raw table names to DataFrames read with their declared
    schemas; without it the tables are read from ``config.raw_namespace``.
    In strict mode (``on_error="raise"``) a malformed value in a row that
    reaches a conversion fails the run; with ``validate_first`` it fails
    before anything is written.
    """
    cfg = (config or RunConfig()).resolved()
    store = store or TableStore(spark, cfg.warehouse)
    if raw is None:
        raw = {name: read_raw_table(spark, cfg.raw_namespace, name) for name in RAW_TABLES}
    if cfg.on_error == "raise" and cfg.validate_first:
        quality.raise_on_malformed(quality.validate_raw_values(raw, cfg.as_of))
    built = build_silver(raw, cfg)
    stored = {name: store_silver(store, name, df, cfg, built_from) for name, df in built.items()}
    gold = gold_plans.gold_daily_activity(stored, cfg.normalize_user_plan_key)
    return store.refresh(gold, cfg.analytics_namespace, GOLD_TABLE, gold_layout(cfg), built_from=built_from)
