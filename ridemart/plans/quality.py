"""Data-quality reports over the raw, silver and gold layers.

Each report is one Spark job over whole tables: per-table aggregates are
unioned, and nothing is iterated on the driver. Plain row counts come from the
Parquet footers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import conversions as conv
from ridemart.operators import joins
from ridemart.operators.cleaning import all_present
from ridemart.schemas import RAW_TABLES, REQUIRED_KEYS


def out_of_scope_plans(subscriptions: DataFrame, served_scopes: Sequence[str]) -> DataFrame:
    """Plans scoped to a country that is not served (a NULL scope is not out of scope)."""
    scope = F.col("country_scope")
    return subscriptions.where(scope.isNotNull() & ~scope.isin(*served_scopes))


def out_of_scope_users(users: DataFrame, subscriptions: DataFrame, served_scopes: Sequence[str]) -> DataFrame:
    """User rows whose plan ID equals that of at least one out-of-scope plan, once per user row."""
    plans = out_of_scope_plans(subscriptions, served_scopes).select("subscription_id")
    return users.join(joins.broadcast_if_small(plans), "subscription_id", "left_semi").select(*users.columns)


def out_of_scope_share(users: DataFrame, subscriptions: DataFrame, served_scopes: Sequence[str]) -> DataFrame:
    """One row: ``out_of_scope_users``, ``total_users`` and ``share_pct`` (NULL for no users)."""
    plans = (
        out_of_scope_plans(subscriptions, served_scopes)
        .select("subscription_id")
        .distinct()
        .withColumn("out_of_scope", F.lit(True))
    )
    tagged = users.select("subscription_id").join(joins.broadcast_if_small(plans), "subscription_id", "left")
    counts = tagged.agg(
        F.count_if(F.coalesce(F.col("out_of_scope"), F.lit(False))).alias("out_of_scope_users"),
        F.count(F.lit(1)).alias("total_users"),
    )
    return counts.select(
        "out_of_scope_users",
        "total_users",
        F.try_divide(F.col("out_of_scope_users") * F.lit(100.0), F.col("total_users")).alias("share_pct"),
    )


def out_of_scope_by_plan(users: DataFrame, subscriptions: DataFrame, served_scopes: Sequence[str]) -> DataFrame:
    """Each out-of-scope plan row with the number of user rows holding its ID (0 when none)."""
    plans = out_of_scope_plans(subscriptions, served_scopes).select("subscription_id", "sub_name", "country_scope")
    held = users.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("users"))
    return plans.join(held, "subscription_id", "left").select(
        "subscription_id", "sub_name", "country_scope", F.coalesce("users", F.lit(0).cast("long")).alias("users")
    )


def plan_key_case_mismatches(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """User rows whose plan ID matches a plan only once lower-cased (no trimming)."""
    ids = subscriptions.select("subscription_id").distinct()
    small_ids = joins.broadcast_if_small(ids)
    lowered = small_ids.select(F.col("subscription_id").alias("lowered"))
    return (
        users.select("user_id", "subscription_id")
        .join(small_ids, "subscription_id", "left_anti")
        .join(lowered, conv.lower_key(F.col("subscription_id")) == F.col("lowered"), "left_semi")
        .select("user_id", "subscription_id")
    )


def _check_rows(table: str, df: DataFrame, checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One aggregate pass over ``df``, returned as one row per checked column."""
    aggs = []
    for name, (examined, malformed) in checks.items():
        aggs.append(F.count_if(examined).alias(f"{name}__checked"))
        aggs.append(F.count_if(examined & malformed).alias(f"{name}__malformed"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__checked").alias("checked"),
            F.col(f"{name}__malformed").alias("malformed"),
        )
        for name in checks
    ]
    return wide.select(F.lit(table).alias("table_name"), F.explode(F.array(*rows)).alias("r")).select(
        "table_name", "r.column_name", "r.checked", "r.malformed"
    )


def validate_raw_values(raw: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Per converted raw column: non-NULL values examined and values the strict build rejects.

    Only rows the silver build converts count: those passing its required-ID
    filter (plus a present email for users; for birthdates, only users the
    build keeps). Text that gives NULL by rule is examined but not malformed.
    """

    def present(c: str) -> Column:
        return F.col(c).isNotNull()

    def date_check(c: str) -> tuple[Column, Column]:
        return present(c), conv.date_text(F.col(c)).malformed

    users = raw["user_accounts"].where(all_present(["user_id", "email"]))
    reg = conv.date_text(F.col("registration_date"))
    kept = F.coalesce(reg.value <= F.lit(as_of), F.lit(False))
    parts = [
        _check_rows(
            "user_accounts",
            users,
            {
                "birthdate": (kept & present("birthdate"), conv.date_text(F.col("birthdate")).malformed),
                "registration_date": (present("registration_date"), reg.malformed),
            },
        ),
        _check_rows(
            "subscriptions",
            raw["subscriptions"].where(present("subscription_id")),
            {
                "price": (present("price"), conv.price_text(F.col("price")).malformed),
                "start_date": date_check("start_date"),
                "end_date": date_check("end_date"),
            },
        ),
        _check_rows(
            "bikes", raw["bikes"].where(present("bike_id")), {"commissioning_date": date_check("commissioning_date")}
        ),
        _check_rows(
            "bike_stations",
            raw["bike_stations"].where(present("station_id")),
            {
                "latitude": (present("latitude"), conv.coordinate_text(F.col("latitude")).malformed),
                "longitude": (present("longitude"), conv.coordinate_text(F.col("longitude")).malformed),
                "capacity": (present("capacity"), conv.integer_text(F.col("capacity")).malformed),
            },
        ),
        _check_rows(
            "bike_rentals",
            raw["bike_rentals"].where(present("rental_id")),
            {
                "start_t": (present("start_t"), conv.mixed_timestamp(F.col("start_t")).malformed),
                "end_t": (present("end_t"), conv.mixed_timestamp(F.col("end_t")).malformed),
            },
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raise_on_malformed(report: DataFrame) -> None:
    """Fail before a strict build when any converted column holds a malformed value."""
    bad = report.where(F.col("malformed") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}: {r.malformed}" for r in bad)
        raise ValueError(f"malformed raw values: {detail}")


def layer_row_counts(raw: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Rows in each raw table and in its silver table."""
    parts = []
    for name in RAW_TABLES:
        r = raw[name].select(F.lit(1).alias("r"), F.lit(0).alias("s"))
        s = silver[name].select(F.lit(0).alias("r"), F.lit(1).alias("s"))
        parts.append(
            r.unionByName(s).agg(F.sum("r").cast("long").alias("raw_rows"), F.sum("s").cast("long").alias("silver_rows"))
            .select(F.lit(name).alias("table_name"), "raw_rows", "silver_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_match_counts(trips: DataFrame, silver: dict[str, DataFrame]) -> DataFrame:
    """The trips with how many rows each join on the way to gold finds for them.

    ``users``, ``bikes`` and ``stations`` count the rows with the trip's ID; ``subscribed`` those user rows, times their
    plans; ``located`` those station rows, times their cities. Each dimension is reduced to one row per key, so the
    trips stay as many as they are.
    """
    one, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
    plans = silver["subscriptions"].groupBy("subscription_id").agg(one.alias("plans"))
    users = silver["user_accounts"].join(joins.broadcast_if_small(plans), "subscription_id", "left")
    users = users.groupBy("user_id").agg(one.alias("users"), F.sum(F.coalesce("plans", none)).alias("subscribed"))
    bikes = silver["bikes"].groupBy("bike_id").agg(one.alias("bikes"))
    cities = silver["cities"].groupBy("city_id").agg(one.alias("cities"))
    stations = silver["bike_stations"].join(joins.broadcast_if_small(cities), "city_id", "left")
    stations = stations.groupBy(F.col("station_id").alias("start_station_id")).agg(
        one.alias("stations"), F.sum(F.coalesce("cities", none)).alias("located")
    )
    return (
        trips.join(joins.broadcast_if_small(stations), "start_station_id", "left")
        .join(users, "user_id", "left")
        .join(joins.broadcast_if_small(bikes), "bike_id", "left")
        .na.fill(0, ["users", "subscribed", "bikes", "stations", "located"])
    )


def join_loss_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Trip rows remaining after each join, in the gold join order.

    Step 0 is the silver trip count; steps 1-5 join users, plans, bikes,
    start stations and cities. A count rises when a dimension key repeats.
    The trips are read once and every step's count is a sum of products.
    """
    joined = with_match_counts(silver["bike_rentals"].select("user_id", "bike_id", "start_station_id"), silver)
    with_bike = F.col("subscribed") * F.col("bikes")
    counts = {
        "bike_rentals": F.lit(1), "user_accounts": F.col("users"), "subscriptions": F.col("subscribed"),
        "bikes": with_bike, "bike_stations": with_bike * F.col("stations"), "cities": with_bike * F.col("located"),
    }
    wide = joined.agg(*(F.coalesce(F.sum(n), F.lit(0).cast("bigint")).alias(name) for name, n in counts.items()))
    rows = [F.struct(F.lit(i).alias("step"), F.lit(n).alias("joined_table"), F.col(n).alias("rows")) for i, n in enumerate(counts)]
    return wide.select(F.inline(F.array(*rows)))


def rejected_trips(raw_rentals: DataFrame, silver: dict[str, DataFrame], min_minutes: float = 2.0) -> DataFrame:
    """Raw trip rows that add nothing to gold, unchanged, with the first rule or join that drops them as ``reason``.

    Every raw row either counts in gold or is returned once. The trips are read once: the joins only look up how many
    partners a row has.
    """
    start, end = conv.mixed_timestamp(F.col("start_t")), conv.mixed_timestamp(F.col("end_t"))
    seconds = conv.elapsed_seconds(F.col("start_ts"), F.col("end_ts"))
    timed = raw_rentals.select("*", start.value.alias("start_ts"), end.value.alias("end_ts"), start.shaped.alias("start_shaped"), end.shaped.alias("end_shaped"))
    malformed = (F.col("start_shaped") & F.col("start_ts").isNull()) | (F.col("end_shaped") & F.col("end_ts").isNull())
    rule = (
        F.when(F.col("rental_id").isNull(), "missing_id").when(malformed, "malformed_time")
        .when(F.col("start_ts").isNull() | F.col("end_ts").isNull(), "missing_time")
        .when(seconds < 0, "reversed").when(seconds < 60 * min_minutes, "too_short")
    )
    ruled = timed.select(*raw_rentals.columns, rule.alias("rule"))
    lost = (
        F.when(F.col("users") == 0, "user_accounts").when(F.col("subscribed") == 0, "subscriptions").when(F.col("bikes") == 0, "bikes")
        .when(F.col("stations") == 0, "bike_stations").when(F.col("located") == 0, "cities")
    )
    counted = with_match_counts(ruled, silver).select(*raw_rentals.columns, F.coalesce("rule", lost).alias("reason"))
    return counted.where("reason is not null")


def duplicate_dimension_keys(silver: dict[str, DataFrame]) -> DataFrame:
    """Dimension IDs held by two or more silver rows, and whether those rows are identical.

    ``identical`` compares the smallest and largest whole row of the key
    (NULL-safe), which needs no per-key collection however many copies exist.
    """
    parts = []
    for name in ["user_accounts", "subscriptions", "bikes", "bike_stations", "cities"]:
        df = silver[name]
        key = REQUIRED_KEYS[name]
        row = F.struct(*[F.col(c) for c in df.columns])
        agg = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi")
        )
        parts.append(
            agg.where(F.col("copies") >= 2).select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "copies",
                F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def station_name_collisions(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """(city, station name) pairs held by two or more distinct station IDs."""
    st = joins.with_city(stations.select("station_id", "station_name", "city_id"), cities)
    return (
        st.select("city_name", "station_name", "station_id")
        .distinct()
        .groupBy("city_name", "station_name")
        .agg(F.count(F.lit(1)).alias("stations"))
        .where(F.col("stations") >= 2)
    )


def gold_consistency_check(gold: DataFrame, joined: DataFrame, subset: DataFrame, superset: DataFrame) -> DataFrame:
    """Laws stored gold keeps against its inputs, as violation counts (all zero when correct).

    ``joined`` holds the joined trip rows; ``subset`` and ``superset`` the gold
    rows that a city's role and an unrestricted one may read.
    ``rentals_sum``: |sum of total_rentals - joined trips|; ``users_range``:
    rows with unique_users outside [1, total_rentals]; ``min_duration``: rows
    with a mean under 2 minutes; ``lyon_subset``: rows of ``subset`` that
    ``superset`` lacks, any column considered.
    """
    users, trips = F.col("unique_users"), F.col("total_rentals")
    laws = gold.agg(
        F.coalesce(F.sum(trips), F.lit(0)).alias("counted"),
        F.count_if((users < 1) | (users > trips)).alias("users_range"),
        F.count_if(F.col("average_duration_minutes") < 2).alias("min_duration"),
    )
    same = F.lit(True)
    for c in gold.columns:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    absent = subset.alias("a").join(superset.alias("b"), same, "left_anti").agg(F.count(F.lit(1)).alias("lyon_subset"))
    # Three one-row results side by side.
    wide = laws.join(joined.agg(F.count(F.lit(1)).alias("joined")), F.lit(True)).join(absent, F.lit(True))
    checks = {"rentals_sum": F.abs(F.col("counted") - F.col("joined"))} | {c: F.col(c) for c in ("users_range", "min_duration", "lyon_subset")}
    rows = [F.struct(F.lit(name).alias("check_name"), n.cast("bigint").alias("violations")) for name, n in checks.items()]
    return wide.select(F.inline(F.array(*rows)))
