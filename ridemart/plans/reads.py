"""Typical reads of the stored tables, written so their filters reach the scan.

On the stored layouts (see :mod:`ridemart.sources.tables`) these filters skip
data: gold slices and trip time ranges read only the files whose time span
overlaps, and key lookups skip row groups by statistics and bloom filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gold_date_city_slice(gold: DataFrame, from_date: dt.date, to_date: dt.date, city: str) -> DataFrame:
    """Gold rows dated ``from_date``..``to_date`` (both included) for exactly ``city``."""
    return gold.where(
        (F.col("activity_date") >= F.lit(from_date))
        & (F.col("activity_date") <= F.lit(to_date))
        & (F.col("city_name") == F.lit(city))
    )


def rentals_in_time_range(rentals: DataFrame, from_ts: dt.datetime, to_ts: dt.datetime) -> DataFrame:
    """Trips starting at or after ``from_ts`` and before ``to_ts`` (session time zone)."""
    first, end = (F.lit(t.isoformat(sep=" ")).cast("timestamp") for t in (from_ts, to_ts))
    return rentals.where((F.col("start_ts") >= first) & (F.col("start_ts") < end))


def rentals_key_lookup(rentals: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """All trips of the given riders."""
    return rentals.where(F.col("user_id").isin(*[int(u) for u in user_ids]))
