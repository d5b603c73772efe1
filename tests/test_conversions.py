"""Column conversions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridemart.operators import cleaning


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")


def _values(df, col):
    return [r[col] for r in df.orderBy("i").collect()]


def test_mixed_timestamps_pick_the_form_per_value(spark):
    df = _one_col(spark, ["2024-03-05 08:00:00", "05/03/2024 08:00:00", "5/3/2024 8:00:00", "2024-03-05", None, "", "unknown"])
    out = cleaning.parse_timestamps(df, {"ts": "v"})
    assert _values(out, "ts") == [
        dt.datetime(2024, 3, 5, 8),
        dt.datetime(2024, 3, 5, 8),
        dt.datetime(2024, 3, 5, 8),
        dt.datetime(2024, 3, 5),
        None,
        None,
        None,
    ]


def test_malformed_time_fails_strict_and_nulls_lenient(spark):
    df = _one_col(spark, ["31/02/2024 25:61:00", "2024-03-05"])
    assert _values(cleaning.parse_timestamps(df, {"ts": "v"}, "null"), "ts") == [None, dt.datetime(2024, 3, 5)]
    with pytest.raises(PySparkException, match="malformed"):
        cleaning.parse_timestamps(df, {"ts": "v"}).collect()


def test_guard_keeps_dropped_rows_from_failing(spark):
    df = spark.createDataFrame([(None, "n/a/x"), (1, "2024-03-05")], "id bigint, v string")
    out = cleaning.parse_timestamps(df, {"ts": "v"}, guard=F.col("id").isNotNull()).where(F.col("id").isNotNull())
    assert [r["ts"] for r in out.collect()] == [dt.datetime(2024, 3, 5)]


def test_price_text(spark):
    df = _one_col(spark, ["9,99 €", "1 200,50€", "7.125", "-7.125", "0.00", None, "£5", "1.200,50", ""])
    out = cleaning.clean_price(df, "v", "null")
    assert _values(out, "v") == [
        Decimal("9.99"),
        Decimal("1200.50"),
        Decimal("7.13"),
        Decimal("-7.13"),
        Decimal("0.00"),
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(PySparkException):
        cleaning.clean_price(_one_col(spark, ["£5"]), "v").collect()


def test_currency_labels(spark):
    df = spark.createDataFrame(
        [(0, "EUR", "1"), (1, "€", "1"), (2, "Euro", "1"), (3, "eur", "1"), (4, "GBP", "1"), (5, None, "0.00"),
         (6, None, "0,00"), (7, "USD", "0.00"), (8, None, None)],
        "i int, c string, p string",
    )
    out = cleaning.normalize_currency(df, "c", "p")
    assert _values(out, "c") == ["EUR", "EUR", "EUR", "UNKNOWN", "GBP", "FREE", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_coordinates_drop_every_other_character(spark):
    df = _one_col(spark, ["45.7578", "45,7578", "45.7640435°N", " 45.7578", "-1.5536", "n/a", "", None])
    out = cleaning.clean_coordinates(df, ["v"], "null")
    assert _values(out, "v") == [
        Decimal("45.757800"),
        Decimal("45.757800"),
        Decimal("45.764044"),
        Decimal("45.757800"),
        Decimal("1.553600"),
        None,
        None,
        None,
    ]
    signed = cleaning.clean_coordinates(_one_col(spark, ["-1.5536", " -0,5", "2.5"]), ["v"], keep_sign=True)
    assert _values(signed, "v") == [Decimal("-1.553600"), Decimal("-0.500000"), Decimal("2.500000")]
    with pytest.raises(PySparkException):
        cleaning.clean_coordinates(_one_col(spark, ["."]), ["v"]).collect()


def test_birthdate_rules(spark):
    as_of = dt.date(2025, 1, 1)
    rows = [
        (0, "1925-01-01", "2020-01-01"),  # exactly 100 years back: kept
        (1, "1924-12-31", "2020-01-01"),  # over 100 years back
        (2, "2025-06-01", None),  # future, no registration
        (3, "2020-01-02", "2020-01-01"),  # after registration
        (4, "2020-01-01 10:00:00", "2020-01-01"),  # born on the registration day
        (5, "1990-05-05", None),
        (6, None, "2020-01-01"),
    ]
    df = spark.createDataFrame(rows, "i int, b string, r string")
    out = cleaning.clean_birthdate(df, "b", "r", as_of)
    assert _values(out, "b") == [
        dt.date(1925, 1, 1),
        None,
        None,
        None,
        dt.date(2020, 1, 1),
        dt.date(1990, 5, 5),
        None,
    ]


def test_dates_capacity_and_key_case(spark):
    df = _one_col(spark, ["2021-04-01", "2021-04-01 13:45:00", None])
    assert _values(cleaning.cast_dates(df, ["v"]), "v") == [dt.date(2021, 4, 1), dt.date(2021, 4, 1), None]
    with pytest.raises(PySparkException):
        cleaning.cast_dates(_one_col(spark, ["01/04/2021"]), ["v"]).collect()
    cap = _one_col(spark, ["12", "-3", None, "99999"])
    assert _values(cleaning.cast_integers(cap, ["v"]), "v") == [12, -3, None, 99999]
    keys = _one_col(spark, ["ABC", " Mixed", "lower", None])
    assert _values(cleaning.lowercase_keys(keys, ["v"]), "v") == ["abc", " mixed", "lower", None]


def test_valid_trip_filter_bounds(spark):
    rows = [
        (0, dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 8, 2)),  # exactly two minutes: kept
        (1, dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 8, 1, 59)),
        (2, dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 7)),  # ends before it starts
        (3, dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 3, 8)),  # over a day: kept
        (4, dt.datetime(2024, 1, 1, 8), None),
    ]
    df = cleaning.with_duration(spark.createDataFrame(rows, "i int, start_ts timestamp, end_ts timestamp"))
    assert sorted(r["i"] for r in cleaning.keep_valid_trips(df).collect()) == [0, 3]
