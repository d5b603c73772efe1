"""Every query that has reference SQL returns exactly the rows of that SQL.

The reference SQL reads malformed text as NULL, so on the odd copy (which
holds a malformed trip time on a row with an ID) the jobs run in lenient
mode; strict mode must refuse that copy instead.
"""

from __future__ import annotations

import inspect

import pytest
from compare import assert_same
from pyspark.errors import PySparkException

from ridemart import jobs
from ridemart.reference_sql import reference_queries

SQL = reference_queries()


def _run(spark, name, folder, lenient):
    fn = getattr(jobs, name)
    kwargs = {"on_error": "null"} if lenient and "on_error" in inspect.signature(fn).parameters else {}
    return fn(spark, folder, **kwargs)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, small_dir, name):
    assert_same(_run(spark, name, small_dir, lenient=False), small_dir, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(_run(spark, name, odd_dir, lenient=True), odd_dir, SQL[name])


def test_strict_mode_refuses_a_malformed_trip_time(spark, odd_dir):
    with pytest.raises(PySparkException, match="malformed value in end_t"):
        jobs.silver_bike_rentals(spark, odd_dir)
