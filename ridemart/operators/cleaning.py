"""Table-level cleaning steps: projections, row filters and column conversions.

Every function takes a DataFrame and returns a DataFrame, so the silver builds
chain them with ``DataFrame.transform``. Only built-in column expressions are
used; nothing leaves the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import conversions as conv


def project(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Keep, order and name the published columns.

    ``columns`` is a list of names, or a mapping of output name to input name.
    """
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(out) for out, src in columns.items()])
    return df.select(*[F.col(c) for c in columns])


def all_present(columns: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``; empty strings pass.

    On a Parquet scan the ``IS NOT NULL`` tests are pushed into the reader.
    """
    return df.where(all_present(columns))


def drop_future(
    df: DataFrame, column: str, as_of: dt.date, on_error: str = "raise", guard: Column | None = None
) -> DataFrame:
    """Keep rows whose date text is on or before ``as_of``; a NULL date drops the row.

    The text is compared as a calendar date, so any time on ``as_of`` passes.
    With ``guard``, only rows passing it are examined (and may fail the job);
    the others are dropped.
    """
    src = F.col(column) if guard is None else conv.guarded(guard, F.col(column))
    day = conv.finish(conv.date_text(src), on_error, column)
    return df.where(day <= F.lit(as_of))


def keep_valid_trips(
    df: DataFrame, min_minutes: float = 2.0, start: str = "start_ts", end: str = "end_ts"
) -> DataFrame:
    """Trips of at least ``min_minutes`` that do not end before they start.

    A NULL at either end drops the trip; there is no upper bound. One test that
    names each time once does all of this: Catalyst copies the parsed times
    into a pushed-down filter once per reference, so fewer references mean
    fewer conversions per row. A missing time counts as one impossibly far off
    and not as NULL, so that a NULL at one end never spares the other end's
    text from the strict conversion.
    """
    far = F.lit(10**15)
    seconds = F.coalesce(F.unix_seconds(F.col(end)), -far) - F.coalesce(F.unix_seconds(F.col(start)), far)
    return df.where(seconds >= F.lit(60.0 * max(min_minutes, 0)))


def cast_dates(df: DataFrame, columns: Sequence[str], on_error: str = "raise", guard: Column | None = None) -> DataFrame:
    """Type ``YYYY-MM-DD[ HH:MM:SS]`` text as dates, dropping the time of day."""
    out = df
    for c in columns:
        out = out.withColumn(c, conv.finish(conv.date_text(_source(c, guard)), on_error, c))
    return out


def _source(c: str, guard: Column | None) -> Column:
    return F.col(c) if guard is None else conv.guarded(guard, F.col(c))


def cast_integers(
    df: DataFrame, columns: Sequence[str], on_error: str = "raise", guard: Column | None = None
) -> DataFrame:
    """Type whole-number text as integers, with no range check."""
    out = df
    for c in columns:
        out = out.withColumn(c, conv.finish(conv.integer_text(_source(c, guard)), on_error, c))
    return out


def lowercase_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower-case key columns letter by letter, without trimming."""
    out = df
    for c in columns:
        out = out.withColumn(c, conv.lower_key(F.col(c)))
    return out


def clean_birthdate(
    df: DataFrame,
    column: str,
    not_after: str,
    as_of: dt.date,
    on_error: str = "raise",
    max_years: int = 100,
    guard: Column | None = None,
) -> DataFrame:
    """Null a birthdate over ``max_years`` back, in the future or after ``not_after``.

    The row is kept. ``not_after`` names a column holding the registration
    date, either as text or already typed as a date.
    """
    birth_src = F.col(column) if guard is None else conv.guarded(guard, F.col(column))
    birth = conv.finish(conv.date_text(birth_src), on_error, column)
    bound = F.col(not_after)
    if dict(df.dtypes)[not_after] != "date":
        bound_src = bound if guard is None else conv.guarded(guard, bound)
        bound = conv.finish(conv.date_text(bound_src), on_error, not_after)
    return df.withColumn(column, conv.cleaned_birthdate(birth, bound, as_of, max_years))


def clean_price(
    df: DataFrame, column: str, on_error: str = "raise", output: str | None = None, guard: Column | None = None
) -> DataFrame:
    """Localized price text to ``decimal(10,2)``: no '€' or spaces, decimal comma to point."""
    return df.withColumn(output or column, conv.finish(conv.price_text(_source(column, guard)), on_error, column))


def normalize_currency(df: DataFrame, column: str, raw_price: str, output: str | None = None) -> DataFrame:
    """Currency label to EUR, GBP, FREE or UNKNOWN; must run before the price is cleaned."""
    return df.withColumn(output or column, conv.currency_code(F.col(column), F.col(raw_price)))


def clean_coordinates(
    df: DataFrame,
    columns: Sequence[str],
    on_error: str = "raise",
    keep_sign: bool = False,
    guard: Column | None = None,
) -> DataFrame:
    """Coordinate text to ``decimal(10,6)`` keeping digits, commas and points only."""
    out = df
    for c in columns:
        out = out.withColumn(c, conv.finish(conv.coordinate_text(_source(c, guard), keep_sign), on_error, c))
    return out


def parse_timestamps(
    df: DataFrame,
    columns: dict[str, str],
    on_error: str = "raise",
    guard: Column | None = None,
) -> DataFrame:
    """Parse mixed day-first / year-first time text; ``columns`` maps output to input.

    ``guard`` limits parsing to rows that pass it (NULL elsewhere), so rows a
    later filter removes can never fail the job.
    """
    out = df
    for target, source in columns.items():
        src = F.col(source) if guard is None else conv.guarded(guard, F.col(source))
        out = out.withColumn(target, conv.finish(conv.mixed_timestamp(src), on_error, source))
    return out


def with_duration(df: DataFrame, start: str = "start_ts", end: str = "end_ts", name: str = "duration_minutes") -> DataFrame:
    """Elapsed minutes from ``start`` to ``end``, unrounded; negative when reversed."""
    return df.withColumn(name, conv.minutes_from_seconds(conv.elapsed_seconds(F.col(start), F.col(end))))


def with_day(df: DataFrame, column: str = "start_ts", name: str = "activity_date") -> DataFrame:
    """Calendar day of ``column`` in the session time zone."""
    return df.withColumn(name, conv.activity_day(F.col(column)))
