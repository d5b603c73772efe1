"""Column expressions that turn raw text into typed values.

Each converter returns a :class:`Converted` pair: the lenient value (NULL for
NULL input, for text that gives NULL by rule, and for malformed text) and the
condition under which a NULL value means the text was malformed. Its
``malformed`` flag is what :mod:`ridemart.plans.quality` counts before a
build. :func:`finish` turns the pair into the column a build publishes: in
``"raise"`` mode a malformed value fails the task with ``raise_error``; in
``"null"`` mode it stays NULL. The strict form refers to the conversion only
once (``coalesce(value, when(shaped, raise_error))``), so a value that
Catalyst copies into pushed-down filters is still converted once per copy.

All of these are built-in expressions, so they run inside whole-stage codegen
and never ship a row to Python. They do not depend on ``spark.sql.ansi.enabled``:
values come from ``try_*`` conversions and the strict mode raises explicitly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text: YYYY-MM-DD, optionally followed by a space and HH:MM:SS.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"

# Trip time text, chosen per value: day-first when it contains '/', else
# year-first when it contains '-'. Fields need not be zero-padded; the time of
# day is optional. Java DateTimeFormatter patterns, as Spark reads them.
DAY_FIRST_PATTERN = "d/M/yyyy[ H:m[:s]]"
YEAR_FIRST_PATTERN = "yyyy-M-d[ H:m[:s]]"

# Currency labels read as euros; matched exactly, case and spaces included.
EURO_LABELS = ["EUR", "€", "Euro"]


@dataclass(frozen=True)
class Converted:
    value: Column
    shaped: Column

    @property
    def malformed(self) -> Column:
        """Never NULL: the text had the shape of a value but did not convert."""
        return _flag(self.shaped & self.value.isNull())


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def finish(conv: Converted, on_error: str, what: str) -> Column:
    """The published column for a conversion, by error mode."""
    if on_error == "null":
        return conv.value
    if on_error == "raise":
        return F.coalesce(conv.value, F.when(conv.shaped, F.raise_error(F.lit(f"malformed value in {what}"))))
    raise ValueError(f"unknown on_error mode {on_error!r}")


def guarded(required: Column, col: Column) -> Column:
    """``col`` only on rows that pass ``required``, else NULL.

    Catalyst may evaluate a later filter before the required-field filter, so a
    conversion fed with unguarded text could raise on a row that is dropped
    anyway. Feeding conversions through this keeps such rows harmless.
    """
    return F.when(required, col)


def date_text(col: Column) -> Converted:
    """Calendar date of ``YYYY-MM-DD[ HH:MM:SS]`` text; the time is dropped."""
    shaped = col.rlike(DATE_TEXT_PATTERN)
    value = F.when(shaped, F.substring(col, 1, 10).try_cast("date"))
    return Converted(value, col.isNotNull())


def mixed_timestamp(col: Column) -> Converted:
    """Trip time written day-first (``/``) or year-first (``-``).

    Text with neither separator, the empty string and NULL give NULL by rule;
    text with a separator that is no valid time is malformed.
    """
    day_first = col.contains("/")
    year_first = col.contains("-")
    value = F.when(day_first, F.try_to_timestamp(col, F.lit(DAY_FIRST_PATTERN))).when(
        year_first, F.try_to_timestamp(col, F.lit(YEAR_FIRST_PATTERN))
    )
    return Converted(value, day_first | year_first)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Elapsed seconds between two instants (real time, daylight saving aware)."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def minutes_from_seconds(seconds: Column) -> Column:
    return seconds / F.lit(60)


def price_text(col: Column) -> Converted:
    """Localized price: drop every '€' and ASCII space, comma to point, 2 places.

    Rounds half away from zero ('7.125' gives 7.13); '£5' or '1.200,50' are
    malformed.
    """
    cleaned = F.translate(col, ",€ ", ".")
    value = cleaned.try_cast("decimal(10,2)")
    return Converted(value, col.isNotNull())


def currency_code(currency: Column, raw_price: Column) -> Column:
    """EUR, GBP, FREE or UNKNOWN; the first rule that holds wins, never NULL."""
    return (
        F.when(currency.isin(*EURO_LABELS), F.lit("EUR"))
        .when(currency == F.lit("GBP"), F.lit("GBP"))
        .when(currency.isNull() & (raw_price == F.lit("0.00")), F.lit("FREE"))
        .otherwise(F.lit("UNKNOWN"))
    )


def coordinate_text(col: Column, keep_sign: bool = False) -> Converted:
    """Coordinate from text: keep digits, commas and points; 6 places.

    Every other character goes, the minus sign included, unless ``keep_sign``
    is set: then text whose first non-space character is '-' is negated.
    Nothing left gives NULL; leftovers that are no number (or over four
    integer digits) are malformed.
    """
    kept = F.regexp_replace(col, r"[^0-9,.]", "")
    has_digits_or_points = kept != F.lit("")
    unsigned = F.when(has_digits_or_points, F.translate(kept, ",", ".").try_cast("decimal(10,6)"))
    if not keep_sign:
        return Converted(unsigned, has_digits_or_points)
    negative = F.ltrim(col).startswith("-")
    return Converted(F.when(negative, -unsigned).otherwise(unsigned), has_digits_or_points)


def integer_text(col: Column) -> Converted:
    """Whole number written as text; no range check."""
    value = col.try_cast("int")
    return Converted(value, col.isNotNull())


def lower_key(col: Column) -> Column:
    """Lower-case a key letter by letter, without trimming.

    ``lower`` takes a Greek capital sigma by its place in the word and splits a
    dotted capital I in two, so these are mapped before it.
    """
    return F.lower(F.translate(col, "\u03a3\u0130", "\u03c3i"))


def cleaned_birthdate(
    birth: Column, registered: Column, as_of: dt.date, max_years: int = 100
) -> Column:
    """NULL for a birthdate over ``max_years`` back, in the future or after registration.

    All tests are strict; a NULL registration date leaves only the first two.
    """
    earliest = F.add_months(F.lit(as_of), -12 * max_years)
    return (
        F.when(birth < earliest, F.lit(None))
        .when(birth > F.lit(as_of), F.lit(None))
        .when(birth > registered, F.lit(None))
        .otherwise(birth)
    )


def activity_day(ts: Column) -> Column:
    """Calendar day of an instant in the session time zone."""
    return F.to_date(ts)
