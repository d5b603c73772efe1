"""Run settings shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

ON_ERROR_MODES = ("raise", "null")


@dataclass(frozen=True)
class RunConfig:
    """Settings of one run of the jobs.

    as_of
        The date treated as "today" by the date filters. Resolve it once per
        run so that every table of the run agrees; ``None`` means today.
    on_error
        ``"raise"`` fails the run on a malformed value in a row that reaches a
        conversion; ``"null"`` turns such a value into NULL.
    keep_sign
        Keep a leading minus on station coordinates (the plain rule drops it).
    normalize_user_plan_key
        Lower-case the riders' plan IDs too, so that upper-case IDs reach
        their plan (the plain rule lower-cases the plans only).
    raw_namespace, analytics_namespace
        Catalog databases of the inputs and of the derived tables.
    min_trip_minutes
        Shortest trip kept in silver.
    served_scopes
        Countries the service serves; plans scoped elsewhere are out of scope.
    warehouse
        Root folder of the derived tables; ``None`` uses the session's
        ``spark.sql.warehouse.dir``.
    gold_partition_by
        Also split stored gold into one folder per value of this column
        (``"activity_date"`` once a day of gold fills a file).
    validate_first
        In strict mode, count malformed raw values in a separate pass before
        writing anything, so a bad value leaves every stored table as it was.
        Off by default: the build itself fails on the first malformed value,
        without the extra scan of the raw tables.
    """

    as_of: dt.date | None = None
    on_error: str = "raise"
    keep_sign: bool = False
    normalize_user_plan_key: bool = False
    raw_namespace: str = "raw"
    analytics_namespace: str = "analytics"
    min_trip_minutes: float = 2.0
    served_scopes: tuple[str, ...] = field(default=("France",))
    warehouse: str | None = None
    gold_partition_by: str | None = None
    validate_first: bool = False

    def __post_init__(self) -> None:
        if self.on_error not in ON_ERROR_MODES:
            raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {self.on_error!r}")

    def resolved(self) -> RunConfig:
        """The same settings with ``as_of`` fixed to a date."""
        if self.as_of is not None:
            return self
        return replace(self, as_of=dt.date.today())

    def table(self, name: str) -> str:
        """Qualified name of a derived table."""
        return f"{self.analytics_namespace}.{name}"
