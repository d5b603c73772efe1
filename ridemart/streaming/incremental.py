"""Gold refreshed batch by batch as trip rows load, instead of rebuilt whole.

A *batch* is every raw trip row loaded on one calendar date (``loaded_at`` in
the session time zone). Batches are applied in date order to an
:class:`~ridemart.streaming.ledger.ActivityLedger` tagged with the load date
and keeping history, so the gold table as it stood after any batch stays
readable (:meth:`IncrementalGold.gold_after`). Late rows change the rows of
their start day, however old.

A *run* applies every pending batch, or the next ``dates_per_run`` of them,
in one Spark pass; the state after a run is the same as applying its batches
one at a time, because each row carries its batch date. The last batch date is
committed in one step with the rows, so a run that stops before leaves nothing
behind and is simply repeated. The next run resumes with the last committed
date, of which more rows may have loaded since: applying a batch again replaces
that batch's rows, so nothing is counted twice.

Finding the pending dates collects the distinct load dates, one value per
calendar day, which stays small whatever the data size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.config import RunConfig
from ridemart.plans import gold as gold_plans
from ridemart.plans import silver
from ridemart.streaming.ledger import ActivityLedger

LOAD_DATE = "load_date"


def load_dates(raw_rentals: DataFrame) -> list[dt.date]:
    """Calendar dates on which raw trip rows loaded, in order."""
    rows = raw_rentals.select(F.to_date("loaded_at").alias(LOAD_DATE)).distinct().orderBy(LOAD_DATE).collect()
    return [r[LOAD_DATE] for r in rows if r[LOAD_DATE] is not None]


@dataclass
class IncrementalGold:
    """Stored gold kept current from daily batches of raw trip rows.

    ``dimensions`` maps the five dimension names to their silver tables.
    """

    spark: SparkSession
    root: str
    dimensions: dict[str, DataFrame]
    config: RunConfig | None = None

    def __post_init__(self) -> None:
        self.config = (self.config or RunConfig()).resolved()
        self.ledger = ActivityLedger(self.spark, self.root, tag=LOAD_DATE, keep_history=True)

    def last_committed(self) -> dt.date | None:
        done = self.ledger.notes.get("last_date")
        return dt.date.fromisoformat(done) if done else None

    def apply(self, raw_rentals: DataFrame, dates: Sequence[dt.date]) -> None:
        """Apply the batches of ``dates`` (in one pass) and commit them."""
        if not dates:
            return
        lo, hi = min(dates), max(dates)
        day = F.to_date("loaded_at")
        rows = raw_rentals.where(
            (F.col("loaded_at") >= F.lit(str(lo)).cast("timestamp"))
            & (F.col("loaded_at") < F.lit(str(hi + dt.timedelta(days=1))).cast("timestamp"))
        ).where(day.isin(list(dates)))
        trips = silver.silver_bike_rentals(rows.withColumn(LOAD_DATE, day), self.config, carry=[LOAD_DATE])
        joined = gold_plans.joined_trips(
            {**self.dimensions, "bike_rentals": trips}, self.config.normalize_user_plan_key, carry=[LOAD_DATE]
        )
        self.ledger.apply(joined, F.col(LOAD_DATE), last_date=str(max([hi, *filter(None, [self.last_committed()])])))

    def refresh(
        self, raw_rentals: DataFrame, through: dt.date | None = None, dates_per_run: int | None = None
    ) -> DataFrame:
        """Apply every batch from the last committed one on (up to ``through``); return gold.

        The last committed date is applied again, since more of its rows may have loaded after that run.

        ``dates_per_run`` splits the pending batches into runs of that many
        dates (all in one run by default).
        """
        done = self.last_committed()
        pending = [d for d in load_dates(raw_rentals) if (done is None or d >= done) and (through is None or d <= through)]
        step = dates_per_run or max(len(pending), 1)
        for i in range(0, len(pending), step):
            self.apply(raw_rentals, pending[i : i + step])
        return self.gold()

    def gold(self) -> DataFrame:
        return self.ledger.gold()

    def gold_after(self, date: dt.date) -> DataFrame:
        """Gold as it stood after the batch of ``date``."""
        return self.ledger.gold_as_of(date)
