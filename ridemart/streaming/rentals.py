"""Structured Streaming jobs over arriving raw trip rows.

Both jobs read a folder that receives raw trip files (Parquet, declared raw
schema, never inferred) and keep their progress in a checkpoint folder on
shared storage, so a restart resumes after the last committed micro-batch.

* :func:`start_silver_stream` cleans each arriving row by the silver rules on
  its own (a stateless filter and projection) and appends qualifying rows to a
  Parquet table through the file sink, whose commit log makes the output
  exactly-once: a restart loses and repeats no row, and an emitted row is
  never changed. Lateness plays no part, so no row is dropped for it.
* :func:`start_gold_stream` joins each micro-batch to the fixed dimensions
  and merges it into an :class:`~ridemart.streaming.ledger.ActivityLedger`
  tagged with the micro-batch ID. A late trip updates the gold row of its
  start day however old it is; the distinct-rider count stays exact because
  the ledger rebuilds a day's rows from all its rider contributions. A rerun
  of a micro-batch after a failure replaces that batch's rows. No streaming
  state store is used, so there is no state to expire and none that grows
  with the stream beyond the ledger itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemart.config import RunConfig
from ridemart.plans import gold as gold_plans
from ridemart.plans import silver
from ridemart.schemas import RAW_SCHEMAS, SILVER_COLUMNS
from ridemart.streaming.ledger import ActivityLedger

DIMENSIONS = ("user_accounts", "subscriptions", "bikes", "bike_stations", "cities")


@dataclass(frozen=True)
class StreamSettings:
    """How a stream runs.

    ``max_files_per_trigger`` bounds one micro-batch; ``available_now``
    processes what has arrived and stops (scheduled runs), otherwise the query
    runs continuously every ``processing_time``. ``file_glob`` limits the
    source folder to matching file names.
    """

    max_files_per_trigger: int | None = None
    available_now: bool = True
    processing_time: str = "1 minute"
    file_glob: str | None = None


def read_raw_rentals_stream(spark: SparkSession, source: str, settings: StreamSettings) -> DataFrame:
    """Raw trip rows as they arrive in ``source``, with the declared raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["bike_rentals"])
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(settings.max_files_per_trigger))
    if settings.file_glob:
        reader = reader.option("pathGlobFilter", settings.file_glob)
    return reader.parquet(source)


def with_trigger(writer, settings: StreamSettings):
    if settings.available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=settings.processing_time)


def start_silver_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    config: RunConfig | None = None,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Append the silver trips of arriving raw rows to the Parquet table at ``target``."""
    cfg = (config or RunConfig()).resolved()
    cleaned = silver.silver_bike_rentals(read_raw_rentals_stream(spark, source, settings), cfg)
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, settings).start()


def read_silver_stream_output(spark: SparkSession, target: str) -> DataFrame:
    """The rows a silver stream has committed to ``target`` (only committed files are read)."""
    return spark.read.parquet(target).select(*SILVER_COLUMNS["bike_rentals"])


def start_gold_stream(
    spark: SparkSession,
    source: str,
    dimensions: dict[str, DataFrame],
    ledger: ActivityLedger,
    checkpoint: str,
    config: RunConfig | None = None,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Keep ``ledger``'s gold current from arriving raw trip rows.

    ``dimensions`` maps the five dimension names to their silver tables
    (ideally the stored ones, which are read once per micro-batch).
    """
    cfg = (config or RunConfig()).resolved()
    missing = set(DIMENSIONS) - set(dimensions)
    if missing:
        raise ValueError(f"missing dimensions: {sorted(missing)}")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        trips = silver.silver_bike_rentals(batch, cfg)
        joined = gold_plans.joined_trips({**dimensions, "bike_rentals": trips}, cfg.normalize_user_plan_key)
        ledger.apply(joined, F.lit(batch_id).cast("bigint"))

    writer = (
        read_raw_rentals_stream(spark, source, settings)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, settings).start()
