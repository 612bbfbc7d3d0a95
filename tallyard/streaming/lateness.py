"""Late data handling for the click streams. The allowed lateness determines state retention."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tallyard.functions.dates import (
    SECONDS_PER_DAY,
    elapsed_seconds,
    utc_ntz_to_timestamp,
)
from tallyard.operators.incremental import append_once
from tallyard.plans.clicks.log import CLICK_LOG
from tallyard.sources.feeds import BatchHandler, Feed
from tallyard.sources.folders import Folder
from tallyard.sources.schemas import SCHEMAS
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import Load, StoredTable

ALLOWED_LATENESS_SECONDS = SECONDS_PER_DAY

_QUARANTINE_SCHEMA = f"{SCHEMAS[CLICK_LOG]}, reason string"


def is_on_time() -> Column:
    """Return whether an event arrived within the allowed lateness; false for null timestamps."""
    lag = elapsed_seconds("event_timestamp", "received_at")
    return coalesce(lag <= ALLOWED_LATENESS_SECONDS, lit(False))


def with_event_time(clicks: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add ``event_time`` to on-time ``clicks``, with a watermark that drops none of them.

    Client clocks can run ahead, and one future-dated event would advance a plain watermark past
    events that have yet to arrive. Spark uses the minimum of multiple watermarks, so a second one
    on the arrival times in the raw ``log_df`` caps the first. That branch emits no rows.
    """
    # Add one second, because a row exactly at the watermark is already considered late.
    delay = f"{ALLOWED_LATENESS_SECONDS + 1} seconds"
    events = clicks.withColumn("event_time", utc_ntz_to_timestamp("event_timestamp"))
    arrivals = log_df.filter(is_on_time()).select(
        utc_ntz_to_timestamp("received_at").alias("event_time")
    )
    watermark_df = arrivals.withWatermark("event_time", delay).filter(
        col("event_time").isNull()
    )
    return events.withWatermark("event_time", delay).unionByName(
        watermark_df, allowMissingColumns=True
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream, emitting each row in the batch where it first appears.

    ``dropDuplicates`` would send all copies of a row to one task. Partial aggregation merges them
    before the shuffle; a row is new if the first batch that contained it is also the latest.
    """
    timestamped_df = stream_df.withColumn("_batch", current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("_new")
        .drop("_new")
    )


def process_on_time_stream(
    feed: Feed,
    log_df: DataFrame,
    stream_df: DataFrame,
    output: str,
    handler: BatchHandler,
) -> None:
    """Pass the watermarked ``stream_df`` to ``handler`` and quarantine dropped ``log_df`` rows.

    Dropped rows are written to ``set_aside`` with a reason: ``undated``, ``late``, or
    ``out_of_order`` for an on-time row whose file arrived after the watermark had passed it.
    """
    spark = log_df.sparkSession
    checkpoint = f"{output}/checkpoint"
    quarantine = StoredTable(spark, f"{output}/set_aside", _QUARANTINE_SCHEMA, "reason")

    def route_batch(batch_df: DataFrame, load: Load) -> None:
        watermark = _late_event_watermark(
            Folder(spark, f"{checkpoint}/offsets"), load.version
        )
        reason = (
            when(col("result").isNotNull(), "none")
            .when(col("event_timestamp").isNull(), "undated")
            .when(~is_on_time(), "late")
            .when(utc_ntz_to_timestamp("event_timestamp") <= watermark, "out_of_order")
        )
        # Evaluating a batch commits the streaming state, so it must be evaluated exactly once.
        batch_df = materialize(
            batch_df.withColumn("reason", reason).dropna(subset="reason")
        )
        append_once(quarantine, batch_df.filter(col("result").isNull()), load)
        handler(batch_df.filter(col("result").isNotNull()).select("result.*"), load)

    results = stream_df.select(struct("*").alias("result"))
    feed.each_batch(
        results.unionByName(log_df, allowMissingColumns=True), checkpoint, route_batch
    )


def _late_event_watermark(offsets_dir: Folder, batch_id: int) -> Column:
    """Return Spark's cutoff for dropping late rows in a batch: the previous batch's watermark."""
    if batch_id == 0:
        return timestamp_millis(lit(0))
    _, metadata, *_ = offsets_dir.read_text(str(batch_id - 1)).splitlines()
    return timestamp_millis(lit(json.loads(metadata)["batchWatermarkMs"]))
