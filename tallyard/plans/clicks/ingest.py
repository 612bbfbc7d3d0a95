"""Ingestion of click files from the landing zone into the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, lit

from tallyard.functions.dates import day_of
from tallyard.operators.incremental import append_once
from tallyard.operators.payloads import json_type, with_payload_fields
from tallyard.operators.validation import first_failed_check
from tallyard.plans.clicks.log import CLICK_LOG, PAYLOAD
from tallyard.sources.feeds import Feed
from tallyard.sources.schemas import SCHEMAS
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import Load, StoredTable

LOADED = "loaded"


def ingest_click_files(
    spark: SparkSession, feed: Feed, table_path: str, quarantine_path: str
) -> DataFrame:
    """Ingest new JSON Lines files and return a summary of all rows stored so far.

    Valid rows go to ``table_path``, partitioned by event day, and invalid rows to
    ``quarantine_path`` with a rejection reason. Rows are neither modified nor deduplicated. The
    summary counts the stored rows by arrival day and outcome.
    """
    schema = SCHEMAS[CLICK_LOG]
    events = StoredTable(spark, table_path, f"{schema}, event_day date", "event_day")
    rejects = StoredTable(
        spark, quarantine_path, f"{schema}, raw_line string, reason string", "reason"
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        validated = materialize(validate_deliveries(batch_df))
        is_valid = col("reason").isNull()
        append_once(events, validated.filter(is_valid), load)
        append_once(rejects, validated.filter(~is_valid), load)

    reader = feed.reader(spark, f"{schema}, raw_line string")
    raw_df = reader.json(feed.landing, columnNameOfCorruptRecord="raw_line")
    feed.each_batch(raw_df, f"{table_path}/checkpoint", write_batch)
    return summarise_ingest_outcomes(events.read(), rejects.read())


def validate_deliveries(raw_df: DataFrame) -> DataFrame:
    """Add ``event_day`` and a rejection ``reason``, which is null for valid rows."""
    reason = first_failed_check(
        {
            "unreadable_line": col("raw_line").isNotNull(),
            "no_timestamp": col("event_timestamp").isNull(),
            "no_session": col("session_id").isNull(),
            "bad_payload": ~col("is_object"),
            "no_event": json_type(col("event")) != "string",
        }
    )
    return with_payload_fields(raw_df, PAYLOAD, ["event"], "variant").select(
        *raw_df.columns,
        day_of("event_timestamp").alias("event_day"),
        reason.alias("reason"),
    )


def summarise_ingest_outcomes(events: DataFrame, rejects: DataFrame) -> DataFrame:
    stored = events.unionByName(rejects, allowMissingColumns=True)
    outcome = coalesce("reason", lit(LOADED)).alias("outcome")
    return stored.groupBy(day_of("received_at").alias("received_day"), outcome).agg(
        count("*").alias("deliveries"),
        count_distinct("event_id").alias("event_ids"),
        F.sum(coalesce(length(PAYLOAD), lit(0))).alias("payload_chars"),
    )
