"""Click feed monitoring: delivery health and payload profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyard.functions.dates import SECONDS_PER_HOUR, day_of, elapsed_seconds
from tallyard.operators.payloads import json_type, explode_payload_entries
from tallyard.plans.clicks.log import CLICK_LOG, PAYLOAD, read_click_log
from tallyard.sources.readers import read_table


def delivery_health(
    spark: SparkSession, source: str, late_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count new, duplicate, late, future-dated and undated deliveries per arrival day."""
    log = read_table(spark, source, CLICK_LOG).withColumn(
        "received_day", day_of("received_at")
    )
    lag = elapsed_seconds("event_timestamp", "received_at")
    lag_metrics = [
        count_if(lag > late_seconds).alias("late"),
        count_if(lag < 0).alias("future_dated"),
        count_if(lag.isNull()).alias("undated"),
        F.max(lag).cast("double").alias("max_lag_seconds"),
    ]
    daily_stats = log.groupBy("received_day").agg(
        count("*").alias("deliveries"), *lag_metrics
    )
    first_arrivals = log.groupBy("event_id").agg(
        F.min("received_day").alias("received_day")
    )
    new_event_counts = first_arrivals.groupBy("received_day").agg(
        count("*").alias("new_events")
    )
    duplicate_count = (col("deliveries") - col("new_events")).alias("repeats")
    return (
        daily_stats.join(new_event_counts, "received_day", "left")
        .fillna(0, ["new_events"])
        .select(
            "received_day",
            "deliveries",
            "new_events",
            duplicate_count,
            *daily_stats.columns[2:]
        )
    )


def payload_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count deliveries per top-level payload key and value type, with first and last seen dates."""
    entries = explode_payload_entries(
        read_click_log(spark, source), PAYLOAD, "payload_key", "value"
    )
    return entries.groupBy(
        "payload_key", json_type(col("value")).alias("value_type")
    ).agg(
        count("*").alias("deliveries"),
        day_of(F.min("received_at")).alias("first_day"),
        day_of(F.max("received_at")).alias("last_day"),
    )
