"""Streaming versions of the click rollups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, try_divide

from tallyard.functions import all_not_null
from tallyard.functions.dates import day_of
from tallyard.functions.numbers import rounded_ratio
from tallyard.operators.events import combine_sessions, daily_sessions
from tallyard.operators.incremental import (
    Batch,
    MergeOnReadTable,
    insert_new_facts,
    append_once,
    append_sum_corrections,
    get_matching_rows,
)
from tallyard.operators.ranking import most_frequent_items
from tallyard.plans.clicks.log import (
    CLICK_LOG,
    ENVELOPE_COLUMNS,
    EVENT_SCHEMA,
    PAYLOAD_FIELDS,
    parse_clicks,
    session_counters,
)
from tallyard.sources.feeds import Feed
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import Load, StoredTable
from tallyard.streaming.lateness import (
    deduplicate_stream,
    process_on_time_stream,
    is_on_time,
    with_event_time,
)
from tallyard.streaming.replay import replay

_DATED_EVENTS_SCHEMA = f"{EVENT_SCHEMA}, event_day date"
_SESSIONS_SCHEMA = (
    "event_day date, session_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "session_length_in_seconds bigint, num_search_events bigint, num_recipe_views bigint"
)
# Each session's contribution to the daily totals. The ratio is a decimal so that corrections cancel
# it exactly.
_SESSION_CONTRIBUTIONS_SCHEMA = (
    "event_day date, session_id string, sessions bigint, seconds bigint, ratios bigint, "
    "ratio decimal(28,15)"
)
_ROLLUP_SCHEMA = (
    "event_day date, num_unique_sessions bigint, avg_session_length double, "
    "avg_search_to_recipe double, top_recipe_id string"
)


def deduplicate_on_time_events(log_df: DataFrame) -> DataFrame:
    """Deduplicate a stream's on-time events and add ``event_day``."""
    clicks = parse_clicks(log_df.filter(is_on_time())).select(
        *ENVELOPE_COLUMNS, *PAYLOAD_FIELDS
    )
    events = deduplicate_stream(with_event_time(clicks, log_df)).drop("event_time")
    return events.withColumn("event_day", day_of("event_timestamp"))


def follow_events(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Append distinct events to ``events``; quarantine undated or late rows in ``set_aside``."""
    events = StoredTable(spark, f"{output}/events", _DATED_EVENTS_SCHEMA, "event_day")
    log_df = feed.read(spark, CLICK_LOG)
    process_on_time_stream(
        feed,
        log_df,
        deduplicate_on_time_events(log_df),
        output,
        partial(append_once, events),
    )
    return events.read().drop("event_day")


def follow_sessions(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Maintain each session's daily duration and event counts in ``sessions``.

    New events are merged into their sessions immediately, so incomplete days need no final flush.
    Rows with no timestamp or beyond the allowed lateness are quarantined in ``set_aside``.
    """
    counters = session_counters()
    merge_fn = partial(combine_sessions, session="session_id", counts=list(counters))
    table = MergeOnReadTable(
        spark, f"{output}/sessions", _SESSIONS_SCHEMA, "event_day", merge_fn
    )

    def process_batch(events: DataFrame, load: Load) -> None:
        table.upsert(
            daily_sessions(events, "session_id", "event_timestamp", counters), load
        )

    log_df = feed.read(spark, CLICK_LOG)
    process_on_time_stream(
        feed, log_df, deduplicate_on_time_events(log_df), output, process_batch
    )
    return table.rows()


def follow_daily_rollup(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Maintain the daily click rollup in ``rollup``, correcting past days for late rows.

    Lateness is unbounded, so a watermark could never evict streaming state. Events are stored in a
    table partitioned by day instead. Each batch recomputes only the sessions it affects and
    corrects their contributions to the daily totals.
    """
    events = StoredTable(spark, f"{output}/events", _DATED_EVENTS_SCHEMA, "event_day")
    contributions = StoredTable(
        spark, f"{output}/session_shares", _SESSION_CONTRIBUTIONS_SCHEMA, "event_day"
    )
    rollup = StoredTable(
        spark, f"{output}/rollup", _ROLLUP_SCHEMA, "event_day", summary=True
    )
    session_keys = ["event_day", "session_id"]

    def process_batch(log_df: DataFrame, load: Load) -> None:
        if rollup.has(load):
            return
        batch = insert_new_facts(
            events, parse_clicks(log_df.filter(all_not_null("event_timestamp")))
        )
        days = batch.partitions
        recomputed_df = materialize(
            _session_contributions(get_matching_rows(events, batch, session_keys))
        )
        append_sum_corrections(contributions, Batch(recomputed_df, days), session_keys)
        rollup.replace(
            days,
            _aggregate_daily_rollup(contributions.read(days), events.read(days)),
            load,
        )

    feed.each_batch(feed.read(spark, CLICK_LOG), f"{output}/checkpoint", process_batch)
    return rollup.read()


def _session_contributions(events: DataFrame) -> DataFrame:
    ratio = col("num_search_events") / col("num_recipe_views")
    return daily_sessions(
        events, "session_id", "event_timestamp", session_counters()
    ).select(
        "event_day",
        "session_id",
        lit(1).alias("sessions"),
        col("session_length_in_seconds").alias("seconds"),
        ratio.isNotNull().cast("int").alias("ratios"),
        ratio.cast("decimal(28,15)").alias("ratio"),
    )


def _aggregate_daily_rollup(contributions: DataFrame, events: DataFrame) -> DataFrame:
    daily_df = contributions.groupBy("event_day").agg(
        F.sum(nvl2("session_id", "sessions", lit(0))).alias("num_unique_sessions"),
        rounded_ratio(F.sum("seconds"), F.sum("sessions")).alias("avg_session_length"),
        try_divide(F.sum("ratio").cast("double"), F.sum("ratios")).alias(
            "avg_search_to_recipe"
        ),
    )
    top_recipes = most_frequent_items(events, ["event_day"], "recipe_id")
    return daily_df.join(
        top_recipes.withColumnRenamed("recipe_id", "top_recipe_id"), "event_day"
    )


def stream_unpack_events(spark: SparkSession, source: str) -> DataFrame:
    """Replay the click log and return the distinct on-time events."""
    return replay(spark, source, CLICK_LOG, "received_at", follow_events)


def stream_session_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Replay the click log and return daily session metrics for on-time events."""
    return replay(spark, source, CLICK_LOG, "received_at", follow_sessions)


def stream_daily_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Replay the click log and return the daily click rollup."""
    return replay(spark, source, CLICK_LOG, "received_at", follow_daily_rollup)
