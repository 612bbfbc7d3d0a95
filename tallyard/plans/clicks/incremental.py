"""Click rollups that are updated incrementally instead of being rebuilt.

Distinct counts are not additive across loads, so each job maintains narrow, deduplicated fact
tables partitioned by day. Each load is parsed once, only its new rows are inserted, and the affected
days are recomputed with plain counts. Pass ``since`` to skip scanning earlier arrivals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyard.functions import all_not_null
from tallyard.functions.dates import day_of, month_of, week_of
from tallyard.operators.incremental import (
    MergeOnReadTable,
    insert_new_facts,
    pending_loads,
    get_matching_rows,
)
from tallyard.plans.clicks.log import (
    EVENT_SCHEMA,
    KEY_ACTIONS,
    SEARCH,
    VIEW,
    filter_clicks_by_event,
    parse_clicks,
    read_click_log,
)
from tallyard.sources.scratch import scratch_path
from tallyard.sources.tables import StoredTable

_DAILY_TOTALS_SCHEMA = (
    "event_day date, num_events bigint, num_unique_sessions bigint, num_searches bigint, "
    "num_recipe_views bigint, last_load date"
)
_SESSIONS_SCHEMA = "session_id string, event_day date"
_ACTION_SCHEMA = "user_id bigint, event_date date, event_name string"
_ACTION_KEY = ["user_id", "event_date", "event_name"]


def daily_rollup_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Update the daily click totals with one load per arrival week, including late-arriving rows."""
    output = output or scratch_path(spark, "daily-totals")
    events = StoredTable(
        spark, f"{output}/events", f"{EVENT_SCHEMA}, event_day date", "event_day"
    )
    sessions = StoredTable(spark, f"{output}/sessions", _SESSIONS_SCHEMA, "event_day")
    totals = StoredTable(
        spark, f"{output}/totals", _DAILY_TOTALS_SCHEMA, "event_day", summary=True
    )

    def parse(log: DataFrame) -> DataFrame:
        clicks = parse_clicks(log.filter(all_not_null("event_timestamp")))
        return clicks.select(*events.schema.names, "load")

    log = read_click_log(spark, source)
    for load, clicks in pending_loads(
        log, "received_at", week_of, totals, parse, since
    ):
        affected_days = insert_new_facts(events, clicks).partitions
        insert_new_facts(sessions, clicks)
        loads = totals.read(affected_days)["event_day", "last_load"].union(
            clicks["event_day", "load"]
        )
        totals.replace(
            affected_days,
            _daily_totals(
                events.read(affected_days), sessions.read(affected_days), loads
            ),
            load,
        )
    return totals.read()


def key_action_rollup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    actions: Sequence[str] = KEY_ACTIONS,
    since: date | None = None,
) -> DataFrame:
    """Update each user's daily key action counts with one load per arrival month.

    Completed loads are not reprocessed, so changing ``actions`` requires a new ``output``.
    """
    output = output or scratch_path(spark, "key-actions")
    events = StoredTable(
        spark, f"{output}/events", f"{_ACTION_SCHEMA}, event_id bigint", "event_date"
    )
    schema = f"{_ACTION_SCHEMA}, actions bigint, created_at timestamp_ntz"
    rollup = MergeOnReadTable(
        spark, f"{output}/rollup", schema, "event_date", _latest_counts
    )

    def parse(log: DataFrame) -> DataFrame:
        return (
            filter_clicks_by_event(
                log.filter(all_not_null("user_id", "event_timestamp")), actions
            )
            .withColumns(
                {"event_date": day_of("event_timestamp"), "event_name": col("event")}
            )
            .select(
                *events.schema.names, col("received_at").alias("created_at"), "load"
            )
        )

    log = read_click_log(spark, source)
    for load, clicks in pending_loads(
        log, "received_at", month_of, rollup, parse, since
    ):
        affected_events = get_matching_rows(
            events, insert_new_facts(events, clicks), _ACTION_KEY
        )
        counts = affected_events.groupBy(*_ACTION_KEY).agg(count("*").alias("actions"))
        rollup.upsert(counts.unionByName(clicks, allowMissingColumns=True), load)
    return rollup.rows()


def _daily_totals(
    events: DataFrame, sessions: DataFrame, loads: DataFrame
) -> DataFrame:
    facts = (
        events.drop("session_id").unionByName(sessions, True).unionByName(loads, True)
    )
    return facts.groupBy("event_day").agg(
        count("event_timestamp").alias("num_events"),
        count("session_id").alias("num_unique_sessions"),
        count_if(col("event") == SEARCH).alias("num_searches"),
        count_if(col("event") == VIEW).alias("num_recipe_views"),
        F.max("last_load").alias("last_load"),
    )


def _latest_counts(versions: DataFrame) -> DataFrame:
    """Merge row versions, given that counts never decrease and ``created_at`` never increases."""
    return versions.groupBy(*_ACTION_KEY).agg(
        F.max("actions").alias("actions"), F.min("created_at").alias("created_at")
    )
