"""Streaming jobs for trending recipes and search attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
    window,
)

from tallyard.functions import all_not_null
from tallyard.functions.dates import day_of, timestamp_to_utc_ntz
from tallyard.operators.incremental import (
    MergeOnReadTable,
    insert_new_facts,
    refresh_summary,
    get_matching_rows,
)
from tallyard.operators.ranking import first_per_key, top_n
from tallyard.operators.sequences import with_previous_non_null
from tallyard.plans.clicks.log import (
    CLICK_LOG,
    SEARCH,
    VIEW,
    filter_clicks_by_event,
    recipe_views,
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

TRENDING_WINDOW = "24 hours"
TRENDING_SLIDE = "6 hours"
TRENDING_TOP_N = 3
# Maximum time between a search and a view attributed to it.
SEARCH_ATTRIBUTION_WINDOW = "interval 30 minutes"

_SESSION_INCREMENTS_SCHEMA = (
    "window_start timestamp_ntz, recipe_id string, sessions bigint, batch int, day date"
)
_TOP_RECIPES_SCHEMA = (
    "window_start timestamp_ntz, place int, recipe_id string, sessions bigint, day date"
)
_SESSION_EVENT_SCHEMA = "session_id string, event_id bigint, event_timestamp timestamp_ntz, recipe_id string"
_SEARCH_SCHEMA = "search_event_id bigint, search_timestamp timestamp_ntz"


def follow_trending_recipes(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Maintain the top recipes by viewing sessions per 24-hour sliding window in ``leaders``.

    Streaming state tracks the sessions already counted, so each batch stores only per-recipe
    increments. Rows that arrive too late for any of their windows are quarantined in ``set_aside``.
    """
    increments = StoredTable(
        spark, f"{output}/gains", _SESSION_INCREMENTS_SCHEMA, "day"
    )
    top_recipes = StoredTable(
        spark, f"{output}/leaders", _TOP_RECIPES_SCHEMA, "day", summary=True
    )
    log_df = feed.read(spark, CLICK_LOG)
    views = recipe_views(log_df.filter(is_on_time() & all_not_null("session_id")))
    windowed_views = with_event_time(
        views["event_timestamp", "recipe_id", "session_id"], log_df
    ).select(
        window("event_time", TRENDING_WINDOW, TRENDING_SLIDE), "recipe_id", "session_id"
    )

    def process_batch(new_sessions: DataFrame, load: Load) -> None:
        batch_counts = (
            new_sessions.groupBy(
                timestamp_to_utc_ntz("window.start").alias("window_start"), "recipe_id"
            )
            .agg(count("*").alias("sessions"))
            .withColumns({"batch": lit(load.version), "day": day_of("window_start")})
        )
        refresh_summary(
            increments, top_recipes, batch_counts, load, _top_recipes_per_window
        )

    process_on_time_stream(
        feed, log_df, deduplicate_stream(windowed_views), output, process_batch
    )
    return top_recipes.read().drop("day")


def _top_recipes_per_window(gains: DataFrame) -> DataFrame:
    by_recipe = gains.groupBy("day", "window_start", "recipe_id")
    session_counts = by_recipe.agg(F.sum("sessions").alias("sessions"))
    return top_n(
        session_counts,
        ["window_start"],
        [desc("sessions"), "recipe_id"],
        TRENDING_TOP_N,
    )


def follow_search_attribution(
    spark: SparkSession, feed: Feed, output: str
) -> DataFrame:
    """Attribute each recipe view to the search that led to it, maintaining the result in ``views``.

    Views are written immediately and corrected if their search arrives later, so none are pending
    when the stream ends. A stream-stream join would instead pair every view with every recent
    search in its session.
    """
    events = StoredTable(
        spark, f"{output}/steps", f"{_SESSION_EVENT_SCHEMA}, day date", "day"
    )
    schema = f"{_SESSION_EVENT_SCHEMA}, {_SEARCH_SCHEMA}, day date"
    views = MergeOnReadTable(
        spark, f"{output}/views", schema, "day", _with_latest_search
    )

    def process_batch(log_df: DataFrame, load: Load) -> None:
        batch = insert_new_facts(events, _searches_and_views(log_df))
        insert_new_facts(
            views,
            _attribute_views(get_matching_rows(events, batch, ["day", "session_id"])),
        )

    feed.each_batch(feed.read(spark, CLICK_LOG), f"{output}/checkpoint", process_batch)
    return views.rows().drop("day")


def _with_latest_search(links: DataFrame) -> DataFrame:
    """Keep each view's latest attribution, since corrections always point to a later search."""
    view_keys = ["session_id", "event_id", "event_timestamp", "recipe_id"]
    return first_per_key(
        links, view_keys, [desc("search_timestamp"), desc("search_event_id")]
    )


def _searches_and_views(log_df: DataFrame) -> DataFrame:
    """Return search and view events with a ``day`` partition column.

    Searches have a null recipe ID and one row for each day their attribution window overlaps.
    """
    log_df = log_df.filter(is_on_time() & all_not_null("session_id"))
    is_search = col("event") == SEARCH
    event_ts = col("event_timestamp")
    last_day = day_of(
        when(is_search, event_ts + expr(SEARCH_ATTRIBUTION_WINDOW)).otherwise(event_ts)
    )
    return (
        filter_clicks_by_event(log_df, [SEARCH, VIEW], ["recipe_id"])
        .filter(is_search | all_not_null("recipe_id"))
        .withColumn("recipe_id", when(~is_search, col("recipe_id")))
        .withColumn("day", explode(array_distinct(array(day_of(event_ts), last_day))))
    )


def _attribute_views(events: DataFrame) -> DataFrame:
    is_view = col("recipe_id").isNotNull()
    search = when(~is_view, struct("event_id", "event_timestamp"))
    order_by = ["event_timestamp", is_view, "event_id"]
    events = materialize(events)
    in_window = col("search.event_timestamp") + expr(SEARCH_ATTRIBUTION_WINDOW) >= col(
        "event_timestamp"
    )
    return (
        with_previous_non_null(
            events, ["day", "session_id"], order_by, search, "search"
        )
        .filter(is_view)
        .withColumn("search_event_id", when(in_window, col("search.event_id")))
        .withColumn("search_timestamp", when(in_window, col("search.event_timestamp")))
    )


def stream_trending_recipes(spark: SparkSession, source: str) -> DataFrame:
    """Replay the click log and return the top recipes in each sliding window."""
    return replay(spark, source, CLICK_LOG, "received_at", follow_trending_recipes)


def stream_search_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Replay the click log and return each on-time recipe view with its attributed search."""
    return replay(spark, source, CLICK_LOG, "received_at", follow_search_attribution)
