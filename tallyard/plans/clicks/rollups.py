"""Event, session and daily rollups of raw clicks."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, grouping, lit, struct, when

from tallyard.functions import all_not_null
from tallyard.functions.dates import second_boundaries_between, day_of
from tallyard.functions.numbers import rounded_ratio
from tallyard.operators.events import daily_sessions, unpack
from tallyard.operators.payloads import may_contain_text
from tallyard.operators.ranking import top_n
from tallyard.plans.clicks.log import (
    ENVELOPE_COLUMNS,
    PAYLOAD_FIELDS,
    PAYLOAD,
    deduplicate_dated_events,
    parse_clicks,
    read_click_log,
    session_counters,
)
from tallyard.sources.readers import read_table
from tallyard.sources.reports import write_report
from tallyard.sources.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


def unpack_events(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated events with their name, recipe id and delivery count."""
    return unpack(
        read_click_log(spark, source), PAYLOAD, PAYLOAD_FIELDS, ENVELOPE_COLUMNS
    ).drop("invalid")


def session_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute start, end, duration, search count and recipe view count per day and session."""
    events = deduplicate_dated_events(parse_clicks(read_click_log(spark, source)))
    return daily_sessions(events, "session_id", "event_timestamp", session_counters())


def daily_event_rollup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    with_names: bool = False,
) -> DataFrame:
    """Write the daily session count, mean session length and search-to-view ratio, and top recipe.

    Payloads that are not JSON objects are treated as unnamed events; their count is logged.
    """
    recipes = read_table(spark, source, "recipe") if with_names else None
    events = unpack(
        read_click_log(spark, source), PAYLOAD, PAYLOAD_FIELDS, ENVELOPE_COLUMNS
    )
    daily_stats, metrics = materialize_with_metrics(
        _aggregate_by_day(events, col("invalid")), invalid=F.sum("invalid")
    )
    invalid_count = metrics["invalid"] or 0
    logger.log(
        logging.WARNING if invalid_count else logging.INFO,
        "invalid payloads: %d",
        invalid_count,
    )
    return write_report(
        _join_top_recipe_names(daily_stats, recipes), output, ["event_day"]
    )


def daily_event_rollup_named(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the daily rollup with the top recipe's name, dropping days with an unknown recipe."""
    return daily_event_rollup(spark, source, output, with_names=True)


def build_daily_rollup(
    events: DataFrame, recipes: DataFrame | None = None
) -> DataFrame:
    """Aggregate deduplicated events by day, keeping days where any event has a recipe id.

    Events with a null session id form one group per day, which is included in the averages but
    not in the session count.
    """
    daily_stats = _aggregate_by_day(events, lit(0))
    return _join_top_recipe_names(
        daily_stats if recipes is None else materialize(daily_stats), recipes
    )


def _aggregate_by_day(events: DataFrame, invalid_count: Column) -> DataFrame:
    """Return one row per day, including a null day. Aggregates sessions and recipes in one pass."""
    event_time = col("event_timestamp")
    event_count = col("mentions")
    searches, views = (
        F.sum(when(condition, 1)) for condition in session_counters().values()
    )
    grouping_sets = [["event_day", "session_id"], ["event_day", "recipe_id"]]
    group_stats = (
        events.withColumn("event_day", day_of(event_time))
        .groupingSets(grouping_sets, "event_day", "session_id", "recipe_id")
        .agg(
            (grouping("session_id") == 0).alias("is_session"),
            second_boundaries_between(F.min(event_time), F.max(event_time)).alias(
                "seconds"
            ),
            (searches / views).alias("ratio"),
            F.sum(invalid_count).alias("invalid"),
            count("*").alias("mentions"),
        )
    )

    def get_session_metric(name: str) -> Column:
        return when(col("is_session"), col(name))

    session_seconds = get_session_metric("seconds")
    recipe_sort_key = when(all_not_null("recipe_id"), struct(-event_count, "recipe_id"))
    return group_stats.groupBy("event_day").agg(
        count("session_id").alias("num_unique_sessions"),
        rounded_ratio(F.sum(session_seconds), count(session_seconds)).alias(
            "avg_session_length"
        ),
        avg(get_session_metric("ratio")).alias("avg_search_to_recipe"),
        F.min(recipe_sort_key)["recipe_id"].alias("top_recipe_id"),
        F.sum(get_session_metric("invalid")).alias("invalid"),
    )


def _join_top_recipe_names(
    daily_stats: DataFrame, recipes: DataFrame | None
) -> DataFrame:
    rollup = daily_stats.filter(all_not_null("event_day", "top_recipe_id")).drop(
        "invalid"
    )
    if recipes is None:
        return rollup
    joined = rollup.join(recipes, col("top_recipe_id") == col("recipe_id"))
    return joined.select(*rollup.columns, "recipe_name")


def daily_top_recipes(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """Return each day's top recipes, including ties, with their event counts, shares and names."""
    recipe_names = read_table(spark, source, "recipe").select(
        "recipe_id", "recipe_name"
    )
    click_log = read_click_log(spark, source).filter(
        may_contain_text(PAYLOAD, ["recipe_id"])
    )
    events = deduplicate_dated_events(parse_clicks(click_log)).filter(
        all_not_null("recipe_id")
    )
    counts = materialize(
        events.groupBy("event_day", "recipe_id").agg(count("*").alias("num_events"))
    )
    totals = counts.groupBy("event_day").agg(F.sum("num_events").alias("day_events"))
    top_recipes = top_n(
        counts, ["event_day"], [desc("num_events")], top, "day_rank", keep_ties=True
    )
    share = (col("num_events") / col("day_events")).alias("day_share")
    return (
        top_recipes.join(totals, "event_day")
        .join(recipe_names, "recipe_id", "left")
        .select(
            "event_day", "recipe_id", "recipe_name", "num_events", "day_rank", share
        )
    )
