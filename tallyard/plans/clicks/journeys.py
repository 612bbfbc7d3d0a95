"""Clickstream sequence analysis: funnels, visits, searches and recipe-to-recipe transitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    when,
)

from tallyard.functions.dates import day_of, week_of
from tallyard.functions.text import clean
from tallyard.operators.cohorts import explode_cohort_counts, cohort_counts
from tallyard.operators.events import split_visits
from tallyard.operators.graphs import page_rank
from tallyard.operators.payloads import with_payload_fields
from tallyard.operators.ranking import top_n
from tallyard.operators.sequences import with_previous_non_null
from tallyard.operators.skew import skew_join
from tallyard.plans.clicks.log import (
    ADD_TO_CART,
    CHECKOUT,
    CLICK_LOG,
    KEY_ACTIONS,
    PAYLOAD,
    SEARCH,
    VIEW,
    filter_clicks_by_event,
    read_click_log,
    recipe_views,
)
from tallyard.sources.readers import read_table
from tallyard.sources.scratch import materialize

_SESSION_TIME_COLUMNS = ["session_id", "event_timestamp"]


def session_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions per start day at each funnel step: search, view, add to cart and checkout.

    Avoids sorting events within a session. The first search and the last checkout give the widest
    window for the intermediate steps, so it is enough to compare the first view after that search
    with the last add-to-cart before that checkout.
    """
    event_time = col("event_timestamp")

    def timestamp_if(event: str, condition: Column | bool = True) -> Column:
        return when((col("event") == event) & condition, event_time)

    clicks = with_payload_fields(
        read_click_log(spark, source, _SESSION_TIME_COLUMNS), PAYLOAD, ["event"]
    )
    clicks = materialize(clicks.select(*_SESSION_TIME_COLUMNS, "event"))
    funnel_bounds = clicks.groupBy("session_id").agg(
        F.min(timestamp_if(SEARCH)).alias("search"),
        F.max(timestamp_if(CHECKOUT)).alias("checkout"),
    )
    sessions = (
        skew_join(clicks, funnel_bounds, ["session_id"])
        .groupBy("session_id", "search")
        .agg(
            day_of(F.min(event_time)).alias("start_day"),
            F.min(timestamp_if(VIEW, event_time > col("search"))).alias("view"),
            F.max(timestamp_if(ADD_TO_CART)).alias("cart"),
            F.max(timestamp_if(ADD_TO_CART, event_time < col("checkout"))).alias(
                "paid_cart"
            ),
        )
    )
    return sessions.groupBy("start_day").agg(
        count("*").alias("sessions"),
        count("search").alias("searched"),
        count("view").alias("viewed"),
        count_if(col("cart") > col("view")).alias("carted"),
        count_if(col("paid_cart") > col("view")).alias("checked_out"),
    )


def inactivity_visits(
    spark: SparkSession, source: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's clicks by inactivity gap, since session ids may never expire."""
    click_log = read_table(spark, source, CLICK_LOG)
    events = (
        click_log.select("user_id", "event_timestamp", "event_id").dropna().distinct()
    )
    return split_visits(events, "user_id", "event_timestamp", gap_minutes * 60)


def visitor_retention(spark: SparkSession, source: str, weeks: int = 8) -> DataFrame:
    """Compute weekly retention of shop users, cohorted by the week of their first key action."""
    click_log = read_click_log(spark, source, ["user_id", "event_timestamp"])
    week = week_of("event_timestamp").alias("event_week")
    activity = materialize(
        filter_clicks_by_event(click_log, KEY_ACTIONS)
        .select("user_id", week)
        .distinct()
    )
    user_cohorts = activity.groupBy("user_id").agg(
        F.min("event_week").alias("signup_week")
    )
    retention = explode_cohort_counts(cohort_counts(user_cohorts, activity, weeks))
    return retention.withColumnRenamed("signup_week", "first_week")


def search_term_report(spark: SparkSession, source: str) -> DataFrame:
    """Count searches, sessions and searches followed by a recipe view for each search term."""
    clicks = filter_clicks_by_event(
        read_click_log(spark, source, _SESSION_TIME_COLUMNS), [SEARCH, VIEW], ["query"]
    )
    events = clicks.select(
        *_SESSION_TIME_COLUMNS, "event_id", "event", clean("query").alias("term")
    )
    reverse_order = [
        desc_nulls_first(name) for name in events.drop("session_id").columns
    ]
    flagged_events = with_previous_non_null(
        materialize(events.distinct()),
        ["session_id"],
        reverse_order,
        col("event") == VIEW,
        "led_on",
    )
    return (
        flagged_events.filter((col("event") == SEARCH) & (col("term") != ""))
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            count_distinct("session_id").alias("sessions"),
            count_if("led_on").alias("followed_by_view"),
        )
    )


def viewed_next_recipes(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """Return the top next-viewed recipes for each recipe, with their share of its transitions."""
    transitions = materialize(_count_transitions(_read_session_views(spark, source)))
    totals = transitions.groupBy("recipe_id").agg(F.sum("moves").alias("all_moves"))
    share = (col("moves") / col("all_moves")).alias("move_share")
    return (
        top_n(transitions, ["recipe_id"], [desc("moves"), "next_recipe_id"], top)
        .join(totals, "recipe_id")
        .select("recipe_id", "place", "next_recipe_id", "moves", share)
    )


def recipe_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score viewed recipes with weighted PageRank on the recipe transition graph."""
    views = _read_session_views(spark, source)
    edges = materialize(_count_transitions(views).toDF("source", "target", "weight"))
    scores = page_rank(views.select("recipe_id").distinct(), edges, iterations, damping)
    return scores.withColumnRenamed("node", "recipe_id")


def _read_session_views(spark: SparkSession, source: str) -> DataFrame:
    views = recipe_views(read_click_log(spark, source, _SESSION_TIME_COLUMNS))
    return materialize(
        views.select(*_SESSION_TIME_COLUMNS, "event_id", "recipe_id").distinct()
    )


def _count_transitions(views: DataFrame) -> DataFrame:
    """Count direct in-session transitions from ``recipe_id`` to a different ``next_recipe_id``."""
    views = views.withColumnRenamed("recipe_id", "next_recipe_id")
    order_by = ["event_timestamp", "event_id", "next_recipe_id"]
    return (
        with_previous_non_null(
            views, ["session_id"], order_by, "next_recipe_id", "recipe_id"
        )
        .filter(col("recipe_id") != col("next_recipe_id"))
        .groupBy("recipe_id", "next_recipe_id")
        .agg(count("*").alias("moves"))
    )
