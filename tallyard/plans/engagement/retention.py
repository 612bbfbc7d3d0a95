"""Retention by signup week."""

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from tallyard.functions import all_not_null
from tallyard.functions.dates import start_of_day, today, week_of, week_start
from tallyard.functions.numbers import rounded_ratio
from tallyard.operators.cohorts import (
    active_weeks,
    explode_cohort_counts,
    cohort_counts,
)
from tallyard.operators.ranking import first_per_key
from tallyard.plans.period import LAST_DAY
from tallyard.plans.snapshots.accounts import distinct_users, owner_plan_records
from tallyard.sources.readers import read_tables
from tallyard.sources.reports import write_report

LOOKBACK_DAYS = 90
MAX_RETENTION_WEEK = 12


def run_weekly_retention(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    day: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Write the cohort retention matrix for recent signups as of ``day`` (default: today)."""
    users, actions = read_tables(spark, source, "app_user", "event_rollup_table")
    matrix = build_retention_matrix(users, actions, day or today(), lookback_days)
    return write_report(matrix, output, ["signup_week"])


def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return the cohort retention matrix as of the last day of the reporting period."""
    return run_weekly_retention(spark, source, day=LAST_DAY)


def build_retention_matrix(
    users: DataFrame,
    actions: DataFrame,
    day: date,
    lookback_days: int = LOOKBACK_DAYS,
    weeks: int = MAX_RETENTION_WEEK,
    first_weekday: int = calendar.SUNDAY,
) -> DataFrame:
    """Compute each weekly cohort's size and the percentage active in each week since signup.

    Includes signups and actions recorded in or after the week ``lookback_days`` before ``day``.
    Future weeks are reported as 0.
    """
    start = lookback_start(day, lookback_days, first_weekday)
    cohort_users = signups(filter_recorded_since(users, start), first_weekday)
    activity = weekly_activity(filter_recorded_since(actions, start), first_weekday)
    active_pcts = transform(
        "active", lambda active_count: rounded_ratio(active_count * 100, "cohort_size")
    )
    counts = cohort_counts(cohort_users, activity, weeks).withColumn(
        "percents", active_pcts
    )
    week_exprs = [
        f"percents[{week}] as active_week_{week}" for week in range(weeks + 1)
    ]
    return counts.selectExpr("signup_week", "cohort_size", *week_exprs)


def cohort_activity(
    spark: SparkSession, source: str, day: date = LAST_DAY
) -> DataFrame:
    """Return each recent user's active weeks and weeks since signup, including inactive users."""
    tables = read_tables(spark, source, "app_user", "event_rollup_table")
    users, actions = [
        filter_recorded_since(table, lookback_start(day)) for table in tables
    ]
    return active_weeks(signups(users), weekly_activity(actions))


def retention_by_plan(
    spark: SparkSession, source: str, day: date = LAST_DAY
) -> DataFrame:
    """Compute weekly retention for recent signups, segmented by each user's first plan."""
    users, actions, databases, billing = read_tables(
        spark, source, "app_user", "event_rollup_table", "hosted_databases", "billing"
    )
    plan_records = owner_plan_records(billing, databases)
    first_plans = first_per_key(plan_records, ["user_id"], ["updated_at", "billing_id"])
    cohort_users = signups(filter_recorded_since(users, lookback_start(day))).join(
        first_plans.select("user_id", col("plan").alias("first_plan")),
        "user_id",
        "left",
    )
    counts = cohort_counts(
        cohort_users,
        weekly_activity(actions),
        MAX_RETENTION_WEEK,
        split_by=["first_plan"],
    )
    active_pct = (100 * col("active_users") / col("cohort_size")).alias("active_pct")
    return explode_cohort_counts(counts).select(
        "signup_week",
        "first_plan",
        "week_num",
        "cohort_size",
        "active_users",
        active_pct,
    )


def lookback_start(
    day: date, lookback_days: int = LOOKBACK_DAYS, first_weekday: int = calendar.SUNDAY
) -> date:
    return week_start(day - timedelta(lookback_days), first_weekday)


def filter_recorded_since(df: DataFrame, start: date) -> DataFrame:
    return df.filter(col("created_at") >= start_of_day(start))


def signups(users: DataFrame, first_weekday: int = calendar.SUNDAY) -> DataFrame:
    return distinct_users(
        users, week_of("created_at", first_weekday).alias("signup_week")
    )


def weekly_activity(
    actions: DataFrame, first_weekday: int = calendar.SUNDAY
) -> DataFrame:
    """Return ``user_id`` and ``event_week`` for each action with a non-null user and event date."""
    valid_actions = actions.filter(all_not_null("user_id", "event_date"))
    return valid_actions.select(
        "user_id", week_of("event_date", first_weekday).alias("event_week")
    )
