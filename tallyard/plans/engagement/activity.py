"""User activity metrics: active users, growth accounting, activation and usage by plan."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    lag,
    last,
    lead,
    least,
    sequence,
    struct,
    try_divide,
)

from tallyard.functions import all_not_null
from tallyard.functions.dates import SECONDS_PER_HOUR, day_of, elapsed_seconds, week_of
from tallyard.operators.populations import daily_population_counts
from tallyard.operators.quantiles import exact_median
from tallyard.operators.ranking import first_per_key
from tallyard.operators.skew import skew_join
from tallyard.plans.engagement.retention import weekly_activity
from tallyard.plans.period import FIRST_DAY, LAST_DAY
from tallyard.plans.snapshots.accounts import (
    latest_first,
    non_staff_users,
    owner_plan_records,
    staff_ids,
)
from tallyard.sources.readers import read_table, read_tables
from tallyard.sources.scratch import materialize

WINDOW_DAYS = (1, 7, 28)


def rolling_active_users(
    spark: SparkSession,
    source: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for each day, excluding staff.

    Each active day starts an interval that ends when the window expires or on the user's next
    active day. A user's intervals never overlap, so counting them gives a distinct user count.
    """
    actions, users = read_tables(spark, source, "event_rollup_table", "app_user")
    day = col("event_date")
    active_days = (
        actions.filter(day.between(first_day - timedelta(max(WINDOW_DAYS)), last_day))
        .filter(all_not_null("user_id"))
        .select("user_id", day)
        .distinct()
        .join(staff_ids(users), "user_id", "left_anti")
        .withColumn(
            "next_day", lead(day).over(Window.partitionBy("user_id").orderBy(day))
        )
    )
    intervals = {
        f"active_{n}d": (day, least("next_day", date_add(day, n))) for n in WINDOW_DAYS
    }
    counts = daily_population_counts(active_days, [], intervals, first_day, last_day)
    return counts.withColumn("stickiness", try_divide("active_1d", "active_28d"))


def growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Split weekly active users into new, retained and returning, and count churned users."""
    activity = weekly_activity(
        read_table(spark, source, "event_rollup_table")
    ).distinct()
    week = col("event_week")
    prev_value = col("before")
    counts = materialize(
        activity.withColumn(
            "before", lag(week).over(Window.partitionBy("user_id").orderBy(week))
        )
        .groupBy(week.alias("week_start"))
        .agg(
            count("*").alias("active_users"),
            count_if(prev_value.isNull()).alias("new_users"),
            count_if(prev_value == date_sub(week, 7)).alias("retained_users"),
            count_if(prev_value < date_sub(week, 7)).alias("returning_users"),
        )
    )
    week_sequence = sequence(
        F.min("week_start"), F.max("week_start"), expr("interval 7 days")
    )
    week_spine = counts.select(week_sequence.alias("weeks")).select(
        explode("weeks").alias("week_start")
    )
    prev_week_counts = counts.selectExpr(
        "week_start + 7 as week_start", "active_users as before"
    )
    return (
        week_spine.join(counts, "week_start", "left")
        .join(prev_week_counts, "week_start", "left")
        .fillna(0)
        .select(
            *counts.columns, (prev_value - col("retained_users")).alias("lost_users")
        )
    )


def activation_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count signups, confirmations and activations per signup week, with median hours to activate.

    A user is activated if they are confirmed and created a database at or after signup.
    """
    users, databases = read_tables(spark, source, "app_user", "hosted_databases")
    users = non_staff_users(users, "created_at", "confirmed_at").filter(
        all_not_null("created_at")
    )
    users = users.withColumn("signup_week", week_of("created_at"))
    db_creations = (
        databases.select("actor_id", "created_at").toDF("user_id", "made_at").dropna()
    )
    hours_since_signup = (
        elapsed_seconds("created_at", "made_at").cast("double") / SECONDS_PER_HOUR
    )
    activated = materialize(
        skew_join(db_creations, users.filter(all_not_null("confirmed_at")), ["user_id"])
        .filter(col("made_at") >= col("created_at"))
        .groupBy("user_id", "signup_week")
        .agg(F.min(hours_since_signup).alias("hours"))
    )
    signup_counts = users.groupBy("signup_week").agg(
        count("*").alias("signups"), count("confirmed_at").alias("confirmed")
    )
    activation_counts = activated.groupBy("signup_week").agg(
        count("*").alias("activated")
    )
    medians = exact_median(activated, ["signup_week"], "hours", "median_hours")
    funnel = signup_counts.join(
        activation_counts.join(medians, "signup_week"), "signup_week", "left"
    )
    return funnel.fillna(0, ["activated"])


def actions_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Count weekly actions and active users by each user's plan as of the event date."""
    actions, databases, billing = read_tables(
        spark, source, "event_rollup_table", "hosted_databases", "billing"
    )
    # Reduce both sides to one row per user and day to bound the size of each window partition.
    user_day_key = ["user_id", "event_date"]
    daily_actions = (
        actions.filter(all_not_null(*user_day_key))
        .distinct()
        .groupBy(*user_day_key)
        .count()
    )
    plan_records = owner_plan_records(billing, databases).withColumn(
        "event_date", day_of("updated_at")
    )
    # Wrap the plan in a struct so the forward fill can tell a null plan from no plan update.
    plan_updates = first_per_key(plan_records, user_day_key, latest_first()).select(
        *user_day_key, struct("plan").alias("choice")
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    return (
        daily_actions.unionByName(plan_updates, allowMissingColumns=True)
        .withColumn("plan", last("choice", ignorenulls=True).over(user_window)["plan"])
        .filter(all_not_null("count"))
        .groupBy("user_id", week_of("event_date").alias("event_week"), "plan")
        .agg(F.sum("count").alias("actions"))
        .groupBy("event_week", "plan")
        .agg(F.sum("actions").alias("actions"), count("*").alias("active_users"))
    )
