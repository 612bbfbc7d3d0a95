"""Backfills of daily totals for dates before snapshots were taken."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, greatest, lead, least, lit

from tallyard.functions import all_not_null
from tallyard.functions.dates import day_of, inclusive_date_range
from tallyard.operators.history import append_missing_days
from tallyard.operators.populations import daily_population_counts, not_in
from tallyard.operators.ranking import first_per_key
from tallyard.plans.period import FIRST_DAY, LAST_DAY
from tallyard.plans.snapshots.accounts import (
    SERVICE_TABLES,
    latest_first,
    non_staff_users,
    plan_records,
    staff_ids,
)
from tallyard.sources.readers import read_table, read_tables
from tallyard.sources.scratch import scratch_path


def user_snapshot_backfill(
    spark: SparkSession,
    source: str,
    history: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill missing days of user history from signup, confirmation and deletion timestamps."""
    timestamp_cols = ["created_at", "confirmed_at", "deleted_at"]
    users = non_staff_users(read_table(spark, source, "app_user"), *timestamp_cols)
    created_date, confirmed_date, deleted_date = map(day_of, timestamp_cols)
    confirmed_date = greatest(created_date, coalesce(confirmed_date, lit(date.max)))
    intervals = {
        "total_confirmed_users": (confirmed_date, deleted_date),
        "total_non_deleted_users": (created_date, deleted_date),
        "total_users": (created_date, lit(None)),
    }
    totals = daily_population_counts(users, [], intervals, first_day, last_day)
    history = history or scratch_path(spark, "user-history")
    return append_missing_days(
        totals, history, inclusive_date_range(first_day, last_day)
    )


def database_snapshot_backfill(
    spark: SparkSession,
    source: str,
    history: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill missing days of database totals, using each database's plan as of that day."""
    databases, billing, users = read_tables(spark, source, *SERVICE_TABLES)
    non_staff_databases = not_in(
        databases.filter(all_not_null("actor_id")), "actor_id", staff_ids(users)
    )
    # Only each day's latest record matters, which limits a database to one row per day.
    records = plan_records(billing).withColumn("since", day_of("updated_at"))
    database_window = Window.partitionBy("billable_id").orderBy("since")
    plan_periods = (
        first_per_key(records, ["billable_id", "since"], latest_first())
        .withColumn("until", lead("since").over(database_window))
        .join(non_staff_databases, col("billable_id") == col("id"))
    )
    valid_from = col("since")
    valid_to = col("until")
    intervals = {
        "total_non_deleted_databases": (
            valid_from,
            least(valid_to, day_of("deleted_at")),
        ),
        "total_databases": (valid_from, valid_to),
    }
    totals = daily_population_counts(
        plan_periods, ["plan"], intervals, first_day, last_day
    )
    nonzero_totals = totals.filter("total_databases > 0")
    history = history or scratch_path(spark, "database-history")
    return append_missing_days(
        nonzero_totals, history, inclusive_date_range(first_day, last_day)
    )
