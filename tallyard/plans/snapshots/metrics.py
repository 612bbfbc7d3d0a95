"""Daily snapshots of database and user counts, stored in history tables.

The sources only hold current state, so each day's counts are saved as a point-in-time snapshot.
Later runs never modify a stored day; see ``restate_billed_databases`` for how to correct one.
Staff and their databases are excluded. Staff are identified by the ``is_staff`` flag, unless a run
is passed ``staff``, the path to a Parquet table of ``user_id`` values.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyard.functions import all_not_null
from tallyard.functions.dates import inclusive_date_range, start_of_day, today
from tallyard.operators.history import overwrite_day, append_missing_days
from tallyard.operators.populations import not_in, population_counts
from tallyard.plans.period import LAST_DAY
from tallyard.plans.snapshots.accounts import (
    SERVICE_TABLES,
    database_billing,
    database_plans,
    distinct_users,
    is_active_database,
    is_undeleted,
    staff_ids,
)
from tallyard.sources.readers import read_table, read_tables
from tallyard.sources.reports import publish
from tallyard.sources.scratch import materialize, scratch_path

# Names for each history table's columns after ``day``, used to union the three tables.
_COMMON_COLUMN_NAMES = {
    "db_states": ["plan", "state", "active"],
    "databases": ["plan", "active", "non_deleted", "total"],
    "users": ["active", "non_deleted", "total"],
}


def count_database_states(
    databases: DataFrame, billing: DataFrame, staff: DataFrame, day: date
) -> DataFrame:
    """Count active databases per plan and state. States other than ready have a count of 0."""
    non_staff_databases = _non_staff_databases_with_plans(databases, billing, staff)
    conditions = {"total_active_databases": is_active_database()}
    return population_counts(
        non_staff_databases, ["plan", "state"], "id", conditions, day
    )


def count_databases(
    databases: DataFrame, billing: DataFrame, staff: DataFrame, day: date
) -> DataFrame:
    """Count active, non-deleted and total databases under every plan they have been billed for."""
    conditions = {
        "total_active_databases": is_active_database(),
        "total_non_deleted_databases": is_undeleted(),
        "total_databases": lit(True),
    }
    non_staff_databases = _non_staff_databases_with_plans(databases, billing, staff)
    return population_counts(non_staff_databases, ["plan"], "id", conditions, day)


def count_users(users: DataFrame, staff: DataFrame, day: date) -> DataFrame:
    """Count confirmed, non-deleted and total users. Return no rows if all users are staff."""
    conditions = {
        "total_confirmed_users": is_undeleted() & all_not_null("confirmed_at"),
        "total_non_deleted_users": is_undeleted(),
        "total_users": lit(True),
    }
    non_staff = not_in(
        distinct_users(users, "confirmed_at", "deleted_at"), "user_id", staff
    )
    return population_counts(non_staff, [], "user_id", conditions, day)


def run_db_state_snapshot(
    spark: SparkSession,
    source: str,
    history: str,
    day: date | None = None,
    staff: str | None = None,
) -> DataFrame:
    """Store active database counts per plan and state for ``day`` (default: today)."""
    day = day or today()
    databases, billing, users = read_tables(spark, source, *SERVICE_TABLES)
    counts = count_database_states(
        databases, billing, _resolve_staff_ids(users, staff), day
    )
    return append_missing_days(counts, history, [day])


def run_database_snapshot(
    spark: SparkSession,
    source: str,
    history: str,
    day: date | None = None,
    staff: str | None = None,
) -> DataFrame:
    """Store active, non-deleted and total database counts per plan for ``day`` (default: today)."""
    day = day or today()
    databases, billing, users = read_tables(spark, source, *SERVICE_TABLES)
    counts = count_databases(databases, billing, _resolve_staff_ids(users, staff), day)
    return append_missing_days(counts, history, [day])


def run_user_snapshot(
    spark: SparkSession,
    source: str,
    history: str,
    day: date | None = None,
    staff: str | None = None,
) -> DataFrame:
    """Store confirmed, non-deleted and total user counts for ``day`` (default: today)."""
    day = day or today()
    users = read_table(spark, source, "app_user")
    return append_missing_days(
        count_users(users, _resolve_staff_ids(users, staff), day), history, [day]
    )


def run_metric_snapshots(
    spark: SparkSession,
    source: str,
    histories: str,
    day: date | None = None,
    staff: str | None = None,
    hide_later: bool = True,
) -> DataFrame:
    """Store any snapshots missing for ``day`` and return the union of all three history tables.

    With ``hide_later``, the sources are read as of the end of that day. A resumed or backfilled
    run then stores the same counts as an on-time run, to the extent that the sources record when
    changes happened.
    """
    day = day or today()
    databases, billing, users = read_tables(spark, source, *SERVICE_TABLES)
    if hide_later:
        databases = _as_of(databases, day, "created_at", ["deleted_at"])
        billing = _as_of(billing, day, "synced_at")
        users = _as_of(users, day, "created_at", ["confirmed_at", "deleted_at"])
    excluded_ids = materialize(_resolve_staff_ids(users, staff))
    snapshots = {
        "db_states": count_database_states(databases, billing, excluded_ids, day),
        "databases": count_databases(databases, billing, excluded_ids, day),
        "users": count_users(users, excluded_ids, day),
    }
    history_dfs = [
        append_missing_days(counts, f"{histories}/{name}", [day])
        .toDF("day", *_COMMON_COLUMN_NAMES[name])
        .select(lit(name).alias("snapshot_name"), "*")
        for name, counts in snapshots.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), history_dfs)


def store_staff_list(
    spark: SparkSession,
    source: str,
    output_path: str,
    include_flagged: bool = True,
    signup_sources: Sequence[str] = (),
) -> DataFrame:
    """Write a staff table of users from ``signup_sources`` and, optionally, ``is_staff`` users."""
    staff_filter = (col("is_staff") & lit(include_flagged)) | col("signup_source").isin(
        *signup_sources
    )
    return publish(
        distinct_users(read_table(spark, source, "app_user").filter(staff_filter)),
        output_path,
    )


def snapshot_active_db_states(spark: SparkSession, source: str) -> DataFrame:
    """Snapshot active databases per plan and state for ``LAST_DAY`` into a new history table."""
    return _run_with_simulated_retry(run_db_state_snapshot, spark, source)


def snapshot_databases(spark: SparkSession, source: str) -> DataFrame:
    """Snapshot database totals per plan for ``LAST_DAY`` into a new history table."""
    return _run_with_simulated_retry(run_database_snapshot, spark, source)


def snapshot_users(spark: SparkSession, source: str) -> DataFrame:
    """Snapshot user totals for ``LAST_DAY`` into a new history table."""
    return _run_with_simulated_retry(run_user_snapshot, spark, source)


def metric_snapshots_run(spark: SparkSession, source: str) -> DataFrame:
    """Write all three snapshots for the reporting period's last three days to new tables."""
    histories = scratch_path(spark, "snapshots")
    for day in inclusive_date_range(LAST_DAY - timedelta(2), LAST_DAY):
        history_df = run_metric_snapshots(spark, source, histories, day)
    return history_df


def count_billed_databases(
    databases: DataFrame, billing: DataFrame, day: date
) -> DataFrame:
    """Count the databases per plan that have a billing row synced on or before ``day``."""
    billed_plans = _as_of(billing, day, "synced_at").select(
        col("billable_id").alias("id"), "plan"
    )
    billed_databases = billed_plans.distinct().join(databases, "id")
    return population_counts(
        billed_databases, ["plan"], "id", {"total_databases": lit(True)}, day
    )


def restate_billed_databases(
    spark: SparkSession, source: str, history: str, day: date
) -> DataFrame:
    """Recompute billed database counts for ``day`` and overwrite only that day of the history."""
    databases, billing = read_tables(spark, source, "hosted_databases", "billing")
    billing_with_plan = database_billing(billing).filter(all_not_null("plan"))
    return overwrite_day(
        count_billed_databases(databases, billing_with_plan, day), history, day
    )


def _resolve_staff_ids(users: DataFrame, staff_path: str | None) -> DataFrame:
    if staff_path is None:
        return staff_ids(users)
    staff_df = users.sparkSession.read.parquet(staff_path).select(
        col("user_id").cast("bigint")
    )
    return staff_ids(staff_df.withColumn("is_staff", lit(True)))


def _non_staff_databases_with_plans(
    databases: DataFrame, billing: DataFrame, staff: DataFrame
) -> DataFrame:
    return not_in(databases, "actor_id", staff).join(database_plans(billing), "id")


def _as_of(
    df: DataFrame, day: date, created_col: str, change_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop rows created after ``day`` and null out any later timestamps in ``change_cols``."""

    def is_before_cutoff(name: str) -> Column:
        return col(name) < start_of_day(day + timedelta(1))

    existing_rows = df.filter(col(created_col).isNull() | is_before_cutoff(created_col))
    return existing_rows.withColumns(
        {name: when(is_before_cutoff(name), col(name)) for name in change_cols}
    )


def _run_with_simulated_retry(
    run_snapshot: Callable[..., DataFrame], spark: SparkSession, source: str
) -> DataFrame:
    """Run a snapshot twice against a new history table to simulate a scheduler retry."""
    history = scratch_path(spark, "snapshot")
    run_snapshot(spark, source, history, LAST_DAY)
    return run_snapshot(spark, source, history, LAST_DAY)
