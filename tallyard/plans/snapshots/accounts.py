"""Shared user, database and billing filters for the database service's metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from tallyard.functions import ColumnOrName, all_not_null

# The billable type of a database (organizations reuse the same ids), and its state when running.
DATABASE = "Database"
READY = "ready"

SERVICE_TABLES = ("hosted_databases", "billing", "app_user")


def staff_ids(users: DataFrame) -> DataFrame:
    """Return the distinct staff user ids to exclude from metrics."""
    # Spark cannot split a skewed join if the other side is aggregated by the join key alone.
    return (
        users.filter("is_staff")
        .select("user_id", "is_staff")
        .distinct()
        .drop("is_staff")
    )


def distinct_users(users: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``columns``, deduplicated by ``user_id``. Rows sharing an id are exact duplicates."""
    return users.select("user_id", *columns).dropDuplicates(["user_id"])


def non_staff_users(users: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the ``distinct_users`` whose ``is_staff`` flag is false or null."""
    return distinct_users(users.filter(~col("is_staff").eqNullSafe(True)), *columns)


def is_undeleted() -> Column:
    return col("deleted_at").isNull()


def is_active_database() -> Column:
    return is_undeleted() & (col("state") == READY)


def database_billing(billing: DataFrame) -> DataFrame:
    return billing.filter(col("billable_type") == DATABASE)


def database_plans(billing: DataFrame) -> DataFrame:
    """Return the distinct database ``id`` and ``plan`` pairs across all billing records."""
    return (
        database_billing(billing)
        .select(col("billable_id").alias("id"), "plan")
        .distinct()
    )


def is_plan_record() -> Column:
    return all_not_null("billable_id", "updated_at")


def plan_records(billing: DataFrame) -> DataFrame:
    """Return the timestamped plan assignments of each database, without deduplicating."""
    records = database_billing(billing).filter(is_plan_record())
    return records.select("billable_id", "updated_at", "billing_id", "plan")


def owner_plan_records(billing: DataFrame, databases: DataFrame) -> DataFrame:
    """Return the ``plan_records`` of databases that have an owner, with the owner's ``user_id``."""
    owners = databases.select("id", "actor_id").toDF("billable_id", "user_id")
    return plan_records(billing).join(
        owners.filter(all_not_null("user_id")), "billable_id"
    )


def latest_first() -> list[Column]:
    """Return the sort order that puts the latest plan record first."""
    return [desc("updated_at"), desc("billing_id")]
