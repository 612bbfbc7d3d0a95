"""Reconciliation of the database snapshots against their source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyard.operators.validation import first_failed_check
from tallyard.plans.snapshots.accounts import (
    SERVICE_TABLES,
    database_plans,
    is_active_database,
    staff_ids,
)
from tallyard.sources.readers import read_tables
from tallyard.sources.scratch import materialize_with_count


def snapshot_exclusion_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the databases that snapshots include once, multiple times or not at all, by reason."""
    databases, billing, users = read_tables(spark, source, *SERVICE_TABLES)
    staff, staff_count = materialize_with_count(staff_ids(users))
    plan_counts = database_plans(billing).groupBy("id").agg(count("*").alias("plans"))
    outcome = first_failed_check(
        {
            "no_owner": col("actor_id").isNull() & lit(staff_count > 0),
            "staff": col("user_id").isNotNull(),
            "unbilled": col("plans").isNull(),
            "several_plans": col("plans") > 1,
        }
    )
    return (
        databases.join(staff, col("actor_id") == col("user_id"), "left")
        .join(plan_counts, "id", "left")
        .groupBy(coalesce(outcome, lit("one_plan")).alias("outcome"))
        .agg(
            count("*").alias("total_databases"),
            count_if(is_active_database()).alias("total_active_databases"),
        )
    )
