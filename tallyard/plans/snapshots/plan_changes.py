"""Billing plan history and plan transitions for databases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, struct

from tallyard.functions.dates import SECONDS_PER_DAY, elapsed_seconds, month_of
from tallyard.operators.history import VersionHistory, get_value_changes
from tallyard.operators.incremental import insert_new_facts, pending_loads
from tallyard.operators.ranking import first_per_key
from tallyard.operators.sequences import with_previous_non_null
from tallyard.plans.snapshots.accounts import (
    database_billing,
    is_plan_record,
    latest_first,
    plan_records,
)
from tallyard.sources.readers import read_table
from tallyard.sources.schemas import SCHEMAS
from tallyard.sources.scratch import materialize, scratch_path
from tallyard.sources.tables import StoredTable

PLAN_PERIODS_SCHEMA = (
    "billable_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, plan string"
)
_QUARANTINE_SCHEMA = f"{SCHEMAS['billing']}, load date"


def plan_history_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Merge monthly billing extracts into an SCD Type 2 history of each database's plan.

    An extract holds the latest record per database among those synced in that month. Records with
    a null database id or update timestamp are quarantined. ``since`` skips earlier arrivals.
    """
    output = output or scratch_path(spark, "plan-history")
    billing = read_table(spark, source, "billing")
    history = VersionHistory(
        spark, f"{output}/history", PLAN_PERIODS_SCHEMA, "billable_id"
    )
    quarantine = StoredTable(spark, f"{output}/set_aside", _QUARANTINE_SCHEMA, "load")
    loads = pending_loads(
        billing, "synced_at", month_of, history, database_billing, since
    )
    for load, batch_df in loads:
        insert_new_facts(quarantine, batch_df.filter(~is_plan_record()))
        extract = first_per_key(plan_records(batch_df), ["billable_id"], latest_first())
        history.merge(extract, "updated_at", load)
    return history.rows()


def plan_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly plan transition counts and the mean days spent on the previous plan."""
    records = plan_records(read_table(spark, source, "billing")).filter(
        col("plan").isNotNull()
    )
    order_by = ["updated_at", "billing_id"]
    plan_starts = materialize(
        get_value_changes(
            materialize(records.distinct()), "billable_id", order_by, "plan"
        )
    )
    changes = with_previous_non_null(
        plan_starts, ["billable_id"], order_by, struct("plan", "updated_at"), "old"
    )
    days_on_plan = (
        elapsed_seconds("old.updated_at", "updated_at").cast("double") / SECONDS_PER_DAY
    )
    return (
        changes.filter(col("old").isNotNull())
        .groupBy(
            month_of("updated_at").alias("change_month"),
            col("old.plan").alias("from_plan"),
            col("plan").alias("to_plan"),
        )
        .agg(
            count("*").alias("changes"),
            count_distinct("billable_id").alias("changed_databases"),
            avg(days_on_plan).alias("mean_days_on_plan"),
        )
    )
