"""Streaming retention and plan history for the database service, with no limit on lateness."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, desc, explode, lit, sequence

from tallyard.functions.dates import weeks_between
from tallyard.operators.history import build_validity_periods
from tallyard.operators.incremental import (
    DEFAULT_BUCKETS,
    BucketedTable,
    insert_new_facts,
    refresh_summary,
    get_matching_rows,
)
from tallyard.operators.ranking import first_per_key
from tallyard.plans.engagement.retention import (
    MAX_RETENTION_WEEK,
    lookback_start,
    filter_recorded_since,
    signups,
    weekly_activity,
)
from tallyard.plans.period import LAST_DAY
from tallyard.plans.snapshots.accounts import plan_records
from tallyard.plans.snapshots.plan_changes import PLAN_PERIODS_SCHEMA
from tallyard.sources.feeds import Feed
from tallyard.sources.readers import read_table
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import Load, StoredTable
from tallyard.streaming.replay import replay

_ACTIVE_WEEKS_SCHEMA = "user_id bigint, signup_week date, event_week date"
_RETENTION_CELLS_SCHEMA = "signup_week date, week_num int, cohort_size bigint, active_users bigint, event_week date"
_PLAN_RECORDS_SCHEMA = (
    "billable_id bigint, updated_at timestamp_ntz, billing_id bigint, plan string"
)


def follow_retention(
    spark: SparkSession, feed: Feed, output: str, source: str, start: date
) -> DataFrame:
    """Maintain weekly active user counts in ``cells`` for the cohorts since ``start``.

    The users in ``source`` must not change. Each batch recomputes the calendar weeks that its
    events fall in.
    """
    cohort_users = materialize(
        signups(filter_recorded_since(read_table(spark, source, "app_user"), start))
    )
    active_weeks = StoredTable(
        spark, f"{output}/active_weeks", _ACTIVE_WEEKS_SCHEMA, "event_week"
    )
    cells = StoredTable(
        spark, f"{output}/cells", _RETENTION_CELLS_SCHEMA, "event_week", summary=True
    )
    if not cells.has(Load("cohorts")):
        cells.append(_init_retention_cells(cohort_users), Load("cohorts"))

    def recompute_cells(activity_df: DataFrame) -> DataFrame:
        cell_keys = ["signup_week", "event_week"]
        counts = activity_df.groupBy(*cell_keys).agg(count("*").alias("active_users"))
        counts = materialize(counts)
        affected_cells = (
            cells.read().join(counts, "event_week", "left_semi").drop("active_users")
        )
        return affected_cells.join(counts, cell_keys, "left").fillna(
            0, ["active_users"]
        )

    def process_batch(events: DataFrame, load: Load) -> None:
        activity_df = (
            weekly_activity(filter_recorded_since(events, start))
            .distinct()
            .join(cohort_users, "user_id")
        )
        tracked_df = activity_df.filter(
            weeks_between("signup_week", "event_week").between(0, MAX_RETENTION_WEEK)
        )
        refresh_summary(active_weeks, cells, tracked_df, load, recompute_cells)

    feed.each_batch(
        feed.read(spark, "event_rollup_table"), f"{output}/checkpoint", process_batch
    )
    return cells.read().drop("event_week")


def _init_retention_cells(cohort_users: DataFrame) -> DataFrame:
    return (
        cohort_users.groupBy("signup_week")
        .agg(count("*").alias("cohort_size"))
        .withColumn("week_num", explode(sequence(lit(0), lit(MAX_RETENTION_WEEK))))
        .withColumn("event_week", date_add("signup_week", col("week_num") * 7))
        .withColumn("active_users", lit(0).cast("bigint"))
    )


def follow_plan_history(
    spark: SparkSession, feed: Feed, output: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Maintain each database's plan periods in ``periods``, correcting history for late records.

    A late record can turn a previously redundant record into a plan change. All records are
    therefore retained, and each batch rebuilds the periods of the databases it affects.
    """
    bucketed_table = partial(BucketedTable, spark, key="billable_id", buckets=buckets)
    records = bucketed_table(
        f"{output}/records", _PLAN_RECORDS_SCHEMA, merge=_deduplicate_plan_records
    )
    history = bucketed_table(
        f"{output}/periods", f"{PLAN_PERIODS_SCHEMA}, batch int", merge=_latest_periods
    )

    def process_batch(billing_df: DataFrame, load: Load) -> None:
        if history.has(load):
            return
        batch = insert_new_facts(records, records.with_bucket(plan_records(billing_df)))
        affected_df = materialize(
            _deduplicate_plan_records(
                get_matching_rows(records, batch, ["billable_id"])
            )
        )
        periods = build_validity_periods(
            affected_df, "billable_id", "updated_at", "plan"
        )
        history.upsert(periods.withColumn("batch", lit(load.version)), load)

    feed.each_batch(feed.read(spark, "billing"), f"{output}/checkpoint", process_batch)
    return history.rows().drop("batch")


def _deduplicate_plan_records(records: DataFrame) -> DataFrame:
    return first_per_key(records, ["billable_id", "updated_at"], [desc("billing_id")])


def _latest_periods(derived: DataFrame) -> DataFrame:
    """Return each database's periods from the latest batch that updated it."""
    latest = first_per_key(
        derived["billable_id", "batch"], ["billable_id"], [desc("batch")]
    )
    return derived.join(latest, ["billable_id", "batch"], "left_semi")


def stream_retention(
    spark: SparkSession, source: str, day: date = LAST_DAY
) -> DataFrame:
    """Replay user events and return retention counts for recent cohorts."""
    job = partial(follow_retention, source=source, start=lookback_start(day))
    return replay(spark, source, "event_rollup_table", "created_at", job)


def stream_plan_history(spark: SparkSession, source: str) -> DataFrame:
    """Replay billing records and return each database's plan periods."""
    return replay(spark, source, "billing", "synced_at", follow_plan_history)
