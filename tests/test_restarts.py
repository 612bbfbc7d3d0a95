"""Jobs restarted after a crash around a commit produce the same tables as uninterrupted runs."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyard.plans.clicks.incremental import key_action_rollup
from tallyard.plans.clicks.log import CLICK_LOG
from tallyard.plans.clicks.sql import KEY_ACTION_ROLLUP
from tallyard.plans.snapshots.backfill import user_snapshot_backfill
from tallyard.plans.snapshots.metrics import run_metric_snapshots
from tallyard.plans.snapshots.plan_changes import plan_history_snapshot
from tallyard.plans.snapshots.sql import (
    METRIC_SNAPSHOTS_RUN,
    PLAN_HISTORY_SNAPSHOT,
    USER_SNAPSHOT_BACKFILL,
)
from tallyard.sources.folders import Folder
from tallyard.streaming import sql as streaming_sql
from tallyard.streaming.accounts import follow_plan_history
from tallyard.streaming.clicks import follow_sessions
from tallyard.streaming.recipes import follow_trending_recipes
from tallyard.streaming.replay import BATCHES_SETTING, replay
from tests.comparing import assert_matches_sql


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@pytest.fixture
def despite_stops(monkeypatch):
    """Crash just before the second commit and just after the fourth, counted across all tables.

    Yields a function that restarts a job until it completes.
    """
    original_publish = Folder.publish_text
    attempts = []
    crashes = []

    def publish_with_crashes(folder: Folder, name: str, text: str) -> None:
        attempts.append(name)
        if len(attempts) != 2:
            original_publish(folder, name, text)
        if len(attempts) in (2, 4):
            crashes.append(name)
            raise SimulatedCrash

    def run_with_restarts(job, *args):
        while True:
            previous_crash_count = len(crashes)
            try:
                return job(*args)
            except (SimulatedCrash, StreamingQueryException):
                if len(crashes) == previous_crash_count:
                    raise

    monkeypatch.setattr(Folder, "publish_text", publish_with_crashes)
    yield run_with_restarts
    assert len(crashes) == 2


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (key_action_rollup, KEY_ACTION_ROLLUP),
        (plan_history_snapshot, PLAN_HISTORY_SNAPSHOT),
    ],
    ids=["key_actions", "plan_history"],
)
def test_loads_resume_after_crash(spark, awkward, output, despite_stops, job, sql):
    assert_matches_sql(despite_stops(job, spark, awkward, output), awkward, sql)


def test_snapshots_resume_after_crash_between_table_commits(
    spark, awkward, output, despite_stops
):
    for day in (28, 29, 30):
        result_df = despite_stops(
            run_metric_snapshots, spark, awkward, output, date(2024, 6, day)
        )
    assert_matches_sql(result_df, awkward, METRIC_SNAPSHOTS_RUN)


def test_backfill_resumes_without_duplicating_days(
    spark, awkward, output, despite_stops
):
    for month in (1, 3, 6):
        date_range = date(2024, 1, 1), date(2024, month, 30)
        result_df = despite_stops(
            user_snapshot_backfill, spark, awkward, output, *date_range
        )
    assert_matches_sql(result_df, awkward, USER_SNAPSHOT_BACKFILL)


@pytest.mark.parametrize(
    ("follow", "table", "arrival", "sql"),
    [
        (
            follow_sessions,
            CLICK_LOG,
            "received_at",
            streaming_sql.ON_TIME_SESSION_METRICS,
        ),
        (
            follow_trending_recipes,
            CLICK_LOG,
            "received_at",
            streaming_sql.TRENDING_RECIPES,
        ),
        (follow_plan_history, "billing", "synced_at", streaming_sql.PLAN_PERIODS),
    ],
    ids=["sessions", "trending", "plan_periods"],
)
def test_streams_resume(
    spark, awkward, setting, despite_stops, follow, table, arrival, sql
):
    setting(BATCHES_SETTING, "4")
    result_df = replay(spark, awkward, table, arrival, partial(despite_stops, follow))
    assert_matches_sql(result_df, awkward, sql)
