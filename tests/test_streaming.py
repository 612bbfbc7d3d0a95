"""Tests for streaming jobs across micro-batches and restarts. Each delivery restarts the query."""

import json
import os
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyard.sources.feeds import Feed
from tallyard.sources.schemas import SchemaError
from tallyard.sources.tables import StoredTable
from tallyard.streaming.accounts import follow_plan_history, follow_retention
from tallyard.streaming.clicks import (
    deduplicate_on_time_events,
    follow_daily_rollup,
    follow_events,
    follow_sessions,
)
from tallyard.streaming.delivery import follow_nearest_supplier
from tallyard.streaming.recipes import (
    follow_search_attribution,
    follow_trending_recipes,
)
from tallyard.streaming.replay import BATCHES_SETTING, replay
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import at, make_click_row, write_file


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Provide a function that writes one landing file, runs the job and returns its output rows."""
    landing_dir = tmp_path / "landing"

    def write_and_process(
        job, *rows: tuple, table: str = "website_activity"
    ) -> list[tuple]:
        write_file(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", table, rows
        )
        return collect_rows(job(spark, Feed(str(landing_dir)), output))

    return write_and_process


def view(event_id: int, event_time: str, recipe_id: str = "r", **kwargs) -> tuple:
    return make_click_row(
        event_id, event_time, "view_recipe", recipe_id=recipe_id, **kwargs
    )


def test_clock_skew_does_not_drop_or_duplicate_events(spark, deliver, output):
    future_dated_event = make_click_row(
        1, "2024-06-01", "search", received="2024-05-02"
    )
    deliver(follow_events, future_dated_event)
    deliver(
        follow_events, make_click_row(2, "2024-05-01", "search", received="2024-05-02")
    )
    deliver(follow_events, make_click_row(3, "2024-05-10", "search"))
    events = deliver(
        follow_events,
        make_click_row(1, "2024-06-01", "search", received="2024-05-11", retry=True),
        make_click_row(3, "2024-05-10", "search", received="2024-05-11"),
        make_click_row(
            4, "2024-05-10", "search", received="2024-05-11 00:00:00.000001"
        ),
        make_click_row(5, None, "search", received="2024-05-12"),
    )
    assert sorted(row[0] for row in events) == [1, 2, 3]
    quarantine_df = (
        StoredTable.open(spark, f"{output}/set_aside")
        .read()
        .select("event_id", "reason")
    )
    assert dict(quarantine_df.collect()) == {4: "late", 5: "undated"}


@pytest.mark.parametrize("follow", [follow_sessions, follow_trending_recipes])
def test_watermark_tracks_arrival_time_despite_clock_skew(deliver, output, follow):
    deliver(follow, view(1, "2024-05-10"), view(2, "2030-01-01", received="2024-05-10"))
    last_commit = max(Path(output, "checkpoint", "commits").glob("[0-9]*"))
    watermark_ms = json.loads(last_commit.read_text().splitlines()[1])[
        "nextBatchWatermarkMs"
    ]
    assert watermark_ms == at("2024-05-08 23:59:59+00:00").timestamp() * 1000


def test_expired_deduplication_state_is_evicted(spark, tmp_path, output):
    clicks = [make_click_row(day, f"2024-05-{day}", "search") for day in range(10, 20)]
    write_file(tmp_path / "in/a.parquet", "website_activity", clicks)
    feed = Feed(str(tmp_path / "in"))
    events_df = deduplicate_on_time_events(feed.read(spark, "website_activity"))
    query = feed.start(events_df, output, lambda batch_df, load: batch_df.count())
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize("follow", [follow_events, follow_trending_recipes])
def test_out_of_order_rows_are_processed_or_quarantined(spark, deliver, output, follow):
    deliver(follow, view(1, "2024-05-20", "a"))
    times = {
        "b": "2024-05-10",
        "c": "2024-05-18 23:59:59",
        "d": "2024-05-18 23:59:59.000001",
    }
    rows = deliver(
        follow, *[view(n, times[recipe], recipe) for n, recipe in enumerate(times, 2)]
    )
    quarantine_df = (
        StoredTable.open(spark, f"{output}/set_aside")
        .read()
        .select("event_id", "reason")
    )
    assert dict(quarantine_df.collect()) == {2: "out_of_order", 3: "out_of_order"}
    assert {"a", "d"} <= {value for row in rows for value in row}
    assert follow is not follow_events or len(rows) == 2


def test_reads_files_regardless_of_modification_time(deliver, tmp_path):
    deliver(follow_daily_rollup, view(1, "2024-05-01"))
    old_file = tmp_path / "landing/old.parquet"
    write_file(old_file, "website_activity", [view(2, "2024-05-02")])
    os.utime(old_file, (10**9, 10**9))
    assert len(deliver(follow_daily_rollup)) == 2


def test_restart_fails_when_checkpoint_is_missing(deliver, output):
    deliver(follow_daily_rollup, view(1, "2024-05-01"))
    Path(output, "checkpoint").rename(Path(output, "lost"))
    with pytest.raises(StreamingQueryException, match="restore that checkpoint"):
        deliver(follow_daily_rollup, view(2, "2024-05-02"))


def test_replay_writes_all_batches_in_one_pass(
    spark, make_source, setting, written_plans
):
    setting(BATCHES_SETTING, "5")
    clicks = [view(day, f"2024-05-{day}") for day in range(10, 20)]
    row_counts = []

    def count_rows(session, feed, _):
        row_counts.append(
            session.read.parquet(feed.landing, recursiveFileLookup=True).count()
        )

    replay(
        spark,
        make_source(website_activity=clicks),
        "website_activity",
        "received_at",
        count_rows,
    )
    assert row_counts == [2, 4, 6, 8, 10] and len(written_plans) == 1


def test_feed_accepts_empty_input_but_rejects_wrong_schema(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    feed = Feed(str(tmp_path / "in"))
    assert follow_sessions(spark, feed, output).isEmpty()
    write_file(tmp_path / "in/a.parquet", "recipe_tags", [(1, "fig")])
    with pytest.raises(SchemaError, match="event_id is missing"):
        follow_sessions(spark, feed, output)


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path, output):
    for file_index in range(3):
        clicks = [make_click_row(n, "2024-05-01", "search") for n in (9, file_index)]
        write_file(tmp_path / f"in/{file_index}.parquet", "website_activity", clicks)
    sessions_df = follow_sessions(
        spark, Feed(str(tmp_path / "in"), batch_bytes=1), output
    )
    assert sessions_df.first().num_search_events == 4
    assert Path(output, "checkpoint", "commits", "2").exists()


def test_small_batch_writes_one_file_per_day(spark, deliver, output):
    deliver(
        follow_events,
        *[make_click_row(n, f"2024-05-0{n % 2 + 1}", "search") for n in range(100)],
    )
    assert len(StoredTable.open(spark, f"{output}/events").read().inputFiles()) == 2


def test_session_metrics_accumulate_across_batches(deliver):
    search = make_click_row(1, "2024-05-01 10:00:00.9", "search", session=None)
    assert deliver(follow_sessions, search)[0][4:] == (0, 1, None)
    sessions = deliver(
        follow_sessions, search, view(2, "2024-05-01 10:00:01.1", session=None)
    )
    assert [row[4:] for row in sessions] == [(1, 1, 1)]


def test_event_arriving_weeks_late_updates_daily_rollup(deliver):
    deliver(follow_daily_rollup, view(1, "2024-05-01", "b"), view(2, "2024-05-20", "c"))
    duplicate = view(1, "2024-05-01", "b", received="2024-05-30")
    late_event = view(3, "2024-05-01", "a", received="2024-05-30")
    top_recipes = {
        row[0]: row[-1] for row in deliver(follow_daily_rollup, duplicate, late_event)
    }
    assert top_recipes == {date(2024, 5, 1): "a", date(2024, 5, 20): "c"}


def test_trending_rank_includes_sessions_from_earlier_batches(deliver):
    time = "2024-05-01 06:00"
    deliver(follow_trending_recipes, *[view(1, time, recipe) for recipe in "abcd"])
    rows = deliver(
        follow_trending_recipes, view(2, time, "d", session="t"), view(3, time, "c")
    )
    window_starts = ["2024-04-30 12:00", "2024-04-30 18:00", "2024-05-01 00:00", time]
    top_recipes = [(1, "d", 2), (2, "a", 1), (3, "b", 1)]
    assert_same_rows(
        rows, [(at(start), *row) for start in window_starts for row in top_recipes]
    )


def test_late_search_updates_attribution_across_midnight(deliver):
    views = [view(1, "2024-05-02 00:20"), view(2, "2024-05-02 00:20:00.000001")]
    assert [row[-2] for row in deliver(follow_search_attribution, *views)] == [
        None,
        None,
    ]
    searches = [
        make_click_row(n, "2024-05-01 23:50", "search", received="2024-05-02 09:00")
        for n in (7, 8)
    ]
    search_by_view = {
        row[1]: row[-2] for row in deliver(follow_search_attribution, *searches)
    }
    assert search_by_view == {1: 8, 2: None}


def test_nearest_supplier_never_falls_back_to_older_address(deliver, make_source):
    source = make_source(
        us_cities=[(1, "Gary", "IN", (-87.35, 41.59))],
        supplier_info=[(9, "S", "Gary", "IN")],
    )
    job = partial(follow_nearest_supplier, source=source)

    def ingest_address(address_id: int, city: str, day: str) -> list[tuple]:
        return deliver(
            job, (address_id, 7, "", city, "IN", at(day)), table="customer_address"
        )

    assert ingest_address(1, "Gary", "2024-01-02") == [(7, 1, 9, 0.0)]
    assert ingest_address(2, "Nowhere", "2024-01-03") == [(7, 2, None, None)]
    assert ingest_address(3, "Gary", "2024-01-01") == [(7, 2, None, None)]


def test_retention_counts_each_user_once_per_week_across_batches(deliver, make_source):
    users = [(n, at("2024-04-01"), None, None, None, None) for n in (1, 2)]
    job = partial(
        follow_retention, source=make_source(app_user=users), start=date(2024, 3, 31)
    )
    for user_id, day in [(1, 8), (1, 9), (2, 2)]:
        action = (user_id, date(2024, 4, day), at("2024-04-20"), "sign_in")
        retention_rows = deliver(job, action, table="event_rollup_table")
    assert_same_rows(
        retention_rows, [(date(2024, 3, 31), n, 2, int(n < 2)) for n in range(13)]
    )


def test_late_records_split_and_merge_plan_periods(deliver):
    def make_row(record_id: int, day: int, plan: str) -> tuple:
        return record_id, 7, "Database", plan, at(f"2024-01-0{day}"), at("2024-02-01")

    def ingest(*records: tuple) -> list[tuple]:
        periods = sorted(deliver(follow_plan_history, *records, table="billing"))
        return [(start.day, end and end.day, plan) for _, start, end, plan in periods]

    assert ingest(make_row(1, 1, "free"), make_row(2, 5, "free")) == [(1, None, "free")]
    assert ingest(make_row(3, 3, "team")) == [
        (1, 3, "free"),
        (3, 5, "team"),
        (5, None, "free"),
    ]
    assert ingest(make_row(4, 3, "free")) == [(1, None, "free")]
