"""Test clickstream jobs against hand-computed results, and their estimates against exact counts."""

import json
import math
from datetime import date, timedelta

import pytest

from tallyard.plans.clicks.incremental import (
    daily_rollup_incremental,
    key_action_rollup,
)
from tallyard.plans.clicks.ingest import ingest_click_files
from tallyard.plans.clicks.journeys import inactivity_visits, session_funnel
from tallyard.plans.clicks.rollups import daily_event_rollup, daily_event_rollup_named
from tallyard.plans.clicks.sql import CLICKS_CTE, DAILY_EVENT_ROLLUP, SESSION_METRICS
from tallyard.plans.clicks.traffic import (
    automated_session_detection,
    daily_event_rollup_people,
    session_forecast,
    session_label_agreement,
)
from tallyard.sources.feeds import Feed
from tallyard.sources.tables import StoredTable
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query,
    read_scores,
    collect_rows,
)
from tests.tables import at, make_click_row

MAY_1 = date(2024, 5, 1)


def session(
    name: str, *events: str, start: str = "2024-05-01", step: float = 1
) -> list[tuple]:
    """Build click rows ``step`` seconds apart. Views use the session name as their recipe ID."""
    timestamps = [
        str(at(start) + timedelta(seconds=step * n)) for n in range(len(events))
    ]
    return [
        make_click_row(
            n, ts, event, name, recipe_id=name if event == "view_recipe" else None
        )
        for n, (ts, event) in enumerate(zip(timestamps, events))
    ]


def test_daily_rollup_matches_expected_rows(spark, make_source, caplog):
    clicks = [
        *session("a", *["search"] * 4, *["view_recipe"] * 2),
        *session("b", *["view_recipe"] * 3),
        *session("c", "search", "search"),
        *session("no recipe that day", "search", start="2024-05-02"),
    ]
    # The JSON payload is deliberately truncated.
    malformed = (9, "c", 1, at("2024-05-01"), '{"event":"vi', at("2024-05-01"))
    source = make_source(
        website_activity=[*clicks, *clicks, malformed],
        recipe=[("a", "Runner-up", None)],
    )
    assert collect_rows(daily_event_rollup(spark, source)) == [
        (MAY_1, 3, 2.67, 2.0, "b")
    ]
    assert "invalid payloads: 1" in caplog.text
    assert daily_event_rollup_named(spark, source).isEmpty()


def test_rollup_scans_clicks_once_and_writes_only_daily_aggregates(
    spark, sample, written_plans
):
    daily_event_rollup(spark, sample)
    daily_plan, report_plan = written_plans
    assert (
        daily_plan.count("from_json") == 1
        and "top_recipe_id" in daily_plan
        and "Join" not in daily_plan
    )
    assert "from_json" not in report_plan


def test_funnel_requires_strictly_increasing_timestamps(spark, make_source):
    steps = ["search", "view_recipe", "add_to_cart", "checkout"]
    clicks = [
        *session("in order", "checkout", *steps, "search"),
        *session("all at once", *steps, step=0),
        *session(
            "pays first",
            "search",
            "add_to_cart",
            "view_recipe",
            "checkout",
            "add_to_cart",
        ),
    ]
    funnel_df = session_funnel(spark, make_source(website_activity=clicks))
    assert collect_rows(funnel_df) == [(MAY_1, 3, 3, 2, 2, 1)]


def test_visit_ends_only_when_inactivity_timeout_is_exceeded(spark, make_source):
    timestamps = ["2024-05-01 23:45", "2024-05-02 00:15", "2024-05-02 00:45:00.000001"]
    source = make_source(
        website_activity=[make_click_row(1, ts, "search") for ts in timestamps]
    )
    visits_df = inactivity_visits(spark, source).select("visit_number", "num_events")
    assert dict(visits_df.collect()) == {1: 2, 2: 1}


def test_incremental_load_rewrites_only_affected_partitions(spark, make_source, output):
    initial = [
        make_click_row(1, "2024-05-01", "search"),
        make_click_row(2, "2024-05-02", "search"),
    ]
    late = [
        make_click_row(n, "2024-05-01", "search", received="2024-05-06") for n in (1, 3)
    ]
    before_df = daily_rollup_incremental(
        spark, make_source(website_activity=initial), output
    )
    updated_source = make_source(website_activity=initial + late)
    after_df = daily_rollup_incremental(spark, updated_source, output)

    expected = [
        (MAY_1, 2, 1, 2, 0, date(2024, 5, 5)),
        (date(2024, 5, 2), 1, 1, 1, 0, date(2024, 4, 28)),
    ]
    assert_same_rows(after_df.collect(), expected)
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "event_day=2024-05-02" in unchanged_file
    rerun_df = daily_rollup_incremental(spark, updated_source, output)
    assert set(rerun_df.inputFiles()) == set(after_df.inputFiles())


def test_incremental_load_reprocesses_incomplete_period(spark, make_source, output):
    clicks = [make_click_row(n, "2024-05-01", "error") for n in (1, 2)] + [
        make_click_row(3, "2024-05-01", "search")
    ]
    for rows in (clicks[:1], clicks):
        rollup_df = key_action_rollup(
            spark, make_source(website_activity=rows), output, ["error"]
        )
    assert collect_rows(rollup_df) == [(1, MAY_1, "error", 2, at("2024-05-01"))]


def test_ingest_is_idempotent_and_preserves_values(spark, tmp_path):
    def write_landing_file(name: str, *records: object) -> None:
        lines = [
            record if isinstance(record, str) else json.dumps(record)
            for record in records
        ]
        (tmp_path / "landing" / name).write_text("\n".join(lines))

    def ingest() -> dict[str, int]:
        feed = Feed(str(tmp_path / "landing"))
        counts_df = ingest_click_files(
            spark, feed, f"{tmp_path}/events", f"{tmp_path}/quarantine"
        )
        return {row.outcome: row.deliveries for row in counts_df.collect()}

    ts = "2024-05-01T10:00:00.000001"
    valid = {
        "event_id": 1,
        "session_id": "",
        "event_timestamp": ts,
        "event_details": '{ "event": "é\\n" }',
        "received_at": ts,
    }
    (tmp_path / "landing").mkdir()
    write_landing_file(
        "a.json", valid, valid, valid | {"event_timestamp": None, "session_id": None}
    )
    assert ingest() == {"loaded": 2, "no_timestamp": 1}

    # These invalid records are synthetic.
    overrides = [
        {"session_id": None},
        {"event_details": "[]"},
        {"event_details": '{"event":5}'},
    ]
    write_landing_file(
        "b.json", *[valid | fields for fields in overrides], '{"event_id": 2, "sess'
    )
    reasons = [
        "no_timestamp",
        "no_session",
        "bad_payload",
        "no_event",
        "unreadable_line",
    ]
    assert ingest() == ingest() == {"loaded": 2} | dict.fromkeys(reasons, 1)
    events_df = StoredTable.open(spark, f"{tmp_path}/events").read()
    assert (
        collect_rows(events_df)
        == [(1, "", None, at(ts), valid["event_details"], at(ts), MAY_1)] * 2
    )


@pytest.fixture(params=["large_sample", "awkward"])
def estimated(request) -> str:
    return request.getfixturevalue(request.param)


def test_forecast_outperforms_mean_baseline(spark, large_sample, output):
    sql = f"with {CLICKS_CTE} select event_day, count(distinct session_id) from clicks group by 1"
    actual = dict(query(large_sample, sql))
    baseline = (
        sum(actual[date(2024, 6, 17) - timedelta(lag)] for lag in range(1, 29)) / 28
    )
    rows = sorted(session_forecast(spark, large_sample, scores=output).collect())
    assert [row.event_day for row in rows] == [
        date(2024, 6, day) for day in range(17, 31)
    ]
    assert all(row.actual_sessions == actual[row.event_day] for row in rows)
    errors = {
        "mean_error": sum(
            abs(row.actual_sessions - row.forecast_sessions) for row in rows
        )
        / 14,
        "baseline_mean_error": sum(abs(row.actual_sessions - baseline) for row in rows)
        / 14,
    }
    assert errors["mean_error"] < errors["baseline_mean_error"] / 2
    assert read_scores(output) == pytest.approx(errors)


def test_forecast_trains_on_full_history(spark, make_source):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(14)]
    clicks = [
        make_click_row(n, str(day), "search", f"s{n}") for day in days for n in range(4)
    ]
    forecast = session_forecast(spark, make_source(website_activity=clicks)).collect()
    assert [row.forecast_sessions for row in forecast] == pytest.approx([4] * 14)


def test_detection_is_evaluated_against_latest_labels(spark, make_source):
    human_clicks = [row for n in range(9) for row in session(f"p{n}", "search")]
    labels = [("r", "person"), ("r", " Robot"), ("p0", "person"), ("p1", "kiosk")]
    labels += [("p2", "unsure"), (None, "robot")]
    source = make_source(
        website_activity=[*human_clicks, *session("r", *["search"] * 60, step=0.5)],
        session_labels=[(n, *label) for n, label in enumerate(labels)],
    )
    assert_same_rows(
        session_label_agreement(spark, source).collect(),
        [
            ("robot", 1, 1, 1, 1.0, 1.0),
            ("person", 1, 2, 1, 0.5, 1.0),
            ("kiosk", 1, 0, 0, None, 0.0),
        ],
    )


def test_forecast_ignores_outliers_and_future_data(spark, make_source):
    counts = {date(2024, 5, 13) + timedelta(n): 3 for n in range(35)}
    counts |= {date(2024, 6, 4): 500, date(2024, 6, 17): 500}
    clicks = [
        make_click_row(n, str(day), "search", f"s{n}")
        for day in counts
        for n in range(counts[day])
    ]
    forecast = session_forecast(spark, make_source(website_activity=clicks)).collect()
    assert [row.forecast_sessions for row in forecast] == pytest.approx([3] * 14)


def test_rollup_excludes_bot_and_kiosk_sessions(spark, make_source):
    human_clicks = [
        make_click_row(1, "2024-05-01", "search", session=None),
        make_click_row(2, None, None, received="2024-05-01"),
    ]
    for n in range(60):
        human_clicks += session(
            f"p{n}", "search", *["view_recipe"] * (n % 25), step=10 + 7 * n
        )
    bot_clicks = session("robot", *["view_recipe"] * 200, step=0.8)
    kiosk_clicks = session("kiosk", *["view_recipe"] * 200, step=1500)
    source = make_source(
        website_activity=human_clicks + human_clicks + bot_clicks + kiosk_clicks
    )
    flagged_df = automated_session_detection(spark, source).filter("is_automated")
    assert dict(flagged_df["session_id", "kind"].collect()) == {
        "robot": "robot",
        "kiosk": "kiosk",
    }
    human_source = make_source(website_activity=human_clicks)
    assert_matches_sql(
        daily_event_rollup_people(spark, source), human_source, DAILY_EVENT_ROLLUP
    )


def test_detection_flags_high_rate_and_high_volume_sessions(spark, large_sample):
    expected = query(
        large_sample,
        """select session_id, if(date_diff('day', min(moment), max(moment)) > 7, 'kiosk', 'robot')
        from (
            select *, epoch(moment - lag(moment) over (partition by session_id order by moment)) gap
            from (select distinct session_id, event_timestamp moment from website_activity)
        ) where session_id is not null group by session_id
        having count(*) > 40 and (median(gap) < 3 or count(*) > 1000)""",
    )
    flagged_df = automated_session_detection(spark, large_sample).filter("is_automated")
    assert_same_rows(flagged_df["session_id", "kind"].collect(), expected)
