"""Test retention on hand-computed cases, and its estimates and predictions against ground truth."""

import calendar
from datetime import date, timedelta

import numpy as np
import pytest

from tallyard.functions.dates import today, week_start
from tallyard.plans.engagement.prediction import (
    build_first_week_features,
    retention_model,
)
from tallyard.plans.engagement.retention import (
    build_retention_matrix,
    run_weekly_retention,
)
from tallyard.plans.engagement.sketches import approx_retention
from tallyard.plans.engagement.sql import COHORTS_CTES
from tallyard.sources.readers import read_tables
from tests.comparing import get_physical_plan, query, read_scores, collect_rows
from tests.tables import at


def make_user_row(user_id: int, created: str, confirmed: str | None = None) -> tuple:
    return user_id, at(created), confirmed and at(confirmed), None, False, "ad"


def action(user_id: int, day: str, recorded: str | None = None) -> tuple:
    return user_id, date.fromisoformat(day), at(recorded or day), "sign_in"


def test_retention_matrix_matches_expected_rows(spark, make_source):
    source = make_source(
        app_user=[
            make_user_row(1, "2024-01-06"),
            make_user_row(2, "2024-01-02"),
            make_user_row(3, "2023-12-30"),
        ],
        event_rollup_table=[action(1, "2024-01-07")] * 3,
    )
    users_df, actions_df = read_tables(spark, source, "app_user", "event_rollup_table")
    run_date = date(2024, 1, 10)
    sunday_df = build_retention_matrix(
        users_df, actions_df, run_date, lookback_days=7, weeks=2
    )
    assert collect_rows(sunday_df) == [(date(2023, 12, 31), 2, 0.0, 50.0, 0.0)]
    monday_df = build_retention_matrix(
        users_df, actions_df, run_date, 7, 2, calendar.MONDAY
    )
    assert collect_rows(monday_df) == [(date(2024, 1, 1), 2, 50.0, 0.0, 0.0)]


def test_lookback_filter_is_pushed_down_to_both_scans(spark, sample, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    tables = read_tables(spark, sample, "app_user", "event_rollup_table")
    plan = get_physical_plan(build_retention_matrix(*tables, date(2024, 6, 30)))
    assert plan.count("GreaterThanOrEqual(created_at,2024-03-31") == 2
    assert "event_name" not in plan


def test_run_date_defaults_to_today(spark, make_source, output):
    recent = today() - timedelta(10)
    old = today() - timedelta(200)
    source = make_source(
        app_user=[make_user_row(1, str(recent)), make_user_row(2, str(old))]
    )
    matrix_df = run_weekly_retention(spark, source, output)
    assert [row.signup_week for row in matrix_df.collect()] == [week_start(recent)]


def check_estimated_returns(spark, source: str, **options) -> None:
    sql = f"with {COHORTS_CTES} select event_week, list(user_id) from user_weeks group by 1 order by 1"
    users_by_week = {week: set(users) for week, users in query(source, sql)}
    rows = approx_retention(spark, source, **options).collect()
    assert sorted(row[:2] for row in rows) == [
        (w, n) for w in users_by_week for n in range(1, 13)
    ]
    for week, week_offset, approx_active, approx_retained in rows:
        later_users = users_by_week.get(week + timedelta(weeks=week_offset), set())
        tolerance = max(2, 0.05 * len(users_by_week[week]))
        assert abs(approx_active - len(users_by_week[week])) <= tolerance
        assert (
            abs(approx_retained - len(users_by_week[week] & later_users)) <= tolerance
        )
        assert 0 <= approx_retained <= (approx_active if later_users else 0)


def test_approx_retention_is_within_tolerance(spark, source):
    check_estimated_returns(spark, source)


def test_approx_retention_with_skewed_weekly_cardinality(spark, make_source):
    users_by_week = {
        "2024-01-07": range(0, 3000, 100),
        "2024-01-14": range(1500, 120_000),
    }
    actions = [
        action(user_id, week)
        for week, users in users_by_week.items()
        for user_id in users
    ]
    check_estimated_returns(spark, make_source(event_rollup_table=actions))


def test_approx_retention_when_cardinality_exceeds_sketch_capacity(spark, make_source):
    users_by_week = {"2024-01-07": range(80_000), "2024-01-14": range(30_000, 120_000)}
    actions = [
        action(user_id, week)
        for week, users in users_by_week.items()
        for user_id in users
    ]
    check_estimated_returns(spark, make_source(event_rollup_table=actions), bits=9)


def test_single_row_week_does_not_resize_other_sketches(
    spark, make_source, tmp_path, caplog
):
    def get_sketch_sizes(name: str, *extra_rows: tuple) -> list[int]:
        actions = [
            *extra_rows,
            *(action(user_id, "2024-01-14") for user_id in range(50_000)),
        ]
        source = make_source(event_rollup_table=actions)
        approx_retention(spark, source, f"{tmp_path}/{name}", bits=6)
        sketches_df = spark.read.parquet(f"{tmp_path}/{name}").filter(
            "event_week = '2024-01-14'"
        )
        return sorted(len(row.users) for row in sketches_df.collect())

    baseline_sizes = get_sketch_sizes("alone")
    assert max(baseline_sizes) < 8 * 2**7 and "may be off" not in caplog.text
    assert get_sketch_sizes("stray", action(1, "2024-01-07")) == baseline_sizes
    assert "1 estimates may be off" in caplog.text


def test_model_auc_and_calibration_on_holdout_signups(spark, large_sample, output):
    expected_labels = query(
        large_sample,
        """select user_id, count(*) filter (event_date - u.created_at::date between 14 and 27) > 0
        from app_user u left join event_rollup_table using (user_id)
        where strftime(u.created_at, '%Y-%m') = '2024-05' group by all order by all""",
    )
    rows = sorted(retention_model(spark, large_sample, scores=output).collect())
    assert [row[:2] for row in rows] == expected_labels
    retained = np.array([row.retained for row in rows])
    probabilities = np.array([row.probability for row in rows])
    auc = (
        np.sign(probabilities[retained][:, None] - probabilities[~retained]).mean() + 1
    ) / 2
    assert auc >= 0.75 and abs(probabilities.mean() - retained.mean()) <= 0.05
    assert read_scores(output)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_features_do_not_leak_data_after_first_week(spark, make_source):
    source = make_source(
        app_user=[
            make_user_row(1, "2024-05-01"),
            make_user_row(2, "2024-05-01", confirmed="2024-05-08"),
        ],
        event_rollup_table=[
            action(2, "2024-05-02", recorded="2024-05-08"),
            action(2, "2024-05-15"),
        ],
    )
    tables = read_tables(spark, source, "app_user", "event_rollup_table")
    inactive_user, retained_user = (
        build_first_week_features(*tables).orderBy("user_id").collect()
    )
    assert inactive_user.features == retained_user.features
    assert (inactive_user.retained, retained_user.retained) == (False, True)
    assert {row.probability for row in retention_model(spark, source).collect()} == {
        0.5
    }
