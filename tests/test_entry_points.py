"""Tests for job input validation, output handling and the CLI."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tallyard import cli
from tallyard.functions.dates import today
from tallyard.plans.clicks.rollups import daily_event_rollup_named
from tallyard.plans.customers.addresses import run_address_upsert
from tallyard.plans.delivery.network import Place
from tallyard.plans.delivery.reports import impacted_customers, nearest_supplier
from tallyard.plans.engagement.retention import run_weekly_retention
from tallyard.plans.menu.suggestions import suggest_recipes
from tallyard.plans.orders.reports import urgent_order_report
from tallyard.plans.quality.keys import source_reference_checks
from tallyard.plans.quality.storage import expirable_folders
from tallyard.plans.snapshots.backfill import user_snapshot_backfill
from tallyard.plans.snapshots.metrics import (
    run_database_snapshot,
    run_db_state_snapshot,
    run_metric_snapshots,
    run_user_snapshot,
)
from tallyard.plans.snapshots.plan_changes import plan_history_snapshot
from tallyard.sources.schemas import SchemaError
from tallyard.sources.tables import StoredTable
from tests.comparing import collect_rows
from tests.tables import at, make_click_row, write_file

USER = (1, at("2024-01-02"), None, None, None, None)


def drop_column(source: str, table: str, column: str) -> None:
    path = Path(source, f"{table}.parquet")
    pq.write_table(pq.read_table(path).drop_columns(column), path)


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (nearest_supplier, "us_cities", "geo_location"),
        (impacted_customers, "customer_survey", "is_active"),
        (suggest_recipes, "recipe", "tag_list"),
        (daily_event_rollup_named, "recipe", "recipe_name"),
        (urgent_order_report, "lineitem", "l_quantity"),
        (run_weekly_retention, "event_rollup_table", "event_date"),
        (run_db_state_snapshot, "hosted_databases", "state"),
        (run_database_snapshot, "billing", "plan"),
        (run_user_snapshot, "app_user", "is_staff"),
        (run_metric_snapshots, "app_user", "confirmed_at"),
    ],
)
def test_missing_column_fails_before_any_write(
    spark, make_source, output, job, table, column
):
    source = make_source()
    drop_column(source, table, column)
    with pytest.raises(SchemaError, match=f"{table}: {column} is missing"):
        job(spark, source, output)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (nearest_supplier, ["last_name", "first_name"]),
        (impacted_customers, ["customer_name"]),
        (suggest_recipes, ["email"]),
        (daily_event_rollup_named, ["event_day"]),
    ],
)
def test_reports_are_sorted_by_code_point_with_nulls_last(spark, awkward, job, columns):
    report = job(spark, awkward).collect()
    sort_keys = [[(row[name] is None, row[name]) for name in columns] for row in report]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_snapshot_defaults_to_today_and_is_not_overwritten(spark, make_source, output):
    run_user_snapshot(spark, make_source(app_user=[USER]), output)
    history = run_user_snapshot(
        spark, make_source(app_user=[USER, (2, *USER[1:])]), output
    )
    assert collect_rows(history) == [(today(), 0, 1, 1)]


def test_backfill_adds_missing_days_and_preserves_existing_snapshots(
    spark, make_source, output
):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    run_user_snapshot(
        spark, make_source(app_user=[USER, (2, *USER[1:])]), output, days[1]
    )
    history = user_snapshot_backfill(
        spark, make_source(app_user=[USER]), output, days[0], days[2]
    )
    assert dict(history["day", "total_users"].collect()) == dict(zip(days, [0, 2, 1]))


def test_plan_history_quarantines_records_with_null_key_or_timestamp(
    spark, make_source, output
):
    ts = at("2024-01-02")
    records = [(1, 7, ts), (2, None, ts), (3, 7, None)]
    billing = [
        (row_id, key, "Database", "free", updated, ts)
        for row_id, key, updated in records
    ]
    history = plan_history_snapshot(spark, make_source(billing=billing), output)
    assert collect_rows(history) == [(7, ts, None, "free")]
    quarantined_df = StoredTable.open(spark, f"{output}/set_aside").read()
    assert sorted(row.billing_id for row in quarantined_df.collect()) == [2, 3]


def test_address_upsert_ignores_stale_records(spark, make_source, output):
    # The addresses are synthetic.
    newer_source = make_source(
        customer_address=[(1, 7, "", " Gary", "IN", at("2024-02-01"))]
    )
    older_source = make_source(
        customer_address=[
            (2, 7, "", "Ox", "KS", at("2024-01-01")),
            (3, None, "", "", "", None),
        ]
    )
    for source in (newer_source, older_source, older_source):
        current_df = run_address_upsert(spark, source, output)
    assert collect_rows(current_df) == [(7, 1, "gary", "in", at("2024-02-01"))]
    assert StoredTable.open(spark, f"{output}/set_aside").read().count() == 1
    with pytest.raises(SchemaError, match="bucket_of_8"):
        run_address_upsert(spark, newer_source, output, buckets=4)


def test_reference_checks_continue_after_failure_and_write_orphan_rows(
    spark, make_source, output
):
    source = make_source(
        customer_survey=[(5, None, True), (5, None, False), (None, None, True)]
    )
    drop_column(source, "billing", "plan")
    source_reference_checks(
        spark, make_source(customer_survey=[(6, None, True)]), output
    )
    results = {
        row[0]: row[1:]
        for row in source_reference_checks(spark, source, output).collect()
    }
    assert len(results) == 7
    assert results["billing.billable_id"] == (None, None, None, None, False)
    assert results["customer_survey.customer_id"] == (3, 1, 2, 1, False)
    assert results["customer_survey.tag_id"] == (3, 3, 0, 0, True)
    assert results["website_activity.user_id"] == (0, 0, 0, 0, True)
    orphans_path = f"{output}/customer_survey.customer_id"
    orphans_df = StoredTable.open(spark, orphans_path).read().drop("reason")
    assert set(collect_rows(orphans_df)) == {(5, None, True), (5, None, False)}
    assert expirable_folders(spark, orphans_path).count() == 1


def test_reference_checks_propagate_write_errors(spark, empty, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        source_reference_checks(spark, empty, str(tmp_path / "file"))


def test_cli_parses_options_by_parameter_type():
    def parse(*argv: str):
        return cli.build_parser().parse_args([*argv, "--source", "in"])

    hubs = parse("impacted_customers", "--hubs", "Pleasant Hill,CA", "Gary,IN").hubs
    assert hubs == [Place("Pleasant Hill", "CA"), Place("Gary", "IN")]
    assert parse("run_weekly_retention", "--day", "2024-02-03").day == date(2024, 2, 3)
    assert parse("daily_event_rollup", "--with-names").with_names is True
    assert parse("urgent_order_report").limit == 100
    with pytest.raises(SystemExit):
        parse("urgent_order_report", "--price-order", "lowest")


def test_cli_saves_result(spark, make_source, output):
    source = make_source(recipe=[("r", "Fig pie", ["fig"])])
    argv = [
        "recipe_tag_index",
        "--source",
        source,
        "--save",
        output,
        "--save-format",
        "csv",
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert collect_rows(spark.read.csv(output, header=True)) == [
        ("fig", "1", "1", "Fig pie", "r")
    ]


def test_cli_runs_streaming_job(spark, tmp_path, output, capsys):
    write_file(
        tmp_path / "in/a.parquet",
        "website_activity",
        [make_click_row(1, "2024-05-01", "search")],
    )
    argv = ["follow_events", "--landing", str(tmp_path / "in"), "--output", output]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert "search" in capsys.readouterr().out
