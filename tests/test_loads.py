"""Tests that incremental jobs ingest every load and that small loads stay cheap on large tables."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyard.operators.incremental import MergeOnReadTable, insert_new_facts
from tallyard.plans.clicks.incremental import (
    daily_rollup_incremental,
    key_action_rollup,
)
from tallyard.plans.customers.addresses import run_address_upsert
from tallyard.sources.feeds import Feed
from tallyard.sources.readers import literal_table
from tallyard.sources.tables import Load, StoredTable
from tallyard.streaming.clicks import follow_daily_rollup
from tallyard.streaming.recipes import follow_search_attribution
from tests.comparing import collect_rows, measure_shuffle_rows
from tests.tables import at, make_click_row, write_file

VIEW_PAYLOAD = json.dumps({"event": "view_recipe", "recipe_id": "r"})


def count_rows_on_disk(folder: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def make_feed_loader(streaming_job):
    return lambda spark, source, output: streaming_job(
        spark, Feed(f"{source}/website_activity.parquet"), output
    )


def latest_key_actions(spark, source, output):
    latest_file = max(Path(source, "website_activity.parquet").iterdir())
    return key_action_rollup(spark, source, output, since=at(latest_file.stem).date())


def test_incremental_rollup_ingests_smaller_subsequent_extracts(
    spark, make_source, output
):
    for event_ids, total in (([1, 2, 3], 3), ([4, 5], 5), ([5, 6], 6)):
        source = make_source(
            website_activity=[
                make_click_row(n, "2024-05-01", "search") for n in event_ids
            ]
        )
        assert (
            daily_rollup_incremental(spark, source, output).first().num_events == total
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (latest_key_actions, "website_activity"),
        (make_feed_loader(follow_daily_rollup), "website_activity"),
        (make_feed_loader(follow_search_attribution), "website_activity"),
        (run_address_upsert, "customer_address"),
    ],
    ids=["key_actions", "daily_rollup", "attribution", "addresses"],
)
def test_small_load_shuffles_and_writes_few_rows(spark, tmp_path, output, job, table):
    def run_load(ids: range, load_date: str) -> None:
        if table == "customer_address":
            name = "all"
            rows = [(n, n, "", "Gary", "IN", at(load_date)) for n in ids]
        else:
            name = load_date
            rows = [
                (n, f"s{n}", n, at("2024-05-31 12:00"), VIEW_PAYLOAD, at(load_date))
                for n in ids
            ]
        write_file(tmp_path / f"{table}.parquet/{name}.parquet", table, rows)
        job(spark, str(tmp_path), output)

    run_load(range(20_000), "2024-05-31")
    initial_count = count_rows_on_disk(output)
    assert (
        0
        < measure_shuffle_rows(
            spark, lambda: run_load(range(19_950, 20_050), "2024-06-01")
        )
        < 3_000
    )
    assert 0 < count_rows_on_disk(output) - initial_count <= 200


def test_late_rows_in_large_load_do_not_shuffle_fact_table(spark, output, setting):
    def make_facts_df(*range_args: int):
        return spark.range(*range_args).selectExpr(
            "nullif(id, 0) as id", "id div 30000 as day"
        )

    setting("spark.sql.autoBroadcastJoinThreshold", "64k")
    fact_table = StoredTable(spark, output, "id bigint, day bigint", "day")
    fact_table.append(make_facts_df(300_010).filter("id is distinct from 5000"))
    batch_df = make_facts_df(300_000, 360_000).union(make_facts_df(0, 300_000, 5_000))
    assert (
        0
        < measure_shuffle_rows(spark, lambda: insert_new_facts(fact_table, batch_df))
        < 130_000
    )
    assert fact_table.read().count() == fact_table.read().distinct().count() == 360_000


def test_compaction_merges_rows_by_key(spark, output):
    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    table = MergeOnReadTable(spark, output, "key int, n bigint", "key", sum_by_key)
    for load_id in range(3):
        table.upsert(literal_table(spark, table.schema, [(1, 5)]), Load(str(load_id)))
    assert (table.read().count(), collect_rows(table.rows())) == (3, [(1, 15)])
    table.compact(most_writes=2)
    assert collect_rows(table.read()) == [(1, 15)]
