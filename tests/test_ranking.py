"""Tests for top-N per group, cumulative windows, medians and joins, with and without key skew."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    floor,
    lit,
    spark_partition_id,
)

from tallyard.operators.quantiles import exact_median
from tallyard.operators.ranking import (
    concat_by_rank,
    most_frequent_items,
    top_n,
    top_n_summary,
    top_n_wide,
)
from tallyard.operators.sequences import with_previous_non_null, with_preceding_sum
from tallyard.operators.skew import HOT_ROWS_SETTING, find_hot_keys, skew_join
from tallyard.sources.readers import literal_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

SCORES = [
    ("a", 10, "x"),
    ("a", 10, "y"),
    ("a", 9, None),
    ("a", 8, "y"),
    (None, 1, None),
]


@pytest.fixture
def scores(spark):
    return literal_table(spark, "team string, score int, player string", SCORES)


@pytest.fixture(params=["1", "1000000"], ids=["hot", "plain"])
def readings(request, setting) -> list[tuple]:
    """Return skewed (key, time, value) rows where keys 0 and null each make up about a third."""
    setting(HOT_ROWS_SETTING, request.param)
    rng = random.Random(1)
    return [
        (
            rng.choice([0, None, rng.randrange(1, 30)]),
            time,
            rng.choice([*[None] * 20, time, -3]),
        )
        for time in rng.sample(range(1000), 600)
    ]


def make_readings_df(spark, readings):
    return literal_table(spark, "key bigint, time int, value bigint", readings)


def test_top_n_keeps_ties_only_when_requested(scores):
    assert top_n(scores, ["team"], [desc("score")], 1).count() == 2
    assert top_n(scores, ["team"], [desc("score")], 1, keep_ties=True).count() == 3


def test_top_n_applies_window_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n(spark.range(9).withColumn("k", col("id") > 4), ["k"], ["id"], 3)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_top_n_wide_preserves_rank_positions_with_nulls(scores):
    wide_df = top_n_wide(
        scores, ["team"], ["score", "player"], {"player_{}": "player"}, 3
    )
    assert wide_df.columns == ["team", "player_1", "player_2", "player_3"]
    assert_same_rows(
        wide_df.collect(), [("a", "y", None, "x"), (None, None, None, None)]
    )


def test_summary_lists_values_in_rank_order(scores):
    summary = top_n_summary(scores, ["team"], ["score"], 3, [concat_by_rank("score")])
    assert dict(summary.collect()) == {"a": "8,9,10", None: "1"}


def test_most_frequent_items_ignores_nulls(scores):
    assert collect_rows(most_frequent_items(scores, ["team"], "player")) == [
        ("a", "y", 2, 1)
    ]


@pytest.mark.parametrize("backwards", [False, True])
def test_with_previous_non_null(spark, readings, backwards):
    last_non_null, expected = {}, []
    for key, time, value in sorted(readings, key=lambda row: row[1], reverse=backwards):
        expected.append((key, time, value, last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value
    order_by = [desc("time") if backwards else "time"]
    result_df = with_previous_non_null(
        make_readings_df(spark, readings), ["key"], order_by, "value", "known"
    )
    assert_same_rows(result_df.collect(), expected)


def test_with_preceding_sum(spark, readings):
    totals, expected = defaultdict(int), []
    for key, time, value in sorted(readings, key=lambda row: row[1]):
        expected.append((key, time, value, totals[key]))
        totals[key] += value or 0
    result_df = with_preceding_sum(
        make_readings_df(spark, readings), ["key"], ["time"], "value", "total"
    )
    assert_same_rows(result_df.collect(), expected)


def test_exact_median(spark, readings):
    groups = defaultdict(list)
    for key, time, _ in readings:
        groups[key].append(time // 7)
    del groups[None]
    binned_df = make_readings_df(spark, readings).withColumn(
        "time", floor(col("time") / 7)
    )
    medians = exact_median(binned_df, ["key"], "time", "median")
    assert dict(medians.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, readings, how):
    df = make_readings_df(spark, readings)
    lookup = spark.range(0, 30, 2).select(
        col("id").alias("key"), (-col("id")).alias("label")
    )
    expected = df.join(lookup, "key", how).collect()
    assert_same_rows(skew_join(df, lookup, ["key"], how).collect(), expected)


def test_hot_key_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(180_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    assert df.filter(find_hot_keys(df, ["key"])).count() == 60_000
    assert find_hot_keys(df, ["id"]) is None

    numbered_df = with_preceding_sum(df, ["key"], ["id"], lit(1), "number")
    joined_df = skew_join(
        df, df.groupBy("key").agg(F.max("id").alias("number")), ["key"]
    )
    is_hot = expr("key = 0 and number >= 0")
    for result_df in (numbered_df, joined_df):
        partition_counts = result_df.groupBy(spark_partition_id()).agg(count_if(is_hot))
        assert (
            max(hot_row_count for _, hot_row_count in partition_counts.collect())
            < 20_000
        )
