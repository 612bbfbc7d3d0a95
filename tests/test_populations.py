"""Tests for exclusion lists, population counts, and snapshot and SCD Type 2 history."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyard.operators.history import (
    BatchKeyError,
    VersionHistory,
    build_validity_periods,
    overwrite_day,
    append_missing_days,
)
from tallyard.operators.incremental import range_bucket
from tallyard.operators.populations import (
    daily_population_counts,
    not_in,
    population_counts,
)
from tallyard.sources.readers import literal_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

VERSIONS_SCHEMA = "id int, valid_from int, valid_to int, plan string"


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.mark.parametrize(
    ("listed", "kept"), [([1, 1], {2}), ([1, None], set()), ([], {1, 2, None})]
)
def test_not_in_follows_sql_null_semantics(spark, listed, kept):
    df = literal_table(spark, "id int", [(1,), (2,), (None,)])
    excluded_df = literal_table(spark, "id int", [(key,) for key in listed])
    assert {row.id for row in not_in(df, "id", excluded_df).collect()} == kept


def test_not_in_uses_aqe_skew_join_for_large_exclusion_list(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kB")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kB")
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, -1) owner"
    )
    result_df = not_in(df, "owner", spark.range(30_000)).agg(count("*"), F.max("id"))
    assert collect_rows(result_df) == [(80_000, 89_999)]
    assert "skew=true" in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_counts_distinct_non_null_members(spark):
    rows = [
        ("a", 1, True),
        ("a", 1, False),
        ("a", 2, None),
        ("a", None, True),
        (None, 1, False),
    ]
    df = literal_table(spark, "plan string, id int, up boolean", rows)
    conditions = {"up": col("up"), "all": lit(True)}
    counts = population_counts(df, ["plan"], "id", conditions, january(1))
    assert_same_rows(
        counts.collect(), [(january(1), "a", 1, 2), (january(1), None, 0, 1)]
    )


def test_daily_counts_handle_unbounded_empty_and_out_of_range_intervals(spark):
    intervals = [
        (None, None),
        ("2023-06-01", "2024-01-02"),
        ("2024-01-02", "2024-01-03"),
        ("2024-01-03", "2024-01-02"),
        ("2024-01-02", None),
        ("2024-02-01", None),
    ]
    df = literal_table(spark, "a date, b date", intervals)
    counts = daily_population_counts(
        df, [], {"n": (col("a"), col("b"))}, january(1), january(3)
    )
    assert dict(counts.collect()) == {january(1): 2, january(2): 3, january(3): 2}


def test_daily_partition_keeps_first_write_until_overwritten(spark, output):
    def make_totals_df(*rows):
        return literal_table(
            spark, "day date, n int", [(str(january(d)), n) for d, n in rows]
        )

    days = [january(1), january(2), january(3)]
    append_missing_days(make_totals_df((1, 10)), output, days[:2])
    stored_df = append_missing_days(
        make_totals_df((1, 11), (2, 21), (3, 31), (4, 41)), output, days
    )
    assert dict(stored_df.collect()) == {january(1): 10, january(3): 31}

    updated_df = overwrite_day(make_totals_df((1, 12), (3, 32)), output, january(1))
    assert dict(updated_df.collect()) == {january(1): 12, january(3): 31}
    (unchanged_file,) = set(stored_df.inputFiles()) & set(updated_df.inputFiles())
    assert "day=2024-01-03" in unchanged_file


def batch(spark, *rows):
    return literal_table(spark, "id int, updated int, plan string", rows)


def test_merge_creates_versions_only_for_newer_updates(spark, output):
    history = VersionHistory(spark, output, VERSIONS_SCHEMA, "id")
    history.merge(batch(spark, *[(key, 5, "free") for key in (1, 2, 3, 4)]), "updated")
    changes = batch(spark, (1, 6, "free"), (2, 5, "team"), (3, 4, "team"), (5, 1, None))
    history.merge(changes, "updated")
    history.merge(changes, "updated")
    unchanged = [(key, 5, None, "free") for key in (2, 3, 4)]
    expected = [(1, 5, 6, "free"), (1, 6, None, "free"), (5, 1, None, None), *unchanged]
    assert_same_rows(history.rows().collect(), expected)


@pytest.mark.parametrize(
    "rows", [[(1, 5, "a"), (1, 6, "b")], [(None, 5, "a")], [(1, None, "a")]]
)
def test_merge_rejects_duplicate_keys_null_keys_and_null_timestamps(
    spark, output, rows
):
    history = VersionHistory(spark, output, VERSIONS_SCHEMA, "id")
    with pytest.raises(BatchKeyError):
        history.merge(batch(spark, *rows), "updated")
    assert history.partitions() == []


def test_validity_periods_merge_consecutive_equal_values_including_nulls(spark):
    df = batch(
        spark, (1, 1, None), (1, 2, None), (1, 3, "a"), (1, 4, "a"), (1, 5, None)
    )
    expected = [(1, 1, 3, None), (1, 3, 5, "a"), (1, 5, None, None)]
    assert_same_rows(
        build_validity_periods(df, "id", "updated", "plan").collect(), expected
    )


def test_range_bucket_partitions_rows_in_sort_order(spark):
    df = literal_table(spark, "n int", [(n,) for n in [5, None, 1, 2, 6, 4, 3]])
    bucket_id = range_bucket(df, "n", 3)
    buckets = [{row.n for row in df.filter(bucket_id == i).collect()} for i in range(3)]
    assert buckets == [{None, 1, 2}, {3, 4}, {5, 6}]
