"""Filter and count the members of a population."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyard.functions.numbers import sum_where


def not_in(df: DataFrame, key: str, excluded: DataFrame) -> DataFrame:
    """Return rows whose ``key`` is not in the single column of ``excluded``, as SQL NOT IN does.

    If ``excluded`` is empty, every row is kept. Otherwise null keys are dropped, and a null in
    ``excluded`` drops every row. Spark's built-in NOT IN broadcasts the list regardless of size;
    this plain anti join can be shuffled instead.
    """
    excluded_keys = excluded.toDF("_excluded")
    # Null if there are no excluded keys, otherwise whether any of them is null.
    has_null = excluded_keys.select(F.max(col("_excluded").isNull())).scalar()
    candidates = df.filter(has_null.isNull() | (col(key).isNotNull() & ~has_null))
    return candidates.join(excluded_keys, col(key) == col("_excluded"), "left_anti")


def population_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    conditions: Mapping[str, Column],
    day: date,
) -> DataFrame:
    """Count distinct members per group with a row matching each named condition, dated ``day``.

    Each member is first aggregated to one row of flags, because multiple distinct counts in a
    single aggregation would duplicate every input row once per count.
    """
    flags = df.groupBy(*group_cols, member_col).agg(
        *[bool_or(condition).alias(name) for name, condition in conditions.items()]
    )
    has_member = col(member_col).isNotNull()
    return flags.groupBy(lit(day).alias("day"), *group_cols).agg(
        *[count_if(has_member & col(name)).alias(name) for name in conditions]
    )


def daily_population_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    intervals: Mapping[str, tuple[Column, Column]],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count the rows active in each named date interval, per group and ``day`` in the range.

    Intervals include the start date and exclude the end date; a null bound is unbounded. Each one
    emits +1 at its start and -1 at its end instead of being exploded to a row per day. Without
    ``group_cols`` every day has a row; otherwise a group's rows start at its first interval.
    """
    end_exclusive = date_add(lit(last_day), 1)
    deltas = []
    for name, (start, stop) in intervals.items():
        start, stop = greatest(start, lit(first_day)), least(stop, end_exclusive)
        deltas += [
            struct(
                lit(name).alias("span"),
                when(start < stop, day).alias("since"),
                lit(delta).alias("change"),
            )
            for day, delta in ((start, 1), (stop, -1))
        ]
    net_deltas = (
        df.select(*group_cols, inline(array(*deltas)))
        .groupBy(*group_cols, "span", "since")
        .agg(F.sum("change").alias("change"))
    )
    if not group_cols:
        first_day_df = df.sparkSession.range(1).select(lit(first_day).alias("since"))
        net_deltas = net_deltas.unionByName(first_day_df, allowMissingColumns=True)
    return (
        net_deltas.filter(col("since") < end_exclusive)
        .withColumn("day", explode(sequence("since", lit(last_day))))
        .groupBy("day", *group_cols)
        .agg(
            *[
                sum_where(col("span") == name, "change").alias(name)
                for name in intervals
            ]
        )
    )
