"""Skew-tolerant window aggregates over each key's preceding rows.

A regular window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
slices that run in parallel, each seeded with a one-row aggregate of the preceding slices. Other
keys use a regular window. The input is read more than once, so materialize it if it is expensive.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyard.functions import ColumnOrName, column
from tallyard.operators.skew import find_hot_keys, shuffle_partitions
from tallyard.sources.scratch import materialize


class _RunningAggregate(NamedTuple):
    """An aggregate in two forms: one for an ordered window and one for an unordered slice."""

    running: Callable[[Column], Column]
    of_slice: Callable[[Column], Column]


_RUNNING_SUM = _RunningAggregate(F.sum, F.sum)
_LAST_NON_NULL = _RunningAggregate(
    lambda value: last(value, ignorenulls=True),
    lambda value: max_by(value, when(value.isNotNull(), col("_position"))),
)


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` among the key's preceding rows.

    For a value that is never null, such as a struct, this is equivalent to ``lag``, or to ``lead``
    when the sort order is reversed.
    """
    return _aggregate_preceding_rows(
        df.withColumn("_value", column(value)),
        keys,
        order_by,
        _LAST_NON_NULL,
        output_col,
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` over the key's preceding rows, or 0 for its first row."""
    totals = _aggregate_preceding_rows(
        df.withColumn("_value", column(value)), keys, order_by, _RUNNING_SUM, output_col
    )
    return totals.fillna(0, [output_col])


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregate: _RunningAggregate,
    output_col: str,
) -> DataFrame:
    value = col("_value")
    running_agg = aggregate.running(value)
    is_hot = find_hot_keys(df, keys)
    non_hot_df = df if is_hot is None else df.filter(~is_hot)
    result = non_hot_df.withColumn(
        output_col, running_agg.over(_preceding_rows_window(keys, order_by))
    ).drop("_value")
    if is_hot is None:
        return result

    # Materialize to pin the range partition boundaries, which could change on recomputation.
    sliced = materialize(
        df.filter(is_hot)
        .repartitionByRange(4 * shuffle_partitions(df.sparkSession), *keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumn("_position", monotonically_increasing_id())
    )
    seed_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(aggregate.of_slice(value).alias("_value"))
        .withColumn(
            "_value", running_agg.over(_preceding_rows_window(keys, ["_slice"]))
        )
        .withColumn("_position", lit(-1))
    )
    hot_result = (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            running_agg.over(_preceding_rows_window([*keys, "_slice"], ["_position"])),
        )
        .filter(col("_position") >= 0)
    )
    return result.unionByName(hot_result.select(*result.columns))
