"""Top-N rows per group, returned as rows, aggregated or pivoted into columns.

All operators filter directly on the rank, which lets Spark limit each group to ``n`` rows per input
partition before the shuffle. A hot key therefore never sends all of its rows to one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyard.functions import ColumnOrName, column


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str = "place",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in the ``rank`` column.

    With ``keep_ties``, tied rows share a rank and all rows ranked up to ``n`` are kept.
    """
    rank_expr = F.rank() if keep_ties else row_number()
    ranked = df.withColumn(
        rank, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_n(df, keys, order_by, 1, rank="_place").drop("_place")


def top_n_summary(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate the top ``n`` rows per key. Aggregates may use the rank column, ``place``."""
    return top_n(df, keys, order_by, n).groupBy(*keys).agg(*aggregates)


def concat_by_rank(value: ColumnOrName, separator: str = ",") -> Column:
    """Build an aggregate for ``top_n_summary`` that concatenates values in rank order."""
    entry = struct("place", column(value).cast("string").alias("text"))
    return array_join(sort_array(collect_list(entry))["text"], separator)


def top_n_wide(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    n: int,
) -> DataFrame:
    """Pivot the top ``n`` rows of each key into a single row, with nulls for missing ranks.

    ``values`` maps a column name pattern such as ``part_{}_key`` to the value to pivot.
    """
    pivot_cols = [
        F.max(when(col("place") == rank, column(value))).alias(pattern.format(rank))
        for rank in range(1, n + 1)
        for pattern, value in values.items()
    ]
    return top_n_summary(df, keys, order_by, n, pivot_cols)


def most_frequent_items(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    n: int = 1,
    count: str = "occurrences",
) -> DataFrame:
    """Return the ``n`` most frequent non-null items per key with counts; smaller items win ties."""
    # Filter nulls after aggregating so that other consumers of ``df`` can reuse its shuffle.
    counts = (
        df.groupBy(*keys, item_col)
        .agg(F.count(item_col).alias(count))
        .filter(col(count) > 0)
    )
    return top_n(counts, keys, [desc(count), item_col], n)
