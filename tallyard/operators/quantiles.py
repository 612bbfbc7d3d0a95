"""Compute exact medians without holding a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyard.operators.sequences import with_preceding_sum
from tallyard.sources.scratch import materialize


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return the median of the non-null values for each non-null key.

    For an even count, the two middle values are averaged. If ``weight`` is given, that column is
    used as each row's frequency.
    """
    counts = materialize(
        df.dropna(subset=[*keys, value])
        .groupBy(*keys, value)
        .agg((F.sum(weight) if weight else count("*")).alias("_count"))
    )
    midpoints = materialize(
        counts.groupBy(*keys).agg((F.sum("_count") / 2).alias("_half"))
    )
    preceding_count = col("_below")
    return (
        with_preceding_sum(counts, keys, [value], "_count", "_below")
        .join(midpoints, list(keys))
        .filter(col("_half").between(preceding_count, preceding_count + col("_count")))
        .groupBy(*keys)
        .agg(avg(value).alias(output_col))
    )
