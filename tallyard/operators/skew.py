"""Helpers for balancing work across tasks, especially under data skew from hot keys."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

# A key is hot if it fills a shuffle partition by itself and has at least this many rows.
HOT_ROWS_SETTING = "spark.tallyard.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# The frequency sketch tracks this many keys, enough to find every key with over 0.2% of the rows.
_MAX_TRACKED_KEYS = 2048
_MERGE_GROUPS = 64


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def merge_group() -> Column:
    """Return an extra grouping column for merging per-partition sketches in two stages."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that is much larger than Spark would estimate.

    Spark estimates from file sizes, which understate exploded or highly repetitive data.
    """
    return df.hint("merge")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or ``None`` if no key is hot.

    Requires one scan of the key columns. The predicate only determines where rows are processed,
    so approximation errors cannot affect results.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    max_tracked = lit(_MAX_TRACKED_KEYS)
    sketches = (
        df.select(key_hash.alias("key"), merge_group())
        .groupBy("merge_group")
        .agg(
            (F.count("*") / shuffle_partitions(spark)).alias("fair_share"),
            call_function("approx_top_k", col("key"), max_tracked, max_tracked).alias(
                "leaders"
            ),
        )
    )
    heavy_hitters = F.filter(
        "leaders", lambda entry: entry["count"] >= col("fair_share") / 4
    )
    groups = sketches.select("fair_share", heavy_hitters).collect()
    key_counts = sum((Counter(dict(top_keys)) for _, top_keys in groups), Counter())
    min_hot_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    threshold = max(
        min_hot_rows, sum(rows_per_partition for rows_per_partition, _ in groups)
    )
    hot_hashes = [
        key
        for key, count in key_counts.most_common(_MAX_TRACKED_KEYS)
        if count >= threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a ``lookup`` with one row per key, using a broadcast join for hot keys.

    Spark handles skewed joins automatically, except when ``lookup`` or the next step is grouped by
    the join key; this covers those cases. ``how`` must not keep unmatched ``lookup`` rows, and the
    join keys must have the same types on both sides.
    """
    keys = list(keys)
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.join(lookup, keys, how)
    # Safe to broadcast: one row per hot key, and at most _MAX_TRACKED_KEYS hot keys.
    hot_result = df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), keys, how)
    return df.filter(~is_hot).join(lookup, keys, how).unionByName(hot_result)
