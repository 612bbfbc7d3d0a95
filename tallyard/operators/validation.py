"""Data quality and referential integrity checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when


def first_failed_check(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null for a valid row."""
    return coalesce(
        *[when(condition, name) for name, condition in failure_conditions.items()]
    )


def count_key_references(
    df: DataFrame, key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Count the ``uses`` of each foreign ``key``, including null, and flag orphans as ``dangling``.

    Aggregates before joining, so each key is joined once however often it is referenced.
    """
    known_keys = parent_df.select(
        col(parent_key).alias(key), lit(True).alias("known")
    ).distinct()
    key_counts = df.groupBy(key).agg(count("*").alias("uses"))
    is_orphan = col(key).isNotNull() & col("known").isNull()
    return key_counts.join(known_keys, key, "left").select(
        key, "uses", is_orphan.alias("dangling")
    )
