"""Operators for arrays of free-text tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from tallyard.functions.text import clean_tag
from tallyard.sources.scratch import materialize


def flatten_tags(items: DataFrame, tags_col: str, tag_col: str) -> DataFrame:
    """Explode to one row per non-null tag, unquoted and trimmed, dropping null and empty arrays."""
    exploded = (
        items.withColumn(tag_col, explode(tags_col))
        .drop(tags_col)
        .filter(col(tag_col).isNotNull())
    )
    return exploded.withColumn(tag_col, clean_tag(tag_col))


def match_by_tag(
    df: DataFrame, tag_col: str, items: DataFrame, tags_col: str, name_col: str
) -> DataFrame:
    """Add the maximum ``name_col`` among the items whose tags include the row's ``tag_col``.

    Matching is case-sensitive, and unmatched rows are dropped.
    """
    tag_lookup = (
        flatten_tags(items, tags_col, tag_col)
        .groupBy(tag_col)
        .agg(F.max(name_col).alias(name_col))
    )
    return df.join(materialize(tag_lookup), tag_col).select(*df.columns, name_col)
