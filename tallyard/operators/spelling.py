"""Fuzzy string matching by edit distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
)


def join_within_edit_distance(
    df: DataFrame,
    text_col: str,
    lookup: DataFrame,
    name_col: str,
    keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Join to ``lookup`` on ``keys`` where ``name_col`` is within ``max_edits`` of ``text_col``.

    Each name is split into ``max_edits + 1`` segments, so a match must contain one segment unchanged
    and near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). The Levenshtein
    distance, ``edits``, is computed only for those pairs. A pair appears once per shared segment.
    """
    num_segments = max_edits + 1
    start = f"(_length * _piece div {num_segments})"
    end = f"(_length * (_piece + 1) div {num_segments})"
    segment_id = explode(sequence(lit(0), lit(max_edits)))
    segment_index = (
        lookup.withColumn("_length", length(name_col))
        .withColumn("_piece", segment_id)
        .withColumn(
            "_content", expr(f"substring({name_col}, {start} + 1, {end} - {start})")
        )
    )
    # At least one unchanged segment has no more edits before it than segments before it, and
    # likewise after it, which bounds how far it can have shifted.
    text_length = length(text_col)
    length_diff = text_length - col("_length")
    candidate_lengths = sequence(
        greatest(text_length - max_edits, lit(0)), text_length + max_edits
    )
    probes = (
        df.withColumn("_length", explode(candidate_lengths))
        .withColumn("_piece", segment_id)
        .withColumn("_shift", explode(sequence(-col("_piece"), "_piece")))
        .filter(F.abs(length_diff - col("_shift")) <= max_edits - col("_piece"))
        .filter(f"{start} + _shift >= 0")
        .withColumn(
            "_content",
            expr(f"substring({text_col}, {start} + _shift + 1, {end} - {start})"),
        )
    )
    edit_distance = levenshtein(text_col, name_col, max_edits).alias("edits")
    pairs = probes.join(segment_index, [*keys, "_length", "_piece", "_content"])
    return pairs.select(*df.columns, *lookup.drop(*keys).columns, edit_distance).filter(
        "edits >= 0"
    )
