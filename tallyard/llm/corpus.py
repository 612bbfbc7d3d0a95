"""Helpers for keying documents and joining per-document results back to the input rows."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    sequence,
    transform,
    when,
)

from tallyard.sources.scratch import materialize_with_cleanup

# Composite key: a non-null document id, and a hash to distinguish different texts with that id.
DOC_KEY = ["doc", "version"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID = 2**63 - 1
_STEP_SETTINGS = {
    # A materialised step no longer needs its shuffle files, but Spark would otherwise keep them
    # until their plan is garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch has several off-heap copies, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def key_columns() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID))
    return [doc_id.alias("doc"), F.hash("text").alias("version")]


def as_doc_id(doc: Column) -> Column:
    """Restore the original document id by mapping the sentinel back to null."""
    return nullif(doc, lit(_NULL_ID))


def keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(*key_columns(), "text")


def keyed_bytes(documents: DataFrame) -> DataFrame:
    return documents.select(*key_columns(), text_bytes().alias("text"))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def unused_column_name(df: DataFrame, prefix: str) -> str:
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}{suffix}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, evaluating it once per row."""
    temp_col = unused_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    key: list[Column] | None = None,
) -> DataFrame:
    """Left join ``findings`` on the document key and add the columns from ``build_columns``.

    ``build_columns`` receives the matching row as a struct, or null for an unmatched document.
    """
    key_col = unused_column_name(documents, "key")
    finding_col = unused_column_name(documents, "found")
    keyed = documents.withColumn(key_col, F.struct(*(key or key_columns())))
    join_condition = [
        col(key_col)[field] == col(finding_col)[field] for field in DOC_KEY
    ]
    joined = keyed.join(
        findings.select(F.struct("*").alias(finding_col)), join_condition, "left"
    )
    return joined.withColumns(dict(build_columns(col(finding_col)))).drop(
        key_col, finding_col
    )


def run_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``steps`` in the shared directory and delete intermediate files.

    Two session configs are overridden while the steps run and restored afterwards.
    """
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        return materialize_with_cleanup(steps)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def numbers(first: Column | int, last: Column | int) -> Column:
    """Return the integers from ``first`` to ``last``, inclusive.

    Unlike ``sequence``, the result is empty rather than descending when ``first > last``.
    """
    first, last = lit(first), lit(last)
    return when(first <= last, sequence(first, last)).otherwise(array())


def with_run_id(
    spans: DataFrame, partition_cols: list[str], start: Column, end: Column
) -> DataFrame:
    """Add a ``run`` id grouping overlapping or adjacent spans per document and ``partition_cols``."""
    window_spec = Window.partitionBy(*DOC_KEY, *partition_cols).orderBy(start)
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    flagged = spans.repartition(*DOC_KEY).withColumn("run", start > prev_max_end)
    return flagged.withColumn("run", count_if("run").over(cumulative_window))
