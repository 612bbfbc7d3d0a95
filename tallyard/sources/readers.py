"""Readers that load source tables by name."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallyard.session import map_concurrently
from tallyard.sources.schemas import conform_to_schema, parse_schema

CATALOG_PREFIX = "catalog:"

# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a table and conform it to its declared schema, failing fast on a mismatch.

    ``source`` is a folder containing ``<table_name>.parquet`` (a file or a folder of files), or
    ``catalog:<database>`` for catalog tables. A bare ``catalog:`` also resolves temporary views.
    """
    if source.startswith(CATALOG_PREFIX):
        database = source.removeprefix(CATALOG_PREFIX)
        return conform_to_schema(
            spark.table(f"{database}.{table_name}" if database else table_name),
            table_name,
        )
    # Passing the schema to the reader instead would silently fill missing columns with nulls.
    return conform_to_schema(
        spark.read.parquet(f"{source}/{table_name}.parquet"), table_name
    )


def read_tables(spark: SparkSession, source: str, *table_names: str) -> list[DataFrame]:
    """Read multiple tables with ``read_table``, listing their files concurrently."""
    return map_concurrently(
        spark, lambda table_name: read_table(spark, source, table_name), table_names
    )


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores to parallelize expensive per-row work.

    A table that already has enough input splits is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes > _ROW_GROUP_BYTES or len(df.inputFiles()) > parallelism // 2:
        return df
    return df.repartition(parallelism)


def literal_table(
    spark: SparkSession, schema: str | StructType, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Build a small or empty DataFrame from literal rows without using a Python worker."""
    struct_type = parse_schema(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    parsed_rows = from_json(lit(rows_json), ArrayType(struct_type))
    df = spark.range(1, numPartitions=1).select(inline(parsed_rows))
    return df if rows else df.filter(lit(False))


def calendar_table(
    spark: SparkSession, date_col: str, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per day from ``first_day`` to ``last_day``, inclusive."""
    offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(first_day), col("id").cast("int")).alias(date_col)
    )
