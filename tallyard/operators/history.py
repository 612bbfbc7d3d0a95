"""Track table history as daily snapshots or slowly changing dimension (SCD Type 2) versions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tallyard.operators.sequences import with_previous_non_null
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import Load, StoredTable


class BatchKeyError(ValueError):
    """A batch has a duplicate key, null key or null update time, so its versions are ambiguous."""


def append_missing_days(
    df: DataFrame, history_path: str, days: Sequence[date]
) -> DataFrame:
    """Append any of ``days`` missing from ``history_path`` and return the full history.

    A stored day is never overwritten, even if it is empty. If no day is missing, ``df`` is not
    evaluated.
    """
    table = _daily_table(df, history_path)
    stored_days = set(table.partitions())
    if missing_days := [day for day in days if str(day) not in stored_days]:
        table.replace(map(str, missing_days), df.filter(col("day").isin(missing_days)))
    return table.read()


def overwrite_day(df: DataFrame, history_path: str, day: date) -> DataFrame:
    """Overwrite only the partition for ``day`` and return the full history."""
    table = _daily_table(df, history_path)
    table.replace([str(day)], df.filter(col("day") == day))
    return table.read()


def _daily_table(df: DataFrame, history_path: str) -> StoredTable:
    return StoredTable(df.sparkSession, history_path, df.schema, "day", summary=True)


def check_one_row_per_key(batch: DataFrame, key: str, updated_at: str) -> None:
    counts = batch.groupBy(key).agg(
        count("*").alias("rows"), count(updated_at).alias("dated")
    )
    invalid = counts.filter(col(key).isNull() | (col("rows") > 1) | (col("dated") == 0))
    if example := invalid.first():
        raise BatchKeyError(
            f"a batch needs exactly one dated row per {key}; found {example}"
        )


def merge_versions(
    history: DataFrame, batch: DataFrame, key: str, updated_at: str
) -> DataFrame:
    """Merge a batch with one row per key into an SCD Type 2 history (``valid_from``, ``valid_to``).

    A new key opens a version. A row whose ``updated_at`` is later than the open version's closes
    that version and opens another. Other rows are ignored, and keys not in the batch are unchanged.
    """
    is_open = col("valid_to").isNull()
    incoming = batch.withColumnRenamed(updated_at, "valid_from").withColumn(
        "valid_to", lit(None).cast(history.schema["valid_to"].dataType)
    )
    version = struct(*history.columns)
    paired = history.filter(is_open).select(key, version.alias("old"))
    paired = paired.join(incoming.select(key, version.alias("new")), key, "full")
    old, new = col("old"), col("new")
    closed = old.withField("valid_to", new["valid_from"])
    versions = when(
        new["valid_from"] > old["valid_from"], array(closed, new)
    ).otherwise(array(coalesce(old, new)))
    return history.filter(~is_open).unionByName(paired.select(inline(versions)))


class VersionHistory(StoredTable):
    """An SCD Type 2 table. A merge rewrites the open versions; closed versions are append-only."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        super().__init__(spark, path, f"{schema}, is_open boolean", "is_open")
        self._key = key

    def merge(
        self, batch: DataFrame, updated_at: str, load: Load | None = None
    ) -> None:
        """Validate that the batch has one row per key, then apply ``merge_versions``."""
        check_one_row_per_key(batch, self._key, updated_at)
        merged = merge_versions(
            self.read(["true"]).drop("is_open"), batch, self._key, updated_at
        )
        self.replace(
            ["true"], merged.withColumn("is_open", col("valid_to").isNull()), load
        )

    def rows(self) -> DataFrame:
        return self.read().drop("is_open")


def get_value_changes(
    df: DataFrame, key: str, order_by: Sequence[str], value: str
) -> DataFrame:
    """Return each key's first row and every row whose ``value`` differs from the previous row's."""
    lagged = with_previous_non_null(df, [key], order_by, struct(value), "_previous")
    unchanged = col("_previous").isNotNull() & col("_previous")[value].eqNullSafe(
        col(value)
    )
    return lagged.filter(~unchanged).drop("_previous")


def build_validity_periods(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Collapse one row per key and time into validity periods over which ``value`` is constant."""
    changes = materialize(
        get_value_changes(df.select(key, time, value), key, [time], value)
    )
    periods = with_previous_non_null(changes, [key], [desc(time)], time, "valid_to")
    return periods.select(key, col(time).alias("valid_from"), "valid_to", value)
