"""Incremental loading of stored tables.

A job can safely be rerun after failing at any point: each step either commits its load together
with its rows or is idempotent. A load scans the affected partitions, but only shuffles and writes
rows that share a key with the incoming data.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod, struct, xxhash64

from tallyard.functions.dates import start_of_day
from tallyard.functions.digests import content_digest
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import Load, StoredTable

Transform = Callable[[DataFrame], DataFrame]

DEFAULT_BUCKETS = 8

# Batches up to this size are checked against the ledger in a single lookup.
_SMALL_BATCH_ROWS = 50_000


class Batch(NamedTuple):
    """Materialized incoming rows and their target partitions."""

    rows: DataFrame
    partitions: list[str]


def pending_loads(
    df: DataFrame,
    arrival_col: str,
    period_of: Callable[[str], Column],
    table: StoredTable,
    prepare: Transform,
    since: date | None = None,
) -> Iterator[tuple[Load, DataFrame]]:
    """Yield loads not yet applied to ``table``, oldest first, one per period of ``arrival_col``.

    A load is identified by its content digest, so a period is yielded again whenever its rows
    change, including deletions. Rows that arrived before ``since`` are skipped. ``prepare`` must be
    a row-wise transform that preserves the ``load`` column (the first day of the period). It runs
    once for all pending loads, so backfilling many costs one scan of the source.
    """
    df = df.filter(col(arrival_col) >= start_of_day(since)) if since else df
    digest = content_digest(*df.columns)
    df = df.withColumn("load", period_of(arrival_col))
    period_digests = sorted(
        df.dropna(subset="load").groupBy("load").agg(digest).collect()
    )
    loads = {
        start: Load(f"{start}/{period_digest}")
        for start, period_digest in period_digests
    }
    pending = [start for start, load in loads.items() if not table.has(load)]
    if pending:
        pending_df = df.filter(
            (col(arrival_col) >= start_of_day(pending[0])) & col("load").isin(pending)
        )
        prepared_df = materialize(prepare(pending_df), "load")
        for start in pending:
            yield loads[start], prepared_df.filter(col("load") == start)


def range_bucket(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Assign each row to one of ``num_buckets`` approximate quantile ranges of ``column``.

    Buckets are numbered from 0, and nulls go to bucket 0.
    """
    percentages = [i / num_buckets for i in range(1, num_buckets + 1)]
    # Collect as strings, because Python would convert timestamps to its local time zone.
    quantiles = percentile_approx(column, percentages, 20 * num_buckets).cast(
        "array<string>"
    )
    bounds = lit(df.select(quantiles).first()[0] or [])
    bounds = bounds.cast(f"array<{df.schema[column].dataType.simpleString()}>")
    return F.size(F.filter(bounds, lambda bound: bound < col(column)))


def append_once(table: StoredTable, batch: DataFrame, load: Load) -> None:
    if not table.has(load):
        table.append(batch, load)
        table.compact()


def get_matching_rows(
    table: StoredTable, batch: Batch, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that match the batch on ``keys``, using a null-safe semi join."""
    keys_df = batch.rows.select(struct(*keys).alias("_wanted"))
    return table.read(batch.partitions).join(
        keys_df, struct(*keys) == col("_wanted"), "semi"
    )


def insert_new_facts(ledger: StoredTable, df: DataFrame) -> Batch:
    """Insert the distinct rows not already in ``ledger``; return the full deduplicated batch."""
    columns = ledger.schema.names
    facts = materialize(df.select(*columns).distinct())
    batch_sizes = _partition_sizes(facts, ledger.partition_by)
    batch = Batch(facts, list(batch_sizes))
    if batch.partitions:
        existing = _find_candidate_duplicates(ledger, batch, batch_sizes)
        existing = existing.select(struct(*columns).alias("_known"))
        ledger.append(facts.join(existing, struct(*columns) == col("_known"), "anti"))
        ledger.compact()
    return batch


def _partition_sizes(df: DataFrame, partition_by: str) -> dict[str, int]:
    sizes = df.dropna(subset=partition_by).groupBy(partition_by).count()
    return dict(
        sizes.withColumn(partition_by, col(partition_by).cast("string")).collect()
    )


def _find_candidate_duplicates(
    ledger: StoredTable, batch: Batch, batch_sizes: dict[str, int]
) -> DataFrame:
    """Return a superset of the stored rows that the batch duplicates, no larger than the batch.

    A large load mostly targets nearly empty partitions, while its few late-arriving rows touch many
    large ones. Looking up only those late rows avoids shuffling the large partitions.
    """
    if sum(batch_sizes.values()) <= _SMALL_BATCH_ROWS:
        return get_matching_rows(ledger, batch, ledger.schema.names)
    stored_sizes = _partition_sizes(ledger.read(batch.partitions), ledger.partition_by)
    large_partitions = [
        part for part, size in stored_sizes.items() if size > batch_sizes[part]
    ]
    row_hash = xxhash64(*ledger.schema.names)
    late_rows = batch.rows.filter(
        col(ledger.partition_by).cast("string").isin(large_partitions)
    )
    late_rows = materialize(late_rows.select(row_hash.alias("_late")))
    candidates = ledger.read(large_partitions).join(
        late_rows, row_hash == col("_late"), "semi"
    )
    return materialize(
        candidates.union(ledger.read(stored_sizes.keys() - large_partitions))
    )


def refresh_summary(
    ledger: StoredTable,
    summary: StoredTable,
    df: DataFrame,
    load: Load,
    aggregate: Transform,
) -> None:
    """Insert new facts into ``ledger`` and recompute the affected partitions of ``summary``.

    Both tables must have the same partitioning. The facts are deduplicated, so ``aggregate`` can
    use plain counts or sums, which Spark partially aggregates before the shuffle.
    """
    if not summary.has(load):
        affected = insert_new_facts(ledger, df).partitions
        summary.replace(
            affected, aggregate(ledger.read(affected)) if affected else None, load
        )


def append_sum_corrections(
    table: StoredTable, targets: Batch, keys: Sequence[str]
) -> None:
    """Append deltas so that the non-key columns sum to ``targets`` for each of its ``keys``."""
    amount_cols = [name for name in table.schema.names if name not in keys]
    negated = {name: -col(name) for name in amount_cols}
    entries = targets.rows.unionByName(
        get_matching_rows(table, targets, keys).withColumns(negated)
    )
    deltas = [
        F.sum(name).cast(table.schema[name].dataType).alias(name)
        for name in amount_cols
    ]
    table.append(entries.groupBy(*keys).agg(*deltas))
    table.compact()


class MergeOnReadTable(StoredTable):
    """An append-only table that applies ``merge`` at read time to produce one row per key.

    ``merge`` must also accept its own output, because compaction stores merged rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        merge: Transform,
    ):
        super().__init__(spark, path, schema, partition_by)
        self._merge = merge

    def upsert(self, batch: DataFrame, load: Load) -> None:
        append_once(self, self._merge(batch), load)

    def rows(self) -> DataFrame:
        return self._compacted(self.read())

    def _compacted(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*self.schema.names)


class BucketedTable(MergeOnReadTable):
    """A ``MergeOnReadTable`` hash-bucketed by key, whose ``merge`` selects whole rows.

    The bucket count is part of the partition column name, so opening the table with a different
    count fails instead of sending keys to the wrong buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int,
        merge: Transform,
    ):
        bucket_col = f"bucket_of_{buckets}"
        super().__init__(
            spark, path, f"{schema}, {bucket_col} bigint", bucket_col, merge
        )
        self._bucket = pmod(xxhash64(key), lit(buckets))

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the bucket column and select the columns of the table schema."""
        return df.withColumn(self.partition_by, self._bucket).select(*self.schema.names)

    def upsert(self, batch: DataFrame, load: Load) -> None:
        super().upsert(self.with_bucket(batch), load)

    def rows(self) -> DataFrame:
        return super().rows().drop(self.partition_by)
