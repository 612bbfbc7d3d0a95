"""Replay an archived table through a streaming job to backfill its output tables from scratch."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.incremental import range_bucket
from tallyard.operators.skew import shuffle_partitions
from tallyard.sources.feeds import Feed
from tallyard.sources.folders import Folder
from tallyard.sources.readers import read_table, repartition_small_table
from tallyard.sources.scratch import scratch_path

# Minimum number of batches in a replay.
BATCHES_SETTING = "spark.tallyard.replayBatches"
DEFAULT_BATCHES = 3
# Streaming state holds roughly one batch, so large tables are split into more batches.
_ROWS_PER_STATE_PARTITION = 1_000_000

StreamingJob = Callable[[SparkSession, Feed, str], DataFrame]


def replay(
    spark: SparkSession, source: str, table: str, arrival_col: str, job: StreamingJob
) -> DataFrame:
    """Replay all rows of ``table`` unchanged through ``job``, batched in ``arrival_col`` order.

    All batches are staged in one pass and then moved to the landing directory one at a time. After
    each move, the job resumes from its checkpoint and catches up. Returns the job's final result.
    """
    work_dir = scratch_path(spark, f"replay-{table}")
    feed = Feed(f"{work_dir}/landing")
    df = read_table(spark, source, table)
    num_batches = max(
        int(spark.conf.get(BATCHES_SETTING, str(DEFAULT_BATCHES))),
        math.ceil(df.count() / shuffle_partitions(spark) / _ROWS_PER_STATE_PARTITION),
    )
    batched_df = df.withColumn("batch", range_bucket(df, arrival_col, num_batches))
    repartition_small_table(batched_df).write.partitionBy("batch").parquet(
        f"{work_dir}/waiting"
    )
    staging_dir = Folder(spark, f"{work_dir}/waiting")
    batch_dirs = [
        name for i in range(num_batches) if staging_dir.holds(name := f"batch={i}")
    ]
    if not batch_dirs:
        df.write.parquet(feed.landing)
        return job(spark, feed, f"{work_dir}/output")
    for i, name in enumerate(batch_dirs):
        Folder(spark, f"{work_dir}/waiting/{name}").move_to(f"{feed.landing}/{i}")
        result = job(spark, feed, f"{work_dir}/output")
    return result
