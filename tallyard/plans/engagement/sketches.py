"""Approximate weekly retention using Theta sketches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from tallyard.plans.engagement.retention import MAX_RETENTION_WEEK, weekly_activity
from tallyard.sources.readers import read_table
from tallyard.sources.scratch import materialize_with_metrics, scratch_path

logger = logging.getLogger(__name__)

# Users are hash-partitioned into shards, and each shard's sketch retains about 2 ** bits entries.
SHARDS = 32
SKETCH_BITS = 14

# Sample size at which four standard errors equal 5% of a week's active users.
_USER_SAMPLE_SIZE = 6400


def approx_retention(
    spark: SparkSession,
    source: str,
    sketch_path: str | None = None,
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Estimate how many of each week's active users return 1 to 12 weeks later.

    One bounded-size Theta sketch per week and shard is appended to ``sketch_path``, and retention
    for all week pairs is computed from the stored sketches. Sketch union is idempotent, so the job
    is safe to rerun.
    """
    sketch_path = sketch_path or scratch_path(spark, "weekly-sketches")
    activity = weekly_activity(read_table(spark, source, "event_rollup_table"))
    shard = pmod(xxhash64("user_id"), lit(SHARDS)).alias("shard")
    sketch = theta_sketch_agg("user_id", bits).alias("users")
    sketches = activity.groupBy("event_week", shard).agg(sketch)
    sketches.write.mode("append").parquet(sketch_path)
    return estimate_weekly_retention(
        spark.read.schema(sketches.schema).parquet(sketch_path), bits
    )


def estimate_weekly_retention(
    sketches: DataFrame, bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate retention by intersecting each week's ``users`` sketches with those of later weeks.

    An intersection is sampled at the rate of the week with more users. A warning is logged if that
    leaves too few samples from a small base week to keep the error within 5% of its active users.
    """
    merged = sketches.groupBy("event_week", "shard").agg(theta_union_agg("users", bits))
    sketch_cols = {
        "base": "base",
        "later": "later",
        "both": theta_intersection("base", "later"),
    }
    sums = [
        F.sum(theta_sketch_estimate(sketch)).alias(name)
        for name, sketch in sketch_cols.items()
    ]
    base = col("base")
    later = col("later")
    capacity = col("shards") * 2**bits
    estimates, metrics = materialize_with_metrics(
        merged.toDF("base_week", "shard", "base")
        .withColumn("week_num", explode(sequence(lit(1), lit(MAX_RETENTION_WEEK))))
        .withColumn("later_week", date_add("base_week", col("week_num") * 7))
        .join(
            merged.toDF("later_week", "shard", "later"), ["later_week", "shard"], "left"
        )
        .groupBy("base_week", "week_num")
        .agg(*sums, count("*").alias("shards")),
        rough=count_if(
            (later > capacity) & (base / later * capacity < _USER_SAMPLE_SIZE)
        ),
    )
    if metrics["rough"]:
        logger.warning(
            "%d estimates may be off by over 5%%; use more bits", metrics["rough"]
        )
    returned = least(coalesce("both", lit(0)), base).alias("approx_returned")
    return estimates.select(
        "base_week", "week_num", base.alias("approx_active"), returned
    )
