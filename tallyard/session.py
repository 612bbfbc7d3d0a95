"""Spark session creation and concurrent job submission.

Jobs accept any session and never modify its configuration. The session built here is for the CLI.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the call site of each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs that repeat steps per load or iteration exceed the default cache of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A day of streaming state does not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``settings`` and the cluster configuration override the defaults."""
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    active_conf = SparkContext.getOrCreate(conf).getConf()
    missing_defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Apply ``func`` with one thread per item, inheriting the job group and scheduler pool."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
