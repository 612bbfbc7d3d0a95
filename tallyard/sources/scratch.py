"""Materialize intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tallyard.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_intermediate_folders: ContextVar[list[Folder] | None] = ContextVar(
    "short_lived", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this application's part of the folder named in ``spark.checkpoint.dir``.

    Where that is unset, the part lies in the warehouse folder and goes when the application ends.
    """
    sc = spark.sparkContext
    app_dir = f"tallyard-{sc.applicationId}"
    base_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        base_dir = spark.conf.get("spark.sql.warehouse.dir")
        folder = Folder(spark, f"{base_dir}/{app_dir}")
        if folder.is_local() and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder.create_until_exit()
    return f"{base_dir}/{app_dir}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics: a later join
    broadcasts the table if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it
    otherwise.
    """
    return _write_scratch_table(df, partition_by, _intermediate_folders.get())


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    outer_folders = _intermediate_folders.get()
    with short_lived_scratch():
        return _write_scratch_table(build_df(), (), outer_folders)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute named aggregates, scanning only the columns they need."""
    materialized_df = materialize(df)
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialized_df, materialized_df.select(*agg_exprs).first().asDict()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete only the tables that this thread materialized within the context."""
    created_folders = []
    token = _intermediate_folders.set(created_folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _write_scratch_table(
    df: DataFrame, partition_by: Sequence[str], created_folders: list[Folder] | None
) -> DataFrame:
    path = scratch_path(df.sparkSession, "step")
    df.write.partitionBy(*partition_by).parquet(path)
    if created_folders is not None:
        created_folders.append(Folder(df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)
