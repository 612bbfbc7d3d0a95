"""Writers for reports and model evaluation scores."""

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tallyard.functions import ColumnOrName
from tallyard.functions.digests import content_digest
from tallyard.sources.folders import Folder
from tallyard.sources.readers import literal_table
from tallyard.sources.scratch import scratch_path

logger = logging.getLogger(__name__)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Atomically write ``df`` to a Parquet folder and read it back.

    The write is idempotent: it is skipped if ``path`` already contains the same data. A folder
    with different data raises ``FileExistsError`` and is never overwritten.
    """
    spark = df.sparkSession
    if not Folder(spark, path).exists():
        temp_path = f"{path.rstrip('/')}.draft-{uuid4().hex}"
        try:
            df.write.parquet(temp_path)
            Folder(spark, temp_path).move_to(path)
        finally:
            Folder(spark, temp_path).remove()
    elif _content(spark.read.parquet(path)) != _content(df):
        raise FileExistsError(f"{path} already holds other rows")
    return spark.read.schema(df.schema).parquet(path)


def write_report(
    df: DataFrame,
    output_path: str | None,
    order_by: Sequence[ColumnOrName],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Sort ``df`` globally and write it with ``publish``.

    The ``tie_break`` columns are the last sort keys and are not written; they let Spark split a
    skewed sort key across tasks. Without ``output_path``, the report goes to the scratch folder.

    Returns the stored report in sorted order. Spark reads files by size rather than by name, so
    this needs a second sort, which only runs if the caller uses the result.
    """
    report = df.orderBy(*order_by, *tie_break).drop(*tie_break)
    published_report = publish(
        report, output_path or scratch_path(df.sparkSession, "report")
    )
    return published_report.orderBy(*order_by, "_metadata.row_index")


def record_scores(
    spark: SparkSession, table: str | None, job: str, **scores: float | None
) -> None:
    """Log model evaluation scores and append them to a table (job, measure, value, recorded_at)."""
    table = table or scratch_path(spark, "scores")
    rows = [(job, *score) for score in scores.items()]
    scores_df = literal_table(spark, "job string, measure string, value double", rows)
    scores_df.withColumn("recorded_at", current_timestamp()).write.mode(
        "append"
    ).parquet(table)
    logger.info("%s scored %s, as recorded in %s", job, scores, table)


def _content(df: DataFrame) -> tuple:
    return df.dtypes, df.select(content_digest(*df.columns)).first()[0]
