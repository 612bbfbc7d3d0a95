"""Referential integrity checks for join keys, since null or dangling keys silently drop rows."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyard.functions.numbers import sum_where
from tallyard.operators.validation import count_key_references
from tallyard.plans.snapshots.accounts import DATABASE
from tallyard.session import map_concurrently
from tallyard.sources.readers import literal_table, read_tables
from tallyard.sources.schemas import SchemaError
from tallyard.sources.scratch import materialize, scratch_path
from tallyard.sources.tables import StoredTable

logger = logging.getLogger(__name__)


class KeyCheck(NamedTuple):
    """A foreign key check from ``table.column`` to ``parent`` for rows matching ``condition``."""

    table: str
    column: str
    parent: str
    parent_column: str
    condition: str = "true"

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


KEY_CHECKS = (
    KeyCheck("customer_address", "customer_id", "customer_data", "customer_id"),
    KeyCheck("customer_survey", "customer_id", "customer_data", "customer_id"),
    KeyCheck("website_activity", "user_id", "customer_data", "customer_id"),
    KeyCheck("customer_survey", "tag_id", "recipe_tags", "tag_id"),
    KeyCheck("event_rollup_table", "user_id", "app_user", "user_id"),
    KeyCheck("hosted_databases", "actor_id", "app_user", "user_id"),
    KeyCheck(
        "billing",
        "billable_id",
        "hosted_databases",
        "id",
        f"billable_type = '{DATABASE}'",
    ),
)

_CHECK_RESULT_SCHEMA = (
    "check_name string, checked_rows bigint, null_rows bigint, dangling_rows bigint, "
    "dangling_ids bigint, passed boolean"
)


def source_reference_checks(
    spark: SparkSession, source: str, review: str | None = None
) -> DataFrame:
    """Count the null and dangling values of each join key, and write the dangling rows for review.

    Checks run concurrently. A check with a missing table or a schema mismatch is logged and
    reported as failed, with null counts. Any other error is raised after all checks have
    finished. Each check overwrites its own stored table under ``review``.
    """
    review = review or scratch_path(spark, "dangling")

    def evaluate_check(check: KeyCheck) -> DataFrame:
        try:
            tables = read_tables(spark, source, check.table, check.parent)
        except (SchemaError, AnalysisException):
            logger.exception("could not check %s", check.name)
            return literal_table(
                spark,
                _CHECK_RESULT_SCHEMA,
                [(check.name, None, None, None, None, False)],
            )
        return _run_check(*tables, check, f"{review}/{check.name}")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, evaluate_check, KEY_CHECKS)
    )


def _run_check(
    child_df: DataFrame, parent_df: DataFrame, check: KeyCheck, review: str
) -> DataFrame:
    child_df = child_df.filter(check.condition)
    key_counts = materialize(
        count_key_references(child_df, check.column, parent_df, check.parent_column),
        "dangling",
    )
    is_dangling = col("dangling")
    dangling_rows = child_df.join(
        key_counts.filter(is_dangling), check.column, "left_semi"
    )
    dangling_rows = dangling_rows.select(
        *child_df.columns, lit("dangling").alias("reason")
    )
    review_table = StoredTable(
        child_df.sparkSession, review, dangling_rows.schema, "reason"
    )
    review_table.replace(["dangling"], dangling_rows)
    return key_counts.select(
        lit(check.name).alias("check_name"),
        sum_where(lit(True), "uses").alias("checked_rows"),
        sum_where(col(check.column).isNull(), "uses").alias("null_rows"),
        sum_where(is_dangling, "uses").alias("dangling_rows"),
        count_if(is_dangling).alias("dangling_ids"),
        (count_if(is_dangling) == 0).alias("passed"),
    )
