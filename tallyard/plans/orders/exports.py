"""Parsing and validation of CSV order exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, struct, when

from tallyard.functions.numbers import MONEY_TYPE, parse_grouped_number
from tallyard.functions.text import null_if_empty, strip_leading
from tallyard.operators.validation import first_failed_check
from tallyard.sources.reports import publish
from tallyard.sources.scratch import materialize

EXPORT_COLUMNS = [
    "o_orderkey",
    "o_custkey",
    "o_orderdate",
    "o_orderpriority",
    "o_totalprice",
]
# Standard CSV: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def clean_order_export(
    spark: SparkSession, export: str, output: str, quarantine: str
) -> DataFrame:
    """Convert a CSV export of orders with thousands separators into a typed table.

    Rows without a valid order key, customer key, date or price are written to ``quarantine`` with
    their raw values and a ``reason``. An interrupted run can be retried with the same paths.
    """
    validated = materialize(validate_exported_orders(read_order_export(spark, export)))
    publish(
        validated.filter(col("reason").isNotNull()).select("raw.*", "reason"),
        quarantine,
    )
    return publish(
        validated.filter(col("reason").isNull()).drop("raw", "reason"), output
    )


def read_order_export(spark: SparkSession, export: str) -> DataFrame:
    """Read the export as string columns, failing if the header does not match the schema."""
    schema = ", ".join(f"{name} string" for name in EXPORT_COLUMNS)
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(export, multiLine=True, enforceSchema=False)


def validate_exported_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse orders into typed columns, populating ``reason`` and ``raw`` for invalid rows."""
    parsed = raw_orders.select(
        parse_grouped_number("o_orderkey", "bigint").alias("order_key"),
        parse_grouped_number("o_custkey", "bigint").alias("customer_key"),
        col("o_orderdate").try_cast("date").alias("order_date"),
        strip_leading(lower(null_if_empty("o_orderpriority")), "1-").alias(
            "order_priority"
        ),
        parse_grouped_number("o_totalprice", MONEY_TYPE).alias("total_price"),
        struct(*EXPORT_COLUMNS).alias("raw"),
    )
    required = ["order_key", "customer_key", "order_date", "total_price"]
    reason = first_failed_check(
        {f"bad_{name}": col(name).isNull() for name in required}
    )
    return parsed.withColumns(
        {"reason": reason, "raw": when(reason.isNotNull(), col("raw"))}
    )
