"""Repeat purchases by cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyard.functions.dates import month_of, months_between
from tallyard.functions.text import clean
from tallyard.plans.orders.reports import clean_customer_orders
from tallyard.sources.readers import read_tables


def order_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate buyers and revenue by market segment, first-order month and months elapsed."""
    customer, orders = read_tables(spark, source, "customer", "orders")
    segments = customer.select(
        col("c_custkey").alias("customer_key"), clean("c_mktsegment").alias("segment")
    )
    # Aggregate per customer and month first, so the number of months bounds each window partition.
    monthly_spend = (
        clean_customer_orders(orders)
        .filter(col("order_date").isNotNull())
        .groupBy("customer_key", month_of("order_date").alias("month"))
        .agg(F.sum("price").alias("spent"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
    )
    cohort_keys = ["segment", "cohort_month"]
    retention = (
        monthly_spend.join(segments, "customer_key")
        .groupBy(
            *cohort_keys, months_between("cohort_month", "month").alias("month_num")
        )
        .agg(
            count("*").alias("buyers"),
            F.sum("spent").cast("decimal(22,2)").alias("revenue"),
        )
    )
    # Every customer buys in their first month, so the maximum buyer count is the cohort size.
    cohort_size = (
        F.max("buyers").over(Window.partitionBy(*cohort_keys)).alias("cohort_size")
    )
    return retention.select(*cohort_keys, "month_num", cohort_size, "buyers", "revenue")
