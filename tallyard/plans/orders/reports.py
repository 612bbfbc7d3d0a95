"""Reports on each customer's top orders and parts by spend."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc_nulls_last

from tallyard.functions.dates import day_of
from tallyard.functions.numbers import to_money
from tallyard.functions.text import clean
from tallyard.operators.ranking import concat_by_rank, top_n_summary, top_n_wide
from tallyard.operators.skew import skew_join
from tallyard.sources.readers import read_table, read_tables
from tallyard.sources.reports import write_report
from tallyard.sources.scratch import materialize, materialize_with_count

PriceOrder = Literal["highest", "text_asc"]

# The cleaned market segment and order priority that the urgent-order report covers.
MARKET_SEGMENT = "automobile"
URGENT_PRIORITY = "1-urgent"

NUM_SLOTS = 3
_PART_SLOTS = {
    "part_{}_key": "part_key",
    "part_{}_quantity": "quantity",
    "part_{}_total_spent": "spent",
}


def urgent_order_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    price_order: PriceOrder = "highest",
    limit: int = 100,
) -> DataFrame:
    """Write the top urgent orders and line items by price for the most recent automobile customers.

    Keys and prices may be stored as numbers, or as strings with thousands separators.
    """
    tables = read_tables(spark, source, "customer", "orders", "lineitem")
    return write_report(
        build_urgent_order_report(*tables, price_order, limit), output, _recency_order()
    )


def urgent_order_report_text_order(
    spark: SparkSession, source: str, output: str | None = None, limit: int = 100
) -> DataFrame:
    """Write the urgent-order report with prices sorted lexicographically, as in legacy reports."""
    return urgent_order_report(spark, source, output, "text_asc", limit)


def build_urgent_order_report(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    price_order: PriceOrder = "highest",
    limit: int = 100,
) -> DataFrame:
    """Summarise three urgent orders per automobile customer, with three line items as columns.

    ``highest`` selects the highest-priced orders; ``text_asc`` sorts prices lexicographically, so
    1000.00 precedes 9.00. The line items are the most expensive across all the customer's urgent
    orders, and customers without any are excluded. The report keeps the ``limit`` customers with
    the most recent selected order.

    Line items are by far the largest input, but they affect only whether a customer is included,
    not their rank. To avoid shuffling them, they are joined to a shortlist of recent customers
    first, falling back to all customers only if too few on the shortlist have line items.
    """
    summaries = _segment_summaries(customer, orders, price_order)

    def with_top_parts(customers: DataFrame) -> DataFrame:
        urgent_orders = _urgent_orders(orders).join(
            customers, "customer_key", "left_semi"
        )
        line_items = _select_line_items(lineitem).join(
            materialize(urgent_orders["customer_key", "order_key"]), "order_key"
        )
        line_items = line_items.withColumn("spent", to_money("l_extendedprice"))
        order_by = [
            desc_nulls_last("spent"),
            *map(asc_nulls_last, ["order_key", "part_key", "quantity"]),
        ]
        parts = top_n_wide(
            line_items, ["customer_key"], order_by, _PART_SLOTS, NUM_SLOTS
        )
        return (
            customers.join(parts, "customer_key")
            .orderBy(*_recency_order())
            .limit(limit)
        )

    shortlist, shortlist_count = materialize_with_count(
        summaries.orderBy(*_recency_order()).limit(2 * limit)
    )
    report, report_count = materialize_with_count(with_top_parts(shortlist))
    if report_count < limit and shortlist_count == 2 * limit:
        report = with_top_parts(materialize(summaries))
    return report.orderBy(*_recency_order())


def urgent_order_differences(spark: SparkSession, source: str) -> DataFrame:
    """Return automobile customers whose urgent total depends on the price sort, and by how much.

    This explains why totals change when a report switches from ``text_asc`` to ``highest``.
    """
    customer, orders = read_tables(spark, source, "customer", "orders")
    numeric_summary, text_summary = (
        _segment_summaries(customer, orders, price_order).drop("last_order_date")
        for price_order in ("highest", "text_asc")
    )
    return (
        numeric_summary.join(
            text_summary.toDF("customer_key", "text_total", "text_orders"),
            "customer_key",
        )
        .withColumn("understated_by", col("total_spent") - col("text_total"))
        .filter(col("understated_by") != 0)
    )


def top_orders_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count orders and summarise the top three by price for each customer and priority."""
    keys = ["customer_key", "priority"]
    orders = clean_customer_orders(read_table(spark, source, "orders"))
    counts = orders.groupBy(*keys).agg(count("*").alias("order_count")).alias("counts")
    top_orders = _summarise_orders(orders, keys, "highest").alias("dearest")
    join_condition = [
        col(f"counts.{key}").eqNullSafe(col(f"dearest.{key}")) for key in keys
    ]
    return counts.join(top_orders, join_condition).select(
        "counts.*", "total_spent", "order_numbers", "last_order_date"
    )


def top_parts_wide(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's top three distinct parts by urgent-order spend, as columns."""
    orders, lineitem = read_tables(spark, source, "orders", "lineitem")
    line_items = _select_line_items(lineitem).filter(col("part_key").isNotNull())
    part_spend = (
        skew_join(line_items, _urgent_orders(orders), ["order_key"])
        .groupBy("customer_key", "part_key")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum(to_money("l_extendedprice")).alias("spent"),
        )
    )
    order_by = [desc_nulls_last("spent"), "part_key"]
    return top_n_wide(part_spend, ["customer_key"], order_by, _PART_SLOTS, NUM_SLOTS)


def clean_customer_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null customer key, clean the priority and round the price to cents."""
    return orders.filter(col("o_custkey").isNotNull()).select(
        col("o_orderkey").alias("order_key"),
        col("o_custkey").alias("customer_key"),
        clean("o_orderpriority").alias("priority"),
        day_of("o_orderdate").alias("order_date"),
        to_money("o_totalprice").alias("price"),
    )


def _urgent_orders(orders: DataFrame) -> DataFrame:
    return clean_customer_orders(orders).filter(col("priority") == URGENT_PRIORITY)


def _select_line_items(lineitem: DataFrame) -> DataFrame:
    return lineitem.select(
        col("l_orderkey").alias("order_key"),
        col("l_partkey").alias("part_key"),
        col("l_quantity").alias("quantity"),
        "l_extendedprice",
    )


def _segment_summaries(
    customer: DataFrame, orders: DataFrame, price_order: PriceOrder
) -> DataFrame:
    segment_customers = customer.filter(clean("c_mktsegment") == MARKET_SEGMENT)
    summaries = _summarise_orders(_urgent_orders(orders), ["customer_key"], price_order)
    return summaries.join(
        segment_customers, col("customer_key") == col("c_custkey"), "left_semi"
    )


def _summarise_orders(
    orders: DataFrame, keys: Sequence[str], price_order: PriceOrder
) -> DataFrame:
    sort_exprs = {
        "highest": desc_nulls_last("price"),
        "text_asc": col("price").cast("string").asc_nulls_last(),
    }
    if price_order not in sort_exprs:
        raise ValueError(
            f"price_order must be one of {sorted(sort_exprs)}, not {price_order!r}"
        )
    aggregates = [
        F.max("order_date").alias("last_order_date"),
        F.sum("price").alias("total_spent"),
        concat_by_rank("order_key").alias("order_numbers"),
    ]
    return top_n_summary(
        orders, keys, [sort_exprs[price_order], "order_key"], NUM_SLOTS, aggregates
    )


def _recency_order() -> list[Column]:
    return [desc_nulls_last("last_order_date"), asc("customer_key")]
