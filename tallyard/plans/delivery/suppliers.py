"""Supplier coverage and outage impact analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from tallyard.functions.numbers import sum_where
from tallyard.operators.quantiles import exact_median
from tallyard.operators.ranking import most_frequent_items
from tallyard.operators.skew import skew_join
from tallyard.plans.clicks.log import read_click_log, recipe_views
from tallyard.plans.delivery.network import Network
from tallyard.sources.scratch import materialize

COVERAGE_MILES = (50, 100, 250)


def backup_suppliers(spark: SparkSession, source: str, choices: int = 3) -> DataFrame:
    """Return the nearest suppliers for each geocoded address, ranked in fallback order."""
    network = Network(spark, source)
    routes = network.addresses_in(network.nearest_suppliers(network.places, choices))
    return routes.select("address_id", "choice", "customer_id", "supplier_id", "miles")


def supplier_catchments(spark: SparkSession, source: str) -> DataFrame:
    """Compute address counts, customer counts and distance statistics per geocoded supplier.

    Each address is attributed to its nearest supplier.
    """
    network = Network(spark, source)
    routes = network.addresses_in(network.nearest_suppliers(network.places))
    stats = routes.groupBy("supplier_id").agg(
        count("*").alias("addresses"),
        count_distinct("customer_id").alias("customers"),
        avg("miles").alias("mean_miles"),
        F.max("miles").alias("max_miles"),
    )
    medians = exact_median(routes, ["supplier_id"], "miles", "median_miles")
    metric_cols = ["addresses", "customers", "mean_miles", "median_miles", "max_miles"]
    return (
        network.suppliers.join(
            stats.join(medians, "supplier_id"), "supplier_id", "left"
        )
        .fillna(0, ["addresses", "customers"])
        .select("supplier_id", "supplier_name", *metric_cols)
    )


def supplier_radius_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count addresses per state within each coverage radius, and with only one supplier in range."""
    max_radius = max(COVERAGE_MILES)
    network = Network(spark, source)
    # The two nearest suppliers are enough to tell whether zero, one or several are in range.
    nearest = _find_two_nearest_suppliers(network).drop("addresses")
    coverage_aggs = [
        sum_where(col("miles") <= miles, "addresses").alias(f"within_{miles}")
        for miles in COVERAGE_MILES
    ]
    no_fallback = col("fallback_miles").isNull() | (col("fallback_miles") > max_radius)
    has_single_supplier = (col("miles") <= max_radius) & no_fallback
    return (
        network.demand.join(nearest, "city_id", "left")
        .groupBy(col("state").alias("customer_state"))
        .agg(
            F.sum("addresses").alias("addresses"),
            *coverage_aggs,
            sum_where(has_single_supplier, "addresses").alias("single_supplier"),
        )
    )


def supplier_outage_impact(spark: SparkSession, source: str) -> DataFrame:
    """Compute the reassigned addresses and extra miles per fallback for each supplier's outage."""
    extra_miles = col("fallback_miles") - col("miles")
    return (
        _find_two_nearest_suppliers(Network(spark, source))
        .dropna(subset="fallback_supplier_id")
        .groupBy("supplier_id", "fallback_supplier_id")
        .agg(
            F.sum("addresses").alias("addresses"),
            F.sum(col("addresses") * extra_miles).alias("extra_miles"),
        )
    )


def supplier_top_recipes(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """Return each supplier's top recipes by distinct viewers, for inventory planning.

    Each customer is attributed to their nearest supplier.
    """
    views = recipe_views(read_click_log(spark, source, required=["user_id"]))
    distinct_views = materialize(
        views.selectExpr("user_id as customer_id", "recipe_id").distinct()
    )
    supplier_views = skew_join(
        distinct_views, Network(spark, source).customer_suppliers(), ["customer_id"]
    )
    top_recipes = most_frequent_items(
        supplier_views, ["supplier_id"], "recipe_id", top, count="viewers"
    )
    return top_recipes.select("supplier_id", "place", "recipe_id", "viewers")


def _find_two_nearest_suppliers(network: Network) -> DataFrame:
    """Return the nearest and second-nearest (fallback) supplier for each place with addresses."""
    nearest = network.nearest_suppliers(network.demand, 2)
    return nearest.groupBy("city_id", "addresses").agg(
        *[
            F.max(when(col("choice") == rank, col(name))).alias(prefix + name)
            for rank, prefix in ((1, ""), (2, "fallback_"))
            for name in ("supplier_id", "miles")
        ]
    )
