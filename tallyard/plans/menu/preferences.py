"""Analysis of customers' stated food preferences."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    lit,
    product,
    size,
    sort_array,
    try_divide,
)

from tallyard.functions import all_not_null
from tallyard.functions.text import clean
from tallyard.operators.itemsets import frequent_itemsets
from tallyard.operators.segments import k_means_segments, with_indicator_vector
from tallyard.plans.clicks.log import read_click_log, recipe_views
from tallyard.plans.menu.recipes import read_tagged_recipes
from tallyard.sources.readers import read_tables
from tallyard.sources.scratch import materialize, materialize_with_metrics

MAX_SHOWN_PREFERENCES = 3


def read_preferences(spark: SparkSession, source: str) -> DataFrame:
    """Return the sorted, distinct, cleaned ``tags`` of active survey answers per ``customer_id``.

    Customers without preferences are omitted. The array size is bounded by the number of available
    tags, regardless of how many answers a customer submits.
    """
    answers, tags = read_tables(spark, source, "customer_survey", "recipe_tags")
    valid_tags = tags.select("tag_id", clean("tag_property").alias("tag")).filter(
        "tag != ''"
    )
    return (
        answers.filter(col("is_active") & all_not_null("customer_id"))
        .join(valid_tags, "tag_id")
        .groupBy("customer_id")
        .agg(sort_array(collect_set("tag")).alias("tags"))
    )


def customer_preferences_wide(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's first three preferences as columns, plus the count and full list."""
    return read_preferences(spark, source).select(
        "customer_id",
        size("tags").cast("bigint").alias("pref_count"),
        *[
            get("tags", i).alias(f"food_pref_{i + 1}")
            for i in range(MAX_SHOWN_PREFERENCES)
        ],
        array_join("tags", ",").alias("all_prefs"),
    )


def tag_demand_supply(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers who prefer each tag and the recipes that have it, to find menu gaps."""

    def count_by_tag(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(explode("tags").alias("tag"))
            .groupBy("tag")
            .count()
            .toDF("tag", name)
        )

    demand = count_by_tag(read_preferences(spark, source), "customers")
    supply = count_by_tag(read_tagged_recipes(spark, source), "recipes")
    tag_counts = demand.join(supply, "tag", "full").fillna(0)
    return tag_counts.withColumn(
        "customers_per_recipe", try_divide("customers", "recipes")
    )


def preference_view_match(spark: SparkSession, source: str) -> DataFrame:
    """Count how many of the customers who prefer each tag viewed a recipe with that tag."""
    views = recipe_views(read_click_log(spark, source, required=["user_id"]))
    # Tags are never empty, so the empty string is a safe sentinel for "viewed any recipe".
    viewed_tags = materialize(
        views.select(col("user_id").alias("customer_id"), "recipe_id")
        .join(read_tagged_recipes(spark, source), "recipe_id")
        .select("customer_id", explode(array_append("tags", "")).alias("tag"))
        .distinct()
    )
    viewers = viewed_tags.filter("tag = ''").select(
        "customer_id", lit(True).alias("viewed")
    )
    return (
        read_preferences(spark, source)
        .join(viewers, "customer_id", "left")
        .withColumn("tag", explode("tags"))
        .join(
            viewed_tags.withColumn("matched", lit(True)), ["customer_id", "tag"], "left"
        )
        .groupBy("tag")
        .agg(
            count("*").alias("customers"),
            count("viewed").alias("viewers"),
            count("matched").alias("matching_viewers"),
        )
        .withColumn("match_rate", try_divide("matching_viewers", "viewers"))
    )


def frequent_preference_sets(
    spark: SparkSession, source: str, min_customers: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two or more preferences and compute their lift.

    The minimum support is ``min_customers`` or ``1 / one_in`` of all customers with preferences,
    whichever is greater.
    """
    tag_sets, metrics = materialize_with_metrics(
        _count_preference_sets(read_preferences(spark, source)),
        customers=F.sum("customers"),
    )
    total_customers = metrics["customers"] or 1
    min_support = max(min_customers, math.ceil(total_customers / one_in))
    itemsets = frequent_itemsets(tag_sets, "tags", "customers", min_support).toDF(
        "tags", "customers"
    )
    support = col("customers") / total_customers
    singletons = (
        itemsets.filter("size(tags) = 1")
        .select(get("tags", 0), support)
        .toDF("tag", "share")
    )
    return (
        itemsets.filter(size("tags") > 1)
        .withColumn("tag", explode("tags"))
        .join(singletons, "tag")
        .groupBy("tags", size("tags").alias("set_size"), "customers")
        .agg((support / product("share")).alias("lift"))
    )


def taste_segments(spark: SparkSession, source: str, segments: int = 10) -> DataFrame:
    """Cluster customers by preference and compute each one's squared distance to their centroid."""
    preferences = materialize(read_preferences(spark, source))
    features = with_indicator_vector(
        materialize(_count_preference_sets(preferences)), "tags", "ticked"
    )
    assignments = materialize(
        k_means_segments(features, "ticked", segments, weight="customers")
    )

    exploded_tags = assignments.withColumn("tag", explode("tags"))
    segment_sizes = assignments.groupBy("segment").agg(
        F.sum("customers").alias("members")
    )
    centroids = materialize(
        exploded_tags.groupBy("segment", "tag")
        .agg(F.sum("customers").alias("fans"))
        .join(segment_sizes, "segment")
        .select("segment", "tag", (col("fans") / col("members")).alias("mean"))
        .withColumn(
            "from_nothing", expr("sum(mean * mean) over (partition by segment)")
        )
    )
    # Start from the zero vector's squared distance; each tag adds (1 - mean)^2 - mean^2.
    distance = greatest(first("from_nothing") + F.sum(1 - 2 * col("mean")), lit(0.0))
    distances = (
        exploded_tags.join(centroids, ["segment", "tag"])
        .groupBy("tags", "segment")
        .agg(distance.alias("squared_distance"))
    )
    pref_count = size("tags").cast("bigint").alias("pref_count")
    segmented = preferences.join(materialize(distances), "tags")
    return segmented.select("customer_id", pref_count, "segment", "squared_distance")


def _count_preference_sets(preferences: DataFrame) -> DataFrame:
    """Count the ``customers`` for each distinct ``tags`` array."""
    return preferences.groupBy("tags").agg(count("*").alias("customers"))
