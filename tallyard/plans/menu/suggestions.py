"""Recipe suggestions based on customers' stated preferences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
)

from tallyard.functions.text import clean
from tallyard.operators.geocoding import (
    PLACE_KEY,
    gazetteer_entries,
    geocode,
    with_place,
)
from tallyard.operators.itemsets import contained_itemsets, subsets
from tallyard.operators.ranking import first_per_key, top_n, top_n_wide
from tallyard.operators.skew import force_shuffle_join
from tallyard.operators.tags import match_by_tag
from tallyard.operators.validation import first_failed_check
from tallyard.plans.menu.preferences import MAX_SHOWN_PREFERENCES, read_preferences
from tallyard.plans.menu.recipes import read_tagged_recipes, suggestion_order
from tallyard.sources.readers import read_tables
from tallyard.sources.reports import write_report
from tallyard.sources.scratch import materialize

_MAILING_SOURCE_TABLES = (
    "customer_data",
    "customer_address",
    "us_cities",
    "customer_survey",
    "recipe_tags",
    "recipe",
)


def suggest_recipes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the mailing list: each customer's first preferences and a recipe matching the first."""
    mailing_list = build_suggestions(
        *read_tables(spark, source, *_MAILING_SOURCE_TABLES)
    )
    return write_report(mailing_list, output, [asc_nulls_last("email"), "customer_id"])


def build_suggestions(
    customers: DataFrame,
    addresses: DataFrame,
    cities: DataFrame,
    answers: DataFrame,
    tags: DataFrame,
    recipes: DataFrame,
    num_slots: int = MAX_SHOWN_PREFERENCES,
) -> DataFrame:
    """Return each geocoded customer's first active answers as columns, with a matching recipe.

    Answers are sorted by raw tag and cleaned for output. Each is repeated once per match between
    the customer's addresses and the gazetteer, so one tag can fill several slots. Customers whose
    first preference does not exactly match any recipe tag are excluded.
    """
    # Materialize, or the join would reuse this partitioning and Spark could not split skewed keys.
    place_counts = materialize(gazetteer_entries(cities).groupBy(*PLACE_KEY).count())
    geocoded = geocode(addresses, place_counts, "customer_city", "customer_state")
    match_counts = geocoded.groupBy("customer_id").agg(F.sum("count").alias("matches"))

    # Limit fan-out: at most num_slots answers, and num_slots copies of each, can reach the output.
    tag_order = [asc_nulls_last("tag_property")]
    active_tags = (
        answers.filter("is_active")
        .join(tags, "tag_id")
        .select("customer_id", "tag_property")
    )
    replicated = (
        top_n(active_tags, ["customer_id"], tag_order, num_slots)
        .join(match_counts, "customer_id")
        .withColumn("copy", explode(sequence(lit(1), least("matches", lit(num_slots)))))
    )
    prefs_wide = top_n_wide(
        replicated,
        ["customer_id"],
        tag_order,
        {"food_pref_{}": clean("tag_property")},
        num_slots,
    )
    mailing_list = customers.select("customer_id", "email", "first_name").join(
        prefs_wide, "customer_id"
    )
    suggested = match_by_tag(
        mailing_list, "food_pref_1", recipes, "tag_list", "recipe_name"
    )
    return suggested.withColumnRenamed("recipe_name", "suggested_recipe")


def mailing_exclusion_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the customers on the mailing list and those excluded at each step."""
    tables = read_tables(spark, source, *_MAILING_SOURCE_TABLES)
    customers, addresses, cities, answers, tags, _ = tables
    keyed_addresses = with_place(addresses, "customer_city", "customer_state")
    steps = {
        "no_address": addresses,
        "unlisted_place": keyed_addresses.join(
            gazetteer_entries(cities), PLACE_KEY, "left_semi"
        ),
        "no_preference": answers.filter("is_active").join(tags, "tag_id", "left_semi"),
        "no_recipe": build_suggestions(*tables),
    }
    for name, df in steps.items():
        passed = df.select("customer_id", lit(True).alias(name)).distinct()
        customers = customers.join(passed, "customer_id", "left")
    outcome = coalesce(
        first_failed_check({name: isnull(name) for name in steps}), lit("mailed")
    )
    return customers.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("customers")
    )


def best_matching_recipes(spark: SparkSession, source: str) -> DataFrame:
    """Return the recipe that matches the most of each customer's first three preferences.

    To avoid joining customers directly to recipes, the best recipe is computed once per distinct
    subset of those preferences. Each customer gets the recipe for their largest matched subset.
    """
    shown_prefs = F.slice("tags", 1, MAX_SHOWN_PREFERENCES).alias("shown")
    customers = materialize(
        read_preferences(spark, source).select("customer_id", shown_prefs)
    )
    tag_sets = materialize(customers.select("shown").distinct())
    itemsets = tag_sets.withColumn(
        "itemset", explode(subsets("shown", MAX_SHOWN_PREFERENCES))
    )

    # Assign increasing ids in suggestion order: min() is much cheaper on a number than on a name.
    candidates = first_per_key(
        read_tagged_recipes(spark, source), ["tags"], suggestion_order()
    )
    recipes = materialize(
        candidates.orderBy(*suggestion_order()).withColumn(
            "turn", monotonically_increasing_id()
        )
    )
    recipe_itemsets = contained_itemsets(
        recipes["turn", "tags"], "tags", itemsets, MAX_SHOWN_PREFERENCES
    )
    best_ranks = materialize(
        recipe_itemsets.groupBy("itemset").agg(F.min("turn").alias("turn"))
    )
    matches = force_shuffle_join(itemsets).join(best_ranks, "itemset")
    matches = matches.withColumn("matched_prefs", size("itemset"))
    best_matches = first_per_key(matches, ["shown"], [desc("matched_prefs"), "turn"])
    output_cols = ["recipe_id", "recipe_name", "matched_prefs"]
    best_recipes = materialize(
        best_matches.join(recipes, "turn").select("shown", *output_cols)
    )
    return customers.join(best_recipes, "shown").select("customer_id", *output_cols)
