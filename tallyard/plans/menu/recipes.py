"""The recipe catalogue and its tags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    get,
    lit,
    lower,
    right,
    size,
    split,
    when,
)

from tallyard.functions.text import normalise_tags
from tallyard.operators.ranking import first_per_key, top_n
from tallyard.operators.similarity import find_similar_sets
from tallyard.operators.tags import flatten_tags
from tallyard.sources.readers import read_table, repartition_small_table
from tallyard.sources.reports import record_scores
from tallyard.sources.scratch import materialize, materialize_with_metrics

# Tagged recipes with one of these id suffixes are held out of training to evaluate the tag model.
HOLDOUT_SUFFIXES = ("0", "1", "2")

# This token is added to every recipe name, so its rules predict the most common tags.
_WILDCARD_WORD = ""
# Pseudo-count added to each word's recipe count so that rare words do not get inflated scores.
_SCORE_SMOOTHING = 3


def read_tagged_recipes(spark: SparkSession, source: str) -> DataFrame:
    """Return each recipe's id, name and sorted, distinct, normalised ``tags``."""
    recipes = _read_recipes(spark, source)
    return recipes.select(
        "recipe_id", "recipe_name", normalise_tags("tag_list").alias("tags")
    )


def suggestion_order() -> list[Column]:
    """Return the sort order that breaks ties between equally good recipe matches."""
    return [desc_nulls_last("recipe_name"), asc("recipe_id")]


def recipe_tag_index(spark: SparkSession, source: str) -> DataFrame:
    """Return the mention count, recipe count and suggested recipe per case-sensitive tag."""
    mentions = flatten_tags(_read_recipes(spark, source), "tag_list", "recipe_tag")
    counts = mentions.groupBy("recipe_tag").agg(
        count("*").alias("mentions"), count_distinct("recipe_id").alias("recipes")
    )
    suggested = first_per_key(mentions, ["recipe_tag"], suggestion_order())
    return counts.join(suggested, "recipe_tag").select(
        *counts.columns, "recipe_name", "recipe_id"
    )


def similar_recipes(
    spark: SparkSession,
    source: str,
    min_similarity: float = 0.7,
    max_substitutes: int = 3,
) -> DataFrame:
    """Find up to ``max_substitutes`` substitutes for each recipe by tag similarity."""
    recipes = read_tagged_recipes(spark, source)
    pairs = find_similar_sets(
        recipes, "recipe_id", "tags", min_similarity, max_substitutes
    )
    return pairs.withColumnRenamed("similar", "similar_recipe_id")


def recipe_tag_model(
    spark: SparkSession, source: str, proposals: int = 3, scores: str | None = None
) -> DataFrame:
    """Learn word-to-tag association rules and predict tags from recipe names.

    Predictions are made for untagged and held-out recipes. A tag's score is its highest smoothed
    rule confidence across the words in the name. A name's top tags are therefore always among the
    top tags of its individual words, so the model keeps only those. Holdout precision is appended
    to the ``scores`` table, along with that of a baseline that predicts the most common tags.
    """
    name = lower(coalesce("recipe_name", lit("")))
    words = array_union(split(name, r"[^\p{L}\p{M}\p{N}]+"), lit([_WILDCARD_WORD]))
    is_tagged = size("tags") > 0
    is_holdout = is_tagged & right("recipe_id", lit(1)).isin(*HOLDOUT_SUFFIXES)
    recipes = read_tagged_recipes(spark, source).withColumns(
        {"words": words, "held_out": is_holdout}
    )
    recipes = materialize(recipes.drop("recipe_name"))
    recipe_words = recipes.withColumn("word", explode("words"))
    is_training = is_tagged & ~col("held_out")

    rules = materialize(_learn_tag_rules(recipe_words.filter(is_training), proposals))
    candidates = (
        recipe_words.filter(~is_training)
        .join(rules, "word")
        .groupBy("recipe_id", "held_out", "tag")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_n(candidates, ["recipe_id"], [desc("score"), "tag"], proposals)
    baseline_rules = (
        rules.filter(col("word") == _WILDCARD_WORD).orderBy("place").collect()
    )
    baseline = get(
        lit([rule.tag for rule in baseline_rules]).cast("array<string>"),
        col("place") - 1,
    )

    def holdout_precision(tag: Column) -> Column:
        return avg(when(col("held_out"), array_contains("tags", tag).cast("int")))

    predictions, metrics = materialize_with_metrics(
        ranked.join(recipes.select("recipe_id", "tags"), "recipe_id"),
        share_right=holdout_precision(col("tag")),
        baseline_share_right=holdout_precision(baseline),
    )
    record_scores(spark, scores, "recipe_tag_model", **metrics)
    return predictions.select("recipe_id", "place", "held_out", "tag", "score")


def _read_recipes(spark: SparkSession, source: str) -> DataFrame:
    return repartition_small_table(read_table(spark, source, "recipe"))


def _learn_tag_rules(examples: DataFrame, tags_per_word: int) -> DataFrame:
    """Return the most likely tags for each ``word``, with their rank (``place``) and ``score``."""
    word_counts = examples.groupBy("word").agg(count("*").alias("uses"))
    pairs = (
        examples.select("word", explode("tags").alias("tag"))
        .groupBy("word", "tag")
        .count()
    )
    score = (col("count") / (col("uses") + _SCORE_SMOOTHING)).alias("score")
    top_tags = top_n(pairs, ["word"], [desc("count"), "tag"], tags_per_word)
    return top_tags.join(word_counts, "word").select("word", "place", "tag", score)
