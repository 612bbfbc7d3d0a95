"""Recipe recommendations based on users' view history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tallyard.functions.dates import start_of_day
from tallyard.operators.ranking import top_n
from tallyard.operators.segments import k_means_segments, build_tfidf_profiles
from tallyard.operators.sequences import with_previous_non_null, with_preceding_sum
from tallyard.operators.skew import force_shuffle_join, skew_join
from tallyard.plans.clicks.log import read_click_log, recipe_views
from tallyard.plans.menu.recipes import read_tagged_recipes
from tallyard.plans.period import HOLDOUT_START
from tallyard.sources.reports import record_scores
from tallyard.sources.scratch import materialize

# Weight of global viewers relative to in-segment viewers. It ranks recipes a segment never viewed.
_GLOBAL_POPULARITY_WEIGHT = 0.01


def recipe_recommender(
    spark: SparkSession,
    source: str,
    cutoff: date = HOLDOUT_START,
    suggestions: int = 10,
    groups: int = 24,
    scores: str | None = None,
) -> DataFrame:
    """Recommend to each user the unseen recipes that are most popular among similar users.

    Users are clustered by the tags of the recipes they viewed before ``cutoff``. Recipes are ranked
    once per segment, which avoids scoring each user against the whole catalogue. Later views are
    held out for evaluation: the hit rate is appended to the ``scores`` table, along with that of a
    global popularity baseline.
    """
    recipes = materialize(read_tagged_recipes(spark, source).drop("recipe_name"))
    views = recipe_views(
        read_click_log(spark, source, required=["user_id", "event_timestamp"])
    )
    first_views = materialize(
        views.groupBy("user_id", "recipe_id")
        .agg((F.min("event_timestamp") < start_of_day(cutoff)).alias("earlier"))
        .join(recipes, "recipe_id", "left_semi")
    )
    train_views = first_views.filter("earlier").drop("earlier")
    users = materialize(_segment_users(train_views, recipes, groups))
    train_views = materialize(skew_join(train_views, users.drop("viewed"), ["user_id"]))
    viewer_counts = materialize(train_views.groupBy("segment", "recipe_id").count())
    global_segment = lit(0)
    global_ranking = materialize(
        _rank_recipes(viewer_counts.withColumn("segment", global_segment))
    )
    ranking = materialize(
        _build_segment_rankings(viewer_counts, global_ranking, users, suggestions)
    )
    recommendations = materialize(
        _top_unseen_recipes(train_views, ranking, suggestions)
    )

    holdout = first_views.filter("not earlier").join(users, "user_id", "left_semi")
    baseline = _top_unseen_recipes(
        train_views.withColumn("segment", global_segment), global_ranking, suggestions
    )
    model_rate = hit_rate(recommendations, holdout)
    baseline_rate = hit_rate(baseline, holdout)
    record_scores(
        spark,
        scores,
        "recipe_recommender",
        hit_rate=model_rate,
        baseline_hit_rate=baseline_rate,
    )
    return recommendations


def hit_rate(recommendations: DataFrame, holdout: DataFrame) -> float | None:
    """Return the fraction of ``holdout`` users who viewed at least one of their recommendations."""
    outcomes = holdout.join(
        force_shuffle_join(recommendations), ["user_id", "recipe_id"], "left"
    )
    hits = outcomes.groupBy("user_id").agg(
        (count("place") > 0).cast("int").alias("hit")
    )
    return hits.select(avg("hit")).first()[0]


def _segment_users(views: DataFrame, recipes: DataFrame, groups: int) -> DataFrame:
    """Return each ``user_id`` with its k-means ``segment`` and count of recipes ``viewed``."""
    tags = views.join(recipes, "recipe_id").select(
        "user_id", explode("tags").alias("tag")
    )
    profiles = build_tfidf_profiles(tags, "user_id", "tag")
    segments = k_means_segments(profiles, "profile", groups)
    view_counts = views.groupBy("user_id").agg(count("*").alias("viewed"))
    return view_counts.join(segments, "user_id", "left").fillna(1, ["segment"])


def _build_segment_rankings(
    viewer_counts: DataFrame, global_ranking: DataFrame, users: DataFrame, n: int
) -> DataFrame:
    """Rank each segment's viewed recipes together with globally popular fallbacks.

    Enough fallbacks are included to leave ``n`` unseen recipes for the segment's most active user.
    """
    max_views = users.groupBy("segment").agg(F.max("viewed").alias("viewed"))
    max_views_array = max_views.select(
        collect_list(struct("segment", "viewed"))
    ).scalar()
    replicated = global_ranking.withColumn("needs", max_views_array).select(
        "recipe_id", "turn", inline("needs")
    )
    fallbacks = replicated.filter(col("turn") < col("viewed") + n)
    candidates = viewer_counts.join(
        fallbacks["segment", "recipe_id"], ["segment", "recipe_id"], "full"
    )
    weight = coalesce("count", lit(0)) + col("score") * _GLOBAL_POPULARITY_WEIGHT
    scored = candidates.join(global_ranking["recipe_id", "score"], "recipe_id")
    return _rank_recipes(scored.withColumn("count", weight))


def _rank_recipes(counts: DataFrame) -> DataFrame:
    """Sum counts into a ``score`` per ``segment`` and recipe, with a zero-based rank (``turn``)."""
    scores = materialize(
        counts.groupBy("segment", "recipe_id").agg(F.sum("count").alias("score"))
    )
    return with_preceding_sum(
        scores, ["segment"], [desc("score"), "recipe_id"], lit(1), "turn"
    )


def _top_unseen_recipes(views: DataFrame, ranking: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unseen recipes from their segment's ranking.

    Unseen recipes are found from the gaps around the ranks of the recipes the user has viewed.
    """
    user_keys = ["user_id", "segment"]
    rank = col("turn")
    seen_ranks = skew_join(views, ranking, ["segment", "recipe_id"]).select(
        *user_keys, rank
    )
    sentinels = seen_ranks.groupBy(*user_keys).agg(F.max(rank) + n + 1)
    seen_ranks = with_previous_non_null(
        materialize(seen_ranks.union(sentinels)), ["user_id"], [rank], rank, "before"
    )
    gap_start = coalesce(col("before") + 1, lit(0))
    gaps = top_n(seen_ranks.filter(gap_start < rank), ["user_id"], [rank], n)
    unseen_rank = explode(sequence(gap_start, least(rank, gap_start + n) - 1)).alias(
        "turn"
    )
    top_ranks = materialize(
        top_n(gaps.select(*user_keys, unseen_rank), ["user_id"], [rank], n)
    )
    recommendations = skew_join(top_ranks, ranking, ["segment", "turn"])
    return recommendations.select("user_id", "place", "recipe_id", "score")
