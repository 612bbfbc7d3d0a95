"""Tests for recipe suggestions on hand-computed cases and menu models on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyard.plans.clicks.sql import CLICKS_CTE
from tallyard.plans.menu.preferences import read_preferences, taste_segments
from tallyard.plans.menu.recipes import recipe_tag_model, similar_recipes
from tallyard.plans.menu.recommender import recipe_recommender
from tallyard.plans.menu.suggestions import suggest_recipes
from tests.brute_force import find_similar_pairs, normalize_tags
from tests.comparing import query, read_scores, collect_rows


def recipe_tags(source: str) -> dict[str, set[str]]:
    rows = query(source, "select recipe_id, tag_list from recipe")
    return {recipe: normalize_tags(raw_tags) for recipe, raw_tags in rows}


def check_and_collect_rankings(rows, key: str, item_col: str) -> dict:
    """Return ranked items per key, asserting consecutive ranks and finite, descending scores."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.place):
        groups[row[key]].append(row)
    for group in groups.values():
        scores = [row.score for row in group]
        assert [row.place for row in group] == list(range(1, len(group) + 1))
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        group_key: [row[item_col] for row in group]
        for group_key, group in groups.items()
    }


def test_suggestions_rank_raw_tags_and_match_case_sensitively(spark, make_source):
    # The customers and addresses are synthetic.
    source = make_source(
        us_cities=[(1, "Gary", "IN", None)],
        customer_data=[
            (1, "Al", "A", None),
            (2, "Bo", "B", "b@mail.test"),
            (3, "Cy", "C", ""),
        ],
        customer_address=[
            (n, key, "", "gary", "in", None) for n, key in enumerate([1, 2, 2, 3])
        ],
        recipe_tags=[(1, " Zest"), (2, "apple"), (3, "fig")],
        customer_survey=[
            (1, 1, True),
            (1, 2, True),
            (2, 2, True),
            (2, 3, True),
            (3, 3, True),
        ],
        recipe=[("a", "Tart", [' "zest" ', "apple"]), ("b", "Pie", ["apple", "Fig"])],
    )
    assert collect_rows(suggest_recipes(spark, source)) == [
        (2, "b@mail.test", "Bo", "apple", "apple", "fig", "Tart"),
        (1, None, "Al", "zest", "apple", None, "Tart"),
    ]


def test_similar_recipes(spark, source):
    expected = find_similar_pairs(recipe_tags(source), 0.7)
    rows = collect_rows(similar_recipes(spark, source))
    assert all(
        expected[recipe, other] == similarity for recipe, other, similarity in rows
    )
    expected_counts = {
        recipe: min(3, n) for recipe, n in Counter(key for key, _ in expected).items()
    }
    assert Counter(row[0] for row in set(rows)) == expected_counts and len(
        set(rows)
    ) == len(rows)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_taste_segments(spark, request, tables):
    source = request.getfixturevalue(tables)
    preferences = dict(read_preferences(spark, source).collect())
    rows = taste_segments(spark, source).collect()
    assert sorted(row.customer_id for row in rows) == sorted(preferences)

    vocabulary = sorted({tag for tags in preferences.values() for tag in tags})
    features = np.array(
        [[tag in preferences[row.customer_id] for tag in vocabulary] for row in rows],
        float,
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(1, 11))
    centroids = [features[labels == label].mean(axis=0) for label in range(1, 11)]
    sq_distances = np.array(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_sq_distances = sq_distances[labels - 1, range(len(rows))]
    assert [row.squared_distance for row in rows] == pytest.approx(
        assigned_sq_distances, abs=1e-9
    )
    assert [row.pref_count for row in rows] == list(features.sum(axis=1))
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=0) + 1e-9) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.95 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(("tables", "gain"), [("sample", 1.5), ("awkward", 0)])
def test_tag_predictions_beat_most_frequent_baseline(
    spark, request, output, tables, gain
):
    source = request.getfixturevalue(tables)
    tags = recipe_tags(source)
    held_out = {
        recipe for recipe in tags if tags[recipe] and recipe.endswith(("0", "1", "2"))
    }
    train_counts = Counter(
        tag for recipe in tags.keys() - held_out for tag in tags[recipe]
    )
    rows = recipe_tag_model(spark, source, scores=output).collect()
    predictions = check_and_collect_rankings(rows, "recipe_id", "tag")

    assert predictions.keys() == held_out | {
        recipe for recipe in tags if not tags[recipe]
    }
    assert all(row.held_out == (row.recipe_id in held_out) for row in rows)
    assert all(
        len(set(ranking) & train_counts.keys()) == 3 for ranking in predictions.values()
    )
    baseline_tags = {tag for tag, _ in train_counts.most_common(3)}
    hits = sum(len(tags[recipe] & set(predictions[recipe])) for recipe in held_out)
    assert hits >= gain * sum(len(tags[recipe] & baseline_tags) for recipe in held_out)
    assert read_scores(output)["share_right"] == pytest.approx(
        hits / (3 * len(held_out))
    )


@pytest.mark.parametrize(("tables", "gain"), [("large_sample", 1.2), ("awkward", 0)])
def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, request, output, tables, gain
):
    source = request.getfixturevalue(tables)
    views = query(
        source,
        f"""with {CLICKS_CTE} select user_id, recipe_id, min(event_day) < date '2024-06-17'
        from clicks join recipe using (recipe_id)
        where event = 'view_recipe' and user_id is not null and event_day is not null
        group by all""",
    )
    train_views = defaultdict(set)
    test_views = defaultdict(set)
    for user, recipe, before_cutoff in views:
        (train_views if before_cutoff else test_views)[user].add(recipe)
    viewer_counts = Counter(
        recipe for recipes in train_views.values() for recipe in recipes
    )
    rows = recipe_recommender(spark, source, scores=output).collect()
    recommendations = check_and_collect_rankings(rows, "user_id", "recipe_id")

    assert recommendations.keys() == train_views.keys()
    for user, ranking in recommendations.items():
        assert (
            len(set(ranking))
            == len(ranking)
            == min(10, len(viewer_counts) - len(train_views[user]))
        )
        assert all(
            recipe in viewer_counts and recipe not in train_views[user]
            for recipe in ranking
        )

    popular = sorted(viewer_counts, key=lambda recipe: (-viewer_counts[recipe], recipe))
    eval_users = train_views.keys() & test_views.keys()
    hits = sum(
        bool(test_views[user] & set(recommendations[user])) for user in eval_users
    )
    baseline_hits = sum(
        bool(
            test_views[user]
            & set(
                [recipe for recipe in popular if recipe not in train_views[user]][:10]
            )
        )
        for user in eval_users
    )
    assert hits >= gain * baseline_hits
    rates = {
        "hit_rate": hits / len(eval_users),
        "baseline_hit_rate": baseline_hits / len(eval_users),
    }
    assert read_scores(output) == pytest.approx(rates)


@pytest.mark.parametrize("job", [taste_segments, recipe_tag_model, recipe_recommender])
def test_models_return_no_rows_for_empty_input(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_taste_segments_raises_on_non_convergence(spark, sample, monkeypatch):
    monkeypatch.setattr("tallyard.operators.segments._MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        taste_segments(spark, sample)
