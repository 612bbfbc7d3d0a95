"""Check the edit distance, itemset, similarity and graph operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import explode

from tallyard.operators.graphs import connected_components, page_rank
from tallyard.operators.itemsets import contained_itemsets, frequent_itemsets, subsets
from tallyard.operators.similarity import find_similar_sets
from tallyard.operators.skew import HOT_ROWS_SETTING
from tallyard.operators.spelling import join_within_edit_distance
from tallyard.sources.readers import literal_table
from tests.brute_force import edit_distance, find_similar_pairs
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_join_within_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    words = sorted(
        {"".join(rng.choices("ab😀é", k=rng.randrange(9))) for _ in range(150)}
    )
    texts_df = literal_table(spark, "text string, k int", [(word, 1) for word in words])
    names_df = literal_table(
        spark, "name string, k int", [(w, k) for w in words for k in (1, 2)]
    )
    result_df = join_within_edit_distance(
        texts_df, "text", names_df, "name", ["k"], max_edits
    ).distinct()
    pairs = [(a, 1, b, edit_distance(a, b)) for a in words for b in words]
    assert_same_rows(
        result_df.collect(), [pair for pair in pairs if pair[3] <= max_edits]
    )


def all_subsets(items: list[str]) -> list[tuple]:
    return [
        subset for size in range(len(items)) for subset in combinations(items, size + 1)
    ]


def test_frequent_itemsets(spark):
    rng = random.Random(1)
    baskets = [
        (sorted(rng.sample("abcdefgh", rng.randrange(8))), n % 3 + 1) for n in range(40)
    ]
    support = Counter()
    for items, weight in baskets:
        support.update(dict.fromkeys(all_subsets(items), weight))
    baskets_df = literal_table(spark, "items array<string>, n bigint", baskets)
    expected = [
        (list(itemset), weight) for itemset, weight in support.items() if weight >= 6
    ]
    assert_same_rows(frequent_itemsets(baskets_df, "items", "n", 6).collect(), expected)


def test_contained_itemsets(spark):
    targets = [["a", "c", "e"], ["b", "z"], []]
    baskets = [list("abcde"), ["c", "e"], ["y"], []]
    itemsets_df = literal_table(
        spark, "items array<string>", [(target,) for target in targets]
    )
    itemsets_df = itemsets_df.select(explode(subsets("items", 3)).alias("itemset"))
    baskets_df = literal_table(
        spark, "items array<string>", [(items,) for items in baskets]
    )
    expected = [
        (items, list(itemset))
        for items in baskets
        for target in targets
        for itemset in all_subsets(target)
        if set(itemset) <= set(items)
    ]
    assert_same_rows(
        contained_itemsets(baskets_df, "items", itemsets_df, 3).collect(), expected
    )


def generate_similar_sets(sizes: list[int], copies: int) -> dict[int, set[str]]:
    """For each size, generate variants of a random set with up to 20% of its items replaced."""
    rng = random.Random(3)
    vocabulary = [f"t{n}" for n in range(300)]
    sets = [set()]
    for size in sizes:
        base_items = rng.sample(vocabulary, size)
        for _ in range(copies):
            retained_items = rng.sample(base_items, size - rng.randint(0, size // 5))
            sets.append(
                {*retained_items, *rng.sample(vocabulary, rng.randint(0, size // 5))}
            )
    return dict(enumerate(sets))


@pytest.mark.parametrize(
    ("sets", "threshold"),
    [
        (generate_similar_sets([1, 2, 3, 5, 6, 7, 8, 9, 10] * 4, copies=4), 0.7),
        (generate_similar_sets([5, 6, 7] * 4, copies=4), 0.5),
        (generate_similar_sets([1, 2, 3, 40] * 20, copies=2), 0.1),
        (generate_similar_sets([11, 12, 13, 14, 30, 100] * 4, copies=4), 0.7),
        (generate_similar_sets([10, 60], copies=150), 0.7),
    ],
    ids=["short", "loose", "one shared item", "long", "crowds"],
)
def test_find_similar_sets(spark, sets, threshold):
    rows = [(key, sorted(items)) for key, items in sets.items()]
    sets_df = literal_table(spark, "id int, tags array<string>", rows)
    actual = find_similar_sets(sets_df, "id", "tags", threshold, 3).collect()
    expected = find_similar_pairs(sets, threshold)
    assert all(
        expected[key, other_key] == similarity for key, other_key, similarity in actual
    )
    assert (
        len(set(actual)) == len(actual)
        and max(Counter(row.id for row in actual).values()) <= 3
    )
    expected_count = sum(
        min(3, count) for count in Counter(key for key, _ in expected).values()
    )
    assert len(actual) == expected_count


def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, written_plans
):
    chain_nodes = random.Random(1).sample(range(2000), 2000)
    chain = list(zip(chain_nodes, chain_nodes[1:]))
    star = [(2500, leaf) for leaf in range(2000, 3000)]
    edges_df = literal_table(
        spark, "source bigint, target bigint", [*chain, *star, *star[:5]]
    )
    result_df = connected_components(spark.range(3002), "id", edges_df)
    expected = [(node, 0, 2000) for node in range(2000)]
    expected += [(node, 2000, 1000) for node in range(2000, 3000)]
    assert_same_rows(result_df.collect(), [*expected, (3000, 3000, 1), (3001, 3001, 1)])
    assert len(written_plans) < 40


def test_connected_components_uses_broadcast_joins_for_skewed_keys(
    spark, setting, written_plans
):
    setting(HOT_ROWS_SETTING, "100")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    star = [(0, leaf) for leaf in range(1, 500)]
    edges_df = literal_table(spark, "source bigint, target bigint", [*star, (500, 501)])
    result_df = connected_components(spark.range(503), "id", edges_df)
    expected = [(node, 0, 500) for node in range(500)]
    assert_same_rows(
        result_df.collect(), [*expected, (500, 500, 2), (501, 500, 2), (502, 502, 1)]
    )
    assert any("BroadcastHashJoin [pick" in plan for plan in written_plans)
    assert "BroadcastHashJoin [_label" in get_physical_plan(result_df)


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges_df = literal_table(
        spark, "source bigint, target bigint, weight int", [(0, 1, 3), (0, 2, 1)]
    )
    scores_df = page_rank(spark.range(3), edges_df, iterations=1, damping=0.5)
    base_score = 0.5 / 3 + 0.5 * (2 / 3) / 3
    assert_same_rows(
        scores_df.collect(),
        [(0, base_score), (1, base_score + 1 / 8), (2, base_score + 1 / 24)],
    )


def test_page_rank_splits_hub_edges_without_broadcasting_scores(
    spark, written_plans, monkeypatch
):
    monkeypatch.setattr("tallyard.operators.graphs._LINKS_PER_PIECE", 2, raising=False)
    rows = [edge for leaf in range(1, 10) for edge in ((0, leaf, 1), (leaf, 0, 1))]
    edges_df = literal_table(spark, "source bigint, target bigint, weight int", rows)
    scores_df = page_rank(spark.range(10), edges_df, iterations=2, damping=0.5)
    assert_same_rows(
        scores_df.collect(), [(0, 0.3), *((leaf, 0.7 / 9) for leaf in range(1, 10))]
    )
    assert not any(
        "BroadcastExchange" in plan
        for plan in [*written_plans, get_physical_plan(scores_df)]
    )
