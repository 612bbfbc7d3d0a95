"""Check that search and ranking operators avoid recomputation and all-pairs shuffles."""

import random
from itertools import product

import pytest

from tallyard.operators.itemsets import frequent_itemsets
from tallyard.operators.similarity import find_similar_sets
from tallyard.operators.siting import add_sites_greedily
from tallyard.plans.delivery.reports import nearest_supplier
from tallyard.sources.readers import literal_table
from tests.comparing import measure_shuffle_rows


def test_nearest_supplier_geocodes_addresses_once_and_ranks_before_shuffle(
    spark, sample, written_plans
):
    nearest_supplier(spark, sample)
    plan_lines = [line for plan in written_plans for line in plan.splitlines()]
    assert (
        sum("FileScan" in line and "customer_city" in line for line in plan_lines) == 1
    )
    assert any(
        "WindowGroupLimit [customer_id" in line and "Partial" in line
        for line in plan_lines
    )


def test_frequent_itemsets_builds_each_level_from_materialized_previous_level(
    spark, written_plans
):
    baskets = [([*"abcde", f"rare{i}"], 1) for i in range(20)]
    baskets_df = literal_table(spark, "items array<string>, n bigint", baskets)
    assert frequent_itemsets(baskets_df, "items", "n", 10).count() == 2**5 - 1
    assert max(plan.count("posexplode") for plan in written_plans) == 1


def test_similarity_shuffle_scales_linearly_for_near_duplicate_sets(spark):
    def measure_shuffle(num_sets: int) -> int:
        rows = [(set_id, [*"abcdefghi", f"own{set_id}"]) for set_id in range(num_sets)]
        df = literal_table(spark, "id int, tags array<string>", rows)
        return measure_shuffle_rows(
            spark, lambda: find_similar_sets(df, "id", "tags", 0.7, 3).collect()
        )

    assert 0 < measure_shuffle(1_200) < 5 * measure_shuffle(300)


@pytest.mark.parametrize(("tags", "vocabulary", "few"), [(6, 40, 1_000), (20, 50, 200)])
def test_similarity_shuffle_scales_linearly_for_frequent_tags(
    spark, tags, vocabulary, few
):
    def measure_shuffle(num_sets: int) -> int:
        rng = random.Random(num_sets)
        rows = [
            (set_id, sorted(rng.sample(range(vocabulary), tags)))
            for set_id in range(num_sets)
        ]
        df = literal_table(spark, "id int, tags array<int>", rows)
        return measure_shuffle_rows(
            spark, lambda: find_similar_sets(df, "id", "tags", 0.7, 3).collect()
        )

    assert 0 < measure_shuffle(4 * few) < 5 * measure_shuffle(few)


def test_site_selection_avoids_all_pairs_shuffle_when_all_points_are_in_range(spark):
    grid = enumerate(product(range(40), repeat=2))
    rows = [
        (point_id, 1, x / 4 - 100, y / 4 + 35, 5_000.0) for point_id, (x, y) in grid
    ]
    schema = "id bigint, n bigint, lon double, lat double, current_miles double"
    points_df = literal_table(spark, schema, rows)
    shuffle_rows = measure_shuffle_rows(
        spark, lambda: add_sites_greedily(points_df, "id", "n", 1, 1e-6).collect()
    )
    assert 0 < shuffle_rows < 20 * len(rows)
