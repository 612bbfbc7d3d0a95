"""Tests comparing grid-based spatial searches and derived operators with brute-force results."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyard.operators.matching import stable_assignment
from tallyard.operators.proximity import (
    as_sites,
    diameters,
    nearest_sites,
    join_within_miles,
)
from tallyard.operators.siting import spherical_k_means
from tallyard.sources.readers import literal_table
from tests.brute_force import greedy_assignment
from tests.comparing import assert_same_rows, miles

EDGE_CASE_POINTS = [
    (0.0, 90.0),
    (0.0, -90.0),
    (179.99, 0.3),
    (-179.98, 0.0),
    (0.0, 0.0),
    (-90.0, 40.0),
]


def generate_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate random points worldwide, a dense cluster with duplicates, and grid edge cases."""
    rng = random.Random(seed)
    scattered = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(count)]
    cluster = [(rng.gauss(-90, 0.02), rng.gauss(40, 0.02)) for _ in range(count)]
    return scattered + cluster + cluster[:3] + EDGE_CASE_POINTS


def make_points_df(spark, key: str, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return literal_table(spark, f"{key} bigint, lon double, lat double", rows)


def make_sites_df(spark, points):
    return as_sites(make_points_df(spark, "s", points))


@pytest.mark.parametrize("radius", [0.0, 1.5, 900.0, 20_000.0])
def test_join_within_fixed_radius(spark, radius):
    points = generate_points(1, 40)
    sites = generate_points(2, 30)
    result_df = join_within_miles(
        make_points_df(spark, "p", points), make_sites_df(spark, sites), radius
    )
    pairs = [
        (p, s, miles(a, b)) for p, a in enumerate(points) for s, b in enumerate(sites)
    ]
    assert_same_rows(
        result_df["p", "s", "miles"].collect(),
        [row for row in pairs if row[2] <= radius],
    )


def test_join_within_per_point_radius(spark):
    points = generate_points(3, 40)
    sites = generate_points(4, 30)
    radius = F.pow("p", 2) / 2
    result_df = join_within_miles(
        make_points_df(spark, "p", points), make_sites_df(spark, sites), radius
    )
    pairs = [
        (p, s, miles(a, b)) for p, a in enumerate(points) for s, b in enumerate(sites)
    ]
    expected = [(p, s) for p, s, distance in pairs if distance <= p * p / 2]
    assert_same_rows(result_df["p", "s"].collect(), expected)


@pytest.mark.parametrize(("site_count", "k"), [(60, 1), (60, 4), (2, 3), (0, 1)])
def test_nearest_sites(spark, site_count, k):
    points = generate_points(5, 60)
    sites = generate_points(6, 25)[:site_count]
    invalid_points = [(None, 1.0)]
    result_df = nearest_sites(
        make_points_df(spark, "p", points + invalid_points),
        make_sites_df(spark, sites + invalid_points),
        k,
        tie_break="s",
    )
    expected = [
        (p, rank, s, distance)
        for p, a in enumerate(points)
        for rank, (distance, s) in enumerate(
            sorted((miles(a, b), s) for s, b in enumerate(sites))[:k], 1
        )
    ]
    assert_same_rows(result_df["p", "choice", "s", "miles"].collect(), expected)


def test_nearest_sites_keeps_ties_without_tie_break(spark):
    sites_df = make_sites_df(spark, [(-1.0, 0.0), (1.0, 0.0), (1.0, 0.0), (2.0, 0.0)])
    result_df = nearest_sites(make_points_df(spark, "p", [(0.0, 0.0)]), sites_df)
    assert sorted(row.s for row in result_df.collect()) == [0, 1, 2]


def test_diameters(spark):
    rng = random.Random(7)
    groups = [
        rng.choices(generate_points(seed, 10), k=rng.choice([1, 2, 4, 30]))
        for seed in range(40)
    ]
    groups += [
        [(rng.uniform(0, 5), rng.uniform(0, 5)) for _ in range(6)] for _ in range(40)
    ]
    rows = [
        (group_id, *point) for group_id, group in enumerate(groups) for point in group
    ]
    df = literal_table(
        spark, "g int, lon double, lat double", [*rows, (99, None, None)]
    )
    expected = [
        (group_id, max((miles(a, b) for a, b in combinations(group, 2)), default=0.0))
        for group_id, group in enumerate(groups)
    ]
    assert_same_rows(diameters(df, ["g"], "span").collect(), expected)


def assign(spark, members, sites, capacity):
    sites_df = make_sites_df(spark, sites)
    return stable_assignment(
        make_points_df(spark, "m", members), "m", sites_df, "s", capacity
    )


def test_assignment_uses_farther_sites_when_nearest_are_full(spark):
    members = [(0.0, 0.0)] * 21 + [(0.31 * n, 0.4) for n in range(8)]
    sites = [(0.23 * n, 0.1) for n in range(14)] + [(0.0, 0.1)]
    expected = greedy_assignment(dict(enumerate(members)), dict(enumerate(sites)), 2)
    assert_same_rows(assign(spark, members, sites, 2).collect(), expected)


def test_assignment_breaks_distance_ties_by_id(spark):
    west, east = (-1.0, 0.0), (1.0, 0.0)
    members = [east, west, east, east, west, west, east, west, (0.1, 0.0), (0.0, 2.9)]
    sites = [(0.0, 0.0), (0.0, 3.0), (9.0, 0.0)]
    expected = greedy_assignment(dict(enumerate(members)), dict(enumerate(sites)), 4)
    assert_same_rows(assign(spark, members, sites, 4).collect(), expected)


def test_assignment_raises_on_insufficient_capacity(spark):
    with pytest.raises(ValueError, match="cannot take every member"):
        assign(spark, [(0.0, 0.0)] * 3, [(1.0, 1.0)], 2)


def test_k_means_reseeds_or_drops_empty_clusters(spark):
    points_df = make_points_df(
        spark, "p", [(0.0, 0.0), (40.0, 10.0), (80.0, 0.0)]
    ).withColumn("w", lit(1))
    centroids = spherical_k_means(points_df, "w", [(0.0, 0.0)] * 5, tolerance_miles=1)
    assert_same_rows(centroids, [(0.0, 0.0), (40.0, 10.0), (80.0, 0.0)])
