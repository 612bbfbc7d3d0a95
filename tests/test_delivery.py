"""Test delivery jobs against hand-computed results and brute-force implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyard.plans.delivery.addresses import fuzzy_geocode, hub_distances
from tallyard.plans.delivery.network import Place
from tallyard.plans.delivery.planning import (
    capacity_assignment,
    depot_clusters,
    new_supplier_sites,
)
from tallyard.plans.delivery.reports import impacted_customers, nearest_supplier
from tallyard.plans.delivery.sql import NETWORK_CTES
from tests.brute_force import edit_distance, greedy_assignment
from tests.comparing import assert_same_rows, miles, query, collect_rows

# All names and addresses in this module are synthetic.
CITIES = [
    (1, "Chicago", "IL", (-87.63, 41.88)),
    (2, "Oakland", "CA", (-122.27, 37.80)),
    (3, "Blank", "CA", None),
]


def make_address_row(address_id: int, customer_id: int, city: str, state: str) -> tuple:
    return address_id, customer_id, "1 Elm St", city, state, None


def select(source: str, select_body: str) -> list[tuple]:
    return query(source, f"with {NETWORK_CTES} select {select_body}")


def read_points(source: str, key: str, table: str) -> dict[int, tuple]:
    rows = select(source, f"{key}, lon, lat from {table}")
    return {point_id: (lon, lat) for point_id, lon, lat in rows}


def test_nearest_supplier_keeps_ties_and_sorts_nulls_last(spark, make_source, output):
    source = make_source(
        us_cities=CITIES,
        supplier_info=[
            (7, "A", " OAKLAND", "ca"),
            (8, "B", "Oakland", "CA"),
            (9, "C", "Blank", "CA"),
        ],
        customer_data=[
            (1, "Al", None, None),
            (2, "Bo", "Zed", None),
            (3, "Cy", "Abe", None),
        ],
        customer_address=[
            make_address_row(1, 1, "Chicago", "IL"),
            make_address_row(2, 1, "oakland ", "CA"),
            make_address_row(3, 2, "Blank", "CA"),
            make_address_row(4, 3, "\tOakland", "CA"),
        ],
    )
    rows = nearest_supplier(spark, source, output).collect()
    assert [row.customer_id for row in rows] == [2, 2, 2, 1, 1]
    distances = {
        (row.customer_id, row.supplier_id): row.shipping_distance_miles for row in rows
    }
    assert distances == {
        (1, 7): 0.0,
        (1, 8): 0.0,
        (2, 7): None,
        (2, 8): None,
        (2, 9): None,
    }
    assert spark.read.parquet(output).count() == 5


@pytest.fixture
def without_gary(make_source) -> str:
    return make_source(
        us_cities=[*CITIES, (4, "chicago", "il", None)],
        customer_data=[(1, "Al", "Bo", None)],
        customer_address=[make_address_row(1, 1, "Oakland", "CA")],
        customer_survey=[(1, 1, True), (1, None, True), (1, 2, False)],
    )


def test_missing_hub_returns_no_rows_and_duplicate_hub_fans_out(spark, without_gary):
    assert impacted_customers(spark, without_gary).isEmpty()
    areas = [Place("OAKLAND", " ca"), Place("oakland", "ca")]
    hubs = [Place("Chicago", "IL")]
    report_df = impacted_customers(spark, without_gary, areas=areas, hubs=hubs)
    assert report_df.columns[-1] == "chicago_dist_miles"
    assert collect_rows(report_df) == [
        ("Al Bo", "oakland", "ca", 2, dist) for dist in (1847, None)
    ]


def test_missing_hub_is_not_selected_as_nearest(spark, without_gary):
    row = hub_distances(spark, without_gary).first()
    assert (round(row.chicago_miles), row.gary_miles, row.nearer_hub) == (
        1847,
        None,
        "chicago",
    )


def test_fuzzy_geocode(spark, source):
    cities_by_state = defaultdict(list)
    for city_id, city, state in select(source, "city_id, city, state from entries"):
        if city is not None:
            cities_by_state[state].append((city_id, city))
    address_counts = Counter(select(source, "city, state from homes"))
    expected = []
    for (city, state), count in address_counts.items():
        if city and state and all(name != city for _, name in cities_by_state[state]):
            candidates = [
                (edit_distance(city, name), match_id, name)
                for match_id, name in cities_by_state[state]
            ]
            edits, match_id, name = min(
                (c for c in candidates if c[0] <= 2), default=[None] * 3
            )
            expected.append((city, state, count, match_id, name, edits))
    assert_same_rows(fuzzy_geocode(spark, source).collect(), expected)


def test_capacity_assignment(spark, source):
    addresses = read_points(source, "address_id", "located_homes")
    suppliers = read_points(source, "supplier_id", "located_shops")
    expected = greedy_assignment(
        addresses, suppliers, math.ceil(2 * len(addresses) / len(suppliers))
    )
    assert_same_rows(capacity_assignment(spark, source).collect(), expected)


def select_sites_greedily(source: str) -> list[tuple]:
    cities = read_points(source, "city_id", "located_homes")
    address_counts = dict(
        select(source, "city_id, count(*) from located_homes group by city_id")
    )
    suppliers = read_points(source, "supplier_id", "located_shops").values()
    weights = np.array([address_counts[city] for city in cities])
    min_dists = np.array(
        [min([math.inf, *(miles(a, b) for b in suppliers)]) for a in cities.values()]
    )
    candidates = {
        city: np.array([miles(a, b) for a in cities.values()])
        for city, b in cities.items()
    }
    sites = []
    while candidates and len(sites) < 5:
        costs = {
            city: weights @ np.minimum(min_dists, dists)
            for city, dists in candidates.items()
        }
        city = min(city for city in costs if costs[city] <= min(costs.values()) + 0.001)
        dists = candidates.pop(city)
        sites.append(
            (
                len(sites) + 1,
                city,
                float(costs[city]),
                int(weights[dists < min_dists].sum()),
            )
        )
        min_dists = np.minimum(min_dists, dists)
    return sites


def test_new_supplier_sites(spark, source):
    assert_same_rows(
        new_supplier_sites(spark, source).collect(), select_sites_greedily(source)
    )


def test_planning_without_suppliers(spark, make_source):
    addresses = [
        ("Chicago", "IL"),
        ("Oakland", "CA"),
        ("Oakland", "CA"),
        ("Twin", "CA"),
    ]
    source = make_source(
        us_cities=[*CITIES, (4, "Twin", "CA", CITIES[1][3])],
        customer_address=[
            make_address_row(n, 1, *address) for n, address in enumerate(addresses)
        ],
    )
    assert_same_rows(
        new_supplier_sites(spark, source).collect(), select_sites_greedily(source)
    )
    assert capacity_assignment(spark, source).isEmpty()
    assignments = depot_clusters(spark, source).collect()
    assert sorted(Counter(row.depot for row in assignments).items()) == [(1, 3), (2, 1)]
    assert max(row.miles for row in assignments) < 1e-6


def test_depots_are_near_centroids_and_no_worse_than_top_cities(spark, source):
    addresses = read_points(source, "address_id", "located_homes")
    assignments = depot_clusters(spark, source).collect()
    depots = {row.depot: (row.depot_lon, row.depot_lat) for row in assignments}
    assert sorted(row.address_id for row in assignments) == sorted(addresses)
    assert sorted(depots) == list(range(1, 11))

    vector_sums = defaultdict(lambda: np.zeros(3))
    for row in assignments:
        point = addresses[row.address_id]
        assert row.miles == pytest.approx(miles(point, depots[row.depot]), abs=1e-6)
        assert row.miles <= min(miles(point, depot) for depot in depots.values()) + 1e-6
        lon, lat = np.radians(point)
        vector_sums[row.depot] += [
            np.cos(lat) * np.cos(lon),
            np.cos(lat) * np.sin(lon),
            np.sin(lat),
        ]
    for depot, (x, y, z) in vector_sums.items():
        centroid = np.degrees([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))])
        assert miles(centroid, depots[depot]) <= 10

    top_cities = query(
        source,
        f"""with {NETWORK_CTES} select lon, lat from located_homes
        group by city_id, lon, lat order by count(*) desc, city_id limit 10""",
    )
    baseline = sum(
        min(miles(point, city) for city in top_cities) ** 2
        for point in addresses.values()
    )
    assert sum(row.miles**2 for row in assignments) <= baseline
