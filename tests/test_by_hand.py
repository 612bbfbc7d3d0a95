"""Test jobs against hand-computed results on small inputs with nulls, ties and duplicates."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tallyard.plans.clicks import feed, journeys
from tallyard.plans.clicks.experiments import site_experiment_report
from tallyard.plans.clicks.identity import click_identity_stitching
from tallyard.plans.clicks.rollups import (
    daily_top_recipes,
    session_metrics,
    unpack_events,
)
from tallyard.plans.clicks.sales import checkout_recipe_sales
from tallyard.plans.customers import profiles
from tallyard.plans.delivery import addresses, planning, suppliers
from tallyard.plans.engagement import activity, retention
from tallyard.plans.menu import preferences, recipes, suggestions
from tallyard.plans.orders import cohorts, reports
from tallyard.plans.snapshots import audit, metrics
from tallyard.plans.snapshots.backfill import database_snapshot_backfill
from tallyard.plans.snapshots.plan_changes import plan_transitions
from tests.comparing import assert_same_rows
from tests.tables import at, make_click_row, write_source

# Miles per degree of longitude at the equator.
MILES_PER_DEGREE = math.radians(6371008.8) / 1609
MAY_1 = date(2024, 5, 1)


def june(day: int) -> date:
    return date(2024, 6, day)


def noon(day: int | None):
    return day and at(f"{june(day)} 12:00")


@pytest.fixture(scope="module")
def service(tmp_path_factory) -> str:
    """User 1 is staff. Database 10 changes plan twice, 11 is deleted, and 14 has no owner."""
    plans = [
        (10, "Database", "free", 28),
        (10, "Database", "starter", 29),
        (10, "Database", "team", 29),
        (11, "Database", "free", 28),
        (12, "Database", None, 30),
        (12, "Organization", "team", 28),
        (13, "Database", "free", 28),
        (14, "Database", "free", 28),
    ]
    users = [(1, None, True), (2, 29, None), (2, 29, None), (3, None, False)]
    databases = [(10, 2, "ready", None), (11, 99, "ready", 30), (12, 3, "Ready", None)]
    databases += [(13, 1, "ready", None), (14, None, "ready", None)]
    actions = [(2, 2), (2, 2), (3, 3), (3, 9), (2, 28), (2, 29), (None, 29), (3, None)]
    return write_source(
        tmp_path_factory.mktemp("service"),
        app_user=[
            (uid, noon(2), noon(day), None, is_staff, None)
            for uid, day, is_staff in users
        ],
        hosted_databases=[
            (*row, noon(3), noon(deleted_day)) for *row, deleted_day in databases
        ],
        billing=[(n, *row, noon(day), noon(day)) for n, (*row, day) in enumerate(plans)]
        * 2,
        event_rollup_table=[
            (uid, day and june(day), noon(30), "sign_in") for uid, day in actions
        ],
    )


EXPECTED_SERVICE_RESULTS = {
    metrics.snapshot_active_db_states: [
        *[(june(30), plan, "ready", 1) for plan in ("free", "starter", "team")],
        (june(30), None, "Ready", 0),
    ],
    metrics.snapshot_databases: [
        (june(30), "free", 1, 1, 2),
        (june(30), "starter", 1, 1, 1),
        (june(30), "team", 1, 1, 1),
        (june(30), None, 0, 1, 1),
    ],
    metrics.snapshot_users: [(june(30), 1, 2, 2)],
    database_snapshot_backfill: [
        (june(28), "free", 2, 2),
        (june(29), "free", 1, 1),
        (june(29), "team", 1, 1),
        (june(30), "free", 0, 1),
        (june(30), "team", 1, 1),
        (june(30), None, 1, 1),
    ],
    plan_transitions: [
        (june(1), "free", "starter", 1, 1, 1.0),
        (june(1), "starter", "team", 1, 1, 0.0),
    ],
    activity.actions_by_plan: [
        (june(2), None, 2, 2),
        (june(9), None, 1, 1),
        (june(23), "free", 1, 1),
        (june(23), "team", 1, 1),
    ],
    activity.activation_funnel: [(june(2), 2, 1, 1, 24.0)],
    audit.snapshot_exclusion_audit: [
        ("no_owner", 1, 1),
        ("staff", 1, 1),
        ("several_plans", 1, 1),
        ("one_plan", 2, 0),
    ],
    retention.cohort_activity: [
        (1, june(2), None, None),
        (2, june(2), june(2), 0),
        (2, june(2), june(23), 3),
        (3, june(2), june(2), 0),
        (3, june(2), june(9), 1),
    ],
    retention.retention_by_plan: [
        *[
            (june(2), "free", n, 2, int(n in (0, 3)), 50.0 * (n in (0, 3)))
            for n in range(13)
        ],
        *[(june(2), None, n, 1, int(n < 2), 100.0 * (n < 2)) for n in range(13)],
    ],
    activity.growth_accounting: [
        (june(2), 2, 2, 0, 0, 0),
        (june(9), 1, 0, 1, 0, 1),
        (june(16), 0, 0, 0, 0, 1),
        (june(23), 1, 0, 0, 1, 0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_SERVICE_RESULTS, ids=lambda job: job.__name__)
def test_service_job(spark, service, job):
    assert_same_rows(job(spark, service).collect(), EXPECTED_SERVICE_RESULTS[job])


def test_inactive_users_expire_from_rolling_windows(spark, service):
    by_day = {
        day: rest
        for day, *rest in activity.rolling_active_users(spark, service).collect()
    }
    expected = [[0, 0, 0, None], [0, 2, 2, 0.0], [1, 1, 2, 0.5], [0, 1, 2, 0.0]]
    assert [by_day[june(day)] for day in (1, 8, 9, 30)] == expected and len(
        by_day
    ) == 182


def test_snapshots_use_data_as_of_run_date(spark, service):
    history_df = metrics.metric_snapshots_run(spark, service)
    assert_same_rows(
        history_df.filter("day = '2024-06-28' or snapshot_name = 'users'").collect(),
        [
            ("db_states", june(28), "free", "ready", 2, None, None),
            ("databases", june(28), "free", None, 2, 2, 2),
            *[
                ("users", june(day), None, None, int(day > 28), 2, 2)
                for day in (28, 29, 30)
            ],
        ],
    )


def test_explicit_staff_table_overrides_staff_flag(spark, service, tmp_path, output):
    for day, flagged in ((1, False), (2, True)):
        staff_path = str(tmp_path / f"staff-{day}")
        metrics.store_staff_list(spark, service, staff_path, flagged)
        history_df = metrics.run_database_snapshot(
            spark, service, output, june(day), staff_path
        )
    expected = [(june(1), "free", 3, 3, 4), (june(2), "free", 1, 1, 2)]
    assert_same_rows(history_df.filter("plan = 'free'").collect(), expected)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Cities lie on the equator and are each listed twice. Suppliers 1 and 2 share a city."""
    city_lons = {"a": (0, 0), "b": (1, 3), "c": (None, 9), "d": (None, None)}
    cities = [(name, lon) for name, lons in city_lons.items() for lon in lons]
    addrs = [(1, " A"), (1, "b"), (None, "b"), (2, "c"), (3, "d")]
    views = [
        make_click_row(n, "2024-05-01", "view_recipe", recipe_id=r)
        for n, r in enumerate("zzyxw")
    ]
    # The names and email addresses are synthetic.
    customers = [("Ann", "Lee", " A@example.org"), ("Bo", None, "a@example.org")]
    customers += [(None, None, "")] * 2
    selected_tags = [(1, 1), (1, 2), (1, 3), (2, 3), (None, 1), (3, 4)]
    prices = {
        "1997-03-01": 10.0,
        "1997-01-31": 20.0,
        "1997-01-02": 30.0,
        "1997-01-01": 40.0,
    }
    orders = [(1, price, at(day), "1-URGENT ") for day, price in prices.items()]
    return write_source(
        tmp_path_factory.mktemp("shop"),
        customer_data=[(n, *customer) for n, customer in enumerate(customers, 1)],
        recipe_tags=list(enumerate([" Fig", "fig", "nut", None], 1)),
        customer_survey=[*[(*answer, True) for answer in selected_tags], (1, 3, False)],
        recipe=[
            ("w", None, ["fig", '"fig"', None]),
            ("p", "P", ["fig", "Nut"]),
            ("q", "Q", ["x"]),
        ],
        customer=[(1, "Automobile")],
        orders=[
            (n, *order) for n, order in enumerate([*orders, (1, None, None, None)])
        ],
        lineitem=[
            (0, 8, 1.0, 5.0),
            (0, 8, 1.0, 5.0),
            (1, 7, None, 10.0),
            (1, None, 1.0, 99.0),
        ],
        us_cities=[(n, name, "EQ", (lon, 0)) for n, (name, lon) in enumerate(cities)],
        supplier_info=[(n, None, city, "eq") for n, city in enumerate("aacd", 1)],
        customer_address=[
            (n, cust, "", city, "eq", None) for n, (cust, city) in enumerate(addrs)
        ],
        website_activity=views,
    )


EXPECTED_SHOP_RESULTS = {
    addresses.ambiguous_places: [
        ("a", "eq", 2, 0.0, 1, 1),
        ("b", "eq", 2, 2 * MILES_PER_DEGREE, 2, 2),
        ("c", "eq", 2, None, 1, 1),
        ("d", "eq", 2, None, 1, 1),
    ],
    suppliers.supplier_catchments: [
        (1, None, 3, 1, 2 * MILES_PER_DEGREE / 3, MILES_PER_DEGREE, MILES_PER_DEGREE),
        (2, None, 0, 0, None, None, None),
        (3, None, 1, 1, 0.0, 0.0, 0.0),
    ],
    suppliers.supplier_radius_coverage: [("eq", 4, 2, 4, 4, 1)],
    suppliers.supplier_outage_impact: [(1, 2, 3, 0.0), (3, 1, 1, 9 * MILES_PER_DEGREE)],
    suppliers.supplier_top_recipes: [(1, 1, "w", 1), (1, 2, "x", 1), (1, 3, "y", 1)],
    suppliers.backup_suppliers: [
        (address_id, rank, customer_id, supplier_id, degrees * MILES_PER_DEGREE)
        for address_id, customer_id, supplier_distances in [
            (0, 1, {1: 0, 2: 0, 3: 9}),
            (1, 1, {1: 1, 2: 1, 3: 8}),
            (2, None, {1: 1, 2: 1, 3: 8}),
            (3, 2, {3: 0, 1: 9, 2: 9}),
        ]
        for rank, (supplier_id, degrees) in enumerate(supplier_distances.items(), 1)
    ],
    addresses.geocode_addresses: [
        (0, 1, "located", 2, 0, 0.0, 0.0),
        (1, 1, "located", 2, 2, 1.0, 0.0),
        (2, None, "located", 2, 2, 1.0, 0.0),
        (3, 2, "located", 2, 5, 9.0, 0.0),
        (4, 3, "no_point", 2, None, None, None),
    ],
    profiles.household_clusters: [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)],
    profiles.customer_profile: [
        (1, "Ann Lee", 1, 0.0, 3, 1, at("2024-05-01")),
        (2, None, 3, 0.0, 1, 0, None),
        (3, None, None, None, 1, 0, None),
        (4, None, None, None, 0, 0, None),
    ],
    suggestions.mailing_exclusion_audit: [
        ("mailed", 1),
        ("no_recipe", 2),
        ("no_address", 1),
    ],
    suggestions.best_matching_recipes: [(1, "p", "P", 2), (2, "p", "P", 1)],
    preferences.customer_preferences_wide: [
        (1, 2, "fig", "nut", None, "fig,nut"),
        (2, 1, "nut", None, None, "nut"),
    ],
    preferences.tag_demand_supply: [
        ("fig", 1, 2, 0.5),
        ("nut", 2, 1, 2.0),
        ("x", 0, 1, 0.0),
    ],
    preferences.preference_view_match: [("fig", 1, 1, 1, 1.0), ("nut", 2, 1, 0, 0.0)],
    recipes.recipe_tag_index: [
        ("fig", 3, 2, "P", "p"),
        ("Nut", 1, 1, "P", "p"),
        ("x", 1, 1, "Q", "q"),
    ],
    reports.top_orders_summary: [
        (1, "1-urgent", 4, Decimal("90.00"), "3,2,1", date(1997, 1, 31)),
        (1, None, 1, None, "4", None),
    ],
    reports.top_parts_wide: [
        (1, 7, None, Decimal(10), 8, 2.0, Decimal(10), None, None, None)
    ],
    reports.urgent_order_differences: [(1, 90, "3,2,1", 60, "0,1,2", 30)],
    cohorts.order_cohort_retention: [
        ("automobile", date(1997, 1, 1), 0, 1, 1, Decimal(90)),
        ("automobile", date(1997, 1, 1), 2, 1, 1, Decimal(10)),
    ],
    journeys.viewed_next_recipes: [
        (src, 1, dst, 1, 1.0) for src, dst in ("zy", "yx", "xw")
    ],
    journeys.visitor_retention: [
        (date(2024, 4, 28), 1, n, int(n == 0)) for n in range(9)
    ],
    feed.delivery_health: [(MAY_1, 5, 5, 0, 0, 0, 0, 0.0)],
    feed.payload_key_profile: [
        (key, "string", 5, MAY_1, MAY_1) for key in ("event", "recipe_id")
    ],
    daily_top_recipes: [
        (MAY_1, "z", None, 2, 1, 0.4),
        *[(MAY_1, recipe, None, 1, 2, 0.2) for recipe in "wxy"],
    ],
    session_metrics: [(MAY_1, "s", at("2024-05-01"), at("2024-05-01"), 0, None, 5)],
    unpack_events: [
        (n, "s", 1, at("2024-05-01"), "view_recipe", recipe, 1)
        for n, recipe in enumerate("zzyxw")
    ],
}


@pytest.mark.parametrize("job", EXPECTED_SHOP_RESULTS, ids=lambda job: job.__name__)
def test_shop_job(spark, shop, job):
    assert_same_rows(job(spark, shop).collect(), EXPECTED_SHOP_RESULTS[job])


def test_empty_search_ends_attribution_to_previous_term(spark, make_source):
    steps = [
        ("search", " Fig "),
        ("view_recipe", None),
        ("search", "fig"),
        ("search", ""),
    ]
    steps += [("view_recipe", None)]
    clicks = [
        make_click_row(n, "2024-05-01", event, query=term)
        for n, (event, term) in enumerate(steps)
    ]
    source = make_source(website_activity=clicks * 2)
    assert_same_rows(
        journeys.search_term_report(spark, source).collect(), [("fig", 2, 1, 1)]
    )


def test_delivery_zones_and_preference_sets_respect_thresholds(spark, shop):
    zones_df = planning.delivery_zones(spark, shop, hop_miles=70)
    assert_same_rows(
        zones_df.collect(), [(0, 1, 0, 2, 3), (2, 2, 0, 2, 3), (5, 1, 5, 1, 1)]
    )
    itemsets_df = preferences.frequent_preference_sets(spark, shop, min_customers=1)
    assert_same_rows(itemsets_df.collect(), [(["fig", "nut"], 2, 1, 1.0)])


def test_distance_ties_break_by_address_id_and_area_name(spark, make_source):
    cities = [("Concord", 0.5), ("Ashland", -0.5), ("Middle", 0), ("Far", 2)]
    addrs = [(1, "middle"), (1, "middle"), (2, "far"), (None, "concord")]
    source = make_source(
        us_cities=[(n, name, "KY", (lon, 0)) for n, (name, lon) in enumerate(cities)],
        customer_address=[
            (n, cust, "", city, "ky", None) for n, (cust, city) in enumerate(addrs)
        ],
    )
    nearby_df = addresses.customers_near_impacted_areas(spark, source)
    assert_same_rows(
        nearby_df.collect(), [(1, 0, "concord", "ky", MILES_PER_DEGREE / 2)]
    )


def test_sales_deduplicate_checkouts_and_quarantine_invalid_items(
    spark, make_source, output
):
    def make_checkout_row(
        event_id: int, items: str, received: str = "2024-05-01"
    ) -> tuple:
        payload = f'{{"event":"checkout","items":{items}}}'
        return event_id, None, None, at("2024-05-01"), payload, at(received)

    def make_item(servings: object, recipe_id: str = '"r-1.5"') -> str:
        return f'{{"recipe_id":{recipe_id},"servings":{servings}}}'

    invalid_items = [
        *map(make_item, ['"2"', 2.0, "2e0", "-0", 10**9, "null"]),
        make_item(2, "7"),
        "null",
        "[]",
    ]
    clicks = [
        make_checkout_row(
            1, f"[{make_item(2)},{make_item(3)},{','.join(invalid_items)}]"
        ),
        make_checkout_row(1, f"[{make_item(50)}]", received="2024-05-02"),
        make_checkout_row(2, '"[]"'),
        make_checkout_row(2, f"[{make_item(0, '"new"')}]", received="2024-05-02"),
        make_checkout_row(3, "[]"),
    ]
    source = make_source(website_activity=clicks, recipe=[("r-1.5", " Pie", None)])
    expected = [(MAY_1, "r-1.5", " Pie", 1, 5), (MAY_1, "new", None, 1, 0)]
    assert_same_rows(checkout_recipe_sales(spark, source, output).collect(), expected)
    reasons_df = spark.read.parquet(f"{output}/set_aside").groupBy("reason").count()
    assert dict(reasons_df.collect()) == {
        "bad_servings": 6,
        "bad_recipe_id": 1,
        "no_object": 2,
    }


def test_anonymous_clicks_are_stitched_to_next_user_in_session(spark, make_source):
    ids = [
        (1, "s", None),
        (2, "s", 8),
        (2, "s", 7),
        (3, "s", None),
        (4, "s", 9),
        (5, "s", None),
    ]
    ids += [(6, "t", None), (7, None, 1)]
    clicks = [(*row, at("2024-05-01"), None, at("2024-05-01")) for row in ids]
    stitched_df = click_identity_stitching(spark, make_source(website_activity=clicks))
    assert [row[3:] for row in sorted(stitched_df.collect())] == [
        (7, "next"),
        (7, "own"),
        (9, "next"),
        (9, "own"),
        (9, "previous"),
        (None, "anonymous"),
    ]


def test_conversions_count_only_after_single_variant_exposure(spark, make_source):
    clicks = [
        make_click_row(1, "2024-05-01", "checkout", "early"),
        make_click_row(2, "2024-05-02", "search", "early", variant="a"),
        make_click_row(3, "2024-05-02", "checkout", "buyer", variant="b"),
        *[
            make_click_row(4, "2024-05-02", "view_recipe", "both", variant=arm)
            for arm in "ab"
        ],
    ]
    expected = [
        ("a", "checkout", 1, 0, 0.0, None),
        ("b", "checkout", 1, 1, 1.0, math.sqrt(2)),
    ]
    for goal in ("view_recipe", "add_to_cart"):
        expected += [(arm, goal, 1, 0, 0.0, None) for arm in "ab"]
    report_df = site_experiment_report(spark, make_source(website_activity=clicks))
    assert_same_rows(report_df.collect(), expected)
