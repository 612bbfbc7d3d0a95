"""Check that SQL-expressible jobs match their reference queries and use scalable plans."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import NamedTuple

import pytest

from tallyard.plans.clicks import (
    experiments,
    feed,
    identity,
    incremental,
    journeys,
    rollups,
    sales,
)
from tallyard.plans.clicks import sql as clicks_sql
from tallyard.plans.customers import addresses as current_addresses
from tallyard.plans.customers import profiles
from tallyard.plans.customers import sql as customers_sql
from tallyard.plans.delivery import addresses, planning, suppliers
from tallyard.plans.delivery import reports as distance_reports
from tallyard.plans.delivery import sql as delivery_sql
from tallyard.plans.engagement import activity, retention
from tallyard.plans.engagement import sql as engagement_sql
from tallyard.plans.menu import preferences, recipes, suggestions
from tallyard.plans.menu import sql as menu_sql
from tallyard.plans.orders import cohorts
from tallyard.plans.orders import reports as order_reports
from tallyard.plans.orders import sql as orders_sql
from tallyard.plans.quality import keys
from tallyard.plans.quality import sql as quality_sql
from tallyard.plans.snapshots import audit, backfill, metrics, plan_changes
from tallyard.plans.snapshots import sql as snapshots_sql
from tallyard.streaming import accounts as live_accounts
from tallyard.streaming import clicks as live_clicks
from tallyard.streaming import delivery as live_delivery
from tallyard.streaming import recipes as live_recipes
from tallyard.streaming import sql as streaming_sql
from tests.awkward import EDGE_CASE_SETTINGS
from tests.comparing import assert_matches_sql, get_physical_plan, recording_plans

REFERENCE_QUERIES = {
    distance_reports.nearest_supplier: delivery_sql.NEAREST_SUPPLIER,
    distance_reports.impacted_customers: delivery_sql.IMPACTED_CUSTOMERS,
    addresses.geocode_addresses: delivery_sql.GEOCODE_ADDRESSES,
    addresses.hub_distances: delivery_sql.HUB_DISTANCES,
    addresses.customers_near_impacted_areas: delivery_sql.CUSTOMERS_NEAR_IMPACTED_AREAS,
    addresses.ambiguous_places: delivery_sql.AMBIGUOUS_PLACES,
    suppliers.backup_suppliers: delivery_sql.BACKUP_SUPPLIERS,
    suppliers.supplier_catchments: delivery_sql.SUPPLIER_CATCHMENTS,
    suppliers.supplier_radius_coverage: delivery_sql.SUPPLIER_RADIUS_COVERAGE,
    suppliers.supplier_outage_impact: delivery_sql.SUPPLIER_OUTAGE_IMPACT,
    suppliers.supplier_top_recipes: delivery_sql.SUPPLIER_TOP_RECIPES,
    planning.delivery_zones: delivery_sql.DELIVERY_ZONES,
    suggestions.suggest_recipes: menu_sql.SUGGEST_RECIPES,
    suggestions.mailing_exclusion_audit: menu_sql.MAILING_EXCLUSION_AUDIT,
    suggestions.best_matching_recipes: menu_sql.BEST_MATCHING_RECIPES,
    preferences.customer_preferences_wide: menu_sql.CUSTOMER_PREFERENCES_WIDE,
    preferences.tag_demand_supply: menu_sql.TAG_DEMAND_SUPPLY,
    preferences.preference_view_match: menu_sql.PREFERENCE_VIEW_MATCH,
    preferences.frequent_preference_sets: menu_sql.FREQUENT_PREFERENCE_SETS,
    recipes.recipe_tag_index: menu_sql.RECIPE_TAG_INDEX,
    rollups.daily_event_rollup: clicks_sql.DAILY_EVENT_ROLLUP,
    rollups.daily_event_rollup_named: clicks_sql.DAILY_EVENT_ROLLUP_NAMED,
    rollups.unpack_events: clicks_sql.UNPACK_EVENTS,
    rollups.session_metrics: clicks_sql.SESSION_METRICS,
    rollups.daily_top_recipes: clicks_sql.DAILY_TOP_RECIPES,
    journeys.session_funnel: clicks_sql.SESSION_FUNNEL,
    journeys.inactivity_visits: clicks_sql.INACTIVITY_VISITS,
    journeys.visitor_retention: clicks_sql.VISITOR_RETENTION,
    journeys.search_term_report: clicks_sql.SEARCH_TERM_REPORT,
    journeys.viewed_next_recipes: clicks_sql.VIEWED_NEXT_RECIPES,
    journeys.recipe_rank: clicks_sql.RECIPE_RANK,
    sales.checkout_recipe_sales: clicks_sql.CHECKOUT_RECIPE_SALES,
    identity.click_identity_stitching: clicks_sql.CLICK_IDENTITY_STITCHING,
    experiments.site_experiment_report: clicks_sql.SITE_EXPERIMENT_REPORT,
    feed.delivery_health: clicks_sql.DELIVERY_HEALTH,
    feed.payload_key_profile: clicks_sql.PAYLOAD_KEY_PROFILE,
    incremental.daily_rollup_incremental: clicks_sql.DAILY_ROLLUP_INCREMENTAL,
    incremental.key_action_rollup: clicks_sql.KEY_ACTION_ROLLUP,
    order_reports.urgent_order_report: orders_sql.URGENT_ORDER_REPORT,
    order_reports.urgent_order_report_text_order: orders_sql.URGENT_ORDER_REPORT_TEXT_ORDER,
    order_reports.urgent_order_differences: orders_sql.URGENT_ORDER_DIFFERENCES,
    order_reports.top_orders_summary: orders_sql.TOP_ORDERS_SUMMARY,
    order_reports.top_parts_wide: orders_sql.TOP_PARTS_WIDE,
    cohorts.order_cohort_retention: orders_sql.ORDER_COHORT_RETENTION,
    retention.weekly_retention: engagement_sql.WEEKLY_RETENTION,
    retention.cohort_activity: engagement_sql.COHORT_ACTIVITY,
    retention.retention_by_plan: engagement_sql.RETENTION_BY_PLAN,
    activity.rolling_active_users: engagement_sql.ROLLING_ACTIVE_USERS,
    activity.growth_accounting: engagement_sql.GROWTH_ACCOUNTING,
    activity.activation_funnel: engagement_sql.ACTIVATION_FUNNEL,
    activity.actions_by_plan: engagement_sql.ACTIONS_BY_PLAN,
    metrics.snapshot_active_db_states: snapshots_sql.SNAPSHOT_ACTIVE_DB_STATES,
    metrics.snapshot_databases: snapshots_sql.SNAPSHOT_DATABASES,
    metrics.snapshot_users: snapshots_sql.SNAPSHOT_USERS,
    metrics.metric_snapshots_run: snapshots_sql.METRIC_SNAPSHOTS_RUN,
    backfill.user_snapshot_backfill: snapshots_sql.USER_SNAPSHOT_BACKFILL,
    backfill.database_snapshot_backfill: snapshots_sql.DATABASE_SNAPSHOT_BACKFILL,
    plan_changes.plan_history_snapshot: snapshots_sql.PLAN_HISTORY_SNAPSHOT,
    plan_changes.plan_transitions: snapshots_sql.PLAN_TRANSITIONS,
    audit.snapshot_exclusion_audit: snapshots_sql.SNAPSHOT_EXCLUSION_AUDIT,
    current_addresses.current_address_upsert: customers_sql.CURRENT_ADDRESSES,
    profiles.customer_profile: customers_sql.CUSTOMER_PROFILE,
    profiles.household_clusters: customers_sql.HOUSEHOLD_CLUSTERS,
    keys.source_reference_checks: quality_sql.SOURCE_KEY_CHECKS,
    live_clicks.stream_unpack_events: streaming_sql.ON_TIME_EVENTS,
    live_clicks.stream_session_metrics: streaming_sql.ON_TIME_SESSION_METRICS,
    live_clicks.stream_daily_rollup: clicks_sql.DAILY_EVENT_ROLLUP,
    live_recipes.stream_trending_recipes: streaming_sql.TRENDING_RECIPES,
    live_recipes.stream_search_attribution: streaming_sql.SEARCH_ATTRIBUTION,
    live_delivery.stream_nearest_supplier: streaming_sql.CURRENT_SUPPLIERS,
    live_accounts.stream_retention: streaming_sql.RETENTION_CELLS,
    live_accounts.stream_plan_history: streaming_sql.PLAN_PERIODS,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


class Runs(NamedTuple):
    comparisons: dict[Callable, Future]
    plans: list[str]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def runs(request, spark) -> Iterator[Runs]:
    """Run the selected jobs concurrently, as one job underuses the cores on a source this small."""
    source = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "awkward":
        for key, value in EDGE_CASE_SETTINGS.items():
            session.conf.set(key, value)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    jobs = [
        case["job"] for case in cases if case["runs"] == request.param and "job" in case
    ]
    with recording_plans() as plans, ThreadPoolExecutor(4) as pool:

        def run_and_compare(job) -> None:
            result_df = job(session, source)
            assert_matches_sql(result_df, source, REFERENCE_QUERIES[job])
            plans.append(get_physical_plan(result_df))

        yield Runs({job: pool.submit(run_and_compare, job) for job in jobs}, plans)


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(runs, job):
    runs.comparisons[job].result()


def test_plans_avoid_cross_joins_and_python_udfs(runs):
    wait(runs.comparisons.values())
    assert [
        plan for plan in runs.plans if any(op in plan for op in UNSCALABLE_OPERATORS)
    ] == []
