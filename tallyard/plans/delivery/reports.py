"""Customer distance reports: nearest supplier and impacted customers.

Unlike the other delivery jobs, these do not deduplicate the gazetteer, so a place with two entries
matches twice. ``addresses.ambiguous_places`` lists the affected places.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr

from tallyard.functions import all_not_null
from tallyard.functions.geo import miles_between
from tallyard.functions.text import clean, full_name
from tallyard.operators.geocoding import (
    PLACE_KEY,
    gazetteer_entries,
    geocode,
    hub_names,
)
from tallyard.operators.proximity import as_sites, nearest_sites
from tallyard.operators.ranking import top_n
from tallyard.operators.skew import find_hot_keys, skew_join
from tallyard.plans.delivery.network import HUBS, IMPACTED_AREAS, Place
from tallyard.sources.readers import literal_table, read_tables
from tallyard.sources.reports import write_report
from tallyard.sources.scratch import materialize

_SITE_COLUMNS = ["site_lon", "site_lat"]


def nearest_supplier(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each customer's closest supplier and the shipping distance, sorted by name."""
    tables = read_tables(
        spark, source, "customer_data", "customer_address", "supplier_info", "us_cities"
    )
    sort_cols = [
        asc_nulls_last(name) for name in ("last_name", "first_name", "customer_id")
    ]
    return write_report(
        build_nearest_supplier(*tables), output, sort_cols, tie_break=["address_id"]
    )


def build_nearest_supplier(
    customers: DataFrame, addresses: DataFrame, suppliers: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return each customer's minimum-distance address and supplier pairs, keeping all ties.

    Null distances rank last, so a customer with only null distances is paired with every
    supplier, with null miles.
    """
    entries = gazetteer_entries(cities)
    geocoded = geocode(suppliers, entries, "supplier_city", "supplier_state")
    sites = materialize(
        as_sites(geocoded.select("supplier_id", "supplier_name", "lon", "lat"))
    )
    nearest = nearest_sites(
        entries["city_id", "lon", "lat"], sites[_SITE_COLUMNS].distinct()
    )
    routes = materialize(
        entries.join(nearest, "city_id", "left").select(
            *PLACE_KEY, *_SITE_COLUMNS, "miles"
        )
    )

    matches = geocode(addresses, routes, "customer_city", "customer_state")
    nearest_matches = _select_nearest_matches(
        matches, customers, find_hot_keys(addresses, ["customer_id"])
    )
    # Key suppliers by their coordinates, and also by null coordinates to match null-distance routes.
    valid_sites = sites.filter(all_not_null(*_SITE_COLUMNS))
    supplier_lookup = valid_sites.unionByName(
        sites.drop(*_SITE_COLUMNS), allowMissingColumns=True
    )
    supplier_lookup = supplier_lookup.toDF("supplier_id", "supplier_name", "lon", "lat")
    return nearest_matches.join(
        supplier_lookup, expr("site_lon <=> lon and site_lat <=> lat")
    ).select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "supplier_id",
        "supplier_name",
        col("miles").alias("shipping_distance_miles"),
        "address_id",
    )


def _select_nearest_matches(
    matches: DataFrame, customers: DataFrame, is_hot_key: Column | None
) -> DataFrame:
    """Join each customer to their minimum-distance matches.

    A window rank keeps all ties in one task, so hot keys (customers with very many addresses) are
    filtered against their aggregated minimum instead. There are few enough of them to broadcast.
    """
    key = ["customer_id"]
    regular_matches = matches if is_hot_key is None else matches.filter(~is_hot_key)
    ranked = top_n(regular_matches, key, [asc_nulls_last("miles")], 1, keep_ties=True)
    regular_nearest = ranked.drop("place").join(customers, key)
    if is_hot_key is None:
        return regular_nearest
    hot_matches = matches.filter(is_hot_key)
    min_distances = customers.filter(is_hot_key).join(
        hot_matches.groupBy(key).agg(F.min("miles").alias("least")), key
    )
    hot_nearest = hot_matches.join(broadcast(min_distances), key).filter(
        col("miles").eqNullSafe(col("least"))
    )
    return regular_nearest.unionByName(hot_nearest.drop("least"))


def impacted_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    areas: Sequence[Place] = IMPACTED_AREAS,
    hubs: Sequence[Place] = HUBS,
) -> DataFrame:
    """Write the impacted customers who have food preferences, with their distance to each hub."""
    tables = read_tables(
        spark,
        source,
        "customer_data",
        "customer_address",
        "customer_survey",
        "us_cities",
    )
    report = build_impacted_customers(*tables, areas, hubs)
    sort_cols = [asc_nulls_last(name) for name in report.drop("address_id").columns]
    return write_report(report, output, sort_cols, tie_break=["address_id"])


def build_impacted_customers(
    customers: DataFrame,
    addresses: DataFrame,
    survey_responses: DataFrame,
    cities: DataFrame,
    areas: Sequence[Place] = IMPACTED_AREAS,
    hubs: Sequence[Place] = HUBS,
) -> DataFrame:
    """Return addresses in ``areas`` for customers with active survey responses, with hub distances.

    Distances are rounded to whole miles. Each address gets one row per combination of area and hub
    gazetteer entries, so the result is empty if any hub is missing from the gazetteer.
    """
    routes = materialize(_compute_hub_distances(gazetteer_entries(cities), areas, hubs))
    impacted = geocode(addresses, routes, "customer_city", "customer_state")
    impacted = materialize(
        impacted.select("customer_id", "address_id", *routes.columns)
    )
    # Spark pushes the semi join below the aggregation if the impacted IDs can be broadcast.
    response_counts = (
        survey_responses.filter("is_active").groupBy("customer_id").count()
    )
    response_counts = response_counts.join(
        impacted.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    return skew_join(
        impacted, customers.join(response_counts, "customer_id"), ["customer_id"]
    ).select(
        full_name("first_name", "last_name").alias("customer_name"),
        col("city").alias("customer_city"),
        col("state").alias("customer_state"),
        col("count").alias("food_pref_count"),
        *routes.drop(*PLACE_KEY).columns,
        "address_id",
    )


def _compute_hub_distances(
    entries: DataFrame, areas: Sequence[Place], hubs: Sequence[Place]
) -> DataFrame:
    """Compute rounded miles to each hub for every combination of area and hub gazetteer entries."""
    names = hub_names(hubs)
    key_cols = [*PLACE_KEY, *[f"{name}_{part}" for name in names for part in PLACE_KEY]]
    route_keys = literal_table(
        entries.sparkSession,
        ", ".join(f"{name} string" for name in key_cols),
        [[*area, *[part for hub in hubs for part in hub]] for area in areas],
    )
    routes = route_keys.select(
        [clean(name).alias(name) for name in key_cols]
    ).distinct()
    routes = routes.join(entries, PLACE_KEY)
    miles = F.round(miles_between("lon", "lat", *_SITE_COLUMNS)).cast("bigint")
    for name in names:
        hub_key = [f"{name}_{part}" for part in PLACE_KEY]
        hub_entries = entries.select(*PLACE_KEY, "lon", "lat").toDF(
            *hub_key, *_SITE_COLUMNS
        )
        routes = (
            routes.join(hub_entries, hub_key)
            .withColumn(f"{name}_dist_miles", miles)
            .drop(*_SITE_COLUMNS)
        )
    return routes.select(*PLACE_KEY, *[f"{name}_dist_miles" for name in names])
