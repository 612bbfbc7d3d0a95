"""Address geocoding jobs and diagnostics for addresses that fail to geocode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, coalesce, col, count, when

from tallyard.operators.geocoding import (
    PLACE_KEY,
    gazetteer_entries,
    geocode,
    hub_names,
    deduplicate_places,
    with_hub_distances,
)
from tallyard.operators.proximity import as_sites, diameters, join_within_miles
from tallyard.operators.ranking import first_per_key
from tallyard.operators.spelling import join_within_edit_distance
from tallyard.plans.delivery.network import (
    HUBS,
    IMPACTED_AREAS,
    Network,
    Place,
    count_addresses_per_place,
)
from tallyard.sources.readers import read_tables
from tallyard.sources.scratch import materialize


def geocode_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Return every address with its geocoding status and, if located, its coordinates."""
    addresses, cities = read_tables(spark, source, "customer_address", "us_cities")
    candidate_counts = (
        gazetteer_entries(cities)
        .groupBy(*PLACE_KEY)
        .agg(count("*").alias("candidates"))
    )
    places = materialize(
        candidate_counts.join(deduplicate_places(cities), PLACE_KEY, "left")
    )
    status = (
        when(col("city_id").isNotNull(), "located")
        .when(col("candidates") > 0, "no_point")
        .otherwise("unmatched")
    )
    return (
        geocode(addresses, places, "customer_city", "customer_state", "left")
        .fillna(0, ["candidates"])
        .withColumn("status", status)
        .select(
            "address_id", "customer_id", "status", "candidates", "city_id", "lon", "lat"
        )
    )


def hub_distances(
    spark: SparkSession, source: str, hubs: Sequence[Place] = HUBS
) -> DataFrame:
    """Return each geocoded address with its distance in miles to every hub and its nearest hub.

    Ties are broken by the order of ``hubs``.
    """
    network = Network(spark, source)
    names = hub_names(hubs)
    distance_cols = [f"{name}_miles" for name in names]
    min_miles = array_min(array(*distance_cols))
    nearest_hub = coalesce(
        *[when(col(f"{name}_miles") == min_miles, name) for name in names]
    )
    distances = with_hub_distances(network.places, network.places, hubs)
    places = materialize(
        distances.select(*PLACE_KEY, *distance_cols, nearest_hub.alias("nearer_hub"))
    )
    return network.addresses_in(places).select(
        "address_id", "customer_id", *distance_cols, "nearer_hub"
    )


def customers_near_impacted_areas(
    spark: SparkSession,
    source: str,
    areas: Sequence[Place] = IMPACTED_AREAS,
    radius_miles: float = 50.0,
) -> DataFrame:
    """Return customers within ``radius_miles`` of an impacted area, with their closest address."""
    network = Network(spark, source)
    sites = as_sites(network.locate(areas)).withColumnsRenamed(
        {"city": "area_city", "state": "area_state", "city_id": "area_id"}
    )
    nearby_places = join_within_miles(network.places, sites, radius_miles)
    places = materialize(first_per_key(nearby_places, PLACE_KEY, ["miles", "area_id"]))
    addresses = network.addresses_in(places).dropna(subset="customer_id")
    addresses = addresses.select(
        "customer_id", "address_id", "area_city", "area_state", "miles"
    )
    return first_per_key(addresses, ["customer_id"], ["miles", "address_id"])


def ambiguous_places(spark: SparkSession, source: str) -> DataFrame:
    """Find places with duplicate gazetteer entries and count the extra report rows they cause.

    ``spread_miles`` is the maximum distance between two entries. It is null if fewer than two
    entries have coordinates.
    """
    addresses, cities = read_tables(spark, source, "customer_address", "us_cities")
    entries = gazetteer_entries(cities)
    entry_counts = entries.groupBy(*PLACE_KEY).agg(
        count("*").alias("entries"), count("lon").alias("located")
    )
    duplicates = materialize(entry_counts.filter("entries > 1"))
    comparable_entries = entries.join(
        duplicates.filter("located > 1"), PLACE_KEY, "left_semi"
    )
    spreads = diameters(comparable_entries, PLACE_KEY, "spread_miles")
    address_counts = count_addresses_per_place(addresses).join(
        duplicates, PLACE_KEY, "left_semi"
    )
    return (
        duplicates.drop("located")
        .join(spreads, PLACE_KEY, "left")
        .join(address_counts, PLACE_KEY, "left")
        .fillna(0, ["addresses"])
        .withColumn("surplus_rows", col("addresses") * (col("entries") - 1))
        .withColumnsRenamed({"city": "city_name", "state": "state_abbr"})
    )


def fuzzy_geocode(spark: SparkSession, source: str, max_edits: int = 2) -> DataFrame:
    """Return unmatched city names, each with its best fuzzy match in the same state, if any."""
    addresses, cities = read_tables(spark, source, "customer_address", "us_cities")
    known_places = (
        gazetteer_entries(cities)
        .groupBy(*PLACE_KEY)
        .agg(F.min("city_id").alias("city_id"))
    )
    address_counts = count_addresses_per_place(addresses).filter(
        "city != '' and state != ''"
    )
    unmatched = materialize(address_counts.join(known_places, PLACE_KEY, "left_anti"))
    candidates = known_places.withColumnRenamed("city", "proposed_city")
    matches = join_within_edit_distance(
        unmatched[PLACE_KEY], "city", candidates, "proposed_city", ["state"], max_edits
    )
    return unmatched.join(
        first_per_key(matches, PLACE_KEY, ["edits", "city_id"]), PLACE_KEY, "left"
    ).select(
        col("city").alias("customer_city"),
        col("state").alias("customer_state"),
        "addresses",
        "city_id",
        "proposed_city",
        "edits",
    )
