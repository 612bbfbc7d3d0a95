"""Delivery network planning: zones, site selection, depot clustering and capacity assignment."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tallyard.functions.geo import MAX_DISTANCE_MILES
from tallyard.operators.geocoding import PLACE_KEY
from tallyard.operators.graphs import connected_components
from tallyard.operators.matching import stable_assignment
from tallyard.operators.proximity import as_sites, join_within_miles
from tallyard.operators.siting import (
    add_sites_greedily,
    spherical_k_means,
    with_nearest_centre,
)
from tallyard.plans.delivery.network import Network
from tallyard.sources.scratch import materialize

# Totals that differ by less than this many miles are treated as equal.
TIE_TOLERANCE_MILES = 0.001
# A depot has converged once it is within this distance of the centroid of its addresses.
CONVERGENCE_TOLERANCE_MILES = 5.0


def delivery_zones(
    spark: SparkSession, source: str, hop_miles: float = 15.0
) -> DataFrame:
    """Group places with customer addresses into delivery zones.

    Each zone is a connected component of the graph linking places at most ``hop_miles`` apart.
    """
    demand = Network(spark, source).demand
    # Places with identical coordinates are always connected, so use one vertex: the lowest city_id.
    vertices = materialize(
        demand.groupBy("lon", "lat").agg(F.min("city_id").alias("source"))
    )
    targets = as_sites(vertices.withColumnRenamed("source", "target"))
    edges = join_within_miles(vertices, targets, hop_miles).filter("source < target")
    zones = connected_components(vertices, "source", edges).withColumnRenamed(
        "component", "zone_id"
    )
    place_zones = materialize(
        demand.join(zones, ["lon", "lat"])["city_id", "addresses", "zone_id"]
    )
    zone_sizes = place_zones.groupBy("zone_id").agg(
        count("*").alias("zone_places"), F.sum("addresses").alias("zone_addresses")
    )
    return place_zones.join(zone_sizes, "zone_id").select(
        *place_zones.columns, "zone_places", "zone_addresses"
    )


def new_supplier_sites(
    spark: SparkSession, source: str, num_sites: int = 5
) -> DataFrame:
    """Greedily select the new supplier sites that most reduce total shipping distance."""
    network = Network(spark, source)
    nearest = network.nearest_suppliers(network.demand)
    current_distances = nearest.select("city_id", col("miles").alias("current_miles"))
    # With no existing suppliers, default to above the maximum distance so any site improves on it.
    places = network.demand.join(current_distances, "city_id", "left").fillna(
        MAX_DISTANCE_MILES + 1, ["current_miles"]
    )
    sites = add_sites_greedily(
        places, "city_id", "addresses", num_sites, TIE_TOLERANCE_MILES
    )
    return sites.withColumnRenamed("gained", "addresses_gained")


def capacity_assignment(
    spark: SparkSession, source: str, capacity_factor: int = 2
) -> DataFrame:
    """Assign addresses to nearby suppliers, each capped at ``capacity_factor`` times the mean load.

    The result is a stable matching: no address has a closer supplier that has spare capacity or
    prefers it to a currently assigned address.
    """
    network = Network(spark, source)
    supplier_count = network.suppliers.count()
    addresses = network.addresses_in(network.places).filter(lit(supplier_count > 0))
    capacity = math.ceil(capacity_factor * addresses.count() / max(supplier_count, 1))
    return stable_assignment(
        addresses, "address_id", network.suppliers, "supplier_id", capacity
    )


def depot_clusters(spark: SparkSession, source: str, num_depots: int = 10) -> DataFrame:
    """Choose depot locations with spherical k-means and assign each address to the nearest one."""
    network = Network(spark, source)
    points_by_demand = network.demand.orderBy(desc("addresses"), "city_id").select(
        "lon", "lat"
    )
    centroids = spherical_k_means(
        network.demand,
        "addresses",
        points_by_demand.take(num_depots),
        CONVERGENCE_TOLERANCE_MILES,
    )
    places = with_nearest_centre(network.demand, centroids).select(
        *PLACE_KEY,
        col("centre").alias("depot"),
        col("centre_lon").alias("depot_lon"),
        col("centre_lat").alias("depot_lat"),
        "miles",
    )
    assignments = network.addresses_in(materialize(places))
    return assignments.select("address_id", "depot", "depot_lon", "depot_lat", "miles")
