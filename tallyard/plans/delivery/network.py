"""The delivery network: addresses and suppliers, each geocoded to a single gazetteer point.

Addresses in the same place share coordinates, so jobs compute distances per place. The address
table is the only one that grows with the business, and is only counted or joined to the results.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyard.operators.geocoding import (
    PLACE_KEY,
    geocode,
    deduplicate_places,
    with_place,
)
from tallyard.operators.proximity import as_sites, nearest_sites
from tallyard.operators.ranking import first_per_key
from tallyard.sources.readers import literal_table, read_table
from tallyard.sources.scratch import materialize


class Place(NamedTuple):
    city: str
    state: str


# The cities whose deliveries are disrupted, and the hubs that can ship to them instead.
IMPACTED_AREAS = (
    Place("concord", "ky"),
    Place("georgetown", "ky"),
    Place("ashland", "ky"),
    Place("oakland", "ca"),
    Place("pleasant hill", "ca"),
    Place("arlington", "tx"),
    Place("brownsville", "tx"),
)
HUBS = (Place("chicago", "il"), Place("gary", "in"))


def count_addresses_per_place(addresses: DataFrame) -> DataFrame:
    """Count ``addresses`` per normalized city and state, including places not in the gazetteer."""
    normalized = with_place(addresses, "customer_city", "customer_state")
    return normalized.groupBy(*PLACE_KEY).agg(count("*").alias("addresses"))


class Network:
    """Lazily loaded places, addresses and suppliers for a data source."""

    def __init__(self, spark: SparkSession, source: str):
        self._spark = spark
        self._source = source

    @cached_property
    def places(self) -> DataFrame:
        """One row per city and state, with ``city_id``, ``lon`` and ``lat``."""
        return materialize(
            deduplicate_places(read_table(self._spark, self._source, "us_cities"))
        )

    @cached_property
    def addresses(self) -> DataFrame:
        return read_table(self._spark, self._source, "customer_address")

    @cached_property
    def suppliers(self) -> DataFrame:
        """Geocoded suppliers, with ``site_lon`` and ``site_lat``."""
        suppliers = read_table(self._spark, self._source, "supplier_info")
        geocoded = geocode(suppliers, self.places, "supplier_city", "supplier_state")
        return materialize(
            as_sites(geocoded.select("supplier_id", "supplier_name", "lon", "lat"))
        )

    @cached_property
    def demand(self) -> DataFrame:
        """Places with at least one customer address, with the count in ``addresses``."""
        return materialize(
            self.places.join(count_addresses_per_place(self.addresses), PLACE_KEY)
        )

    def addresses_in(self, places: DataFrame) -> DataFrame:
        """Join customer addresses to ``places`` on normalized city and state."""
        return geocode(self.addresses, places, "customer_city", "customer_state")

    def locate(self, places: Sequence[Place]) -> DataFrame:
        place_keys = literal_table(self._spark, "city string, state string", places)
        return geocode(place_keys, self.places, *PLACE_KEY)

    def nearest_suppliers(self, places: DataFrame, k: int = 1) -> DataFrame:
        """Join each place to its ``k`` nearest suppliers.

        Adds ``choice`` (the distance rank), ``supplier_id`` and ``miles``.
        """
        sites = self.suppliers.drop("supplier_name")
        nearest = nearest_sites(places, sites, k, tie_break="supplier_id")
        return materialize(nearest.drop("site_lon", "site_lat"))

    def customer_suppliers(self) -> DataFrame:
        """Return each customer's nearest supplier across all their addresses, with ``miles``."""
        routes = self.addresses_in(self.nearest_suppliers(self.places))
        routes = routes.select("customer_id", "supplier_id", "miles").dropna(
            subset="customer_id"
        )
        return first_per_key(routes, ["customer_id"], ["miles", "supplier_id"])
