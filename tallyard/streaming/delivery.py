"""Update each customer's supplier assignment as their address changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.geocoding import geocode
from tallyard.operators.incremental import DEFAULT_BUCKETS, BucketedTable
from tallyard.plans.customers.addresses import latest_addresses
from tallyard.plans.delivery.network import Network
from tallyard.sources.feeds import Feed
from tallyard.sources.tables import Load
from tallyard.streaming.replay import replay

_ASSIGNMENTS_SCHEMA = (
    "customer_id bigint, address_id bigint, supplier_id bigint, miles double, "
    "updated_at timestamp_ntz"
)


def follow_nearest_supplier(
    spark: SparkSession,
    feed: Feed,
    output: str,
    source: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain the nearest supplier to each customer's latest address in ``assignments``.

    Address records may arrive out of order. Suppliers and places are read from ``source`` once.
    """
    return _run_assignment_stream(
        spark, feed, output, _suppliers_by_place(spark, source), buckets
    )


def stream_nearest_supplier(spark: SparkSession, source: str) -> DataFrame:
    """Replay address records and return each customer's current supplier."""
    job = partial(
        _run_assignment_stream,
        places=_suppliers_by_place(spark, source),
        buckets=DEFAULT_BUCKETS,
    )
    return replay(spark, source, "customer_address", "address_id", job)


def _suppliers_by_place(spark: SparkSession, source: str) -> DataFrame:
    network = Network(spark, source)
    return network.nearest_suppliers(network.places)


def _run_assignment_stream(
    spark: SparkSession, feed: Feed, output: str, places: DataFrame, buckets: int
) -> DataFrame:
    path = f"{output}/assignments"
    table = BucketedTable(
        spark, path, _ASSIGNMENTS_SCHEMA, "customer_id", buckets, latest_addresses
    )

    def process_batch(addresses: DataFrame, load: Load) -> None:
        table.upsert(
            geocode(addresses, places, "customer_city", "customer_state", "left"), load
        )

    feed.each_batch(
        feed.read(spark, "customer_address"), f"{output}/checkpoint", process_batch
    )
    return table.rows().drop("updated_at")
