"""Upsert jobs that maintain one current address per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from tallyard.functions import all_not_null
from tallyard.functions.digests import content_digest
from tallyard.functions.text import clean
from tallyard.operators.incremental import (
    DEFAULT_BUCKETS,
    BucketedTable,
    append_once,
    range_bucket,
)
from tallyard.operators.ranking import first_per_key
from tallyard.sources.readers import read_table
from tallyard.sources.schemas import SCHEMAS
from tallyard.sources.scratch import scratch_path
from tallyard.sources.tables import Load, StoredTable

_CURRENT_ADDRESS_SCHEMA = (
    "customer_id bigint, address_id bigint, customer_city string, customer_state string, "
    "updated_at timestamp_ntz"
)


def latest_addresses(records: DataFrame) -> DataFrame:
    """Return each customer's latest address by ``updated_at`` (nulls last), then highest id."""
    order_by = [desc_nulls_last("updated_at"), desc("address_id")]
    return first_per_key(
        records.filter(all_not_null("customer_id")), ["customer_id"], order_by
    )


def upsert_addresses(
    batch: DataFrame, output: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert address records into the current address table and return that table.

    Batches are identified by content hash, so upserts are idempotent, and may arrive in any order.
    Each batch writes only its own latest records. Records with a null customer id are quarantined.
    """
    spark = batch.sparkSession
    path = f"{output}/current"
    current_table = BucketedTable(
        spark, path, _CURRENT_ADDRESS_SCHEMA, "customer_id", buckets, latest_addresses
    )
    quarantine_schema = f"{SCHEMAS['customer_address']}, reason string"
    quarantine_table = StoredTable(
        spark, f"{output}/set_aside", quarantine_schema, "reason"
    )
    load = Load(batch.select(content_digest(*batch.columns)).first()[0])
    invalid_records = batch.filter(col("customer_id").isNull())
    append_once(
        quarantine_table, invalid_records.withColumn("reason", lit("no_customer")), load
    )
    cleaned_columns = {
        name: clean(name) for name in ("customer_city", "customer_state")
    }
    current_table.upsert(batch.withColumns(cleaned_columns), load)
    return current_table.rows()


def run_address_upsert(
    spark: SparkSession, source: str, output: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert the address records in ``source`` into the current address table."""
    return upsert_addresses(
        read_table(spark, source, "customer_address"), output, buckets
    )


def current_address_upsert(
    spark: SparkSession, source: str, batches: int = 3
) -> DataFrame:
    """Build a new table of current, cleaned addresses by upserting all records in batches."""
    output = scratch_path(spark, "addresses")
    records = read_table(spark, source, "customer_address")
    batch_column = range_bucket(records, "address_id", batches)
    for batch_index in range(batches):
        current_addresses = upsert_addresses(
            records.filter(batch_column == batch_index), output
        )
    return current_addresses
