"""Customer profiles and household clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count_distinct

from tallyard.functions import all_not_null
from tallyard.functions.text import clean, full_name
from tallyard.operators.graphs import connected_components
from tallyard.operators.skew import skew_join
from tallyard.plans.clicks.log import CLICK_LOG
from tallyard.plans.delivery.network import Network
from tallyard.sources.readers import read_tables
from tallyard.sources.scratch import materialize


def customer_profile(spark: SparkSession, source: str) -> DataFrame:
    """Build one wide row per customer with nearest supplier, preference count and site activity."""
    customers, survey_answers, click_log = read_tables(
        spark, source, "customer_data", "customer_survey", CLICK_LOG
    )
    preference_counts = (
        survey_answers.filter("is_active").groupBy("customer_id").count()
    )
    site_activity = (
        click_log.filter(all_not_null("user_id"))
        .groupBy(col("user_id").alias("customer_id"))
        .agg(
            count_distinct("session_id").alias("sessions"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    return (
        customers.join(
            Network(spark, source).customer_suppliers(), "customer_id", "left"
        )
        .join(preference_counts, "customer_id", "left")
        .join(site_activity, "customer_id", "left")
        .fillna(0, ["count", "sessions"])
        .select(
            "customer_id",
            full_name("first_name", "last_name").alias("customer_name"),
            "supplier_id",
            col("miles").alias("supplier_miles"),
            col("count").alias("food_pref_count"),
            "sessions",
            "last_seen",
        )
    )


def household_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers linked directly or transitively by a shared email or street address."""
    customers, addresses = read_tables(
        spark, source, "customer_data", "customer_address"
    )

    def build_contact_keys(df: DataFrame, *columns: str) -> DataFrame:
        complete_rows = df.filter(all_not_null(*columns))
        return complete_rows.select(
            "customer_id", array(*map(clean, columns)).alias("contact")
        )

    customer_addresses = addresses.join(customers, "customer_id", "left_semi")
    contacts = materialize(
        build_contact_keys(customers, "email")
        .unionByName(
            build_contact_keys(
                customer_addresses, "street", "customer_city", "customer_state"
            )
        )
        .filter(~array_contains("contact", ""))
    )
    # Link customers sharing a contact only to its lowest customer id, to avoid all-pairs edges.
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("target"), F.max("customer_id").alias("highest")
        )
        .filter(col("target") < col("highest"))
    )
    edges = skew_join(
        contacts.toDF("source", "contact"), materialize(shared_contacts), ["contact"]
    )
    households = connected_components(
        customers.select("customer_id"), "customer_id", edges
    )
    return households.toDF("customer_id", "household_id", "household_size")
