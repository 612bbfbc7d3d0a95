"""Constants and helpers for reading and parsing the click log.

Each log row is one delivery of an event. The same event may be delivered many times with different
JSON formatting, so events are deduplicated on ``ENVELOPE_COLUMNS`` and ``PAYLOAD_FIELDS``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.functions import all_not_null
from tallyard.functions.dates import day_of
from tallyard.operators.payloads import may_contain_text, with_payload_fields
from tallyard.sources.readers import read_table, repartition_small_table

CLICK_LOG = "website_activity"
PAYLOAD = "event_details"
ENVELOPE_COLUMNS = ["event_id", "session_id", "user_id", "event_timestamp"]
PAYLOAD_FIELDS = ["event", "recipe_id"]
EVENT_SCHEMA = (
    "event_id bigint, session_id string, user_id bigint, event_timestamp timestamp_ntz, "
    "event string, recipe_id string"
)

# Values of the payload's `event` field.
SEARCH = "search"
VIEW = "view_recipe"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
# The events that make a user count as active.
KEY_ACTIONS = (SEARCH, VIEW, ADD_TO_CART, CHECKOUT)


def read_click_log(
    spark: SparkSession, source: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read deliveries with non-null ``required`` columns, repartitioned as needed for parsing."""
    return repartition_small_table(read_table(spark, source, CLICK_LOG)).filter(
        all_not_null(*required)
    )


def parse_clicks(click_log: DataFrame) -> DataFrame:
    """Add the ``PAYLOAD_FIELDS``, ``is_object`` and ``event_day`` columns to each delivery."""
    parsed = with_payload_fields(click_log, PAYLOAD, PAYLOAD_FIELDS)
    return parsed.withColumn("event_day", day_of("event_timestamp"))


def deduplicate_dated_events(clicks: DataFrame) -> DataFrame:
    """Deduplicate parsed deliveries, dropping those without a timestamp, and add ``event_day``."""
    events = (
        clicks.filter(all_not_null("event_timestamp"))
        .select(*ENVELOPE_COLUMNS, *PAYLOAD_FIELDS)
        .distinct()
    )
    return events.withColumn("event_day", day_of("event_timestamp"))


def filter_clicks_by_event(
    click_log: DataFrame, event_names: Sequence[str], extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Filter deliveries to ``event_names`` and extract ``extra_fields`` from the payload."""
    candidates = click_log.filter(may_contain_text(PAYLOAD, event_names))
    parsed = with_payload_fields(candidates, PAYLOAD, ["event", *extra_fields])
    return parsed.filter(col("event").isin(*event_names))


def recipe_views(click_log: DataFrame) -> DataFrame:
    """Return recipe view deliveries with a non-null ``recipe_id``."""
    return filter_clicks_by_event(click_log, [VIEW], ["recipe_id"]).filter(
        all_not_null("recipe_id")
    )


def session_counters() -> dict[str, Column]:
    return {
        "num_search_events": col("event") == SEARCH,
        "num_recipe_views": col("event") == VIEW,
    }
