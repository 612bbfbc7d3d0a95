"""Recipe sales derived from checkout events in the click log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    replace,
    to_json,
    translate,
    try_variant_get,
    variant_get,
    when,
)

from tallyard.functions.dates import day_of
from tallyard.operators.payloads import json_type, with_payload_fields
from tallyard.operators.ranking import first_per_key
from tallyard.operators.validation import first_failed_check
from tallyard.plans.clicks.log import (
    CHECKOUT,
    PAYLOAD,
    filter_clicks_by_event,
    read_click_log,
)
from tallyard.sources.readers import read_table
from tallyard.sources.reports import publish
from tallyard.sources.scratch import materialize, scratch_path

# Matches a JSON string (group 1) or a number with a sign, a fraction or an exponent.
_STRING_OR_NON_UINT_PATTERN = (
    r'("(?:[^"\\]++|\\.)*+")|(?<![0-9])(?:-[0-9]|[0-9]++[.eE])[0-9.eE+-]*+'
)


def checkout_recipe_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the order ``lines`` of all checkouts, and their ``totals`` per day and recipe.

    Invalid items are quarantined in ``set_aside`` with a rejection reason. Recipes missing from the
    recipe table are kept with a null name. Returns the totals.
    """
    output = output or scratch_path(spark, "sales")
    recipe_names = read_table(spark, source, "recipe").select(
        "recipe_id", "recipe_name"
    )
    items = materialize(
        explode_checkout_items(read_click_log(spark, source, ["event_timestamp"]))
    )
    is_valid = col("reason").isNull()
    publish(
        items.filter(~is_valid).drop("recipe_id", "servings"), f"{output}/set_aside"
    )
    order_lines = publish(
        items.filter(is_valid).drop("item", "reason"), f"{output}/lines"
    )
    totals = order_lines.groupBy("event_day", "recipe_id").agg(
        count_distinct("event_id").alias("checkouts"),
        F.sum("servings").alias("servings"),
    )
    totals_with_names = totals.join(recipe_names, "recipe_id", "left")
    columns = ["event_day", "recipe_id", "recipe_name", "checkouts", "servings"]
    return publish(totals_with_names.select(*columns), f"{output}/totals")


def explode_checkout_items(click_log: DataFrame) -> DataFrame:
    """Explode each checkout's ``items`` into rows, using the first delivery per event id.

    An element is a valid order line if ``recipe_id`` is a string and ``servings`` is an unsigned
    integer of one to nine digits. Invalid elements carry the raw ``item`` and a ``reason``.
    """
    deliveries = filter_clicks_by_event(click_log, [CHECKOUT], ["items"])
    # Parsing would normalize 2.0 or -0 to unsigned integers, so replace such numbers with [] first.
    delimited_payload = regexp_replace(PAYLOAD, _STRING_OR_NON_UINT_PATTERN, "\0$1\0")
    sanitized_payload = translate(
        replace(delimited_payload, lit("\0\0"), lit("[]")), "\0", ""
    )
    deliveries = deliveries.select(
        *click_log.columns,
        sanitized_payload.alias("plain"),
        col("items").alias("as_sent"),
    )
    checkouts = with_payload_fields(deliveries, "plain", ["items"], "variant")
    checkouts = checkouts.withColumn(
        "items", try_variant_get("items", "$", "array<variant>")
    )
    order_by = ["received_at", "event_timestamp", PAYLOAD]
    deduplicated = first_per_key(
        checkouts.dropna(subset="items"), ["event_id"], order_by
    )
    deduplicated = deduplicated.withColumn(
        "as_sent", from_json("as_sent", "array<string>")
    )

    item = col("item")
    recipe_id, servings = (
        variant_get(item, f"$.{field}", "variant")
        for field in ("recipe_id", "servings")
    )
    reason = first_failed_check(
        {
            "no_object": json_type(item) != "object",
            "bad_recipe_id": json_type(recipe_id) != "string",
            "bad_servings": ~to_json(servings).rlike("^[0-9]{1,9}$").eqNullSafe(True),
        }
    )
    return deduplicated.select(
        "*", posexplode("items").alias("position", "item")
    ).select(
        "event_id",
        "position",
        day_of("event_timestamp").alias("event_day"),
        "user_id",
        "session_id",
        recipe_id.try_cast("string").alias("recipe_id"),
        servings.try_cast("bigint").alias("servings"),
        reason.alias("reason"),
        when(reason.isNotNull(), get("as_sent", "position")).alias("item"),
    )
