"""Analysis of the A/B test recorded in click payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    when,
)

from tallyard.operators.payloads import may_contain_text, with_payload_fields
from tallyard.plans.clicks.log import (
    ADD_TO_CART,
    CHECKOUT,
    PAYLOAD,
    VIEW,
    read_click_log,
)
from tallyard.sources.scratch import materialize


def site_experiment_report(
    spark: SparkSession,
    source: str,
    control: str = "a",
    goals: Sequence[str] = (VIEW, ADD_TO_CART, CHECKOUT),
) -> DataFrame:
    """Compute the session conversion rate and its z-score against control, per variant and goal.

    Only sessions exposed to exactly one variant are included, and events count from first exposure.
    The z-score comes from a pooled two-proportion z-test. It is null for the control, when there is
    no control, and when all or none of the sessions across both arms convert.
    """
    log = read_click_log(spark, source, ["session_id", "event_timestamp"])
    prefiltered = log.filter(may_contain_text(PAYLOAD, ["variant", *goals]))
    event_time = col("event_timestamp")
    variant = col("variant")
    first_exposure = F.min(when(variant.isNotNull(), event_time))
    conversion_flags = [
        F.max(when(col("event") == goal, event_time)) >= first_exposure
        for goal in goals
    ]
    variant_stats = materialize(
        with_payload_fields(prefiltered, PAYLOAD, ["event", "variant"])
        .groupBy("session_id")
        .agg(
            when(F.min(variant) == F.max(variant), F.min(variant)).alias("variant"),
            map_from_arrays(lit(list(goals)), array(*conversion_flags)).alias(
                "outcomes"
            ),
        )
        .dropna(subset="variant")
        .select(variant, explode("outcomes").alias("goal", "reached"))
        .groupBy(variant, "goal")
        .agg(count("*").alias("sessions"), count_if("reached").alias("converted"))
    )
    control_stats = (
        variant_stats.filter(variant == control)
        .drop("variant")
        .toDF("goal", "others", "theirs")
    )
    sessions, conversions, control_sessions, control_conversions = map(
        col, ("sessions", "converted", "others", "theirs")
    )
    rate = conversions / sessions
    pooled_rate = (conversions + control_conversions) / (sessions + control_sessions)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / sessions + 1 / control_sessions)
    )
    z_score = when(
        variant != control,
        try_divide(rate - control_conversions / control_sessions, std_error),
    )
    joined = variant_stats.join(control_stats, "goal", "left")
    return joined.select(
        *variant_stats.columns, rate.alias("rate"), z_score.alias("z_score")
    )
