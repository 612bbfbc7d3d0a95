"""Traffic models: daily session forecasting and automated session detection."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    hour,
    lag,
    lit,
    log,
    log1p,
    percentile,
    percentile_approx,
    try_divide,
    weekday,
    when,
)

from tallyard.functions import all_not_null
from tallyard.functions.dates import day_of, start_of_day
from tallyard.functions.text import clean
from tallyard.operators.ranking import first_per_key
from tallyard.plans.clicks.log import (
    CLICK_LOG,
    deduplicate_dated_events,
    parse_clicks,
    read_click_log,
)
from tallyard.plans.clicks.rollups import build_daily_rollup
from tallyard.plans.period import HOLDOUT_START
from tallyard.sources.readers import calendar_table, read_table
from tallyard.sources.reports import record_scores
from tallyard.sources.scratch import materialize, materialize_with_metrics

BASELINE_DAYS = 28
# Exponential decay: a day's weight halves every this many days.
HALF_LIFE_DAYS = 28
# Number of same-weekday lags used to estimate the growth rate.
_GROWTH_SPANS = 7

# Z-score of the upper quartile of a normal distribution.
_NORMAL_QUARTILE_Z = 0.6745
# If most sessions tie at 1, the estimated deviation is 0, so floor it at the step from 1 to 2.
_MIN_DEVIATION = math.log1p(2) - math.log1p(1)


def session_forecast(
    spark: SparkSession,
    source: str,
    first_day: date = HOLDOUT_START,
    days: int = 14,
    scores: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily session counts starting at ``first_day``.

    The model is an exponential trend times a level per weekday, fitted on all earlier days with
    recent days weighted more. Both are weighted medians, so they are robust to single-day outages
    and spikes. The mean absolute errors of the forecast and of a flat baseline are appended to the
    ``scores`` table.
    """
    start = first_day - timedelta(BASELINE_DAYS)
    end = first_day + timedelta(days)
    event_time = col("event_timestamp")
    counts = (
        read_table(spark, source, CLICK_LOG)
        .filter(event_time < start_of_day(end))
        .groupBy(day_of(event_time).alias("event_day"))
        .agg(count_distinct("session_id").alias("actual_sessions"))
    )
    daily = materialize(
        calendar_table(spark, "event_day", start, end - timedelta(1))
        .join(counts, "event_day", "full")
        .fillna(0, ["actual_sessions"])
        .withColumn("offset", datediff("event_day", lit(first_day)))
        .withColumn("weekday", weekday("event_day"))
    )
    actual = col("actual_sessions")
    offset = col("offset")
    baseline = (
        daily.filter(offset.between(-BASELINE_DAYS, -1)).select(avg(actual)).scalar()
    )
    forecast, error_metrics = materialize_with_metrics(
        _forecast_sessions(
            daily.filter(offset < 0), daily.filter(offset >= 0)
        ).withColumn("flat", baseline),
        mean_error=avg(F.abs(actual - col("forecast_sessions"))),
        baseline_mean_error=avg(F.abs(actual - col("flat"))),
    )
    record_scores(spark, scores, "session_forecast", **error_metrics)
    return forecast.select("event_day", "actual_sessions", "forecast_sessions")


def _forecast_sessions(history: DataFrame, future: DataFrame) -> DataFrame:
    history = history.filter("actual_sessions > 0").withColumn(
        "size", log("actual_sessions")
    )
    log_sessions = col("size")
    offset = col("offset")
    weekday_window = Window.partitionBy("weekday").orderBy(offset)
    slopes = [
        (log_sessions - lag(log_sessions, n).over(weekday_window))
        / (offset - lag(offset, n).over(weekday_window))
        for n in range(1, _GROWTH_SPANS + 1)
    ]
    weight = floor(2**20 * F.pow(2, offset / HALF_LIFE_DAYS)) + 1
    rates = history.withColumn("slopes", array(*slopes)).withColumn(
        "rate", explode("slopes")
    )
    growth_rate = rates.select(
        coalesce(percentile("rate", 0.5, weight), lit(0.0))
    ).scalar()
    weekday_levels = (
        history.withColumn("growth", growth_rate)
        .groupBy("weekday", "growth")
        .agg(
            percentile(log_sessions - col("growth") * offset, 0.5, weight).alias(
                "level"
            )
        )
    )
    prediction = coalesce(exp(col("level") + col("growth") * offset), lit(0.0))
    return future.join(weekday_levels, "weekday", "left").withColumn(
        "forecast_sessions", prediction
    )


def automated_session_detection(
    spark: SparkSession, source: str, threshold: float = 5.0
) -> DataFrame:
    """Classify each session as a person, robot or kiosk using unsupervised outlier detection.

    Robots have a much higher click rate than people, and kiosks have many more active hours. Each
    feature is modelled as a log-normal distribution fitted to its quartiles in the click log, which
    are robust to the minority of automated sessions. ``score`` is the larger of the two robust
    z-scores.
    """
    click_log = read_table(spark, source, CLICK_LOG).filter(
        all_not_null("session_id", "event_timestamp")
    )
    events = click_log.select("session_id", "event_timestamp", "event_id").distinct()
    # Count distinct active minutes using a bitmask with one bit per minute of the hour.
    active_minutes = bit_count(bit_or(expr("shiftleft(1L, minute(event_timestamp))")))
    sessions = materialize(
        events.groupBy("session_id", day_of("event_timestamp"), hour("event_timestamp"))
        .agg(count("*").alias("events"), active_minutes.alias("minutes"))
        .groupBy("session_id")
        .agg(
            F.sum("events").alias("events"),
            (F.sum("events") / F.sum("minutes")).alias("events_per_active_minute"),
            count("*").alias("active_hours"),
        )
    )
    features = [log1p("events_per_active_minute"), log1p("active_hours")]
    quartiles = [percentile_approx(feature, [0.5, 0.75]) for feature in features]
    rate_z_score, hours_z_score = map(
        _robust_z_score, features, sessions.select(quartiles).first()
    )
    score = greatest(rate_z_score, hours_z_score)
    kind = (
        when(score <= threshold, "person")
        .when(rate_z_score > hours_z_score, "robot")
        .otherwise("kiosk")
    )
    return sessions.withColumns(
        {"score": score, "kind": kind, "is_automated": score > threshold}
    )


def _robust_z_score(trait: Column, quartiles: list[float] | None) -> Column:
    median, upper_quartile = quartiles or (0.0, 0.0)
    return (trait - median) / max(
        (upper_quartile - median) / _NORMAL_QUARTILE_Z, _MIN_DEVIATION
    )


def session_label_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate automated session detection against manual review labels.

    Uses each session's latest review, skipping the session if that label is not a known class. Per
    class, ``precision`` is the share of predictions that the label confirms, and ``recall`` is the
    share of labelled sessions predicted correctly.
    """
    reviews = read_table(spark, source, "session_labels")
    latest_reviews = first_per_key(reviews, ["session_id"], [desc("label_id")])
    labels = latest_reviews.select("session_id", clean("label").alias("label"))
    labelled_predictions = (
        automated_session_detection(spark, source)
        .select("session_id", col("kind").alias("found"))
        .join(
            labels.filter(col("label").isin("person", "robot", "kiosk")), "session_id"
        )
    )
    is_actual, is_predicted = (col(name) == col("kind") for name in ("label", "found"))
    return (
        labelled_predictions.withColumn(
            "kind", explode(array_distinct(array("label", "found")))
        )
        .groupBy("kind")
        .agg(
            count_if(is_actual).alias("reviewed"),
            count_if(is_predicted).alias("detected"),
            count_if(is_actual & is_predicted).alias("agreed"),
        )
        .withColumn("precision", try_divide("agreed", "detected"))
        .withColumn("recall", try_divide("agreed", "reviewed"))
    )


def daily_event_rollup_people(spark: SparkSession, source: str) -> DataFrame:
    """Build the daily click rollup, excluding robot and kiosk sessions."""
    automated_sessions = automated_session_detection(spark, source).filter(
        "is_automated"
    )
    human_clicks = read_click_log(spark, source).join(
        materialize(automated_sessions.select("session_id")), "session_id", "left_anti"
    )
    return build_daily_rollup(
        deduplicate_dated_events(parse_clicks(human_clicks))
    ).orderBy("event_day")
