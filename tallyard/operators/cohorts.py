"""Weekly signup cohorts.

``members`` has one row per ``user_id`` with their ``signup_week``. ``activity`` has ``user_id`` and
``event_week`` and may contain duplicates. Activity is deduplicated by user and week before the join
to members, so highly active users do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, expr, posexplode

from tallyard.functions.dates import weeks_between


def active_weeks(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per member and active week, with the number of weeks since signup.

    Members with no activity get a single row with null activity columns.
    """
    user_weeks = activity.select("user_id", "event_week").dropna().distinct()
    week_offset = weeks_between("signup_week", "event_week")
    return members.join(user_weeks, "user_id", "left").withColumn(
        "event_week_num", week_offset
    )


def cohort_counts(
    members: DataFrame, activity: DataFrame, max_week: int, split_by: Sequence[str] = ()
) -> DataFrame:
    """Return each cohort's ``cohort_size`` and ``active``, an array of weekly active user counts.

    The array covers weeks 0 to ``max_week`` inclusive. Cohorts are defined by signup week and the
    ``split_by`` columns of ``members``.
    """
    cohort_keys = ["signup_week", *split_by]
    week_offsets = range(max_week + 1)
    per_member = (
        active_weeks(members, activity)
        .groupBy("user_id", *cohort_keys)
        .agg(
            *[expr(f"bool_or(event_week_num = {n}) as _week_{n}") for n in week_offsets]
        )
    )
    return per_member.groupBy(*cohort_keys).agg(
        count("*").alias("cohort_size"),
        array(*[count_if(f"_week_{n}") for n in week_offsets]).alias("active"),
    )


def explode_cohort_counts(counts: DataFrame) -> DataFrame:
    """Explode ``cohort_counts`` into one row per cohort and ``week_num``, with ``active_users``."""
    exploded = counts.select(
        "*", posexplode("active").alias("week_num", "active_users")
    )
    return exploded.drop("active")
