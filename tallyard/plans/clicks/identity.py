"""Identity stitching: attributing anonymous clicks to the user who signs in during the session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, when

from tallyard.functions import all_not_null
from tallyard.operators.sequences import with_previous_non_null
from tallyard.plans.clicks.log import CLICK_LOG
from tallyard.sources.readers import read_table
from tallyard.sources.reports import publish
from tallyard.sources.scratch import materialize, scratch_path

_ORDER_COLUMNS = ["event_timestamp", "event_id"]
_CLICK_KEY = ["session_id", *_ORDER_COLUMNS]


def click_identity_stitching(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each click with its resolved user id, so per-user reports include pre-login activity.

    ``basis`` records the source of the id, in order of precedence: the click's ``own`` id (the
    lowest, if duplicates disagree), the session's ``next`` signed-in click, the ``previous`` one,
    or none (``anonymous``). Sessions too large for one task are split across partitions.
    """
    log = read_table(spark, source, CLICK_LOG).filter(all_not_null(*_CLICK_KEY))
    clicks = log.groupBy(*_CLICK_KEY).agg(F.min("user_id").alias("own"))
    for name, order_by in (
        ("previous", _ORDER_COLUMNS),
        ("next", list(map(desc, _ORDER_COLUMNS))),
    ):
        clicks = with_previous_non_null(
            materialize(clicks), ["session_id"], order_by, "own", name
        )
    user_id_cols = ["own", "next", "previous"]
    basis = coalesce(
        *[when(all_not_null(name), name) for name in user_id_cols], lit("anonymous")
    )
    stitched = clicks.select(
        *_CLICK_KEY, coalesce(*user_id_cols).alias("user_id"), basis.alias("basis")
    )
    return publish(stitched, output or scratch_path(spark, "stitched-clicks"))
