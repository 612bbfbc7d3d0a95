"""User retention prediction from first-week features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count_if, datediff, lit, log1p

from tallyard.functions import all_not_null
from tallyard.functions.dates import day_of, start_of_day
from tallyard.functions.numbers import sum_where
from tallyard.plans.snapshots.accounts import distinct_users
from tallyard.sources.readers import read_tables
from tallyard.sources.reports import record_scores
from tallyard.sources.scratch import materialize, materialize_with_metrics

# Zero-based days since signup: the last day used for features, and the inclusive label window.
FEATURE_CUTOFF_DAY = 6
TARGET_DAYS = (14, 27)

_SOURCE_FEATURES = 64
_REG_PARAM = 0.01


def retention_model(
    spark: SparkSession,
    source: str,
    predict_from: date = date(2024, 5, 1),
    predict_before: date = date(2024, 6, 1),
    scores: str | None = None,
) -> DataFrame:
    """Predict whether users who signed up in a period are active in their third or fourth week.

    Trains a logistic regression on all earlier signups. Returns the predicted probability with the
    actual outcome, and records the area under the ROC curve in the ``scores`` table.
    """
    users, actions = read_tables(spark, source, "app_user", "event_rollup_table")
    users = users.filter(col("created_at") < start_of_day(predict_before))
    is_train = col("created_at") < start_of_day(predict_from)
    is_retained = col("retained")
    examples, label_stats = materialize_with_metrics(
        build_first_week_features(users, actions).withColumn(
            "label", is_retained.cast("double")
        ),
        stayed=count_if(is_train & is_retained),
        left=count_if(is_train & ~is_retained),
        mixed=bool_or(~is_train & is_retained) & bool_or(~is_train & ~is_retained),
    )
    if label_stats["stayed"] and label_stats["left"]:
        model = LogisticRegression(regParam=_REG_PARAM).fit(examples.filter(is_train))
        predictions = model.transform(examples.filter(~is_train))
        predictions = predictions.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        # With fewer than two classes in the training set, use the Laplace-smoothed base rate.
        base_rate = (label_stats["stayed"] + 1) / (
            label_stats["stayed"] + label_stats["left"] + 2
        )
        predictions = examples.filter(~is_train).withColumn(
            "probability", lit(base_rate)
        )
    predictions = materialize(
        predictions.select("user_id", "retained", "probability", "label")
    )
    if label_stats["mixed"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            predictions
        )
        record_scores(spark, scores, "retention_model", area_under_roc=auc)
    return predictions.drop("label")


def build_first_week_features(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Build each user's first-week ``features`` vector and ``retained`` label.

    To avoid leakage, features use the date an action was recorded, which can be long after its
    event date.
    """
    account_cols = ["created_at", "confirmed_at", "deleted_at", "signup_source"]
    daily_actions = (
        actions.filter(all_not_null("user_id"))
        .groupBy("user_id", "event_date", day_of("created_at").alias("recorded_on"))
        .count()
    )

    def days_since_signup(col_name: str) -> Column:
        return datediff(day_of(col_name), day_of("created_at"))

    def in_first_week(col_name: str) -> Column:
        return coalesce(days_since_signup(col_name) <= FEATURE_CUTOFF_DAY, lit(False))

    feature_days = range(FEATURE_CUTOFF_DAY + 1)
    feature_exprs = {
        "confirmed": in_first_week("confirmed_at"),
        "deleted": in_first_week("deleted_at"),
        "volume": log1p(sum_where(in_first_week("recorded_on"), "count")),
        **{
            f"active_on_{day}": count_if(col("recorded_age") == day) > 0
            for day in feature_days
        },
    }
    user_features = (
        distinct_users(users, *account_cols)
        .join(daily_actions, "user_id", "left")
        .withColumn("recorded_age", days_since_signup("recorded_on"))
        .groupBy("user_id", *account_cols)
        .agg(
            (count_if(days_since_signup("event_date").between(*TARGET_DAYS)) > 0).alias(
                "retained"
            ),
            *[expr.cast("double").alias(name) for name, expr in feature_exprs.items()],
        )
    )
    hasher = FeatureHasher(
        inputCols=["signup_source"], outputCol="source", numFeatures=_SOURCE_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=[*feature_exprs, "source"], outputCol="features"
    )
    vectors = assembler.transform(hasher.transform(user_features))
    return vectors.select("user_id", "created_at", "retained", "features")
