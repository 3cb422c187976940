"""Order outcome models: delivery time, late delivery risk and low review risk.

Linear models on historical performance features need only a few passes over the orders and are stable on small datasets.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from ordermill.functions.delivery import CANCELLED_STATUSES, DELIVERED_STATUS
from ordermill.functions.times import timestamp_literal
from ordermill.learning import DEFAULT_CUTOFF
from ordermill.learning.features import PURCHASE_FEATURES, clipped_log1p, order_features
from ordermill.models import facts
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.tables import Source

_PURCHASE_TIME_COLUMNS = (
    "order_id",
    "order_purchase_at",
    "customer_state",
    "estimated_delivery_days",
)


def _fit_predict(
    orders: DataFrame, features: Sequence[str], label: Column, probability: bool
) -> DataFrame:
    """Fit a ridge or logistic regression on rows with a non-null ``label`` and add a ``prediction`` to every row.

    Null features are imputed with the training mean. If the labels are constant, predict that value
    (with Laplace smoothing for probabilities).
    """
    has_label = isnotnull("label")
    orders, metrics = materialize_with_metrics(
        orders.withColumn("label", label.cast("double")),
        labels=F.count("label"),
        lowest=F.min("label"),
        highest=F.max("label"),
        **{name: avg(when(has_label, col(name))) for name in features},
    )
    if metrics["lowest"] == metrics["highest"]:
        constant = metrics["lowest"] or 0.0
        count = metrics["labels"]
        return orders.withColumn(
            "prediction",
            lit((constant * count + 1) / (count + 2) if probability else constant),
        )

    inputs = [
        coalesce(col(name).cast("double"), lit(metrics[name] or 0.0))
        for name in features
    ]
    train_df = orders.filter(has_label).select(
        "label", array_to_vector(array(*inputs)).alias("features")
    )
    reg_param = 1 / metrics["labels"]
    if probability:
        model = LogisticRegression(regParam=reg_param, family="binomial", tol=1e-4).fit(
            train_df
        )
    else:
        model = LinearRegression(regParam=reg_param, solver="normal").fit(train_df)
    margin = sum(
        (value * float(weight) for value, weight in zip(inputs, model.coefficients)),
        lit(model.intercept),
    )
    return orders.withColumn(
        "prediction", 1 / (1 + exp(-margin)) if probability else margin
    )


def _delivery_features(
    spark: SparkSession, source: Source, cutoff: Column, outcome_col: str
) -> DataFrame:
    """Build order features from the delivery times of orders delivered before the cutoff with a non-null ``outcome_col``."""
    is_training = (
        (col("order_purchase_at") < cutoff)
        & (col("delivered_customer_at") < cutoff)
        & isnotnull(outcome_col)
    )
    orders = (
        facts.customer_orders(spark, source)
        .filter(is_training | (col("order_purchase_at") >= cutoff))
        .select(*_PURCHASE_TIME_COLUMNS, "actual_delivery_days", "is_on_time")
    )
    log_days = when(
        col("order_purchase_at") < cutoff, clipped_log1p("actual_delivery_days")
    )
    return order_features(spark, source, orders, log_days)


def delivery_days_estimate(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict delivery days from purchase-time features for each order placed on or after ``cutoff``.

    The model is trained on log days so that rare outliers, such as lost parcels, don't inflate the estimate.
    """
    cutoff_ts = timestamp_literal(cutoff)
    orders = _delivery_features(spark, source, cutoff_ts, "actual_delivery_days")
    scored = _fit_predict(orders, PURCHASE_FEATURES, col("outcome"), probability=False)
    days = expm1(
        greatest(least("prediction", scored.agg(F.max("label")).scalar()), lit(0.0))
    )
    return scored.filter(col("order_purchase_at") >= cutoff_ts).select(
        "order_id", days.alias("predicted_days"), "actual_delivery_days"
    )


def late_delivery_risk(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each order placed on or after ``cutoff`` misses its promised delivery date.

    This lets support warn the customer or follow up with the seller early. The model is trained on orders that
    had a promised date and were delivered before the cutoff, and uses only features available at checkout.
    ``was_late`` is included for evaluation.
    """
    cutoff_ts = timestamp_literal(cutoff)
    was_late = ~col("is_on_time")
    label = when(col("order_purchase_at") < cutoff_ts, was_late)
    orders = _delivery_features(spark, source, cutoff_ts, "is_on_time")
    scored = _fit_predict(orders, PURCHASE_FEATURES, label, probability=True)
    return scored.filter(col("order_purchase_at") >= cutoff_ts).select(
        "order_id",
        col("prediction").alias("late_probability"),
        was_late.alias("was_late"),
    )


def low_review_risk(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a review score of 2 or less for each order placed on or after ``cutoff``.

    Uses delivery, item and seller features, so support can reach out before the review is written. Reviews of
    scored orders never leak into any prediction. ``was_low`` is included for evaluation.
    """
    cutoff_ts = timestamp_literal(cutoff)
    status = col("order_status")
    delivery_cols = {
        "was_late": col("is_on_time").eqNullSafe(False).cast("int"),
        "delay": zeroifnull(clipped_log1p("days_late")),
        "wait": clipped_log1p("actual_delivery_days"),
        "never_came": (
            isnull("delivered_customer_at") & ~status.eqNullSafe(DELIVERED_STATUS)
        ).cast("int"),
        "cancelled": status.isin(*CANCELLED_STATUSES).cast("int"),
    }
    orders = (
        facts.customer_orders(spark, source)
        .dropna(subset="order_purchase_at")
        .join(facts.review_scores(spark, source), "order_id", "left")
        .withColumns(delivery_cols)
        .select(
            *_PURCHASE_TIME_COLUMNS,
            *delivery_cols,
            (col("avg_review_score") <= facts.LOW_SCORE).alias("was_low"),
        )
    )
    label = when(col("order_purchase_at") < cutoff_ts, col("was_low").cast("double"))
    features_df = order_features(spark, source, orders, label)
    scored = _fit_predict(
        features_df, (*PURCHASE_FEATURES, *delivery_cols), label, probability=True
    )
    return scored.filter(col("order_purchase_at") >= cutoff_ts).select(
        "order_id", col("prediction").alias("low_probability"), "was_low"
    )
