"""Estimate each seller's effect on delivery time, controlling for destination state."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ordermill.models import facts
from ordermill.operators.convergence import ConvergenceMonitor
from ordermill.operators.keys import lookup
from ordermill.sources.scratch import materialize, materialize_with_metrics, release
from ordermill.sources.tables import Source


def seller_delivery_effects(
    spark: SparkSession, source: Source, penalty: float = 10.0
) -> DataFrame:
    """Estimate each seller's delivery days, adjusted to an average destination.

    Delivery days are modelled as the overall mean plus a seller effect plus a state effect, with a ridge ``penalty``
    on the effects. Given the state effects, each seller effect has a closed form, which leaves one equation per
    state. The conjugate gradient method solves this system in a few passes over one row per seller and state.
    """
    delivered_df = facts.customer_orders(spark, source).dropna(
        subset=["actual_delivery_days", "customer_state"]
    )
    routes, metrics = materialize_with_metrics(
        facts.shipments(spark, source, delivered_df)
        .groupBy("seller_id", col("customer_state").alias("state"))
        .agg(count("*").alias("orders"), F.sum("actual_delivery_days").alias("days")),
        mean=F.sum("days") / F.sum("orders"),
    )
    mean_days = metrics["mean"] or 0.0
    order_count = col("orders")
    centered_days = col("days") - mean_days * order_count
    regularized_count = F.sum(order_count) + penalty

    def sum_residuals_by_state(amounts: DataFrame) -> DataFrame:
        """Subtract the seller effect from each route's ``amount``, and sum the residuals per state as ``left``."""
        effects = amounts.groupBy("seller_id").agg(
            (F.sum("amount") / regularized_count).alias("effect")
        )
        residual = F.sum(col("amount") - order_count * col("effect")).alias("left")
        return (
            lookup(amounts, effects, "seller_id")
            .groupBy("state")
            .agg(residual, regularized_count.alias("weight"))
        )

    def with_matvec(vectors: DataFrame) -> DataFrame:
        joined_df = lookup(
            routes, vectors.select("state", "direction"), "state", "inner"
        )
        state_residuals = sum_residuals_by_state(
            joined_df.withColumn("amount", order_count * col("direction"))
        )
        matvec = (col("left") + penalty * col("direction")).alias("image")
        return vectors.join(state_residuals, "state").select(*vectors.columns, matvec)

    equations = sum_residuals_by_state(routes.withColumn("amount", centered_days)).toDF(
        "state", "target", "diagonal"
    )
    seller_effect = (
        F.sum(centered_days - order_count * col("solution")) / regularized_count
    )
    return (
        lookup(
            routes,
            _solve_conjugate_gradient(materialize(equations), with_matvec),
            "state",
        )
        .groupBy("seller_id")
        .agg(
            F.sum(order_count).alias("order_count"),
            F.sum("days").alias("total_days"),
            (mean_days + seller_effect).alias("adjusted_days"),
        )
    )


def _solve_conjugate_gradient(
    equations: DataFrame,
    with_matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-5,
) -> DataFrame:
    """Add the ``solution`` of ``A x = target`` for positive definite ``A``, using ``diagonal`` as the preconditioner.

    Each vector is a column, and ``with_matvec`` adds the matrix-vector product ``A @ direction`` as ``image``.
    Only inner products are collected to the driver.
    """
    residual, direction, matvec, diagonal = map(
        col, ("residual", "direction", "image", "diagonal")
    )
    initial = {
        "solution": lit(0.0),
        "residual": col("target"),
        "direction": col("target") / diagonal,
    }
    vectors = equations.withColumns(initial)
    current_df = equations
    threshold = None
    monitor = ConvergenceMonitor("The state effects")
    while True:
        previous_df = current_df
        current_df, metrics = materialize_with_metrics(
            with_matvec(vectors),
            size=F.sum(residual * residual / diagonal),
            curvature=F.sum(direction * matvec),
            overlap=F.sum(residual * matvec / diagonal),
            image_size=F.sum(matvec * matvec / diagonal),
        )
        release(previous_df)
        residual_norm = math.sqrt(metrics["size"] or 0.0)
        threshold = threshold or max(tolerance, 1e-13 * residual_norm)
        if residual_norm <= threshold:
            return current_df
        monitor.note(residual_norm)
        step_size = metrics["size"] / metrics["curvature"]
        next_squared_norm = (
            metrics["size"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["image_size"]
        )
        updates = {
            "solution": col("solution") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        next_direction = (
            residual / diagonal + next_squared_norm / metrics["size"] * direction
        )
        vectors = (
            current_df.withColumns(updates)
            .withColumn("direction", next_direction)
            .drop("image")
        )
