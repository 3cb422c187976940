"""Forecast daily order volume per customer state."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    pmod,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from ordermill.functions.times import timestamp_literal
from ordermill.learning import DEFAULT_CUTOFF
from ordermill.models import facts
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.tables import Source

# Cap daily orders at this multiple of the median, so that sale days don't distort trend and seasonality.
SALE_DAY_CAP = 2.0
# Half-life, in days, of an order's weight in its state's share.
SHARE_HALF_LIFE = 180


def order_volume_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    days: int = 28,
    history_weeks: int = 26,
) -> DataFrame:
    """Forecast daily orders per state for ``days`` days starting at ``cutoff``, alongside the actuals.

    Most states have too few orders to model individually. A linear trend and weekly seasonality are fitted to the
    last ``history_weeks`` of marketplace totals, and the forecast is allocated to states by their recent share.
    """
    cutoff_date = to_date(timestamp_literal(cutoff))
    day_offset = col("day")
    daily_orders, metrics = materialize_with_metrics(
        facts.customer_orders(spark, source)
        .groupBy(
            "customer_state",
            datediff(to_date("order_purchase_at"), cutoff_date).alias("day"),
        )
        .agg(count("*").alias("orders"))
        .filter(isnotnull("customer_state") & (day_offset < days)),
        earliest=F.min(day_offset),
    )
    num_weeks = max(1, min(history_weeks, -(metrics["earliest"] or 0) // 7))

    weight = F.sum(col("orders") * F.pow(2.0, day_offset / SHARE_HALF_LIFE))
    state_weights = (
        daily_orders.filter(day_offset < 0)
        .groupBy("customer_state")
        .agg(weight.alias("weight"))
    )
    share = try_divide("weight", state_weights.agg(F.sum("weight")).scalar())
    days_ahead = explode(sequence(lit(0), lit(days - 1)))
    return (
        state_weights.select(
            "customer_state", share.alias("share"), days_ahead.alias("day")
        )
        .join(daily_orders, ["customer_state", "day"], "left")
        .withColumn("model", _fit_marketplace(daily_orders, num_weeks).scalar())
        .select(
            "customer_state",
            date_add(cutoff_date, day_offset).alias("forecast_date"),
            zeroifnull(col("share") * _predict_marketplace_orders(num_weeks)).alias(
                "forecast_orders"
            ),
            zeroifnull("orders").alias("actual_orders"),
        )
    )


def _centered_week_index(num_weeks: int) -> Column:
    return floor(col("day") / 7) + (num_weeks + 1) / 2


def _fit_marketplace(daily_orders: DataFrame, num_weeks: int) -> DataFrame:
    """Return one row with the mean orders per weekday and the weekly growth as a fraction of the mean.

    Both are computed from sums over whole weeks, so days without orders do not need to be zero-filled.
    """
    totals = (
        daily_orders.filter(col("day").between(-7 * num_weeks, -1))
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"))
    )
    cap = totals.agg(SALE_DAY_CAP * median("orders")).scalar()
    capped_df = totals.withColumn("orders", least("orders", cap))
    orders = col("orders")
    weekday_means = (
        F.sum(when(pmod("day", lit(7)) == weekday, orders)) / num_weeks
        for weekday in range(7)
    )
    week_variance = (num_weeks**2 - 1) / 12
    growth = try_divide(
        F.sum(orders * _centered_week_index(num_weeks)), F.sum(orders) * week_variance
    )
    return capped_df.agg(
        struct(
            array(*weekday_means).alias("by_weekday"),
            zeroifnull(growth).alias("growth"),
        )
    )


def _predict_marketplace_orders(num_weeks: int) -> Column:
    trend = greatest(
        1 + col("model.growth") * _centered_week_index(num_weeks), lit(0.0)
    )
    return get("model.by_weekday", pmod("day", lit(7))) * trend
