"""Propensity models for order cancellations, message reads and repeat purchases."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.learning import DEFAULT_AS_OF
from tiffinlake.learning.classifier import fit_predict_probability
from tiffinlake.operators.rows import drop_null_rows
from tiffinlake.star.orders import filter_dated_orders
from tiffinlake.star.views import open_star_schema

RETURN_WINDOW = timedelta(days=28)

_ORDER_HALF_LIFE_DAYS = 21


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict cancellation `risk` for orders from `as_of` on, using features known at order time."""
    orders_df = filter_dated_orders(open_star_schema(spark, data_dir).orders).select(
        "order_id",
        F.col("is_cancelled").cast("int"),
        "order_date",
        "order_hour",
        "order_value",
        "delivery_distance",
        "shop_id",
    )
    scored_df = fit_predict_probability(
        orders_df,
        label=F.when(F.col("order_date") < as_of, F.col("is_cancelled")),
        name="risk",
        measures=[
            F.log1p(F.greatest("delivery_distance", F.lit(0))),
            F.isnull("delivery_distance"),
            F.log1p(F.abs("order_value")),
            F.isnull("order_value"),
            *_encode_cyclic_hour(F.col("order_hour")),
        ],
        categories=[("shop_id", 40)],
    )
    return scored_df.select("order_id", "is_cancelled", "risk")


def campaign_read_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict `read_chance` for messages sent on or after `as_of`.

    The features are historical read rates by phone number and by send hour.
    """
    sent_df = drop_null_rows(
        open_star_schema(spark, data_dir).messages, "mobile_number", "sent_at"
    )
    messages_df = sent_df.select(
        F.col("row_seq").alias("report_seq"),
        "mobile_number",
        "is_read",
        F.to_date("sent_at").alias("sent_date"),
        F.hour("sent_at").alias("sent_hour"),
    )
    scored_df = fit_predict_probability(
        messages_df,
        label=F.when(F.col("sent_date") < as_of, F.col("is_read")),
        name="read_chance",
        categories=[("mobile_number", 3), ("sent_hour", 50)],
    )
    return scored_df.drop("sent_date", "sent_hour")


def customer_return_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict `return_chance`, the probability that a customer reorders within four weeks of `as_of`.

    The model is trained on a snapshot from four weeks earlier, for which the outcomes are known.
    """
    order_age_days = F.col("age")
    is_past = order_age_days > 0
    snapshots_df = (
        filter_dated_orders(
            open_star_schema(spark, data_dir).orders, "customer_contact"
        )
        .withColumn("asked_on", F.explode(F.lit([as_of - RETURN_WINDOW, as_of])))
        .withColumn("age", F.datediff("asked_on", "order_date"))
        .groupBy("customer_contact", "asked_on")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.min(F.when(is_past, order_age_days)).alias("days_since_last_order"),
            F.bool_or(~is_past & (order_age_days > -RETURN_WINDOW.days))
            .cast("int")
            .alias("returned"),
            F.sum(
                F.when(is_past, F.pow(0.5, order_age_days / _ORDER_HALF_LIFE_DAYS))
            ).alias("recent_orders"),
        )
        .where(F.col("past_orders") > 0)
    )
    scored_df = fit_predict_probability(
        snapshots_df,
        label=F.when(F.col("asked_on") < as_of, F.col("returned")),
        name="return_chance",
        measures=[F.log1p("recent_orders"), F.sqrt("days_since_last_order")],
    )
    return scored_df.drop("asked_on", "recent_orders")


def _encode_cyclic_hour(hour: Column) -> list[Column]:
    """Encode the hour as two sine/cosine harmonics so that 23:00 and 00:00 are adjacent."""
    angles = [hour * (2 * math.pi * harmonic / 24) for harmonic in (1, 2)]
    return [trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)]
