"""Funnel volumes and conversion by day, shop and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.editions import CHAT_FUNNEL_SOURCE, LOCAL_UTC_OFFSET
from tiffinlake.functions.times import day_name
from tiffinlake.star.aggregates import aggregate_app_funnel, stage_counts, stage_rates
from tiffinlake.star.views import union_funnel_events, open_star_schema

# The action that each stage column counts, and the (numerator, denominator) of each rate.
CHAT_STAGE_COUNTS = {
    "catalog_views": "VIEW_CATALOG",
    "first_contacts": "TOFU",
    "cart_views": "VIEW_CART",
    "checkouts": "CHECKOUT",
    "orders_placed": "ORDER",
    "questions": "QUERY",
}
CHAT_STAGE_RATES = {
    "catalog_to_cart_rate": ("cart_views", "catalog_views"),
    "cart_to_checkout_rate": ("checkouts", "cart_views"),
    "checkout_to_order_rate": ("orders_placed", "checkouts"),
}


def app_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily app-wide funnel conversion, including listing views with no shop id."""
    return aggregate_app_funnel(
        open_star_schema(spark, data_dir).app_events, ["event_date"]
    )


def app_funnel_with_shopless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the app funnel per shop and day, with a daily row for events with no shop id.

    The stored aggregate excludes those events; including them reconciles the counts with the event
    fact table.
    """
    return aggregate_app_funnel(
        open_star_schema(spark, data_dir).app_events, ["shop_id", "event_date"]
    )


def wa_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat funnel stage counts, customers and conversion rates per shop and UTC day."""
    events = open_star_schema(spark, data_dir).chat_events
    counts = events.groupBy("shop_id", "event_date").agg(
        *stage_counts(CHAT_STAGE_COUNTS),
        F.count_distinct("customer_contact").alias("customers")
    )
    return counts.withColumns(stage_rates(CHAT_STAGE_RATES))


def funnel_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and order events by channel, local weekday and local hour."""
    event_time = F.col("timestamp")
    is_utc = F.col("funnel_source") == CHAT_FUNNEL_SOURCE
    local_time = F.when(is_utc, event_time + LOCAL_UTC_OFFSET).otherwise(event_time)
    return (
        union_funnel_events(open_star_schema(spark, data_dir))
        .withColumns(
            {
                "local_dow": day_name(F.to_date(local_time)),
                "local_hour": F.hour(local_time),
            }
        )
        .groupBy("funnel_source", "local_dow", "local_hour")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("action") == "ORDER").alias("order_events"),
            F.count_distinct("customer_contact").alias("customers"),
            F.count_distinct("shop_id").alias("shops"),
        )
    )
