"""Sales, funnel and customer aggregates for the dashboards."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.editions import STANDARD_EDITION, Edition
from tiffinlake.functions.labels import customer_segment
from tiffinlake.functions.numbers import (
    count_flags,
    percent,
    percent_with_min_denominator,
    round_to_cents,
    total,
)
from tiffinlake.operators.rows import drop_null_rows

PLATFORM_DAY = ("platform", "order_date")
SHOP_DAY = ("shop_id", "event_date")

# The action counted by each stage column, and the (numerator, denominator) stages of each rate.
APP_STAGE_COUNTS = {
    "pdp_views": "PDP",
    "plp_views": "PLP",
    "cart_views": "VIEW_CART",
    "checkouts": "CHECKOUT",
    "orders_placed": "ORDER",
}
APP_STAGE_RATES = {
    "plp_to_cart_rate": ("cart_views", "plp_views"),
    "cart_to_checkout_rate": ("checkouts", "cart_views"),
    "checkout_to_order_rate": ("orders_placed", "checkouts"),
    "overall_conversion_rate": ("orders_placed", "plp_views"),
}


def aggregate_sales(
    orders: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate sales, discount and cancellation metrics by `keys`, plus any `extra_aggs`.

    Cancelled orders count in every metric. An order with a null id counts in all but `order_count`.
    """
    metrics = orders.groupBy(*keys).agg(
        total("order_value").alias("gmv"),
        total("net_revenue").alias("net_revenue"),
        F.count("order_id").alias("order_count"),
        F.avg("order_value").alias("avg_order_value"),
        total("discount").alias("discount_given"),
        count_flags("has_coupon").alias("coupon_orders"),
        count_flags("is_cancelled").alias("cancelled_count"),
        *extra_aggs,
    )
    rate = percent_with_min_denominator("cancelled_count", "order_count", 2)
    return metrics.withColumn("cancellation_rate", rate)


def platform_daily(orders: DataFrame) -> DataFrame:
    """Aggregate sales metrics by platform and day."""
    return aggregate_sales(orders, PLATFORM_DAY)


def restaurant_daily(orders: DataFrame) -> DataFrame:
    """Aggregate sales metrics by restaurant, platform and day."""
    return aggregate_sales(orders, ["restaurant_name", "shop_id", *PLATFORM_DAY])


def stage_counts(actions: Mapping[str, str]) -> list[Column]:
    """Build aggregates that pivot event counts into one column per action, with 0 for no events."""
    action_col = F.col("action")
    return [
        F.count_if(action_col == action).alias(name) for name, action in actions.items()
    ]


def stage_rates(stages: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    """Build the conversion percentage for each stage pair; null if the earlier count is 0."""
    return {
        name: percent(later, earlier, 2) for name, (later, earlier) in stages.items()
    }


def aggregate_app_funnel(app_events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate app stage counts and conversion rates by `keys`, including null keys."""
    counts = app_events.groupBy(*keys).agg(*stage_counts(APP_STAGE_COUNTS))
    return counts.withColumns(stage_rates(APP_STAGE_RATES))


def funnel_conversion(app_events: DataFrame) -> DataFrame:
    """Aggregate the app funnel by shop and day. Most listing views lack a shop and are excluded."""
    return aggregate_app_funnel(app_events.dropna(subset="shop_id"), SHOP_DAY)


def customer_behavior(
    orders: DataFrame, edition: Edition = STANDARD_EDITION
) -> DataFrame:
    """Compute lifetime order metrics and the loyalty segment for each phone number."""
    avg_order_value = F.avg("order_value")
    if edition.rounds_average_order:
        avg_order_value = round_to_cents(avg_order_value)
    lifetime_metrics = (
        drop_null_rows(orders, "customer_contact")
        .groupBy("customer_contact")
        .agg(
            F.count("order_id").alias("total_orders"),
            total("order_value").alias("total_gmv"),
            avg_order_value.alias("avg_order_value"),
            total("discount").alias("total_discount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("platform").alias("platforms_used"),
            count_flags("is_cancelled").alias("cancelled_orders"),
            count_flags("has_coupon").alias("coupon_usage"),
        )
    )
    return lifetime_metrics.withColumns(
        {
            "customer_segment": customer_segment("total_orders"),
            "cancellation_rate": percent_with_min_denominator(
                "cancelled_orders", "total_orders", 2
            ),
        }
    )
