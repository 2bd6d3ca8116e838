"""Customer cohort retention and cross-channel profiles keyed by phone number."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinlake.functions.labels import customer_segment
from tiffinlake.functions.numbers import total
from tiffinlake.functions.times import week_start
from tiffinlake.operators.rows import drop_null_rows, union_all
from tiffinlake.star.orders import filter_dated_orders
from tiffinlake.star.views import StarSchema, open_star_schema


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first-order week."""
    active_weeks = (
        filter_dated_orders(
            open_star_schema(spark, data_dir).orders, "customer_contact"
        )
        .groupBy("customer_contact", week_start("order_date").alias("week"))
        .agg(F.count("*").alias("order_count"), total("order_value").alias("gmv"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_contact"))
        )
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohorts = active_weeks.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("active_customers"),
        F.sum("order_count").alias("order_count"),
        F.sum("gmv").alias("gmv"),
    )
    # Every customer is active in their first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_count",
        "gmv",
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name, orders, favourite shop and activity counts per phone number in any channel."""
    star = open_star_schema(spark, data_dir)
    return (
        star.customers.select("customer_contact", "customer_name")
        .join(_summarize_order_history(star), "customer_contact", "left")
        .join(_count_customer_activity(star), "customer_contact", "full")
        .fillna(0)
    )


def _summarize_order_history(star: StarSchema) -> DataFrame:
    customer_shop_stats = (
        drop_null_rows(star.orders, "customer_contact")
        .groupBy("customer_contact", "shop_id")
        .agg(
            F.count("*").alias("rows"),
            F.count("order_id").alias("orders"),
            F.max("order_date").alias("last_date"),
        )
    )
    shop_sort_key = F.when(F.isnotnull("shop_id"), F.struct(-F.col("rows"), "shop_id"))
    return customer_shop_stats.groupBy("customer_contact").agg(
        F.sum("orders").alias("total_orders"),
        F.max("last_date").alias("last_order_date"),
        customer_segment(F.sum("orders")).alias("customer_segment"),
        F.min(shop_sort_key)["shop_id"].alias("favourite_shop_id"),
    )


def _count_customer_activity(star: StarSchema) -> DataFrame:
    one = F.lit(1)
    activity = union_all(
        [
            star.app_events.select("customer_contact", one.alias("app_events")),
            star.chat_events.select("customer_contact", one.alias("wa_events")),
            star.messages.select(
                F.col("mobile_number").alias("customer_contact"),
                one.alias("messages"),
                F.col("is_read").alias("messages_read"),
            ),
        ]
    )
    counts = (
        F.sum(name).alias(name) for name in activity.drop("customer_contact").columns
    )
    return (
        drop_null_rows(activity, "customer_contact")
        .groupBy("customer_contact")
        .agg(*counts)
    )
