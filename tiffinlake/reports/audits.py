"""Data quality checks on the cleaned tables: completeness, distributions and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.editions import APP_PLATFORM
from tiffinlake.functions.numbers import total
from tiffinlake.functions.text import strip
from tiffinlake.operators.joins import lookup, with_group_aggregates
from tiffinlake.operators.rows import union_all
from tiffinlake.star import tables
from tiffinlake.star.aggregates import customer_behavior
from tiffinlake.star.views import open_star_schema


def order_geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with a non-null value in each location column, per platform."""
    geo_columns = (
        "restaurant_pincode",
        "customer_pincode",
        "delivery_address",
        "delivery_distance",
    )
    locations = open_star_schema(spark, data_dir).order_locations
    return locations.groupBy("platform").agg(
        F.count("*").alias("order_rows"),
        *(F.count(column).alias(f"with_{column}") for column in geo_columns),
        F.count_distinct("customer_pincode").alias("distinct_customer_pincodes"),
    )


def warehouse_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for platforms, statuses, actions, restaurants, campaigns and segments."""
    star = open_star_schema(spark, data_dir)
    profiled_tables = (
        (tables.FACT_ORDERS, star.orders, ["platform", "order_status"]),
        (tables.FACT_APP_EVENTS, star.app_events, ["action"]),
        (
            tables.FACT_CHAT_EVENTS,
            star.named_chat_events,
            ["action", "restaurant_name"],
        ),
        (tables.FACT_CAMPAIGNS, star.messages, ["campaign_name", "delivery_status"]),
        (tables.AGG_CUSTOMERS, customer_behavior(star.orders), ["customer_segment"]),
    )
    unpivoted_df = union_all(
        df.withColumn("table_name", F.lit(table.name)).unpivot(
            "table_name", columns, "column_name", "column_value"
        )
        for table, df, columns in profiled_tables
    )
    counts = (
        unpivoted_df.dropna()
        .groupBy(*unpivoted_df.columns)
        .agg(F.count("*").alias("row_count"))
    )
    group_keys = ["table_name", "column_name"]
    return with_group_aggregates(
        counts, group_keys, F.count("*").alias("distinct_values")
    )


def shop_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact shop IDs missing from the dimension and flag those that match after trimming."""
    star = open_star_schema(spark, data_dir)
    facts = (
        (tables.FACT_ORDERS, star.orders, "order_date"),
        (tables.FACT_APP_EVENTS, star.app_events, "event_date"),
        (tables.FACT_CHAT_EVENTS, star.chat_events, "event_date"),
    )
    shop_references = union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            "shop_id",
            F.col(date_column).alias("day"),
        )
        for table, df, date_column in facts
    )
    shop_stats = (
        shop_references.dropna(subset="shop_id")
        .groupBy("table_name", "shop_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    # Dimension IDs are already trimmed, so one join on the trimmed ID finds missing and padded IDs.
    dimension_ids = star.restaurants.select(
        F.col("shop_id").alias("stripped"), F.lit(True).alias("known")
    )
    return (
        lookup(
            shop_stats.withColumn("stripped", strip("shop_id")),
            dimension_ids,
            ["stripped"],
        )
        .where(F.isnull("known") | (F.col("stripped") != F.col("shop_id")))
        .select(*shop_stats.columns, F.isnotnull("known").alias("matches_when_trimmed"))
    )


def funnel_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile app funnel ORDER events with booked app orders, per shop and day.

    A nonzero `difference` indicates missing data in event tracking or in the order export.
    """
    star = open_star_schema(spark, data_dir)
    trimmed_shop_id = strip("shop_id").alias("shop_id")
    order_events = (
        star.app_events.where(F.col("action") == "ORDER")
        .groupBy(
            trimmed_shop_id,
            F.col("event_date").alias("activity_date"),
            "timestamp",
            "customer_contact",
        )
        .agg(F.count("*").alias("copies"))
    )
    booked_orders = star.orders.where(F.col("platform") == APP_PLATFORM).select(
        trimmed_shop_id,
        F.col("order_date").alias("activity_date"),
        F.lit(True).alias("booked"),
    )
    group_keys = ["shop_id", "activity_date"]
    return (
        union_all([order_events, booked_orders])
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            total("copies").alias("order_events"),
            F.count("copies").alias("distinct_order_events"),
            F.count("booked").alias("booked_orders"),
        )
        .withColumn(
            "difference", F.col("distinct_order_events") - F.col("booked_orders")
        )
    )
