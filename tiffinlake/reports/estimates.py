"""Approximate aggregates using mergeable sketches, which shuffle bounded summaries, not raw values.

Distinct counts use theta sketches. They are exact up to their capacity, and beyond it depend only
on the set of values, regardless of input order or duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.functions.text import strip
from tiffinlake.operators.rows import drop_null_rows
from tiffinlake.star.views import union_funnel_events, open_star_schema

# A sketch retains 2**bits hashes, for standard errors of 1.1% and 0.8% respectively.
SHOP_SKETCH_BITS = 13
DAY_SKETCH_BITS = 14
ACTIVE_WINDOWS_IN_DAYS = (1, 7, 28)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# With this many counters, the error in a product's count is below 0.025% of all items.
TRACKED_PRODUCTS = 10_000
SHARE_MARGIN = 0.0005


def approx_shop_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's distinct visitors per channel and across `all` channels."""
    events = union_funnel_events(open_star_schema(spark, data_dir)).dropna(
        subset="shop_id"
    )
    channel_sketches = _sketch_customers(
        events, ["shop_id", "funnel_source"], SHOP_SKETCH_BITS
    )
    visitors = F.theta_sketch_estimate(F.theta_union_agg("sketch", SHOP_SKETCH_BITS))
    return (
        channel_sketches.withColumn(
            "funnel_source", F.explode(F.array("funnel_source", F.lit("all")))
        )
        .groupBy("shop_id", "funnel_source")
        .agg(F.sum("event_count").alias("event_count"), visitors.alias("visitors"))
    )


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 1-, 7- and 28-day distinct customers across both funnels per active day."""
    events = union_funnel_events(open_star_schema(spark, data_dir))
    daily_sketches = _sketch_customers(events, ["event_date"], DAY_SKETCH_BITS)
    age = F.col("age")
    window_sketches = {
        f"active_{days}d": F.theta_union_agg(
            F.when(age < days, F.col("sketch")), DAY_SKETCH_BITS
        )
        for days in ACTIVE_WINDOWS_IN_DAYS
    }
    day_offsets = F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOWS_IN_DAYS) - 1))
    return (
        daily_sketches.withColumn("age", F.explode(day_offsets))
        .groupBy(F.date_add("event_date", age).alias("event_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("event_count"))).alias("event_count"),
            *(
                F.theta_sketch_estimate(sketch).alias(name)
                for name, sketch in window_sketches.items()
            ),
        )
        .dropna(subset="event_count")
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of order value and delivery distance per platform."""
    orders = open_star_schema(spark, data_dir).orders
    values = orders.unpivot(
        "platform", ["order_value", "delivery_distance"], "measure", "value"
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        values.groupBy("platform", "measure")
        .agg(
            F.count("value").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .where(F.col("value_count") > 0)
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the products that make up at least `min_share` of a platform's ordered items.

    There are no false negatives. Products up to 0.1 percentage points below the threshold may
    also be included.
    """
    if min_share <= 2 * SHARE_MARGIN:
        raise ValueError(f"share must exceed {2 * SHARE_MARGIN}")
    k = F.lit(int(1 / (min_share - 2 * SHARE_MARGIN)) + 1)
    top_k = F.call_function(
        "approx_top_k", strip("product_name"), k, F.lit(TRACKED_PRODUCTS)
    )
    items = open_star_schema(spark, data_dir).order_items
    return (
        items.groupBy("platform")
        .agg(F.count("*").alias("platform_items"), top_k.alias("top"))
        .select(
            "platform",
            "platform_items",
            F.inline("top").alias("product_name", "item_count"),
        )
        .where(
            F.col("item_count") >= F.col("platform_items") * (min_share - SHARE_MARGIN)
        )
        .select("platform", "product_name", "platform_items", "item_count")
    )


def _sketch_customers(events: DataFrame, keys: list[str], bits: int) -> DataFrame:
    return (
        drop_null_rows(events, "customer_contact")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("event_count"),
            F.theta_sketch_agg("customer_contact", bits).alias("sketch"),
        )
    )
