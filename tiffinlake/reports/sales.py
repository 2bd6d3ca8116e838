"""Sales reports: platform and restaurant trends, cancellations, and delivery costs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinlake.functions.labels import first_matching_label
from tiffinlake.functions.numbers import count_flags, zero_if_null, total
from tiffinlake.functions.text import null_if_empty, strip
from tiffinlake.functions.times import month_start, week_start
from tiffinlake.operators.joins import lookup, inner_lookup, with_group_aggregates
from tiffinlake.operators.medians import exact_median
from tiffinlake.operators.ranking import rank_by_count
from tiffinlake.operators.rows import drop_null_rows
from tiffinlake.star.orders import cancelled, filter_dated_orders
from tiffinlake.star.views import open_star_schema
from tiffinlake.storage.scratch import materialize

# Deliveries of this many kilometres or more share the last distance band.
LAST_KM_BAND = 10


def platform_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales and exact distinct customer counts by week, by month and overall.

    Each period has one row per platform, plus an `all` row covering every platform.
    """
    orders = filter_dated_orders(open_star_schema(spark, data_dir).orders).withColumns(
        {"week": week_start("order_date"), "month": month_start("order_date")}
    )
    group_keys = ["week", "month", "platform"]
    grouping_sets = [
        ["week", "platform"],
        ["week"],
        ["month", "platform"],
        ["month"],
        ["platform"],
        [],
    ]
    rollup = orders.groupingSets(grouping_sets, *group_keys).agg(
        F.count("*").alias("order_count"),
        count_flags("is_cancelled").alias("cancelled_count"),
        total("order_value").alias("gmv"),
        total("net_revenue").alias("net_revenue"),
        F.count_distinct("customer_contact").alias("customers"),
    )
    grain = first_matching_label(
        {period: F.isnotnull(period) for period in ("week", "month")}, "total"
    )
    return rollup.select(
        grain.alias("grain"),
        F.coalesce("week", "month").alias("period_start"),
        F.coalesce("platform", F.lit("all")).alias("platform"),
        *rollup.drop(*group_keys).columns,
    )


def restaurant_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank known restaurants by fulfilled orders within their city and month; ties share a rank."""
    star = open_star_schema(spark, data_dir)
    monthly_totals = (
        filter_dated_orders(star.orders.where(~cancelled()))
        .groupBy("shop_id", month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("order_count"), total("order_value").alias("gmv"))
    )
    shop_window = Window.partitionBy("shop_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(shop_window) == F.add_months(
        "month_start", -1
    )
    previous_orders = zero_if_null(
        F.when(is_consecutive, F.lag("order_count").over(shop_window))
    )
    shops = star.restaurants.select("shop_id", "restaurant_name", "city")
    with_previous = monthly_totals.withColumn("previous_orders", previous_orders)
    monthly = materialize(inner_lookup(with_previous, shops, ["shop_id"]))

    market_keys = ["city", "month_start"]
    market_totals = monthly.groupBy(*market_keys).agg(
        F.sum("order_count").alias("city_orders")
    )
    ranked = rank_by_count(monthly, market_keys, "order_count", "city_rank")
    return lookup(ranked, market_totals, market_keys).select(
        "shop_id",
        "month_start",
        "restaurant_name",
        "city",
        "order_count",
        "gmv",
        F.col("city_rank").cast("int"),
        (F.col("order_count") / F.col("city_orders")).alias("city_share"),
        "previous_orders",
    )


def restaurant_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of rolling 7-day orders, sales and cancellations per shop."""
    daily_totals = (
        filter_dated_orders(open_star_schema(spark, data_dir).orders, "shop_id")
        .groupBy("shop_id", F.col("order_date").alias("active_date"))
        .agg(
            F.struct(
                F.count("*").alias("orders"),
                F.sum("order_value").alias("gmv"),
                count_flags("is_cancelled").alias("cancelled"),
            ).alias("day")
        )
    )
    next_active = F.lead("active_date").over(
        Window.partitionBy("shop_id").orderBy("active_date")
    )
    gap_filled = (
        daily_totals.withColumn(
            "until", F.coalesce(F.date_sub(next_active, 1), "active_date")
        )
        .withColumn(
            "idle", F.explode(F.sequence(F.lit(0), F.datediff("until", "active_date")))
        )
        .select(
            "shop_id",
            F.date_add("active_date", "idle").alias("order_date"),
            F.when(F.col("idle") == 0, F.col("day")).alias("day"),
        )
    )
    window_7d = Window.partitionBy("shop_id").orderBy("order_date").rowsBetween(-6, 0)
    rolling_totals = gap_filled.select(
        "shop_id",
        "order_date",
        zero_if_null("day.orders").alias("order_count"),
        *(
            zero_if_null(F.sum(f"day.{metric}").over(window_7d)).alias(f"{metric}_7d")
            for metric in ("orders", "gmv", "cancelled")
        ),
    )
    return rolling_totals.withColumn(
        "cancelled_share_7d", F.try_divide("cancelled_7d", "orders_7d")
    )


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations by initiator and reason, with lost sales and share of platform total."""
    cancelled_by, reason = (
        F.coalesce(null_if_empty(F.lower(strip(col_name))), F.lit("unknown"))
        for col_name in ("cancelled_by", "cancellation_remark")
    )
    orders = open_star_schema(spark, data_dir).orders
    by_reason = (
        orders.where(cancelled())
        .groupBy("platform", cancelled_by.alias("cancelled_by"), reason.alias("reason"))
        .agg(
            F.count("*").alias("cancelled_orders"),
            total("order_value").alias("lost_value"),
        )
    )
    with_totals = with_group_aggregates(
        by_reason, ["platform"], F.sum("cancelled_orders").alias("all")
    )
    share = F.col("cancelled_orders") / F.col("all")
    return with_totals.withColumn("platform_share", share).drop("all")


def order_charges_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value, logistics cost and fees by platform, carrier and distance band."""
    distance = F.col("delivery_distance")
    km_band = F.when(distance >= 0, F.least(distance, F.lit(LAST_KM_BAND)).cast("int"))
    amount_cols = ("order_value", "logistics_price", "delivery_charge", "gf_price")
    orders = open_star_schema(spark, data_dir).orders
    return (
        orders.where(F.isnotnull("order_id") & ~cancelled())
        .groupBy("platform", "logistics_provider", km_band.alias("km_band"))
        .agg(
            F.count("*").alias("order_count"),
            *(F.avg(col_name).alias(f"avg_{col_name}") for col_name in amount_cols),
        )
    )


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and distance statistics by restaurant and customer postcode."""
    lane_keys = ["restaurant_pincode", "customer_pincode"]
    locations = open_star_schema(spark, data_dir).order_locations.dropna(
        subset="order_id"
    )
    deliveries = materialize(
        drop_null_rows(
            locations.select(*lane_keys, "customer_contact", "delivery_distance"),
            *lane_keys,
        )
    )
    lane_stats = deliveries.groupBy(*lane_keys).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_contact").alias("customers"),
        F.avg("delivery_distance").alias("avg_distance"),
        F.max("delivery_distance").alias("max_distance"),
    )
    medians = exact_median(
        deliveries, lane_keys, "delivery_distance", "median_distance"
    )
    return lane_stats.join(medians, lane_keys, "left").select(
        *lane_keys,
        "order_count",
        "customers",
        "avg_distance",
        "median_distance",
        "max_distance",
    )
