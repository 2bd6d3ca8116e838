"""Daily order forecasts per restaurant over a multi-week horizon."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.functions.numbers import zero_if_null
from tiffinlake.learning import DEFAULT_AS_OF
from tiffinlake.operators.joins import semi_join
from tiffinlake.star.orders import filter_dated_orders
from tiffinlake.star.views import open_star_schema
from tiffinlake.storage.scratch import materialize

# Weekly exponential decay factor, equivalent to a half-life of about two months.
_WEEKLY_DECAY = 0.92
# Average over at least this many weeks so that one order cannot inflate a new shop's forecast.
_MIN_HISTORY_WEEKS = 4


def restaurant_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily orders per known shop for `days` days from `as_of`.

    The forecast distributes each shop's recency-weighted weekly volume using day-of-week
    seasonality pooled across all shops, since most have too few orders to estimate their own.
    """
    star = open_star_schema(spark, data_dir)
    order_counts_df = (
        filter_dated_orders(star.orders)
        .groupBy("shop_id", F.col("order_date").alias("forecast_date"))
        .agg(F.count("*").alias("actual_orders"))
    )
    daily_orders_df = materialize(
        semi_join(order_counts_df, star.restaurants, ["shop_id"])
    )
    weeks_ago = F.floor((F.datediff(F.lit(as_of), "forecast_date") - 1) / 7)
    history_df = daily_orders_df.where(F.col("forecast_date") < as_of).withColumn(
        "weighted", F.col("actual_orders") * F.pow(_WEEKLY_DECAY, weeks_ago)
    )

    history_weeks = F.greatest(F.max(weeks_ago) + 1, F.lit(_MIN_HISTORY_WEEKS))
    total_weight = (1 - F.pow(_WEEKLY_DECAY, history_weeks)) / (1 - _WEEKLY_DECAY)
    weekly_volume_df = history_df.groupBy("shop_id").agg(
        (F.sum("weighted") / total_weight).alias("weekly")
    )

    weekday_share = F.get(
        F.lit(_weekday_shares(history_df)), F.weekday("forecast_date")
    )
    forecast_dates = F.lit([as_of + timedelta(days=offset) for offset in range(days)])
    return (
        weekly_volume_df.withColumn("forecast_date", F.explode(forecast_dates))
        .join(daily_orders_df, ["shop_id", "forecast_date"], "left")
        .select(
            "shop_id",
            "forecast_date",
            zero_if_null("actual_orders").alias("actual_orders"),
            F.round(F.col("weekly") * weekday_share, 4).alias("forecast_orders"),
        )
    )


def _weekday_shares(history_df: DataFrame) -> list[float]:
    """Return each weekday's share of weighted orders, Monday first, with add-one smoothing."""
    orders_by_weekday = dict(
        history_df.groupBy(F.weekday("forecast_date")).sum("weighted").collect()
    )
    smoothed_counts = [orders_by_weekday.get(weekday, 0) + 1 for weekday in range(7)]
    return [count / sum(smoothed_counts) for count in smoothed_counts]
