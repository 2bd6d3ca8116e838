"""Recommend restaurants a customer has not ordered from, based on popularity in their area.

Food is ordered locally, so area popularity is a good predictor. It also takes a single pass,
without generating shop pairs or scoring every customer-shop combination.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.functions.numbers import zero_if_null
from tiffinlake.learning import DEFAULT_AS_OF
from tiffinlake.operators.joins import semi_join, lookup
from tiffinlake.operators.ranking import number_by_count
from tiffinlake.operators.rows import top_per_key, union_all
from tiffinlake.star.orders import filter_dated_orders
from tiffinlake.star.views import open_star_schema
from tiffinlake.storage.scratch import materialize

# The first three digits of a postcode identify its sorting district, roughly a city.
AREA_DIGITS = 3

_GLOBAL_AREA = "everywhere"


def restaurant_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, count: int = 5
) -> DataFrame:
    """Return the top `count` known, unvisited shops per customer, using orders before `as_of`.

    Candidates come from the popularity ranking of the customer's delivery area, falling back to
    the global ranking. For a customer who visited k shops, only the top k + `count` entries of
    each ranking are needed.
    """
    star = open_star_schema(spark, data_dir)
    orders, locations = (
        filter_dated_orders(fact, "customer_contact").where(F.col("order_date") < as_of)
        for fact in (star.orders, star.order_locations)
    )
    visits = orders.select("customer_contact", "shop_id").distinct()
    valid_visits = materialize(semi_join(visits, star.restaurants, ["shop_id"]))
    customers = materialize(
        valid_visits.groupBy("customer_contact")
        .agg(F.count("*").alias("shops_tried"))
        .join(_get_home_areas(locations), "customer_contact", "left")
    )

    max_rank = F.col("shops_tried") + count
    rank_slots = _expand_ranking_scopes(customers).withColumn(
        "place", F.explode(F.sequence(F.lit(1), max_rank))
    )
    # Spark's size estimate ignores the explode, so an inner join could broadcast the rank slots.
    candidates = lookup(
        rank_slots,
        _rank_shops_by_popularity(valid_visits, customers),
        ["chart", "place"],
    )
    # Global ranks sort after area ranks. Visited shops and empty slots get 0 and are filtered out.
    rank_offset = F.when(F.col("chart") == _GLOBAL_AREA, max_rank).otherwise(0)
    combined_rank = zero_if_null(
        F.when(F.isnotnull("shop_id"), F.col("place") + rank_offset)
    )
    unvisited = (
        union_all([candidates, valid_visits])
        .groupBy("customer_contact", "shop_id")
        .agg(F.min(combined_rank).alias("standing"))
        .where(F.col("standing") > 0)
    )
    recommendations = top_per_key(
        unvisited, ["customer_contact"], ["standing"], count, "suggestion_rank"
    )
    return recommendations.select("customer_contact", "suggestion_rank", "shop_id")


def _get_home_areas(locations: DataFrame) -> DataFrame:
    """Return each customer's most frequent delivery area."""
    return (
        locations.groupBy(
            "customer_contact",
            F.substring("customer_pincode", 1, AREA_DIGITS).alias("area"),
        )
        .agg(F.count("customer_pincode").alias("orders"))
        .groupBy("customer_contact")
        .agg(F.max(F.struct("orders", "area"))["area"].alias("area"))
    )


def _expand_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once for the global ranking and once for its area, if it has one."""
    scopes = F.explode(F.array("area", F.lit(_GLOBAL_AREA)))
    return df.withColumn("chart", scopes).dropna(subset="chart")


def _rank_shops_by_popularity(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank shops by customer count within each scope (`chart`), storing the rank in `place`."""
    scoped_visits = _expand_ranking_scopes(
        lookup(visits, customers, ["customer_contact"])
    )
    customer_counts = materialize(scoped_visits.groupBy("chart", "shop_id").count())
    return materialize(
        number_by_count(customer_counts, ["chart"], "count", "shop_id", "place").drop(
            "count"
        )
    )
