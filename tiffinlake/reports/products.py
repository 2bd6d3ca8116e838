"""Product rankings and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.functions.text import strip
from tiffinlake.operators.cooccurrence import frequent_pairs
from tiffinlake.operators.joins import lookup, inner_lookup
from tiffinlake.operators.rows import drop_null_rows, top_per_key
from tiffinlake.star.orders import cancelled
from tiffinlake.star.views import StarSchema, open_star_schema
from tiffinlake.storage.scratch import materialize


def top_products_per_restaurant(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each shop's top products by non-cancelled order count, breaking ties by name."""
    star = open_star_schema(spark, data_dir)
    orders = star.named_orders.where(~cancelled()).select(
        "order_id", "shop_id", "restaurant_name"
    )
    product_counts = (
        inner_lookup(
            _basket_contents(star), drop_null_rows(orders, "shop_id"), ["order_id"]
        )
        .groupBy("shop_id", "product_name", "restaurant_name")
        .count()
        .groupBy("shop_id", "product_name")
        .agg(
            F.sum("count").alias("order_count"),
            F.max("restaurant_name").alias("restaurant_name"),
        )
    )
    sort_order = [F.desc("order_count"), "product_name"]
    return top_per_key(
        product_counts, ["shop_id"], sort_order, top_n, "product_rank"
    ).select(
        "shop_id", "product_rank", "restaurant_name", "product_name", "order_count"
    )


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, to inform combo offers.

    `lift` is the ratio of observed co-occurrence to that expected under independence.
    """
    basket_items = materialize(
        _basket_contents(open_star_schema(spark, data_dir)).toDF("basket", "item")
    )
    item_counts = basket_items.groupBy("item").count()
    basket_count = basket_items.select(
        F.count_distinct("basket").cast("double")
    ).scalar()
    pairs = frequent_pairs(basket_items, min_orders)
    for side in ("a", "b"):
        pairs = lookup(
            pairs, item_counts.toDF(f"item_{side}", f"orders_{side}"), [f"item_{side}"]
        )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn(
        "lift", F.col("shared") * basket_count / lift_denominator
    ).withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b", "shared": "pair_orders"}
    )


def _basket_contents(star: StarSchema) -> DataFrame:
    """Return the distinct products of each order with a non-null id."""
    items = star.order_items.dropna(subset="order_id")
    return items.select(
        "order_id", strip("product_name").alias("product_name")
    ).distinct()
