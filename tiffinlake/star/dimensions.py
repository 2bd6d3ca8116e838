"""Build the restaurant and customer dimensions.

Dimensions built only from the order feeds keep the `UNION_ORDER` columns of each selected source
row, so that the dimensions of two batches can be merged without rereading their raw rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.editions import APP_PLATFORM, STANDARD_EDITION, Edition
from tiffinlake.functions.identifiers import parse_phone
from tiffinlake.functions.labels import infer_platform
from tiffinlake.functions.numbers import parse_number
from tiffinlake.functions.text import cell, is_null_token, strip
from tiffinlake.operators.rows import (
    UNION_ORDER,
    first_per_key,
    last_per_key,
    drop_null_rows,
    union_in_order,
)


def restaurants(chat: DataFrame, app: DataFrame) -> DataFrame:
    """Return the first record with a restaurant name for each shop, preferring chat over app.

    Only chat rows have a city and postcode. Nulls are not backfilled from later rows.
    """
    records = union_in_order(_chat_shops(chat), _distinct_shop_records(app))
    deduped = first_per_key(
        records.dropna(subset="restaurant_name"), ["shop_id"], UNION_ORDER
    )
    name = strip("restaurant_name")
    return deduped.select(
        "shop_id",
        name.alias("restaurant_name"),
        "city",
        parse_number("seller_pincode").alias("seller_pincode"),
        name.alias("seller_name"),
        *UNION_ORDER,
    )


def restaurants_from_master_list(
    master_list: DataFrame, chat: DataFrame, app: DataFrame
) -> DataFrame:
    """Return one row per shop in the master list or app feed, enriched from its first chat row."""
    master = _distinct_shop_records(master_list).withColumn(
        "restaurant_name", strip("restaurant_name")
    )
    records = union_in_order(master, _distinct_shop_records(app))
    names = first_per_key(records, ["shop_id"], UNION_ORDER).select(
        "shop_id", "restaurant_name"
    )
    details = first_per_key(_chat_shops(chat), ["shop_id"], ["row_seq"]).select(
        "shop_id",
        F.col("restaurant_name").alias("seller_name"),
        "city",
        parse_number("seller_pincode").alias("pincode"),
    )
    return names.join(details, "shop_id", "left")


def customers(
    chat: DataFrame, app: DataFrame, edition: Edition = STANDARD_EDITION
) -> DataFrame:
    """Return the name and platform from each phone number's last row, preferring app over chat."""
    columns = ["row_seq", "customer_contact", "customer_name"]
    chat_platform = infer_platform("pos_order_id", edition.platform_prefixes)
    records = union_in_order(
        chat.select(*columns, chat_platform.alias("platform")),
        app.select(*columns, F.lit(APP_PLATFORM).alias("platform")),
    ).withColumn("customer_contact", parse_phone("customer_contact"))
    with_phone = drop_null_rows(records, "customer_contact")
    return last_per_key(with_phone, ["customer_contact"], UNION_ORDER).select(
        "customer_contact",
        cell("customer_name").alias("customer_name"),
        "platform",
        *UNION_ORDER,
    )


def combine_restaurants(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two dimensions; equivalent to running `restaurants` on their combined source rows."""
    return first_per_key(left.unionByName(right), ["shop_id"], UNION_ORDER)


def combine_customers(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two dimensions; equivalent to running `customers` on their combined source rows."""
    return last_per_key(left.unionByName(right), ["customer_contact"], UNION_ORDER)


def _chat_shops(chat: DataFrame) -> DataFrame:
    renames = {
        "provider_id": "shop_id",
        "seller_name": "restaurant_name",
        "seller_city": "city",
    }
    return _distinct_shop_records(
        chat.withColumnsRenamed(renames), "city", "seller_pincode"
    )


def _distinct_shop_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each distinct combination of shop attributes with its lowest `row_seq`.

    A shop's attributes rarely differ between rows, so deduplicate before cleaning or sorting.
    """
    shop_columns = ["shop_id", "restaurant_name", *extra_columns]
    return (
        df.where(~is_null_token("shop_id"))
        .groupBy(*shop_columns)
        .agg(F.min("row_seq").alias("row_seq"))
        .withColumns(
            {name: cell(name) for name in shop_columns} | {"shop_id": strip("shop_id")}
        )
    )
