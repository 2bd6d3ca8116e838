"""Build the order, item and location fact tables from the chat and app order feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.editions import CANCELLED, STANDARD_EDITION, Edition
from tiffinlake.functions import isolate_codegen
from tiffinlake.functions.identifiers import (
    extract_onboarded_shop_id,
    parse_phone,
    extract_postcode,
)
from tiffinlake.functions.labels import order_status, infer_platform
from tiffinlake.functions.numbers import zero_if_null, parse_number, to_integer_string
from tiffinlake.functions.text import WHITESPACE_PATTERN, cell, strip
from tiffinlake.functions.times import calendar_parts, parse_time
from tiffinlake.operators.joins import lacking_keys, lookup, inner_lookup
from tiffinlake.operators.rows import (
    UNION_ORDER,
    first_per_key,
    first_per_key_wide,
    drop_null_rows,
    split_to_rows,
    union_in_order,
)
from tiffinlake.storage.scratch import materialize

APP_CHANNEL = "app"

# Mappings from export column names to warehouse column names, where they differ.
_CHAT_COLUMN_RENAMES = {
    "pos_order_id": "order_id",
    "total_order_value": "order_value",
    "ondc_status": "order_status",
    "buyer_np_name": "channel",
    "logistic_provider_name": "logistics_provider",
    "logistic_provider_price": "logistics_price",
}
_APP_COLUMN_RENAMES = {
    "amount_paid_by_customer": "order_value",
    "total_packing_charge": "packing_charge",
    "total_delivery_charge": "delivery_charge",
    "total_convinience_charge": "convenience_charge",
    "total_menu_discount": "menu_discount",
    "total_cart_discount": "cart_discount",
    "total_tax": "tax",
}

_TEXT_COLUMNS = (
    "order_id",
    "order_status",
    "customer_name",
    "delivery_type",
    "shop_id",
    "provider_id",
    "channel",
    "logistics_provider",
    "cancelled_by",
    "cancellation_remark",
    "delivery_pincode",
)
_APP_CHARGE_COLUMNS = (
    "packing_charge",
    "delivery_charge",
    "convenience_charge",
    "menu_discount",
    "cart_discount",
    "coupon_value",
    "tax",
)
_AMOUNT_COLUMNS = (
    "order_value",
    "discount",
    "delivery_distance",
    "logistics_price",
    "gf_price",
)

_FACT_COLUMNS = (
    "order_id",
    "created_at",
    "order_value",
    "order_status",
    "customer_name",
    "customer_contact",
    "delivery_type",
    "discount",
    "delivery_distance",
    "shop_id",
    "channel",
    "logistics_provider",
    "logistics_price",
    "gf_price",
    "cancelled_by",
    "cancellation_remark",
    *_APP_CHARGE_COLUMNS,
    "platform",
    "restaurant_name",
    "order_date",
    "order_year",
    "order_month",
    "order_month_name",
    "order_week",
    "order_hour",
    "order_dow",
    "net_revenue",
    "is_cancelled",
    "has_coupon",
)

# Item names treated as missing: blank, "nan" or "none" (case-insensitive).
_MISSING_PRODUCT_PATTERN = (
    rf"(?i)^{WHITESPACE_PATTERN}*+(?:nan|none)?{WHITESPACE_PATTERN}*+\z"
)


def order_rows(chat: DataFrame, app: DataFrame) -> DataFrame:
    """Union both feeds under common column names, chat before app, leaving values as strings."""
    return union_in_order(
        chat.withColumnsRenamed(_CHAT_COLUMN_RENAMES),
        app.withColumnsRenamed(_APP_COLUMN_RENAMES)
        .drop("restaurant_name")
        .withColumn("channel", F.lit(APP_CHANNEL)),
    ).withColumns({name: cell(name) for name in _TEXT_COLUMNS})


def parse_order_rows(df: DataFrame, edition: Edition = STANDARD_EDITION) -> DataFrame:
    """Parse the output of `order_rows` and derive platform, calendar and revenue columns."""
    parsed = df.withColumns(
        {name: parse_number(name) for name in (*_AMOUNT_COLUMNS, *_APP_CHARGE_COLUMNS)}
        | {
            "created_at": parse_time("created"),
            "customer_contact": parse_phone("customer_contact"),
        }
    )
    discount = zero_if_null(F.coalesce("discount", "coupon_value"))
    shop = F.coalesce(
        "shop_id", extract_onboarded_shop_id("onboarded_date"), strip("provider_id")
    )
    return parsed.withColumns(
        {
            "order_status": order_status("order_status", edition.status_spellings),
            "shop_id": isolate_codegen(shop),
            "platform": infer_platform("order_id", edition.platform_prefixes),
            "discount": discount,
            "net_revenue": F.col("order_value") - discount,
            "has_coupon": (zero_if_null("coupon_value") > 0).cast(edition.flag_type),
            **calendar_parts("created_at", "order"),
        }
    ).withColumn(
        "is_cancelled", (F.col("order_status") == CANCELLED).cast(edition.flag_type)
    )


def clean_orders(
    chat: DataFrame, app: DataFrame, edition: Edition = STANDARD_EDITION
) -> DataFrame:
    """Deduplicate and parse orders, keeping the first row per id and preferring chat over app.

    Null ids are treated as one key. A single shuffle removes duplicates from line items, repeated
    exports and overlap between the feeds, and only the remaining rows are parsed.
    """
    deduped = first_per_key(order_rows(chat, app), ["order_id"], UNION_ORDER)
    return parse_order_rows(deduped, edition)


def whole_orders(
    chat: DataFrame, app: DataFrame, edition: Edition = STANDARD_EDITION
) -> DataFrame:
    """Return the same rows as `clean_orders`, for jobs that use most columns. Reads ids eagerly."""
    deduped = first_per_key_wide(order_rows(chat, app), ["order_id"], UNION_ORDER)
    return parse_order_rows(deduped, edition)


def materialize_orders(orders: DataFrame) -> DataFrame:
    """Materialize clean orders with only the columns that the order and location facts need."""
    fact_columns = [name for name in _FACT_COLUMNS if name in orders.columns]
    return materialize(orders.select(*fact_columns, "delivery_pincode", "feed_rank"))


def find_existing_order_ids(
    chat: DataFrame, app: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Return the order ids in the incoming batch that are already stored.

    A batch is small relative to the history, so its ids can usually be broadcast and the history
    scanned without a shuffle. The few duplicates are then cheap to exclude from every fact table.
    """
    stored_ids = stored_orders.select("order_id")
    if stored_ids.isEmpty():
        return stored_ids
    incoming = (
        chat.select(cell("pos_order_id"))
        .union(app.select(cell("order_id")))
        .toDF("order_id")
    )
    return materialize(
        inner_lookup(stored_ids, materialize(incoming.distinct()), ["order_id"])
    )


def filter_dated_orders(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Return the clean orders whose id, date and `required_columns` are all non-null."""
    return drop_null_rows(
        orders.dropna(subset="order_id"), "order_date", *required_columns
    )


def cancelled() -> Column:
    """Return `is_cancelled` as a boolean, regardless of the edition's flag type."""
    return F.col("is_cancelled").cast("boolean")


def order_fact(
    orders: DataFrame, restaurants: DataFrame, edition: Edition = STANDARD_EDITION
) -> DataFrame:
    """Join restaurant names to clean orders and select the fact table columns."""
    enriched = lookup(
        orders, restaurants.select("shop_id", "restaurant_name"), ["shop_id"]
    )
    raw_postcode = ["delivery_pincode"] if edition.keeps_raw_postcode else []
    return enriched.select(*_FACT_COLUMNS, *raw_postcode)


def order_locations(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the restaurant and delivery location of each clean order.

    `delivery_pincode` is a full address in the chat feed and a number (0 if missing) in the app's.
    """
    shops = restaurants.select(
        "shop_id",
        "restaurant_name",
        to_integer_string("seller_pincode").alias("restaurant_pincode"),
    )
    is_chat = F.col("feed_rank") == 0
    app_postcode = F.nullif(
        to_integer_string(parse_number("delivery_pincode")), F.lit("0")
    )
    postcode = F.when(is_chat, extract_postcode("delivery_pincode")).otherwise(
        app_postcode
    )
    address = F.when(is_chat, F.nullif(strip("delivery_pincode"), F.lit("nan")))
    return lookup(orders, shops, ["shop_id"]).select(
        "order_id",
        "platform",
        "restaurant_name",
        "restaurant_pincode",
        "customer_contact",
        postcode.alias("customer_pincode"),
        address.alias("delivery_address"),
        "delivery_distance",
        "order_date",
    )


def order_items(
    chat: DataFrame, app: DataFrame, edition: Edition = STANDARD_EDITION
) -> DataFrame:
    """Return one row per ordered item, including duplicates.

    Chat rows hold one item each. App item lists are exploded for orders not in the chat feed.
    """
    chat_items = chat.select(
        cell("pos_order_id").alias("order_id"), cell("item_name").alias("product_name")
    )
    app_lists = app.select(
        cell("order_id").alias("order_id"), cell("item_names").alias("product_name")
    )
    app_items = split_to_rows(
        lacking_keys(app_lists, chat_items, ["order_id"]), "product_name"
    )
    return (
        chat_items.unionByName(app_items)
        .where(~F.col("product_name").rlike(_MISSING_PRODUCT_PATTERN))
        .withColumn("platform", infer_platform("order_id", edition.platform_prefixes))
    )
