"""Build the two funnel fact tables from the app and chat event logs.

Cleaning is stateless and row-level, so the same functions work for batch and streaming loads.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.editions import (
    APP_PLATFORM,
    APP_STAGES,
    CHAT_FUNNEL_SOURCE,
    CHAT_STAGES,
    STANDARD_EDITION,
    Edition,
)
from tiffinlake.functions.identifiers import parse_phone
from tiffinlake.functions.text import cell, map_lookup, strip
from tiffinlake.functions.times import calendar_parts, parse_log_time, parse_utc_time
from tiffinlake.operators.joins import lookup
from tiffinlake.operators.numbering import number_rows
from tiffinlake.operators.rows import drop_null_rows

REJECT_REASONS = ("bad_time", "bad_action", "garbage_pdp")

_CALENDAR_COLUMNS = (
    "event_date",
    "event_hour",
    "event_month",
    "event_month_name",
    "event_dow",
)


def clean_app_events(raw: DataFrame) -> DataFrame:
    """Return app events with a valid timestamp and action, even if they lack a customer or shop."""
    events = _parse_events(
        raw.where(~_is_placeholder_view()), parse_log_time("event_time"), APP_STAGES
    )
    return events.select(
        "row_seq",
        "action",
        F.col("event_time").alias("timestamp_raw"),
        cell("customer_number").alias("customer_number"),
        "shop_id",
        "timestamp",
        "customer_contact",
        *_CALENDAR_COLUMNS,
        "action_order",
        F.lit(APP_PLATFORM).alias("funnel_source"),
        *(["extra_cells"] if "extra_cells" in raw.columns else []),
    )


def clean_chat_events(raw: DataFrame, edition: Edition = STANDARD_EDITION) -> DataFrame:
    """Return chat events with a valid timestamp (in UTC) and action, using the logged shop name."""
    return _parse_events(raw, parse_utc_time("event_time"), edition.chat_stages).select(
        "row_seq",
        "timestamp",
        "action",
        "action_order",
        F.lit(CHAT_FUNNEL_SOURCE).alias("funnel_source"),
        cell("campaign_id").alias("campaign_id"),
        cell("customer_code").alias("shop_code"),
        "shop_id",
        strip(cell("shop_name")).alias("restaurant_name"),
        "customer_contact",
        cell("customer_name").alias("customer_name"),
        cell("misc").alias("wa_message"),
        *_CALENDAR_COLUMNS,
        cell("event_status").alias("status"),
    )


def with_restaurant_names(chat_events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Look up restaurant names in the dimension, falling back to the name in the chat event."""
    names = restaurants.select("shop_id", F.col("restaurant_name").alias("listed_name"))
    return (
        lookup(chat_events, names, ["shop_id"])
        .withColumn("restaurant_name", F.coalesce("listed_name", "restaurant_name"))
        .drop("listed_name")
    )


def assign_row_ids(
    events: DataFrame, start: int = 0, after: int | None = None
) -> DataFrame:
    """Assign a consecutive `row_id` in file order, keeping only ids greater than `after` if set."""
    return number_rows(events, "row_seq", "row_id", start, after).select(
        "row_id", *events.columns
    )


def chat_orders(chat_events: DataFrame) -> DataFrame:
    """Return chat ORDER events that have a phone number, aliased to join with campaign messages."""
    orders = drop_null_rows(
        chat_events.where(F.col("action") == "ORDER"), "customer_contact"
    )
    return orders.select(
        F.col("row_seq").alias("event_seq"),
        F.col("customer_contact").alias("mobile_number"),
        F.col("timestamp").alias("ordered_at"),
        F.col("campaign_id").alias("tagged_campaign_id"),
    )


def rejected_app_events(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_app_events` drops, with a flag per reject reason."""
    return _filter_rejected_events(
        raw, parse_log_time("event_time"), APP_STAGES, _is_placeholder_view()
    )


def rejected_chat_events(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_chat_events` drops, with a flag per reject reason."""
    return _filter_rejected_events(
        raw, parse_utc_time("event_time"), CHAT_STAGES, F.lit(False)
    )


def _is_placeholder_view() -> Column:
    """Flag shop page views where the app logged the parameter name instead of the shop id."""
    return F.equal_null("event_action", F.lit("PDP")) & F.equal_null(
        "shop_id", F.lit("shop_id")
    )


def _parse_events(
    raw: DataFrame, timestamp: Column, stages: Mapping[str, int]
) -> DataFrame:
    parsed = raw.where(F.col("event_action").isin(*stages)).withColumn(
        "timestamp", timestamp
    )
    return drop_null_rows(parsed, "timestamp").withColumns(
        {
            "action": F.col("event_action"),
            "action_order": map_lookup("event_action", stages),
            "shop_id": cell("shop_id"),
            "customer_contact": parse_phone("customer_number"),
            **calendar_parts("timestamp", "event"),
        }
    )


def _filter_rejected_events(
    raw: DataFrame, timestamp: Column, stages: Mapping[str, int], is_placeholder: Column
) -> DataFrame:
    """Return the rows that fail validation, with a flag per reject reason.

    The `inline` generator blocks predicate pushdown, which would duplicate the parsing expression.
    """
    checks = (
        F.isnull(timestamp),
        F.isnull(map_lookup("event_action", stages)),
        is_placeholder,
    )
    flags = F.struct(
        *(check.alias(name) for check, name in zip(checks, REJECT_REASONS))
    )
    flagged = raw.withColumn("_reasons", flags).select(
        *raw.columns, F.inline(F.array("_reasons"))
    )
    return flagged.where(" OR ".join(REJECT_REASONS))
