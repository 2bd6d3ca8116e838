"""Business labels: platform, order status, delivery status and loyalty segment."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, as_column, isolate_codegen
from tiffinlake.functions.text import ascii_lower, map_lookup, strip

UNKNOWN_PLATFORM = "unknown"
UNKNOWN_STATUS = "Unknown"

# Minimum order count for each loyalty segment, followed by the default segment.
SEGMENT_THRESHOLDS = {"VIP": 10, "Loyal": 5, "Repeat": 2}
LOWEST_SEGMENT = "One-time"


def first_matching_label(conditions: Mapping[str, Column], otherwise: str) -> Column:
    """Return the first label whose condition is true, falling back to `otherwise`."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.coalesce(*labels, F.lit(otherwise))


def infer_platform(order_id: ColumnOrName, prefixes: Mapping[str, str]) -> Column:
    """Infer the platform from a case-sensitive prefix match on the untrimmed order ID."""
    conditions = {
        platform: F.startswith(order_id, F.lit(prefix))
        for prefix, platform in prefixes.items()
    }
    return isolate_codegen(first_matching_label(conditions, UNKNOWN_PLATFORM))


def order_status(text: ColumnOrName, status_mapping: Mapping[str, str]) -> Column:
    """Map a status to its canonical value, ignoring case.

    Unmapped values are returned trimmed, and nulls become `UNKNOWN_STATUS`.
    """
    text, trimmed = as_column(text), strip(text)
    exact_match = F.when(text.isin(*sorted(set(status_mapping.values()))), text)
    mapped_status = map_lookup(ascii_lower(trimmed), status_mapping)
    return isolate_codegen(
        F.coalesce(exact_match, mapped_status, trimmed, F.lit(UNKNOWN_STATUS))
    )


def delivery_status(
    sent_at: ColumnOrName, delivered_at: ColumnOrName, read_at: ColumnOrName
) -> Column:
    """Return the furthest delivery stage with a non-null timestamp, or "Failed" if none."""
    timestamps = {"Read": read_at, "Delivered": delivered_at, "Sent": sent_at}
    return first_matching_label(
        {label: F.isnotnull(ts) for label, ts in timestamps.items()}, "Failed"
    )


def customer_segment(order_count: ColumnOrName) -> Column:
    """Assign a loyalty segment based on lifetime order count."""
    num_orders = as_column(order_count)
    conditions = {
        segment: num_orders >= threshold
        for segment, threshold in SEGMENT_THRESHOLDS.items()
    }
    return first_matching_label(conditions, LOWEST_SEGMENT)
