"""Campaign conversion and attribution reports for the chat funnel.

Receipts are in local time and chat events are in UTC. Like the stored campaign aggregate, these
reports compare them without time zone conversion; `campaign_conversion_local_time` shows the impact.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.editions import CHAT_STAGES, LOCAL_UTC_OFFSET
from tiffinlake.functions.numbers import count_flags, percent_or_zero
from tiffinlake.functions.text import string_array_literal
from tiffinlake.functions.times import hours_between
from tiffinlake.operators.joins import lookup
from tiffinlake.operators.rows import first_per_key, drop_null_rows
from tiffinlake.star.campaigns import (
    DEFAULT_CLOCK_OFFSETS,
    CAMPAIGN_KEYS,
    CONVERSION_WINDOW,
    distinct_reads,
    read_receipts,
    with_converted_readers,
)
from tiffinlake.star.events import chat_orders
from tiffinlake.star.views import open_star_schema
from tiffinlake.storage.scratch import materialize


def campaign_conversion_same_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 24-hour conversions per campaign ID by order tag: any, same or untagged, and same."""
    star = open_star_schema(spark, data_dir)
    orders = chat_orders(star.chat_events).withColumnRenamed(
        "tagged_campaign_id", "campaign_id"
    )
    is_tagged = F.isnotnull("campaign_id")

    reads = CONVERSION_WINDOW.mark_followed(
        distinct_reads(star.messages), orders, "any"
    )
    reads = CONVERSION_WINDOW.mark_followed(reads, orders.where(~is_tagged), "untagged")
    reads = CONVERSION_WINDOW.also_by("campaign_id").mark_followed(
        reads, orders.where(is_tagged), "same"
    )
    readers = reads.groupBy("campaign_id", "mobile_number").agg(
        *(F.bool_or(flag).alias(flag) for flag in ("any", "untagged", "same"))
    )
    conversion_counts = readers.groupBy("campaign_id").agg(
        F.count("*").alias("readers"),
        F.count_if("any").alias("converted_any"),
        F.count_if(F.col("same") | F.col("untagged")).alias(
            "converted_same_or_untagged"
        ),
        F.count_if("same").alias("converted_same_id"),
    )
    campaigns = star.messages.select("campaign_id").dropna().distinct()
    return campaigns.join(conversion_counts, "campaign_id", "left").fillna(0)


def campaign_conversion_local_time(
    spark: SparkSession, data_dir: str, utc_offset: timedelta = LOCAL_UTC_OFFSET
) -> DataFrame:
    """Compare 24-hour conversions with and without converting read times to UTC."""
    star = open_star_schema(spark, data_dir)
    clock_offsets = {**DEFAULT_CLOCK_OFFSETS, "aligned_orders_after_24h": utc_offset}
    read_counts = star.messages.groupBy(*CAMPAIGN_KEYS).agg(
        count_flags("is_read").alias("read_count")
    )
    metrics = with_converted_readers(
        read_counts, star.messages, star.chat_events, clock_offsets
    )
    conversion_rate = percent_or_zero("aligned_orders_after_24h", "read_count", 1)
    return metrics.withColumn("aligned_conversion_rate_pct", conversion_rate)


def campaign_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each read receipt to chat orders in the next 24 hours and compute the elapsed hours."""
    star = open_star_schema(spark, data_dir)
    return CONVERSION_WINDOW.pairs(
        read_receipts(star.messages), chat_orders(star.chat_events)
    ).select(
        F.col("row_seq").alias("report_seq"),
        "event_seq",
        *CAMPAIGN_KEYS,
        "mobile_number",
        "read_at",
        "ordered_at",
        hours_between("read_at", "ordered_at").alias("hours_gap"),
    )


def campaign_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each chat order to the last message read in the preceding 24 hours, if any.

    `competing_campaigns` counts all distinct campaigns read in that window.
    """
    star = open_star_schema(spark, data_dir)
    join_keys = ["mobile_number", "read_at"]
    orders = materialize(chat_orders(star.chat_events))
    receipts = read_receipts(star.messages).select(
        "row_seq", *CAMPAIGN_KEYS, *join_keys
    )
    converted_reads = materialize(CONVERSION_WINDOW.followed(receipts, orders))
    orders_with_last_read = CONVERSION_WINDOW.mark_preceded(
        converted_reads, orders, "campaign_id", "competing_campaigns"
    )
    return lookup(
        orders_with_last_read,
        first_per_key(converted_reads, join_keys, ["row_seq"]),
        join_keys,
    ).select(
        "event_seq",
        F.col("mobile_number").alias("customer_contact"),
        "ordered_at",
        *CAMPAIGN_KEYS,
        "read_at",
        "competing_campaigns",
    )


def campaign_to_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's recipients seen in chat, and those who browsed or ordered post-send."""
    star = open_star_schema(spark, data_dir)
    recipients = star.messages.groupBy(*CAMPAIGN_KEYS, "mobile_number").agg(
        F.min("sent_at").alias("first_sent_at")
    )
    visitors = (
        drop_null_rows(star.chat_events, "customer_contact")
        .groupBy(F.col("customer_contact").alias("mobile_number"))
        .agg(
            F.max("timestamp").alias("last_seen_at"),
            F.max(F.when(F.col("action") == "ORDER", F.col("timestamp"))).alias(
                "last_order_at"
            ),
        )
    )
    first_sent_at = F.col("first_sent_at")
    return (
        lookup(recipients, visitors, ["mobile_number"])
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            F.count("mobile_number").alias("recipients"),
            F.count("last_seen_at").alias("seen_in_funnel"),
            F.count_if(F.col("last_seen_at") >= first_sent_at).alias("browsed_after"),
            F.count_if(F.col("last_order_at") >= first_sent_at).alias("ordered_after"),
        )
    )


def campaign_funnel_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tagged chat events, customers and the recipients among them, per campaign and stage."""
    star = open_star_schema(spark, data_dir)
    stage_keys = ["campaign_id", "action", "action_order"]
    customer_event_counts = materialize(
        star.chat_events.dropna(subset="campaign_id")
        .groupBy(*stage_keys, F.col("customer_contact").alias("mobile_number"))
        .count()
    )
    stage_totals = customer_event_counts.groupBy(*stage_keys).agg(
        F.sum("count").alias("event_count"), F.count("mobile_number").alias("customers")
    )
    counts_per_action = F.array(
        *(F.count_if(F.col("action") == action) for action in CHAT_STAGES)
    )
    recipient_counts = (
        star.messages.dropna(subset="campaign_id")
        .select(*CAMPAIGN_KEYS, "mobile_number")
        .distinct()
        .join(customer_event_counts, ["mobile_number", "campaign_id"], "left")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            F.map_from_arrays(
                string_array_literal(CHAT_STAGES), counts_per_action
            ).alias("reached")
        )
    )
    return recipient_counts.join(stage_totals, "campaign_id").select(
        "campaign_name",
        *stage_totals.columns,
        F.expr("reached[action]").alias("recipient_customers"),
    )
