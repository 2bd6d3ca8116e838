"""Build the message fact and campaign aggregate from the messaging tool's delivery reports."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.editions import STANDARD_EDITION, Edition
from tiffinlake.functions.identifiers import (
    parse_phone,
    report_campaign_name,
    workbook_campaign_name,
)
from tiffinlake.functions.labels import delivery_status
from tiffinlake.functions.numbers import count_flags, percent, percent_or_zero
from tiffinlake.functions.text import cell
from tiffinlake.functions.times import concat_date_and_time, parse_time
from tiffinlake.operators.intervals import FollowUp
from tiffinlake.operators.joins import lookup
from tiffinlake.operators.rows import drop_null_rows
from tiffinlake.star.events import chat_orders

CAMPAIGN_KEYS = ("campaign_name", "campaign_id")

# A conversion is a chat order from the same phone number within 24 hours of reading a message.
CONVERSION_WINDOW = FollowUp(
    ("mobile_number",), "read_at", "ordered_at", timedelta(hours=24)
)
DEFAULT_CLOCK_OFFSETS = {"orders_after_24h": timedelta(0)}

# Scheduled dates before this year are caused by a bug in the messaging tool.
MIN_VALID_YEAR = 2020


def clean_messages(
    reports: DataFrame, edition: Edition = STANDARD_EDITION
) -> DataFrame:
    """Return one row per reported message, deriving the campaign name from the file name.

    A scheduled date before `MIN_VALID_YEAR` is replaced with the sent date, if there is one.
    """
    name_fn = (
        workbook_campaign_name
        if edition.campaign_feed.is_workbook
        else report_campaign_name
    )
    parsed = reports.withColumns(
        {
            "scheduled_day": F.to_date(parse_time("scheduled_date")),
            "sent_at": parse_time("sent_time"),
            "delivered_at": parse_time("delivered_time"),
            "read_at": parse_time("read_time"),
        }
    )
    corrected_day = F.when(
        F.year("scheduled_day") < MIN_VALID_YEAR, F.to_date("sent_at")
    )
    corrected = parsed.withColumn(
        "scheduled_day", F.coalesce(corrected_day, "scheduled_day")
    )
    schedule = concat_date_and_time("scheduled_day", "scheduled_time")
    return corrected.withColumn("schedule", schedule).select(
        "row_seq",
        name_fn("source_file").alias("campaign_name"),
        cell("campaign_id").alias("campaign_id"),
        parse_phone("mobile_number").alias("mobile_number"),
        F.col("scheduled_day")
        .cast(edition.scheduled_date_type)
        .alias("scheduled_date"),
        cell("scheduled_time").alias("scheduled_time"),
        parse_time("schedule").alias("scheduled_at"),
        "sent_at",
        "delivered_at",
        "read_at",
        F.isnotnull("sent_at").cast("int").alias("is_sent"),
        F.isnotnull("delivered_at").cast("int").alias("is_delivered"),
        F.isnotnull("read_at").cast("int").alias("is_read"),
        delivery_status("sent_at", "delivered_at", "read_at").alias("delivery_status"),
        cell("pitch_response").alias("pitch_response"),
        F.date_trunc("second", F.current_timestamp())
        .cast("timestamp_ntz")
        .alias("loaded_at"),
    )


def read_receipts(messages: DataFrame) -> DataFrame:
    """Return the messages eligible for conversion: read, with a phone number and a campaign id."""
    return drop_null_rows(
        messages.dropna(subset="campaign_id"), "read_at", "mobile_number"
    )


def distinct_reads(messages: DataFrame) -> DataFrame:
    """Return read receipts deduplicated by campaign id, phone number and read time."""
    return (
        read_receipts(messages)
        .select("campaign_id", "mobile_number", "read_at")
        .distinct()
    )


def with_converted_readers(
    campaigns: DataFrame,
    messages: DataFrame,
    chat_events: DataFrame,
    clock_offsets: Mapping[str, timedelta],
) -> DataFrame:
    """Add the distinct count of converted phone numbers per campaign id, across all its names.

    Adds one column per entry in `clock_offsets`, which maps the column name to how far receipt
    timestamps are assumed to be ahead of event timestamps.
    """
    read_times = F.array(
        *(F.col("read_at") - offset for offset in clock_offsets.values())
    )
    reads = distinct_reads(messages).select(
        "campaign_id",
        "mobile_number",
        F.posexplode(read_times).alias("clock", "read_at"),
    )
    conversion_counts = (
        CONVERSION_WINDOW.followed(reads, chat_orders(chat_events))
        .select("campaign_id", "mobile_number", "clock")
        .distinct()
        .groupBy("campaign_id")
        .agg(
            *(
                F.count_if(F.col("clock") == i).alias(name)
                for i, name in enumerate(clock_offsets)
            )
        )
    )
    return lookup(campaigns, conversion_counts, ["campaign_id"]).fillna(
        0, list(clock_offsets)
    )


def campaign_performance(messages: DataFrame, chat_events: DataFrame) -> DataFrame:
    """Compute delivery rates and 24-hour conversion per campaign name and id.

    Delivery rates divide by the number of messages with a valid phone number, so they can exceed
    100. Local read times are compared with UTC order times without time zone conversion.
    """
    count_columns = ("total_recipients", "sent_count", "delivered_count", "read_count")
    # `min_by` on a string needs a sort, so pre-aggregate by date to avoid sorting every message.
    by_date = messages.groupBy(*CAMPAIGN_KEYS, "scheduled_date").agg(
        F.min(F.when(F.isnotnull("scheduled_date"), F.col("row_seq"))).alias(
            "first_seq"
        ),
        F.count("mobile_number").alias("total_recipients"),
        count_flags("is_sent").alias("sent_count"),
        count_flags("is_delivered").alias("delivered_count"),
        count_flags("is_read").alias("read_count"),
    )
    delivery_counts = by_date.groupBy(*CAMPAIGN_KEYS).agg(
        F.min_by("scheduled_date", "first_seq").alias("scheduled_date"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    with_rates = delivery_counts.withColumns(
        {
            f"{status}_rate_pct": percent(f"{status}_count", "total_recipients", 1)
            for status in ("sent", "delivered", "read")
        }
    )
    metrics = with_converted_readers(
        with_rates, messages, chat_events, DEFAULT_CLOCK_OFFSETS
    )
    rate = percent_or_zero("orders_after_24h", "read_count", 1)
    return metrics.withColumn("conversion_rate_pct", rate)
