"""Campaign conversion tracking from the read receipt and chat order streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.operators.joins import semi_join
from tiffinlake.operators.rows import union_all
from tiffinlake.sources.exports import Exports
from tiffinlake.sources.feeds import CAMPAIGN_REPORTS, CHAT_FUNNEL
from tiffinlake.star.campaigns import CONVERSION_WINDOW, clean_messages, read_receipts
from tiffinlake.star.events import chat_orders, clean_chat_events
from tiffinlake.storage.sections import (
    PartitionedTable,
    bucket_partition_value,
    collect_partition_values,
    week_before,
    week_partition_value,
)
from tiffinlake.storage.warehouse import Warehouse
from tiffinlake.streaming.runner import cached, start

LIVE_READS_AND_ORDERS = "live_reads_and_orders"
LIVE_MATCHES = "live_campaign_matches"
LIVE_CONVERSIONS = "live_campaign_conversions"


def track_campaign_conversions(
    streams: Exports, warehouse: Warehouse, every: str | None = None, buckets: int = 64
) -> StreamingQuery:
    """Maintain one row per campaign ID and phone number that ordered within 24 hours of a read.

    Either side can arrive weeks after the other, so both are persisted to a table. A stream-stream
    join would need unbounded state and produce every read/order pair for high-volume phone numbers.
    Each batch rematches only its own phone numbers in the affected weeks. Results are bucketed by
    campaign and only affected buckets are rewritten. `buckets` must not change between runs.
    """
    events = PartitionedTable(
        warehouse, LIVE_READS_AND_ORDERS, week_partition_value("at")
    )
    matches = PartitionedTable(
        warehouse, LIVE_MATCHES, bucket_partition_value("campaign_id", buckets)
    )
    conversions = PartitionedTable(warehouse, LIVE_CONVERSIONS, matches.label)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.distinct()) as deduped_df:
            window_weeks = F.array(
                week_partition_value("at"),
                week_partition_value(F.col("at") + CONVERSION_WINDOW.span),
            )
            weeks = collect_partition_values(deduped_df, window_weeks)
            events.upsert(deduped_df, deduped_df.columns, weeks)
            candidates_df = events.read({*weeks, *map(week_before, weeks)})
            with (
                cached(
                    semi_join(candidates_df, deduped_df, ["mobile_number"])
                ) as affected_df,
                cached(_match_orders_to_reads(affected_df, weeks)) as matches_df,
            ):
                bucket_ids = collect_partition_values(
                    matches_df, F.array(matches.label)
                )
                matches.upsert(
                    matches_df, ["campaign_id", "mobile_number", "week"], bucket_ids
                )
        conversions.replace_sections(
            _aggregate_conversions(matches.read(bucket_ids)), bucket_ids
        )

    reads_df = read_receipts(clean_messages(streams[CAMPAIGN_REPORTS]))
    orders_df = chat_orders(clean_chat_events(streams[CHAT_FUNNEL]))
    events_df = union_all(
        [
            reads_df.select(
                "mobile_number", F.col("read_at").alias("at"), "campaign_id"
            ),
            orders_df.select("mobile_number", F.col("ordered_at").alias("at")),
        ]
    )
    return start(events_df, warehouse, LIVE_CONVERSIONS, process_batch, every)


def _match_orders_to_reads(events_df: DataFrame, weeks: list[str]) -> DataFrame:
    """Match orders (events with a null `campaign_id`) in the given weeks to read receipts."""
    is_order = F.isnull("campaign_id")
    reads_df = events_df.where(~is_order).withColumnRenamed("at", "read_at")
    in_weeks = week_partition_value("at").isin(weeks)
    orders_df = events_df.where(is_order & in_weeks).withColumnRenamed(
        "at", "ordered_at"
    )
    counts_df = CONVERSION_WINDOW.tally_followers(
        CONVERSION_WINDOW.followed(reads_df, orders_df), orders_df, "campaign_id"
    )
    return counts_df.withColumn("week", week_partition_value("first_event"))


def _aggregate_conversions(matches_df: DataFrame) -> DataFrame:
    return matches_df.groupBy("campaign_id", "mobile_number").agg(
        F.min("first_event").alias("first_order_at"),
        F.sum("event_times").alias("order_times"),
    )
