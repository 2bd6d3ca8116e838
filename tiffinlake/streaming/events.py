"""Streaming jobs for the app and chat event fact tables and the daily app funnel metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.sources.exports import Exports
from tiffinlake.sources.feeds import APP_FUNNEL, CHAT_FUNNEL
from tiffinlake.star.aggregates import SHOP_DAY, funnel_conversion
from tiffinlake.star.events import (
    clean_app_events,
    clean_chat_events,
    with_restaurant_names,
)
from tiffinlake.star.tables import APPEND, DIM_RESTAURANTS, Table
from tiffinlake.storage.sections import PartitionedTable, week_partition_value
from tiffinlake.storage.warehouse import Warehouse
from tiffinlake.streaming.runner import cached, start

LIVE_APP_EVENTS = "live_fact_funnel"
LIVE_CHAT_EVENTS = "live_fact_funnel_wa"
LIVE_FUNNEL_CONVERSION = "live_funnel_conversion"

# Tables written as one part per batch, which `plans.compaction` can compact into weekly partitions.
LIVE_FACTS = tuple(
    Table(name, APPEND, dated_by="event_date")
    for name in (LIVE_APP_EVENTS, LIVE_CHAT_EVENTS)
)


def ingest_app_events(
    streams: Exports, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Clean new app events and append each exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(LIVE_APP_EVENTS, batch_df, f"batch-{batch_id}")

    return start(
        clean_app_events(streams[APP_FUNNEL]),
        warehouse,
        LIVE_APP_EVENTS,
        append_batch,
        every,
    )


def ingest_chat_events(
    streams: Exports, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Clean new chat events, add the current restaurant names and append each exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            LIVE_CHAT_EVENTS,
            with_current_restaurant_names(batch_df, warehouse),
            f"batch-{batch_id}",
        )

    cleaned_df = clean_chat_events(streams[CHAT_FUNNEL])
    return start(cleaned_df, warehouse, LIVE_CHAT_EVENTS, append_batch, every)


def with_current_restaurant_names(
    chat_events_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Enrich events with names from the current version of the restaurant dimension."""
    restaurants_df = warehouse.read(
        DIM_RESTAURANTS.name, "shop_id string, restaurant_name string"
    )
    return with_restaurant_names(chat_events_df, restaurants_df)


def track_funnel_conversion(
    streams: Exports, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain app funnel counts and rates per shop and day, including arbitrarily late events.

    The state holds five counters per shop and day, and each batch rewrites only the affected weeks.
    """
    table = PartitionedTable(
        warehouse, LIVE_FUNNEL_CONVERSION, week_partition_value("event_date")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates_df:
            table.upsert(updates_df, SHOP_DAY)

    metrics_df = funnel_conversion(clean_app_events(streams[APP_FUNNEL]))
    return start(metrics_df, warehouse, table.name, upsert_batch, every)
