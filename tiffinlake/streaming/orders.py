"""Daily platform sales from the two order streams, deduplicated by order ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.operators.rows import UNION_ORDER
from tiffinlake.sources.exports import Exports
from tiffinlake.sources.feeds import APP_ORDERS, CHAT_ORDERS
from tiffinlake.star.aggregates import PLATFORM_DAY, platform_daily
from tiffinlake.star.orders import order_rows, parse_order_rows
from tiffinlake.storage.sections import (
    PartitionedTable,
    day_partition_value,
    collect_partition_values,
    week_partition_value,
    week_of,
)
from tiffinlake.storage.warehouse import Warehouse
from tiffinlake.streaming.runner import cached, start

LIVE_ORDERS = "live_orders"
LIVE_PLATFORM_DAILY = "live_platform_daily"

_MEASURE_COLUMNS = (
    "order_value",
    "net_revenue",
    "discount",
    "has_coupon",
    "is_cancelled",
)


def track_platform_daily(
    streams: Exports, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily aggregates per platform, regardless of the order in which rows arrive.

    The streaming state holds each order's first row in file order so far, so no micro-batch scans
    the order history. A late-arriving row that sorts earlier can replace it and change the order
    date, so the state also tracks every date seen for the order. Those days are recomputed
    rather than adjusted with deltas, which would accumulate rounding errors.
    """
    orders_table = PartitionedTable(
        warehouse, LIVE_ORDERS, day_partition_value("order_date")
    )
    daily_table = PartitionedTable(
        warehouse, LIVE_PLATFORM_DAILY, week_partition_value("order_date")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as changed_df:
            affected_days = collect_partition_values(changed_df, F.col("days"))
            orders_table.upsert(
                changed_df.select("order_id", "deciding.*"), ["order_id"], affected_days
            )
        recomputed_df = platform_daily(orders_table.read(affected_days))
        affected_weeks = set(map(week_of, affected_days))
        unchanged_df = daily_table.read(affected_weeks, recomputed_df.schema).where(
            ~orders_table.label.isin(affected_days)
        )
        daily_table.replace_sections(unchanged_df.union(recomputed_df), affected_weeks)

    orders_df = parse_order_rows(order_rows(streams[CHAT_ORDERS], streams[APP_ORDERS]))
    deduplicated_df = orders_df.groupBy("order_id").agg(
        F.min(F.struct(*UNION_ORDER, *PLATFORM_DAY, *_MEASURE_COLUMNS)).alias(
            "deciding"
        ),
        F.collect_set(orders_table.label).alias("days"),
    )
    return start(deduplicated_df, warehouse, daily_table.name, process_batch, every)
