"""Incrementally merge one delivery into an existing table without rereading earlier raw data.

Each function takes only the delivery's raw rows. Its write is atomic, so a failed run is
safe to retry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.editions import STANDARD_EDITION
from tiffinlake.functions.labels import (
    delivery_status,
    first_matching_label,
    order_status,
    infer_platform,
)
from tiffinlake.operators.joins import semi_join, lacking_keys, full_outer_join_versions
from tiffinlake.operators.rows import drop_null_rows
from tiffinlake.sources.exports import Exports
from tiffinlake.sources.feeds import APP_ORDERS, CHAT_ORDERS
from tiffinlake.star.campaigns import CAMPAIGN_KEYS
from tiffinlake.star.orders import order_rows, find_existing_order_ids
from tiffinlake.star.tables import DIM_CUSTOMERS, DIM_RESTAURANTS, FACT_ORDERS
from tiffinlake.star.views import RawStarSchema
from tiffinlake.storage.scratch import materialize
from tiffinlake.storage.sections import UNDATED_PARTITION, PartitionedTable
from tiffinlake.storage.warehouse import Warehouse

ORDER_STATUS_TABLE = "order_status"
RECEIPTS_TABLE = "campaign_receipts"

_RECEIPT_TIMES = ("sent_at", "delivered_at", "read_at")


def append_new_orders(warehouse: Warehouse, delivery: Exports, run: int) -> None:
    """Append the orders whose ID is not yet in the table, tagged with the run number."""
    orders = RawStarSchema(delivery).whole_named_orders.withColumn(
        "load_run", F.lit(run)
    )
    existing = warehouse.read(FACT_ORDERS.name, orders.schema)
    existing_ids = find_existing_order_ids(
        delivery[CHAT_ORDERS], delivery[APP_ORDERS], existing
    )
    FACT_ORDERS.store(warehouse, lacking_keys(orders, existing_ids, ["order_id"]))


def merge_order_statuses(warehouse: Warehouse, delivery: Exports) -> None:
    """Upsert the first and latest status of each order, giving precedence to its chat rows.

    The table retains both source rows, so deliveries can be replayed or arrive out of order.
    """
    rows = order_rows(delivery[CHAT_ORDERS], delivery[APP_ORDERS]).dropna(
        subset="order_id"
    )
    status = F.col("order_status").alias("status")
    row_seq_desc = F.bitwise_not("row_seq").alias("age")
    candidates = rows.select(
        "order_id",
        F.struct("feed_rank", "row_seq", status).alias("earliest"),
        F.struct("feed_rank", row_seq_desc, status, "source_file").alias("latest"),
    )
    min_exprs = [F.min(name).alias(name) for name in ("earliest", "latest")]
    incoming = materialize(candidates.groupBy("order_id").agg(*min_exprs))
    existing = _read_matching_rows(
        warehouse, ORDER_STATUS_TABLE, incoming, ["order_id"]
    )
    combined = incoming.union(existing).groupBy("order_id").agg(*min_exprs)
    statuses = combined.withColumns(
        {
            "platform": infer_platform("order_id", STANDARD_EDITION.platform_prefixes),
            "first_status": order_status(
                "earliest.status", STANDARD_EDITION.status_spellings
            ),
            "current_status": order_status(
                "latest.status", STANDARD_EDITION.status_spellings
            ),
            "current_file": F.col("latest.source_file"),
        }
    )
    status_changed = (F.col("first_status") != F.col("current_status")).cast("int")
    merged = statuses.withColumn("status_changed", status_changed)
    _table_partitioned_by_delivery(warehouse, ORDER_STATUS_TABLE).replace_keys(
        merged, existing.select("order_id")
    )


def merge_customers(warehouse: Warehouse, delivery: Exports) -> None:
    """Upsert customers by phone number, overwriting the name and platform of existing ones.

    `merge_result` records this merge's outcome for each row: kept, inserted, unchanged or updated.
    """
    incoming = RawStarSchema(delivery).customers
    existing = warehouse.read(DIM_CUSTOMERS.name, incoming.schema)
    joined = full_outer_join_versions(existing, incoming, ["customer_contact"])
    outcomes = {
        "kept": F.isnull("new"),
        "inserted": F.isnull("old"),
        "unchanged": F.col("old") == F.col("new"),
    }
    merged = joined.withColumns(
        {
            "row": F.coalesce("new", "old"),
            "merge_result": first_matching_label(outcomes, "updated"),
        }
    )
    DIM_CUSTOMERS.store(
        warehouse, merged.select("customer_contact", "row.*", "merge_result")
    )


def merge_restaurants(warehouse: Warehouse, delivery: Exports) -> None:
    """Insert new shops and fill in null cities or postcodes, never overwriting existing values.

    `merge_result` records this merge's outcome for each row: inserted, filled or kept.
    """
    incoming = RawStarSchema(delivery).restaurants
    existing = warehouse.read(DIM_RESTAURANTS.name, incoming.schema)
    joined = full_outer_join_versions(existing, incoming, ["shop_id"])
    value_columns = incoming.drop("shop_id").columns
    merged_row = F.struct(
        *(
            F.coalesce(f"old.{name}", f"new.{name}").alias(name)
            for name in value_columns
        )
    )
    outcomes = {"inserted": F.isnull("old"), "filled": F.col("old") != merged_row}
    merged = joined.withColumns(
        {"row": merged_row, "merge_result": first_matching_label(outcomes, "kept")}
    )
    DIM_RESTAURANTS.store(warehouse, merged.select("shop_id", "row.*", "merge_result"))


def merge_campaign_receipts(warehouse: Warehouse, delivery: Exports, run: int) -> None:
    """Upsert one row per campaign and phone number, with the earliest receipt of each type.

    Source rows are counted per run, so the merge is idempotent and independent of run order.
    """
    # The phone number goes first: the join sorts fastest on its highest-cardinality key.
    merge_keys = ["mobile_number", *CAMPAIGN_KEYS]
    incoming = materialize(
        drop_null_rows(RawStarSchema(delivery).messages, "mobile_number")
        .groupBy(*merge_keys)
        .agg(
            *(F.min(name).alias(name) for name in _RECEIPT_TIMES),
            F.create_map(F.lit(run), F.count("*")).alias("runs"),
        )
    )
    existing = _read_matching_rows(warehouse, RECEIPTS_TABLE, incoming, merge_keys)
    counts_by_run = F.map_zip_with(
        "old.runs", "new.runs", lambda _, old, new: F.coalesce(new, old)
    )
    merged = full_outer_join_versions(existing, incoming, merge_keys).select(
        *CAMPAIGN_KEYS,
        "mobile_number",
        *(F.least(f"old.{name}", f"new.{name}").alias(name) for name in _RECEIPT_TIMES),
        F.coalesce(counts_by_run, "old.runs", "new.runs").alias("runs"),
    )
    report_rows = F.aggregate(
        F.map_values("runs"), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    receipts = merged.withColumns(
        {
            "delivery_status": delivery_status(*_RECEIPT_TIMES),
            "report_rows": report_rows,
        }
    )
    _table_partitioned_by_delivery(warehouse, RECEIPTS_TABLE).replace_keys(
        receipts, existing.select(*merge_keys)
    )


def _read_matching_rows(
    warehouse: Warehouse, table: str, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the existing rows that match the incoming keys; a merge only touches these rows."""
    return materialize(
        semi_join(warehouse.read(table, incoming.schema), incoming, keys)
    )


def _table_partitioned_by_delivery(
    warehouse: Warehouse, table: str
) -> PartitionedTable:
    """Return the table partitioned by each row's latest delivery.

    Updates tend to affect recent rows, so older partitions are rarely rewritten.
    """
    return PartitionedTable(warehouse, table, F.lit(UNDATED_PARTITION))
