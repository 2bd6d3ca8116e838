"""Definitions of the 13 warehouse tables: how each is written, reconciled and reported."""

import zlib
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinlake.editions import STANDARD_EDITION, Edition
from tiffinlake.operators.rows import UNION_ORDER
from tiffinlake.storage.sections import (
    UNDATED_PARTITION,
    PartitionedTable,
    week_partition_value,
)
from tiffinlake.storage.warehouse import Warehouse

APPEND, REPLACE = "append", "replace"

# Lineage columns, stored only to identify each row's source row.
METADATA_COLUMNS = UNION_ORDER


@dataclass(frozen=True)
class Table:
    """A table of the star schema.

    The sum of `control_column` is reported in the run summary, so that two copies of the table can
    be reconciled. The main load partitions rows by the week of `dated_by`.
    """

    name: str
    write_mode: str
    control_column: str | None = None
    dated_by: str | None = None

    def store(
        self, warehouse: Warehouse, df: DataFrame, part: str | None = None
    ) -> DataFrame:
        """Append one part to a fact table or overwrite any other table; return the written rows.

        A part that has already been appended and compacted is not appended again.
        """
        df = self.as_stored(warehouse, df)
        if self.write_mode == REPLACE:
            return warehouse.replace(self.name, df)
        if part and self.by_week(warehouse).was_merged(part):
            return df.limit(0)
        return warehouse.append(self.name, df, part)

    def by_week(self, warehouse: Warehouse) -> PartitionedTable:
        """Return a handle for reading and writing the table by weekly partition."""
        week = (
            week_partition_value(self.dated_by)
            if self.dated_by
            else F.lit(UNDATED_PARTITION)
        )
        return PartitionedTable(warehouse, self.name, week)

    def in_edition(self, df: DataFrame, edition: Edition) -> DataFrame:
        """Drop the columns that the edition omits."""
        return df.drop(*edition.omitted_columns.get(self.name, ()))

    def as_stored(
        self, warehouse: Warehouse, df: DataFrame, edition: Edition = STANDARD_EDITION
    ) -> DataFrame:
        """Expand `extra_cells` into string columns and drop the columns that the edition omits."""
        if "extra_cells" in df.columns:
            stored_columns = (
                warehouse.read(self.name).columns if warehouse.parts(self.name) else []
            )
            df = _expand_extra_columns(df, set(stored_columns) - set(df.columns))
        return self.in_edition(df, edition)


DIM_RESTAURANTS = Table("dim_restaurants", REPLACE)
DIM_CUSTOMERS = Table("dim_customers", REPLACE)

FACT_ORDERS = Table("fact_orders", APPEND, "is_cancelled", "order_date")
FACT_ORDER_ITEMS = Table("fact_order_items", APPEND)
FACT_ORDER_GEO = Table("fact_order_geo", APPEND, None, "order_date")
FACT_APP_EVENTS = Table("fact_funnel", APPEND, "action_order", "event_date")
FACT_CHAT_EVENTS = Table("fact_funnel_wa", APPEND, "action_order", "event_date")
FACT_CAMPAIGNS = Table("fact_campaigns", APPEND, "is_read", "sent_at")

AGG_PLATFORM_DAILY = Table("agg_platform_daily", REPLACE, "order_count", "order_date")
AGG_RESTAURANT_DAILY = Table(
    "agg_restaurant_daily", REPLACE, "order_count", "order_date"
)
AGG_FUNNEL_CONVERSION = Table(
    "agg_funnel_conversion", REPLACE, "orders_placed", "event_date"
)
AGG_CUSTOMERS = Table("agg_customer_behavior", REPLACE, "total_orders")
AGG_CAMPAIGNS = Table("agg_campaign_performance", REPLACE, "orders_after_24h")

DIMENSIONS = (DIM_RESTAURANTS, DIM_CUSTOMERS)
FACTS = (
    FACT_ORDERS,
    FACT_ORDER_ITEMS,
    FACT_ORDER_GEO,
    FACT_APP_EVENTS,
    FACT_CHAT_EVENTS,
    FACT_CAMPAIGNS,
)
AGGREGATES = (
    AGG_PLATFORM_DAILY,
    AGG_RESTAURANT_DAILY,
    AGG_FUNNEL_CONVERSION,
    AGG_CUSTOMERS,
    AGG_CAMPAIGNS,
)
TABLES = DIMENSIONS + FACTS + AGGREGATES


def get_edition_tables(
    edition: Edition, tables: Collection[Table] = TABLES
) -> list[Table]:
    """Return the tables included in the edition."""
    return [table for table in tables if table.name not in edition.omitted_tables]


def get_extra_column(df: DataFrame, header: str) -> Column:
    """Return the stored column for an extra header, or nulls if no export has included it."""
    for name in (header, _add_checksum_suffix(header)):
        if name in df.columns:
            return F.col(f"`{name.replace('`', '``')}`")
    return F.lit(None).cast("string")


def _add_checksum_suffix(header: str) -> str:
    return f"{header}_{zlib.crc32(header.encode()):08x}"


def _expand_extra_columns(df: DataFrame, stored_columns: Collection[str]) -> DataFrame:
    """Expand `extra_cells` into columns, adding a checksum on case-insensitive name collisions."""
    with_extras = df.where(F.size("extra_cells") > 0)
    headers = (
        with_extras.select(F.explode(F.map_keys("extra_cells"))).distinct().collect()
    )
    reserved_names = ("", "part", "_part", "_metadata", "load_part", *METADATA_COLUMNS)
    used_names = {
        name.lower() for name in (*reserved_names, *df.columns, *stored_columns)
    }
    columns = []
    for (header,) in sorted(headers):
        is_available = header in stored_columns or header.lower() not in used_names
        name = header if is_available else _add_checksum_suffix(header)
        used_names.add(name.lower())
        columns.append(F.try_element_at("extra_cells", F.lit(header)).alias(name))
    return df.select(*df.drop("extra_cells").columns, *columns)
