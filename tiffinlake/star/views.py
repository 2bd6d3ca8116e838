"""A common interface to the star schema, backed by either raw exports or a loaded warehouse."""

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.editions import APP_PLATFORM, STANDARD_EDITION, Edition
from tiffinlake.sources.exports import Exports, open_exports
from tiffinlake.sources.feeds import (
    APP_FUNNEL,
    APP_ORDERS,
    CHAT_FUNNEL,
    CHAT_ORDERS,
    MASTER_LIST,
)
from tiffinlake.star import campaigns, dimensions, events, orders, tables
from tiffinlake.storage.scratch import materialize
from tiffinlake.storage.warehouse import Warehouse


class StarSchema(Protocol):
    """Dimension and fact tables. Events and messages retain the source `row_seq`.

    `orders` and `chat_events` skip the restaurant lookup, which most queries do not need.
    """

    restaurants: DataFrame
    customers: DataFrame
    orders: DataFrame
    named_orders: DataFrame
    order_items: DataFrame
    order_locations: DataFrame
    app_events: DataFrame
    chat_events: DataFrame
    named_chat_events: DataFrame
    messages: DataFrame


def open_star_schema(spark: SparkSession, location: str) -> StarSchema:
    """Open the star schema at a location containing either a loaded warehouse or export tables."""
    warehouse = Warehouse(spark, location)
    if warehouse.parts(tables.FACT_ORDERS.name):
        return WarehouseStarSchema(warehouse)
    return RawStarSchema(open_exports(spark, location))


def union_funnel_events(star: StarSchema) -> DataFrame:
    """Union app and chat events on their common columns."""
    common_columns = [
        "customer_contact",
        "shop_id",
        "action",
        "timestamp",
        "event_date",
    ]
    app_df = star.app_events.select(
        F.lit(APP_PLATFORM).alias("funnel_source"), *common_columns
    )
    return app_df.unionByName(star.chat_events.select("funnel_source", *common_columns))


class RawStarSchema:
    """Star schema derived lazily from raw feeds; only the required columns are read."""

    def __init__(
        self,
        exports: Exports,
        edition: Edition = STANDARD_EDITION,
        stored_restaurants_df: DataFrame | None = None,
    ) -> None:
        self._exports = exports
        self._edition = edition
        if stored_restaurants_df is not None:
            self._stored_restaurants = stored_restaurants_df

    @cached_property
    def restaurants(self) -> DataFrame:
        return self.traced_restaurants.drop(*tables.METADATA_COLUMNS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.traced_customers.drop(*tables.METADATA_COLUMNS)

    @cached_property
    def traced_restaurants(self) -> DataFrame:
        if MASTER_LIST in self._edition.feeds:
            master_list_df = self._exports[MASTER_LIST]
            return dimensions.restaurants_from_master_list(
                master_list_df, *self._order_feeds
            )
        return dimensions.restaurants(*self._order_feeds)

    @cached_property
    def traced_customers(self) -> DataFrame:
        return dimensions.customers(*self._order_feeds, self._edition)

    @cached_property
    def orders(self) -> DataFrame:
        return orders.clean_orders(*self._order_feeds, self._edition)

    @cached_property
    def whole_orders(self) -> DataFrame:
        return orders.whole_orders(*self._order_feeds, self._edition)

    @cached_property
    def whole_named_orders(self) -> DataFrame:
        return orders.order_fact(
            self.whole_orders, self._stored_restaurants, self._edition
        )

    @cached_property
    def named_orders(self) -> DataFrame:
        return orders.order_fact(self.orders, self._stored_restaurants, self._edition)

    @cached_property
    def order_items(self) -> DataFrame:
        return orders.order_items(*self._order_feeds, self._edition)

    @cached_property
    def order_locations(self) -> DataFrame:
        return orders.order_locations(self.orders, self._stored_restaurants)

    @cached_property
    def app_events(self) -> DataFrame:
        return events.clean_app_events(self._exports[APP_FUNNEL])

    @cached_property
    def chat_events(self) -> DataFrame:
        return events.clean_chat_events(self._exports[CHAT_FUNNEL], self._edition)

    @cached_property
    def named_chat_events(self) -> DataFrame:
        return events.with_restaurant_names(self.chat_events, self._stored_restaurants)

    @cached_property
    def messages(self) -> DataFrame:
        return campaigns.clean_messages(
            self._exports[self._edition.campaign_feed], self._edition
        )

    def numbered_chat_events(
        self, start: int = 0, above: int | None = None
    ) -> DataFrame:
        """Return chat events with restaurant names and a `row_id`.

        IDs are assigned before the lookup so that counting the rows does not trigger the join.
        """
        numbered_df = events.assign_row_ids(self.chat_events, start, above)
        return events.with_restaurant_names(numbered_df, self._stored_restaurants)

    def numbered_app_events(
        self, start: int = 0, above: int | None = None
    ) -> DataFrame:
        """Return app events with a `row_id`."""
        return events.assign_row_ids(self.app_events, start, above)

    @property
    def _order_feeds(self) -> tuple[DataFrame, DataFrame]:
        return self._exports[CHAT_ORDERS], self._exports[APP_ORDERS]

    @cached_property
    def _stored_restaurants(self) -> DataFrame:
        """Materialize the dimension so the planner knows its size when choosing a join strategy."""
        return materialize(self.restaurants)


class WarehouseStarSchema:
    """Star schema read from a warehouse. Tables that were never populated read as empty."""

    _TABLES = {
        "restaurants": tables.DIM_RESTAURANTS,
        "customers": tables.DIM_CUSTOMERS,
        "named_orders": tables.FACT_ORDERS,
        "orders": tables.FACT_ORDERS,
        "order_items": tables.FACT_ORDER_ITEMS,
        "order_locations": tables.FACT_ORDER_GEO,
        "app_events": tables.FACT_APP_EVENTS,
        "chat_events": tables.FACT_CHAT_EVENTS,
        "named_chat_events": tables.FACT_CHAT_EVENTS,
        "messages": tables.FACT_CAMPAIGNS,
    }

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    def fact(self, table: tables.Table) -> DataFrame:
        """Read the given fact table."""
        return getattr(
            self, next(view for view, source in self._TABLES.items() if source is table)
        )

    def __getattr__(self, view: str) -> DataFrame:
        if view not in self._TABLES:
            raise AttributeError(view)
        table = self._TABLES[view]
        if not self._warehouse.parts(table.name):
            return getattr(RawStarSchema(Exports.empty(self._warehouse.spark)), view)
        df = self._warehouse.read(table.name)
        return df.drop(*tables.METADATA_COLUMNS) if table in tables.DIMENSIONS else df
