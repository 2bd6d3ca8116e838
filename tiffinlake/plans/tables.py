"""Standalone jobs that each build and write one warehouse table from the full export tables.

Fact jobs are append-only and not idempotent: rerunning one on the same input duplicates its rows.
Use `tiffinlake.plans.load` for repeated runs. Jobs for tables listed in `DISTRIBUTIONS` also append
their metrics to `load_report`.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.editions import (
    MASTER_LIST_EDITION,
    STANDARD_EDITION,
    WORKBOOK_EDITION,
    Edition,
)
from tiffinlake.plans.run_report import DISTRIBUTIONS, store_report
from tiffinlake.sources import uploads
from tiffinlake.sources.exports import open_exports
from tiffinlake.sources.feeds import CAMPAIGN_WORKBOOKS
from tiffinlake.star import aggregates, campaigns, tables
from tiffinlake.star.views import RawStarSchema
from tiffinlake.storage.ledger import record_rejected_files
from tiffinlake.storage.warehouse import Warehouse


def dim_restaurants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the restaurant dimension from chat orders, adding missing shops from app orders."""
    return _write_table(
        tables.DIM_RESTAURANTS, _build_star(spark, data_dir).restaurants, warehouse_dir
    )


def dim_restaurants_lookup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the restaurant dimension, prioritizing the manually maintained master list."""
    restaurants = _build_star(spark, data_dir, MASTER_LIST_EDITION).restaurants
    return _write_table(tables.DIM_RESTAURANTS, restaurants, warehouse_dir)


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer dimension with the last-seen name and platform per phone number."""
    return _write_table(
        tables.DIM_CUSTOMERS, _build_star(spark, data_dir).customers, warehouse_dir
    )


def fact_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one clean row per order of any platform, with restaurant, calendar and revenue."""
    return _write_table(
        tables.FACT_ORDERS,
        _build_star(spark, data_dir).whole_named_orders,
        warehouse_dir,
    )


def fact_orders_lookup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append orders cleaned with the master-list edition's rules."""
    orders = _build_star(spark, data_dir, MASTER_LIST_EDITION).whole_named_orders
    return _write_table(tables.FACT_ORDERS, orders, warehouse_dir)


def fact_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one row per ordered item."""
    return _write_table(
        tables.FACT_ORDER_ITEMS, _build_star(spark, data_dir).order_items, warehouse_dir
    )


def fact_order_geo(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the postcodes, address and distance of each order."""
    return _write_table(
        tables.FACT_ORDER_GEO,
        _build_star(spark, data_dir).order_locations,
        warehouse_dir,
    )


def fact_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append cleaned app events with zero-based row IDs in file order."""
    events = _build_star(spark, data_dir).numbered_app_events()
    return _write_table(tables.FACT_APP_EVENTS, events, warehouse_dir)


def fact_funnel_wa(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append cleaned chat events with UTC timestamps, restaurant names and zero-based row IDs."""
    events = _build_star(spark, data_dir).numbered_chat_events()
    return _write_table(tables.FACT_CHAT_EVENTS, events, warehouse_dir)


def fact_campaigns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one row per message from the CSV campaign reports."""
    return _write_table(
        tables.FACT_CAMPAIGNS, _build_star(spark, data_dir).messages, warehouse_dir
    )


def fact_campaigns_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one row per message from the XLSX campaign reports, skipping invalid workbooks."""
    feeds = [CAMPAIGN_WORKBOOKS]
    routed_uploads = uploads.route_to_feeds(
        uploads.read_uploads(spark, data_dir, CAMPAIGN_WORKBOOKS.name), feeds
    )
    warehouse = Warehouse(spark, warehouse_dir)
    files = uploads.decode_and_materialize(routed_uploads, feeds)
    record_rejected_files(warehouse, uploads.filter_invalid_files(files))
    reports = uploads.as_exports(files, feeds)
    messages = campaigns.clean_messages(reports[CAMPAIGN_WORKBOOKS], WORKBOOK_EDITION)
    return _write_table(tables.FACT_CAMPAIGNS, messages, warehouse.root)


def agg_platform_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the daily sales, discount and cancellation metrics per platform."""
    metrics = aggregates.platform_daily(_build_star(spark, data_dir).orders)
    return _write_table(tables.AGG_PLATFORM_DAILY, metrics, warehouse_dir)


def agg_restaurant_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the daily sales, discount and cancellation metrics per restaurant and platform."""
    metrics = aggregates.restaurant_daily(_build_star(spark, data_dir).named_orders)
    return _write_table(tables.AGG_RESTAURANT_DAILY, metrics, warehouse_dir)


def agg_funnel_conversion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the daily app funnel counts and conversion rates per shop."""
    metrics = aggregates.funnel_conversion(_build_star(spark, data_dir).app_events)
    return _write_table(tables.AGG_FUNNEL_CONVERSION, metrics, warehouse_dir)


def agg_customer_behavior(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the lifetime order metrics and loyalty segment of each customer."""
    metrics = aggregates.customer_behavior(_build_star(spark, data_dir).orders)
    return _write_table(tables.AGG_CUSTOMERS, metrics, warehouse_dir)


def agg_campaign_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite each campaign's delivery rates and count of readers who ordered within 24 hours."""
    star = _build_star(spark, data_dir)
    metrics = campaigns.campaign_performance(star.messages, star.chat_events)
    return _write_table(tables.AGG_CAMPAIGNS, metrics, warehouse_dir)


def _build_star(
    spark: SparkSession, data_dir: str, edition: Edition = STANDARD_EDITION
) -> RawStarSchema:
    return RawStarSchema(open_exports(spark, data_dir), edition)


def _write_table(
    table: tables.Table, df: DataFrame, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(df.sparkSession, warehouse_dir)
    stored_df = table.store(warehouse, df)
    if table in DISTRIBUTIONS:
        store_report(warehouse, {table: stored_df})
    return stored_df.drop("row_seq")
