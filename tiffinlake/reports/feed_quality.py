"""Data quality checks on the raw exports, to run before relying on a load."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinlake.functions.identifiers import parse_phone
from tiffinlake.functions.labels import first_matching_label
from tiffinlake.functions.text import cell, is_null_token, strip
from tiffinlake.functions.times import parse_log_time
from tiffinlake.operators.rows import union_in_order, union_all
from tiffinlake.session import constant_frame
from tiffinlake.sources.exports import open_exports
from tiffinlake.sources.feeds import (
    APP_FUNNEL,
    APP_ORDERS,
    CAMPAIGN_REPORTS,
    CHAT_FUNNEL,
    CHAT_ORDERS,
    MAIN_FEEDS,
    MASTER_LIST,
)
from tiffinlake.star.events import (
    REJECT_REASONS,
    rejected_app_events,
    rejected_chat_events,
)
from tiffinlake.storage.scratch import materialize
from tiffinlake.storage.sections import UNDATED_PARTITION, PartitionedTable
from tiffinlake.storage.warehouse import Warehouse

QUARANTINE_TABLE = "funnel_quarantine"

_PHONE_COLUMNS = {
    CHAT_ORDERS: "customer_contact",
    APP_ORDERS: "customer_contact",
    APP_FUNNEL: "customer_number",
    CHAT_FUNNEL: "customer_number",
    CAMPAIGN_REPORTS: "mobile_number",
}


def phone_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed's raw phone numbers to their normalized ten-digit keys, or null if invalid."""
    exports = open_exports(spark, data_dir)
    raw_phones = union_all(
        exports[feed].select(
            F.lit(feed.name).alias("feed"), F.col(column).alias("raw_phone")
        )
        for feed, column in _PHONE_COLUMNS.items()
    )
    return (
        raw_phones.where(~is_null_token("raw_phone"))
        .groupBy("feed", "raw_phone")
        .agg(parse_phone("raw_phone").alias("phone"), F.count("*").alias("row_count"))
    )


def timestamp_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app event's raw timestamp, parsed timestamp and validity flag."""
    parsed = open_exports(spark, data_dir)[APP_FUNNEL].select(
        "row_seq",
        cell("event_time").alias("timestamp_raw"),
        parse_log_time("event_time").alias("event_timestamp"),
    )
    return parsed.withColumn("is_valid_timestamp", F.isnotnull("event_timestamp"))


def feed_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, missing-value tokens, blanks and distinct remaining values per raw column."""
    exports = open_exports(spark, data_dir)
    feeds = (*MAIN_FEEDS, replace(MASTER_LIST, required=False))
    values = union_all(
        exports[feed].select(
            F.lit(feed_no).alias("feed_no"),
            F.posexplode(F.array(*feed.cells)).alias("column_no", "value"),
        )
        for feed_no, feed in enumerate(feeds)
    )
    missing_checks = {
        "null": F.isnull("value"),
        "token": is_null_token("value"),
        "blank": strip("value") == "",
    }
    kind, count = F.col("kind"), F.col("count")
    profile = (
        values.groupBy("feed_no", "column_no", "value")
        .count()
        .withColumn("kind", first_matching_label(missing_checks, "value"))
        .groupBy("feed_no", "column_no")
        .agg(
            F.sum(count).alias("row_count"),
            *(
                F.sum(F.when(kind == name, count)).alias(f"{name}_count")
                for name in missing_checks
            ),
            F.count_if(kind == "value").alias("distinct_count"),
        )
    )
    feed_columns = constant_frame(
        spark,
        (
            {
                "feed_no": feed_no,
                "column_no": column_no,
                "feed": feed.name,
                "column_name": name,
            }
            for feed_no, feed in enumerate(feeds)
            for column_no, name in enumerate(feed.cells)
        ),
        "feed_no int, column_no int, feed string, column_name string",
    )
    join_keys = ["feed_no", "column_no"]
    return feed_columns.join(profile, join_keys, "left").drop(*join_keys).fillna(0)


def funnel_reject_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the funnel events that cleaning rejects, and count them per file and reason.

    A row counts under every reason that applies, but once in `dropped_rows`. Quarantined rows from
    files outside this run are preserved.
    """
    exports = open_exports(spark, data_dir)
    app_events, chat_events = (
        exports[feed].withColumn("feed", F.lit(feed.name))
        for feed in (APP_FUNNEL, CHAT_FUNNEL)
    )
    rejected = union_all(
        [rejected_app_events(app_events), rejected_chat_events(chat_events)]
    )
    file_keys = ["feed", "source_file"]
    raw_counts = materialize(
        union_all([app_events, chat_events])
        .groupBy(*file_keys)
        .agg(F.count("*").alias("raw_rows"))
    )
    quarantine = PartitionedTable(
        Warehouse(spark, warehouse_dir), QUARANTINE_TABLE, F.lit(UNDATED_PARTITION)
    )
    quarantine.replace_keys(rejected, raw_counts.select(*file_keys))

    quarantined = quarantine.read()
    reject_counts = quarantined.groupBy(*file_keys).agg(
        *(F.count_if(reason).alias(reason) for reason in REJECT_REASONS),
        F.count("*").alias("dropped_rows"),
    )
    counts = raw_counts.join(reject_counts, file_keys, "left").fillna(0)
    return counts.withColumn("kept_rows", F.col("raw_rows") - F.col("dropped_rows"))


def feed_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shop, order and customer keys in each order feed, in both, and in the app only."""
    exports = open_exports(spark, data_dir)
    entity_keys = union_in_order(
        _entity_keys(
            exports[CHAT_ORDERS], "provider_id", "seller_name", "pos_order_id"
        ),
        _entity_keys(exports[APP_ORDERS], "shop_id", "restaurant_name", "order_id"),
    )
    key_presence = entity_keys.groupBy("entity", "key").agg(
        (F.min("feed_rank") == 0).alias("in_chat"),
        (F.max("feed_rank") == 1).alias("in_app"),
    )
    entities = constant_frame(
        spark,
        ({"entity": name} for name in ("shop", "order", "customer")),
        "entity string",
    )
    in_chat = F.col("in_chat")
    in_app = F.col("in_app")
    return (
        union_all([key_presence, entities])
        .groupBy("entity")
        .agg(
            F.count_if(in_chat).alias("chat_keys"),
            F.count_if(in_app).alias("app_keys"),
            F.count_if(in_chat & in_app).alias("shared_keys"),
            F.count_if(~in_chat & in_app).alias("app_only_keys"),
        )
    )


def reload_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count original rows, within-file duplicates and cross-file duplicates per source file."""
    exports = open_exports(spark, data_dir)
    rows = union_all(
        exports[feed].select(
            F.lit(feed.name).alias("feed"),
            "source_file",
            "row_seq",
            F.array(*map(cell, feed.cells)).alias("cells"),
        )
        for feed in MAIN_FEEDS
    )
    # Key each file by a hash of its name, because `min_by` on a string forces a sort aggregate.
    rows = rows.withColumn("file_no", F.xxhash64("source_file"))
    is_unique = F.count("*").over(Window.partitionBy("feed", "file_no")) == 1
    file_counts = (
        rows.groupBy("feed", "source_file", "file_no")
        .agg(F.count("*").alias("row_count"), is_unique.alias("is_unique"))
        .where(F.assert_true("is_unique", "two file names have the same hash").isNull())
    )
    original_counts = (
        rows.groupBy("feed", "cells", "file_no")
        .agg(F.min("row_seq").alias("first_seq"), F.count("*").alias("copies"))
        .groupBy("feed", "cells")
        .agg(
            *(F.min_by(name, "first_seq").alias(name) for name in ("file_no", "copies"))
        )
        .groupBy("feed", "file_no")
        .agg(F.count("*").alias("originals"), F.sum("copies").alias("copies"))
    )
    counts = file_counts.join(original_counts, ["feed", "file_no"], "left").fillna(0)
    return counts.select(
        "feed",
        "source_file",
        "row_count",
        F.col("originals").alias("original_rows"),
        (F.col("copies") - F.col("originals")).alias("repeats_in_file"),
        (F.col("row_count") - F.col("copies")).alias("repeats_of_other_file"),
    )


def _entity_keys(
    df: DataFrame, shop_id_col: str, shop_name_col: str, order_id_col: str
) -> DataFrame:
    """Extract each row's dimension and order fact keys; a null order id counts as a key."""
    keys = df.select(
        F.when(~is_null_token(shop_name_col), strip(cell(shop_id_col))).alias("shop"),
        cell(order_id_col).alias("order"),
        parse_phone("customer_contact").alias("customer"),
    )
    entity_keys = keys.unpivot([], keys.columns, "entity", "key")
    return entity_keys.where(F.isnotnull("key") | (F.col("entity") == "order"))
