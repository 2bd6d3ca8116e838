"""Audits of silent cleaning changes: unparseable values, normalized statuses and repaired dates.

A load never fails on a malformed value, so these reports on the raw exports are how a new date
format or status spelling is detected.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.editions import STATUS_MAPPING, STRICT_STATUS_MAPPING
from tiffinlake.functions.identifiers import report_campaign_name
from tiffinlake.functions.labels import order_status
from tiffinlake.functions.numbers import parse_number
from tiffinlake.functions.text import cell, is_null_token
from tiffinlake.functions.times import parse_log_time, parse_time, parse_utc_time
from tiffinlake.operators.rows import union_all
from tiffinlake.sources.exports import open_exports
from tiffinlake.sources.feeds import (
    APP_FUNNEL,
    APP_ORDERS,
    CAMPAIGN_REPORTS,
    CHAT_FUNNEL,
    CHAT_ORDERS,
)
from tiffinlake.star.campaigns import MIN_VALID_YEAR

# The parser for each timestamp and numeric column that the aggregates depend on.
_COLUMN_PARSERS = {
    CHAT_ORDERS: {
        "created": parse_time,
        "total_order_value": parse_number,
        "discount": parse_number,
        "delivery_distance": parse_number,
    },
    APP_ORDERS: {
        "created": parse_time,
        "amount_paid_by_customer": parse_number,
        "coupon_value": parse_number,
        "delivery_distance": parse_number,
    },
    APP_FUNNEL: {"event_time": parse_log_time},
    CHAT_FUNNEL: {"event_time": parse_utc_time},
    CAMPAIGN_REPORTS: dict.fromkeys(
        ["scheduled_date", "sent_time", "delivered_time", "read_time"], parse_time
    ),
}


def unparsed_cell_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-missing timestamps and numbers that parse to null, by format pattern.

    `shape` is the value with every digit masked as 9, so `1,249.00` counts as `9,999.99`.
    """
    exports = open_exports(spark, data_dir)
    unparseable_cells = union_all(
        _find_unparseable_cells(exports[feed], parsers).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed, parsers in _COLUMN_PARSERS.items()
    )
    shape = F.regexp_replace("text", r"\d", "9").alias("shape")
    return unparseable_cells.groupBy("feed", "column_name", shape).agg(
        F.count("*").alias("row_count")
    )


def order_status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order status with its normalized value in the standard and older editions.

    Where the two differ, switching editions changes a dashboard's metrics.
    """
    exports = open_exports(spark, data_dir)
    raw_statuses = union_all(
        exports[feed].select(
            F.lit(feed.name).alias("feed"), cell(column).alias("raw_status")
        )
        for feed, column in ((CHAT_ORDERS, "ondc_status"), (APP_ORDERS, "order_status"))
    )
    return raw_statuses.groupBy("feed", "raw_status").agg(
        order_status("raw_status", STATUS_MAPPING).alias("order_status"),
        order_status("raw_status", STRICT_STATUS_MAPPING).alias("older_edition_status"),
        F.count("*").alias("row_count"),
    )


def campaign_schedule_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, repaired and unrepairable scheduled dates per campaign."""
    messages = open_exports(spark, data_dir)[CAMPAIGN_REPORTS].select(
        report_campaign_name("source_file").alias("campaign_name"),
        (F.year(parse_time("scheduled_date")) < MIN_VALID_YEAR).alias("wrong"),
        parse_time("sent_time").isNotNull().alias("sent"),
    )
    is_invalid = F.col("wrong")
    is_sent = F.col("sent")
    return messages.groupBy("campaign_name").agg(
        F.count("*").alias("messages"),
        F.count_if(is_invalid.isNull()).alias("missing_dates"),
        F.count_if(is_invalid & is_sent).alias("repaired_dates"),
        F.count_if(is_invalid & ~is_sent).alias("unrepaired_dates"),
    )


def _find_unparseable_cells(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Return a (`column_name`, `text`) row for each non-missing value that fails to parse."""
    parse_failures = {
        name: F.when(parse(name).isNull(), F.col(name))
        for name, parse in parsers.items()
    }
    cells = df.withColumns(parse_failures).unpivot(
        [], list(parsers), "column_name", "text"
    )
    return cells.where(~is_null_token("text"))
