"""Jobs that validate uploaded files, read them by feed, and archive them.

Readers record every skipped file in the warehouse's `rejected_files` table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.functions.identifiers import report_campaign_name
from tiffinlake.functions.text import null_if_empty
from tiffinlake.operators.joins import semi_join, lacking_keys
from tiffinlake.operators.rows import first_per_key, drop_null_rows
from tiffinlake.sources import uploads
from tiffinlake.sources.feeds import (
    APP_FUNNEL,
    APP_ORDERS,
    CAMPAIGN_REPORTS,
    CAMPAIGN_WORKBOOKS,
    CHAT_FUNNEL,
    CHAT_ORDERS,
    MAIN_FEEDS,
    Feed,
)
from tiffinlake.storage.ledger import (
    FILE_VERSION_COLUMNS,
    Ledger,
    record_rejected_files,
)
from tiffinlake.storage.scratch import materialize
from tiffinlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ARCHIVE_TABLE = "archived_files"
ARCHIVE_LEDGER = "archive_ledger"

_VALIDATION_COLUMNS = (
    "upload_seq",
    "file_name",
    "feed",
    "status",
    "missing_headers",
    "record_count",
)


def inbox_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each upload to its feed and return its validation status with any failure reason."""
    return uploads.decode(_read_routed_uploads(spark, data_dir), MAIN_FEEDS).select(
        *_VALIDATION_COLUMNS
    )


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each uploaded workbook with any failure reason."""
    feeds = [CAMPAIGN_WORKBOOKS]
    workbooks = uploads.read_uploads(spark, data_dir, CAMPAIGN_WORKBOOKS.name)
    return uploads.decode(uploads.route_to_feeds(workbooks, feeds), feeds).select(
        *_VALIDATION_COLUMNS
    )


def inbox_first_file_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file a single-file load reads per feed, with skipped file and record counts."""
    validation_results = inbox_file_validation(spark, data_dir)
    candidate_files = validation_results.where(
        ~F.col("feed").isin(*uploads.ALWAYS_READ_IN_FULL)
    )
    feed_stats = (
        drop_null_rows(candidate_files, "record_count")
        .groupBy("feed")
        .agg(
            F.min(F.struct("upload_seq", "file_name", "record_count")).alias("first"),
            F.count("*").alias("files"),
            F.sum("record_count").alias("records"),
        )
    )
    return feed_stats.select(
        "feed",
        "first.upload_seq",
        "first.file_name",
        F.col("first.record_count").alias("loaded_records"),
        (F.col("files") - 1).alias("skipped_files"),
        (F.col("records") - F.col("first.record_count")).alias("skipped_records"),
    )


def read_chat_order_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read all valid chat order files into the declared columns, as strings."""
    return _read_feed(Warehouse(spark, warehouse_dir), data_dir, CHAT_ORDERS)


def read_app_order_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read all valid app order files into the declared columns, as strings."""
    return _read_feed(Warehouse(spark, warehouse_dir), data_dir, APP_ORDERS)


def read_app_funnel_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read all valid app event files, serializing extra columns as `header=value|...`."""
    entries = F.sort_array(F.map_entries("extra_cells"))
    formatted_entries = F.transform(
        entries, lambda entry: F.concat_ws("=", entry.key, entry.value)
    )
    records = _read_feed(Warehouse(spark, warehouse_dir), data_dir, APP_FUNNEL)
    return records.withColumn(
        "extra_cells", null_if_empty(F.array_join(formatted_entries, "|"))
    )


def read_wa_funnel_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read all valid chat event files into the declared columns, as strings."""
    return _read_feed(Warehouse(spark, warehouse_dir), data_dir, CHAT_FUNNEL)


def read_campaign_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read all valid campaign reports, deriving the campaign name from the file name."""
    return _read_feed(
        Warehouse(spark, warehouse_dir), data_dir, CAMPAIGN_REPORTS
    ).select(
        "upload_seq",
        "record_no",
        "file_name",
        report_campaign_name("file_name").alias("campaign_name"),
        *CAMPAIGN_REPORTS.cells,
    )


def archive_new_files(warehouse: Warehouse, uploaded_files: DataFrame) -> None:
    """Archive the contents of each file version not yet in the ledger, then record the uploads.

    Duplicate uploads are recorded but not archived again; files that match no feed are ignored.
    The archive has its own ledger, so archiving a file does not prevent a load from reading it.
    """
    ledger = Ledger(warehouse, ARCHIVE_LEDGER)
    routed = uploads.route_to_feeds(uploaded_files, MAIN_FEEDS).dropna(subset="feed")
    listing = routed.drop("file_bytes")
    new_uploads = materialize(
        lacking_keys(listing, ledger.entries, ["upload_seq", *FILE_VERSION_COLUMNS])
    )
    new_versions = first_per_key(
        ledger.unseen(new_uploads), FILE_VERSION_COLUMNS, ["upload_seq"]
    )
    warehouse.append(
        ARCHIVE_TABLE, semi_join(routed, new_versions, ["upload_seq"]), ledger.run
    )
    ledger.record(new_uploads)


def _read_routed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.route_to_feeds(uploads.read_uploads(spark, data_dir), MAIN_FEEDS)


def _read_feed(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    files = uploads.decode_and_materialize(
        _read_routed_uploads(warehouse.spark, data_dir), [feed]
    )
    record_rejected_files(warehouse, uploads.filter_invalid_files(files))
    if feed.required and uploads.filter_valid_files(files, feed).isEmpty():
        log.warning("no usable %s was delivered", feed.file_pattern)
    records = uploads.extract_records(files, feed, "upload_seq", "file_name")
    lineage_columns = ["upload_seq", "record_no", "file_name"]
    return records.select(*lineage_columns, *records.drop(*lineage_columns).columns)
