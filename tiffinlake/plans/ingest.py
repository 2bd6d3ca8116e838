"""Ingest CSV exports of any size into raw tables, loading every valid upload in full."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.operators.joins import lacking_keys, lookup
from tiffinlake.operators.rows import union_all
from tiffinlake.session import constant_frame, run_concurrently
from tiffinlake.sources import uploads
from tiffinlake.sources.drop_folder import list_landing_files, discover_new_files
from tiffinlake.sources.feeds import MAIN_FEEDS, Feed
from tiffinlake.sources.offers import EXPORT_UPLOADS_TABLE, Offer
from tiffinlake.storage.ledger import Ledger, record_rejected_files
from tiffinlake.storage.warehouse import Warehouse

INGEST_LEDGER = "ingest_ledger"


def ingested_table(feed: Feed) -> str:
    """Return the name of the table of the feed's records with their source file and position."""
    return f"ingested_{feed.name}"


def large_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded full-size exports and profile the stored records."""
    uploaded_files = uploads.read_uploads(spark, data_dir, EXPORT_UPLOADS_TABLE)
    return ingest(Warehouse(spark, warehouse_dir), Offer.of_uploads(uploaded_files))


def ingest_folder(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Run `ingest` on the new or modified files in a landing directory."""
    processed_files = Ledger(warehouse, INGEST_LEDGER).entries
    landing_files = list_landing_files(warehouse.spark, landing_dir)
    return ingest(
        warehouse, discover_new_files(landing_dir, landing_files, processed_files)
    )


def ingest(warehouse: Warehouse, source: Offer) -> DataFrame:
    """Ingest the uploads not processed by an earlier run, and record invalid ones as rejected.

    Returns one row per valid upload and declared column, with the count and total length of its
    non-null values and the last non-null value. Every other upload gets a single row.
    """
    ledger = Ledger(warehouse, INGEST_LEDGER)
    new_uploads = lacking_keys(source.listing, ledger.entries, ["upload_seq"])
    decoded = source.decode(uploads.route_to_feeds(new_uploads, MAIN_FEEDS), MAIN_FEEDS)
    files = decoded.files

    def write_and_profile(feed: Feed) -> DataFrame:
        file_names = files.select("upload_seq", "file_name")
        records = lookup(decoded.records(feed), file_names, ["upload_seq"])
        return _profile_columns(
            warehouse.append(ingested_table(feed), records, ledger.run), feed
        )

    profiles = run_concurrently(
        warehouse.spark, (partial(write_and_profile, feed) for feed in MAIN_FEEDS)
    )
    record_rejected_files(warehouse, uploads.filter_invalid_files(files))
    ledger.record(files)

    declared_columns = constant_frame(
        warehouse.spark,
        (
            {"feed": feed.name, "status": uploads.OK, "column_name": name}
            for feed in MAIN_FEEDS
            for name in feed.cells
        ),
        "feed string, status string, column_name string",
    )
    is_ok = F.col("status") == uploads.OK
    return (
        files.join(declared_columns, ["feed", "status"], "left")
        .join(union_all(profiles), ["upload_seq", "column_name"], "left")
        .select(
            *(
                "upload_seq",
                "file_name",
                "feed",
                "status",
                "column_name",
                "record_count",
            ),
            F.when(is_ok, F.zeroifnull("filled_cells")).alias("filled_cells"),
            F.when(is_ok, F.zeroifnull("code_points")).alias("code_points"),
            "last_value",
        )
    )


def _profile_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Profile all columns in one aggregation to avoid exploding records into one row per cell."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled_cells"),
            F.sum(F.length(name)).alias("code_points"),
            F.max_by(name, F.when(F.isnotnull(name), F.col("record_no"))).alias(
                "last_value"
            ),
        )
        for name in feed.cells
    )
    upload_stats = records.groupBy("upload_seq").agg(
        F.array(*column_stats).alias("columns")
    )
    return upload_stats.select("upload_seq", F.inline("columns"))
