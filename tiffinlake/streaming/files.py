"""Streaming file ingestion: each file is loaded once, and a corrected file replaces its records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.operators.joins import semi_join
from tiffinlake.plans.intake import IngestBatch, upload_ledger
from tiffinlake.session import empty_frame
from tiffinlake.sources.drop_folder import (
    file_state,
    list_landing_files,
    discover_new_files,
)
from tiffinlake.sources.exports import stream_reader
from tiffinlake.sources.feeds import APP_FUNNEL, CHAT_FUNNEL
from tiffinlake.sources.offers import Offer
from tiffinlake.sources.uploads import read_uploads
from tiffinlake.star.events import clean_app_events, clean_chat_events
from tiffinlake.storage.scratch import materialize, create_scratch_folder
from tiffinlake.storage.warehouse import Warehouse
from tiffinlake.streaming import events
from tiffinlake.streaming.runner import start

# Table prefix: the stream's ledger is `live_uploads`, and its records are in `live_<feed>`.
LIVE = "live"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_drop_folder_stream(
    warehouse: Warehouse,
    landing_dir: str,
    trigger_interval: str | None = None,
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that syncs all feed tables and both live event facts with a folder of CSVs.

    Spark's file source emits each path only once, so the folder is also checked for files
    overwritten in place, at startup and on every micro-batch.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, _: int = 0) -> None:
        ledger_df = upload_ledger(warehouse, LIVE).entries
        listing_df = list_landing_files(spark, landing_dir)
        seen_paths_df = batch_df.select("path").union(ledger_df.select("path"))
        candidates_df = semi_join(listing_df, seen_paths_df, ["path"]).union(
            listing_df.where(F.col("size_bytes") == 0)
        )
        ingest_batch = IngestBatch(
            warehouse,
            discover_new_files(landing_dir, candidates_df, ledger_df),
            prefix=LIVE,
        )
        if not ingest_batch.is_empty():
            _update_event_facts(warehouse, ingest_batch)
            ingest_batch.commit()

    process_batch(empty_frame(spark, "path string"))
    reader = stream_reader(spark, _BINARY_FILE_SCHEMA, max_bytes_per_batch)
    files_df = reader.load(landing_dir, "binaryFile", recursiveFileLookup=True).select(
        *file_state()
    )
    return start(files_df, warehouse, "drop_folder", process_batch, trigger_interval)


def start_upload_stream(
    uploads: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that syncs all feed tables with uploads that include their binary content."""
    return start(
        uploads,
        warehouse,
        "uploads",
        partial(_ingest_upload_batch, warehouse),
        trigger_interval,
    )


def _ingest_upload_batch(warehouse: Warehouse, uploads: DataFrame, _: int) -> None:
    """Stage a micro-batch of uploads as Parquet and ingest it.

    Staging gives the batch a known size and lets file metadata be read without the binary content.
    """
    staging_dir = create_scratch_folder(warehouse.spark, "batch")
    uploads.write.parquet(f"{staging_dir}/batch.parquet")
    offer = Offer.of_uploads(read_uploads(warehouse.spark, staging_dir, "batch"))
    ingest_batch = IngestBatch(warehouse, offer, prefix=LIVE)
    if not ingest_batch.is_empty():
        ingest_batch.commit()


def _update_event_facts(warehouse: Warehouse, ingest_batch: IngestBatch) -> None:
    app_df = clean_app_events(ingest_batch.added(APP_FUNNEL))
    chat_df = events.with_current_restaurant_names(
        clean_chat_events(ingest_batch.added(CHAT_FUNNEL)), warehouse
    )
    for fact, feed, events_df in zip(
        events.LIVE_FACTS, (APP_FUNNEL, CHAT_FUNNEL), (app_df, chat_df)
    ):
        table = fact.by_week(warehouse)
        run_id = ingest_batch.ledger.run
        if ingest_batch.withdrawn(feed).isEmpty():
            table.append(events_df, run_id)
        else:
            prior_attempt_df = warehouse.read(
                fact.name, "row_seq bigint", table.parts_of_loads(run_id)
            )
            stale_keys_df = materialize(
                ingest_batch.withdrawn(feed).select("row_seq").union(prior_attempt_df)
            )
            table.replace_keys(events_df, stale_keys_df, run_id)
