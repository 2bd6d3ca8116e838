"""Helpers for running Structured Streaming queries with `foreachBatch`."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffinlake.storage.warehouse import Warehouse

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or updated rows and ID.

    With a `trigger_interval`, such as "10 minutes", the query runs until stopped. Otherwise, it
    stops after processing all available files. Unless the session configures a state store, state
    is kept in RocksDB, so that it is bounded by disk rather than executor heap.
    """
    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _temporary_session_defaults(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return (
            stream_df.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{warehouse.root}/_streams/{checkpoint_name}"
            )
            .trigger(**trigger_options)
            .foreachBatch(process_batch)
            .start()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that the session has not already configured.

    A streaming query clones the session when it starts, so the settings can be unset afterwards.
    """
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
