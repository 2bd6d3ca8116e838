"""Intermediate results written to shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.session import TUNING_CONFIG, default_setting
from tiffinlake.storage.folders import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Skip Hadoop's `_SUCCESS` marker file, since nothing reads it.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Disable dictionary encoding for high-cardinality columns (IDs, timestamps, phones and addresses).
# Parquet would otherwise build a dictionary, exceed its size limit and re-encode the values.
_SELDOM_REPEATED = (
    *("row_id", "row_seq", "record_no", "order_id", "pos_order_id"),
    *("timestamp", "timestamp_raw", "event_time", "created", "created_at"),
    *("sent_time", "delivered_time", "read_time", "sent_at", "delivered_at", "read_at"),
    *("customer_number", "customer_contact", "mobile_number"),
    *("delivery_pincode", "delivery_address"),
)
WRITE_OPTIONS = NO_SUCCESS_FILE | {
    f"parquet.enable.dictionary#{column}": "false" for column in _SELDOM_REPEATED
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder accessible to all executors; it is deleted when the application exits."""
    folder = f"{_shared_folder(spark).rstrip('/')}/tiffinlake-{purpose}-{uuid4().hex}"
    FileSystem(spark, folder).make_temporary_folder(folder)
    return folder


class ScratchTable:
    """A DataFrame materialized in its own scratch folder, which can be deleted after use."""

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "rows")
        rows.write.options(**WRITE_OPTIONS).parquet(f"{self._folder}/data")
        self.rows = spark.read.schema(rows.schema).parquet(f"{self._folder}/data")

    def close(self) -> None:
        """Delete the scratch folder; `rows` cannot be read afterwards."""
        FileSystem(self.rows.sparkSession, self._folder).remove_temporary_folder(
            self._folder
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives the planner an
    accurate size for deciding whether to broadcast.
    """
    return ScratchTable(rows).rows


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Like `materialize`, but partition the output by a low-cardinality column."""
    folder = f"{create_scratch_folder(rows.sparkSession, 'rows')}/data"
    write_partitioned(rows, partition_column, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_partitioned(rows: DataFrame, partition_column: str, folder: str) -> None:
    """Write partitioned Parquet, using concurrent file writers to avoid Spark's default sort."""
    with default_setting(rows.sparkSession, _OPEN_FILES, TUNING_CONFIG[_OPEN_FILES]):
        rows.write.partitionBy(partition_column).options(**WRITE_OPTIONS).parquet(
            folder
        )


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
