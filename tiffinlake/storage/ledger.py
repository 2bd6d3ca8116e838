"""A ledger of processed files that prevents duplicate loads."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.operators.joins import lacking_keys
from tiffinlake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LEDGER_TABLE = "file_ledger"
REJECTED_TABLE = "rejected_files"

# For export table files, `upload_seq` and `last_seq` bound the `row_seq` values seen so far.
LEDGER_SCHEMA = (
    "upload_seq bigint, file_name string, modified_at timestamp_ntz, size_bytes bigint, "
    "feed string, status string, record_count bigint, last_seq bigint, path string, run string"
)

# A corrected file keeps its name, but a different modification time or size makes it a new version.
FILE_VERSION_COLUMNS = ("feed", "file_name", "modified_at", "size_bytes")


class Ledger:
    """A snapshot of the file ledger for the current run.

    Recording files is the last step of a run. `run` does not advance until then, so a restarted
    run reuses the same name and overwrites the output of its previous attempt.
    """

    def __init__(self, warehouse: Warehouse, table: str = LEDGER_TABLE) -> None:
        self.warehouse = warehouse
        self.table = table
        self.finished_runs = len(warehouse.parts(table))
        self.run = f"run-{self.finished_runs + 1:06d}"

    @cached_property
    def entries(self) -> DataFrame:
        """Ledger entries recorded by completed runs."""
        completed_runs = self.warehouse.parts(self.table).keys() - {self.run}
        return self.warehouse.read(self.table, LEDGER_SCHEMA, completed_runs)

    def unseen(self, files_df: DataFrame) -> DataFrame:
        """Return files that belong to a feed and whose version no completed run has processed."""
        return lacking_keys(
            files_df.dropna(subset="feed"), self.entries, FILE_VERSION_COLUMNS
        )

    def as_entries(self, files_df: DataFrame) -> DataFrame:
        """Tag the files with the current run and conform them to the ledger schema."""
        return files_df.withColumn("run", F.lit(self.run)).to(self.entries.schema)

    def record(self, files_df: DataFrame) -> None:
        """Append the files to the ledger, marking the run as complete."""
        self.warehouse.append(self.table, self.as_entries(files_df), self.run)

    def versions(self) -> DataFrame:
        """Return one row per processed file version, with its first upload and duplicate count."""
        versions_df = self.entries.groupBy(*FILE_VERSION_COLUMNS).agg(
            F.min("upload_seq").alias("upload_seq"),
            (F.count("*") - 1).alias("skipped_uploads"),
        )
        return versions_df.select(
            "upload_seq",
            "file_name",
            "modified_at",
            "size_bytes",
            "feed",
            "skipped_uploads",
        )


def record_rejected_files(warehouse: Warehouse, invalid_files_df: DataFrame) -> None:
    """Append newly rejected uploads to `rejected_files` with the reason, and warn about each."""
    upload_keys = ["upload_seq", *FILE_VERSION_COLUMNS]
    rejected_df = invalid_files_df.select(*upload_keys, "status", "missing_headers")
    existing_df = warehouse.read(REJECTED_TABLE, rejected_df.schema)
    new_df = warehouse.append(
        REJECTED_TABLE, lacking_keys(rejected_df, existing_df, upload_keys)
    )
    for file in new_df.toLocalIterator():
        log.warning("skipping %s (%s)", file.file_name, file.status)
