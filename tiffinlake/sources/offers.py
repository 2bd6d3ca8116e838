"""Read candidate files of any size and header layout from an uploads table or landing folder."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.operators.joins import semi_join, lookup
from tiffinlake.sources import uploads
from tiffinlake.sources.csv_blocks import (
    LINES_PER_BLOCK,
    split_bytes_into_blocks,
    decode_blocks,
)
from tiffinlake.sources.feeds import Feed
from tiffinlake.storage.scratch import materialize, materialize_partitioned

EXPORT_UPLOADS_TABLE = "export_uploads"


@dataclass(frozen=True)
class DecodedFiles:
    """Per-file validation results (`files`) and the record `blocks` of the valid files."""

    files: DataFrame
    blocks: DataFrame

    def records(self, feed: Feed) -> DataFrame:
        """Return the feed's records, each with its `upload_seq` and per-file `record_no`."""
        records = uploads.extract_records(
            self.blocks, feed, "upload_seq", "records_before"
        )
        numbered = records.withColumn(
            "record_no", F.col("record_no") + F.col("records_before")
        )
        return numbered.drop("records_before")


@dataclass(frozen=True)
class Offer:
    """Candidate files for ingestion, with a function to read them.

    `listing` has the columns `upload_seq`, `file_name`, `modified_at` and `size_bytes`. Given a
    subset of its rows, `read` returns their parsed `lines`, keyed by `upload_seq` and `block`.
    """

    listing: DataFrame
    read: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_uploads(
        cls, uploads_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> "Offer":
        """Create an `Offer` from the CSV files in an uploads table."""

        def read(wanted: DataFrame) -> DataFrame:
            selected_uploads = semi_join(uploads_df, wanted, ["upload_seq"])
            return decode_blocks(
                split_bytes_into_blocks(selected_uploads, lines_per_block)
            )

        return cls(uploads_df.drop("file_bytes"), read)

    def decode(self, routed_files: DataFrame, feeds: Sequence[Feed]) -> DecodedFiles:
        """Read a routed subset of the listing and validate each file as `uploads.decode` does.

        Parsed lines are materialized once, partitioned by feed so readers can prune other feeds.
        """
        routed_files = materialize(routed_files)
        with_stats = self.read(routed_files.dropna(subset="feed")).withColumns(
            {
                "size": F.array_size("lines"),
                "widest": uploads.max_field_count("lines"),
                "first_line": F.get("lines", 0),
            }
        )
        with_feed = with_stats.join(
            routed_files.select("upload_seq", "feed").distinct(), "upload_seq"
        )
        blocks = materialize_partitioned(with_feed, "feed")
        first_line = F.min_by("first_line", F.when(F.col("size") > 0, F.col("block")))
        file_stats = blocks.groupBy("upload_seq").agg(
            F.when(F.bool_and(F.isnotnull("size")), first_line).alias("header"),
            F.max("widest").alias("widest"),
            F.sum("size").alias("size"),
        )
        validated = uploads.validate_files(
            lookup(routed_files, file_stats, ["upload_seq"]),
            feeds,
            *map(F.col, ("header", "widest", "size"))
        )
        files = materialize(validated.drop("widest", "size"))

        running_count = F.sum("size").over(
            Window.partitionBy("upload_seq").orderBy("block")
        )
        offsets = blocks.select(
            "upload_seq", "block", (running_count - F.col("size")).alias("start")
        )
        first_record_pos = F.when(F.col("start") == 0, 2).otherwise(1)
        valid_files = files.where(F.col("status") == uploads.OK)
        block_metadata = offsets.join(
            valid_files.select("upload_seq", "header", "record_count"), "upload_seq"
        )
        record_blocks = (
            blocks.join(materialize(block_metadata), ["upload_seq", "block"])
            .withColumn("records", F.slice("lines", first_record_pos, F.col("size")))
            .withColumn("records_before", F.greatest(F.col("start") - 1, F.lit(0)))
            .select(
                "upload_seq",
                "feed",
                "header",
                "record_count",
                "records",
                "records_before",
            )
        )
        return DecodedFiles(files.drop("header"), record_blocks)
