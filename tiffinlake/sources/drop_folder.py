"""Discover and read export files in a landing folder, without moving or modifying them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinlake.operators.joins import lacking_keys, inner_lookup
from tiffinlake.operators.numbering import with_prefix_sum
from tiffinlake.operators.rows import union_all
from tiffinlake.session import constant_frame
from tiffinlake.sources.csv_blocks import (
    LINES_PER_BLOCK,
    group_lines_into_blocks,
    decode_blocks,
)
from tiffinlake.sources.feeds import MAIN_FEEDS, Feed
from tiffinlake.sources.offers import Offer
from tiffinlake.sources.workbooks import parse_workbook_lines
from tiffinlake.storage.scratch import materialize

# An overwritten file keeps its path, but its modification time or size changes.
FILE_STATE = ("path", "modified_at", "size_bytes")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def file_state() -> list[Column]:
    """Return the `FILE_STATE` columns for a row's source file, with `modified_at` in UTC."""
    modified_millis = F.unix_millis("_metadata.file_modification_time")
    return [
        F.col("_metadata.file_path").alias("path"),
        F.timestamp_add("MILLISECOND", modified_millis, F.expr(_EPOCH)).alias(
            "modified_at"
        ),
        F.col("_metadata.file_size").alias("size_bytes"),
    ]


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's `FILE_STATE`. Empty files have a null `modified_at`."""
    files = _read_binary_files(spark, folder)
    non_empty_files = materialize(files.select(*file_state()))
    paths = files.inputFiles()
    if len(paths) == non_empty_files.count():
        return non_empty_files

    # Spark scans skip empty files and format the URI prefix differently from `inputFiles()`.
    path_key = F.regexp_replace("path", ":/+", ":").alias("place")
    all_files = constant_frame(spark, ({"path": path} for path in paths), "path string")
    empty_files = lacking_keys(
        all_files.select("path", path_key), non_empty_files.select(path_key), ["place"]
    )
    return union_all(
        [non_empty_files, empty_files.selectExpr("path", "0L AS size_bytes")]
    )


def discover_new_files(
    folder: str,
    listed_files: DataFrame,
    known_files: DataFrame,
    feeds: Sequence[Feed] = MAIN_FEEDS,
    lines_per_block: int = LINES_PER_BLOCK,
) -> Offer:
    """Return the listed files whose `FILE_STATE` is not in `known_files`.

    `upload_seq` continues from the highest known value, ordered by modification time, then path.
    """
    new_files = materialize(
        lacking_keys(listed_files.distinct(), known_files, FILE_STATE).withColumn(
            "millis",
            F.zeroifnull(
                F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), "modified_at")
            ),
        )
    )
    max_upload_seq = known_files.select(F.zeroifnull(F.max("upload_seq"))).first()[0]
    counts_by_mtime = new_files.groupBy("millis").count()
    offsets = with_prefix_sum(counts_by_mtime, "millis", F.col("count"), "before")
    tiebreaker = F.row_number().over(Window.partitionBy("millis").orderBy("path"))
    file_name = F.url_decode(
        F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    listing = new_files.join(offsets, "millis").select(
        (max_upload_seq + F.col("before") + tiebreaker).alias("upload_seq"),
        file_name.alias("file_name"),
        *FILE_STATE,
        "millis",
    )
    return Offer(materialize(listing), partial(_read, folder, feeds, lines_per_block))


def _read(
    folder: str, feeds: Sequence[Feed], lines_per_block: int, wanted: DataFrame
) -> DataFrame:
    """Read the `wanted` files into parsed blocks, splitting large CSV files across tasks.

    Files older than the oldest requested file are pruned without being opened.
    """
    spark = wanted.sparkSession
    min_millis = (
        wanted.where(F.col("size_bytes") > 0).select(F.min("millis")).first()[0]
    )
    cutoff = F.timestamp_millis(F.lit(min_millis).cast("long"))
    is_recent = F.col("_metadata.file_modification_time") >= cutoff
    is_workbook = F.col("feed").isin([feed.name for feed in feeds if feed.is_workbook])

    def join_wanted_files(df: DataFrame, condition: Column) -> DataFrame:
        files = wanted.where(condition).select("upload_seq", *FILE_STATE)
        return inner_lookup(df, files, FILE_STATE)

    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).where(
        is_recent
    )
    lines = lines.select(
        *file_state(),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    blocks = decode_blocks(
        group_lines_into_blocks(join_wanted_files(lines, ~is_workbook), lines_per_block)
    )
    if not any(feed.is_workbook for feed in feeds):
        return blocks
    workbooks = (
        _read_binary_files(spark, folder, "*.xlsx")
        .where(is_recent)
        .select(*file_state(), "content")
    )
    single_block_id = F.expr("struct(0L AS split, 0L AS place)")
    sheet_lines = parse_workbook_lines("content")
    return blocks.union(
        join_wanted_files(workbooks, is_workbook).select(
            "upload_seq", single_block_id, sheet_lines
        )
    )


def _read_binary_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    return spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
