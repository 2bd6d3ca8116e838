"""Load many small uploaded files as one table: route by file name, validate, and parse by header.

An upload is a row of `upload_seq` (unique, in arrival order), `file_name`, `modified_at` and
`file_bytes`. Each file is decoded independently, so a corrupt file does not affect the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, isolate_codegen
from tiffinlake.functions.labels import first_matching_label
from tiffinlake.functions.text import cell, strip, string_array_literal
from tiffinlake.operators.numbering import with_prefix_sum
from tiffinlake.operators.rows import first_per_key, drop_null_rows, union_all
from tiffinlake.sources.csv_text import parse_csv_lines
from tiffinlake.sources.exports import read_table
from tiffinlake.sources.feeds import CAMPAIGN_REPORTS, CAMPAIGN_WORKBOOKS, Feed
from tiffinlake.sources.workbooks import parse_workbook_lines
from tiffinlake.storage.scratch import materialize

INBOX_TABLE = "inbox_files"
UPLOAD_SCHEMA = (
    "upload_seq bigint, file_name string, modified_at timestamp_ntz, file_bytes binary"
)
IGNORED = "ignored"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
OK = "ok"

# Each file in these feeds is a separate campaign, so none can be skipped.
ALWAYS_READ_IN_FULL = (CAMPAIGN_REPORTS.name, CAMPAIGN_WORKBOOKS.name)


def read_uploads(
    spark: SparkSession, data_dir: str, table: str = INBOX_TABLE
) -> DataFrame:
    """Read uploads into at least one partition per core, as decoding costs more than the scan."""
    uploads = read_table(spark, data_dir, table, UPLOAD_SCHEMA)
    # Compute the size before repartitioning, so that listing files does not shuffle their contents.
    with_size = uploads.withColumn("size_bytes", F.length("file_bytes").cast("bigint"))
    num_cores = spark.sparkContext.defaultParallelism
    if uploads.rdd.getNumPartitions() < num_cores:
        return with_size.repartition(num_cores, "upload_seq")
    return with_size


def route_to_feeds(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add `feed`: the first feed whose pattern matches the full file name, or null if none does."""
    name = F.col("file_name")
    patterns = (
        feed.file_pattern.replace("_", r"\_").replace("*", "%") for feed in feeds
    )
    matches = (
        F.when(name.like(pattern), feed.name) for feed, pattern in zip(feeds, patterns)
    )
    return uploads.withColumn("feed", F.coalesce(*matches))


def decode(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Replace each routed upload's bytes with its `header` and `records`, and validate it."""
    lines = F.col("lines")
    shape = F.get(lines, 0), max_field_count(lines), F.size(lines)
    files = validate_files(_with_decoded_lines(uploads, feeds), feeds, *shape)
    records = F.when(F.col("status") == OK, F.slice(lines, 2, F.size(lines)))
    return files.withColumn("records", records).drop("file_bytes", "lines")


def validate_files(
    df: DataFrame,
    feeds: Sequence[Feed],
    first_line: Column,
    max_fields: Column,
    num_lines: Column,
) -> DataFrame:
    """Add each routed file's trimmed `header` and validation results, based on its decoded shape.

    `status` is the first of ignored, unreadable, missing_columns and ok that applies.
    `missing_headers` is set only for missing_columns, and `record_count` only for ok.
    """
    expected_headers = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, string_array_literal(feed.headers))
            for feed in feeds
        )
    )
    header, status = F.col("header"), F.col("status")
    status_conditions = {
        IGNORED: F.isnull("feed"),
        UNREADABLE: header.isNull() | (max_fields > F.size(header)),
        MISSING_COLUMNS: F.size("missing") > 0,
    }
    return (
        df.withColumn("header", F.transform(first_line, strip))
        .withColumn("missing", F.array_except(expected_headers, header))
        .withColumn("status", first_matching_label(status_conditions, otherwise=OK))
        .withColumns(
            {
                "missing_headers": F.when(
                    status == MISSING_COLUMNS, F.array_join("missing", "|")
                ),
                "record_count": F.when(status == OK, num_lines - 1).cast("bigint"),
            }
        )
        .drop("missing")
    )


def max_field_count(lines: ColumnOrName) -> Column:
    """Return the maximum number of fields in any decoded line."""
    return F.array_max(F.transform(lines, F.size))


def decode_and_materialize(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Decode the uploads routed to `feeds` and materialize them as a scratch table for reuse."""
    feed_uploads = uploads.where(F.col("feed").isin([feed.name for feed in feeds]))
    return materialize(decode(feed_uploads, feeds))


def filter_invalid_files(files: DataFrame) -> DataFrame:
    """Return the files that belong to a feed but failed validation."""
    return files.where(F.col("status").isin(UNREADABLE, MISSING_COLUMNS))


def filter_valid_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's decoded files that passed validation."""
    return drop_null_rows(files.where(F.col("feed") == feed.name), "record_count")


def keep_first_file_per_feed(files: DataFrame) -> DataFrame:
    """Drop every valid file after the earliest one in each order and funnel feed."""
    is_candidate = (F.col("status") == OK) & ~F.col("feed").isin(*ALWAYS_READ_IN_FULL)
    earliest_files = first_per_key(files.where(is_candidate), ["feed"], ["upload_seq"])
    return files.where(~is_candidate).unionByName(earliest_files)


def extract_records(files: DataFrame, feed: Feed, *file_columns: str) -> DataFrame:
    """Explode the feed's valid files into one row per record, resolving columns by header.

    Returns `file_columns`, `record_no` (1-based) and the feed's columns as untrimmed strings. If
    the feed keeps extra columns, they are returned in the `extra_cells` map.
    """
    header = F.col("header")
    declared = string_array_literal(feed.headers)
    extra = F.sort_array(F.array_except(header, declared))
    records = (
        filter_valid_files(files, feed)
        .withColumns(
            {
                "extra": extra,
                "places": _header_indices(header, F.concat(declared, extra)),
            }
        )
        .select(
            *file_columns,
            "extra",
            "places",
            F.posexplode("records").alias("index", "record"),
        )
    )
    raw_cells = {
        name: F.expr(f"get(record, places[{i}])") for i, name in enumerate(feed.cells)
    }
    cells = {name: isolate_codegen(cell(name)) for name in feed.cells}
    if feed.keeps_extra_cells:
        extra_indices = F.slice("places", len(cells) + 1, F.size("extra"))
        values = F.transform(extra_indices, lambda index: cell(F.get("record", index)))
        by_header = F.map_from_arrays("extra", values)
        non_null = F.map_filter(by_header, lambda _, value: value.isNotNull())
        cells["extra_cells"] = F.when(F.size("extra") == 0, F.create_map()).otherwise(
            non_null
        )
    record_no = (F.col("index").cast("bigint") + 1).alias("record_no")
    return (
        records.withColumns(raw_cells)
        .withColumns(cells)
        .select(*file_columns, record_no, *cells)
    )


def as_exports(
    files: DataFrame, feeds: Sequence[Feed], start: int = 0
) -> dict[Feed, DataFrame]:
    """Convert decoded files to one DataFrame per feed, with the export table schema.

    `row_seq` continues from `start`, ordered by upload and then by position in the file.
    """
    counts = files.select("upload_seq", "record_count").dropna()
    offsets = with_prefix_sum(
        counts, "upload_seq", F.col("record_count"), "offset", start
    )
    with_offsets = files.join(
        materialize(offsets.select("upload_seq", "offset")), "upload_seq"
    )
    return {feed: export_rows(with_offsets, feed) for feed in feeds}


def export_rows(files: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's records with lineage columns; `row_seq` starts after each file's `offset`."""
    lineage = {
        "offset": "row_seq",
        "file_name": "source_file",
        "modified_at": "arrived_at",
    }
    return (
        extract_records(files, feed, *lineage)
        .withColumn("offset", F.col("offset") + F.col("record_no"))
        .withColumnsRenamed(lineage)
        .drop("record_no")
    )


def _with_decoded_lines(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    csv_lines = F.when(F.isnotnull("feed"), parse_csv_lines("file_bytes"))
    workbook_feeds = [feed.name for feed in feeds if feed.is_workbook]
    if not workbook_feeds:
        return uploads.withColumn("lines", csv_lines)
    is_workbook = F.coalesce(F.col("feed").isin(workbook_feeds), F.lit(False))
    workbooks = uploads.where(is_workbook).withColumn(
        "lines", parse_workbook_lines("file_bytes")
    )
    return union_all(
        [workbooks, uploads.where(~is_workbook).withColumn("lines", csv_lines)]
    )


def _header_indices(header: Column, names: Column) -> Column:
    """Return the 0-based index of the first occurrence of each name in `header`."""
    return F.transform(
        names, lambda name: F.array_position(header, name).cast("int") - 1
    )
