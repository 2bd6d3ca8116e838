"""Readers for raw feeds stored as Parquet tables, one `<feed>.parquet` per feed in a folder."""

import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tiffinlake.functions.text import cell
from tiffinlake.session import empty_frame
from tiffinlake.sources.feeds import Feed, MissingColumnsError, MissingFeedError
from tiffinlake.storage.folders import FileSystem

log = logging.getLogger(__name__)


class Exports:
    """Lazily loaded raw DataFrames, keyed by feed: `exports[CHAT_ORDERS]`."""

    def __init__(self, read: Callable[[Feed], DataFrame]) -> None:
        self._read = cache(read)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._read(feed)

    @classmethod
    def empty(cls, spark: SparkSession) -> "Exports":
        """Create exports in which every feed has its declared schema and no rows."""
        return cls(lambda feed: empty_frame(spark, feed.schema))

    def where(self, condition: Column) -> "Exports":
        """Filter every feed by a condition on its lineage columns."""
        return Exports(lambda feed: self[feed].where(condition))


def open_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Open the export tables in `data_dir` for batch reads."""
    return Exports(partial(read_export, spark, data_dir))


def stream_exports(
    spark: SparkSession, data_dir: str, max_bytes_per_batch: int | None = None
) -> Exports:
    """Open each feed as a stream of the files that land in its export table's folder."""

    def read_stream(feed: Feed) -> DataFrame:
        reader = stream_reader(spark, feed.schema, max_bytes_per_batch)
        return reader.parquet(f"{data_dir}/{feed.name}.parquet/*.parquet")

    return Exports(read_stream)


def stream_reader(
    spark: SparkSession, schema: str, max_bytes_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader with `maxFileAge` raised so that old files are not skipped."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader


def read_export(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's declared columns unchanged. A missing optional feed is treated as empty.

    If the feed sets `keeps_extra_cells`, any extra columns go into the `extra_cells` string map.
    """
    df = read_table(spark, data_dir, feed.name, None if feed.required else feed.schema)
    missing_cols = [name for name in feed.columns if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"{feed.name} lacks the columns {', '.join(missing_cols)}"
        )
    extra_cols = [
        name
        for name in df.columns
        if feed.keeps_extra_cells and name not in feed.columns
    ]
    if not extra_cols:
        return df.selectExpr(*feed.columns)
    escaped_names = (name.replace("`", "``") for name in extra_cols)
    values = F.array(
        *(cell(F.col(f"`{name}`").cast("string")) for name in escaped_names)
    )
    values_by_header = F.map_from_arrays(F.lit(extra_cols), values)
    extra_cells = F.map_filter(values_by_header, lambda _, value: value.isNotNull())
    return df.select(*feed.columns, extra_cells.alias("extra_cells"))


def read_table(
    spark: SparkSession, data_dir: str, name: str, fallback_schema: str | None = None
) -> DataFrame:
    """Read an input table. A missing table is treated as empty if `fallback_schema` is given."""
    path = f"{data_dir}/{name}.parquet"
    if FileSystem(spark, path).exists(path):
        return spark.read.parquet(path)
    if fallback_schema is None:
        raise MissingFeedError(f"{data_dir} holds no {name}")
    log.info("%s holds no %s; treating it as empty", data_dir, name)
    return empty_frame(spark, fallback_schema)
