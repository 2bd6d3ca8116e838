"""Helpers to union, filter, deduplicate and explode rows."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName
from tiffinlake.functions.text import strip
from tiffinlake.operators.joins import semi_join, lookup
from tiffinlake.storage.scratch import materialize

# Sort columns that give the file order of rows after `union_in_order`.
UNION_ORDER = ("feed_rank", "row_seq")

# Up to this many partitions, Spark writes a shuffle straight to disk instead of buffering it.
_UNBUFFERED_PARTITIONS = 200


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_in_order(*feeds: DataFrame) -> DataFrame:
    """Union feeds, recording their argument order in a zero-based `feed_rank` column."""
    return union_all(
        df.withColumn("feed_rank", F.lit(rank)) for rank, df in enumerate(feeds)
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the parsed `columns`.

    A plain filter is pushed below the projection that parses the column, so every retained row
    would be parsed twice. Exploding a one-element array blocks that predicate pushdown.
    """
    for name in columns:
        df = df.withColumn(name, F.explode(F.array(name))).where(F.isnotnull(name))
    return df


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark plans this as a group limit on both sides of the shuffle, so each task sends at most
    `limit` rows per key, even for hot keys. Null keys are grouped like any other value.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`.

    Unlike `min_by` over a struct, this lets unused columns be pruned down to the scan.
    """
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def first_per_key_wide(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_task: int = 50_000,
) -> DataFrame:
    """Like `first_per_key`, for rows too wide for a task to sort a whole input split.

    An eager first pass counts the rows per key. Rows are then shuffled unsorted into partitions of
    about `rows_per_task` rows. The partition count is capped at the larger of 200 and
    `spark.sql.shuffle.partitions`. A key exceeding `rows_per_task` sends only its first row.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    total_rows, max_key_rows = key_counts.select(F.sum("_rows"), F.max("_rows")).first()
    if total_rows and max_key_rows > rows_per_task:
        hot_keys = materialize(key_counts.where(F.col("_rows") > rows_per_task))
        sort_key = F.struct(*order_by)
        min_sort_keys = (
            semi_join(df, hot_keys, keys)
            .groupBy(*keys)
            .agg(F.min(sort_key).alias("_first"))
        )
        joined = lookup(df, materialize(min_sort_keys), keys)
        df = joined.where(F.isnull("_first") | (sort_key == F.col("_first"))).drop(
            "_first"
        )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        (total_rows or 0) // rows_per_task + 1,
        max(shuffle_partitions, _UNBUFFERED_PARTITIONS),
    )
    return first_per_key(df.repartition(num_partitions, *keys), keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row according to `order_by`."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def split_to_rows(df: DataFrame, column: str, separator: str = ",") -> DataFrame:
    """Explode a delimited string into one row per stripped value; `separator` is a regex."""
    exploded = df.withColumn(column, F.explode(F.split(column, separator)))
    return exploded.withColumn(column, strip(column))
