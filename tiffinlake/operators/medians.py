"""Exact medians per group, without holding a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.operators.joins import inner_lookup

# Buckets per unit of log(1 + |value|), so values within a bucket differ by about 0.1%.
_BUCKET_RESOLUTION = 1024


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group that has finite values, with their median in `output_col`.

    A histogram locates the one or two buckets containing each group's median, and only their
    distinct values are sorted. Spark's built-in `median` keeps a whole group in one in-memory map.
    Reads `df` twice.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKET_RESOLUTION
    )
    values = df.where(F.isnotnull(value_col)).select(
        *keys, value_col, bucket.alias("_bucket")
    )
    bucket_keys = [*keys, "_bucket"]

    median_buckets = (
        values.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "_size": F.sum("count").over(Window.partitionBy(*keys)),
                "_before": _count_before(keys, "_bucket"),
            }
        )
        .where(_contains_median())
        .drop("count")
    )
    median_values = (
        inner_lookup(
            values.groupBy(*bucket_keys, value_col).count(), median_buckets, bucket_keys
        )
        .withColumn("_before", F.col("_before") + _count_before(bucket_keys, value_col))
        .where(_contains_median())
    )
    return median_values.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )


def _count_before(keys: Sequence[str], order_by: str) -> Column:
    return F.sum("count").over(Window.partitionBy(*keys).orderBy(order_by)) - F.col(
        "count"
    )


def _contains_median() -> Column:
    preceding_count = F.col("_before")
    group_size = F.col("_size")
    return (preceding_count * 2 <= group_size) & (
        (preceding_count + F.col("count")) * 2 >= group_size
    )
