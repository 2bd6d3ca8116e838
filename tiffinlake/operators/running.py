"""Running aggregates per key, without sorting all of a key's rows in one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName
from tiffinlake.storage.scratch import materialize


class Total(NamedTuple):
    """An aggregate function and a function that merges two of its partial results."""

    of: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Total(F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right))
MIN = Total(F.min, F.least)
MAX = Total(F.max, F.greatest)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, tuple[Total, Column]],
) -> DataFrame:
    """Add a running aggregate per key, including the current row, for each entry in `totals`.

    Keys must not be null. Rows are ordered by `bucket`, then `order_by`. Aggregates are computed
    within each bucket and merged with those of earlier buckets, using one summary row per bucket.
    """
    values = {name: value for name, (_, value) in totals.items()}
    bucketed = materialize(df.withColumns({"_piece": bucket, **values}))
    bucket_keys = [*keys, "_piece"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggs = {name: agg for name, (agg, _) in totals.items()}
    preceding_totals = F.struct(
        *(agg.of(name).over(preceding_window).alias(name) for name, agg in aggs.items())
    )
    bucket_prefixes = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(agg.of(name).alias(name) for name, agg in aggs.items()))
        .select(*bucket_keys, preceding_totals.alias("_before"))
    )
    running_totals = {
        name: agg.combine(F.col("_before")[name], agg.of(name).over(running_window))
        for name, agg in aggs.items()
    }
    return (
        bucketed.join(bucket_prefixes, bucket_keys)
        .withColumns(running_totals)
        .drop("_piece", "_before")
    )
