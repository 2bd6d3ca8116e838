"""Sessionization of an event log, without putting all of a key's events in one task.

Sessions are first computed within periods of about a day, which finalizes nearly all of them. Only
those near a period boundary are then merged, which requires sorting just two rows per key and
period. A hot key, such as a phone shared at a shop counter, thus costs no more than many small keys.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.functions.times import time_bucket
from tiffinlake.operators.joins import lookup
from tiffinlake.storage.scratch import materialize

START, END = "session_start", "session_end"

_GAPS_PER_PERIOD = 48


def sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
    distinct_col: str,
) -> DataFrame:
    """Return one row per key and session; inactivity longer than `gap` ends a session.

    `measures` maps columns to aggregates that can be reapplied to their partial results, such as
    `F.sum` and `F.max`. `distinct_col` is replaced by its distinct count. The result has the keys,
    `session_start`, `session_end`, the measures and that count.
    """
    aggs = {START: F.min, END: F.max, **measures}
    agg_exprs = [agg(name).alias(name) for name, agg in aggs.items()]
    distinct_count = F.count_distinct(distinct_col).alias("_distinct")
    period = gap * _GAPS_PER_PERIOD

    # Events in the same slot are never more than `gap` apart, so they can be pre-aggregated.
    slot_aggregates = (
        events.withColumns({START: F.col(time_col), END: F.col(time_col)})
        .groupBy(*keys, time_bucket(time_col, gap).alias("_slot"), distinct_col)
        .agg(*agg_exprs)
        .withColumn("_period", time_bucket(START, period))
    )
    partial_keys = [*keys, "_period", "_piece"]
    partial_end = F.max(END).over(Window.partitionBy(*partial_keys))
    near_boundary = time_bucket(F.col("_piece") - gap, period) != time_bucket(
        partial_end + gap, period
    )
    partial_sessions = materialize(
        _with_session_start(slot_aggregates, [*keys, "_period"], gap, "_piece")
        .withColumn("_open", near_boundary)
        .groupBy(
            *partial_keys,
            "_open",
            F.when(F.col("_open"), F.col(distinct_col)).alias(distinct_col)
        )
        .agg(*agg_exprs, distinct_count)
    )

    open_sessions = partial_sessions.where("_open")
    intervals = open_sessions.groupBy(*keys, "_piece").agg(*agg_exprs[:2])
    session_mapping = _with_session_start(intervals, keys, gap, "_session").drop(
        START, END
    )
    merged_sessions = (
        lookup(open_sessions, session_mapping, [*keys, "_piece"])
        .groupBy(*keys, "_session")
        .agg(*agg_exprs, distinct_count)
    )
    output_cols = [*keys, START, END, *measures, F.col("_distinct").alias(distinct_col)]
    return (
        partial_sessions.where("NOT _open")
        .select(*output_cols)
        .union(merged_sessions.select(*output_cols))
    )


def _with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, output_col: str
) -> DataFrame:
    """Add each interval's session start time. Intervals at most `gap` apart share a session."""
    window = Window.partitionBy(*keys).orderBy(START)
    prev_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_session_start = F.when(
        prev_end.isNull() | (F.col(START) > prev_end + gap), F.col(START)
    )
    return intervals.withColumn(output_col, new_session_start).withColumn(
        output_col, F.max(output_col).over(window)
    )
