"""Step-to-step transition counts from an event log.

Each key's events are sorted one time slot at a time, so a hot key is spread across many tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffinlake.functions.times import time_bucket
from tiffinlake.operators.numbering import position_block

# Slot duration used when finding successors, as a multiple of the gap. Longer slots replicate
# fewer rows across slot boundaries; shorter ones split a hot key further.
_GAPS_PER_SLOT = 2


def transitions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    position_col: str,
    step_col: str,
    gap: timedelta,
) -> DataFrame:
    """Count step transitions per key, ordering by `time_col` and then the unique `position_col`.

    Returns the keys, `step_col`, `next_step` and a partial `event_count` for the caller to sum.
    `next_step` is null if no event follows within `gap`.
    """
    partial_counts = _count_simultaneous_transitions(
        events, keys, time_col, position_col, step_col
    )
    slot_duration = gap * _GAPS_PER_SLOT
    own_slot = time_bucket(time_col, slot_duration)
    # Replicate rows just after a slot boundary into the previous slot as candidate successors.
    slots = F.sequence(time_bucket(F.col(time_col) - gap, slot_duration), own_slot)
    window = Window.partitionBy(*keys, "_slot", "_ends_run").orderBy(time_col, "_block")
    next_run_step = F.when(
        F.lead(time_col).over(window) <= F.col(time_col) + gap,
        F.lead("_first_step").over(window),
    )
    return (
        partial_counts.withColumns(
            {"_ends_run": F.isnull("next_step"), "_slot": F.explode(slots)}
        )
        .withColumn("next_step", F.coalesce("next_step", next_run_step))
        .where(F.col("_slot") == own_slot)
        .select(*keys, step_col, "next_step", "event_count")
    )


def _count_simultaneous_transitions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    position_col: str,
    step_col: str,
) -> DataFrame:
    """Count transitions within each run: events sharing a key, time and bounded position block.

    Time slots cannot split a heavily duplicated event, so this pre-aggregates it to a few rows.
    """
    run_keys = [*keys, time_col, "_block"]
    window = Window.partitionBy(*run_keys).orderBy(position_col)
    return (
        events.withColumn("_block", position_block(position_col))
        .withColumns(
            {
                "_first_step": F.first(step_col).over(window),
                "next_step": F.lead(step_col).over(window),
            }
        )
        .groupBy(*run_keys, "_first_step", step_col, "next_step")
        .agg(F.count("*").alias("event_count"))
    )
