"""Interval joins between anchors and the events that follow them on the same key within a span.

Time is bucketed into slots as long as the span, so an anchor can only match in its own slot or the
next. The slot is part of every shuffle key, which distributes a hot key by time. Only `pairs`
produces anchor-event pairs; the other operations run in time linear in the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.functions.numbers import zero_if_null
from tiffinlake.functions.times import time_bucket
from tiffinlake.operators.joins import lookup
from tiffinlake.operators.rows import union_all
from tiffinlake.operators.running import MAX, MIN, SUM, with_running_totals
from tiffinlake.storage.scratch import materialize

_OPENS, _EVENT, _CLOSES = 1, 0, -1

# Length of the time range that a single task sorts for one key.
_BUCKET_DURATION = timedelta(minutes=1)


@dataclass(frozen=True)
class FollowUp:
    """Match each anchor to events with equal `keys` that occur 0 to `span` later, inclusive.

    Event keys and times must not be null. Anchors and events must share only the key columns.
    """

    keys: Sequence[str]
    anchor_time: str
    event_time: str
    span: timedelta

    def also_by(self, key: str) -> "FollowUp":
        """Return a copy of this rule with an additional join key."""
        return replace(self, keys=(*self.keys, key))

    def mark_followed(
        self,
        anchors: DataFrame,
        events: DataFrame,
        flag_col: str,
        strictly_later: bool = False,
    ) -> DataFrame:
        """Add the boolean `flag_col` to each anchor, indicating whether any event follows it.

        Only the last event in the anchor's slot and the first in the next slot need checking.
        """
        event_time = F.col(self.event_time)
        anchor_time = F.col(self.anchor_time)
        event_bounds = (
            self._in_two_slots(events, self.event_time, step=-1)
            .groupBy(*self._cell)
            .agg(
                F.max(F.when(~F.col("_carried"), event_time)).alias("_last_here"),
                F.min(F.when(F.col("_carried"), event_time)).alias("_first_next"),
            )
        )
        last_in_slot = F.col("_last_here")
        in_own_slot = (
            last_in_slot > anchor_time
            if strictly_later
            else last_in_slot >= anchor_time
        )
        in_next_slot = F.col("_first_next") <= anchor_time + self.span
        return (
            lookup(
                self._in_own_slot(anchors, self.anchor_time), event_bounds, self._cell
            )
            .withColumn(flag_col, F.coalesce(in_own_slot | in_next_slot, F.lit(False)))
            .drop("_slot", "_last_here", "_first_next")
        )

    def followed(self, anchors: DataFrame, events: DataFrame) -> DataFrame:
        """Return anchors with a matching event. The rest never affect this class's results."""
        return (
            self.mark_followed(anchors, events, "_followed")
            .where("_followed")
            .drop("_followed")
        )

    def pairs(
        self, anchors: DataFrame, events: DataFrame, events_per_salt: int = 256
    ) -> DataFrame:
        """Return one row per matching anchor-event pair, with the columns of both.

        A skewed slot produces far more rows than it contains, which Spark's skew handling cannot
        predict. The join is therefore salted, with about `events_per_salt` events per salt value.
        """
        slotted_events = materialize(self._in_own_slot(events, self.event_time))
        salt_counts = slotted_events.groupBy(*self._cell).agg(
            F.ceil(F.count("*") / events_per_salt).alias("_strips")
        )
        skewed_slots = materialize(salt_counts.where("_strips > 1"))
        num_salts = F.coalesce("_strips", F.lit(1))
        salted_events = lookup(slotted_events, skewed_slots, self._cell).withColumn(
            "_strip", F.pmod(F.xxhash64(*events.columns), num_salts)
        )
        slotted_anchors = self._in_two_slots(anchors, self.anchor_time, step=1)
        replicated_anchors = lookup(
            slotted_anchors, skewed_slots, self._cell
        ).withColumn("_strip", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        anchor_time = F.col(self.anchor_time)
        return (
            replicated_anchors.join(salted_events, [*self._cell, "_strip"])
            .where(F.col(self.event_time).between(anchor_time, anchor_time + self.span))
            .drop("_slot", "_carried", "_strip", "_strips")
        )

    def mark_preceded(
        self, anchors: DataFrame, events: DataFrame, group_col: str, count_col: str
    ) -> DataFrame:
        """Add the latest matching anchor time to each event, or null if there is no match.

        `count_col` holds the number of distinct `group_col` values among the matching anchors.
        """
        anchor_time = F.col(self.anchor_time)
        anchor_points = self._in_two_slots(
            anchors.select(*self.keys, anchor_time).distinct(), self.anchor_time, step=1
        ).withColumns({"_at": anchor_time, "_step": F.lit(_OPENS)})
        timeline = union_all(
            [self._timeline(anchors, events, group_col), anchor_points]
        )
        running_aggs = {
            count_col: (SUM, F.when(F.isnotnull("_stretch"), F.col("_step"))),
            self.anchor_time: (MAX, anchor_time),
        }
        bucket = time_bucket("_at", _BUCKET_DURATION)
        matches = (
            with_running_totals(
                timeline, self._cell, bucket, ["_at", F.desc("_step")], running_aggs
            )
            .where((F.col("_step") == _EVENT) & (F.col(count_col) > 0))
            .select(*self.keys, self.event_time, self.anchor_time, count_col)
        )
        joined = lookup(events, matches, [*self.keys, self.event_time])
        return joined.withColumn(count_col, zero_if_null(count_col))

    def tally_followers(
        self, anchors: DataFrame, events: DataFrame, group_col: str
    ) -> DataFrame:
        """Count the distinct event times that follow any anchor, per key and `group_col`.

        Returns one row per covered interval that has events: the keys, `group_col`, `first_event`
        and `event_times`. A group's intervals never overlap or cross a slot boundary, so the
        counts can be summed.
        """
        running_aggs = {
            "_later": (SUM, F.isnotnull(self.event_time).cast("int")),
            "_next": (MIN, F.col(self.event_time)),
        }
        timeline = self._timeline(anchors, events, group_col)
        reverse_order = [F.desc("_at"), "_step"]
        bucket = -time_bucket("_at", _BUCKET_DURATION)
        with_totals = with_running_totals(
            timeline, self._cell, bucket, reverse_order, running_aggs
        )
        return (
            with_totals.where(F.col("_step") != _EVENT)
            .groupBy(*self._cell, group_col, "_stretch")
            .agg(
                F.min("_next").alias("first_event"),
                F.sum(F.col("_step") * F.col("_later")).alias("event_times"),
            )
            .where(F.col("event_times") > 0)
            .drop("_slot", "_stretch")
        )

    @property
    def _cell(self) -> list[str]:
        return [*self.keys, "_slot"]

    def _in_own_slot(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn("_slot", time_bucket(time_col, self.span))

    def _in_two_slots(self, df: DataFrame, time_col: str, step: int) -> DataFrame:
        """Assign each row to its slot and add a copy, flagged `_carried`, `step` slots away."""
        return (
            self._in_own_slot(df, time_col)
            .withColumn("_carried", F.explode(F.lit([False, True])))
            .withColumn("_slot", F.col("_slot") + F.col("_carried").cast("int") * step)
        )

    def _timeline(
        self, anchors: DataFrame, events: DataFrame, group_col: str
    ) -> DataFrame:
        """Return each slot's distinct event times and the endpoints of each group's intervals.

        A group covers at most two intervals per slot: one at the start, from its last anchor in
        the previous slot, and one at the end, from its first anchor in the current slot.
        """
        anchor_time = F.col(self.anchor_time)
        prev_anchor = F.col("_earlier")
        first_anchor = F.col("_own")
        anchor_bounds = (
            self._in_two_slots(anchors, self.anchor_time, step=1)
            .groupBy(*self._cell, group_col)
            .agg(
                F.max(F.when(F.col("_carried"), anchor_time)).alias("_earlier"),
                F.min(F.when(~F.col("_carried"), anchor_time)).alias("_own"),
            )
        )
        is_disjoint = F.coalesce(prev_anchor + self.span < first_anchor, F.lit(True))
        endpoints = F.array(
            *(
                F.struct(
                    ts.alias("_at"),
                    F.lit(step).alias("_step"),
                    F.lit(interval_id).alias("_stretch"),
                )
                for ts, step, interval_id in (
                    (F.when(is_disjoint, prev_anchor), _OPENS, 0),
                    (F.when(is_disjoint, prev_anchor + self.span), _CLOSES, 0),
                    (
                        F.when(is_disjoint, first_anchor).otherwise(prev_anchor),
                        _OPENS,
                        1,
                    ),
                    (first_anchor + self.span, _CLOSES, 1),
                )
            )
        )
        interval_points = anchor_bounds.select(
            *self._cell, group_col, F.inline(endpoints)
        ).where(F.isnotnull("_at"))
        event_times = events.select(*self.keys, self.event_time).distinct()
        event_points = self._in_own_slot(event_times, self.event_time).withColumns(
            {"_at": F.col(self.event_time), "_step": F.lit(_EVENT)}
        )
        return union_all([interval_points, event_points])
