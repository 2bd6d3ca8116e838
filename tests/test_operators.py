"""Test the generic operators against brute-force implementations in plain Python."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import make_df
from tiffinlake.operators import joins, numbering, ranking, rows
from tiffinlake.operators.components import connected_components
from tiffinlake.operators.cooccurrence import frequent_pairs
from tiffinlake.operators.intervals import FollowUp
from tiffinlake.operators.markov import reach_probabilities
from tiffinlake.operators.medians import exact_median
from tiffinlake.operators.sessions import sessions
from tiffinlake.operators.transitions import transitions

WINDOW_DURATION = timedelta(hours=1)
FOLLOW_UP = FollowUp(["key"], "anchor_at", "event_at", WINDOW_DURATION)


@pytest.fixture
def chance():
    return random.Random(7)


def make_boundary_timestamp(rng: random.Random, quarter_hours: int) -> datetime:
    """Return a random timestamp within a microsecond of a quarter hour, to test window bounds."""
    offset = timedelta(minutes=15 * rng.randrange(quarter_hours))
    return (
        datetime(2026, 3, 7, 20)
        + offset
        + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
    )


def test_first_and_last_per_key_ignore_input_order(spark):
    data = [("a", 2), ("a", 1), (None, 4), (None, 3), ("b", 5)]
    df = make_df(spark, data, "key string, seq int").repartition(3)
    assert_same_rows(
        rows.first_per_key(df, ["key"], ["seq"]), [("a", 1), (None, 3), ("b", 5)]
    )
    assert_same_rows(
        rows.last_per_key(df, ["key"], ["seq"]), [("a", 2), (None, 4), ("b", 5)]
    )


@pytest.mark.parametrize("rows_per_task", [50, 5000])
def test_first_per_key_wide_handles_skewed_null_and_duplicate_keys(
    spark, chance, rows_per_task
):
    keys = [chance.choice(["hot", None, str(chance.randrange(90))]) for _ in range(600)]
    data = [(key, n % 2, -n, f"row {n}") for n, key in enumerate(keys)] * 2
    df = make_df(spark, data, "key string, feed int, seq int, note string").repartition(
        3
    )
    result = rows.first_per_key_wide(df, ["key"], ["feed", "seq"], rows_per_task)
    descending = sorted(data, key=lambda row: row[1:3], reverse=True)
    assert_same_rows(result, list({row[0]: row for row in descending}.values()))
    assert result.rdd.getNumPartitions() == len(data) // rows_per_task + 1


def test_first_per_key_wide_handles_empty_input(spark):
    assert rows.first_per_key_wide(spark.range(0), ["id"], ["id"]).collect() == []


def test_split_to_rows_keeps_empty_strings_and_drops_null_lists(spark):
    df = make_df(spark, [(1, "a,\tb ,"), (2, None)], "id int, items string")
    assert_same_rows(rows.split_to_rows(df, "items"), [(1, "a"), (1, "b"), (1, "")])


def test_joins_are_null_safe(spark):
    left = make_df(spark, [("a",), ("a",), ("",), (None,)], "key string")
    right = make_df(spark, [("a", 1), (None, 2), ("b", 3)], "key string, value int")
    matched = [("a", 1), ("a", 1), (None, 2)]
    assert_same_rows(joins.lookup(left, right, ["key"]), [*matched, ("", None)])
    assert_same_rows(joins.inner_lookup(left, right, ["key"]), matched)
    assert_same_rows(joins.semi_join(right, left, ["key"]), [("a", 1), (None, 2)])
    assert_same_rows(joins.lacking_keys(left, right, ["key"]), [("",)])
    totals = joins.with_group_aggregates(left, ["key"], F.count("*").alias("rows"))
    assert_same_rows(totals, [("a", 2), ("a", 2), ("", 1), (None, 1)])


@pytest.mark.parametrize(
    ("start", "above"), [(0, None), (40, None), (0, -7), (0, 1500), (0, 10**17)]
)
def test_row_numbers_are_consecutive_for_sparse_and_dense_positions(
    spark, chance, start, above
):
    sparse = {
        chance.randrange(-(2**63), 2**63)
        for _ in range(2 * numbering.MAX_DRIVER_BLOCKS)
    }
    positions = [*sparse, *chance.sample(range(-300, 300), 500), -(2**63), 2**63 - 1]
    df = make_df(spark, zip(positions), "position bigint").repartition(5)
    numbered = enumerate(sorted(positions), start)
    expected = [(pos, n) for n, pos in numbered if above is None or n > above]
    assert_same_rows(numbering.number_rows(df, "position", "n", start, above), expected)


def test_with_prefix_sum(spark, chance):
    positions = sorted(chance.sample(range(-(10**6), 10**6), 99))
    data = [(pos, chance.randrange(4)) for pos in positions]
    df = make_df(spark, data, "position bigint, weight bigint").repartition(3)
    prefix_sums = accumulate((weight for _, weight in data), initial=5)
    result = numbering.with_prefix_sum(
        df, "position", F.col("weight"), "before", start=5
    )
    assert_same_rows(
        result, [(*row, prefix_sum) for row, prefix_sum in zip(data, prefix_sums)]
    )


class TestFollowUp:
    @pytest.fixture(autouse=True)
    def sides(self, spark, chance):
        self.anchor_rows = [
            (
                chance.choice("aab"),
                chance.choice("xyz"),
                make_boundary_timestamp(chance, 150),
            )
            for _ in range(120)
        ]
        self.event_rows = [
            (chance.choice("aac"), make_boundary_timestamp(chance, 150))
            for _ in range(90)
        ] * 2
        anchor_schema = "key string, kind string, anchor_at timestamp_ntz"
        self.anchors = make_df(spark, self.anchor_rows, anchor_schema)
        self.events = make_df(
            spark, self.event_rows, "key string, event_at timestamp_ntz"
        )
        self.pairs = [
            (key, kind, anchor_at, event_at)
            for key, kind, anchor_at in self.anchor_rows
            for event_key, event_at in self.event_rows
            if key == event_key and anchor_at <= event_at <= anchor_at + WINDOW_DURATION
        ]

    @pytest.mark.parametrize("strip_size", [256, 2])
    def test_pairs(self, strip_size):
        assert {timedelta(0), WINDOW_DURATION} <= {
            pair[3] - pair[2] for pair in self.pairs
        }
        assert_same_rows(
            FOLLOW_UP.pairs(self.anchors, self.events, strip_size), self.pairs
        )

    @pytest.mark.parametrize("strictly_later", [False, True])
    def test_mark_followed(self, strictly_later):
        followed = {
            pair[:3] for pair in self.pairs if not strictly_later or pair[3] > pair[2]
        }
        result = FOLLOW_UP.mark_followed(
            self.anchors, self.events, "followed", strictly_later
        )
        assert_same_rows(result, [(*row, row in followed) for row in self.anchor_rows])

    def test_mark_preceded(self):
        expected = []
        for key, event_at in self.event_rows:
            matches = [
                pair for pair in self.pairs if (pair[0], pair[3]) == (key, event_at)
            ]
            latest = max((pair[2] for pair in matches), default=None)
            expected.append((key, event_at, latest, len({pair[1] for pair in matches})))
        result = FOLLOW_UP.mark_preceded(self.anchors, self.events, "kind", "kinds")
        assert_same_rows(result, expected)

    def test_tally_followers(self):
        event_times = defaultdict(set)
        for key, kind, _, event_at in self.pairs:
            event_times[key, kind, event_at.date(), event_at.hour].add(event_at)
        hourly = (
            FOLLOW_UP.tally_followers(self.anchors, self.events, "kind")
            .groupBy("key", "kind", F.to_date("first_event"), F.hour("first_event"))
            .agg(F.min("first_event"), F.sum("event_times"))
        )
        assert_same_rows(
            hourly, [(*bucket, min(ts), len(ts)) for bucket, ts in event_times.items()]
        )


def test_sessions_split_only_when_inactivity_gap_is_exceeded(spark, chance):
    events = sorted(
        (
            chance.choice(["busy"] * 12 + ["a", "b", "c"]),
            make_boundary_timestamp(chance, 900),
            chance.randrange(9),
        )
        for _ in range(5000)
    )
    groups = []
    for key, ts, shop in events:
        if (
            not groups
            or groups[-1][0] != key
            or ts - groups[-1][1][-1] > WINDOW_DURATION
        ):
            groups.append((key, [], set()))
        groups[-1][1].append(ts)
        groups[-1][2].add(shop)
    expected = [
        (key, ts[0], ts[-1], len(ts), len(shops - {0})) for key, ts, shops in groups
    ]

    data = [(key, ts, shop or None, 1) for key, ts, shop in events]
    df = make_df(spark, data, "key string, at timestamp_ntz, shop int, events int")
    assert_same_rows(
        sessions(df, ["key"], "at", WINDOW_DURATION, {"events": F.sum}, "shop"),
        expected,
    )


def test_transitions_span_time_buckets_and_position_blocks(spark, chance):
    choice = chance.choice
    hot_ts = make_boundary_timestamp(chance, 300)
    events = sorted(
        (
            choice("ab"),
            choice([hot_ts, make_boundary_timestamp(chance, 300)]),
            seq,
            choice("xyz"),
        )
        for seq in chance.sample(range(-200_000, 200_000), 400)
    )
    expected = Counter()
    for (key, ts, _, step), next_event in zip(events, [*events[1:], None]):
        has_next = (
            next_event
            and next_event[0] == key
            and next_event[1] - ts <= WINDOW_DURATION
        )
        expected[key, step, next_event[3] if has_next else None] += 1
    df = make_df(spark, events, "key string, at timestamp_ntz, seq bigint, step string")
    transitions_df = transitions(df, ["key"], "at", "seq", "step", WINDOW_DURATION)
    totals = transitions_df.groupBy("key", "step", "next_step").sum("event_count")
    assert_same_rows(
        totals, [(*transition, count) for transition, count in expected.items()]
    )


def test_reach_probabilities_match_markov_chain_solution(spark, chance):
    steps = ["a", "b", "c", "goal"]
    counts = np.array([[chance.randrange(1, 9) for _ in range(5)] for _ in steps])
    data = [
        ("open", step, target, int(counts[i, j]))
        for i, step in enumerate(steps)
        for j, target in enumerate([*steps, None])
    ]
    data += [
        ("closed", "a", "a", 5),
        ("closed", "a", None, 1),
        ("closed", "goal", "a", 2),
    ]
    probs = counts / counts.sum(axis=1, keepdims=True)
    solution = [*np.linalg.solve(np.eye(3) - probs[:3, :3], probs[:3, 3]).tolist(), 1.0]

    df = make_df(
        spark, data, "key string, step string, next_step string, event_count bigint"
    )
    result = reach_probabilities(df, "key", "step", steps, "goal").collect()
    expected = [
        ("open", *row) for row in zip(steps, counts.sum(axis=1).tolist(), solution)
    ]
    assert_same_rows(
        result, [*expected, ("closed", "a", 6, 0.0), ("closed", "goal", 2, 1.0)]
    )
    assert ("closed", "a", 6, 0.0) in result


def test_exact_median(spark, chance):
    pools = [
        [0.0, -0.0, 1.0],
        [1 + step * 1e-12 for step in range(9)],
        [-1e300, -2.5, 3.0, 1e300],
    ]
    groups = {key: chance.choices(pools[key % 3], k=key + 1) for key in range(24)}
    groups[None] = [1.0, 2.0]
    data = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = make_df(spark, [*data, (99, None)], "key int, value double")
    result = dict(exact_median(df, ["key"], "value", "median").collect())
    assert result == {key: statistics.median(group) for key, group in groups.items()}


def test_rankings_by_count(spark, chance):
    members = [
        (chance.choice(["a", None]), member, chance.randrange(5))
        for member in range(200)
    ]
    df = make_df(spark, members, "key string, member int, votes bigint")
    ranks = {
        row: 1 + sum(k == row[0] and v > row[2] for k, _, v in members)
        for row in members
    }
    ranked = ranking.rank_by_count(df, ["key"], "votes", "rank")
    assert_same_rows(ranked, [(*row, rank) for row, rank in ranks.items()])

    numbered = ranking.number_by_count(
        df, ["key"], "votes", "member", "place"
    ).collect()
    for key in ("a", None):
        group = sorted(
            (row for row in numbered if row.key == key), key=lambda row: row.place
        )
        assert [row.place for row in group] == list(range(1, len(group) + 1))
        assert [row.votes for row in group] == sorted(
            (v for k, _, v in members if k == key)
        )[::-1]


def test_connected_components_handles_long_chains_stars_and_cycles(spark, chance):
    nodes = chance.sample(range(1000), 160)
    chain = nodes[:100]
    star = nodes[100:150]
    cycle = nodes[150:158]
    isolated = nodes[158:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1]),
        (isolated[0], None),
        (None, isolated[1]),
        (None, None),
    ]
    components = [chain, star, cycle, isolated[:1], isolated[1:]]
    result = connected_components(make_df(spark, edges * 2, "a int, b int"), "a", "b")
    assert_same_rows(
        result, [(node, min(members)) for members in components for node in members]
    )


@pytest.mark.parametrize(("least", "large_basket"), [(3, 256), (3, 4), (1, 4), (2, 1)])
def test_frequent_pairs_are_exact_at_any_large_basket_threshold(
    spark, chance, least, large_basket
):
    baskets = [
        chance.sample(range(40), size) for size in [40, 25, 25, 12, 9, *[3] * 60, 1]
    ]
    support = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    data = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = frequent_pairs(
        make_df(spark, data, "basket int, item int"), least, large_basket
    )
    assert_same_rows(
        result, [(*pair, count) for pair, count in support.items() if count >= least]
    )
