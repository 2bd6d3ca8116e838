"""Test approximate aggregations and order probabilities against exact results."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.samples import write_feed
from tiffinlake.editions import CHAT_STAGES
from tiffinlake.plans.tables_sql import CHAT_EVENTS, FACT_ORDER_ITEMS, FACT_ORDERS
from tiffinlake.reports import estimates
from tiffinlake.reports.funnels_sql import BOTH_FUNNELS
from tiffinlake.reports.journeys import VISIT_GAP, funnel_order_probability
from tiffinlake.sources.feeds import APP_FUNNEL, CHAT_ORDERS


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_identified_events(data_dir: str, columns: str) -> list[tuple]:
    from_clause = f"FROM ({BOTH_FUNNELS}) WHERE customer_contact IS NOT NULL"
    return fetch_sql_rows(data_dir, f"SELECT customer_contact, {columns} {from_clause}")


def test_small_visitor_counts_are_exact(spark, data_dir):
    phones_by_key = defaultdict(list)
    for phone, shop, source in fetch_identified_events(
        data_dir, "shop_id, funnel_source"
    ):
        for channel in (source, "all") if shop else ():
            phones_by_key[shop, channel].append(phone)
    expected = [
        (*key, len(phones), len(set(phones))) for key, phones in phones_by_key.items()
    ]
    assert_same_rows(estimates.approx_shop_visitors(spark, data_dir), expected)


def test_small_rolling_counts_are_exact(spark, data_dir):
    events = fetch_identified_events(data_dir, "event_date")

    def count_active(day: date, window_days: int) -> int:
        return len(
            {
                phone
                for phone, event_day in events
                if 0 <= (day - event_day).days < window_days
            }
        )

    counts = Counter(day for _, day in events)
    expected = [
        (
            day,
            counts[day],
            count_active(day, 1),
            count_active(day, 7),
            count_active(day, 28),
        )
        for day in counts
    ]
    assert_same_rows(
        estimates.approx_rolling_active_customers(spark, data_dir), expected
    )


def test_large_counts_are_within_tolerance_and_ignore_duplicates(spark, tmp_path):
    # The phone numbers are synthetic.
    events = [
        {
            "event_action": "ORDER",
            "event_time": str(date(2026, 1, 1) + timedelta(days=i % 3)),
            "customer_number": str(5_550_000_000 + i),
            "shop_id": "S1",
        }
        for i in range(120_000)
    ]

    def estimate_counts() -> list[int]:
        visitors = estimates.approx_shop_visitors(spark, str(tmp_path)).first().visitors
        last_day = max(
            estimates.approx_rolling_active_customers(spark, str(tmp_path)).collect()
        )
        return [visitors, last_day.active_1d, last_day.active_7d]

    write_feed(tmp_path, APP_FUNNEL, events)
    initial_counts = estimate_counts()
    assert initial_counts == pytest.approx([120_000, 40_000, 120_000], rel=0.05)
    write_feed(tmp_path, APP_FUNNEL, events[::-2], part="repeats")
    assert estimate_counts() == initial_counts


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for measure in ("order_value", "delivery_distance"):
        query = f"SELECT platform, {measure} FROM ({FACT_ORDERS}) WHERE {measure} IS NOT NULL"
        for platform, value in fetch_sql_rows(data_dir, query):
            groups[platform, measure].append(value)
    result = estimates.approx_order_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.value_count for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        values = np.array(groups[row[:2]])
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.002) * len(values) - 1


def test_quantile_error_is_bounded_beyond_sketch_capacity(spark, tmp_path):
    count = 20 * estimates.QUANTILE_ACCURACY
    values = np.random.default_rng(0).permutation(count).tolist()
    lines = (
        {"pos_order_id": f"GFFW{value}", "total_order_value": str(value)}
        for value in values
    )
    write_feed(tmp_path, CHAT_ORDERS, lines)
    (row,) = estimates.approx_order_quantiles(spark, str(tmp_path)).collect()
    rank_errors = [
        abs(row[name] + 1 - q * count) for name, q in estimates.QUANTILES.items()
    ]
    assert 1 <= max(rank_errors) <= 0.002 * count


def assert_frequent_products(
    spark, data_dir: str, items: list[tuple[str, str]]
) -> None:
    counts = Counter(items)
    totals = Counter(platform for platform, _ in items)
    result = {
        row[:2]: row
        for row in estimates.approx_frequent_products(spark, data_dir).collect()
    }
    assert result.keys() >= {
        key for key, n in counts.items() if n >= 0.005 * totals[key[0]]
    }
    for key, row in result.items():
        assert row.platform_items == totals[row.platform]
        assert counts[key] >= 0.004 * row.platform_items
        assert abs(row.item_count - counts[key]) <= 0.001 * row.platform_items


def test_frequent_products(spark, data_dir):
    items = fetch_sql_rows(
        data_dir, f"SELECT platform, product_name FROM ({FACT_ORDER_ITEMS})"
    )
    stripped = [(platform, name.strip()) for platform, name in items]
    assert_frequent_products(spark, data_dir, stripped)


def test_frequent_products_beyond_sketch_capacity(spark, tmp_path):
    names = [f"rare {n}" if n % 2 else f"common {n % 200}" for n in range(80_000)]
    write_feed(tmp_path, CHAT_ORDERS, ({"item_name": name} for name in names))
    assert_frequent_products(
        spark, str(tmp_path), [("unknown", name) for name in names]
    )


def test_order_probabilities_match_markov_chain_solution_per_shop(spark, data_dir):
    events = fetch_sql_rows(
        data_dir,
        f"""SELECT shop_id, customer_contact, timestamp, row_seq, action FROM ({CHAT_EVENTS})
        WHERE shop_id IS NOT NULL AND customer_contact IS NOT NULL ORDER BY ALL""",
    )
    actions = list(CHAT_STAGES)
    order_state = actions.index("ORDER")
    transitions = defaultdict(lambda: np.zeros((len(actions), len(actions) + 1)))
    for event, next_event in zip(events, [*events[1:], None]):
        same_visit = (
            next_event
            and next_event[:2] == event[:2]
            and next_event[2] - event[2] <= VISIT_GAP
        )
        transitions[event[0]][
            actions.index(event[4]), actions.index(next_event[4]) if same_visit else -1
        ] += 1

    expected = []
    for shop, counts in transitions.items():
        totals = counts.sum(axis=1)
        transition_matrix = counts[:, :-1] / np.maximum(totals, 1)[:, None]
        transition_matrix[order_state] = 0
        probs = np.linalg.solve(
            np.eye(len(actions)) - transition_matrix, np.eye(len(actions))[order_state]
        )
        rows = zip(actions, totals.astype(int).tolist(), probs.tolist())
        expected += [(shop, *row) for row in rows if row[1]]
    assert_same_rows(funnel_order_probability(spark, data_dir), expected)
