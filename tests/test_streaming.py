"""Test that streams match batch results despite out-of-order rows, restarts and a replay."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.plain_files import drop
from tests.samples import make_edge_case_rows, make_csv_bytes, write_feed
from tiffinlake.plans import tables_sql
from tiffinlake.plans.intake import upload_outcomes
from tiffinlake.plans.tables import dim_restaurants
from tiffinlake.sources.exports import stream_exports
from tiffinlake.sources.feeds import (
    APP_FUNNEL,
    APP_ORDERS,
    CAMPAIGN_REPORTS,
    CHAT_FUNNEL,
    CHAT_ORDERS,
)
from tiffinlake.storage.folders import FileSystem
from tiffinlake.storage.warehouse import Warehouse
from tiffinlake.streaming import conversions, events, files, orders


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def catch_up(spark, landing, warehouse):
    """Start a job as if in a new process and wait until it has consumed all available input."""

    def run(job) -> None:
        streams = stream_exports(spark, str(landing))
        job(streams, Warehouse(spark, warehouse.root)).awaitTermination()

    return run


@pytest.fixture
def consume(landing, catch_up, monkeypatch):
    """Run a job over three batches. The second fails once, right after its first write."""
    original_create_text = FileSystem.create_text

    def create_text_and_fail(fs: FileSystem, marker_path: str, content: str) -> None:
        original_create_text(fs, marker_path, content)
        raise RuntimeError("planned failure")

    def run(job, *feeds) -> None:
        for batch in range(3):
            for feed in feeds:
                write_feed(
                    landing,
                    feed,
                    make_edge_case_rows(feed, 600)[batch::3],
                    part=str(batch),
                )
            if batch == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(FileSystem, "create_text", create_text_and_fail)
                    with pytest.raises(
                        StreamingQueryException, match="planned failure"
                    ):
                        catch_up(job)
            catch_up(job)
        catch_up(job)

    return run


def test_app_events(consume, landing, warehouse):
    consume(events.ingest_app_events, APP_FUNNEL)
    expected = fetch_sql_rows(landing, tables_sql.APP_EVENTS)
    assert_same_rows(warehouse.read(events.LIVE_APP_EVENTS), expected)
    assert len(warehouse.parts(events.LIVE_APP_EVENTS)) == 3


def test_chat_events(spark, consume, landing, warehouse):
    for feed in (CHAT_ORDERS, APP_ORDERS):
        write_feed(landing, feed, make_edge_case_rows(feed, 5))
    dim_restaurants(spark, str(landing), warehouse.root)
    consume(events.ingest_chat_events, CHAT_FUNNEL)
    expected = fetch_sql_rows(landing, tables_sql.CHAT_EVENTS)
    assert_same_rows(warehouse.read(events.LIVE_CHAT_EVENTS), expected)


def test_funnel_conversion(consume, landing, warehouse):
    consume(events.track_funnel_conversion, APP_FUNNEL)
    expected = fetch_sql_rows(landing, tables_sql.AGG_FUNNEL_CONVERSION)
    assert_same_rows(warehouse.read(events.LIVE_FUNNEL_CONVERSION), expected)


def test_platform_daily(consume, landing, warehouse):
    consume(orders.track_platform_daily, CHAT_ORDERS, APP_ORDERS)
    expected = fetch_sql_rows(landing, tables_sql.AGG_PLATFORM_DAILY)
    assert_same_rows(warehouse.read(orders.LIVE_PLATFORM_DAILY), expected)
    offset_log = Path(
        warehouse.root, "_streams", orders.LIVE_PLATFORM_DAILY, "offsets", "0"
    )
    assert "RocksDBStateStoreProvider" in offset_log.read_text()


def test_daily_row_is_deleted_when_its_only_order_changes_date(
    catch_up, landing, warehouse
):
    write_feed(landing, APP_ORDERS, [{"order_id": "SWYO1", "created": "2026-01-05"}])
    catch_up(orders.track_platform_daily)
    write_feed(
        landing, CHAT_ORDERS, [{"pos_order_id": "SWYO1", "created": "2026-02-05"}]
    )
    catch_up(orders.track_platform_daily)
    (daily_row,) = warehouse.read(orders.LIVE_PLATFORM_DAILY).collect()
    assert (daily_row.order_date.month, daily_row.order_count) == (2, 1)


def test_campaign_conversions(consume, landing, warehouse):
    for feed in (CHAT_ORDERS, APP_ORDERS):
        write_feed(landing, feed, [])
    consume(conversions.track_campaign_conversions, CAMPAIGN_REPORTS, CHAT_FUNNEL)
    query = f"SELECT campaign_id, mobile_number, ordered_at FROM ({tables_sql.reads_with_orders()})"
    order_times = defaultdict(set)
    for campaign, phone, ordered_at in fetch_sql_rows(landing, query):
        order_times[campaign, phone].add(ordered_at)
    expected = [
        (*recipient, min(times), len(times)) for recipient, times in order_times.items()
    ]
    assert_same_rows(warehouse.read(conversions.LIVE_CONVERSIONS), expected)


@pytest.mark.parametrize("step", [1, -1], ids=["read-first", "order-first"])
def test_conversion_matches_across_weeks_in_any_arrival_order(
    catch_up, landing, warehouse, step
):
    # The phone number is synthetic.
    read = {
        "campaign_id": "C1",
        "mobile_number": "5550100200",
        "read_time": "2026-01-11 23:00",
    }
    order = {
        "event_action": "ORDER",
        "customer_number": "5550100200",
        "event_time": "2026-01-12",
    }
    for feed, row in [(CAMPAIGN_REPORTS, read), (CHAT_FUNNEL, order)][::step]:
        write_feed(landing, feed, [row])
        catch_up(conversions.track_campaign_conversions)
    assert warehouse.read(conversions.LIVE_CONVERSIONS).first().order_times == 1


def test_batch_does_not_rewrite_conversions_of_other_campaigns(
    catch_up, landing, warehouse
):
    def ingest_conversion(campaign: str, phone: str) -> set[str]:
        read = {
            "campaign_id": campaign,
            "mobile_number": phone,
            "read_time": "2026-01-05",
        }
        order = {
            "event_action": "ORDER",
            "customer_number": phone,
            "event_time": "2026-01-05",
        }
        write_feed(landing, CAMPAIGN_REPORTS, [read], part=campaign)
        write_feed(landing, CHAT_FUNNEL, [order], part=campaign)
        catch_up(conversions.track_campaign_conversions)
        return set(warehouse.parts(conversions.LIVE_CONVERSIONS).values())

    # The phone numbers are synthetic.
    assert (
        set()
        < ingest_conversion("C1", "5550100200")
        < ingest_conversion("C2", "5550100201")
    )


def test_drop_folder_files_are_ingested_once_and_replaced_by_corrections(
    landing, warehouse
):
    def make_views_csv(*shops: str) -> bytes:
        view = {"event_action": "PDP", "event_time": "2026-01-05 10:00:00,5"}
        return make_csv_bytes(APP_FUNNEL, [view | {"shop_id": shop} for shop in shops])

    def ingest_and_get_shops() -> str:
        files.start_drop_folder_stream(warehouse, str(landing)).awaitTermination()
        rows = (
            warehouse.read(events.LIVE_APP_EVENTS)
            .select("row_seq", "shop_id")
            .collect()
        )
        assert len(dict(rows)) == len(rows)
        return "".join(shop for _, shop in sorted(rows))

    # The malformed file is synthetic.
    drop(landing, "funnelanalysis_cut.csv", b'"cut off', second=0)
    drop(landing, "funnelanalysis 1.csv", make_views_csv("a", "b"), second=0)
    drop(landing, "funnelanalysis 2.csv", make_views_csv("c", "d"), second=0)
    assert ingest_and_get_shops() == "abcd"
    drop(landing, "funnelanalysis_cut.csv", make_views_csv("e"), second=1)
    drop(landing, "funnelanalysis 1.csv", make_views_csv("f"), second=2)
    assert ingest_and_get_shops() == ingest_and_get_shops() == "cdef"
    outcomes = upload_outcomes(warehouse, files.LIVE).select(
        "outcome", "stored_records"
    )
    current = [("current", 2), ("current", 1), ("current", 1)]
    assert_same_rows(outcomes, [("rejected", 0), ("replaced", 0), *current])
