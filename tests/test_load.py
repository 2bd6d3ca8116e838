"""Test the main load: restarts, editions, missing feeds and folder input. Phone numbers are synthetic."""

import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.compare import assert_same_rows
from tests.plain_files import drop
from tiffinlake.plans import incremental
from tiffinlake.plans.replays import platform_daily_late_refresh
from tiffinlake.plans.replays_sql import WAREHOUSE_LOAD_RESTART
from tiffinlake.plans.run_report import REPORT_TABLE
from tiffinlake.plans.tables import fact_campaigns
from tiffinlake.reports import customers
from tiffinlake.reports.feed_quality import funnel_reject_counts
from tiffinlake.sources.feeds import (
    APP_FUNNEL,
    APP_ORDERS,
    CAMPAIGN_REPORTS,
    CHAT_FUNNEL,
    CHAT_ORDERS,
)
from tiffinlake.star.tables import get_extra_column
from tiffinlake.storage.warehouse import Warehouse

ORDER = {
    "pos_order_id": "GFFW1",
    "created": "2026-01-05 12:00",
    "ondc_status": "canceled",
    "customer_contact": "5550100200",
    "provider_id": "S1",
    "seller_name": "Corner Cafe",
    "item_name": "Tea",
}


class SimulatedFailure(Exception):
    """Raised to simulate a failure that interrupts a run."""


def stop(*_):
    raise SimulatedFailure


def make_page_views(*shops: str) -> list[dict]:
    return [
        {"event_action": "PDP", "event_time": "2026-01-05", "shop_id": shop}
        for shop in shops
    ]


def collect_row_counts(summary) -> dict[str, int]:
    return dict(
        summary.where("platform = 'all'").select("table_name", "row_count").collect()
    )


def collect_row_and_shop_ids(warehouse: Warehouse) -> list[tuple]:
    return sorted(warehouse.read("fact_funnel").select("row_id", "shop_id").collect())


def test_cumulative_export_load_recovers_from_failure_before_checkpoint(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_load() -> list[int]:
        appended = incremental.app_funnel_incremental_load(
            spark, str(tmp_path), warehouse.root
        )
        return sorted(row.row_id for row in appended.collect())

    samples.write_feed(tmp_path, APP_FUNNEL, make_page_views("a", "shop_id", "b"))
    assert run_load() == [0, 1]
    samples.write_feed(tmp_path, APP_FUNNEL, make_page_views("a", "shop_id", "b", "c"))
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(incremental, "save_checkpoints", stop)
        run_load()
    samples.write_feed(
        tmp_path, APP_FUNNEL, make_page_views("a", "shop_id", "b", "c", "d")
    )
    assert run_load() == [2, 3]
    assert run_load() == []
    assert collect_row_and_shop_ids(warehouse) == list(enumerate("abcd"))


def test_every_campaign_is_reported_at_any_log_level(spark, tmp_path, warehouse):
    names = [f"offer{i}" for i in range(60)]
    messages = [{"source_file": f"{name}_report.csv"} for name in names]
    samples.write_feed(tmp_path, CAMPAIGN_REPORTS, messages)
    fact_campaigns(spark, str(tmp_path), warehouse.root)
    reported = warehouse.read(REPORT_TABLE).where("figure = 'campaign_name'")
    assert_same_rows(reported["subject", "amount"], [(name, 1.0) for name in names])
