"""End-to-end CLI tests, from loading raw files to generating a report."""

import pytest

from tests.samples import make_csv_bytes
from tiffinlake.cli import main
from tiffinlake.sources.feeds import APP_FUNNEL, CHAT_ORDERS
from tiffinlake.streaming.events import LIVE_APP_EVENTS


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "fact_orders\n    Append one clean row per order" in capsys.readouterr().out


def test_load_run_stream_and_compact_end_to_end(spark, tmp_path, warehouse, capsys):
    raw_dir = tmp_path / "raw"
    report_dir = tmp_path / "report"
    raw_dir.mkdir()
    (raw_dir / "data.csv").write_bytes(
        make_csv_bytes(CHAT_ORDERS, [{"pos_order_id": "SWWA1"}])
    )
    events = [{"event_action": "PLP", "event_time": "2026-01-05 10:00:00,5"}] * 3
    (raw_dir / "funnelanalysis.csv").write_bytes(make_csv_bytes(APP_FUNNEL, events))

    main(
        [
            "--quiet",
            "load",
            str(raw_dir),
            "--from",
            "csv",
            "--warehouse",
            warehouse.root,
        ]
    )
    assert "agg_campaign_performance" in capsys.readouterr().out
    main(
        [
            "--quiet",
            "run",
            "app_funnel_daily",
            warehouse.root,
            "--output",
            str(report_dir),
        ]
    )
    assert spark.read.parquet(str(report_dir)).first().plp_views == 3

    main(
        [
            "--quiet",
            "stream",
            "drop-folder",
            str(raw_dir),
            "--warehouse",
            warehouse.root,
        ]
    )
    main(
        [
            "--quiet",
            "compact",
            LIVE_APP_EVENTS,
            "--newest-too",
            "--warehouse",
            warehouse.root,
        ]
    )
    assert warehouse.read(LIVE_APP_EVENTS, parts=[".2026-01-05"]).count() == 3


def test_rejects_inapplicable_options():
    with pytest.raises(SystemExit, match="drop-folder"):
        main(["load", "raw", "--warehouse", "out", "--first-file-only"])
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["run", "app_funnel_daily", "raw", "--warehouse", "out"])
