"""Test ingestion of full-size CSV exports and their corrections. Corrupt files are synthetic."""

import random

import pytest

from tests import samples
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_tables_match_sql,
    fetch_sql_rows,
)
from tests.plain_files import (
    drop,
    parse_csv_with_stdlib,
    read_reference_uploads,
    classify_uploads,
    write_as_exports,
)
from tiffinlake.plans import replays
from tiffinlake.plans.ingest import (
    ingest,
    ingest_folder,
    ingested_table,
    large_csv_ingest,
)
from tiffinlake.plans.load_sql import WAREHOUSE_LOAD
from tiffinlake.plans.tables_sql import APP_EVENTS
from tiffinlake.sources.csv_blocks import split_bytes_into_blocks, decode_blocks
from tiffinlake.sources.drop_folder import list_landing_files, discover_new_files
from tiffinlake.sources.feeds import (
    APP_FUNNEL,
    APP_ORDERS,
    CAMPAIGN_REPORTS,
    CHAT_ORDERS,
)
from tiffinlake.sources.offers import Offer
from tiffinlake.sources.uploads import read_uploads, route_to_feeds
from tiffinlake.storage.ledger import REJECTED_TABLE, Ledger
from tiffinlake.storage.sections import PartitionedTable, bucket_partition_value


@pytest.mark.parametrize("lines_per_block", [1, 2])
def test_block_decoding_matches_whole_file_parsing_at_any_boundary(
    spark, lines_per_block
):
    rng = random.Random(4)
    fields = [
        b"",
        b"a",
        b'b"c',
        b'"x\n\n""y"",\n"',
        b'"\n"',
        b'","',
        b'"\r\n,"',
        b"\xef\xbb\xbf",
    ]
    fields = fields * 9 + [b'"', b'"a"b', b"\xff"]
    files = [
        b"".join(
            rng.choice(fields) + rng.choice([b",", b",", b"\n", b"\r\n", b"\r"])
            for _ in range(rng.randrange(9))
        )[: rng.choice([-1, None])]
        for _ in range(2000)
    ]
    df = samples.make_df(spark, enumerate(files), "upload_seq long, file_bytes binary")
    decoded = {seq: [] for seq in range(len(files))}
    for seq, _, lines in sorted(
        decode_blocks(split_bytes_into_blocks(df, lines_per_block)).collect()
    ):
        decoded[seq] = None if None in (lines, decoded[seq]) else decoded[seq] + lines
    for content, lines in zip(files, decoded.values()):
        assert lines == parse_csv_with_stdlib(content), content


def test_folder_ingest_handles_valid_and_malformed_files_across_splits(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "drop"
    rows = samples.make_edge_case_rows(CHAT_ORDERS, 300)
    note_header = b'\xef\xbb\xbf"Note", Shop ID,Action,Timestamp,Customer Number\r\n'
    files = {
        "data z+%[1].csv": b" " + samples.make_csv_bytes(CHAT_ORDERS, rows),
        "data_cut.csv": samples.make_csv_bytes(CHAT_ORDERS, rows) + b'"cut off',
        "data_latin.csv": samples.make_csv_bytes(CHAT_ORDERS, rows) + b"caf\xe9",
        "funnelanalysis_empty.csv": b"",
        "funnelanalysis_narrow.csv": b"Action\nPDP",
        "funnelanalysis_noted.csv": note_header
        + b'"two\nlines",S1,PDP,2026-01-05\r\n' * 200,
    }
    for name, content in files.items():
        drop(folder, name, content, second=0)

    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        listing = list_landing_files(spark, str(folder))
        entries = Ledger(warehouse).entries
        ingest(
            warehouse,
            discover_new_files(str(folder), listing, entries, lines_per_block=7),
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ingest_folder(warehouse, str(folder)).isEmpty()

    uploads = read_reference_uploads(
        samples.write_uploads(tmp_path, "inbox_files", files.items())
    )
    valid_upload = uploads[0]
    orders = warehouse.read(ingested_table(CHAT_ORDERS))
    assert_same_rows(
        orders.select("file_name", "record_no", *CHAT_ORDERS.cells),
        [
            (
                valid_upload["file_name"],
                record_no,
                *map(record.get, CHAT_ORDERS.headers),
            )
            for record_no, record in enumerate(valid_upload["records"], start=1)
        ],
    )
    events = warehouse.read(ingested_table(APP_FUNNEL)).select("shop_id", "extra_cells")
    assert_same_rows(events, [("S1", {"Note": "two\nlines"})] * 200)
    expected = [
        (u["file_name"], u["status"], u["missing"])
        for u in uploads
        if u["status"] != "ok"
    ]
    rejected = warehouse.read(REJECTED_TABLE).select(
        "file_name", "status", "missing_headers"
    )
    assert_same_rows(rejected, expected)


def test_ingest_profile_matches_reference(spark, small_dir):
    expected = []
    for upload in read_reference_uploads(small_dir, "export_uploads"):
        feed, records = upload["feed"], upload["records"]
        file_info = (
            upload["upload_seq"],
            upload["file_name"],
            feed and feed.name,
            upload["status"],
        )
        if records is None:
            expected.append((*file_info, *[None] * 5))
            continue
        for header, column in feed.headers.items():
            cells = [record[header] for record in records if header in record]
            stats = len(records), len(cells), sum(map(len, cells)), [None, *cells][-1]
            expected.append((*file_info, column, *stats))
    assert_same_rows(large_csv_ingest(spark, small_dir), expected)


def test_tables_match_current_files_after_corrections_and_restart(
    spark, small_dir, tmp_path, warehouse
):
    uploads = classify_uploads(read_reference_uploads(small_dir, "export_uploads"))
    current_dir = write_as_exports(
        tmp_path, (u for u in uploads if u["outcome"] == "current")
    )
    summary = replays.warehouse_load_from_inbox_restart(
        spark, small_dir, warehouse.root
    )
    assert_matches_sql(summary, current_dir, WAREHOUSE_LOAD)
    events = (
        record
        for u in uploads
        if u["feed"] is APP_FUNNEL
        for record in u["records"] or []
    )
    extra_columns = {
        header for record in events for header in record
    } - APP_FUNNEL.headers.keys()
    assert_tables_match_sql(warehouse, current_dir, but=["row_id", *extra_columns])
    for fact in ("fact_funnel", "fact_funnel_wa"):
        for ids in zip(*warehouse.read(fact).select("row_id", "row_seq").collect()):
            assert len(set(ids)) == len(ids)


def test_event_fact_schema_evolves_with_new_columns(spark, medium_dir, tmp_path):
    uploads = [
        upload
        for upload in read_reference_uploads(medium_dir)
        if upload["feed"] is APP_FUNNEL
    ]
    records = [record for upload in uploads for record in upload["records"] or []]
    query = f"""
        SELECT arrived_at >= '2026-02-01', row_seq, action, timestamp, e.shop_id, customer_contact
        FROM ({APP_EVENTS}) e JOIN app_funnel USING (row_seq)"""
    events = [
        (1 + 2 * late, *row, None, None)
        for late, *row in fetch_sql_rows(medium_dir, query)
    ]
    for _, seq, *row in fetch_sql_rows(write_as_exports(tmp_path, uploads), query):
        events.append(
            (2, seq, *row, records[seq].get("Device"), records[seq].get("Build No"))
        )
    expected = [
        (row_id, run, *row) for row_id, (run, _, *row) in enumerate(sorted(events))
    ]
    assert any(row[-2] for row in expected)
    assert_same_rows(replays.app_funnel_schema_growth(spark, medium_dir), expected)


def test_reading_one_feed_prunes_other_feed_partitions(spark, tmp_path):
    files = [
        ("data.csv", samples.make_csv_bytes(CHAT_ORDERS, [{"pos_order_id": "GFFW1"}])),
        ("funnelanalysis.csv", samples.make_csv_bytes(APP_FUNNEL, [{"shop_id": "S1"}])),
    ]
    samples.write_uploads(tmp_path, "inbox_files", files)
    batch = Offer.of_uploads(read_uploads(spark, str(tmp_path)))
    feeds = [CHAT_ORDERS, APP_FUNNEL]
    records = batch.decode(route_to_feeds(batch.listing, feeds), feeds).records(
        APP_FUNNEL
    )
    assert_same_rows(
        records.select("record_no", "shop_id", "extra_cells"), [(1, "S1", {})]
    )

    leaves = records._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    (lines_scan,) = (
        scan for scan in scans if "array<array<" in scan.schema().catalogString()
    )
    assert APP_FUNNEL.name in lines_scan.partitionFilters().toString()


def test_retried_correction_discards_previous_attempt_without_reading_it(
    spark, warehouse, monkeypatch
):
    table = PartitionedTable(warehouse, "numbers", bucket_partition_value("id", 2))
    table.append(spark.range(4), "first")
    table.replace_keys(spark.range(10, 14), spark.range(1), "second", supersede=True)
    original_read, input_files = warehouse.read, []

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(warehouse, "read", read_spy)
    table.replace_keys(spark.range(12, 15), spark.range(2), "second", supersede=True)
    assert input_files and not any("part=second" in path for path in input_files)
    assert_same_rows(table.read(), [(2,), (3,), (12,), (13,), (14,)])
