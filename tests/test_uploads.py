"""Test CSV and workbook uploads. All corrupt files and phone numbers are synthetic."""

import csv
import io
import random
import re
import zipfile
from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.plain_files import parse_csv_with_stdlib, read_reference_uploads
from tests.samples import (
    NBSP,
    PIZZA,
    make_edge_case_rows,
    make_df,
    make_workbook_bytes,
    write_uploads,
)
from tiffinlake.plans import inbox
from tiffinlake.plans.tables import fact_campaigns_workbooks
from tiffinlake.sources import feeds
from tiffinlake.sources.csv_text import parse_csv_lines
from tiffinlake.sources.workbooks import parse_workbook_lines
from tiffinlake.storage.ledger import REJECTED_TABLE

READERS = {
    feeds.CHAT_ORDERS: inbox.read_chat_order_files,
    feeds.APP_ORDERS: inbox.read_app_order_files,
    feeds.APP_FUNNEL: inbox.read_app_funnel_files,
    feeds.CHAT_FUNNEL: inbox.read_wa_funnel_files,
    feeds.CAMPAIGN_REPORTS: inbox.read_campaign_files,
}
EVENT_HEADER = b"Action,Timestamp,Customer Number,Shop ID"
REPORT_HEADER = list(feeds.CAMPAIGN_REPORTS.headers)


def campaign_name(file_name: str) -> str:
    for suffix in (".csv", "_xlsx_-_report", "_-_report", "_report"):
        file_name = file_name.removesuffix(suffix)
    return re.sub("_+", "_", file_name).strip("_")


def make_messy_csv(feed: feeds.Feed, seed: int) -> bytes:
    """Build a random-dialect, edge-case CSV with padded, shuffled, duplicate and extra headers."""
    rng = random.Random(seed)
    columns = [*feed.headers.items(), ("a b", feed.cells[0]), ("a", feed.cells[1])]
    columns.append((next(iter(feed.headers)), feed.cells[-1]))
    rng.shuffle(columns)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
    )
    writer.writerow(rng.choice(["", " ", NBSP]) + header for header, _ in columns)
    for row in make_edge_case_rows(feed, 40, seed):
        writer.writerow(
            [row[name] for _, name in columns][: rng.choice([3, 99, 99, 99])]
        )
    return buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory):
    files = [
        (feed.file_pattern.replace("*", f"x_ {seed}"), make_messy_csv(feed, seed))
        for seed in (1, 2, 3, 1)
        for feed in feeds.MAIN_FEEDS
    ]
    malformed = [b"", b"\r\n\n", EVENT_HEADER, EVENT_HEADER.lower(), EVENT_HEADER[:-8]]
    malformed.append(EVENT_HEADER.decode().encode("utf-16"))
    malformed += [
        EVENT_HEADER + body
        for body in (b'\n"open', b'\n"a"b', b"\n,,,,", b'\na"b\n""\n ')
    ]
    files += [("funnelanalysis.csv", content) for content in malformed]
    files += [
        (name, EVENT_HEADER) for name in ("DATA.CSV", "data_report.csv", "xreport.csv")
    ]
    return write_uploads(tmp_path_factory.mktemp("uneven"), "inbox_files", files)


@pytest.fixture(params=["uneven_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_csv_parsing_matches_stdlib_on_random_bytes(spark):
    rng = random.Random(3)
    tokens = [b'"', b'""', b",", b",", b"\n", b"\r\n", b"\r", b"a", b"b ", b'"x,\ny"']
    tokens += [PIZZA.encode(), b"\xef\xbb\xbf"]
    files = [b"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)]
    files += [PIZZA.encode()[:-1], b"\xed\xa0\x80", b"\xc0\xaf"]
    parsed = make_df(spark, zip(files), "content binary").select(
        "content", parse_csv_lines("content")
    )
    for content, lines in parsed.collect():
        assert lines == parse_csv_with_stdlib(content), content


def test_very_long_fields_and_files_do_not_overflow_the_stack(spark):
    content = b'"' + b'a""\n' * 200_000 + b'"' + b"\nb" * 200_000
    (lines,) = (
        make_df(spark, [(content,)], "content binary")
        .select(parse_csv_lines("content"))
        .first()
    )
    assert lines == [['a"\n' * 200_000]] + [["b"]] * 200_000


def test_file_validation_and_first_file_only_reports(spark, data_dir):
    uploads = read_reference_uploads(data_dir)
    expected = [
        (
            u["upload_seq"],
            u["file_name"],
            u["feed"] and u["feed"].name,
            u["status"],
            u["missing"],
        )
        + (len(u["records"]) if u["status"] == "ok" else None,)
        for u in uploads
    ]
    assert_same_rows(inbox.inbox_file_validation(spark, data_dir), expected)

    first_files = []
    for feed in READERS.keys() - {feeds.CAMPAIGN_REPORTS}:
        first, *rest = (row for row in expected if row[2:4] == (feed.name, "ok"))
        first_files.append(
            (feed.name, *first[:2], first[5], len(rest), sum(row[5] for row in rest))
        )
    assert_same_rows(inbox.inbox_first_file_only(spark, data_dir), first_files)


@pytest.mark.parametrize("feed", READERS, ids=lambda feed: feed.name)
def test_columns_are_mapped_by_header(spark, data_dir, feed):
    expected = []
    for upload in read_reference_uploads(data_dir):
        for record_number, record in enumerate(upload["records"] or [], start=1):
            row = [upload["upload_seq"], record_number, upload["file_name"]]
            row += [campaign_name(upload["file_name"])] * (
                feed is feeds.CAMPAIGN_REPORTS
            )
            row += map(record.get, feed.headers)
            if feed.keeps_extra_cells:
                extra_headers = sorted(record.keys() - feed.headers.keys())
                row.append(
                    "|".join(f"{name}={record[name]}" for name in extra_headers) or None
                )
            if upload["feed"] == feed:
                expected.append(row)
    assert expected
    assert_same_rows(READERS[feed](spark, data_dir), expected)


def test_missing_feed_returns_no_rows_and_invalid_files_are_logged(
    spark, tmp_path, caplog
):
    data_dir = write_uploads(tmp_path, "inbox_files", [("data_1.csv", b'"cut off')])
    assert inbox.read_chat_order_files(spark, data_dir).collect() == []
    assert (
        "data_1.csv (unreadable)" in caplog.text
        and "no usable data*.csv" in caplog.text
    )
    assert (
        inbox.read_app_order_files(spark, data_dir).columns[3:]
        == feeds.APP_ORDERS.cells
    )


@pytest.mark.parametrize("shared", [False, True])
def test_workbook_cells_are_converted_to_formatted_strings(spark, shared):
    lines = [
        [" Sent", "Mobile Number", None, "Scheduled Time", "Scheduled Date", "Note"],
        [
            45992.33335648,
            915550100200.0,
            "no header",
            0.9999999,
            45992.6,
            f" a<b & {PIZZA}",
        ],
        [],
        [None, 5.5501002e9, None, "8:00 PM", 1e300],
    ]
    df = make_df(spark, [(make_workbook_bytes(lines, shared),)], "content binary")
    assert df.select(parse_workbook_lines("content")).first()[0] == [
        [" Sent", "Mobile Number", "Scheduled Time", "Scheduled Date", "Note"],
        [
            "2025-12-01 08:00:02",
            "915550100200",
            "00:00:00",
            "2025-12-01",
            f" a<b & {PIZZA}",
        ],
        [None, "5550100200", "8:00 PM", None, None],
    ]


@pytest.mark.parametrize(
    "packing", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_workbook_corruption_at_any_offset_does_not_fail_job(spark, packing):
    valid_xlsx = make_workbook_bytes(
        [REPORT_HEADER, ["C1"]], shared=True, packing=packing
    )
    corrupt = [
        valid_xlsx[:i] + b"\xfe" + valid_xlsx[i + 1 :] for i in range(len(valid_xlsx))
    ]
    parsed = make_df(spark, zip(corrupt), "content binary").select(
        parse_workbook_lines("content")
    )
    assert {lines and lines[1][0] for (lines,) in parsed.collect()} == {None, "C1"}


def test_invalid_workbooks_are_reported_without_affecting_valid_ones(
    spark, tmp_path, caplog
):
    message = ["C1", 915550100200, 43284, 0.4375, 46027.5, "NA", "1/6/2026 9:00", "Yes"]
    valid_xlsx = make_workbook_bytes([REPORT_HEADER[::-1], message[::-1]])
    files = [("cmp__lunch__club.xlsx", valid_xlsx)] * 2
    files += [("~$cmp_a.xlsx", valid_xlsx), ("CMP_a.xlsx", valid_xlsx)]
    files += [("cmp_cut.xlsx", valid_xlsx[:-30]), ("cmp_text.xlsx", b"Export failed")]
    files += [
        ("cmp_narrow.xlsx", make_workbook_bytes([REPORT_HEADER[1:], message[1:]]))
    ]
    data_dir = write_uploads(tmp_path, "campaign_workbooks", files)

    scheduled = (date(2026, 1, 5), "10:30:00", datetime(2026, 1, 5, 10, 30))
    receipts = (
        datetime(2026, 1, 5, 12),
        None,
        datetime(2026, 1, 6, 9),
        1,
        0,
        1,
        "Read",
    )
    expected = ("lunch_club", "C1", "5550100200", *scheduled, *receipts, "Yes")
    assert_same_rows(
        fact_campaigns_workbooks(spark, data_dir).drop("loaded_at"), [expected] * 2
    )
    assert caplog.text.count("skipping") == 3

    statuses = [("campaign_workbooks", "ok", None, 1)] * 2 + [
        (None, "ignored", None, None)
    ] * 2
    statuses += [("campaign_workbooks", "unreadable", None, None)] * 2
    statuses += [("campaign_workbooks", "missing_columns", "Campaign Id", None)]
    report = [
        (seq, name, *status)
        for seq, ((name, _), status) in enumerate(zip(files, statuses))
    ]
    assert_same_rows(inbox.workbook_validation(spark, data_dir), report)


def test_every_skipped_file_is_recorded_once(spark, tmp_path, warehouse):
    files = [(f"bad_{i}_report.csv", b'"cut off') for i in range(30)]
    data_dir = write_uploads(tmp_path, "inbox_files", files)
    for _ in range(2):
        inbox.read_campaign_files(spark, data_dir, warehouse.root)
    rejected_df = warehouse.read(REJECTED_TABLE).select("file_name", "status")
    assert_same_rows(rejected_df, [(name, "unreadable") for name, _ in files])
