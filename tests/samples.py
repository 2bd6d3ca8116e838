"""Test data builders. All names, phone numbers and malformed values are synthetic."""

import csv
import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tiffinlake.sources.exports import Exports
from tiffinlake.sources.feeds import MAIN_FEEDS, MASTER_LIST, Feed

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOLD_A = "\N{MATHEMATICAL BOLD CAPITAL A}"
PIZZA = "\N{SLICE OF PIZZA}"

JANUARY = datetime(2026, 1, 31, 23, 59, 59)
FEBRUARY = datetime(2026, 2, 1)

_ARROW_TYPES = {
    "row_seq": pa.int64(),
    "upload_seq": pa.int64(),
    "arrived_at": pa.timestamp("us"),
    "modified_at": pa.timestamp("us"),
    "file_bytes": pa.binary(),
}

_PHONES = [
    "5550100200",
    "915550100200.0",
    "+91 55501-00200",
    "05550100201",
    "5550100202.0",
]
_PHONES += [f"{NBSP}5550100203\t", "9155501002", "12345", "XXXXXXXXXX", "919155501002"]
_SHOPS = ["S1", "S1", "S1", " S1", "S2", f"S2{NBSP}", "s2", "S3", "S4", " ", "shop_id"]
_NUMERIC_VALUES = [
    "0",
    "1.5",
    "2.25",
    " 3 ",
    "-4",
    "9.99",
    "10",
    "1e2",
    ".5",
    "7.",
    "1,249.00",
    "180d",
]
_NUMERIC_VALUES += ["inf", "1e999", "560001.0", "-0.4"]
_TEXT_VALUES = [
    "Tea",
    " tea ",
    "TEA",
    f"two {WIDE_SPACE} words",
    "two\nwords",
    "Éclair",
    PIZZA,
]
_TEXT_VALUES += [" ", "a,b", " nan", "NONE", 'say "hi"']
_ORDER_PREFIXES = ["GFFW", "GFFW", "SWWA", "SWYO", "SWYO", "GFX", "gffw", " SWWA"]
_VALUES_BY_COLUMNS = {
    ("customer_contact", "customer_number", "mobile_number"): _PHONES,
    ("shop_id", "provider_id"): _SHOPS,
    ("campaign_id",): ["C1", "C1", "C2", "C3", " C1"],
    ("seller_pincode",): [*_NUMERIC_VALUES, "1e18", "560002", "560003"],
    ("seller_city",): ["Northtown", "Southville", " Northtown"],
    ("onboarded_date",): [
        "{'shop_id': 'S3'}",
        "{'shop_id':' S9 '}",
        "{'shop_id': ''}",
        "{}",
        "{}",
    ],
    ("ondc_status", "order_status"): [
        *("Completed", f"\tcompleted{NBSP}", "CANCELLED", "Cancelled", "canceled"),
        *("In Progress", "in-progress", " rto ", " "),
    ],
    ("event_action",): [
        *("PDP", "PLP", "VIEW_CATALOG", "TOFU", "QUERY", "pdp", "ORDER "),
        *("VIEW_CART", "CHECKOUT", "ORDER") * 3,
    ],
    ("item_names",): [
        "Tea, Naan",
        "Tea,Tea,Éclair, nan,, Naan ",
        "NA,None",
        "Naan,Rice,Tea",
    ],
    ("delivery_pincode",): [
        *(
            "1 Main Rd,\n560001",
            "x560002 560003, 560004",
            "5600012",
            f"{BOLD_A}560005",
            "_560006",
        ),
        *("560001.0", "560001", "0", "0.5", "1e19", " nan ", " "),
    ],
    ("scheduled_time",): [
        "10:30",
        "8:00 PM",
        " 12:05:01.5 AM",
        "24:00",
        "13:00 PM",
        "asap",
        " ",
    ],
    ("scheduled_date",): [
        "2026-01-05",
        "2018-07-03",
        "13/1/2026",
        "12/31/2019 23:59",
        "soon",
    ],
}
_TIME_COLUMNS = ("created", "event_time", "sent_time", "delivered_time", "read_time")
_NUMERIC_COLUMN_KEYWORDS = (
    "value",
    "discount",
    "distance",
    "price",
    "charge",
    "tax",
    "amount",
    "pincode",
)
_REPORT_FILES = (
    "a_-_report.csv",
    "in/_a__b_xlsx_-_report.CSV",
    "c_report_-_report.csv",
    "nan",
)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame as a local relation, which is faster to plan and read than a Python RDD."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def make_feed_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Add missing lineage columns, defaulting to input order and a single January source file."""
    lineage = {"source_file": "january_report.csv", "arrived_at": JANUARY}
    return [{"row_seq": seq, **lineage, **row} for seq, row in enumerate(rows)]


def make_exports(
    spark: SparkSession, rows_by_feed: Mapping[Feed, Iterable[Mapping]]
) -> Exports:
    """Build Exports from rows that set only the relevant columns. Omitted feeds are empty."""

    def read_feed(feed: Feed) -> DataFrame:
        table = _to_arrow_table(
            feed.columns, make_feed_rows(rows_by_feed.get(feed, []))
        )
        return spark.createDataFrame(table, feed.schema)

    return Exports(read_feed)


def write_feed(
    output_dir: Path, feed: Feed, rows: Iterable[Mapping], part: str = "0"
) -> None:
    """Write one Parquet part file to the feed's export table."""
    table_dir = output_dir / f"{feed.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(feed.columns, make_feed_rows(rows)),
        table_dir / f"{part}.parquet",
    )


def write_uploads(
    output_dir: Path, table_name: str, files: Iterable[tuple[str, bytes]]
) -> str:
    """Write an uploads table, numbering the files from 0 in input order."""
    columns = ["upload_seq", "file_name", "modified_at", "file_bytes"]
    uploads = (
        (seq, name, JANUARY, content) for seq, (name, content) in enumerate(files)
    )
    rows = [dict(zip(columns, upload)) for upload in uploads]
    pq.write_table(_to_arrow_table(columns, rows), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def write_checkpoints(output_dir: Path, checkpoints: Mapping[str, str | None]) -> None:
    rows = [
        {"checkpoint_name": name, "saved_text": text}
        for name, text in checkpoints.items()
    ]
    table = _to_arrow_table(["checkpoint_name", "saved_text"], rows)
    pq.write_table(table, output_dir / "load_checkpoints.parquet")


def make_csv_bytes(feed: Feed, rows: Iterable[Mapping]) -> bytes:
    """Serialize rows as a valid CSV file for the feed."""
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(feed.headers)
    writer.writerows([row.get(name) for name in feed.cells] for row in rows)
    return buffer.getvalue().encode()


def make_workbook_bytes(
    rows: Sequence[Sequence], shared: bool = False, packing: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an XLSX file with the rows in its first sheet, which is stored as sheet2.xml."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: str | float) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, row: Sequence) -> str:
        non_null_cells = (
            (chr(ord("A") + i), value)
            for i, value in enumerate(row)
            if value is not None
        )
        cells_xml = "".join(
            render_cell(f"{column}{row_number}", value)
            for column, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    rows_xml = "".join(
        render_row(row_number, row) for row_number, row in enumerate(rows, start=1)
    )
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_ns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Report" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="texts.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_ns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/texts.xml": f"<sst {main_ns}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", packing) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_edge_case_rows(feed: Feed, num_rows: int, seed: int = 0) -> list[dict]:
    """Generate unordered rows with about 10% duplicates and both positive and negative row_seq."""
    rng = random.Random(f"{feed.name}-{seed}")
    seq_candidates = [
        *range(-40, num_rows),
        *(rng.randrange(-(2**63), 2**63) for _ in range(num_rows)),
    ]
    rows: list[dict] = []
    for seq in rng.sample(seq_candidates, num_rows):
        values = {name: _make_edge_case_value(rng, feed, name) for name in feed.cells}
        if rows and rng.random() < 0.1:
            values = rng.choice(rows)
        source_file = rng.choice(_REPORT_FILES)
        arrived_at = rng.choice([JANUARY, FEBRUARY])
        rows.append(
            {
                **values,
                "row_seq": seq,
                "source_file": source_file,
                "arrived_at": arrived_at,
            }
        )
    return rows


def write_edge_case_tables(output_dir: Path, num_rows: int = 600, seed: int = 0) -> str:
    for feed in MAIN_FEEDS:
        write_feed(output_dir, feed, make_edge_case_rows(feed, num_rows, seed))
    write_feed(
        output_dir,
        MASTER_LIST,
        make_edge_case_rows(MASTER_LIST, min(num_rows, 4), seed),
    )
    files = [
        ("data.csv", b"a"),
        ("notes.txt", b""),
        ("data.csv", b"ab"),
        ("data_report.csv", b""),
    ]
    write_uploads(output_dir, "inbox_files", (files * 2)[:num_rows])
    write_uploads(output_dir, "campaign_workbooks", [])
    write_checkpoints(
        output_dir,
        {"app_funnel": f"{NBSP}+70\n", "wa_funnel": "-5", "funnel": "9" * 18},
    )
    return str(output_dir)


def _to_arrow_table(columns: Sequence[str], rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES.get(name, pa.string())) for name in columns]
    )
    return pa.Table.from_pylist(rows, schema)


def _make_edge_case_value(rng: random.Random, feed: Feed, column: str) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, None, "", "NA", "nan", "#N/A"])
    if column in _TIME_COLUMNS:
        return _make_edge_case_timestamp(rng, feed)
    if column.endswith("order_id"):
        return f"{rng.choice(_ORDER_PREFIXES)}{rng.randrange(60)}"
    for columns, values in _VALUES_BY_COLUMNS.items():
        if column in columns:
            return rng.choice(values)
    return rng.choice(
        _NUMERIC_VALUES
        if any(keyword in column for keyword in _NUMERIC_COLUMN_KEYWORDS)
        else _TEXT_VALUES
    )


def _make_edge_case_timestamp(rng: random.Random, feed: Feed) -> str:
    """Generate a timestamp string near New Year or a DST transition, or occasionally a bad value.

    Timestamps fall on half hours so that gaps between them can equal their thresholds exactly.
    """
    if rng.random() < 0.06:
        return rng.choice(
            ["pending", "2026-02-30", "2026", "10:30", "1677-12-31", "13/13/2026"]
        )
    start, step = rng.choice([(datetime(2025, 12, 20), 24), (datetime(2026, 3, 7), 1)])
    timestamp = start + timedelta(minutes=30) * step * rng.randrange(100)
    formats = ["%Y-%m-%d %H:%M:%S"] * 4 + [
        "%Y-%m-%dT%H:%M:%S.000001",
        " %m/%d/%Y %H:%M",
    ]
    formats += ["%d %b %Y %I:%M %p", "%Y-%m-%d %H:%M:%S,000001", "%Y-%m-%d"]
    utc_offsets = (
        ["", "Z", "+05:30", "+05:30", "-03:30 ", "+18:01"]
        if feed.name == "wa_funnel"
        else [""]
    )
    return timestamp.strftime(rng.choice(formats)) + rng.choice(utc_offsets)
