"""Parse the first sheet of an XLSX file into rows of strings. Only unzipping requires Python."""

import io
import lzma
import posixpath
import sys
import zipfile
import zlib
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName

# Numbers in these columns are Excel serial dates (days since the epoch), formatted as strings.
SERIAL_EPOCH = datetime(1899, 12, 30)
SERIAL_FORMATS = {
    "Scheduled Date": "%Y-%m-%d",
    "Scheduled Time": "%H:%M:%S",
    "Sent": "%Y-%m-%d %H:%M:%S",
    "Delivered": "%Y-%m-%d %H:%M:%S",
    "Read": "%Y-%m-%d %H:%M:%S",
}

# Exceptions raised by the zip and XML readers for a corrupt, encrypted or non-XLSX file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def parse_workbook_lines(content: ColumnOrName) -> Column:
    """Parse the header and non-empty data rows into string arrays; null for a corrupt file."""
    # Pickle this module by value, so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return F.arrow_udf(_decode_files, "array<array<string>>")(content)


def _decode_files(files: pa.Array) -> pa.Array:
    lines_type = pa.list_(pa.list_(pa.string()))
    decoded = [
        pa.array([_read_first_sheet(file.as_py())], lines_type) for file in files
    ]
    return pa.chunked_array(decoded, lines_type).combine_chunks()


def _read_first_sheet(content: bytes) -> list[list[str | None]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as xlsx:
            sheet, shared_strings = _read_sheet_and_shared_strings(xlsx)
        rows = {
            int(row.get("r", row_number)): _parse_row_cells(row, shared_strings)
            for row_number, row in enumerate(
                sheet.iterfind("{*}sheetData/{*}row"), start=1
            )
        }
    except _CORRUPT_FILE_ERRORS:
        return None
    header = {column: str(name) for column, name in sorted(rows.pop(1, {}).items())}
    formats = {
        column: SERIAL_FORMATS.get(name.strip()) for column, name in header.items()
    }
    records = (
        [
            _as_text(cells.get(column), serial_format)
            for column, serial_format in formats.items()
        ]
        for _, cells in sorted(rows.items())
        if cells
    )
    return [list(header.values()), *records]


def _read_sheet_and_shared_strings(
    xlsx: zipfile.ZipFile,
) -> tuple[ElementTree.Element, list[str]]:
    def read_part(target: str) -> ElementTree.Element:
        path = posixpath.normpath(posixpath.join("/xl", target))
        return ElementTree.fromstring(xlsx.read(path.lstrip("/")))

    relationships = {
        rel.get("Id"): rel.attrib for rel in read_part("_rels/workbook.xml.rels")
    }
    first_sheet = read_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    shared_strings = [
        _rich_text(item)
        for rel in relationships.values()
        if rel["Type"].endswith("/sharedStrings")
        for item in read_part(rel["Target"])
    ]
    return read_part(relationships[rel_id]["Target"]), shared_strings


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str | float]:
    """Return the row's values keyed by column number, omitting cells without a value."""
    namespace = row.tag.removesuffix("row")
    values: dict[int, str | float] = {}
    column = 0
    for cell in row.findall(f"{namespace}c"):
        column = _column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            values[column] = "".join(map(_rich_text, cell.findall(f"{namespace}is")))
        elif value and cell_type == "s":
            values[column] = shared_strings[int(value)]
        elif value:
            values[column] = float(value) if cell_type == "n" else value
    return values


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rich_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string item, excluding phonetic runs."""
    ns = item.tag[: item.tag.find("}") + 1]
    return "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )


def _as_text(value: str | float | None, serial_format: str | None) -> str | None:
    if not isinstance(value, float):
        return value
    try:
        if serial_format:
            return format(
                SERIAL_EPOCH + timedelta(seconds=round(value * 86_400)), serial_format
            )
        return str(int(value))
    except (ArithmeticError, ValueError):
        return None
