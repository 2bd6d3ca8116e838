"""Reference upload parsing with the standard library, used to verify the Spark readers."""

import csv
import io
import os
from collections.abc import Iterable
from fnmatch import fnmatchcase
from pathlib import Path

import pyarrow.parquet as pq

from tests.samples import write_feed
from tiffinlake.functions.text import NULL_TOKENS
from tiffinlake.sources import feeds


def parse_csv_with_stdlib(content: bytes) -> list[list[str]] | None:
    try:
        buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
        return [row for row in csv.reader(buffer, strict=True) if row]
    except (UnicodeDecodeError, csv.Error):
        return None


def read_reference_uploads(
    data_dir: str, table_name: str = "inbox_files"
) -> list[dict]:
    """Return each upload with its feed, status and records, parsed with the stdlib CSV reader."""
    uploads = (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .sort_by("upload_seq")
        .to_pylist()
    )
    for upload in uploads:
        matching_feeds = (
            f
            for f in feeds.MAIN_FEEDS
            if fnmatchcase(upload["file_name"], f.file_pattern)
        )
        feed, rows = next(matching_feeds, None), parse_csv_with_stdlib(
            upload["file_bytes"]
        )
        upload.update(feed=feed, missing=None, records=None)
        if feed is None:
            upload["status"] = "ignored"
        elif not rows or max(map(len, rows)) > len(rows[0]):
            upload["status"] = "unreadable"
        else:
            headers = [header.strip() for header in rows[0]]
            upload["missing"] = (
                "|".join(h for h in feed.headers if h not in headers) or None
            )
            upload["status"] = "missing_columns" if upload["missing"] else "ok"
        if upload["status"] == "ok":
            raw_records = (
                dict(reversed(list(zip(headers, row)))) for row in rows[1:]
            )  # Leftmost duplicate header wins.
            upload["records"] = [
                {
                    header: value
                    for header, value in record.items()
                    if value not in NULL_TOKENS
                }
                for record in raw_records
            ]
    return uploads


def classify_uploads(uploads: list[dict]) -> list[dict]:
    """Set each upload's outcome to ignored, repeated, rejected, replaced or current."""
    seen_versions, latest_by_name = set(), {}
    for upload in uploads:
        name = upload["file_name"]
        modified_at = upload["modified_at"]
        version = name, modified_at, len(upload["file_bytes"])
        if not upload["feed"] or version in seen_versions:
            upload["outcome"] = "repeated" if upload["feed"] else "ignored"
        elif upload["status"] != "ok":
            upload["outcome"] = "rejected"
        else:
            upload["outcome"] = "replaced"
            if (
                name not in latest_by_name
                or latest_by_name[name]["modified_at"] <= modified_at
            ):
                latest_by_name[name] = upload
        seen_versions.add(version)
    for upload in latest_by_name.values():
        upload["outcome"] = "current"
    return uploads


def write_as_exports(output_dir: Path, uploads: Iterable[dict]) -> str:
    """Write the uploads' records as export tables and return the output directory."""
    rows_by_feed = {feed: [] for feed in feeds.MAIN_FEEDS}
    for upload in uploads:
        for record in upload["records"] or []:
            row = {
                column: record.get(header)
                for header, column in upload["feed"].headers.items()
            }
            rows_by_feed[upload["feed"]].append(
                row | {"source_file": upload["file_name"]}
            )
    for feed, rows in rows_by_feed.items():
        write_feed(output_dir, feed, rows)
    return str(output_dir)


def drop(folder: Path, name: str, content: bytes, second: int) -> None:
    """Write a file to a drop folder, with its mtime set `second` seconds after a fixed time."""
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(content)
    os.utime(folder / name, (second, 1_770_000_000 + second))
