"""Parquet tables with atomic, idempotent writes.

Each write goes to a new folder, `<table>/write=<n>/part=<name>/`, and becomes visible only once its
commit marker exists. The latest marker records the table schema and each part's current folder. As
a result, a retried append replaces its previous attempt, a job can read a table while writing its
next version, and a failure at any point leaves the previous version intact. Files are never
deleted. Each table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Collection, Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffinlake.session import empty_frame
from tiffinlake.storage.folders import FileSystem
from tiffinlake.storage.scratch import (
    WRITE_OPTIONS,
    create_scratch_folder,
    write_partitioned,
)

log = logging.getLogger(__name__)

_COMMIT_MARKER_FILE = "_PUBLISHED"
_FULL_TABLE_PART = "all"


class _CommitMarker(NamedTuple):
    fields: list[dict]
    parts: dict[str, str]
    basis: list[str]


def input_folder_path() -> Column:
    """Return the folder each row was read from, in the format used by `Warehouse.parts`."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -4), "/", 3)


def input_part_name() -> Column:
    """Return the name of the part each row was read from."""
    return F.substring_index(input_folder_path(), "=", -1)


class Warehouse:
    """Tables stored under `root`, or by default in a scratch folder deleted on application exit.

    Part names consist of letters, digits, hyphens, underscores and periods.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or create_scratch_folder(spark, "warehouse")).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._schemas: dict[str, StructType] = {}

    def declare(self, table: str, schema: StructType) -> None:
        """Register a table's schema so that it reads as empty until it is populated."""
        self._schemas[table] = schema

    def append(self, table: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Append `df` and return the written rows. New columns are added to the table schema.

        Appending again with the same `part` name replaces the previous attempt.
        """
        part = part or uuid4().hex
        write_dir, row_count = self._write(table, df, part)
        if row_count or part in self.parts(table):
            self._publish(table, write_dir, added=[part], removed=())
            log.info("%s: appended %d rows", table, row_count)
        else:
            log.info("%s: nothing to append", table)
        return self.spark.read.schema(df.schema).parquet(
            f"{self.root}/{write_dir}/part={part}"
        )

    def replace(
        self, table: str, df: DataFrame, source_ids: Iterable[str] | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the resulting table.

        An empty `df` leaves existing rows in place, so a missing feed cannot blank a dashboard.
        The table can only be emptied by passing `source_ids`, which marks the result as complete.
        """
        write_dir, row_count = self._write(table, df, _FULL_TABLE_PART)
        if row_count or (source_ids is not None and self.parts(table)):
            added = [_FULL_TABLE_PART] if row_count else []
            self._publish(table, write_dir, added, self.parts(table), source_ids or ())
            log.info("%s: replaced by %d rows", table, row_count)
        else:
            log.info("%s: left as it was, because the new result is empty", table)
        return self.read(table)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        part_column: str,
        superseded: Collection[str],
        source_ids: Iterable[str] | None = None,
    ) -> None:
        """Atomically drop the `superseded` parts and add one part per value of `part_column`.

        Other parts are not rewritten. Each task writes a file for every part in its input,
        using concurrent file writers to avoid Spark's default sort by part.
        """
        self.declare(table, df.drop(part_column).schema)
        write_dir = self._next_write(table)
        output_df = df.withColumnRenamed(part_column, "part")
        write_partitioned(output_df, "part", f"{self.root}/{write_dir}")
        folders = self._files.glob(f"{self.root}/{write_dir}/part=*")
        added = [folder.rpartition("=")[2] for folder in folders]
        if added or self.parts(table):
            self._publish(table, write_dir, added, superseded, source_ids)
        log.info(
            "%s: wrote %d parts in place of %d", table, len(added), len(superseded)
        )

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given parts; later writes do not affect it.

        A table that was never written reads as empty if its schema is known.
        """
        marker = self._newest_marker(table)
        schema = (
            schema or StructType.fromJson(marker._asdict()) or self._schemas.get(table)
        )
        if schema is None:
            raise LookupError(f"no table {table} in {self.root}")
        selected_parts = (
            marker.parts.keys() if parts is None else marker.parts.keys() & parts
        )
        if not selected_parts:
            return empty_frame(self.spark, schema)
        folders = sorted(f"{self.root}/{marker.parts[name]}" for name in selected_parts)
        return self.spark.read.schema(schema).parquet(*folders)

    def parts(self, table: str) -> dict[str, str]:
        """Map parts to folders relative to the root, oldest first; empty for a missing table."""
        return self._newest_marker(table).parts

    def basis(self, table: str) -> list[str]:
        """Return the IDs of the sources the table was built from, as recorded by its writer."""
        return self._newest_marker(table).basis

    def unused_folders(self, table: str) -> list[str]:
        """List superseded and orphaned folders, which are safe to delete when no job is running."""
        in_use = set(self.parts(table).values())
        active_dirs = {folder.rpartition("/")[0] for folder in in_use} | {
            self._newest_write(table)
        }
        unused = set(self._writes(table)) - active_dirs
        for write_dir in filter(None, active_dirs):
            part_paths = self._files.glob(f"{self.root}/{write_dir}/part=*")
            unused |= {
                f"{write_dir}/{path.rpartition('/')[2]}" for path in part_paths
            } - in_use
        return sorted(f"{self.root}/{folder}" for folder in unused)

    def _writes(self, table: str) -> Iterable[str]:
        """Iterate lazily over write folders, newest first, since most callers need only one."""
        paths = self._files.glob_backwards(f"{self.root}/{table}/write=*")
        return (f"{table}/{path.rpartition('/')[2]}" for path in paths)

    def _newest_write(self, table: str) -> str | None:
        def is_committed(write_dir: str) -> bool:
            return self._files.exists(f"{self.root}/{write_dir}/{_COMMIT_MARKER_FILE}")

        return next(filter(is_committed, self._writes(table)), None)

    def _newest_marker(self, table: str) -> _CommitMarker:
        write_dir = self._newest_write(table)
        if write_dir is None:
            return _CommitMarker([], {}, [])
        return _CommitMarker(
            **json.loads(
                self._files.read_text(f"{self.root}/{write_dir}/{_COMMIT_MARKER_FILE}")
            )
        )

    def _next_write(self, table: str) -> str:
        latest_dir = next(iter(self._writes(table)), "0")
        return f"{table}/write={int(latest_dir.rpartition('=')[2]) + 1:09d}"

    def _write(self, table: str, df: DataFrame, part: str) -> tuple[str, int]:
        self.declare(table, df.schema)
        write_dir = self._next_write(table)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.options(**WRITE_OPTIONS).parquet(
            f"{self.root}/{write_dir}/part={part}"
        )
        return write_dir, observation.get["rows"]

    def _publish(
        self,
        table: str,
        write_dir: str,
        added: Collection[str],
        removed: Collection[str],
        source_ids: Iterable[str] | None = None,
    ) -> None:
        previous = self._newest_marker(table)
        dropped = set(removed) - set(added)
        retained = {
            name: folder
            for name, folder in previous.parts.items()
            if name not in dropped
        }
        fields = {
            field["name"]: field for field in previous.fields if retained.keys() - added
        }
        for field in self._schemas[table]:
            fields.setdefault(field.name, field.jsonValue())
        marker = _CommitMarker(
            list(fields.values()),
            retained | {name: f"{write_dir}/part={name}" for name in added},
            previous.basis if source_ids is None else sorted(source_ids),
        )
        self._files.create_text(
            f"{self.root}/{write_dir}/{_COMMIT_MARKER_FILE}",
            json.dumps(marker._asdict()),
        )
