"""Tables partitioned by week, day or hash bucket, so updates touch few partitions (`sections`).

Exports are weekly and late rows arrive within a few weeks, so an update rewrites a small, stable
amount of data as history grows. Parts are named `<load>.<partition>`. Compacted or overwritten
parts have no load ID. Parts from a plain `Warehouse.append` have no partition value and may contain
rows from any partition.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffinlake.functions import ColumnOrName
from tiffinlake.functions.times import week_start
from tiffinlake.operators.joins import semi_join, lacking_keys
from tiffinlake.operators.rows import union_all
from tiffinlake.storage.warehouse import Warehouse, input_part_name

UNDATED_PARTITION = "undated"

_PART_COLUMN = "_part"


def week_partition_value(day: ColumnOrName) -> Column:
    """Return the weekly partition value for a date: the Monday of its week."""
    return day_partition_value(week_start(F.to_date(day)))


def day_partition_value(day: ColumnOrName) -> Column:
    """Return the daily partition value for a date."""
    return F.coalesce(F.to_date(day).cast("string"), F.lit(UNDATED_PARTITION))


def bucket_partition_value(key: ColumnOrName, num_buckets: int) -> Column:
    """Return the hash bucket partition value for a key."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("string")


def week_of(day: str) -> str:
    """Convert a daily partition value to its weekly partition value."""
    if day == UNDATED_PARTITION:
        return UNDATED_PARTITION
    return str(date.fromisocalendar(*date.fromisoformat(day).isocalendar()[:2], 1))


def week_before(week: str) -> str:
    """Return the previous week's partition value; `week` must not be `UNDATED_PARTITION`."""
    return str(date.fromisoformat(week) - timedelta(weeks=1))


def collect_partition_values(df: DataFrame, values: Column) -> list[str]:
    """Collect an array column's distinct values; the date range or bucket count bounds the size."""
    return [value for (value,) in df.select(F.explode(values)).distinct().collect()]


def load_of(part: str) -> str:
    """Return the ID of the load that appended a part, or an empty string after compaction."""
    return part.partition(".")[0]


def section_of(part: str) -> str:
    """Return the partition value of a part name or folder, or an empty string if unpartitioned."""
    return part.partition(".")[2]


@dataclass(frozen=True)
class PartitionedTable:
    """A warehouse table partitioned by the `label` expression."""

    warehouse: Warehouse
    name: str
    label: Column

    def read(
        self, sections: Collection[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        parts = self._parts(sections)
        df = self.warehouse.read(self.name, schema, parts)
        if sections is None or all(map(section_of, parts)):
            return df
        return df.where(self.label.isin(list(sections)))

    def loads(self) -> list[str]:
        """Return the IDs of loads that have not been compacted, oldest first."""
        return list(filter(None, dict.fromkeys(map(load_of, self._parts()))))

    def parts_of_loads(self, *load_ids: str) -> list[str]:
        """Return the parts appended by the given loads."""
        return [part for part in self._parts() if load_of(part) in load_ids]

    def was_merged(self, load_id: str) -> bool:
        """Return whether `merge_loads` compacted the load; if so, it must not be appended again."""
        return load_id in self.warehouse.basis(self.name)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append rows without a shuffle, replacing any previous attempt of the same load."""
        self.warehouse.replace_parts(
            self.name,
            self._filed(df, load_id),
            _PART_COLUMN,
            self.parts_of_loads(load_id),
        )

    def replace_sections(
        self,
        df: DataFrame,
        sections: Collection[str] | None = None,
        source_ids: Iterable[str] | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, or the whole table if `sections` is None."""
        parts = self._parts(sections)
        if sections is not None and not all(map(section_of, parts)):
            raise ValueError(
                f"{self.name} has parts without a section; merge them first"
            )
        self.warehouse.declare(self.name, df.schema)
        if sections is None or sections or source_ids is not None:
            self._write_clustered(df, parts, source_ids)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        sections: Collection[str] | None = None,
        source_ids: Iterable[str] | None = None,
    ) -> None:
        """Insert rows, replacing existing rows with the same keys. The operation is idempotent.

        If a key can move between partitions, `sections` must include both its old and new ones.
        `updates_df` is evaluated more than once.
        """
        if sections is None:
            sections = collect_partition_values(updates_df, F.array(self.label))
        unchanged_df = lacking_keys(
            self.read(sections, updates_df.schema), updates_df, keys
        )
        self.replace_sections(
            unchanged_df.unionByName(updates_df), sections, source_ids
        )

    def replace_keys(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        load_id: str | None = None,
        supersede: bool = False,
    ) -> None:
        """Delete existing rows that match `keys_df` from all partitions, and append `df`.

        Only the key columns are scanned, and only parts containing a match are rewritten.
        With `supersede`, any previous attempt of the load is dropped entirely without being read.
        """
        load_id = load_id or uuid4().hex
        output_df = self._filed(df, load_id)
        affected_parts = set(self.parts_of_loads(load_id))
        dropped_parts = set(affected_parts if supersede else ())
        if parts_to_scan := set(self._parts()) - dropped_parts:
            existing_df = self.warehouse.read(self.name, parts=parts_to_scan)
            part_keys_df = existing_df.select(
                *keys_df.columns, input_part_name().alias(_PART_COLUMN)
            )
            affected_parts.update(
                collect_partition_values(
                    semi_join(part_keys_df, keys_df, keys_df.columns),
                    F.array(_PART_COLUMN),
                )
            )
        if parts_to_rewrite := affected_parts - dropped_parts:
            existing_df = self.warehouse.read(
                self.name, parts=parts_to_rewrite
            ).withColumn(_PART_COLUMN, input_part_name())
            output_df = union_all(
                [lacking_keys(existing_df, keys_df, keys_df.columns), output_df]
            )
        elif dropped_parts:
            output_df = union_all([self.warehouse.read(self.name, parts=()), output_df])
        self.warehouse.replace_parts(self.name, output_df, _PART_COLUMN, affected_parts)

    def merge_loads(self, load_ids: Sequence[str]) -> None:
        """Atomically merge the given loads into the compacted part of each partition."""
        parts = self.parts_of_loads(*load_ids)
        partitions = collect_partition_values(
            self.warehouse.read(self.name, parts=parts), F.array(self.label)
        )
        parts += [part for part in self._parts(partitions) if not load_of(part)]
        merged_load_ids = {*self.warehouse.basis(self.name), *load_ids}
        self._write_clustered(
            self.warehouse.read(self.name, parts=parts), parts, merged_load_ids
        )

    def _parts(self, sections: Collection[str] | None = None) -> list[str]:
        parts = self.warehouse.parts(self.name)
        return [
            part
            for part in parts
            if sections is None or section_of(part) in {"", *sections}
        ]

    def _filed(self, df: DataFrame, load_id: str) -> DataFrame:
        return df.withColumn(_PART_COLUMN, F.concat(F.lit(f"{load_id}."), self.label))

    def _write_clustered(
        self,
        df: DataFrame,
        superseded: Collection[str],
        source_ids: Iterable[str] | None,
    ) -> None:
        """Rebalance and write, so small partitions get one file and large ones are still split."""
        rebalanced_df = self._filed(df, "").hint("rebalance", _PART_COLUMN)
        self.warehouse.replace_parts(
            self.name, rebalanced_df, _PART_COLUMN, superseded, source_ids
        )
