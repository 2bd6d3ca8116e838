"""Keep one raw table per feed in sync with new, duplicate and corrected file uploads.

A file version is identified by name, modification time and size; only its first upload is read.
For each file name, the most recently modified valid version is current, with ties going to the
latest upload. It replaces all records of other versions, even if it is empty. An invalid version
replaces nothing.
"""

from collections.abc import Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.functions.labels import first_matching_label
from tiffinlake.operators.joins import semi_join, lacking_keys, inner_lookup
from tiffinlake.operators.numbering import with_prefix_sum
from tiffinlake.operators.rows import first_per_key, last_per_key, union_all
from tiffinlake.session import run_concurrently
from tiffinlake.sources import uploads
from tiffinlake.sources.feeds import MAIN_FEEDS, LINEAGE_COLUMNS, Feed
from tiffinlake.sources.offers import DecodedFiles, Offer
from tiffinlake.storage.ledger import (
    FILE_VERSION_COLUMNS,
    Ledger,
    record_rejected_files,
)
from tiffinlake.storage.scratch import materialize
from tiffinlake.storage.warehouse import Warehouse

CURRENT, REPEATED = "current", "repeated"


def records_table(feed: Feed, prefix: str = CURRENT) -> str:
    """Return the name of the table that holds the records of the feed's current files."""
    return f"{prefix}_{feed.name}"


def upload_ledger(warehouse: Warehouse, prefix: str = CURRENT) -> Ledger:
    """Return the ledger that tracks uploads for the raw tables with this prefix."""
    return Ledger(warehouse, f"{prefix}_uploads")


class IngestBatch:
    """Pending changes from a batch of files, applied only by `commit`, which is idempotent.

    All files of a `cumulative` feed are treated as versions of one file. With `first_file_only`,
    all but the earliest valid file of each order and funnel feed are deferred to a later run.

    `row_seq` numbers the records of all valid versions in upload order. An out-of-order upload
    therefore renumbers the records of later uploads, which are then treated as changed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: Offer,
        feeds: Sequence[Feed] = MAIN_FEEDS,
        cumulative: Collection[Feed] = (),
        first_file_only: bool = False,
        prefix: str = CURRENT,
    ) -> None:
        self.ledger = upload_ledger(warehouse, prefix)
        self._table = partial(records_table, prefix=prefix)
        self._offer, self._feeds = source, feeds
        self._cumulative = cumulative
        self._first_file_only = first_file_only
        new_uploads = lacking_keys(source.listing, self.ledger.entries, ["upload_seq"])
        self._offered = materialize(uploads.route_to_feeds(new_uploads, feeds))

    def is_empty(self) -> bool:
        """Return whether every incoming upload is already in the ledger."""
        return self._offered.isEmpty()

    @cached_property
    def entries(self) -> DataFrame:
        """The ledger entries for the new uploads."""
        skipped_uploads = lacking_keys(
            self._offered, self._decoded.files, ["upload_seq"]
        )
        status = F.when(F.isnull("feed"), uploads.IGNORED).otherwise(REPEATED)
        files = union_all(
            [self._decoded.files, skipped_uploads.withColumn("status", status)]
        )
        if self._first_file_only:
            files = uploads.keep_first_file_per_feed(files)
        return materialize(self.ledger.as_entries(files))

    @cached_property
    def changed_runs(self) -> set[str]:
        """The earlier runs that contain replaced or renumbered records."""
        return {run for (run,) in self._moved.select("run").distinct().collect()}

    def withdrawn(self, feed: Feed) -> DataFrame:
        """Return the existing records that this batch replaces or renumbers."""
        return semi_join(
            self._stored(feed, self.changed_runs), self._moved, ["upload_seq"]
        )

    def added(self, feed: Feed) -> DataFrame:
        """Return the new and renumbered records."""
        return self._added[feed]

    def kept(self, feed: Feed) -> DataFrame:
        """Return the existing records that this batch leaves unchanged."""
        completed_runs = self.ledger.warehouse.parts(self._table(feed)).keys() - {
            self.ledger.run
        }
        return self._stored(feed, completed_runs - self.changed_runs).union(
            self._remaining(feed)
        )

    def current(self, feed: Feed) -> DataFrame:
        """Return the records of all current files, as they will be stored after `commit`."""
        return self.kept(feed).unionByName(self.added(feed))

    def commit(self) -> None:
        """Write the records, rewriting only the affected run partitions, then update the ledger."""
        warehouse = self.ledger.warehouse
        runs_to_replace = {*self.changed_runs, self.ledger.run}

        def write_feed(feed: Feed, records: DataFrame) -> None:
            partitioned = records.withColumn("part", F.col("run"))
            warehouse.replace_parts(
                self._table(feed), partitioned, "part", runs_to_replace
            )

        actions = [
            partial(write_feed, feed, self._changed_parts(feed)) for feed in self._feeds
        ]
        run_concurrently(warehouse.spark, actions)
        record_rejected_files(
            warehouse, uploads.filter_invalid_files(self._decoded.files)
        )
        self.ledger.record(self.entries)

    @cached_property
    def _decoded(self) -> DecodedFiles:
        processed = self.ledger.entries.where(F.col("status") != REPEATED)
        unprocessed = lacking_keys(self._offered, processed, FILE_VERSION_COLUMNS)
        return self._offer.decode(
            first_per_key(unprocessed, FILE_VERSION_COLUMNS, ["upload_seq"]),
            self._feeds,
        )

    @cached_property
    def _versions(self) -> DataFrame:
        return self._placed(self.ledger.entries.unionByName(self.entries))

    @cached_property
    def _moved(self) -> DataFrame:
        if not self.ledger.finished_runs:
            return self._versions.limit(0)
        previous_versions = self._placed(self.ledger.entries)
        return materialize(
            lacking_keys(previous_versions, self._versions, ["upload_seq", "offset"])
        )

    @cached_property
    def _added(self) -> dict[Feed, DataFrame]:
        def build_added_records(feed: Feed) -> DataFrame:
            records = self._decoded.records(feed)
            return self._with_origin(
                records.union(self.withdrawn(feed).select(records.columns))
            )

        actions = [
            partial(materialize, build_added_records(feed)) for feed in self._feeds
        ]
        return dict(
            zip(self._feeds, run_concurrently(self.ledger.warehouse.spark, actions))
        )

    def _placed(self, entries: DataFrame) -> DataFrame:
        """Return the current file versions, each with the base `offset` of its `row_seq` values."""
        valid_entries = entries.where(F.col("status") == uploads.OK)
        with_offsets = with_prefix_sum(
            valid_entries, "upload_seq", F.col("record_count"), "offset"
        )
        return materialize(_latest_file_versions(with_offsets, self._cumulative))

    def _with_origin(self, records: DataFrame) -> DataFrame:
        versions = self._versions.select(
            "upload_seq", "offset", "file_name", "modified_at", "run"
        )
        lineage_values = (
            F.col("offset") + F.col("record_no"),
            F.col("file_name"),
            F.col("modified_at"),
        )
        return inner_lookup(records, versions, ["upload_seq"]).select(
            *(
                value.alias(name)
                for value, name in zip(lineage_values, LINEAGE_COLUMNS)
            ),
            *records.drop("upload_seq", "record_no").columns,
            *("upload_seq", "record_no", "run"),
        )

    def _stored(self, feed: Feed, runs: Collection[str]) -> DataFrame:
        extra_cells_ddl = ", extra_cells map<string, string>" * feed.keeps_extra_cells
        schema = f"{feed.schema}{extra_cells_ddl}, upload_seq bigint, record_no bigint, run string"
        return self.ledger.warehouse.read(self._table(feed), schema, runs)

    def _remaining(self, feed: Feed) -> DataFrame:
        return lacking_keys(
            self._stored(feed, self.changed_runs), self._moved, ["upload_seq"]
        )

    def _changed_parts(self, feed: Feed) -> DataFrame:
        return self._remaining(feed).unionByName(self.added(feed))


def upload_outcomes(warehouse: Warehouse, prefix: str = CURRENT) -> DataFrame:
    """Return the outcome and currently stored record count of each upload in the ledger."""
    entries = upload_ledger(warehouse, prefix).entries
    valid_entries = entries.where(F.col("status") == uploads.OK)
    current_versions = _latest_file_versions(valid_entries).select(
        "upload_seq", F.lit(True).alias("is_current")
    )
    stored_records = union_all(
        warehouse.read(records_table(feed, prefix), "upload_seq bigint")
        for feed in MAIN_FEEDS
    )
    status = F.col("status")
    outcomes = {
        uploads.IGNORED: status == uploads.IGNORED,
        REPEATED: status == REPEATED,
        "rejected": status != uploads.OK,
        "replaced": F.isnull("is_current"),
    }
    return (
        entries.join(current_versions, "upload_seq", "left")
        .join(stored_records.groupBy("upload_seq").count(), "upload_seq", "left")
        .select(
            "upload_seq",
            "file_name",
            "feed",
            first_matching_label(outcomes, CURRENT).alias("outcome"),
            F.zeroifnull("count").alias("stored_records"),
        )
    )


def _latest_file_versions(
    valid_entries: DataFrame, cumulative: Collection[Feed] = ()
) -> DataFrame:
    is_cumulative = F.col("feed").isin([feed.name for feed in cumulative])
    keyed_entries = valid_entries.withColumn(
        "_name", F.when(~is_cumulative, F.col("file_name"))
    )
    return last_per_key(
        keyed_entries, ["feed", "_name"], ["modified_at", "upload_seq"]
    ).drop("_name")
