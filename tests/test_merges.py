"""Test that merges are idempotent and independent of batch order."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import make_exports
from tiffinlake.plans import merges, replays_sql
from tiffinlake.plans.inbox import ARCHIVE_LEDGER, ARCHIVE_TABLE, archive_new_files
from tiffinlake.plans.replays import DEFAULT_CUTOFFS, split_by_arrival
from tiffinlake.sources.exports import open_exports
from tiffinlake.sources.feeds import CHAT_ORDERS
from tiffinlake.sources.uploads import read_uploads
from tiffinlake.star.tables import AGG_PLATFORM_DAILY
from tiffinlake.storage.ledger import Ledger


@pytest.fixture
def swapped_and_repeated(spark, awkward_dir):
    batches = split_by_arrival(open_exports(spark, awkward_dir), DEFAULT_CUTOFFS)
    return [(run_id, batches[run_id]) for run_id in (2, 1, 2)]


def test_order_status_upsert(warehouse, awkward_dir, swapped_and_repeated):
    for _, batch in swapped_and_repeated:
        merges.merge_order_statuses(warehouse, batch)
    stored = warehouse.read(merges.ORDER_STATUS_TABLE).drop("earliest", "latest")
    assert_matches_sql(stored, awkward_dir, replays_sql.ORDER_STATUS_UPSERT)


def test_campaign_receipts_upsert(warehouse, awkward_dir, swapped_and_repeated):
    for run_id, batch in swapped_and_repeated:
        merges.merge_campaign_receipts(warehouse, batch, run_id)
    stored = warehouse.read(merges.RECEIPTS_TABLE).drop("runs")
    assert_matches_sql(stored, awkward_dir, replays_sql.CAMPAIGN_RECEIPTS_UPSERT)


def test_merge_rewrites_only_parts_with_matching_keys(spark, warehouse):
    def upsert(seq: int, order_id: str, status: str) -> set[str]:
        line = {"row_seq": seq, "pos_order_id": order_id, "ondc_status": status}
        merges.merge_order_statuses(
            warehouse, make_exports(spark, {CHAT_ORDERS: [line]})
        )
        return set(warehouse.parts(merges.ORDER_STATUS_TABLE).values())

    first_parts = upsert(1, "A", "accepted")
    second_parts = upsert(2, "B", "accepted")
    assert upsert(3, "B", "completed") & second_parts == first_parts
    statuses = warehouse.read(merges.ORDER_STATUS_TABLE).select(
        "order_id", "current_status"
    )
    assert_same_rows(statuses, [("A", "Accepted"), ("B", "Completed")])


def test_ledger_is_independent_of_batch_boundaries(spark, warehouse, awkward_dir):
    uploads = read_uploads(spark, awkward_dir)
    for first, last in ((0, 0), (1, 4), (3, 7), (0, 7)):
        archive_new_files(
            warehouse, uploads.where(F.col("upload_seq").between(first, last))
        )
    versions = Ledger(warehouse, ARCHIVE_LEDGER).versions()
    assert_matches_sql(versions, awkward_dir, replays_sql.PROCESSED_FILE_LEDGER)
    archived = warehouse.read(ARCHIVE_TABLE).select("upload_seq", "file_bytes")
    assert_same_rows(archived, [(0, b"a"), (2, b"ab"), (3, b"")])
