"""Compaction of a fact table's small appends into one part per week."""

from collections.abc import Iterator

from tiffinlake.plans.intake import upload_ledger
from tiffinlake.star.tables import Table
from tiffinlake.storage.ledger import Ledger
from tiffinlake.storage.warehouse import Warehouse

LOADS_PER_STEP = 64


def compact(
    warehouse: Warehouse,
    fact: Table,
    newest_too: bool = False,
    loads_per_step: int = LOADS_PER_STEP,
) -> None:
    """Merge a fact table's completed loads into weekly parts, rewriting only affected weeks.

    Every step preserves the table's rows, so compaction can be interrupted and resumed. The latest
    load may still be retried by the job that wrote it, so it is skipped unless `newest_too` is set.
    """
    for _ in compaction_steps(warehouse, fact, newest_too, loads_per_step):
        pass


def compaction_steps(
    warehouse: Warehouse,
    fact: Table,
    newest_too: bool = False,
    loads_per_step: int = LOADS_PER_STEP,
) -> Iterator[list[str]]:
    """Like `compact`, but yield the loads merged in each step."""
    table = fact.by_week(warehouse)
    pending_run = max(Ledger(warehouse).run, upload_ledger(warehouse).run)
    loads = table.loads() if newest_too else table.loads()[:-1]
    loads = [load for load in loads if load != pending_run]
    for start in range(0, len(loads), loads_per_step):
        table.merge_loads(batch := loads[start : start + loads_per_step])
        yield batch
